"""DuckDB SQL for the matching estimators that do not require a fitted model."""

from datalathe.plans.training_effects import COVARIATES

_VALID_SUBJECTS = f"(SELECT * FROM study_subjects WHERE {' AND '.join(f'isfinite({name})' for name in (*COVARIATES, 're78'))})"


def _matching_effect_sql(max_distance: int) -> str:
    squared_distance = " + ".join(
        f"(c.{name} - t.{name}) * (c.{name} - t.{name})" for name in COVARIATES
    )
    return f"""
WITH effects AS (
    SELECT first(t.re78 - c.re78 ORDER BY {squared_distance}, t.person_id) AS effect
    FROM {_VALID_SUBJECTS} AS c JOIN {_VALID_SUBJECTS} AS t ON t.re74 BETWEEN c.re74 - {max_distance} - 1 AND c.re74 + {max_distance} + 1
    WHERE c.treat = 0 AND t.treat = 1 AND {squared_distance} <= {max_distance**2} GROUP BY c.person_id),
counts AS (
    SELECT (SELECT count(*) FROM {_VALID_SUBJECTS} WHERE treat = 0) AS controls, count(*) AS matched, avg(effect) AS ate
    FROM effects)
SELECT controls, matched, 100 * matched / nullif(controls, 0) AS matched_pct, ate FROM counts
"""


ATE_PERFECT_MATCHING = _matching_effect_sql(0)
ATE_NEAREST_NEIGHBOR = _matching_effect_sql(1000)
