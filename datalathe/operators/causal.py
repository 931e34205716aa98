"""Treatment effect estimation from observational data, using matching and regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, expr, lit, min_by, when

from datalathe.functions.columns import as_column, require_columns
from datalathe.functions.numeric import all_finite
from datalathe.operators.joins import lookup_join
from datalathe.operators.linear import fit_least_squares, fit_logistic
from datalathe.operators.nearest import nearest_within
from datalathe.operators.ordering import with_forward_backward_fill
from datalathe.runtime import checkpoint_with_metrics

PROPENSITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Study:
    """An observational study of subjects with ``id``, ``treat`` (0 or 1), ``outcome`` and ``features`` (covariates).

    The matching methods return one row per control: its ``id`` and ``outcome``, the treated subject's ``match_id``, the
    match ``distance``, the matched outcome as ``counterfactual``, and the ``effect``. The last four are null for
    unmatched controls. Treated subjects are matched with replacement, and ties are broken by lowest id.
    """

    rows: DataFrame
    has_both_groups: bool

    @classmethod
    def declare(
        cls,
        df: DataFrame,
        key: str,
        treatment: str,
        outcome: str,
        covariates: Sequence[str],
    ) -> "Study":
        """Create a study from the rows whose treatment is 0 or 1 and whose outcome and covariates are finite."""
        require_columns(df, [key, treatment, outcome, *covariates])
        if not covariates or {treatment, outcome} & set(covariates):
            raise ValueError(
                "name at least one covariate, and neither the treatment nor the outcome"
            )
        is_valid = as_column(treatment).cast("double").isin(0, 1) & all_finite(
            [outcome, *covariates]
        )
        valid_df = df.filter(is_valid).select(
            as_column(key).alias("id"),
            as_column(treatment).cast("int").alias("treat"),
            as_column(outcome).cast("double").alias("outcome"),
            array(*(as_column(name).cast("double") for name in covariates)).alias(
                "features"
            ),
        )
        subjects_df, metrics = checkpoint_with_metrics(
            valid_df, both=expr("min(treat) < max(treat)")
        )
        return cls(subjects_df, bool(metrics["both"]))

    @property
    def treated(self) -> DataFrame:
        """The subjects in the treatment group."""
        return self.rows.filter("treat = 1")

    @property
    def controls(self) -> DataFrame:
        """The subjects in the control group."""
        return self.rows.filter("treat = 0")

    def exact_matches(self) -> DataFrame:
        """Match each control to a treated subject with identical covariates."""
        lookup_df = self.treated.groupBy("features").agg(
            F.min("id").alias("match_id"),
            min_by("outcome", "id").alias("counterfactual"),
        )
        return _as_matches(
            lookup_join(
                self.controls, lookup_df.withColumn("distance", lit(0.0)), ["features"]
            )
        )

    def nearest_matches(self, max_distance: float) -> DataFrame:
        """Match each control to the nearest treated subject by Euclidean distance, within ``max_distance``."""
        nearest_df = self.controls.join(
            nearest_within(self.controls, self.treated, max_distance), "id", "left"
        )
        outcomes_df = self.treated.selectExpr(
            "id AS match_id", "outcome AS counterfactual"
        )
        return _as_matches(lookup_join(nearest_df, outcomes_df, ["match_id"]))

    def with_propensity(self) -> DataFrame:
        """Return the subjects with their propensity score ``psm``, estimated by unpenalised logistic regression."""
        if not self.has_both_groups:
            return self.rows.withColumn("psm", col("treat").cast("double"))
        # Collapse duplicate (features, treat) pairs into weighted rows so that each iteration reads them only once.
        weighted_df = self.rows.groupBy("features", "treat").count()
        model = fit_logistic(
            weighted_df, "treat", weight="count", tolerance=PROPENSITY_TOLERANCE
        )
        return self.rows.withColumn("psm", model.probability())

    def modelled_effects(self) -> DataFrame:
        """Estimate each subject's ``counterfactual`` and ``effect`` with a linear model fitted on the other group."""
        counterfactual = lit(None).cast("double")
        if self.has_both_groups:
            control_model, treated_model = (
                fit_least_squares(df, "outcome") for df in (self.controls, self.treated)
            )
            counterfactual = when(col("treat") == 1, control_model.predict()).otherwise(
                treated_model.predict()
            )
        predictions_df = self.rows.select(
            "id", "treat", "outcome", counterfactual.alias("counterfactual")
        )
        return predictions_df.selectExpr(
            "*", "(2 * treat - 1) * (outcome - counterfactual) AS effect"
        )

    def regression_effect(self) -> float | None:
        """Return the treatment coefficient from a linear regression of the outcome on treatment and covariates."""
        if not self.has_both_groups:
            return None
        features = array_prepend("features", col("treat").cast("double"))
        return fit_least_squares(self.rows, "outcome", features).coefficients[0]


def propensity_matches(df: DataFrame, max_gap: float) -> DataFrame:
    """Match each control to the treated subject with the nearest propensity score, within the caliper ``max_gap``.

    ``df`` is the output of :meth:`Study.with_propensity`.
    """
    first_treated_sql = (
        "min(struct(id AS match_id, psm, outcome)) FILTER (WHERE treat = 1) AS treated"
    )
    scores_df = with_forward_backward_fill(
        df.groupBy("psm").agg(expr(first_treated_sql)), "psm", ["treated"]
    )
    candidates = (
        f"""if({side} IS NULL, NULL,
               struct(abs({side}.psm - psm) AS distance, {side}.match_id, {side}.outcome AS counterfactual))"""
        for side in ("treated_below", "treated_above")
    )
    nearest_df = scores_df.selectExpr(
        "psm", f"least({', '.join(candidates)}) AS best"
    ).select("psm", "best.*")
    return _as_matches(
        lookup_join(
            df.filter("treat = 0"),
            nearest_df.filter(col("distance") <= max_gap),
            ["psm"],
        )
    )


def propensity_effect(df: DataFrame) -> float | None:
    """Estimate the average treatment effect (ATE) by propensity score matching.

    Each subject is compared with the other group's mean outcome at the nearest score.
    """
    groups = {"controls": 0, "treated": 1}
    agg_exprs = (
        f"""if(count_if(treat = {treat}) = 0, NULL,
               struct(psm, count_if(treat = {treat}) AS n, sum(if(treat = {treat}, outcome, 0)) AS total)) AS {group}"""
        for group, treat in groups.items()
    )
    scores_df = with_forward_backward_fill(
        df.groupBy("psm").agg(*map(expr, agg_exprs)), "psm", list(groups)
    )

    def build_nearest_mean_sql(group: str) -> str:
        below, above = f"{group}_below", f"{group}_above"
        return f"""CASE WHEN {above} IS NULL OR psm - {below}.psm < {above}.psm - psm THEN {below}.total / {below}.n
                        WHEN {below} IS NULL OR psm - {below}.psm > {above}.psm - psm THEN {above}.total / {above}.n
                        ELSE ({below}.total + {above}.total) / ({below}.n + {above}.n) END"""

    treated_sum = (
        f"sum(treated.total - treated.n * {build_nearest_mean_sql('controls')})"
    )
    control_sum = (
        f"sum(controls.n * {build_nearest_mean_sql('treated')} - controls.total)"
    )
    return scores_df.selectExpr(
        f"({treated_sum} + {control_sum}) / (sum(treated.n) + sum(controls.n))"
    ).first()[0]


def matching_summary(matches_df: DataFrame) -> DataFrame:
    """Summarise matches in one row: ``controls`` and ``matched`` counts, match percentage and mean effect ``ate``."""
    return matches_df.selectExpr(
        "count(*) AS controls",
        "count(match_id) AS matched",
        "try_divide(100D * count(match_id), count(*)) AS matched_pct",
        "avg(effect) AS ate",
    )


def effect_summary(effects_df: DataFrame) -> DataFrame:
    """Summarise :meth:`Study.modelled_effects` in one row: group sizes and the mean effect overall and per group."""
    return effects_df.selectExpr(
        "count_if(treat = 1) AS treated",
        "count_if(treat = 0) AS controls",
        "avg(effect) AS ate",
        "avg(effect) FILTER (WHERE treat = 1) AS effect_on_treated",
        "avg(effect) FILTER (WHERE treat = 0) AS effect_on_controls",
    )


def _as_matches(controls_df: DataFrame) -> DataFrame:
    effect = col("counterfactual") - col("outcome")
    return controls_df.select(
        "id",
        "outcome",
        "match_id",
        "distance",
        "counterfactual",
        effect.alias("effect"),
    )
