"""DuckDB reference SQL for the fairness metrics."""


def _reweighing_sql(privileged_condition: str) -> str:
    return f"""
SELECT *, count(*) OVER (PARTITION BY privileged) * count(*) OVER (PARTITION BY credit_good)
          / (count(*) OVER () * count(*) OVER (PARTITION BY privileged, credit_good)) AS instance_weight
FROM (SELECT person_id, ({privileged_condition})::INT AS privileged, credit_good FROM study_subjects)
WHERE md5(person_id::VARCHAR) < 'b333' AND privileged IS NOT NULL AND credit_good IN (0, 1)
"""


FAIRNESS_REWEIGHING = _reweighing_sql("age >= 25")

FAIRNESS_BIAS_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{attribute}' AS protected_attribute, count(*) FILTER (privileged = 1) AS n_privileged,
           count(*) FILTER (privileged = 0) AS n_unprivileged,
           avg(credit_good) FILTER (privileged = 1) AS rate_privileged,
           avg(credit_good) FILTER (privileged = 0) AS rate_unprivileged,
           rate_unprivileged - rate_privileged AS difference_before,
           sum(credit_good * instance_weight) FILTER (privileged = 0) / sum(instance_weight) FILTER (privileged = 0)
           - sum(credit_good * instance_weight) FILTER (privileged = 1) / sum(instance_weight) FILTER (privileged = 1)
               AS difference_after
    FROM ({_reweighing_sql(privileged_condition)})"""
    for attribute, privileged_condition in {
        "age": "age >= 25",
        "sex": "sex = 'female'",
    }.items()
)
