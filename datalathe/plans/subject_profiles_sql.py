"""DuckDB SQL for the subject profile queries."""

from itertools import combinations

SUBJECT_ROW_POSITIONS = """
SELECT person_id, p AS row_position, p < 5 AS in_first_five, p < n - 5 AS before_last_five, p < 4 * n // 5 AS is_train
FROM (SELECT person_id, row_number() OVER (ORDER BY person_id) - 1 AS p, count(*) OVER () AS n FROM study_subjects)
"""

SUBJECT_AGE_BY_SEX = f"""
WITH ranged AS (
    SELECT sex, age, min(age) OVER () AS low, max(age) OVER () AS high
    FROM study_subjects WHERE age IS NOT NULL AND sex IS NOT NULL)
SELECT sex, count(*) AS n, min(age) AS min_age, quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50,
       quantile_cont(age, 0.75) AS p75, max(age) AS max_age,
       [{", ".join(f"count(*) FILTER (bin = {bin_number})" for bin_number in range(1, 11))}] AS bin_counts
FROM (SELECT *, if(age = low, 1, ceil(10 * (age - low) / (high - low))) AS bin FROM ranged) GROUP BY sex
"""

SUBJECT_WEIGHT_BY_HEIGHT = """
SELECT height_bin, min(height) AS min_height, max(height) AS max_height, count(*) AS n,
       quantile_cont(weight, 0.25) AS p25, quantile_cont(weight, 0.5) AS p50, quantile_cont(weight, 0.75) AS p75
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY height) - 1) // count(*) OVER ())::INT AS height_bin
      FROM study_subjects WHERE isfinite(height) AND isfinite(weight))
GROUP BY 1
"""

SUBJECT_CORRELATION_MATRIX = "\nUNION ALL\n".join(
    f"""SELECT '{row_set}' AS row_set, '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           nullif(corr({a}, {b}), 'NaN') AS pearson, nullif(corr(rank_a, rank_b), 'NaN') AS spearman
    FROM (SELECT {a}, {b}, rank() OVER (ORDER BY {a}) + count(*) OVER (PARTITION BY {a}) / 2 AS rank_a,
                 rank() OVER (ORDER BY {b}) + count(*) OVER (PARTITION BY {b}) / 2 AS rank_b
          FROM study_subjects WHERE {condition} AND isfinite({a}) AND isfinite({b}))"""
    for row_set, condition in {
        "all": "true",
        "filtered": "weight <= 150 AND height <= 200",
    }.items()
    for a, b in combinations(
        ["age", "educ", "height", "re74", "re75", "re78", "weight"], 2
    )
)
