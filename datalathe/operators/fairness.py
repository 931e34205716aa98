"""Group fairness: statistical parity metrics and bias mitigation by reweighing (Kamiran and Calders 2012).

Input DataFrames have a 0/1 ``privileged`` column and a 0/1 label, where 1 is the favourable outcome.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from datalathe.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Reweighing:
    """Sample weights per (group, label) pair that make group and label statistically independent."""

    label: str
    weights: dict[tuple[int, int], float]

    @classmethod
    def fit(cls, df: DataFrame, label: str) -> "Reweighing":
        """Compute each pair's weight as its expected count under independence divided by its observed count."""
        valid_df = df.filter(col("privileged").isin(0, 1) & col(label).isin(0, 1))
        cells = {
            (group, outcome): n
            for group, outcome, n in valid_df.groupBy("privileged", label)
            .count()
            .collect()
        }
        groups, outcomes = Counter(), Counter()
        for (group, outcome), n in cells.items():
            groups[group] += n
            outcomes[outcome] += n
        total = groups.total()
        return cls(
            label,
            {
                cell: groups[cell[0]] * outcomes[cell[1]] / (total * n)
                for cell, n in cells.items()
            },
        )

    def weight(self) -> Column:
        """Return each row's weight, or null if its (group, label) pair was not seen during fitting."""
        weight = when(lit(False), lit(1.0))
        for (group, outcome), value in self.weights.items():
            weight = weight.when(
                (col("privileged") == group) & (col(self.label) == outcome), value
            )
        return weight


def favourable_rate(
    label: ColumnOrName, privileged: int, weight: Column | float = 1.0
) -> Column:
    """Return an aggregate expression for a group's weighted rate of favourable labels; null for an empty group."""
    group_weight = when(col("privileged") == privileged, weight)
    return try_divide(F.sum(group_weight * as_column(label)), F.sum(group_weight))


def mean_difference(label: ColumnOrName, weight: Column | float = 1.0) -> Column:
    """Return an aggregate expression for the unprivileged minus the privileged favourable rate; 0 means parity."""
    return favourable_rate(label, 0, weight) - favourable_rate(label, 1, weight)


def bias_audit(df: DataFrame, label: str) -> DataFrame:
    """Return one row with group sizes, favourable rates, and the mean difference before and after reweighing."""
    return df.agg(
        expr("count_if(privileged = 1) AS n_privileged"),
        expr("count_if(privileged = 0) AS n_unprivileged"),
        favourable_rate(label, 1).alias("rate_privileged"),
        favourable_rate(label, 0).alias("rate_unprivileged"),
        mean_difference(label).alias("difference_before"),
        mean_difference(label, Reweighing.fit(df, label).weight()).alias(
            "difference_after"
        ),
    )
