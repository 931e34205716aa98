"""Exact Kendall rank correlation without materializing pairs of rows.

Two points are discordant if one is higher in x and the other in y. The points are split into equal-frequency buckets
along x, and again along y. Discordant pairs within a bucket are counted by the task that processes it. Any other pair
differs in both buckets, so it can be counted from the contingency table of x and y buckets, which is the same problem
on a smaller table.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from datalathe.functions.columns import quoted
from datalathe.operators.ordering import with_position
from datalathe.runtime import checkpoint, create_literal_table, default_partition_count

POINTS_PER_STRIP = 500_000


def kendall_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the count of complete rows (``n``) and the tie-adjusted tau-b (``kendall``) for each column pair.

    NaN is treated as null. The correlation is null if either column is constant.
    """
    stack_args = ", ".join(
        f"{pair_no}, double({quoted(a)}), double({quoted(b)})"
        for pair_no, (a, b) in enumerate(pairs)
    )
    stacked_df = df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair_no, x, y)"
    ).dropna()
    # Counts are doubles, since the number of pairs among a few billion rows overflows an integer.
    points_df = checkpoint(
        stacked_df.groupBy("pair_no", "x", "y").agg(expr("double(count(*)) AS n"))
    )
    totals_df = points_df.groupBy("pair_no").agg(
        F.sum("n").alias("n"), expr("sum(n * n) AS same_point")
    )
    marginals_df = points_df.selectExpr(
        "pair_no", "n", "stack(2, true, x, false, y) AS (is_x, value)"
    )
    ties_df = (
        marginals_df.groupBy("pair_no", "is_x", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("pair_no")
        .agg(
            expr("sum(if(is_x, n * n, 0)) AS same_x"),
            expr("sum(if(is_x, 0, n * n)) AS same_y"),
        )
    )
    partial_counts_df = reduce(DataFrame.union, _discordant_counts(points_df))
    discordant_df = partial_counts_df.groupBy("pair_no").agg(
        F.sum("discordant").alias("discordant")
    )

    numerator = "n * n - same_x - same_y + same_point - 4 * discordant"
    tau_expr = (
        f"try_divide({numerator}, sqrt((n * n - same_x) * (n * n - same_y))) AS kendall"
    )
    indexed_pairs = [(pair_no, *pair) for pair_no, pair in enumerate(pairs)]
    pairs_df = create_literal_table(
        df.sparkSession, indexed_pairs, "pair_no INT, column_a STRING, column_b STRING"
    )
    stats_df = pairs_df.join(
        totals_df.join(ties_df, "pair_no").join(discordant_df, "pair_no"),
        "pair_no",
        "left",
    )
    return stats_df.selectExpr(
        "column_a", "column_b", "nvl(bigint(n), 0) AS n", tau_expr
    )


def _discordant_counts(points_df: DataFrame) -> Iterator[DataFrame]:
    """Yield partial counts that sum to the number of discordant pairs for each ``pair_no``."""
    while True:
        max_points = (
            points_df.groupBy("pair_no").count().agg(F.max("count")).first()[0] or 0
        )
        # This bucket size gives a contingency table with 1/16 as many cells as points, so each iteration shrinks it.
        bucket_size = max(POINTS_PER_STRIP, 4 * math.isqrt(max_points) + 4)
        if max_points <= bucket_size:
            yield _count_discordant_per_bucket(points_df, [], "x")
            return
        points_df = _with_rank_bucket(
            _with_rank_bucket(points_df, "x", "y", bucket_size), "y", "x", bucket_size
        )
        yield _count_discordant_per_bucket(points_df, ["x_strip"], "x")
        # Compare on the x bucket instead of x, so pairs counted above become ties and are not double-counted.
        yield _count_discordant_per_bucket(points_df, ["y_strip"], "x_strip")
        grouped = points_df.groupBy(
            "pair_no", col("x_strip").alias("x"), col("y_strip").alias("y")
        )
        points_df = checkpoint(grouped.agg(F.sum("n").alias("n")))


def _with_rank_bucket(
    points_df: DataFrame, axis: str, other_axis: str, size: int
) -> DataFrame:
    ranked_df = with_position(points_df, ["pair_no", axis, other_axis])
    return ranked_df.selectExpr(
        *points_df.columns, f"position DIV {size} AS {axis}_strip"
    )


def _count_discordant_per_bucket(
    points_df: DataFrame, bucket_cols: list[str], x_col: str
) -> DataFrame:
    """Count the pairs within each bucket that are ``discordant`` in ``x_col`` and ``y``."""

    def count_discordant(table: pa.Table) -> pa.Table:
        num_discordant = _discordant_weight(
            *(table[name].to_numpy() for name in (x_col, "y", "n"))
        )
        return pa.table(
            {"pair_no": table["pair_no"][:1], "discordant": [num_discordant]}
        )

    buckets = points_df.repartition(
        default_partition_count(points_df.sparkSession), "pair_no", *bucket_cols
    ).groupBy("pair_no", *bucket_cols)
    return buckets.applyInArrow(count_discordant, "pair_no INT, discordant DOUBLE")


def _discordant_weight(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Sum the weight products of discordant pairs, counting each at the highest bit where its y ranks differ."""
    order = np.lexsort((y, x))
    ranks = np.unique(y, return_inverse=True)[1]
    total = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        # Points whose ranks share all higher bits form a contiguous run, sorted by x.
        ranks, weights = ranks[order], weights[order]
        is_bit_set = (ranks >> bit) % 2 == 1
        is_run_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        set_weight_before = np.cumsum(weights * is_bit_set) - weights * is_bit_set
        set_weight_before -= np.maximum.accumulate(set_weight_before * is_run_start)
        total += (weights * set_weight_before)[~is_bit_set].sum()
        order = np.argsort(is_bit_set, kind="stable")
    return total
