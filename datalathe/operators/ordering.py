"""Row numbers, running totals and forward/backward fill, without sorting a whole group in a single task.

Rows are range-partitioned, so a large group spans several partitions. Each partition is processed independently and
then adjusted with an aggregate of the preceding partitions. The partitioned data is checkpointed, because range
boundaries are sampled and would change if it were recomputed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from datalathe.functions.columns import ColumnOrName, array_literal
from datalathe.functions.hashing import random_sort_key
from datalathe.operators.joins import lookup_join
from datalathe.runtime import checkpoint_with_metrics

# monotonically_increasing_id() stores the row number within its partition in this many low bits.
_ROW_BITS = 33
# Up to this rank, Spark applies a window's limit in every map task, so skewed groups are truncated before the shuffle.
_MAP_SIDE_LIMIT = 1000


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number within each ``by`` group, and ``row_total``, the group's size.

    ``order_by`` must be unique within each group.
    """
    keys = [*by, *order_by]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    with_ids, metrics = checkpoint_with_metrics(
        ordered.withColumn("position", monotonically_increasing_id()),
        rows=F.count("*"),
        last=F.max(partition_id),
    )
    row_counts = (
        dict(with_ids.groupBy(partition_id).count().collect())
        if metrics["last"]
        else {0: metrics["rows"]}
    )
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts) + 1)), initial=0
        )
    )
    local_index = col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = with_ids.withColumn(
        "position", array_literal(offsets, "bigint")[partition_id] + local_index
    )
    if not by:
        return numbered.withColumn("row_total", lit(offsets[-1]).cast("bigint"))
    numbered = numbered.withColumn("_group", _group_key(by))
    group_stats = numbered.groupBy("_group").agg(
        F.min("position").alias("_start"), F.count("*").alias("row_total")
    )
    joined = lookup_join(numbered, group_stats, ["_group"])
    return joined.withColumn("position", col("position") - col("_start")).drop(
        "_group", "_start"
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the column ``rank_col`` with the one-based row number within each ``by`` group."""
    return (
        with_position(df, order_by, by)
        .withColumn(rank_col, col("position") + 1)
        .drop("position", "row_total")
    )


def in_leading_fraction(numerator: int, denominator: int) -> Column:
    """Return a predicate for the leading fraction of each group, rounded down. Requires :func:`with_position`."""
    return (col("position") + 1) * denominator <= col("row_total") * numerator


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each weight column ``w`` add ``w_before``, its sum over the group's preceding rows, and ``w_total``."""
    partitioned, num_partitions = _assign_range_partitions(df, order_by, by)
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        f"{w}_before": F.sum(w).over(running_window) - col(w) for w in weight_cols
    }
    if num_partitions == 1:
        full_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {f"{w}_total": F.sum(w).over(full_window) for w in weight_cols}
        return partitioned.withColumns(prefix_sums | totals).drop("_group", "_slice")

    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    offsets = subtotals.selectExpr(
        "_group",
        "_slice",
        *(
            f"sum({w}) OVER (PARTITION BY _group ORDER BY _slice) - {w} AS {w}_before"
            for w in weight_cols
        ),
        *(f"sum({w}) OVER (PARTITION BY _group) AS {w}_total" for w in weight_cols),
    )
    adjusted_sums = {
        name: col(name) + local_sum for name, local_sum in prefix_sums.items()
    }
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(adjusted_sums)
        .drop("_group", "_slice")
    )


def with_forward_backward_fill(
    df: DataFrame, order_by: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """For each column ``c`` in ``columns`` add ``c_below`` (forward fill) and ``c_above`` (backward fill).

    A row's own non-null value is used for both. This is an as-of self-join; ``order_by`` must be unique.
    """

    def build_fill_exprs(
        window: Window, order_col: str, frame_end: int
    ) -> dict[str, Column]:
        return {
            f"{column}_{side}": last(f"{column}_{side}", ignorenulls=True).over(
                window.orderBy(direction(order_col)).rowsBetween(
                    Window.unboundedPreceding, frame_end
                )
            )
            for side, direction in (("below", asc), ("above", desc))
            for column in columns
        }

    fill_cols = {
        f"{column}_{side}": col(column)
        for side in ("below", "above")
        for column in columns
    }
    partitioned = _assign_range_partitions(df, [order_by], by)[0].withColumns(fill_cols)
    boundary_values = partitioned.groupBy("_group", "_slice").agg(
        *(
            agg_func(column, when(col(column).isNotNull(), col(order_by))).alias(
                f"{column}_{side}"
            )
            for side, agg_func in (("below", max_by), ("above", min_by))
            for column in columns
        )
    )
    carryover = boundary_values.withColumns(
        build_fill_exprs(Window.partitionBy("_group"), "_slice", -1)
    )
    return (
        partitioned.withColumns(
            build_fill_exprs(Window.partitionBy("_group", "_slice"), order_by, 0)
        )
        .join(
            carryover.select("_group", "_slice", struct(*fill_cols).alias("_outside")),
            ["_group", "_slice"],
        )
        .withColumns({name: coalesce(name, f"_outside.{name}") for name in fill_cols})
        .drop("_group", "_slice", "_outside")
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in the column ``rank``."""
    if count > _MAP_SIDE_LIMIT:
        ranked = with_rank(df, rank, order_by, by)
    else:
        ranked = df.withColumn(
            rank, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    return ranked.filter(col(rank) <= count)


def uniform_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows (or all) without replacement, based only on the unique ``key`` and the seed."""
    return df.orderBy(random_sort_key(key, seed=seed), key).limit(size)


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Range-partition the rows. Return them with ``_group`` and ``_slice`` (partition ID), and the partition count."""
    partitioned = df.repartitionByRange(*by, *order_by)
    with_keys = partitioned.withColumns(
        {"_group": _group_key(by), "_slice": spark_partition_id()}
    )
    checkpointed, metrics = checkpoint_with_metrics(with_keys, last=F.max("_slice"))
    return checkpointed, (metrics["last"] or 0) + 1


def _group_key(by: Sequence[str]) -> Column:
    """Combine the group columns into a single null-safe join key."""
    return struct(*by) if by else lit(0)
