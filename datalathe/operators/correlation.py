"""Pearson and Spearman correlation over pairwise-complete rows."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    covar_pop,
    first,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from datalathe.functions.columns import ColumnOrName, array_literal, as_column
from datalathe.operators.joins import Lookup, broadcast_limit, lookup_join
from datalathe.operators.ordering import with_running_totals
from datalathe.operators.quantiles import mean_rank
from datalathe.runtime import checkpoint, create_literal_table, default_partition_count

# Per-row overhead of a broadcast rank table, excluding the ranks themselves.
_RANK_ROW_BYTES = 56


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate complete pairs into Pearson's r. Null for a constant column, where ``corr`` would divide by zero."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def correlations(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    row_sets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` for each column pair within each named row set.

    NaN is treated as null, and ties get their average rank. Each pair is ranked over its own complete rows, but each
    column is sorted only once: its distinct values carry one count per slot, a (row set, paired column) combination.
    """
    row_sets = row_sets or {"all": lit(True)}
    columns = sorted({name for pair in pairs for name in pair})
    cases = list(product(row_sets, pairs))
    slots = {key: index for index, key in enumerate(product(row_sets, columns))}
    values = {
        name: nanvl(as_column(name).cast("double"), lit(None)) for name in columns
    }
    values_df = checkpoint(
        df.select(
            monotonically_increasing_id().alias("row_id"),
            array(*values.values()).alias("values"),
            array(
                *(
                    row_sets[row_set] & values[name].isNotNull()
                    for row_set, name in slots
                )
            ).alias("counts_for"),
        )
    )

    # For each case: the indices of its two columns, then the slot that holds each column's rank for this pair.
    case_indices = [
        [columns.index(a), columns.index(b), slots[row_set, b], slots[row_set, a]]
        for row_set, (a, b) in cases
    ]
    stats_df = (
        _with_ranks(values_df, len(columns), len(slots))
        .select(
            "*",
            posexplode(array_literal(case_indices, "array<int>")).alias(
                "case_no", "at"
            ),
        )
        .filter("counts_for[at[2]] AND counts_for[at[3]]")
        .selectExpr(
            "case_no",
            "values[at[0]] AS x",
            "values[at[1]] AS y",
            "ranks[at[0]][at[2]] AS x_rank",
            "ranks[at[1]][at[3]] AS y_rank",
        )
        .groupBy("case_no")
        .agg(
            F.count("*").alias("n"),
            pearson("x", "y").alias("pearson"),
            pearson("x_rank", "y_rank").alias("spearman"),
        )
    )
    cases_df = create_literal_table(
        df.sparkSession,
        [(case_no, row_set, *pair) for case_no, (row_set, pair) in enumerate(cases)],
        "case_no INT, row_set STRING, column_a STRING, column_b STRING",
    )
    return cases_df.join(stats_df, "case_no", "left").fillna({"n": 0}).drop("case_no")


def _with_ranks(df: DataFrame, num_columns: int, num_slots: int) -> DataFrame:
    """Add ``ranks``, which holds the rank of each of the row's values in every slot.

    Low-cardinality columns use a broadcast lookup. Only the values of high-cardinality columns are shuffled.
    """
    exploded_df = df.select(
        "row_id", "counts_for", posexplode("values").alias("column_no", "value")
    )
    exploded_df = exploded_df.filter("value IS NOT NULL")
    rank_lookup = Lookup(_value_ranks(exploded_df, num_slots), ["column_no", "value"])
    high_cardinality_cols = _high_cardinality_columns(rank_lookup, num_slots)
    broadcast_ranks_df = rank_lookup.table
    if high_cardinality_cols:
        is_high_cardinality = col("column_no").isin(high_cardinality_cols)
        broadcast_ranks_df = checkpoint(rank_lookup.table.filter(~is_high_cardinality))
        df = _with_rank_map(
            df, rank_lookup.attach_to(exploded_df.filter(is_high_cardinality), "inner")
        )
    rank_cols = []
    for column_no in range(num_columns):
        if column_no in high_cardinality_cols:
            rank_cols.append(col("gathered")[column_no])
        else:
            lookup_df = broadcast_ranks_df.filter(col("column_no") == column_no)
            lookup_df = lookup_df.select(
                _value_key(col("value")).alias("key"),
                col("ranks").alias(f"ranks{column_no}"),
            )
            df = lookup_join(
                df.withColumn("key", _value_key(col("values")[column_no])),
                lookup_df,
                ["key"],
            )
            rank_cols.append(col(f"ranks{column_no}"))
    return df.select("values", "counts_for", array(*rank_cols).alias("ranks"))


def _value_ranks(exploded_df: DataFrame, num_slots: int) -> DataFrame:
    """Return each column's distinct values with their ``ranks`` among the rows included in each slot."""
    slot_filters = {f"n{slot}": col("counts_for")[slot] for slot in range(num_slots)}
    counts_df = exploded_df.groupBy("column_no", "value").agg(
        *(count_if(condition).alias(name) for name, condition in slot_filters.items())
    )
    totals_df = with_running_totals(
        counts_df, ["value"], list(slot_filters), ["column_no"]
    )
    return totals_df.select(
        "column_no", "value", array(*map(mean_rank, slot_filters)).alias("ranks")
    )


def _high_cardinality_columns(rank_lookup: Lookup, num_slots: int) -> list[int]:
    """Return the highest-cardinality columns to exclude so that the remaining ranks fit the broadcast limit."""
    if rank_lookup.fits_broadcast:
        return []
    max_rows = broadcast_limit(rank_lookup.table.sparkSession) // (
        _RANK_ROW_BYTES + 8 * num_slots
    )
    cardinalities = sorted(
        (count, column_no)
        for column_no, count in rank_lookup.table.groupBy("column_no").count().collect()
    )
    running_totals = accumulate(count for count, _ in cardinalities)
    return [
        column_no
        for (_, column_no), total in zip(cardinalities, running_totals)
        if total > max_rows
    ]


def _with_rank_map(df: DataFrame, ranked_values_df: DataFrame) -> DataFrame:
    """Add ``gathered``, a map from column index to ranks. A single aggregation avoids the sorts a join would need."""
    entries_df = ranked_values_df.select(
        "row_id", struct("column_no", "ranks").alias("cell")
    )
    combined_df = df.unionByName(entries_df, allowMissingColumns=True).repartition(
        default_partition_count(df.sparkSession), "row_id"
    )
    return combined_df.groupBy("row_id").agg(
        *(
            first(name, ignorenulls=True).alias(name)
            for name in ("values", "counts_for")
        ),
        map_from_entries(collect_list("cell")).alias("gathered"),
    )


def _value_key(value: Column) -> Column:
    """Hash a double to an integer join key, since Spark reserves a full memory page to broadcast any other key type.

    xxHash64 is one-to-one on a single 64-bit value, so distinct values never collide.
    """
    return when(value.isNotNull(), xxhash64(value))
