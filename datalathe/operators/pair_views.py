"""Pairwise column statistics: joint counts, quartiles of one column grouped by the other, and correlations.

Computing exact quartiles naively would sort every value once per other column. Instead, a first pass counts the values
in narrow ranges to locate the few ranges that contain each quartile, and a second pass sorts only those.
"""

import math
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from datalathe.functions.columns import array_literal, as_column
from datalathe.functions.numeric import is_finite
from datalathe.operators.binning import spans
from datalathe.operators.correlation import correlations
from datalathe.operators.joins import lookup_join
from datalathe.operators.ordering import top_per_group
from datalathe.operators.profiling import numeric_columns
from datalathe.operators.quantiles import QUARTILES, named_quantiles, value_distribution
from datalathe.runtime import checkpoint

NUM_BINS = 10
RANGES = 100
_VIEW_KEYS = ["a", "b", "slot"]


def pair_views(df: DataFrame) -> DataFrame:
    """Return one row per ordered column pair and non-empty bin (``slot``) of the first column.

    Only rows with both values present are counted. Numeric columns use ten equal-width bins, and non-finite values are
    treated as missing. Other columns are cast to string and treated as categorical: the ten most frequent values each
    get a bin with that ``label``, and the rest share bin 0. ``slot_counts`` breaks down the ``n`` rows by the second
    column's bins, indexed from 0. That column's exact quartiles within the bin, and the pair's ``pearson`` and
    ``spearman`` correlations, are null for categorical columns.
    """
    columns = df.columns
    numeric_cols = numeric_columns(df)
    finite_exprs = {
        name: when(is_finite(name), as_column(name).cast("double"))
        for name in numeric_cols
    }
    value_exprs = (
        finite_exprs.get(name, as_column(name).cast("string")) for name in columns
    )
    cleaned = df.select(*(expr.alias(f"c{i}") for i, expr in enumerate(value_exprs)))
    labels = _top_categories(cleaned)
    pairs = (
        checkpoint(_cells(cleaned, labels))
        .select("cells", posexplode("cells.slot").alias("a", "slot"))
        .select("a", "slot", posexplode("cells").alias("b", "cell"))
        .selectExpr(*_VIEW_KEYS, "cell.slot AS slot_b", "cell.range", "cell.value")
        .filter("a != b AND slot IS NOT NULL AND slot_b IS NOT NULL")
    )
    counts = checkpoint(
        pairs.groupBy(*_VIEW_KEYS, "slot_b", "range").agg(count("*").alias("rows"))
    )
    bin_counts = (
        F.expr(f"sum(if(slot_b = {bin_id}, rows, 0))") for bin_id in range(NUM_BINS + 1)
    )
    stats = counts.groupBy(*_VIEW_KEYS).agg(
        F.sum("rows").alias("n"), array(*bin_counts).alias("slot_counts")
    )
    stats = stats.join(_quartiles(pairs, counts), _VIEW_KEYS, "left").join(
        _correlations(cleaned), ["a", "b"], "left"
    )
    column_names = array_literal(columns, "string")
    return stats.select(
        column_names[col("a")].alias("column_a"),
        column_names[col("b")].alias("column_b"),
        "slot",
        get(array_literal(labels, "array<string>")[col("a")], col("slot") - 1).alias(
            "label"
        ),
        "n",
        "slot_counts",
        *QUARTILES,
        "pearson",
        "spearman",
    )


def _top_categories(df: DataFrame) -> list[list[str]]:
    """Return each column's most frequent strings, breaking ties by code point. Numeric columns get an empty list."""
    string_exprs = (
        col(name) if dtype == "string" else lit(None).cast("string")
        for name, dtype in df.dtypes
    )
    counts = (
        df.select(posexplode(array(*string_exprs)))
        .dropna()
        .groupBy("pos", "col")
        .count()
    )
    labels = [[] for _ in df.columns]
    top_rows = top_per_group(
        counts, ["pos"], [desc("count"), "col"], NUM_BINS
    ).collect()
    for row in sorted(top_rows, key=lambda row: row.rank):
        labels[row.pos].append(row.col)
    return labels


def _cells(df: DataFrame, labels: list[list[str]]) -> DataFrame:
    """Encode each row as an array of structs: the bin (``slot``) and, if numeric, the ``value`` and its ``range``."""
    numeric_cols = numeric_columns(df)
    bucketed = df
    cells = []
    extents = dict(zip(numeric_cols, spans(df, *numeric_cols))) if numeric_cols else {}
    if numeric_cols:
        quantiles = df.approxQuantile(
            numeric_cols, [step / RANGES for step in range(1, RANGES)], 0.3 / RANGES
        )
        splits = [
            sorted({-math.inf, 0.0, *col_quantiles, math.inf})
            for col_quantiles in quantiles
        ]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=numeric_cols,
            outputCols=[f"{c}_range" for c in numeric_cols],
        )
        bucketed = bucketizer.transform(df)
    for name, categories in zip(df.columns, labels):
        if name in numeric_cols:
            fields = extents[name].bin(name, NUM_BINS), col(f"{name}_range"), col(name)
        else:
            fields = (
                array_position(array_literal(categories, "string"), col(name)),
                lit(None),
                lit(None),
            )
        cells.append(struct(*fields).cast("STRUCT<slot INT, range INT, value DOUBLE>"))
    return bucketed.select(array(*cells).alias("cells"))


def _quartiles(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_VIEW_KEYS)
    range_sizes = (
        counts.filter("range IS NOT NULL")
        .groupBy(*_VIEW_KEYS, "range")
        .agg(F.sum("rows").alias("size"))
    )
    range_offsets = range_sizes.withColumns(
        {
            "below": F.sum("size").over(window.orderBy("range")) - col("size"),
            "total": F.sum("size").over(window),
        }
    )
    predicates = (
        f"(total - 1) * {level}D BETWEEN below - 1 AND below + size"
        for level in QUARTILES.values()
    )
    candidates = lookup_join(
        pairs,
        range_offsets.filter(" OR ".join(predicates)),
        [*_VIEW_KEYS, "range"],
        "inner",
    )
    ranked = value_distribution(
        candidates, "value", [*_VIEW_KEYS, "range", "below", "total"]
    )
    ranked = ranked.withColumns(
        {"n_before": col("n_before") + col("below"), "n_total": col("total")}
    )
    return ranked.groupBy(*_VIEW_KEYS).agg(*named_quantiles(QUARTILES))


def _correlations(df: DataFrame) -> DataFrame:
    """Return correlations between numeric columns, keyed by column indices ``a`` and ``b`` in both orders."""
    pairs = list(combinations(numeric_columns(df), 2))
    if not pairs:
        return df.limit(0).selectExpr(
            "0 AS a", "0 AS b", "0D AS pearson", "0D AS spearman"
        )
    a = "int(substr(column_a, 2))"
    b = "int(substr(column_b, 2))"
    return correlations(df, pairs).selectExpr(
        f"stack(2, {a}, {b}, {b}, {a}) AS (a, b)", "pearson", "spearman"
    )
