"""Audit how corpus filters overlap and what each one removes under every filter order.

The filters are evaluated once, producing a failure bitmask per document. The metrics for every order are derived from
the document counts per bitmask, so the cost doesn't depend on the number of orders.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_get,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from datalathe.functions.columns import array_literal, as_column
from datalathe.functions.hashing import random_bucket
from datalathe.llm.frames import optional_text, shuffle_cleanup
from datalathe.operators.joins import lookup_join
from datalathe.runtime import scratch_table, default_partition_count

# More filters have too many permutations to enumerate: eight produce 322,560 steps.
MAX_FILTERS = 7
# Salting of skewed duplicate groups: the bytes needed before adding another salt, and the maximum salts per task.
BYTES_PER_SALT, SALTS_PER_TASK = 1 << 16, 4
_ROW_BYTES = 64
_DOCUMENT = ["doc_id", "hash", "part"]


@dataclass(frozen=True)
class FilterAudit:
    """Results per ``doc_id``: its ``part``, ``rows`` count and ``failed`` bitmask, where bit i is for ``names[i]``."""

    documents: DataFrame
    names: Sequence[str]

    def failures(self) -> DataFrame:
        """Return the documents that fail any filter, with the failed filter names in ``filters``."""
        failed_filters = F.filter(
            array_literal(self.names, "string"),
            lambda _, bit: bit_get("failed", bit) == 1,
        )
        return self.documents.filter("failed != 0").select(
            "doc_id", "part", failed_filters.alias("filters"), "rows"
        )

    def combinations(
        self,
        labels: DataFrame | None = None,
        categories: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Count ``documents`` by ``part`` and ``failed`` bitmask, with counts for any ``categories`` in ``watched``.

        A document is in a category if any of its rows in ``labels`` (doc_id, ...) meets that category's condition.
        """
        df = self.documents
        category_names = list(categories or {})
        if category_names:
            flags = struct(
                *(bool_or(categories[name]).alias(name) for name in category_names)
            ).alias("is")
            df = lookup_join(df, labels.groupBy("doc_id").agg(flags), ["doc_id"])
        counts = (
            F.sum(when(col("is")[name], col("rows")).otherwise(0)).alias(name)
            for name in category_names
        )
        category_counts = [struct(*counts).alias("watched")] if category_names else []
        return df.groupBy("part", "failed").agg(
            F.sum("rows").alias("documents"), *category_counts
        )

    def steps(
        self,
        labels: DataFrame | None = None,
        categories: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter``, including zeros.

        Each row counts the documents ``kept`` after the step and ``removed`` by it, those that fail its filter but were
        already removed (``redundant``), and those that fail only this filter (``unique_fails``). ``<category>_lost``
        counts the removed documents in each of the ``categories``. ``shapley`` sums the filter's removals over all
        orders; divide it by the number of orders to get the filter's Shapley value.
        """
        steps = []
        for order in permutations(self.names):
            bits = [1 << self.names.index(name) for name in order]
            for step, (name, bit, prior_mask) in enumerate(
                zip(order, bits, accumulate(bits, initial=0)), 1
            ):
                steps.append(
                    {
                        "filter_order": order,
                        "step": step,
                        "filter": name,
                        "bit": bit,
                        "before": prior_mask,
                    }
                )
        step_type = "struct<filter_order array<string>, step int, filter string, bit int, before int>"
        exploded_df = self.combinations(labels, categories).select(
            "*", inline(array_literal(steps, step_type))
        )

        def sum_if(
            name: str, condition: str, count: Column = col("documents")
        ) -> Column:
            return F.sum(when(expr(condition), count).otherwise(0)).alias(name)

        is_removed = "failed & (before | bit) = bit"
        # Each of a document's failed filters is the first to reject it in the same number of orders.
        orders_per_filter = expr(
            f"{math.factorial(len(self.names))} div bit_count(failed)"
        )
        return exploded_df.groupBy("part", "filter_order", "step", "filter").agg(
            sum_if("kept", "failed & (before | bit) = 0"),
            sum_if("removed", is_removed),
            sum_if("redundant", "failed & bit != 0 AND failed & before != 0"),
            sum_if("unique_fails", "failed = bit"),
            *(
                sum_if(f"{category}_lost", is_removed, col("watched")[category])
                for category in categories or {}
            ),
            sum_if(
                "shapley", "failed & bit != 0", col("documents") * orders_per_filter
            ),
        )


def audit_filters(
    docs: DataFrame,
    rules: Mapping[str, Column],
    duplicate_filter: str = "duplicate",
    part: str = "lang",
) -> FilterAudit:
    """Evaluate each document (doc_id, text) against ``rules``, which are true on failure, and a duplicate filter.

    A document fails ``duplicate_filter`` if one with a smaller id has the same text, in any part and whether or not
    other filters remove it. ``part`` names the column used to group the results.

    A null text and a null or missing part are treated as empty. A rule that evaluates to null passes. Identical rows
    are all counted, but are not flagged as duplicates of each other because neither id is smaller; likewise, a null id
    never compares smaller or larger. Rows with the same id, text and part share one result. Very long texts are
    compared in full. Columns that no rule reads are ignored, and empty input produces no rows.
    """
    names = [*rules, duplicate_filter]
    if len(set(names)) != len(names) or len(names) > MAX_FILTERS:
        raise ValueError(
            f"give at most {MAX_FILTERS} filters with different names, got {names}"
        )
    part_column = coalesce(optional_text(docs, part), lit("")).alias("part")
    key_columns = as_column("doc_id"), text_hash().alias("hash"), part_column
    failure_bits = (
        coalesce(rule, lit(False)).cast("int") * (1 << bit)
        for bit, rule in enumerate(rules.values())
    )
    size = octet_length(_text_or_empty()).alias("size")
    evaluated_df = scratch_table(
        docs.select(*key_columns, sum(failure_bits, lit(0)).alias("failed"), size)
    )

    duplicates_df = _find_duplicate_rows(
        docs.select(*key_columns, _text_or_empty()), evaluated_df
    )
    flags_df = evaluated_df.select(*_DOCUMENT, "failed", lit(1).alias("rows"))
    flags_df = flags_df.union(
        duplicates_df.select(*_DOCUMENT, lit(1 << len(rules)), lit(0))
    )
    combined_df = flags_df.groupBy(*_DOCUMENT).agg(
        bit_or("failed").alias("failed"), F.sum("rows").alias("rows")
    )
    with shuffle_cleanup(docs.sparkSession):
        return FilterAudit(scratch_table(combined_df.drop("hash")), names)


def standard_rules(
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capitals_percent: int = 3,
    symbols: str = "[#$%&*|]",
) -> dict[str, Column]:
    """Build four common ``text`` rules: too few words, too few distinct words, too many capitals, banned symbols."""
    text = _text_or_empty()
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    n_words = F.size(words).cast("long")
    n_distinct = F.size(array_distinct(words)).cast("long")
    n_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "short": n_words < min_words,
        "repetitive": 100 * n_distinct < min_distinct_percent * n_words,
        "capitals": 100 * n_capitals > max_capitals_percent * length(text).cast("long"),
        "symbols": text.rlike(symbols),
    }


def text_hash() -> Column:
    """Hash ``text`` into a join key for duplicate detection. A collision only costs an extra comparison."""
    return xxhash64(_text_or_empty())


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def _find_duplicate_rows(texts_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
    """Return the rows that have the same hash and text as a row with a smaller id.

    Only texts with a repeated hash are compared, each against its lowest-id copy, which avoids an all-pairs join within
    a group. Large groups are salted to reduce skew, and the lowest-id copy is replicated to every salt.
    """
    max_salts = lit(SALTS_PER_TASK * default_partition_count(texts_df.sparkSession))
    n_salts = least(
        ceil(F.sum(col("size") + _ROW_BYTES) / BYTES_PER_SALT), F.count("*"), max_salts
    )
    groups_df = evaluated_df.groupBy("hash").agg(
        F.count("*").alias("rows"), n_salts.alias("salts")
    )
    with shuffle_cleanup(texts_df.sparkSession):
        candidates_df = scratch_table(
            lookup_join(
                texts_df, groups_df.filter("rows > 1").drop("rows"), ["hash"], "inner"
            )
        )
    canonical_df = candidates_df.groupBy("hash", "salts", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    earlier_df = canonical_df.withColumn(
        "salt", expr("explode(sequence(0, salts - 1))")
    ).alias("earlier")
    # Include the file row index so that rows sharing an id are also spread across salts.
    salt = random_bucket("doc_id", col("_metadata.row_index"), buckets=col("salts"))
    later_df = candidates_df.withColumn("salt", salt).alias("later")
    keys_match = " AND ".join(
        f"earlier.{name} = later.{name}" for name in ("hash", "salt", "text")
    )
    return later_df.join(
        earlier_df, expr(f"{keys_match} AND earlier.doc_id < later.doc_id"), "left_semi"
    )
