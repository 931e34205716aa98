"""Exact Jaccard similarity joins using prefix filtering and verification.

Tokens are globally ordered by ascending frequency. Two sets with enough overlap must have their first shared token
early in that order (Chaudhuri et al. 2006; Xiao et al. 2008), so only these prefix tokens are used as join keys, or
*signatures*. The prefix of a short record often includes a frequent token such as a brand or category, which would make
the join quadratic. A signature that generates too many pairs is therefore extended with the next shared token. Neither
step introduces false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from datalathe.functions.columns import (
    as_column,
    require_columns,
    select_without_pushdown,
)
from datalathe.functions.hashing import random_bucket
from datalathe.functions.text import jaccard, word_set
from datalathe.operators.joins import (
    Lookup,
    lookup_join,
    make_join_key_encoder,
    tiled_join,
)
from datalathe.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    default_partition_count,
)

MAX_SIGNATURE_TOKENS = 4
# A signature is a hot key if it has more pairs or entries than this. A hot signature is extended if it has more than
# PAIRS_PER_ENTRY pairs per entry the extension would create. Otherwise it is handled by a tiled join.
CROWDED_PAIRS = 20_000
PAIRS_PER_ENTRY = 2
# Set pairs are expanded to record pairs without tiling if no token set has more records than this.
PLAIN_COPIES = 100
ESTIMATE_SAMPLE = 250_000
_FLOAT_SLACK = 1e-9


def token_sets(records: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """Return each record's unique ``id`` and the sorted, distinct words in ``columns`` as ``tokens``."""
    require_columns(records, [id_column, *columns])
    return select_without_pushdown(
        records, as_column(id_column).alias("id"), word_set(*columns).alias("tokens")
    )


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return all left-right record pairs with a Jaccard similarity of at least ``threshold``.

    Both inputs come from :func:`token_sets`. The result has ``id1``, ``id2``, ``tokens1``, ``tokens2`` and ``jaccard``.
    """
    set_pairs, sets, most_copies = _similar_sets(left, right, threshold)
    return _expand_to_record_pairs(set_pairs, sets, left, right, most_copies).drop(
        "key1", "key2"
    )


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Like :func:`jaccard_join`, but return one row per pair of token sets with its ``record_pairs`` count.

    Use this to compute counts and scores without expanding duplicate records into individual pairs.
    """
    return _similar_sets(left, right, threshold)[0]


def jaccard_self_join(records: DataFrame, threshold: float) -> DataFrame:
    """Return all record pairs within one :func:`token_sets` table that meet the threshold, with ``id1 < id2``."""
    sets, most_copies = _distinct_sets(
        records.select(lit(0).alias("side"), "tokens"), threshold
    )
    candidates = _candidate_sets(sets, threshold, two_sided=False)
    exact_matches = sets.filter("copies > 1").selectExpr(
        "tokens AS tokens1", "tokens AS tokens2", "1d AS jaccard"
    )
    set_pairs = (
        _verified(candidates, sets, threshold)
        .drop("record_pairs")
        .unionByName(exact_matches)
    )
    pairs = _expand_to_record_pairs(
        set_pairs, sets, records, records, most_copies
    ).filter("id1 < id2 OR key1 != key2")
    return pairs.selectExpr(
        "least(id1, id2) AS id1",
        "greatest(id1, id2) AS id2",
        "if(id1 < id2, tokens1, tokens2) AS tokens1",
        "if(id1 < id2, tokens2, tokens1) AS tokens2",
        "jaccard",
    )


def token_sharing_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct pairs that share a token, with both token sets. Frequent tokens make the output quadratic."""
    left_postings = left.selectExpr(
        "id AS id1", "tokens AS tokens1", "explode(tokens) AS token"
    )
    right_postings = right.selectExpr(
        "id AS id2", "tokens AS tokens2", "explode(tokens) AS token"
    )
    joined = tiled_join(left_postings, right_postings, ["token"], ids=("id1", "id2"))
    return joined.filter("token = array_min(array_intersect(tokens1, tokens2))").select(
        "id1", "id2", "tokens1", "tokens2"
    )


def count_token_sharing_pairs(
    left: DataFrame, right: DataFrame, sample_size: int = ESTIMATE_SAMPLE
) -> int:
    """Estimate the row count of :func:`token_sharing_pairs` without materialising it.

    Uses the union estimator of Karp and Luby (1983). Token frequencies give the exact number of matches in a join on
    token. A pair that shares k tokens matches k times, so the result is the match count times the mean of 1 / k. The
    mean is exact for up to ``sample_size`` matches. Beyond that it is estimated from a uniform sample of that size,
    with a relative error well below 1%.
    """
    left_postings = left.selectExpr("id AS id1", "explode(tokens) AS token")
    right_postings = right.selectExpr("id AS id2", "explode(tokens) AS token")
    tokens = left_postings.select("token", lit(True).alias("is_left")).union(
        right_postings.select("token", lit(False))
    )
    match_counts = tokens.groupBy("token").agg(
        expr("double(count_if(is_left)) * count_if(NOT is_left) AS meetings")
    )
    shared_tokens = Lookup(match_counts.filter("meetings > 0"), ["token"])
    total_matches = shared_tokens.table.agg(F.sum("meetings")).first()[0]
    if not total_matches:
        return 0
    num_buckets = ceil(lit(total_matches / sample_size))

    def assign_buckets(postings: DataFrame, id_column: str, seed: int) -> DataFrame:
        bucket = random_bucket("token", id_column, buckets=num_buckets, seed=seed)
        return shared_tokens.attach_to(postings, "left_semi").withColumn("lot", bucket)

    sampled = (
        assign_buckets(left_postings, "id1", seed=1)
        .join(
            assign_buckets(right_postings, "id2", seed=2).hint("merge"),
            ["token", "lot"],
        )
        .join(left.selectExpr("id AS id1", "tokens AS tokens1"), "id1")
        .join(right.selectExpr("id AS id2", "tokens AS tokens2"), "id2")
    )
    return round(
        total_matches
        * sampled.agg(expr("avg(1 / size(array_intersect(tokens1, tokens2)))")).first()[
            0
        ]
    )


def _similar_sets(
    left: DataFrame, right: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame, int]:
    """Return the set pairs that meet the threshold, followed by the results of :func:`_distinct_sets`."""
    records = left.select(lit(0).alias("side"), "tokens").union(
        right.select(lit(1), "tokens")
    )
    sets, most_copies = _distinct_sets(records, threshold)
    return (
        _verified(_candidate_sets(sets, threshold, two_sided=True), sets, threshold),
        sets,
        most_copies,
    )


def _distinct_sets(records: DataFrame, threshold: float) -> tuple[DataFrame, int]:
    """Deduplicate each side's non-empty token sets and return them with the maximum record count of any set."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], got {threshold}")
    set_counts = (
        records.filter("size(tokens) > 0")
        .groupBy("side", "tokens")
        .agg(count("*").alias("copies"))
    )
    sets, metrics = checkpoint_with_metrics(
        set_counts.withColumn("set_id", monotonically_increasing_id()),
        most_copies=F.max("copies"),
    )
    return sets, metrics["most_copies"] or 0


def _candidate_sets(sets: DataFrame, threshold: float, two_sided: bool) -> DataFrame:
    """Return the distinct (``set1``, ``set2``) pairs that share a signature and could reach the required overlap."""
    entries, needs_tiling = _signature_entries(
        _shared_tokens(sets, two_sided), threshold, two_sided
    )
    num_partitions = default_partition_count(sets.sparkSession)
    large, small = (
        df.repartition(num_partitions, "signature")
        for df in _split_entries_by_role(entries.filter("NOT is_crowded"))
    )
    joined = large.join(small.hint("merge"), "signature")
    if needs_tiling:
        large, small = _split_entries_by_role(checkpoint(entries.filter("is_crowded")))
        joined = joined.unionByName(
            tiled_join(
                large, small, ["signature"], ids=("large_set_id", "small_set_id")
            )
        )
    min_overlap = _ceil_to_positive_int(
        expr("large_size + small_size") * threshold / (1 + threshold)
    )
    is_ordered_by_size = expr(
        "small_size < large_size OR (small_size = large_size AND small_set_id < large_set_id)"
    )
    return (
        joined.filter(
            is_ordered_by_size & (least("large_reach", "small_reach") >= min_overlap)
        )
        .selectExpr(
            "if(small_side = 0, small_set_id, large_set_id) AS set1",
            "if(small_side = 0, large_set_id, small_set_id) AS set2",
        )
        .distinct()
    )


def _split_entries_by_role(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries by role (the larger or smaller set of a pair) and prefix their column names with that role."""

    def select_role(role: str, condition: str) -> DataFrame:
        columns = (
            f"{column} AS {role}_{column}"
            for column in ("set_id", "side", "size", "reach")
        )
        return entries.filter(condition).selectExpr("signature", *columns)

    return select_role("large", "NOT is_small"), select_role("small", "is_small")


def _shared_tokens(sets: DataFrame, two_sided: bool) -> DataFrame:
    """Return the hashes of each set's tokens that also occur in a potential match, ordered by ascending frequency.

    The last ``common`` tokens are frequent enough to produce a hot signature, given that a set has at most one entry
    per signature and role. Hash collisions can only add candidates, which are then verified on the original tokens.
    """
    postings = sets.selectExpr(
        "set_id", "side", "size(tokens) AS size", "explode(tokens) AS token"
    )
    postings = postings.withColumn("token", xxhash64("token"))
    frequencies = postings.groupBy("token").agg(
        count("*").alias("frequency"),
        (F.min("side") < F.max("side") if two_sided else count("*") > 1).alias(
            "is_shared"
        ),
    )
    shared_postings = lookup_join(
        postings, frequencies.filter("is_shared").drop("is_shared"), ["token"], "inner"
    )
    sorted_tokens = sort_array(collect_list(struct("frequency", "token")))["token"]
    num_frequent = count_if(
        expr("greatest(pow(frequency, 2), 2 * frequency)") > CROWDED_PAIRS
    ).alias("common")
    return checkpoint(
        shared_postings.groupBy("set_id", "side", "size").agg(
            sorted_tokens.alias("shared"), num_frequent
        )
    )


def _signature_entries(
    ordered_sets: DataFrame, threshold: float, two_sided: bool
) -> tuple[DataFrame, bool]:
    """Return each set's signature entries, with hot signatures flagged as ``is_crowded``, and whether any were hot.

    A set has entries for both roles: the smaller and the larger set of a pair. ``need`` is the minimum overlap for any
    match in that role, ``remaining`` is the number of tokens after the signature's last token, and ``reach`` is the
    upper bound on the overlap.
    """
    is_small = col("is_small")
    size = col("size")
    side = col("side")
    # Seed signatures with the smaller set's side so that a two-sided join never matches sets from the same side.
    small_side = when(is_small, side).otherwise(1 - side) if two_sided else side
    to_extend = ordered_sets.withColumn(
        "is_small", explode(lit([True, False]))
    ).withColumns(
        {
            "need": _ceil_to_positive_int(
                size
                * when(is_small, 2 * threshold / (1 + threshold)).otherwise(threshold)
            ),
            "signature": small_side.cast("bigint"),
            "remaining": F.size("shared"),
            "siblings": lit(1.0),
        }
    )
    # Rare tokens can't produce hot signatures, so skip hot key detection for sets whose prefix has only rare tokens.
    has_rare_prefix = col("remaining") - _count_signature_extensions(0) >= col("common")
    results = [
        _extend_signatures(to_extend.filter(has_rare_prefix), 1)
        .withColumn("is_crowded", lit(False))
        .drop("shared")
    ]
    to_extend = to_extend.filter(~has_rare_prefix)
    for length in range(1, MAX_SIGNATURE_TOKENS + 1):
        entries = _extend_signatures(to_extend, length)
        hot_signatures = _find_hot_signatures(entries, length)
        if not hot_signatures.row_count:
            results.append(entries.withColumn("is_crowded", lit(False)).drop("shared"))
            break
        if hot_signatures.fits_broadcast:
            flagged = hot_signatures.attach_to(entries)
            to_extend = flagged.filter("extend")
        else:
            # This join shuffles the entries, so drop the token arrays first and join them back afterwards.
            flagged = checkpoint(hot_signatures.attach_to(entries.drop("shared")))
            to_extend = flagged.filter("extend").join(
                ordered_sets.select("set_id", "shared"), "set_id"
            )
        # The signature may already cover the required overlap, so very small sets also keep their unextended entries.
        retained = flagged.filter(f"extend IS NOT TRUE OR need <= {length}")
        results.append(
            retained.withColumn("is_crowded", col("extend").isNotNull()).drop(
                "extend", "shared"
            )
        )
        if hot_signatures.table.filter("extend").isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, results),
        length > 1 or hot_signatures.row_count > 0,
    )


def _count_signature_extensions(length: int) -> Column:
    """Count the ways to extend a signature of ``length`` tokens so that the required overlap is still reachable."""
    return greatest(
        col("remaining") - greatest(col("need") - length - 1, lit(0)), lit(0)
    )


def _extend_signatures(entries: DataFrame, length: int) -> DataFrame:
    """Extend each entry's signature to ``length`` tokens, producing one row per possible next token."""
    num_extensions = _count_signature_extensions(length - 1)
    next_tokens = F.slice(
        "shared", F.size("shared") - col("remaining") + 1, num_extensions
    )
    remaining = col("remaining") - col("skipped") - 1
    return entries.select(
        "*", posexplode(next_tokens).alias("skipped", "token")
    ).select(
        "set_id",
        "side",
        "size",
        "shared",
        "common",
        "is_small",
        "need",
        xxhash64("signature", "token").alias("signature"),
        remaining.alias("remaining"),
        (remaining + length).alias("reach"),
        (col("siblings") * num_extensions).alias("siblings"),
    )


def _find_hot_signatures(entries: DataFrame, length: int) -> Lookup:
    """Return the hot signatures, with ``extend`` set for those that are cheaper to extend than to join on.

    Each entry's extension cost is weighted by its ``siblings`` count, which prevents a combinatorial explosion on
    groups of long, near-duplicate sets.
    """
    ends_in_frequent_token = col("remaining") < col("common")
    costs = (
        entries.filter(ends_in_frequent_token)
        .groupBy("signature")
        .agg(
            count("*").alias("entries"),
            expr("double(count_if(is_small)) * count_if(NOT is_small) AS pairs"),
            F.sum(col("siblings") * _count_signature_extensions(length)).alias(
                "new_entries"
            ),
        )
    )
    should_extend = lit(length < MAX_SIGNATURE_TOKENS) & (
        col("pairs") > PAIRS_PER_ENTRY * col("new_entries")
    )
    hot_signatures = costs.filter(greatest("pairs", "entries") > CROWDED_PAIRS)
    return Lookup(
        hot_signatures.select("signature", should_extend.alias("extend")), ["signature"]
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    sets_by_id = Lookup(
        sets.select(col("set_id").alias("set"), "tokens", "copies"), ["set"]
    )
    set_pairs = sets_by_id.attach_to_pairs(candidates).withColumn(
        "record_pairs", expr("copies1 * copies2")
    )
    scored = set_pairs.select(
        "tokens1",
        "tokens2",
        jaccard("tokens1", "tokens2").alias("jaccard"),
        "record_pairs",
    )
    return scored.filter(col("jaccard") >= threshold)


def _expand_to_record_pairs(
    set_pairs: DataFrame,
    sets: DataFrame,
    left: DataFrame,
    right: DataFrame,
    most_copies: int,
) -> DataFrame:
    """Expand each pair of token sets into all of its record pairs, including the compact join keys of both sets.

    Tokens are read from the records so that they are pruned before the shuffle if the caller doesn't select them.
    """
    encode_key = make_join_key_encoder(sets.select("side", "tokens"), "tokens")
    key_pairs = set_pairs.select(
        encode_key("tokens1").alias("key1"),
        encode_key("tokens2").alias("key2"),
        "jaccard",
    )
    left_df = left.selectExpr("id AS id1", "tokens AS tokens1").filter(
        "size(tokens1) > 0"
    )
    right_df = right.selectExpr("id AS id2", "tokens AS tokens2").filter(
        "size(tokens2) > 0"
    )
    left_df = left_df.withColumn("key1", encode_key("tokens1"))
    right_df = right_df.withColumn("key2", encode_key("tokens2"))
    if most_copies <= PLAIN_COPIES:
        pairs = key_pairs.join(left_df, "key1").join(right_df, "key2")
    else:
        left_matches = checkpoint(
            tiled_join(checkpoint(key_pairs), left_df, ["key1"], ids=("key2", "id1"))
        )
        pairs = tiled_join(left_matches, right_df, ["key2"], ids=("id1", "id2"))
    return pairs.select("id1", "id2", "tokens1", "tokens2", "jaccard", "key1", "key2")


def _ceil_to_positive_int(amount: Column) -> Column:
    return greatest(ceil(amount - _FLOAT_SLACK), lit(1)).cast("int")
