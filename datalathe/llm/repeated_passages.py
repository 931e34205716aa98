"""Exact substring deduplication: remove long repeated byte strings by suffix sorting on a prefix-free parse.

1. Parse the corpus into phrases and count them in a dictionary. A window containing a unique phrase cannot repeat, so
   only the spans between unique phrases, the repetitive part of the corpus, remain as candidates.
2. Shard the candidate windows by anchor (their minimizer, or lowest rolling hash), which co-locates identical windows.
   Consecutive windows with the same anchor are shuffled as one fragment, and identical fragments are deduplicated.
3. In each shard, sort the suffixes using the suffix arrays of its dictionary and parse, then compare adjacent suffixes.

Hashes are used only for routing; removal is decided by comparing the bytes. If a skewed anchor has too many distinct
fragments for one shard, its windows are resharded by the hash of the full window.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    substring,
    unhex,
    xxhash64,
    zip_with,
)

from datalathe.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    merge_spans,
    run_start_mask,
    offsets_to_segment_ids,
    ranges,
)
from datalathe.llm.frames import (
    PASSTHROUGH_COLUMN,
    Columns,
    with_batch_columns,
    map_batches,
    pack_passthrough,
    raw_text,
    shuffle_cleanup,
    unpack_passthrough,
    with_join_key,
)
from datalathe.llm.prefix_free import (
    TRIGGER_BYTES,
    TRIGGER_SPACING,
    Parse,
    repeated_positions,
)
from datalathe.llm.texts import Texts, span_lists
from datalathe.operators.joins import Lookup, lookup_join
from datalathe.runtime import scratch_table, default_partition_count

ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 20
CROWDED_FRAGMENTS = 8192
_WINDOWS_PER_FRAGMENT = 256
# Shorter phrases are rarely unique, so skip counting them and assume they repeat.
_COUNTED_PHRASE_BYTES = TRIGGER_BYTES + TRIGGER_SPACING
_SPANS = "ARRAY<STRUCT<start LONG, end LONG>>"
_BEYOND_ANY_TEXT = (1 << 31) - 1


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove duplicate substrings and return each document's ``n_bytes``, removed ``spans`` and ``kept_bytes``.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another position, in the same
    text or a different one. All occurrences are removed, including overlapping ones. Spans are the maximal removed byte
    ranges, with ``end`` exclusive; they may split a multi-byte character. A null text is treated as empty, and texts
    shorter than ``min_bytes`` are left unchanged. Duplicate rows count as copies of each other.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, got {min_bytes}")
    with shuffle_cleanup(docs.sparkSession):
        rows = with_join_key(
            docs.select(pack_passthrough(keep), "doc_id", raw_text()), "text"
        )
        texts = rows.select("key", "text")
        candidates = lookup_join(
            texts, _find_candidate_spans(texts, min_bytes), ["key"]
        ).withColumn("copies", lit(1))
        repeated_spans = _find_repeated_spans(
            candidates, min_bytes, min(ANCHOR_BYTES, min_bytes)
        )
        with_spans = lookup_join(rows, repeated_spans, ["key"])
    with_spans = with_spans.select(
        PASSTHROUGH_COLUMN,
        "text",
        coalesce("spans", array().cast(_SPANS)).alias("spans"),
    )
    with_sizes = with_spans.withColumn("n_bytes", octet_length("text").cast("long"))
    return unpack_passthrough(
        with_batch_columns(
            with_sizes,
            _remove_spans,
            "kept_bytes BINARY",
            [PASSTHROUGH_COLUMN, "n_bytes", "spans"],
        )
    )


def _find_candidate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """For each text with a unique phrase, return ``stretches``: packed spans that contain no complete unique phrase."""
    phrases = map_batches(texts, _hash_phrases, "phrase LONG, key LONG, span LONG")
    dictionary = phrases.groupBy("phrase").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("key", "span"))
    )
    unique = (
        dictionary.filter("n = 1")
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )

    def span_between(left: Column, right: Column) -> Column:
        """Return the span of windows that start in (left.start, right.start] and end before ``right`` ends."""
        return shiftleft(_start(left) + 1, 32) + least(
            _span_end(right) - 1, _start(right) + min_bytes
        )

    end_sentinel = _BEYOND_ANY_TEXT << 32 | _BEYOND_ANY_TEXT
    gaps = zip_with(
        array_prepend("spans", -1 << 32),
        array_append("spans", end_sentinel),
        span_between,
    )
    candidates = F.filter(
        gaps, lambda span: _span_end(span) - _start(span) >= min_bytes
    )
    return unique.select("key", candidates.alias("stretches"))


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows, for each ``key`` that has any in its ``stretches``.

    If ``stretches`` is null, the whole text is searched. Each row represents ``copies`` identical texts.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    split_batch = partial(
        _split_into_fragments, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    fragments = map_batches(
        texts,
        split_batch,
        f"owner {key_type}, offset LONG, copies LONG, anchor LONG, text BINARY",
    )
    fragments = scratch_table(
        fragments.withColumn("key", unhex(substring(sha2("text", 256), 1, 32)))
    )

    fragment_counts = fragments.groupBy("anchor").agg(
        count_distinct("key").alias("kinds")
    )
    hot_anchors = Lookup(
        fragment_counts.filter(col("kinds") > CROWDED_FRAGMENTS).select("anchor"),
        ["anchor"],
    )
    distinct = fragments.groupBy("anchor", "key", "text").agg(
        F.sum("copies").alias("copies")
    )
    shards = math.ceil((fragments.count() + 1) * 1.5 * min_bytes / SHARD_BYTES)
    if hot_anchors.row_count and anchor_bytes < min_bytes:
        skewed = hot_anchors.attach_to(distinct, "left_semi").withColumn(
            "stretches", lit(None).cast("ARRAY<LONG>")
        )
        repeats = _find_repeats_by_shard(
            hot_anchors.attach_to(distinct, "left_anti"), min_bytes, shards
        )
        repeats = repeats.union(
            _find_repeated_spans(skewed, min_bytes, anchor_bytes=min_bytes)
        )
    else:
        repeats = _find_repeats_by_shard(distinct, min_bytes, shards)

    occurrences = lookup_join(
        fragments.select("key", "owner", "offset"), repeats, ["key"], "inner"
    )
    spans = occurrences.select(col("owner").alias("key"), "offset", inline("spans"))
    endpoints = spans.groupBy("key").agg(
        *(
            sort_array(collect_list(col(name) + col("offset"))).alias(f"{name}s")
            for name in ("start", "end")
        )
    )
    # Merge intervals: with starts and ends sorted independently, a span ends where the next start exceeds its end.
    merged = endpoints.selectExpr(
        "key",
        "filter(starts, (edge, place) -> place = 0 OR edge > ends[place - 1]) AS start",
        "filter(ends, (edge, place) -> place + 1 = size(ends) OR edge < starts[place + 1]) AS end",
    )
    return merged.select("key", arrays_zip("start", "end").alias("spans"))


def _find_repeats_by_shard(
    fragments: DataFrame, min_bytes: int, shards: int
) -> DataFrame:
    """Return the ``key`` of each distinct fragment with repeated windows, and the ``spans`` they cover."""

    def find_repeats(shard: pa.Table) -> pa.Table:
        texts = Texts.of(shard["text"])
        is_duplicate = shard["copies"].to_numpy() > 1
        repeated = repeated_positions(texts, min_bytes)
        starts = np.concatenate([repeated, texts.bounds[:-1][is_duplicate]])
        ends = np.concatenate([repeated + min_bytes, texts.bounds[1:][is_duplicate]])
        spans = span_lists(*merge_spans(starts, ends), texts.bounds)
        return pa.table({"key": shard["key"], "spans": spans}).filter(
            pc.greater(spans.value_lengths(), 0)
        )

    sharded = fragments.select(
        "key", "text", "copies", pmod(xxhash64("anchor"), lit(shards)).alias("shard")
    )
    sharded = sharded.repartition(
        default_partition_count(fragments.sparkSession), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        find_repeats, f"key BINARY, spans {_SPANS}"
    )


def _hash_phrases(batch: pa.RecordBatch) -> Columns:
    """Return the hash and span of each phrase to be counted. Collisions are safe: they only add candidates."""
    texts = Texts.of(batch["text"])
    hashes = RollingHash(texts.data)
    parse = Parse.of(texts, hashes)
    counted = np.flatnonzero(
        parse.is_whole & (parse.ends - parse.starts >= _COUNTED_PHRASE_BYTES)
    )
    starts = parse.starts[counted]
    ends = parse.ends[counted]
    row_ids = offsets_to_segment_ids(parse.bounds)[counted]
    text_starts = texts.bounds[row_ids]
    return {
        "phrase": hashes.between(starts, ends).view(np.int64),
        "key": batch["key"].take(row_ids),
        "span": (starts - text_starts) << 32 | (ends - text_starts),
    }


def _split_into_fragments(
    batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> Columns:
    """Split the candidate spans into overlapping fragments so that each window belongs to exactly one fragment."""
    texts = Texts.of(batch["text"])
    candidates = batch["stretches"].fill_null(
        pa.scalar([_BEYOND_ANY_TEXT], batch["stretches"].type)
    )
    row_ids = np.repeat(np.arange(len(batch)), candidates.value_lengths().to_numpy())
    starts, ends = np.divmod(candidates.flatten().to_numpy(), 1 << 32)
    lengths = np.minimum(ends, np.diff(texts.bounds)[row_ids]) - starts
    lengths[lengths < min_bytes] = 0
    data = texts.data[ranges(texts.bounds[row_ids] + starts, lengths)]
    offsets = lengths_to_offsets(lengths)

    counts = np.maximum(lengths - min_bytes + 1, 0)
    windows = ranges(offsets[:-1], counts)
    anchors = _sliding_minimum(
        RollingHash(data).windows(anchor_bytes), min_bytes - anchor_bytes + 1
    )[windows]
    is_run_start = run_start_mask(anchors)
    idx = np.arange(len(windows))
    is_run_start[lengths_to_offsets(counts)[:-1][counts > 0]] = True
    first_windows = np.flatnonzero(
        (idx - np.maximum.accumulate(idx * is_run_start)) % _WINDOWS_PER_FRAGMENT == 0
    )
    sizes = np.diff(first_windows, append=len(windows)) + min_bytes - 1
    span_ids = np.searchsorted(offsets, windows[first_windows], side="right") - 1
    return {
        "owner": batch["key"].take(row_ids[span_ids]),
        "offset": windows[first_windows] - offsets[span_ids] + starts[span_ids],
        "copies": batch["copies"].take(row_ids[span_ids]),
        "anchor": anchors[first_windows].view(np.int64),
        "text": Texts(
            data[ranges(windows[first_windows], sizes)], lengths_to_offsets(sizes)
        ).to_arrow(),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    spans = batch["spans"]
    text_starts = np.repeat(texts.bounds[:-1], spans.value_lengths().to_numpy())
    starts, ends = (
        text_starts + endpoints.to_numpy() for endpoints in spans.flatten().flatten()
    )
    return {"kept_bytes": texts.without(starts, ends).to_arrow()}


def _start(span: Column) -> Column:
    return shiftright(span, 32)


def _span_end(span: Column) -> Column:
    return span.bitwiseAND(_BEYOND_ANY_TEXT)
