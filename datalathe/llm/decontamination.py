"""Benchmark decontamination: find and remove benchmark passages in a training corpus, with one FM-index per shard.

Each task indexes the words of one shard at a time, runs a backward search for every benchmark window (word n-gram),
locates the matches and merges them into spans. The benchmark is measured and broadcast in size-bounded blocks, each
requiring one pass over the corpus. Earlier passes materialize only their hits, which the final pass joins and merges
with its own. The corpus is therefore never copied, and is shuffled only if those hits are too large to broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sha2,
    sort_array,
    unhex,
)

from datalathe.functions.hashing import random_bucket
from datalathe.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    to_list_array,
    factorize_rows,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from datalathe.llm.fm_index import FmIndex
from datalathe.llm.frames import (
    PASSTHROUGH_COLUMN,
    Columns,
    with_batch_columns,
    pack_passthrough,
    raw_text,
    unpack_passthrough,
)
from datalathe.llm.texts import ALPHANUMERIC, Texts, Words, lookup_indices, span_lists
from datalathe.operators.joins import lookup_join
from datalathe.runtime import broadcast_model, checkpoint_with_metrics, scratch_table

SHARD_BYTES = 1 << 21
BENCHMARK_BLOCK_BYTES = 8 << 20
_SPANS = "ARRAY<STRUCT<start LONG, end LONG>>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Flag and remove every document span that matches a window of an item in ``benchmark`` (item_id, text).

    Words are runs of ASCII alphanumerics and non-ASCII characters, with only A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. The result has ``n_words``;
    ``n_hit``, the number of matched words; ``spans``, the merged matches as zero-based word offsets with exclusive
    ``end``; ``item_ids``, as sorted strings; ``contaminated``; and ``clean_text``, the text with the spans removed.

    Null texts have no words, and an item without words matches nothing. Duplicate items count once. An item with a
    null id still matches but is omitted from ``item_ids``. With an empty benchmark every document is clean.
    """
    items = benchmark.select(col("item_id").cast("string"), raw_text()).distinct()
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    items, metrics = checkpoint_with_metrics(items, bytes=F.sum(item_bytes))
    n_blocks = math.ceil((metrics["bytes"] or 1) / BENCHMARK_BLOCK_BYTES)

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(
            random_bucket("item_id", "text", buckets=n_blocks) == block_id
        )
        return broadcast_model(
            docs.sparkSession, _BenchmarkBlock(block_items.toArrow(), window_words)
        )

    rows = docs.select(pack_passthrough(keep), raw_text())
    prior_hits = [
        _materialize_hits(rows, broadcast_block(block_id))
        for block_id in range(1, n_blocks)
    ]
    result_df = _search(
        _with_hits(rows, prior_hits), broadcast_block(0), PASSTHROUGH_COLUMN, cut=True
    )
    contaminated = (col("n_hit") > 0).alias("contaminated")
    clean_text = col("text").cast("string").alias("clean_text")
    return unpack_passthrough(
        result_df.select(
            PASSTHROUGH_COLUMN,
            "n_words",
            "n_hit",
            "spans",
            "item_ids",
            contaminated,
            clean_text,
        )
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index from distinct windows (``rows`` of ``vocabulary`` ids) to ``items``, sliced by ``item_bounds``."""

    vocabulary: pa.Array
    rows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


class _BenchmarkBlock:
    """A block of benchmark items. It is broadcast as raw text, and each worker builds its window index once."""

    def __init__(self, items: pa.Table, window_words: int):
        self._items = items
        self._window_words = window_words

    @cached_property
    def _windows(self) -> _WindowIndex:
        words = _words(Texts.of(self._items["text"]))
        windows, offsets = words.windows(self._window_words)
        codes = factorize_rows(windows).astype(np.int64)
        distinct_windows = windows[np.unique(codes, return_index=True)[1]]
        window_ids, item_indices = _distinct_pairs(
            codes, offsets_to_segment_ids(offsets)
        )
        return _WindowIndex(
            words.vocabulary,
            distinct_windows,
            (distinct_windows >= 0).sum(axis=1),
            item_indices,
            lengths_to_offsets(np.bincount(window_ids)),
        )

    def search(self, shard: pa.RecordBatch, cut: bool) -> Columns:
        """Merge this block's matches into a shard's ``spans``. With ``cut``, also return texts with spans removed."""
        texts = Texts.of(shard["text"])
        windows = self._windows
        words = _words(texts)
        patterns = np.append(lookup_indices(windows.vocabulary, words.vocabulary), -1)[
            windows.rows
        ]
        window_ids, match_starts = FmIndex(words.ids, words.bounds).find(
            patterns, windows.lengths
        )

        text_starts = np.repeat(
            words.bounds[:-1], shard["spans"].value_lengths().to_numpy()
        )
        prior_starts, prior_ends = (
            text_starts + positions.to_numpy()
            for positions in shard["spans"].flatten().flatten()
        )
        match_ends = match_starts + windows.lengths[window_ids]
        starts, ends = merge_spans(
            np.append(prior_starts, match_starts), np.append(prior_ends, match_ends)
        )
        clean_texts = (
            texts.without(words.starts[starts], words.ends[ends - 1]).to_arrow()
            if cut
            else pa.nulls(len(shard))
        )
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": segment_sums(ends - starts, np.searchsorted(starts, words.bounds)),
            "spans": span_lists(starts, ends, words.bounds),
            "new_items": self._item_lists(
                np.searchsorted(words.bounds, match_starts, side="right") - 1,
                window_ids,
                len(shard),
            ),
            "text": clean_texts,
        }

    def _item_lists(
        self, text_indices: np.ndarray, window_ids: np.ndarray, text_count: int
    ) -> pa.ListArray:
        """Return, for each text, the ids of the items that contain any of its matched windows."""
        text_indices, window_ids = _distinct_pairs(text_indices, window_ids)
        starts = self._windows.item_bounds[window_ids]
        counts = np.diff(self._windows.item_bounds)[window_ids]
        text_indices, item_indices = _distinct_pairs(
            np.repeat(text_indices, counts), self._windows.items[ranges(starts, counts)]
        )
        item_ids = self._items["item_id"].combine_chunks().take(item_indices)
        return to_list_array(
            item_ids, np.searchsorted(text_indices, np.arange(text_count + 1))
        )


def _search(rows: DataFrame, block: Broadcast, passing: str, cut: bool) -> DataFrame:
    """Scan the corpus once, merging a block's hits into the existing ``spans`` and ``item_ids``."""
    schema = f"n_words LONG, n_hit LONG, spans {_SPANS}, new_items ARRAY<STRING>, text BINARY"
    result_df = with_batch_columns(
        rows,
        lambda shard: block.value.search(shard, cut),
        schema,
        [passing, "item_ids"],
        SHARD_BYTES,
    )
    return result_df.withColumn(
        "item_ids", sort_array(array_union("item_ids", array_compact("new_items")))
    )


def _materialize_hits(rows: DataFrame, block: Broadcast) -> DataFrame:
    """Materialize one block's ``spans`` and ``item_ids``, keyed by the ``digest`` of each distinct matching text."""
    result_df = _search(
        _with_hits(rows.select("text", _text_digest()), []), block, "digest", cut=False
    )
    hits = scratch_table(
        result_df.filter("n_hit > 0").select("digest", "spans", "item_ids").distinct()
    )
    block.unpersist()
    return hits


def _with_hits(rows: DataFrame, hits: Sequence[DataFrame]) -> DataFrame:
    """Add each text's ``spans`` and ``item_ids`` from any earlier passes. Overlaps and duplicates are not removed."""
    defaults = {
        "spans": array().cast(_SPANS),
        "item_ids": array().cast("ARRAY<STRING>"),
    }
    if not hits:
        return rows.withColumns(defaults)
    aggregations = (flatten(collect_list(name)).alias(name) for name in defaults)
    hits_by_digest = reduce(DataFrame.union, hits).groupBy("digest").agg(*aggregations)
    joined_df = lookup_join(
        rows.select("*", _text_digest()), hits_by_digest, ["digest"]
    ).drop("digest")
    return joined_df.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _words(texts: Texts) -> Words:
    return Words.of(texts.ascii_lower(), ALPHANUMERIC)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
