"""Near-duplicate detection using LSH banding of HyperMinHash sketches, with exact verification of every match.

1. Sketch every text and deduplicate exact copies, keeping one representative of each.
2. Bucket texts whose registers match in a band. Each text picks the best-connected text in its buckets as its anchor
   (the ``home`` column), and the texts of each anchor are partitioned into blocks of bounded size.
3. Compare the texts in each block with each other and with their anchor. This resolves a dense group of any size in
   linear time.
4. Compare texts that share a bucket, but not yet a block or a group, in one tile per pair of blocks. Stored registers
   are compared first, so a text is fetched only for tiles in which it has a likely match. The outliers of a large
   anchor are moved to separate blocks beforehand, so the blocks of its group are never compared with each other.
5. Pages built from one template can fill a bucket without matching, which would require comparing all its blocks
   pairwise. Such skewed buckets are split first, using an exact prefix filter on each text's rarest shingles.

Each comparison takes the pairs that share a band, drops those whose collision-corrected estimate is too low, and
verifies the rest on the full shingle sets. Already connected pairs are skipped, so it returns a spanning forest rather
than all matching pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from datalathe.llm import hyperminhash
from datalathe.llm.arrays import (
    mix,
    factorize_rows,
    run_start_mask,
    offsets_to_segment_ids,
    ranges,
    sort_order,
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
from datalathe.llm.hyperminhash import REGISTER_BYTES, REGISTERS, Sketcher
from datalathe.llm.texts import NON_WHITESPACE, Texts, Words, lookup_indices
from datalathe.operators.graph.components import component_labels
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import Lookup, lookup_join, tiled_join
from datalathe.runtime import (
    broadcast_model,
    checkpoint_with_metrics,
    scratch_table,
    default_partition_count,
    partition_count_for_size,
)

# The block size is chosen within these bounds so that each task gets several blocks.
MIN_BLOCK_BYTES, BLOCK_BYTES = 1 << 16, 1 << 21
BLOCKS_PER_TASK = 2
# The assignment tables are narrow. Beyond one file per core, each file covers this many texts.
TEXTS_PER_FILE = 20_000
# A bucket is split as skewed if more than this many of its blocks contain texts outside its leader's group.
CROWDED_BLOCKS = 8
# Maximum number of shingle hashes to broadcast. Affects performance only, never results.
BROADCAST_SHINGLES = 1 << 16
# Fixed overhead added to each text's byte size, which caps the number of texts per block.
_TEXT_WEIGHT = 2048
# Tolerance, in shingles, added to size bounds so that rounding can't exclude a match at the threshold.
_ROUNDING = 1e-3
_MEETING = ["tile", "key", "side", "label"]


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 5e-6,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in its group) and ``kept`` flag.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set contains its distinct n-grams of
    ``shingle_words`` words, or the whole text if it is shorter. Two texts match if the Jaccard similarity of their sets
    is at least ``threshold``, and groups are the connected components of the matches. There are no false positives. A
    match exactly at the threshold is missed with a probability of at most about ``miss_rate``, and a stronger one far
    less often.

    A null or blank text has no shingles and forms its own group. ``kept`` is true if the row's ``doc_id`` equals its
    ``component_id``, so duplicate rows get the same result. A null id is used only if the group has no other id.
    """
    rows = _assign_duplicate_groups(
        docs,
        keep,
        _Matcher(
            threshold, shingle_words, hyperminhash.band_width(threshold, miss_rate)
        ),
    )
    component_id = col("first.doc_id")
    return unpack_passthrough(
        rows.select(
            PASSTHROUGH_COLUMN,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 5e-6,
) -> DataFrame:
    """Keep exactly one row, with the lowest ``doc_id``, for each group found by :func:`near_duplicate_groups`."""
    matcher = _Matcher(
        threshold, shingle_words, hyperminhash.band_width(threshold, miss_rate)
    )
    duplicate_keys = (
        _assign_duplicate_groups(docs, ["doc_id"], matcher)
        .filter("key != first.key")
        .select("key")
        .distinct()
    )
    rows = with_join_key(
        docs.select(pack_passthrough(docs.columns), "doc_id", raw_text()), "text"
    )
    retained = lookup_join(rows.drop("text"), duplicate_keys, ["key"], "left_anti")
    is_unique = col("key").eqNullSafe(col("doc_id"))
    return unpack_passthrough(
        retained.filter(is_unique)
        .union(retained.filter(~is_unique).dropDuplicates(["key"]))
        .select(PASSTHROUGH_COLUMN)
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for sketching texts and finding matches within a tile."""

    threshold: float
    shingle_words: int
    band_width: int
    sketcher: Sketcher = Sketcher()

    @property
    def band_count(self) -> int:
        return REGISTERS // self.band_width

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(Texts.of(batch["text"]).ascii_lower(), NON_WHITESPACE)
        sizes, registers = self._sketches(words, *words.windows(self.shingle_words))
        return {"n_shingles": sizes, "registers": [row.tobytes() for row in registers]}

    def shingle_counts(self, batch: pa.RecordBatch) -> Columns:
        """Return each shingle's document frequency within the batch, with its hash as ``bucket``."""
        return dict(
            zip(
                ("bucket", "count"),
                np.unique(self._distinct_shingles(batch)[1], return_counts=True),
            )
        )

    def rarer_shingles(
        self, batch: pa.RecordBatch, frequent_hashes: pa.Array
    ) -> Columns:
        """Return one row per distinct shingle of each text.

        Shingles in ``frequent_hashes`` that fall outside the text's prefix are omitted and counted in ``skipped``.
        """
        text_ids, hashes = self._distinct_shingles(batch)
        ranks = lookup_indices(
            pa.array(hashes), frequent_hashes, missing=len(frequent_hashes)
        )
        order = sort_order(text_ids * (len(frequent_hashes) + 1) + ranks)
        sizes = batch["n_shingles"].to_numpy()[text_ids]
        max_overlap = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids) + 1
        is_skipped = (ranks[order] < len(frequent_hashes)) & (
            self.reach(max_overlap, sizes) < self.threshold * sizes
        )
        skipped_counts, text_ids = (
            np.bincount(text_ids[is_skipped], minlength=len(batch)),
            text_ids[~is_skipped],
        )
        columns = {
            name: batch[name].take(text_ids)
            for name in ("key", "block", "label", "n_shingles")
        }
        return columns | {
            "skipped": skipped_counts[text_ids],
            "bucket": hashes[order[~is_skipped]],
        }

    def reach(
        self, left: Column | np.ndarray, size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return the largest set size that can match a set of ``size`` shingles with an overlap of at most ``left``."""
        return left * (1 + 1 / self.threshold) - size + _ROUNDING

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows that have a likely match in the tile, based on the registers alone."""
        is_candidate = np.zeros(len(tile), bool)
        for row_id, candidate_ids in self._likely_pairs(tile, tile["label"].to_numpy()):
            is_candidate[row_id] = is_candidate[candidate_ids] = True
        return tile.select(_MEETING).filter(is_candidate)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges between matching rows of different ``side``, omitting any implied by labels or other edges."""
        keys = tile["key"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        shingle_sets = _ShingleSets(
            *Words.of(Texts.of(tile["text"]).ascii_lower(), NON_WHITESPACE).windows(
                self.shingle_words
            )
        )
        edges = []
        for row_id, candidate_ids in self._likely_pairs(tile, labels):
            for match_id in candidate_ids[
                shingle_sets.jaccard(row_id, candidate_ids) >= self.threshold
            ]:
                if labels[match_id] != labels[row_id]:
                    labels[labels == labels[match_id]] = labels[row_id]
                    edges.append(sorted((keys[row_id], keys[match_id])))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T),
            ["low_vertex", "high_vertex"],
        )

    def _likely_pairs(
        self, tile: pa.Table, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with the earlier rows that share a band and have a high enough Jaccard estimate.

        The caller may update ``labels`` during iteration.
        """
        sides = tile["side"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        registers = Texts.of(tile["registers"]).data.view("<u2").reshape(-1, REGISTERS)
        bands = registers[:, : self.band_count * self.band_width].reshape(
            -1, self.band_width
        )
        bands = factorize_rows(bands).reshape(len(tile), -1)
        min_estimate = hyperminhash.estimate_lower_bound(self.threshold)
        for row_id in range(1, len(tile)):
            candidate_ids = np.flatnonzero(
                (labels[:row_id] != labels[row_id]) & (sides[:row_id] != sides[row_id])
            )
            candidate_ids = candidate_ids[
                (bands[candidate_ids] == bands[row_id]).any(axis=1)
            ]
            if len(candidate_ids):
                estimates = hyperminhash.estimate_jaccard(
                    registers[row_id],
                    sizes[row_id],
                    registers[candidate_ids],
                    sizes[candidate_ids],
                )
                if estimates.max() >= min_estimate:
                    yield row_id, candidate_ids[estimates >= min_estimate]

    def _distinct_shingles(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and shingle hash for each distinct shingle of each text."""
        words = Words.of(Texts.of(batch["text"]).ascii_lower(), NON_WHITESPACE)
        shingles, offsets = words.windows(self.shingle_words)
        entries, first_indices = np.unique(
            offsets_to_segment_ids(offsets) << 32 | factorize_rows(shingles),
            return_index=True,
        )
        return entries >> 32, self._hashes(words, shingles[first_indices]).view(
            np.int64
        )

    def _hashes(self, words: Words, shingles: np.ndarray) -> np.ndarray:
        word_hashes = np.append(words.vocabulary_hashes(), np.uint64(0))
        return mix(
            sum(
                mix(word_hashes + position)[shingles[:, position]]
                for position in range(self.shingle_words)
            )
        )

    def _sketches(
        self, words: Words, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = self._hashes(words, shingles)
        sizes = np.zeros(len(offsets) - 1, np.int64)
        registers = np.zeros((len(offsets) - 1, REGISTERS), "<u2")
        for text_id in np.flatnonzero(np.diff(offsets)):
            text_hashes = np.sort(hashes[offsets[text_id] : offsets[text_id + 1]])
            sizes[text_id], registers[text_id] = np.count_nonzero(
                run_start_mask(text_hashes)
            ), self.sketcher.registers(text_hashes)
            # Repeated hashes may be collisions, so recount using the shingles themselves.
            if sizes[text_id] < len(text_hashes):
                sizes[text_id] = (
                    factorize_rows(
                        shingles[offsets[text_id] : offsets[text_id + 1]]
                    ).max()
                    + 1
                )
        return sizes, registers


class _ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are compared by their words, not by hash."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        entries = np.sort(
            offsets_to_segment_ids(offsets) << 32 | factorize_rows(shingles)
        )
        text_ids, self._members = np.divmod(entries[run_start_mask(entries)], 1 << 32)
        self._bounds = np.searchsorted(text_ids, np.arange(len(offsets)))
        self._sizes = np.diff(self._bounds)
        self._holder = np.full(len(shingles), -1, np.int32)

    def jaccard(self, one: int, candidate_ids: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidate_ids]
        self._holder[self._members[self._bounds[one] : self._bounds[one + 1]]] = one
        is_shared = (
            self._holder[self._members[ranges(self._bounds[candidate_ids], sizes)]]
            == one
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return intersection_sizes / (self._sizes[one] + sizes - intersection_sizes)


def _assign_duplicate_groups(
    docs: DataFrame, keep: Sequence[str], matcher: _Matcher
) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``n_shingles``, plus the id and key of its group's ``first`` row."""
    row_identity = struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        "key",
    )
    with shuffle_cleanup(docs.sparkSession):
        rows = with_join_key(
            docs.select(pack_passthrough(keep), "doc_id", raw_text()), "text"
        )
        hashed = rows.withColumns(
            {"digest": unhex(sha2("text", 256)), "bytes": octet_length("text")}
        )
        passthrough_cols = [PASSTHROUGH_COLUMN, "doc_id", "key", "digest", "bytes"]
        sketches = scratch_table(
            with_batch_columns(
                hashed,
                matcher.sketch,
                "n_shingles LONG, registers BINARY",
                passthrough_cols,
            )
        )
        num_files = partition_count_for_size(
            docs.sparkSession, sketches.count(), TEXTS_PER_FILE
        )
        distinct = scratch_table(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "bytes", "n_shingles", "registers")
            .agg(F.min(row_identity).alias("first"), count("*").alias("copies"))
            .withColumn("key", col("first.key"))
            .coalesce(num_files)
        )
        labels = _label_linked_texts(
            distinct, rows.select("key", "text"), matcher, num_files
        )
        labelled = labels.attach_to(distinct).filter("label IS NOT NULL OR copies > 1")
        labelled = labelled.select(
            "digest", "first", coalesce("label", "key").alias("label")
        )
        representatives = (
            labelled.groupBy("label")
            .agg(F.min("first").alias("first"))
            .coalesce(num_files)
        )
        groups = (
            lookup_join(labelled.drop("first"), representatives, ["label"])
            .drop("label")
            .coalesce(num_files)
        )
        return lookup_join(sketches, groups, ["digest"]).withColumn(
            "first", coalesce("first", row_identity)
        )


def _label_linked_texts(
    distinct: DataFrame, texts: DataFrame, matcher: _Matcher, files: int
) -> Lookup:
    """Map the ``key`` of each distinct text that has a match to the ``label`` of its connected component."""
    members = _bucket_members(distinct, matcher, files)
    assignments = _assign_blocks(members, files)
    sketches = assignments.attach_to(
        distinct.select("key", "n_shingles", "registers"), "left_semi"
    ).hint("merge")
    candidates = scratch_table(
        assignments.attach_to(texts, "inner")
        .dropDuplicates(["key"])
        .join(sketches, "key")
    )

    tile_members = assignments.table.selectExpr(
        "stack(2, key, home) AS key", "block AS tile"
    ).distinct()
    intra_block_edges = _links(
        tile_members.selectExpr("*", "key AS side", "key AS label"), candidates, matcher
    )
    labels = _component_labels(intra_block_edges)
    bucket_parts = _split_skewed_buckets(
        _split_buckets_by_block(
            _with_block_and_label(members, _reassign_blocks(assignments, labels, files))
        ),
        candidates,
        matcher,
    )
    cross_block_edges = _links(
        _screened(_cross_block_candidates(bucket_parts), candidates, matcher),
        candidates,
        matcher,
    )
    return (
        labels
        if cross_block_edges.isEmpty()
        else _component_labels(intra_block_edges.union(cross_block_edges))
    )


def _bucket_members(distinct: DataFrame, matcher: _Matcher, files: int) -> DataFrame:
    """Return the ``key`` and ``bytes`` of each shared bucket's texts, with its best-connected text as ``leader``."""
    band_bytes = matcher.band_width * REGISTER_BYTES
    bands = [
        xxhash64(lit(i), substring("registers", i * band_bytes + 1, band_bytes))
        for i in range(matcher.band_count)
    ]
    banded = distinct.select("key", "bytes", explode(array(*bands)).alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").coalesce(files)
    )
    members = scratch_table(
        lookup_join(banded, shared_buckets, ["bucket"], "inner").coalesce(files)
    )
    neighbor_counts = members.groupBy("key").agg(F.sum("count").alias("neighbors"))
    ranked = lookup_join(members, neighbor_counts.coalesce(files), ["key"])
    leaders = ranked.groupBy("bucket").agg(
        F.max(struct("neighbors", "key")).alias("leader")
    )
    return lookup_join(members.drop("count"), leaders.coalesce(files), ["bucket"])


def _assign_blocks(members: DataFrame, files: int) -> Lookup:
    """Map each ``key`` to its ``bytes``, anchor (``home``) and ``block``. ``is_cut`` flags multi-block anchors."""
    anchors = members.groupBy("key", "bytes")
    weight = F.sum(col("bytes") + _TEXT_WEIGHT)
    anchors, metrics = checkpoint_with_metrics(
        anchors.agg(F.max("leader")["key"].alias("home")).coalesce(files), weight=weight
    )
    target_bytes = (metrics["weight"] or 0) // (
        BLOCKS_PER_TASK * default_partition_count(members.sparkSession)
    )
    block_counts = anchors.groupBy("home").agg(
        ceil(weight / min(max(target_bytes, MIN_BLOCK_BYTES), BLOCK_BYTES)).alias(
            "blocks"
        )
    )
    anchors = lookup_join(anchors, block_counts.coalesce(files), ["home"]).withColumn(
        "is_cut", col("blocks") > 1
    )
    return Lookup(
        anchors.select(
            "key", "bytes", "home", "is_cut", _block_number().alias("block")
        ),
        ["key"],
    )


def _block_number() -> Column:
    """Hash a text's ``key`` into one of its anchor's ``blocks`` and return a non-negative block id."""
    return shiftrightunsigned(xxhash64("home", pmod(xxhash64("key"), "blocks")), 1)


def _reassign_blocks(assignments: Lookup, labels: Lookup, files: int) -> Lookup:
    """Map each ``key`` to its current ``label`` and its ``block`` for cross-block comparison.

    An outlier (``stray``) is a text outside its anchor's group. One outlier in each of an anchor's blocks would force
    all of them to be compared, so its texts are repartitioned into full-size blocks, with outliers kept separate.
    Outlier blocks are the only ones not yet compared internally, and are marked by negative ids.
    """
    texts = labels.renamed({"key": "home", "label": "home_label"}).attach_to(
        labels.attach_to(assignments.table)
    )
    label = coalesce("label", "key")
    texts = texts.withColumns(
        {
            "label": label,
            "stray": col("is_cut") & (label != coalesce("home_label", "home")),
        }
    )
    block_count = ceil(F.sum(col("bytes") + _TEXT_WEIGHT) / BLOCK_BYTES).alias("blocks")
    texts = lookup_join(
        texts,
        texts.groupBy("home", "stray").agg(block_count).coalesce(files),
        ["home", "stray"],
    )
    block_id = when(col("stray"), bitwise_not(_block_number())).otherwise(
        _block_number()
    )
    return Lookup(texts.select("key", block_id.alias("block"), "label"), ["key"])


def _with_block_and_label(members: DataFrame, assignments: Lookup) -> DataFrame:
    """Add each member's ``block``, current ``label`` and bucket leader's label (``leading``).

    ``n_shingles`` and ``reach`` are set to zero so that the size filter excludes no pairs.
    """
    labelled = assignments.attach_to(
        members.select("bucket", "key", col("leader.key").alias("leader"))
    )
    labelled = assignments.renamed(
        {"key": "leader", "block": "leader_block", "label": "leading"}
    ).attach_to(labelled)
    return labelled.selectExpr(
        "bucket",
        "key",
        "block",
        "label",
        "`leading`",
        "0L AS n_shingles",
        "0D AS reach",
    )


def _split_buckets_by_block(members: DataFrame) -> DataFrame:
    """Collect ``texts`` per ``bucket`` and ``block``, along with the statistics used to prune comparisons."""
    side = expr("if(block < 0, key, block) AS side")
    return scratch_table(
        members.groupBy("bucket", "block").agg(
            collect_list(struct("key", side, "label")).alias("texts"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
            bool_or(col("label") != col("leading")).alias("has_outsider"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("reach"),
        )
    )


def _split_skewed_buckets(
    bucket_parts: DataFrame, candidates: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Replace the skewed buckets in ``bucket_parts`` with smaller buckets that preserve all their matches."""
    unresolved_counts = bucket_parts.filter("has_outsider").groupBy("bucket").count()
    skewed_buckets = Lookup(
        unresolved_counts.filter(col("count") > CROWDED_BLOCKS).select("bucket"),
        ["bucket"],
    )
    if not skewed_buckets.row_count:
        return bucket_parts
    skewed_members = (
        skewed_buckets.attach_to(bucket_parts, "left_semi")
        .select("block", inline("texts"))
        .drop("side")
        .distinct()
    )
    rebucketed = _prefix_filter_buckets(
        lookup_join(candidates.drop("block"), skewed_members, ["key"], "inner"), matcher
    )
    return scratch_table(
        skewed_buckets.attach_to(bucket_parts, "left_anti")
    ).unionByName(_split_buckets_by_block(rebucketed))


def _prefix_filter_buckets(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    """Bucket texts by shingle so that matching texts share the ``bucket`` of their rarest common shingle.

    If a shingle is the rarest one two texts share, the rest of their overlap must come from more frequent shingles.
    This gives an upper bound, ``reach``, on the size of a match first found at that shingle (Xiao, Wang, Lin and Yu
    2008). Hash collisions only make shingles appear shared, so no matches are lost.

    Template shingles occur in every text but in hardly any prefix. Shingles are counted per batch and the most frequent
    are broadcast, so they can be filtered out before any shuffle. The rest get their frequency order through a join.
    """
    texts = texts.select("key", "block", "label", "n_shingles", "text")
    frequency_order = [desc("count"), "bucket"]
    counts = map_batches(
        texts.select("text"), matcher.shingle_counts, "bucket LONG, count LONG"
    )
    counts = Lookup(
        counts.groupBy("bucket").agg(F.sum("count").alias("count")).filter("count > 1"),
        ["bucket"],
    )
    frequent_hashes = (
        counts.table.orderBy(frequency_order)
        .limit(BROADCAST_SHINGLES)
        .toArrow()["bucket"]
        .combine_chunks()
    )
    broadcast_hashes = broadcast_model(texts.sparkSession, frequent_hashes)
    schema = (
        "key LONG, block LONG, label LONG, n_shingles LONG, skipped LONG, bucket LONG"
    )
    shingles = scratch_table(
        map_batches(
            texts,
            lambda batch: matcher.rarer_shingles(batch, broadcast_hashes.value),
            schema,
        )
    )
    max_overlap = col("skipped") + row_number().over(
        Window.partitionBy("key").orderBy(frequency_order)
    )
    shared_shingles = counts.attach_to(shingles, "inner")
    size = col("n_shingles")
    with_size_bound = shared_shingles.withColumn(
        "reach", matcher.reach(max_overlap, size)
    ).drop("count", "skipped")
    prefixes = scratch_table(
        with_size_bound.filter(col("reach") >= matcher.threshold * size)
    )

    group_stats = prefixes.groupBy("bucket", "label").agg(
        count("*").alias("texts"),
        F.min(size).alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        count("*").alias("groups"),
        F.max(struct("texts", "label"))["label"].alias("leading"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
    )
    members = lookup_join(
        prefixes,
        bucket_stats.filter("groups > 1 AND smallest <= furthest"),
        ["bucket"],
        "inner",
    )
    return members.filter("smallest <= reach AND n_shingles <= furthest")


def _cross_block_candidates(bucket_parts: DataFrame) -> DataFrame:
    """Return the texts to compare across blocks, keyed by ``tile``.

    A bucket's part in one block is compared with the other parts only if it contains a text outside the leader's group.
    A bucket that is already a single group therefore costs nothing, and a few texts from other groups cost one pass
    over it. Outlier blocks are also compared with themselves.
    """
    other_parts = bucket_parts.toDF(
        "bucket", *(f"other_{name}" for name in bucket_parts.columns[1:])
    )
    pairs = tiled_join(
        bucket_parts.filter("has_outsider"),
        other_parts,
        ["bucket"],
        ("block", "other_block"),
        tile_rows=100,
    )
    return (
        pairs.filter(
            "block < other_block OR NOT other_has_outsider OR block = other_block AND block < 0"
        )
        .filter("coalesce(only_label != other_only_label, true)")
        .filter("smallest <= other_reach AND other_smallest <= reach")
        .groupBy(
            xxhash64(
                least("block", "other_block"), greatest("block", "other_block")
            ).alias("tile")
        )
        .agg(flatten(collect_list(concat("texts", "other_texts"))).alias("texts"))
        .select("tile", sort_array("texts").alias("texts"))
        .selectExpr(
            "tile",
            "inline(filter(texts, (text, place) -> NOT text <=> get(texts, place - 1)))",
        )
    )


def _screened(
    meetings: DataFrame, candidates: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Filter the tile assignments in ``meetings`` to those with a likely match, before any text is fetched."""
    sketches = meetings.join(candidates.select("key", "n_shingles", "registers"), "key")
    tiles = sketches.repartition(
        default_partition_count(meetings.sparkSession), "tile"
    ).groupBy("tile")
    schema = ", ".join(f"{name} LONG" for name in _MEETING)
    return scratch_table(tiles.applyInArrow(lambda tile: matcher.screen(tile), schema))


def _links(meetings: DataFrame, candidates: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return the verified edges of all tiles. ``meetings`` gives each ``key`` its ``side`` and current ``label``."""
    texts = meetings.join(
        candidates.select("key", "text", "n_shingles", "registers"), "key"
    )
    tiles = texts.repartition(default_partition_count(meetings.sparkSession), "tile")
    return scratch_table(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: matcher.link(tile), "low_vertex LONG, high_vertex LONG"
        )
    )


def _component_labels(links: DataFrame) -> Lookup:
    labels = component_labels(
        Graph(links), partitions=default_partition_count(links.sparkSession)
    )
    return Lookup(labels.withColumnRenamed("vertex", "key"), ["key"])
