"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman 1998) with counts sharded across the cluster.

Each context (first, middle) is encoded as one integer that sorts by middle word, then first. Contexts are range
partitioned into shards of roughly equal load, so a frequent middle word spans many shards but a context belongs to
exactly one. Trigram keys are relative to the start of their shard, so they fit in 64 bits even when the vocabulary
size cubed does not. Each shard also stores the bigram continuation counts of its middle words, at most one per
vocabulary word for each. A shard can therefore compute the full interpolated probability of any trigram in its range,
and scoring takes a single join on shard.

N-grams are shuffled as sorted, delta-encoded, compressed runs, at a few bytes per token. No n-gram is pruned, and every
word seen at least twice has its own id. The most frequent words are broadcast ("listed"), up to the broadcast limit.
The overflow ("unlisted") words stay in a lookup table that is joined to the texts containing them.

Models are scored in sequential waves, so only one wave's requests are on disk at a time. Each task requests about a
million tokens at once, and large models use larger shards, so that per-shard request runs stay long.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from datalathe.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    sort_order,
)
from datalathe.llm.frames import (
    Columns,
    map_batches,
    map_partition_batches,
    shuffle_cleanup,
    stream_groups,
)
from datalathe.llm.texts import Texts, Words, lookup_indices
from datalathe.operators.joins import Lookup, broadcast_limit, lookup_join
from datalathe.operators.ordering import with_position
from datalathe.runtime import (
    broadcast_model,
    create_literal_table,
    scratch_table,
    default_partition_count,
)

TOKENS_PER_SHARD = 1 << 20
# Past this shard count, increase the shard size instead, up to the maximum growth factor.
SHARDS_BEFORE_GROWTH, MAX_SHARD_GROWTH = 256, 8
TOKENS_PER_REQUEST = 1 << 20
WAVES = 3
SCORED_BYTES_PER_TASK = 64 << 20
# Discounts for counts 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# _EDGE is the boundary token: start of text (BOS) in a context, end of text (EOS) as a prediction.
_EDGE, _RARE, _FIRST_WORD = range(3)
_BATCH_BYTES = 1 << 21
_RUN = "model STRING, shard INT, order INT, size INT, keys ARRAY<BINARY>, values ARRAY<BINARY>"
_REQUEST = 4
_REQUEST_RUN = f"{_RUN}, batch LONG, continuations ARRAY<LONG>, text_keys ARRAY<LONG>"
# For shorter runs, header overhead outweighs the savings from compression.
_LEAST_COMPRESSED = 400
_LARGEST_KEY = (1 << 63) - 1
# Memory overhead per broadcast word, excluding the string itself.
_WORD_BYTES = 24
# Losses are summed as integer multiples of this unit, so results do not depend on summation order.
_LOSS_UNIT = 2.0**-20


@dataclass(frozen=True)
class Lexicon:
    """One model's broadcast ``words``, their ``continuations`` counts indexed by id, and summary statistics.

    Word ids are assigned by descending frequency, so the frequencies of all ids, including overflow words, run-length
    encode compactly: ``widths[i]`` consecutive ids were each seen ``counts[i]`` times. ``discounts`` is keyed by
    n-gram order, and ``floor`` is the probability mass that unigram discounting redistributes to each id.
    """

    words: pa.Array
    counts: np.ndarray
    widths: np.ndarray
    rare_types: int
    tokens_per_shard: int
    continuations: np.ndarray | None = None
    discounts: dict[int, np.ndarray] | None = None
    bigram_types: int = 0
    floor: float = 0.0

    @cached_property
    def size(self) -> int:
        """The vocabulary size, including special tokens and overflow words."""
        return int(self.widths.sum())

    @property
    def first_unlisted(self) -> int:
        """The first overflow word id, immediately after the ids of the broadcast words."""
        return _FIRST_WORD + len(self.words)

    @cached_property
    def edges(self) -> np.ndarray:
        """Each shard's first context, then the last shard's end, balanced by assuming words occur independently."""
        token_offsets = lengths_to_offsets(self.counts * self.widths)
        first_ids = lengths_to_offsets(self.widths)

        def locate_offsets(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            run = np.searchsorted(token_offsets, offsets, side="right") - 1
            id_offsets, remainders = np.divmod(
                offsets - token_offsets[run], self.counts[run]
            )
            return first_ids[run] + id_offsets, remainders / self.counts[run]

        middle_ids, fractions = locate_offsets(
            np.arange(0, token_offsets[-1], self.tokens_per_shard)
        )
        balanced_bounds = (
            middle_ids * self.size
            + locate_offsets((fractions * token_offsets[-1]).astype(np.int64))[0]
        )
        # Cap each shard's context range so its trigram keys cannot overflow int64.
        max_span_bounds = np.array(
            range(0, self.size**2, _LARGEST_KEY // self.size), np.int64
        )
        return np.append(
            np.union1d(balanced_bounds, max_span_bounds), np.int64(self.size**2)
        )

    def token_ids(self, rows: pa.RecordBatch) -> np.ndarray:
        """Tokenize the rows and return their token ids, with an EOS id after each text."""
        tokens = Words.tokens(Texts.of(rows["text"]))
        ids = self._listed_ids(tokens.spellings)
        if "unlisted" in rows.column_names:
            entries = rows["unlisted"].flatten()
            indices = lookup_indices(tokens.spellings, entries.field("word"))
            ids[indices >= 0] = entries.field("id").to_numpy()[indices[indices >= 0]]
        return np.insert(ids[tokens.ids], tokens.bounds[1:], _EDGE)

    def contexts(self, ids: np.ndarray) -> np.ndarray:
        """Return the encoded context of each id from :meth:`token_ids`."""
        middle_ids = np.roll(ids, 1)
        return middle_ids * self.size + np.where(
            middle_ids == _EDGE, _EDGE, np.roll(ids, 2)
        )

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of the broadcast words and their indices in ``words``. Built once per worker."""
        hashes = _hashes(self.words)
        return np.sort(hashes), np.argsort(hashes).astype(np.int32)

    def _listed_ids(self, tokens: pa.Array) -> np.ndarray:
        (vocab_hashes, word_indices), hashes, ids = (
            self._by_hash,
            _hashes(tokens),
            np.full(len(tokens), _RARE),
        )
        if len(vocab_hashes):
            positions = np.searchsorted(vocab_hashes, hashes).clip(
                max=len(vocab_hashes) - 1
            )
            matches = np.flatnonzero(vocab_hashes[positions] == hashes)
            ids[matches] = word_indices[positions[matches]] + _FIRST_WORD
            is_collision = pc.not_equal(
                self.words.take(ids[matches] - _FIRST_WORD), tokens.take(matches)
            )
            if len(collisions := matches[is_collision.to_numpy(zero_copy_only=False)]):
                ids[collisions] = (
                    lookup_indices(
                        tokens.take(collisions), self.words, _RARE - _FIRST_WORD
                    )
                    + _FIRST_WORD
                )
        return ids

    def shards_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the shard id of each context."""
        return np.searchsorted(self.edges, contexts, side="right") - 1

    def by_shard(
        self, contexts: np.ndarray, last: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Partition trigrams by shard, yielding (shard id, input indices, trigram keys) for each non-empty shard."""
        for shard, indices in _group_indices_by_value(self.shards_of(contexts)):
            yield shard, indices, (
                contexts[indices] - self.edges[shard]
            ) * self.size + last[indices]

    def bigrams(self, shard: int, trigrams: np.ndarray) -> np.ndarray:
        """Convert a shard's trigram keys to the bigram keys of their last two words."""
        contexts, last = np.divmod(trigrams, self.size)
        return (contexts + self.edges[shard]) // self.size * self.size + last

    def unigrams(self, continuations: np.ndarray) -> np.ndarray:
        """Compute unigram probabilities from continuation counts (the number of distinct preceding words)."""
        applied_discounts = np.append(0, self.discounts[1])[
            np.minimum(continuations, 3)
        ]
        return (continuations - applied_discounts) / self.bigram_types + self.floor


@dataclass(frozen=True)
class NgramModels:
    """A set of named models: broadcast lexicons, sharded n-gram counts, and an optional overflow word lookup."""

    lexicons: Broadcast
    shards: DataFrame
    unlisted: Lookup | None

    @classmethod
    def fit(cls, texts: DataFrame) -> "NgramModels":
        """Train one model per value of the non-null ``model`` column, on the ``text`` of its rows.

        Tokens are case-sensitive words, individual symbols and newlines. Tokens seen only once map to a shared rare
        token, whose probability is split among them and one unseen token.
        """
        spark = texts.sparkSession
        with shuffle_cleanup(spark):
            base_lexicons, overflow = _build_lexicons(texts)
            base_broadcast = broadcast_model(spark, base_lexicons)
            if overflow:
                texts = _with_overflow_words(
                    texts.withColumn("key", xxhash64("text")), base_broadcast, overflow
                )
            trigrams = _merge_runs(
                map_batches(
                    texts,
                    lambda batch: _count_trigrams(batch, base_broadcast.value),
                    _RUN,
                    _BATCH_BYTES,
                )
            )
            bigrams = _merge_runs(
                _map_runs(trigrams, base_broadcast, _bigram_continuations)
            )
            unigrams = _merge_runs(
                _map_runs(bigrams, base_broadcast, _unigram_continuations)
            )
        stats = trigrams.union(bigrams).union(unigrams).groupBy("model", "order")
        stats = stats.agg(
            F.sum("size"), *(F.sum(col("tally")[count]) for count in range(1, 5))
        ).collect()
        type_counts = {(name, order): size for name, order, size, *_ in stats}
        counts_of_counts = {
            (name, order): np.array(tally) for name, order, _, *tally in stats
        }

        continuations_df = _continuations_by_id(unigrams, base_broadcast)
        lexicons = {}
        collected = continuations_df.filter("is_listed").toArrow()
        for name, lexicon in base_lexicons.items():
            model_rows = collected.filter(pc.field("model") == name)
            counts = np.zeros(lexicon.first_unlisted, np.int64)
            counts[model_rows["id"].to_numpy()] = model_rows["continuations"].to_numpy()
            discounts = {
                order: _discounts(counts_of_counts[name, order]) for order in (1, 2, 3)
            }
            (n1, n2), bigram_types = counts_of_counts[name, 1][:2], type_counts[name, 2]
            floor = (
                discounts[1]
                @ [n1, n2, type_counts[name, 1] - n1 - n2]
                / bigram_types
                / lexicon.size
            )
            lexicons[name] = replace(
                lexicon,
                continuations=counts,
                discounts=discounts,
                bigram_types=bigram_types,
                floor=floor,
            )
        if overflow:
            overflow = Lookup(
                overflow.table.join(
                    continuations_df.drop("is_listed").hint("merge"), ["model", "id"]
                ),
                overflow.on,
            )
        shards = trigrams.drop("tally").union(
            _map_runs(bigrams, base_broadcast, _replicate_bigrams_to_shards)
        )
        return cls(broadcast_model(spark, lexicons), shards, overflow)

    def log_perplexities(self, texts: DataFrame) -> DataFrame:
        """Return the ``log_perplexity`` of ``text`` under its ``model`` for each ``key``, skipping unknown models.

        Log perplexity is the mean negative log-likelihood (natural log) of the text's tokens, including EOS.
        """
        lexicons = self.lexicons.value
        sizes = (
            texts.filter(col("model").isin(list(lexicons)))
            .groupBy("model")
            .agg(F.sum(octet_length("text")))
        )
        waves = [{} for _ in range(WAVES)]
        for name, size in sorted(sizes.collect(), key=lambda row: (-row[1], row[0])):
            min(waves, key=lambda wave: sum(wave.values()))[name] = size
        with shuffle_cleanup(texts.sparkSession):
            scores = [
                scratch_table(self._scores(texts, wave))
                for wave in list(filter(None, waves)) or [{}]
            ]
        return reduce(DataFrame.union, scores).distinct()

    def _scores(self, texts: DataFrame, sizes: dict[str, int]) -> DataFrame:
        """Compute :meth:`log_perplexities` for one wave. ``sizes`` maps its models to the bytes of text to score."""
        lexicons = self.lexicons
        in_wave = col("model").isin(list(sizes))
        # Replicate heavily loaded shards to spread their scoring across several tasks.
        replicas = lit(1)
        num_groups = 0
        num_partitions = default_partition_count(texts.sparkSession)
        for name, size in sizes.items():
            num_shards = len(lexicons.value[name].edges) - 1
            model_replicas = 1 + size // (num_shards * SCORED_BYTES_PER_TASK)
            replicas = (
                when(col("model") == name, model_replicas).otherwise(replicas)
                if model_replicas > 1
                else replicas
            )
            num_groups += model_replicas * num_shards
        texts = texts.filter(in_wave)
        if self.unlisted:
            texts = _with_overflow_words(texts, lexicons, self.unlisted)

        # Sort so that a retried task produces the same batches.
        sorted_texts = texts.sortWithinPartitions("model", "key")
        requests = map_partition_batches(
            sorted_texts,
            lambda batches: _build_requests(batches, lexicons.value),
            _REQUEST_RUN,
            _BATCH_BYTES,
        )
        requests = requests.withColumn(
            "copy",
            pmod("batch", when(col("shard") < 0, num_partitions).otherwise(replicas)),
        )
        shards = self.shards.filter(in_wave).withColumn(
            "copy", explode(sequence(lit(0), replicas - 1))
        )
        responses = stream_groups(
            shards.unionByName(requests, allowMissingColumns=True),
            ["model", "shard", "copy"],
            lambda group_key, runs: _score_requests(runs, lexicons.value[group_key[0]]),
            _REQUEST_RUN,
            order_by=["order"],
            partitions=max(num_partitions, num_groups),
        )
        return stream_groups(
            responses,
            ["batch"],
            _mean_losses,
            "key LONG, log_perplexity DOUBLE",
            order_by=["shard"],
        )


class _NgramTable:
    """Discounted n-gram probabilities and per-context backoff weights for one n-gram order in one shard."""

    def __init__(self, runs: list[dict], size: int, discounts: np.ndarray):
        self._keys, counts = _sum_runs(map(_unpack_run, runs))
        is_context_start = run_start_mask(self._keys // size)
        applied_discounts = discounts[np.minimum(counts, 3) - 1]
        context_indices = np.cumsum(is_context_start) - 1
        totals = np.bincount(context_indices, counts)
        self._size, self._contexts = size, self._keys[is_context_start] // size
        self._kept = (counts - applied_discounts) / totals[context_indices]
        self._handed_down = np.bincount(context_indices, applied_discounts) / totals

    def interpolate(self, keys: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
        """Return the interpolated probabilities of the n-gram ``keys``, given those of the next lower order."""
        if not len(self._keys):
            return lower
        key_indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        contexts = keys // self._size
        context_indices = np.minimum(
            np.searchsorted(self._contexts, contexts), len(self._contexts) - 1
        )
        backoff_weights = np.where(
            self._contexts[context_indices] == contexts,
            self._handed_down[context_indices],
            1,
        )
        return (
            self._kept[key_indices] * (self._keys[key_indices] == keys)
            + backoff_weights * lower
        )


def _build_lexicons(texts: DataFrame) -> tuple[dict[str, Lexicon], Lookup | None]:
    """Build each model's lexicon, plus a ``word`` to ``id`` lookup for any repeated words over the broadcast limit."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(
                ["model", "word", "n"],
                Words.tokens(Texts.of(batch["text"])).count_by(batch["model"]).columns,
            )
        )

    words = map_batches(
        texts, count_words, "model STRING, word STRING, n LONG", _BATCH_BYTES
    )
    eos_tokens = texts.selectExpr("model", "CAST(NULL AS STRING) AS word", "1L AS n")
    counts = scratch_table(
        words.union(eos_tokens).groupBy("model", "word").agg(F.sum("n").alias("n"))
    )
    # Safe to collect: a model has at most sqrt(2 * token count) distinct frequencies.
    histogram = counts.groupBy("model", col("word").isNull().alias("is_end"), "n")
    histogram = histogram.agg(
        F.count("*").alias("width"),
        F.sum(octet_length("word") + _WORD_BYTES).alias("bytes"),
    )
    histogram = sorted(histogram.collect(), key=lambda row: -row.n)
    rare_types = Counter(
        {row.model: row.width for row in histogram if not row.is_end and row.n == 1}
    )
    vocab_bins = [row for row in histogram if not row.is_end and row.n > 1]
    num_broadcast_bins = np.searchsorted(
        np.cumsum([row.bytes for row in vocab_bins]),
        broadcast_limit(texts.sparkSession),
        "right",
    )
    is_broadcast = col("n") > (
        vocab_bins[num_broadcast_bins].n if num_broadcast_bins < len(vocab_bins) else 1
    )
    vocab_df = counts.filter("word IS NOT NULL AND n > 1")
    broadcast_vocab = vocab_df.filter(is_broadcast).toArrow()
    lexicons = {}
    for name, text_count in ((row.model, row.n) for row in histogram if row.is_end):
        model_vocab = broadcast_vocab.filter(pc.field("model") == name).sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        runs = [
            (text_count, 1),
            (rare_types[name], 1),
            *((row.n, row.width) for row in vocab_bins if row.model == name),
        ]
        (counts, widths), words = np.array(runs).T, model_vocab["word"].combine_chunks()
        growth_factor = int(
            np.clip(
                counts @ widths // (SHARDS_BEFORE_GROWTH * TOKENS_PER_SHARD),
                1,
                MAX_SHARD_GROWTH,
            )
        )
        lexicons[name] = Lexicon(
            words, counts, widths, rare_types[name], growth_factor * TOKENS_PER_SHARD
        )
    if num_broadcast_bins == len(vocab_bins):
        return lexicons, None

    first_ids = [(name, lexicon.first_unlisted) for name, lexicon in lexicons.items()]
    first_ids = broadcast(
        create_literal_table(
            texts.sparkSession, first_ids, "model STRING, first_id LONG"
        )
    )
    overflow_df = with_position(
        vocab_df.filter(~is_broadcast), [desc("n"), "word"], ["model"]
    ).join(first_ids, "model")
    return lexicons, Lookup(
        overflow_df.selectExpr("model", "word", "first_id + position AS id"),
        ["model", "word"],
    )


def _with_overflow_words(
    texts: DataFrame, lexicons: Broadcast, overflow: Lookup
) -> DataFrame:
    """Add an ``unlisted`` column with the overflow entries of all texts sharing the row's ``model`` and ``key``."""

    def find_missing_words(batch: pa.RecordBatch) -> Columns:
        column_chunks = {"model": [], "key": [], "word": []}
        for name, lexicon, rows in _split_by_model(batch, lexicons.value):
            word_counts = Words.tokens(Texts.of(rows["text"])).count_by(rows["key"])
            word_counts = word_counts.filter(
                pc.invert(pc.is_in(word_counts["word"], lexicon.words))
            )
            column_chunks["model"].append(pa.repeat(name, len(word_counts)))
            column_chunks["key"] += word_counts["label"].chunks
            column_chunks["word"] += word_counts["word"].chunks
        return {
            column: pa.concat_arrays(chunks) if chunks else []
            for column, chunks in column_chunks.items()
        }

    keyed_texts = texts.select("model", "key", "text")
    missing_words = map_batches(
        keyed_texts,
        find_missing_words,
        "model STRING, key LONG, word STRING",
        _BATCH_BYTES,
    )
    matched_words = overflow.attach_to(missing_words, "inner")
    entries = collect_set(struct(*overflow.table.drop("model").columns)).alias(
        "unlisted"
    )
    return lookup_join(
        keyed_texts,
        matched_words.groupBy("model", "key").agg(entries),
        ["model", "key"],
    )


def _continuations_by_id(unigrams: DataFrame, lexicons: Broadcast) -> DataFrame:
    """Unpack unigram runs into one row per ``model`` and ``id``, with ``continuations`` and ``is_listed``."""

    def unpack(group_key: tuple, runs: Iterator[dict]) -> Iterator[Columns]:
        for ids, counts in map(_unpack_run, runs):
            is_broadcast = ids < lexicons.value[group_key[0]].first_unlisted
            yield {
                "model": pa.repeat(group_key[0], len(ids)),
                "id": ids,
                "continuations": counts,
                "is_listed": is_broadcast,
            }

    schema = "model STRING, id LONG, continuations LONG, is_listed BOOLEAN"
    return stream_groups(unigrams, ["model", "shard"], unpack, schema)


def _discounts(tally: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if tally.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * tally[0]
            / (tally[0] + 2 * tally[1])
            * tally[1:]
            / tally[:-1]
        )
        if (discounts > 0).all():
            return discounts
    return np.array(FALLBACK_DISCOUNTS)


def _split_by_model(
    batch: pa.RecordBatch, lexicons: dict[str, Lexicon]
) -> Iterator[tuple[str, Lexicon, pa.RecordBatch]]:
    for name in batch["model"].unique().to_pylist():
        if name in lexicons:
            yield name, lexicons[name], batch.filter(pc.equal(batch["model"], name))


def _count_trigrams(batch: pa.RecordBatch, lexicons: dict[str, Lexicon]) -> Columns:
    """Count the occurrences of each trigram in a batch, returning one run per model and shard."""
    runs = []
    for name, lexicon, rows in _split_by_model(batch, lexicons):
        ids = lexicon.token_ids(rows)
        for shard, _, keys in lexicon.by_shard(lexicon.contexts(ids), ids):
            runs.append(_pack_run(name, shard, 3, *np.unique(keys, return_counts=True)))
    return _runs_to_columns(runs)


def _build_requests(
    batches: Iterator[pa.RecordBatch], lexicons: dict[str, Lexicon]
) -> Iterator[Columns]:
    """Batch texts into scoring requests. The input must be sorted by model and key."""
    model_batches = (
        model_batch
        for batch in batches
        for model_batch in _split_by_model(batch, lexicons)
    )
    for name, group in groupby(model_batches, lambda model_batch: model_batch[0]):
        buffer = []
        for _, lexicon, rows in group:
            rows = rows.filter(run_start_mask(rows["key"].to_numpy()))
            buffer.append(
                (
                    rows["key"].to_numpy(),
                    lexicon.token_ids(rows),
                    *_overflow_continuations(rows),
                )
            )
            if sum(len(ids) for _, ids, _, _ in buffer) >= TOKENS_PER_REQUEST:
                yield build_request_runs(
                    name, lexicon, *map(np.concatenate, zip(*buffer))
                )
                buffer = []
        if buffer:
            yield build_request_runs(
                name, lexicons[name], *map(np.concatenate, zip(*buffer))
            )


def build_request_runs(
    model: str,
    lexicon: Lexicon,
    text_keys: np.ndarray,
    ids: np.ndarray,
    overflow_ids: np.ndarray,
    overflow_counts: np.ndarray,
) -> Columns:
    """Pack the trigrams of one ``batch`` of texts into one run per shard, pairing each trigram with its text index.

    Each run includes the ``continuations`` counts of the overflow words it predicts. Text keys and lengths are sent
    only once, in a metadata run for shard -1, and are later combined with the shard responses.
    """
    batch_id = int.from_bytes(
        hashlib.sha256(model.encode() + text_keys.tobytes()).digest()[:8], signed=True
    )
    text_offsets = np.append(0, np.flatnonzero(ids == _EDGE) + 1)
    overflow_order = np.argsort(overflow_ids)
    runs = [
        _pack_run(model, -1, _REQUEST, np.arange(len(text_keys)), np.diff(text_offsets))
    ]
    continuations = [None]
    text_indices = offsets_to_segment_ids(text_offsets)
    for shard, indices, keys in lexicon.by_shard(lexicon.contexts(ids), ids):
        order = sort_order(keys)
        runs.append(
            _pack_run(model, shard, _REQUEST, keys[order], text_indices[indices[order]])
        )
        target_ids = ids[indices[order]]
        target_ids = target_ids[target_ids >= lexicon.first_unlisted]
        continuations.append(
            overflow_counts[
                overflow_order[
                    np.searchsorted(overflow_ids, target_ids, sorter=overflow_order)
                ]
            ]
        )
    text_keys_column = [text_keys] + [None] * (len(runs) - 1)
    return _runs_to_columns(runs) | {
        "batch": [batch_id] * len(runs),
        "continuations": continuations,
        "text_keys": text_keys_column,
    }


def _overflow_continuations(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and continuation counts of the rows' overflow words."""
    if "unlisted" not in rows.column_names:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    entries = rows["unlisted"].flatten()
    return entries.field("id").to_numpy(), entries.field("continuations").to_numpy()


def _score_requests(runs: Iterator[dict], lexicon: Lexicon) -> Iterator[Columns]:
    """Yield a run of total loss by text index for each request to a shard. Count runs must precede the requests."""
    count_runs, tables = {2: [], 3: []}, None
    for run in runs:
        if run["order"] != _REQUEST:
            count_runs[run["order"]].append(run)
            continue
        response = {name: [value] for name, value in run.items()} | {
            "continuations": [None]
        }
        if run["shard"] >= 0:
            tables = tables or [
                _NgramTable(count_runs[order], lexicon.size, lexicon.discounts[order])
                for order in (2, 3)
            ]
            request_keys, text_indices = _unpack_run(run)
            is_new_key = run_start_mask(request_keys)
            last = request_keys % lexicon.size
            continuations = lexicon.continuations.take(last, mode="clip")
            continuations[last >= lexicon.first_unlisted] = run["continuations"]
            trigrams = request_keys[is_new_key]
            lower = lexicon.unigrams(continuations[is_new_key])
            lower = tables[0].interpolate(
                lexicon.bigrams(run["shard"], trigrams), lower
            )
            losses = -np.log(tables[1].interpolate(trigrams, lower))[
                np.cumsum(is_new_key) - 1
            ]
            losses[last == _RARE] += np.log1p(lexicon.rare_types)
            sums = np.bincount(text_indices, np.rint(losses / _LOSS_UNIT)).astype(
                np.int64
            )
            response |= _runs_to_columns(
                [
                    _pack_run(
                        run["model"],
                        run["shard"],
                        _REQUEST,
                        np.flatnonzero(sums),
                        sums[sums != 0],
                    )
                ]
            )
        yield response


def _mean_losses(batch: tuple, answers: Iterator[dict]) -> Iterator[Columns]:
    """Aggregate a batch's shard responses into a mean loss per text. The run of keys and lengths must come first."""
    keys = token_counts = losses = None
    for response in answers:
        if keys is None:
            keys, (token_counts, losses) = response["text_keys"], np.zeros(
                (2, response["size"]), np.int64
            )
        text_indices, values = _unpack_run(response)
        (token_counts if response["shard"] < 0 else losses)[text_indices] += values
    yield {"key": keys, "log_perplexity": losses / token_counts * _LOSS_UNIT}


def _hashes(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return RollingHash(texts.data).between(texts.bounds[:-1], texts.bounds[1:])


def _bigram_continuations(run: dict, lexicon: Lexicon) -> Iterator[tuple]:
    """Yield runs of bigram continuation counts (distinct preceding words) from a trigram run."""
    keys, counts = np.unique(
        lexicon.bigrams(run["shard"], _unpack_run(run)[0]), return_counts=True
    )
    for shard, indices in _group_indices_by_value(
        lexicon.shards_of(keys - keys % lexicon.size)
    ):
        yield _pack_run(run["model"], shard, 2, keys[indices], counts[indices])


def _unigram_continuations(run: dict, lexicon: Lexicon) -> Iterator[tuple]:
    """Yield runs of unigram continuation counts (distinct preceding words) from a bigram run, sharded by id range."""
    ids, counts = np.unique(_unpack_run(run)[0] % lexicon.size, return_counts=True)
    for shard, indices in _group_indices_by_value(ids // lexicon.tokens_per_shard):
        yield _pack_run(run["model"], shard, 1, ids[indices], counts[indices])


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order."""
    order = sort_order(values)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(values[order])), len(order)]
    ):
        yield int(values[order[start]]), order[start:end]


def _replicate_bigrams_to_shards(run: dict, lexicon: Lexicon) -> Iterator[tuple]:
    """Replicate a run's bigrams to every shard whose range covers trigrams ending in them."""
    (keys, counts), size, edges = _unpack_run(run), lexicon.size, lexicon.edges
    middle_ids = keys // size
    for shard in range(
        run["shard"], np.searchsorted(edges, (middle_ids[-1] + 1) * size)
    ):
        shard_slice = slice(
            *np.searchsorted(
                middle_ids, [edges[shard] // size, (edges[shard + 1] - 1) // size + 1]
            )
        )
        yield _pack_run(run["model"], shard, 2, keys[shard_slice], counts[shard_slice])


def _map_runs(
    runs: DataFrame,
    lexicons: Broadcast,
    transform: Callable[[dict, Lexicon], Iterator[tuple]],
) -> DataFrame:
    def transform_batch(batch: pa.RecordBatch) -> Columns:
        return _runs_to_columns(
            [
                new_run
                for run in batch.to_pylist()
                for new_run in transform(run, lexicons.value[run["model"]])
            ]
        )

    return map_batches(runs, transform_batch, _RUN)


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Materialize one run of summed counts per shard, with a ``tally`` of how many n-grams have counts 0 to 4."""

    def merge(group_key: tuple, shard_runs: Iterator[dict]) -> Iterator[Columns]:
        keys, counts = _sum_runs(map(_unpack_run, shard_runs))
        tally = np.bincount(counts[counts < 5], minlength=5)
        yield _runs_to_columns([_pack_run(*group_key, keys, counts)]) | {
            "tally": [tally]
        }

    return scratch_table(
        stream_groups(
            runs, ["model", "shard", "order"], merge, f"{_RUN}, tally ARRAY<LONG>"
        )
    )


def _sum_runs(
    runs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key incrementally, so memory use scales with the number of distinct keys."""

    def sum_by_key(
        buffered_runs: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffered_runs))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)

    buffer = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    num_pending = 0
    for run in runs:
        buffer.append(run)
        num_pending += len(run[0])
        if num_pending > max(len(buffer[0][0]), TOKENS_PER_SHARD):
            buffer, num_pending = [sum_by_key(buffer)], 0
    return sum_by_key(buffer)


def _pack_run(
    model: str, shard: int, order: int, keys: np.ndarray, values: np.ndarray
) -> tuple:
    """Serialize sorted keys and their values. Byte planes are compressed separately, as their distributions differ."""

    def encode_planes(numbers: np.ndarray) -> list[bytes]:
        width = (int(numbers.max(initial=0)).bit_length() + 7) // 8
        planes = (
            np.ascontiguousarray(numbers, "<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :width]
            .T
        )
        if len(numbers) < _LEAST_COMPRESSED:
            return [planes.tobytes()]
        return [pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes]

    return (
        model,
        shard,
        order,
        len(keys),
        encode_planes(np.diff(keys, prepend=0)),
        encode_planes(values),
    )


def _unpack_run(run: dict) -> tuple[np.ndarray, np.ndarray]:
    def decode_planes(planes: list[bytes]) -> np.ndarray:
        size = run["size"]
        data = b"".join(
            planes
            if size < _LEAST_COMPRESSED
            else (pa.decompress(plane, size, "zstd") for plane in planes)
        )
        byte_matrix = np.zeros((size, 8), np.uint8)
        width = len(data) // max(size, 1)
        byte_matrix[:, :width] = np.frombuffer(data, np.uint8).reshape(width, size).T
        return byte_matrix.view("<i8").ravel()

    return np.cumsum(decode_planes(run["keys"])), decode_planes(run["values"])


def _runs_to_columns(runs: list[tuple]) -> dict[str, list]:
    names = ["model", "shard", "order", "size", "keys", "values"]
    return {name: [run[index] for run in runs] for index, name in enumerate(names)}
