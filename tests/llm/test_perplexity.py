"""Tests that the sharded Kneser-Ney model matches the reference and that perplexity is graded per language."""

import random

import numpy as np
import pyarrow as pa
import pytest

from datalathe.llm import kneser_ney
from datalathe.llm.kneser_ney import NgramModels
from datalathe.llm.perplexity import grade_by_perplexity
from datalathe.operators.joins import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from datalathe.runtime import session_settings
from tests.llm import plain


def random_sentence(seed: int, length: int = 40, vocab_size: int = 300) -> str:
    """Generate a sentence with highly skewed word frequencies, where most words depend on the previous word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(length):
        word_ids.append(
            (word_ids[-1] * 7 + 1) % 23
            if rng.random() < 0.6
            else int(vocab_size ** rng.random())
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_reference_model_probabilities_sum_to_one():
    model = plain.KneserNey([random_sentence(seed) for seed in range(50)])
    for context in [("w1", "w8"), ("<edge>", "<edge>"), ("w8", "unseen")]:
        assert sum(
            model.probability((*context, word)) for word in model.vocabulary
        ) == pytest.approx(1)


def test_perplexities_match_reference_with_many_small_shards(
    table, as_if_large, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 90)
    monkeypatch.setattr(kneser_ney, "SCORED_BYTES_PER_TASK", 60)
    training = {
        "large": [random_sentence(seed) for seed in range(80)] + ["w1 " * 900],
        "tiny": ["a b a", "b"],
    }
    training_rows = [
        (name, text) for name, corpus in training.items() for text in corpus
    ]
    models = NgramModels.fit(table(training_rows, "model STRING, text STRING"))
    assert models.shards.filter("model = 'large' AND order = 3").count() > 20

    cases = [("large", random_sentence(seed)) for seed in range(70, 100)]
    cases += [("large", "new w1 w1 w1"), ("tiny", "b a c"), ("tiny", "")]
    rows = [(key, *case) for key, case in enumerate(cases)]
    texts = table(
        [*rows, *rows[:9], (-1, "absent", "a"), (-2, None, "a")],
        "key LONG, model STRING, text STRING",
    )
    reference_models = {
        name: plain.KneserNey(corpus) for name, corpus in training.items()
    }
    expected = {
        key: reference_models[name].log_perplexity(text) for key, name, text in rows
    }
    assert dict(models.log_perplexities(texts).collect()) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 20_000])
def test_retains_counts_for_words_seen_twice_in_large_corpus(
    spark, table, broadcast_bytes
):
    long_word = "long" * 30
    training = [random_sentence(seed, 1000, 50_000) for seed in range(450)] + [
        f"w1 seldom {long_word} w8"
    ] * 2
    cases = [
        training[-1],
        "w1 never heard w8",
        training[0][:300],
        *(random_sentence(seed, 20, 50_000) for seed in (500, 501)),
    ]
    texts = table(
        [(key, "all", text) for key, text in enumerate(cases)],
        "key LONG, model STRING, text STRING",
    )
    with session_settings(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        models = NgramModels.fit(
            table([("all", text) for text in training], "model STRING, text STRING")
        )
        scores = dict(models.log_perplexities(texts).collect())
    reference_model = plain.KneserNey(training)
    lexicon = models.lexicons.value["all"]
    assert scores == pytest.approx(
        dict(enumerate(map(reference_model.log_perplexity, cases))), abs=1e-5
    )
    assert (
        lexicon.size == len(reference_model.vocabulary)
        and lexicon.words.nbytes <= broadcast_bytes
    )


def test_trigram_keys_do_not_collide_with_ten_million_word_vocabulary():
    size = 10_000_000
    lexicon = kneser_ney.Lexicon(
        [], np.array([9, 0, 5_000_000, 2]), np.array([1, 1, 1, size - 3]), 0, 1 << 20
    )
    first, middle, last = np.append(
        np.random.default_rng(0).integers(size, size=(3, 5000)), [[0, size - 1]] * 3, 1
    )
    global_keys = []
    for shard, indices, keys in lexicon.by_shard(middle * size + first, last):
        assert (lexicon.bigrams(shard, keys) == (middle * size + last)[indices]).all()
        global_keys += [int(lexicon.edges[shard]) * size + key for key in keys.tolist()]
    assert sorted(global_keys) == sorted(
        (int(b) * size + int(a)) * size + int(c) for a, b, c in zip(first, middle, last)
    )


def test_shuffled_texts_exceed_per_language_perplexity_quantile(table):
    def shuffle_words(text: str) -> str:
        return " ".join(random.Random(0).sample(text.split(), len(text.split())))

    vocab_sizes = {"narrow": 30, "wide": 3000}
    trusted = [
        (random_sentence(seed, 120, size), lang)
        for lang, size in vocab_sizes.items()
        for seed in range(40)
    ]
    held_out = [
        (random_sentence(seed, 120, size), lang)
        for lang, size in vocab_sizes.items()
        for seed in range(100, 140)
    ]
    shuffled = [(shuffle_words(text), lang) for text, lang in held_out[::8]]
    rows = [
        *trusted,
        *held_out,
        *shuffled,
        ("w1 w8", "unlisted"),
        ("w1 w8", None),
        (" ", "wide"),
    ]
    docs = table(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id LONG, text STRING, lang STRING",
    )
    graded = plain.collect_sorted(
        grade_by_perplexity(docs, docs.filter("doc_id < 80"), keep=["doc_id", "lang"])
    )

    assert [(row.perplexity, row.kept) for row in graded[-3:]] == [
        (None, True),
        (None, True),
        (None, False),
    ]
    assert all(row.bucket == "tail" and not row.kept for row in graded[160:-3])
    for lang in vocab_sizes:
        lang_rows = [row for row in graded[:-3] if row.lang == lang]
        limit = np.quantile([row.perplexity for row in lang_rows], 0.9)
        assert all(
            row.limit == pytest.approx(limit) and row.kept == (row.perplexity <= limit)
            for row in lang_rows
        )
    train_mean, held_out_mean = (
        np.mean([np.log(row.perplexity) for row in split])
        for split in (graded[:80], graded[80:160])
    )
    assert train_mean == pytest.approx(held_out_mean, abs=0.1)


def test_ties_are_kept_at_both_quantile_cutoffs(table):
    texts = ["w1 w8 w11"] + ["w1 w8 w2 w3"] * 8 + ["w9 w7 w5 new words"]
    docs = table(
        [(doc_id, text, "en") for doc_id, text in enumerate(texts)],
        "doc_id LONG, text STRING, lang STRING",
    )
    trusted = table([("w1 w8 w11", "en")] * 9, "text STRING, lang STRING")
    graded = plain.collect_sorted(
        grade_by_perplexity(docs, trusted, kept_share=0.6, low_share=0.4)
    )
    assert [row.kept for row in graded] == [False] + [True] * 8 + [False]


def test_request_bytes_per_token_stay_bounded_as_shard_count_grows():
    vocab_size = 200_000
    n_tokens = kneser_ney.TOKENS_PER_REQUEST
    bytes_per_token = []
    counts = 10**9 // np.arange(1, vocab_size + 1)
    counts[0] = counts.sum() // 600
    ids = np.append(
        np.random.default_rng(0).choice(vocab_size, n_tokens, p=counts / counts.sum()),
        0,
    )
    for n_shards in (10, 300, 10_000):
        words = range(vocab_size - 2)
        lexicon = kneser_ney.Lexicon(
            words, counts, np.ones(vocab_size, int), 0, counts.sum() // n_shards + 1
        )
        runs = kneser_ney.build_request_runs(
            "all", lexicon, np.arange((ids == 0).sum()), ids, ids[:0], ids[:0]
        )
        assert len(runs["shard"]) > 0.8 * n_shards
        bytes_per_token.append(pa.table(runs).nbytes / n_tokens)
    assert max(bytes_per_token) < 8 and max(bytes_per_token) < 2 * min(bytes_per_token)


def test_words_with_colliding_hashes_get_distinct_ids():
    words = [
        "".join("ab"[(i.bit_count() + flip) % 2] for i in range(1024))
        for flip in (0, 1)
    ]
    lexicon = kneser_ney.Lexicon(
        pa.array(words), np.array([1, 0, 2]), np.array([1, 1, 2]), 0, 100
    )
    assert lexicon.token_ids(
        pa.record_batch({"text": [" ".join([*words, "new"])]})
    ).tolist() == [2, 3, 1, 0]
