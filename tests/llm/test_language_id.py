"""Tests for language ID from text, with markup, domain suffix and host resolving ambiguity. URLs are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from datalathe.llm.language_id import (
    SMOOTHING,
    fit_text_model,
    identify_languages,
    extract_page_features,
)
from datalathe.llm.queries import read_corpus_table
from datalathe.runtime import create_literal_table
from tests.llm import plain

# The two synthetic languages are symmetric, so their shared word is equally likely in both.
ENGLISH = "the thin thing " * 3
GERMAN = "das dock docks " * 3
EITHER = "zulu"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{ENGLISH} {EITHER}", "en"),
        (f"{GERMAN} {EITHER}", "de"),
        ("unlabelled", None),
        (None, "fr"),
    ] * 50
    return fit_text_model(create_literal_table(spark, rows, "text STRING, lang STRING"))


@pytest.fixture
def identify(table, model):
    def run(rows: list[tuple], **options) -> list:
        rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
        docs = table(
            rows_with_ids, "doc_id LONG, text STRING, url STRING, declared STRING"
        )
        return plain.collect_sorted(identify_languages(docs, model, **options))

    return run


def test_each_metadata_signal_resolves_ambiguous_text(identify, as_if_large):
    cases = {
        (EITHER, "https://news.one.example/a", None): "de",
        (EITHER, "https://user@NEW.one.example:80/b", None): "de",
        (EITHER, "intl.one.example", None): "en",
        (EITHER, "http://two.example", None): "en",
        (EITHER, "http://unseen.at/", None): "de",
        (EITHER, "http://unseen.co.uk/", None): "en",
        (EITHER, None, "de-CH"): "de",
        (EITHER, None, "EN"): "en",
        (ENGLISH, "https://news.one.example/c", "de"): "en",
    }
    host_rows = [(GERMAN, "https://news.one.example/", None)] * 30 + [
        (ENGLISH, "https://intl.one.example/", None)
    ] * 8
    rows = identify(
        [*cases, *host_rows, *[(ENGLISH, "https://two.example/", None)] * 22]
    )
    assert [row.language for row in rows[: len(cases)]] == list(cases.values())


def test_prior_uses_leave_one_out_hierarchical_smoothing(identify):
    hosts = {
        EITHER * 4: "a.one.example",
        GERMAN: "b.one.example",
        ENGLISH: "two.example",
    }
    rows = identify([(text, host, None) for text, host in hosts.items()])
    corpus_prior = 2 / 5
    suffix_prior = (1 + SMOOTHING * corpus_prior) / (2 + SMOOTHING)
    german = 1 + SMOOTHING * suffix_prior
    english = SMOOTHING * suffix_prior
    assert (rows[0].language, rows[0].confidence) == (
        "de",
        pytest.approx(german / (german + english), abs=1e-3),
    )


def test_corpus_evidence_overrides_unreliable_declared_language(identify):
    rows = identify(
        [(EITHER, None, "en"), *[(GERMAN, None, "en"), (ENGLISH, None, "de")] * 30]
    )
    assert rows[0].language == "de"


def test_rejects_unknown_scripts_non_alphabetic_texts_and_unwanted_languages(identify):
    texts = [ENGLISH.upper(), GERMAN, "совсем другой язык", "12345 !!", None]
    rows = identify([(text, None, None) for text in texts], wanted=["en"])
    assert [(row.language, row.kept) for row in rows] == [
        ("en", True),
        ("de", False),
        *[("und", False)] * 3,
    ]


def test_empty_model_keeps_all_texts_with_letters(documents):
    docs = documents(["words", "..."])
    assert [
        row.kept
        for row in plain.collect_sorted(identify_languages(docs, fit_text_model(docs)))
    ] == [True, False]


def test_extracts_text_and_declared_language_from_html(table):
    page = "<HTML dir=ltr LANG='fr-CA'><script>a<b</script><!-- c --><nav>d</nav><p>un&nbsp;mot<style>e"
    rows = (
        table([(page,), ("<p>x</p>",), (None,)], "html STRING")
        .select(*extract_page_features())
        .collect()
    )
    actual = [(row.text and row.text.split(), row.declared) for row in rows]
    assert actual == [(["un", "mot"], "fr"), (["x"], ""), (None, None)]


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    docs = read_corpus_table(spark, medium_tables, "documents")
    is_held_out = xxhash64("text") % 2 == 0
    trained_model = fit_text_model(docs.filter(~is_held_out))
    rows = identify_languages(
        docs.filter(is_held_out), trained_model, keep=["lang"]
    ).collect()
    assert sum(row.kept and row.language == row.lang for row in rows) > 0.98 * len(rows)


def test_likelihoods_match_reference_trigram_model(table):
    def trigrams(text: str) -> list[str]:
        padded = f" {text} "
        return [padded[i : i + 3] for i, char in enumerate(text) if char != " "]

    samples = {"aa": "the cat sat on the mat", "bb": "el gato se sentó"}
    text = "the gato sat"
    model = fit_text_model(table(samples.items(), "lang STRING, text STRING"))
    ratios = []
    for counts in (Counter(trigrams(sample)) for sample in samples.values()):
        escape_prob = len(counts) / (len(counts) + counts.total())
        frequencies = (counts[trigram] / counts.total() for trigram in trigrams(text))
        ratios.append(
            math.prod(
                (1 - escape_prob) * freq * 2**16 + escape_prob for freq in frequencies
            )
            ** (1 / 3)
        )
    (row,) = identify_languages(
        table([(1, text)], "doc_id LONG, text STRING"), model
    ).collect()
    assert (row.language, row.confidence) == (
        "aa",
        pytest.approx(ratios[0] / (sum(ratios) + 1), rel=1e-5),
    )


def test_posterior_ties_are_broken_alphabetically(table, documents):
    model = fit_text_model(
        table([("zz", "same words"), ("aa", "same words")], "lang STRING, text STRING")
    )
    assert identify_languages(documents(["same words"]), model).first().language == "aa"
