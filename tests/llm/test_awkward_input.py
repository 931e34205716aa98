"""Test every operator on nulls, empty and very long texts, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from datalathe.llm.byte_pairs import encode_texts
from datalathe.llm.decontamination import decontaminate
from datalathe.llm.language_id import fit_text_model, identify_languages
from datalathe.llm.license_scan import scan_licenses
from datalathe.llm.near_duplicates import near_duplicate_groups
from datalathe.llm.perplexity import grade_by_perplexity
from datalathe.llm.personal_data import find_personal_data
from datalathe.llm.quality_rules import apply_quality_rules, fit_references
from datalathe.llm.repeated_passages import remove_repeated_passages
from datalathe.llm.secret_scan import scan_secrets
from tests.llm import plain

# The email address and the token are fake.
TYPICAL_TEXT = f"{plain.random_text(0, 60)} a@b.example token = {plain.sha256('made up')}. Released under the MIT License."
LONG_TEXT = plain.random_text(1, 200_000)
ROWS = [
    (1, None),
    (2, ""),
    (3, TYPICAL_TEXT),
    (3, TYPICAL_TEXT),
    (3, "other"),
    (None, TYPICAL_TEXT),
    (None, None),
    (4, LONG_TEXT),
]
CONFLICTING_COLUMNS = [
    "key",
    "spans",
    "kept",
    "model",
    "row",
    "labels",
    "_kept",
    "a.b `c`",
    "n_words",
    "count",
    "first",
]

# Per operator: an output column, then its expected values for null or empty, typical, short and very long text.
EXPECTED = {
    "near_duplicates": ("n_shingles", 0, 65, 1, 199_996),
    "personal_data": (
        "masked_text",
        "",
        TYPICAL_TEXT.replace("a@b.example", "[EMAIL]"),
        "other",
        LONG_TEXT,
    ),
    "quality_rules": ("n_words", 0, 69, 1, 200_000),
    "languages": ("language", "und", "en", "en", "en"),
    "perplexity": ("kept", False, True, True, True),
    "repeated_passages": ("kept_bytes", b"", b"", b"other", LONG_TEXT.encode()),
    "secrets": ("n_secrets", 0, 1, 0, 0),
    "licenses": ("labels", [], ["mit"], [], []),
    "contamination": ("n_hit", 0, 3, 0, 0),
    "tokens": ("decoded_text", "", TYPICAL_TEXT, "other", LONG_TEXT),
}


@pytest.fixture
def operators(table, tagger, forest, tokenizer):
    benchmark_df = table([(1, "the MIT license")], "item_id LONG, text STRING")
    training_df = table(
        [("other", "en"), (TYPICAL_TEXT, "en")], "text STRING, lang STRING"
    )
    return {
        "near_duplicates": near_duplicate_groups,
        "personal_data": lambda df, keep: find_personal_data(df, tagger, keep=keep),
        "quality_rules": lambda df, keep: apply_quality_rules(
            df, fit_references(df), keep=keep
        ),
        "languages": lambda df, keep: identify_languages(
            df, fit_text_model(training_df), keep=keep
        ),
        "perplexity": lambda df, keep: grade_by_perplexity(
            df, df, kept_share=1, keep=keep
        ),
        "repeated_passages": remove_repeated_passages,
        "secrets": lambda df, keep: scan_secrets(df, forest, keep=keep),
        "licenses": scan_licenses,
        "contamination": lambda df, keep: decontaminate(df, benchmark_df, keep=keep),
        "tokens": lambda df, keep: encode_texts(
            df, tokenizer, round_trip=True, keep=keep
        ),
    }


def make_edge_case_documents(table, rows: list[tuple]):
    indexed_rows = [
        (index, *row, "en" if index % 3 else None) for index, row in enumerate(rows)
    ]
    docs_df = table(indexed_rows, "number INT, doc_id LONG, text STRING, lang STRING")
    return docs_df.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_handles_edge_case_rows_and_preserves_passthrough_columns(
    table, operators, name
):
    column, empty, typical, short, very_long = EXPECTED[name]
    result_df = operators[name](
        make_edge_case_documents(table, ROWS),
        keep=["number", "doc_id", *CONFLICTING_COLUMNS],
    )
    rows = sorted(result_df.collect(), key=lambda row: row.number)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert {row[name] for row in rows for name in ("key", "_kept", "a.b `c`")} == {
        "own"
    }
    expected = [empty, empty, typical, typical, short, typical, empty, very_long]
    assert [row[column] == value for row, value in zip(rows, expected)] == [True] * len(
        ROWS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_empty_input_returns_empty_result(table, operators, name):
    result_df = operators[name](make_edge_case_documents(table, []), keep=["doc_id"])
    assert result_df.collect() == [] and EXPECTED[name][0] in result_df.columns
