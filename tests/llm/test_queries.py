"""Corpus queries on the sample tables match their SQL equivalents, brute-force references or ground-truth labels."""

import re

import pytest

from datalathe.llm import queries, queries_sql
from datalathe.llm.license_scan import PHRASES
from tests.helpers import assert_matches_sql, read_pandas
from tests.llm import plain
from tests.llm.test_byte_pairs import reference_token_ids


@pytest.fixture(scope="module")
def texts(medium_tables) -> list[str]:
    return read_pandas(medium_tables, "documents").sort_values("doc_id").text.tolist()


@pytest.fixture
def run(spark, medium_tables):
    return lambda query: plain.collect_sorted(query(spark, medium_tables))


def compute_retention_rates(rows: list, data_dir: str) -> list[float]:
    """Return the fraction of rows kept for each quality label, as [bad, good]."""
    quality_by_doc_id = (
        read_pandas(data_dir, "labels").set_index("doc_id").quality.to_dict()
    )
    kept_by_label = [
        [row.kept for row in rows if quality_by_doc_id.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    return [sum(flags) / len(flags) for flags in kept_by_label]


@pytest.mark.parametrize(
    "name", ["near_duplicates", "contamination", "filter_interactions"]
)
def test_queries_match_sql(spark, medium_tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_tables),
        getattr(queries_sql, name.upper()),
        medium_tables,
    )


def test_personal_data(run, texts):
    rows = run(queries.personal_data)
    for row, spans in zip(rows, map(plain.pattern_spans, texts), strict=True):
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            plain.sha256(",".join("{}:{}:{}".format(*span) for span in spans)),
        )
    assert sum(row.n_tagged for row in rows) <= len(rows) / 500


def test_quality_rules(run, texts, medium_tables):
    rows = run(queries.quality_rules)
    assert [row[1:7] for row in rows] == list(map(plain.quality_counts, texts))
    bad_retention, good_retention = compute_retention_rates(
        [row for row in rows if not row.base_failed], medium_tables
    )
    assert bad_retention < 0.1 and good_retention > 0.99


def test_languages(spark, medium_tables):
    docs, pages = (read_pandas(medium_tables, name) for name in ("documents", "pages"))
    expected = {(doc_id, None): lang for doc_id, lang in zip(docs.doc_id, docs.lang)}
    expected |= {
        (None, page_id): re.search('lang="(..)"', html)[1]
        for page_id, html in zip(pages.page_id, pages.html)
    }
    rows = queries.languages(spark, medium_tables).collect()
    assert len(rows) == len(expected)
    assert sum(
        row.kept and row.language == expected[row[:2]] for row in rows
    ) > 0.99 * len(rows)


def test_perplexity_grades(run, medium_tables):
    bad_retention, good_retention = compute_retention_rates(
        run(queries.perplexity_grades), medium_tables
    )
    assert bad_retention < 0.5 and good_retention > 0.95


def test_repeated_passages(run, texts):
    sizes = [len(text.encode()) for text in texts]
    results = plain.without_repeats(texts, 200)
    expected = [
        (size, size - len(kept_bytes), len(spans), plain.sha256(kept_bytes))
        for size, (spans, kept_bytes) in zip(sizes, results)
    ]
    assert [row[1:] for row in run(queries.repeated_passages)] == expected


def test_secrets(run, texts):
    token_matches = [
        re.finditer(r'(?i)(?<=token = ")[0-9a-f]{40}', text) for text in texts
    ]
    expected = [
        ",".join("{}:{}".format(*match.span()) for match in matches)
        for matches in token_matches
    ]
    assert any(expected) and [row.spans for row in run(queries.secrets)] == expected


def test_licenses(run, texts):
    notices = {
        "GNU General Public License, version 3": "gpl-3",
        "All rights reserved": "all-rights-reserved",
    }
    for row, text in zip(run(queries.licenses), texts, strict=True):
        labels_by_position = dict(plain.find_phrase_positions(text, PHRASES))
        labels = {
            *labels_by_position.values(),
            *(label for notice, label in notices.items() if notice in text),
        }
        position_range = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:5] == (
            len(plain.tokenize(text, plain.ALPHANUMERIC_PATTERN)),
            len(labels_by_position),
            *position_range,
        )
        assert (row.base_labels, row.labels) == (
            ",".join(sorted({*labels_by_position.values()})),
            ",".join(sorted(labels)),
        )


def test_token_round_trip(run, texts, tokenizer):
    encoded = zip(reference_token_ids(tokenizer.vocabulary, texts), texts)
    expected = [
        (len(ids), plain.sha256(",".join(map(str, ids))), plain.sha256(text))
        for ids, text in encoded
    ]
    assert [row[1:] for row in run(queries.token_round_trip)] == expected
