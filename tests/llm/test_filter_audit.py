"""Test that the filter audit matches applying the filters sequentially, for every permutation."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import coalesce, col, length, lit

from datalathe.llm import filter_audit
from datalathe.llm.filter_audit import audit_filters, standard_rules
from tests.helpers import assert_rows
from tests.llm import plain

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING"
LONG_TEXT = plain.random_text(0, 200_000, vocabulary=10**9)
TEXTS = [
    None,
    "",
    "ab cd ef",
    "ba dc fe",
    "A B C",
    "x x x x #",
    "é É ü",
    LONG_TEXT,
    LONG_TEXT[:-1] + "!",
]
ROWS = [(i, TEXTS[i % 9], ["en", None, "", "de"][i % 4]) for i in range(20)]
ROWS += [(100 + i, "ab cd ef", "en") for i in range(300)]
ROWS += [(-1, "one of its kind", "en")] * 2 + [
    (2, "A B C", "fr"),
    (13, "new one here", None),
    (None, "ab cd ef", "en"),
]


def reference_failed_filters(doc_id: int | None, text: str | None) -> set[str]:
    text, words = text or "", (text or "").split()
    earlier_texts = [
        row_text or ""
        for row_id, row_text, _ in ROWS
        if None not in (row_id, doc_id) and row_id < doc_id
    ]
    failure_flags = {
        "short": len(words) < 3,
        "repetitive": 2 * len(set(words)) < len(words),
        "capitals": 100 * sum(map(text.count, "ABC")) > 3 * len(text),
        "symbols": "#" in text,
        "duplicate": text in earlier_texts,
    }
    return {name for name, fails in failure_flags.items() if fails}


@pytest.mark.parametrize("collides", [False, True])
def test_audit_matches_sequential_filtering_for_every_permutation(
    table, as_if_large, monkeypatch, collides
):
    monkeypatch.setattr(filter_audit, "BYTES_PER_SALT", 500)
    if collides:
        monkeypatch.setattr(
            filter_audit, "text_hash", lambda: coalesce(length("text"), lit(0))
        )
    docs_df = table(ROWS, DOCUMENT_SCHEMA).select(
        "*", *(lit(0).alias(name) for name in ["hash", "part", "failed", "a.b"])
    )
    labels_df = table(
        [(3, 1), (3, 1), (3, 0), (4, 1), (5, None), (101, 1), (None, 1)],
        "doc_id LONG, quality INT",
    )
    audit = audit_filters(docs_df, standard_rules(min_words=3))

    evaluated_rows = [
        (lang or "", doc_id, reference_failed_filters(doc_id, text))
        for doc_id, text, lang in ROWS
    ]
    expected = []
    for group in {group for group, _, _ in evaluated_rows}:
        group_rows, steps, shapley = (
            [row[1:] for row in evaluated_rows if row[0] == group],
            [],
            Counter(),
        )
        for order in permutations(audit.names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                failure_sets = [failed for _, failed in group_rows if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                )
                steps.append(
                    (
                        group,
                        list(order),
                        step,
                        name,
                        *counts,
                        sum(doc_id in (3, 4, 101) for doc_id in removed),
                    )
                )
                shapley[name] += len(removed)
        expected += [(*step, shapley[step[3]]) for step in steps]
    assert_rows(audit.steps(labels_df, {"good": col("quality") == 1}), expected)
    assert audit.failures().filter("doc_id = 14").first().filters == [
        "repetitive",
        "symbols",
        "duplicate",
    ]


def test_null_rule_result_counts_as_pass(table):
    docs_df = table(
        [(1, "a", None), (2, "b", 0.1)], "doc_id LONG, text STRING, score DOUBLE"
    )
    steps_df = (
        audit_filters(docs_df, {"low": col("score") < 0.5})
        .steps()
        .filter("filter = 'low'")
    )
    assert_rows(
        steps_df.select("part", "kept", "removed", "shapley"), [("", 1, 1, 2)] * 2
    )


def test_empty_input_returns_no_steps(table):
    assert (
        audit_filters(table([], DOCUMENT_SCHEMA), standard_rules()).steps().collect()
        == []
    )


def test_rejects_duplicate_filter_names(table):
    with pytest.raises(ValueError, match="different names"):
        audit_filters(table([], DOCUMENT_SCHEMA), {"duplicate": lit(True)})
