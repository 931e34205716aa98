"""Tests for PII detection by pattern matching and context-based tagging. All personal data here is synthetic."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from datalathe.llm import skip_chain
from datalathe.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    find_pattern_spans,
)
from datalathe.llm.skip_chain import SkipChainField, TokenGraph
from datalathe.llm.starter_annotations import starter_annotations
from datalathe.llm.texts import Texts
from tests.llm import plain
from tests.llm.labelled_sentences import LABELLED_SENTENCES, unmarked

EXAMPLE_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind STRING, start LONG, end LONG>>"


def tag_texts(tagger, *texts: str) -> list[tuple[str, str]]:
    return [
        (span[0], texts[i][span[1] : span[2]])
        for i, span in tagger.tag(Texts.of(pa.array(texts)), 0.6)
    ]


def test_pattern_spans_match_reference():
    rng = random.Random(0)
    parts = [
        "a@b.c",
        *"_@..- ",
        "+1",
        *"(é٣0",
        "0255",
        "256",
        "1.2",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(5000)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    actual = [
        sorted(
            (span[:3] for span in find_pattern_spans(text)), key=lambda span: span[1]
        )
        for text in texts
    ]
    assert actual == list(map(plain.pattern_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_character_runs_do_not_cause_catastrophic_backtracking():
    assert not list(
        find_pattern_spans(
            "@ " + "a" * 300_000 + " +" + "7" * 300_000 + " 1.1.1." + "9" * 9000
        )
    )


@pytest.mark.parametrize(("edges", "tolerance"), [([], 1e-4), ([(0, 3), (3, 5)], 0.03)])
def test_marginals_are_exact_on_chains_and_approximate_on_loopy_graphs(
    edges, tolerance, monkeypatch
):
    monkeypatch.setattr(skip_chain, "TOLERANCE", 1e-6)
    rng = np.random.default_rng(0)
    crf = SkipChainField(
        *(
            rng.normal(0, 0.7, shape).astype(np.float32)
            for shape in [(1, 6, 3), (3, 3), (3, 3)]
        )
    )
    exact = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        score = (
            crf.unary[0, range(6), labels].sum()
            + crf.chain[labels[:-1], labels[1:]].sum()
        )
        exact[labels, range(6)] += np.exp(
            score + sum(crf.skip[labels[src], labels[dst]] for src, dst in edges)
        )
    skip_src, skip_dst = np.array(edges, np.int64).reshape(-1, 2).T + 1
    graph = TokenGraph(
        np.array([[2, 0, 1, 2, 3, 4, 5]]), np.array([0, 1, 1, 7]), skip_src, skip_dst
    )
    assert crf.marginals(graph)[:, 1:] == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    opening = "We met Mrs. Quillfeather there. "
    later = "the rain fell on and on. " * 40 + "so then Quillfeather left."
    assert tag_texts(tagger, opening + later) == [("name", "Quillfeather")] * 2
    assert tag_texts(tagger, opening, later) == [("name", "Quillfeather")]
    chain_tagger = replace(
        tagger, field=replace(tagger.field, skip=np.zeros_like(tagger.field.skip))
    )
    assert tag_texts(chain_tagger, opening + later) == [("name", "Quillfeather")]


def test_excludes_titles_from_names_and_tags_ibans_as_identifiers(tagger):
    assert (
        tag_texts(tagger, "Dear Mr. Okafor, thanks. Okafor said yes.")
        == [("name", "Okafor")] * 2
    )
    for account in ["XX12345678901234567890", "XX12 3456 7890 1234 5678 90"]:
        assert tag_texts(tagger, f"Please pay to IBAN {account} by Monday.") == [
            ("identifier", account)
        ]


def test_precision_and_recall_on_held_out_spans(spark, tagger):
    rows = starter_annotations(spark, 400, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted = {
        (i, *span[:3])
        for i, span in tagger.tag(Texts.of(pa.array([row.text for row in rows])), 0.6)
    }
    assert len(predicted & expected) > 0.9 * len(predicted) and len(
        predicted & expected
    ) > 0.85 * len(expected)


def test_tags_names_without_context_cues_and_ignores_non_names_after_cues(tagger):
    predicted = tag_texts(
        tagger, "From: John Smith", "I spoke with Emma Wilson yesterday."
    )
    assert predicted == [("name", "John Smith"), ("name", "Emma Wilson")]
    assert (
        tag_texts(tagger, "Dear Customer, welcome.", "Please contact Customer Support.")
        == []
    )


def test_generalizes_to_hand_labelled_sentences_and_skip_edges_improve_recall(tagger):
    texts, spans = zip(*map(unmarked, LABELLED_SENTENCES))
    expected = {(i, *span) for i, text_spans in enumerate(spans) for span in text_spans}
    chain_tagger = replace(
        tagger, field=replace(tagger.field, skip=np.zeros_like(tagger.field.skip))
    )
    predicted, chain_predicted = (
        {(i, *span[:3]) for i, span in model.tag(Texts.of(pa.array(texts)), 0.6)}
        for model in (tagger, chain_tagger)
    )
    assert len(predicted & expected) > 0.8 * len(predicted) and len(
        predicted & expected
    ) > 0.7 * len(expected)
    assert len(predicted & expected) > len(chain_predicted & expected)


def test_masks_pii_and_leaves_clean_text_unchanged(documents, tagger):
    letter = "😀 Dear Zoë Brandt, write to z.b@mail.example or call 555-867-5309 or +1 (555) 010-9999"
    letter += " about 12 Alder Street."
    prose = "The River Thames flows through London. In 1858 the Great Stink closed Parliament, see page 12."
    pii_row, clean_row = plain.collect_sorted(
        find_personal_data(documents([letter, prose]), tagger)
    )
    assert (
        pii_row.masked_text
        == "😀 Dear [NAME], write to [EMAIL] or call [TELEPHONE] or [PHONE] about [ADDRESS]."
    )
    assert [span.by_pattern for span in pii_row.spans] == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert (clean_row.spans, clean_row.masked_text) == ([], prose)


def test_fit_tagger_handles_custom_entity_types_and_empty_training_data(table):
    rows = [(f"the badge Ab{n}x is here", [("badge", 10, 15)]) for n in range(10, 99)]
    rows += [(f"the table Ab{n}x is here", []) for n in range(10, 99)]
    custom_tagger = fit_tagger(
        table([*rows, (None, None), ("x", [(None, 0, 1)])], EXAMPLE_SCHEMA)
    )
    assert tag_texts(
        custom_tagger, "the badge Zq77y is here", "the table Zq78y is here"
    ) == [("badge", "Zq77y")]
    assert tag_texts(fit_tagger(table([], EXAMPLE_SCHEMA)), "Mr. Nobody") == []


def test_flags_text_when_belief_propagation_does_not_converge(tagger, monkeypatch):
    texts = Texts.of(pa.array(["", "Mrs. Qorva wrote, and Qorva left."]))
    assert tagger.tag_and_check(texts, 0.6)[1].tolist() == [True, True]
    monkeypatch.setattr(skip_chain, "TOLERANCE", -1)
    assert tagger.tag_and_check(texts, 0.6)[1].tolist() == [True, False]
