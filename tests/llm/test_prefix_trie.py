"""The prefix trie matches a brute-force enumeration of all prefixes, regardless of partitioning and batch size."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from datalathe.llm import prefix_trie
from datalathe.llm.prefix_trie import build_prefix_trie
from datalathe.runtime import session_settings
from tests.helpers import assert_rows
from tests.llm import plain

# All conversation turns in this file are synthetic.
TURN_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    subtree_totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        saved_tokens = (
            (len(conv_ids_by_node[node]) - 1) * len(node[-1][1].split()) if node else 0
        )
        child_totals = [subtree_totals[child] for child in children[node]]
        subtree_totals[node] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, saved_tokens + sum(saved for _, saved in child_totals)
        children[node[:-1]] += [node] if node else []
    return [
        (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            *subtree_totals[node],
        )
        + (
            plain.sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, conv_ids in conv_ids_by_node.items()
    ]


@pytest.mark.parametrize(("tasks", "batch_rows"), [(4, 10_000), (13, 3)])
def test_matches_reference_on_branching_skewed_and_deep_conversations(
    spark, table, as_if_large, monkeypatch, tasks, batch_rows
):
    monkeypatch.setattr(prefix_trie, "FAN_IN", 3)
    rng = random.Random(0)
    sample_turns = [
        ("user", "a"),
        ("user", "b c"),
        ("assistant", "a"),
        ("assistant", "d e f"),
    ]
    sequences = [rng.choices(sample_turns, k=rng.randrange(6)) for _ in range(300)] + [
        sample_turns[:3]
    ] * 200
    sequences += [
        sample_turns[1:2] * depth + sample_turns[2:3] * (depth % 2)
        for depth in range(60)
    ]
    conversations = dict(
        zip(rng.sample(range(-1000, 100_000), len(sequences)), sequences)
    )
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    ids_df = table([(conv_id,) for conv_id in conversations], "conv_id LONG")
    settings = {
        "spark.sql.shuffle.partitions": tasks,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with session_settings(spark, settings):
        nodes = (
            build_prefix_trie(table(rows, TURN_SCHEMA), ids_df).signed_nodes().collect()
        )
    assert_rows(
        [[node[name] for name in COLUMNS] for node in nodes],
        reference_trie(conversations),
    )
    nodes_by_digest = {bytes(node.node): node for node in nodes}
    assert all(
        nodes_by_digest[bytes(node.parent)].conv_id == node.parent_conv_id
        for node in nodes
        if node.depth
    )


def test_handles_edge_case_turns_and_conflicting_columns(table):
    long_text = plain.random_text(0, 200_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
    ]
    rows += [(3, 0, "a", "b"), (3, 0, "a", "b"), (4, 0, "ab", "")]
    rows += [(5, 0, "a:", "b"), (6, 0, "a", ":b"), (None, 0, "x", "y")]
    turns_df = table(rows, TURN_SCHEMA).select(
        "*", *(lit(0).alias(name) for name in ["path", "words", "said", "a.b"])
    )
    shared_turns = [("", ""), ("user", long_text)]
    expected = {
        1: shared_turns,
        2: shared_turns,
        3: [("a", "b")] * 2,
        4: [("ab", "")],
        5: [("a:", "b")],
        6: [("a", ":b")],
    }
    assert_rows(
        build_prefix_trie(turns_df).signed_nodes().select(COLUMNS),
        reference_trie(expected),
    )


def test_tied_turns_are_ordered_consistently_across_conversations(table):
    rows = [
        (1, 0, "user", "p"),
        (1, 0, "user", "q"),
        (2, 7, "user", "q"),
        (2, 7, "user", "p"),
    ]
    assert_rows(
        build_prefix_trie(table(rows, TURN_SCHEMA)).nodes.select("depth", "n_convs"),
        [(0, 2), (1, 2), (2, 2)],
    )


def test_empty_input_produces_no_nodes(table):
    assert build_prefix_trie(table([], TURN_SCHEMA)).signed_nodes().collect() == []
