"""End-to-end tests for each corpus command, from Parquet input to output and report."""

import json

import pytest

from datalathe.cli import main
from datalathe.llm.jobs import JOBS
from tests.llm import plain

# The email address and token are synthetic.
TEXT = f"{plain.random_text(0, 60)} a@b.example token = {plain.sha256('made up')}. Released under the MIT License."
CASES = {
    "tell-languages": (["--labelled"], "kept", 2),
    "judge-quality": ([], "kept", 2),
    "grade-perplexity": (["--trusted"], "scored", 2),
    "group-duplicates": ([], "kept", 1),
    "remove-repeats": ([], "kept_bytes", 0),
    "remove-benchmark": (["--benchmark"], "contaminated", 2),
    "mask-personal-data": ([], "documents", 2),
    "redact-secrets": ([], "secrets", 2),
    "find-licenses": ([], "labels", [{"label": "mit", "count": 2}]),
}


@pytest.fixture
def corpus(table, tmp_path) -> str:
    rows = [(doc_id, doc_id, TEXT, "en") for doc_id in range(2)]
    table(rows, "doc_id LONG, item_id LONG, text STRING, lang STRING").write.parquet(
        str(tmp_path / "corpus")
    )
    return str(tmp_path / "corpus")


@pytest.fixture
def run(tmp_path, capsys):
    def run_job(command: str, *options: str) -> dict:
        main([command, "--output", str(tmp_path / command), *options], JOBS)
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.mark.parametrize("command", CASES)
def test_commands_report_expected_metrics_for_duplicate_documents(run, corpus, command):
    input_options, metric, expected = CASES[command]
    assert (
        run(
            command,
            *(f"{option}={corpus}" for option in ["--documents", *input_options]),
        )[metric]
        == expected
    )


def test_custom_license_templates_extend_defaults(run, corpus, table, tmp_path):
    table(
        [("own", "released under license")], "label STRING, text STRING"
    ).write.parquet(str(tmp_path / "notices"))
    report = run(
        "find-licenses", f"--documents={corpus}", f"--templates={tmp_path}/notices"
    )
    assert {row["label"]: row["count"] for row in report["labels"]} == {
        "mit": 2,
        "own": 2,
    }


def test_encode_decode_round_trip(run, corpus, tmp_path, tokenizer):
    assert 0 < run("encode", f"--documents={corpus}")["tokens"] < 2 * len(TEXT)
    assert run("decode", f"--documents={tmp_path}/encode/documents.parquet")[
        "characters"
    ] == 2 * len(TEXT)


def test_mix_output_is_partitioned_by_shard(run, corpus, table, tmp_path):
    table([(None, 1.0)], "source STRING, weight DOUBLE").write.parquet(
        str(tmp_path / "weights")
    )
    options = [
        f"--documents={corpus}",
        f"--weights={tmp_path}/weights",
        "--block-length=10",
        "--blocks-per-shard=5",
    ]
    assert run("mix", *options) == {"shards": 3, "blocks": 14, "tokens": 138}
    assert len(list(tmp_path.glob("mix/shards.parquet/shard=*/*.parquet"))) == 3


def test_custom_rules_are_compared_with_deduplication(run, corpus):
    steps = run(
        "compare-filters", f"--documents={corpus}", "--rules", "first=doc_id = 0"
    )["given_order"]
    assert [(step["filter"], step["removed"], step["kept"]) for step in steps] == [
        ("first", 1, 1),
        ("duplicate", 1, 0),
    ]


def test_prefix_sharing_deduplicates_common_first_turn(run, spark, corpus, tmp_path):
    turns = spark.read.parquet(corpus).selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'user' AS role", "text"
    )
    turns.write.parquet(str(tmp_path / "turns"))
    assert (
        run("share-prefixes", f"--conversations={tmp_path}/turns")["root"][
            "saved_tokens"
        ]
        == 69
    )
