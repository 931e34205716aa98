"""Each pipeline stage applies its filter or transformation, and clean documents pass through unchanged."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from datalathe.llm.queries import SCHEMAS
from datalathe.runtime import scratch_table
from tests.llm import plain

CLEAN, COPIED, QUESTION, UNNAMED = (plain.random_text(seed, 100) for seed in range(4))
# The token is a fake credential.
TEXT_WITH_SECRET = f'{plain.random_text(4, 90)} token = "{plain.sha256("made up")}" w1'
VERY_LONG = plain.random_text(5, 200_000)
TEXTS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, COPIED),
    (3, COPIED + " w7"),
    (4, f"{plain.random_text(6, 200)} {QUESTION}"),
    (5, TEXT_WITH_SECRET),
]
TEXTS += [(6, None), (7, ""), (8, "12 34 !!"), (9, VERY_LONG), (None, UNNAMED)]
ROWS = [
    (doc_id, text, *((None,) * 3 if doc_id == 2 else ("en", "web", len(text or ""))))
    for doc_id, text in TEXTS
]
REDACTED = TEXT_WITH_SECRET.replace(plain.sha256("made up"), "[SECRET]")


@pytest.fixture
def folder(table, tmp_path):
    def write_input_tables(rows: list[tuple]) -> str:
        for name, table_rows in {
            "documents": rows,
            "benchmark": [(1, QUESTION)],
        }.items():
            table(table_rows, SCHEMAS[name]).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_input_tables


def test_full_pipeline_tokenizes_cleaned_documents(spark, folder, tokenizer):
    rows = corpus_pipeline.run(spark, folder(ROWS)).collect()
    decoded = dict(
        zip(
            (row.doc_id for row in rows),
            tokenizer.decode(pa.array(row.token_ids for row in rows)),
        )
    )
    assert len(rows) == 5 and all(row.round_trips and row.lang == "en" for row in rows)
    expected = {1: CLEAN, 2: COPIED, 5: REDACTED, 9: VERY_LONG, None: UNNAMED}
    assert {
        doc_id: text == expected[doc_id] for doc_id, text in decoded.items()
    } == dict.fromkeys(expected, True)


def test_empty_corpus_produces_no_tokens(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).collect() == []


@pytest.mark.parametrize(
    ("number", "dropped"), list(enumerate([[6, 7, 8], [1, 3], [4], [], []]))
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, table, folder, number, dropped
):
    conflicting_columns = {
        name: lit(0)
        for name in (
            "url",
            "path",
            "kept",
            "key",
            "contaminated",
            "n_secrets",
            "token_ids",
        )
    }
    stage = corpus_pipeline.STAGES[number][1]
    expected_ids = [doc_id for doc_id, _ in TEXTS]
    result_df = scratch_table(
        stage(
            spark,
            table(ROWS, SCHEMAS["documents"]).withColumns(conflicting_columns),
            folder([]),
        )
    )
    rows = result_df.collect()
    for doc_id in dropped:
        expected_ids.remove(doc_id)
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        expected_ids, key=str
    )
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == table([], SCHEMAS["documents"]).dtypes
        changed = [
            (row.text, row.n_chars)
            for row in rows
            if (row.doc_id, row.text) not in TEXTS
        ]
        assert changed == [(REDACTED, len(REDACTED))] * (
            stage is corpus_pipeline.redact_secrets
        )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, folder, out, monkeypatch
):
    data_dir, started_stages = folder(ROWS[:6]), []

    def make_filter_stage(name: str, condition: str) -> tuple:
        def apply_filter(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply_filter

    first_stage = make_filter_stage("first", "doc_id > 1")
    failing_stage = make_filter_stage("second", "assert_true(doc_id < 5) IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.prepare_corpus(spark, out, data_dir=data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id < 5")],
    )
    report = corpus_pipeline.prepare_corpus(spark, out, data_dir=data_dir)
    assert [(entry["stage"], entry["documents"]) for entry in report["stages"]] == [
        ("first", 4),
        ("second", 3),
    ]
    assert sorted(
        row.doc_id for row in spark.read.parquet(report["tokens"]).collect()
    ) == [2, 3, 4]
    assert corpus_pipeline.prepare_corpus(spark, out, data_dir=f"{data_dir}/") == report
    assert started_stages == ["first", "second", "second"]


def test_job_rejects_output_dir_built_from_different_input(
    spark, table, folder, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    assert (
        corpus_pipeline.prepare_corpus(spark, out, data_dir=folder([]))["stages"][0][
            "documents"
        ]
        == 0
    )
    table(ROWS[:1], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "other" / "documents.parquet")
    )
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.prepare_corpus(spark, out, data_dir=str(tmp_path / "other"))


def test_unlabelled_crawl_is_filtered_by_language_using_labelled_samples(
    spark, table, folder, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    samples = [
        ("the weather is rather nice there " * 20, "en"),
        ("das wetter ist dort sehr schön " * 20, "de"),
    ]
    table(samples, "text STRING, lang STRING").write.parquet(str(tmp_path / "known"))
    texts = [
        "there the weather is nice",
        "dort ist das wetter schön",
        "qzx vvkq jjxz qqkz xzqj",
    ]
    data_dir = folder(
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)]
    )
    report = corpus_pipeline.prepare_corpus(
        spark, out, data_dir=data_dir, labelled=f"{tmp_path}/known", wanted=["en"]
    )
    assert [
        (row.doc_id, row.lang) for row in spark.read.parquet(report["tokens"]).collect()
    ] == [(0, "en")]
