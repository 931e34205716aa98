"""A five-stage pipeline that turns raw documents into training tokens.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of Parquet tables. All but the last return
the ``documents`` schema; any extra columns in ``docs`` are dropped. Empty input produces empty output.

    spark-submit corpus_pipeline.py prepare-corpus --data-dir hdfs:///tables --output hdfs:///results/corpus
"""

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, when

from datalathe.cli import main
from datalathe.jobs.output import Output, Report, collect_rows
from datalathe.llm.byte_pairs import Tokenizer, encode_texts
from datalathe.llm.decontamination import decontaminate
from datalathe.llm.language_id import fit_text_model, identify_languages
from datalathe.llm.near_duplicates import drop_near_duplicates
from datalathe.llm.queries import read_corpus_table
from datalathe.llm.secret_scan import fit_secret_forest, scan_secrets
from datalathe.llm.starter_findings import starter_findings
from datalathe.runtime import (
    create_literal_table,
    scratch_table,
    repartition_small_scan,
)

logger = logging.getLogger("datalathe.corpus_pipeline")

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
JOURNAL_SCHEMA = "stage STRING, input STRING, table STRING, documents LONG"


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    labelled: DataFrame | None = None,
    wanted: Sequence[str] = (),
) -> DataFrame:
    """Drop documents whose language can't be identified confidently, including null texts and texts with no letters.

    The language model is trained on ``labelled`` (text, lang), which defaults to ``docs``. If ``wanted`` is given, only
    those languages are kept. If there are no labels at all, every text containing letters is kept as 'und'. ``source``
    is used as the host, and a null ``lang`` is filled with the detected language. Duplicate rows are kept or dropped
    together, and long texts are not truncated.
    """
    model = fit_text_model(docs if labelled is None else labelled)
    docs_with_url = docs.select(*DOCUMENT_COLUMNS, col("source").alias("url"))
    filtered_df = identify_languages(
        docs_with_url, model, wanted or None, keep=DOCUMENT_COLUMNS
    ).filter("kept")
    return filtered_df.withColumn("lang", coalesce("lang", "language")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity threshold 0.8), keeping the lowest ``doc_id`` per group.

    Duplicate rows are reduced to one. Null and blank texts are never grouped and are always kept. Long texts are not
    truncated.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), threshold=0.8, shingle_words=5
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    The entire document is dropped because the context around a test question often leaks its answer. Null texts are
    kept, and long texts are not truncated.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        decontaminate(docs, benchmark, keep=DOCUMENT_COLUMNS)
        .filter("NOT contaminated")
        .select(*DOCUMENT_COLUMNS)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker and update ``n_chars``. Other texts and nulls are unchanged.

    Long texts are scanned in full.
    """
    docs_with_path = docs.select(*DOCUMENT_COLUMNS, col("source").alias("path"))
    scanned_df = scan_secrets(
        docs_with_path,
        fit_secret_forest(starter_findings(spark)),
        keep=DOCUMENT_COLUMNS,
    )
    redacted = when(col("n_secrets") > 0, col("redacted_text"))
    column_updates = {
        "text": coalesce(redacted, "text"),
        "n_chars": coalesce(length(redacted), "n_chars"),
    }
    return scanned_df.withColumns(column_updates).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    ``round_trips`` is true if the ids decode back to the original text. Long texts are not split into chunks.
    """
    hashed_df = docs.select(
        *DOCUMENT_COLUMNS, sha2(coalesce("text", lit("")), 256).alias("digest")
    )
    encoded_df = encode_texts(
        hashed_df,
        Tokenizer.load(spark),
        round_trip=True,
        keep=["doc_id", "lang", "source", "digest"],
    )
    round_trips = sha2("decoded_text", 256) == col("digest")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokens. Each stage is materialised as Parquet in the shared scratch directory."""
    docs = repartition_small_scan(read_corpus_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def prepare_corpus(
    spark: SparkSession,
    out: Output,
    *,
    data_dir: str,
    labelled: str = "",
    wanted: Sequence[str] = (),
) -> Report:
    """Run all stages on ``documents``, write each stage's output table, and report its document count.

    For a raw crawl with no ``lang``, pass a Parquet table of ``labelled`` texts (text, lang) and the ``wanted``
    language codes.

    Completed stages are recorded in a journal in the output directory, so an interrupted run resumes after the last
    completed stage. Partial output from the interrupted stage is left in place and never read. Input tables and options
    must not change between runs, and an output directory written for a different ``data_dir`` is rejected.
    """
    journal_path = out.path("journal.parquet")

    def update_journal(*entries: tuple) -> dict[str, Report]:
        create_literal_table(spark, entries, JOURNAL_SCHEMA).write.parquet(
            journal_path, mode="append"
        )
        return {
            entry["stage"]: entry
            for entry in collect_rows(
                spark.read.schema(JOURNAL_SCHEMA).parquet(journal_path)
            )
        }

    completed_stages, source = update_journal(), data_dir.rstrip("/")
    docs = repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    for name, stage in STAGES:
        if stage is keep_known_languages:
            stage = partial(
                stage,
                labelled=spark.read.parquet(labelled) if labelled else None,
                wanted=wanted,
            )
        if name not in completed_stages:
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            output_df = out.table(attempt_id, stage(spark, docs, data_dir))
            completed_stages = update_journal(
                (name, source, f"{attempt_id}.parquet", output_df.count())
            )
        if completed_stages[name]["input"] != source:
            raise ValueError(
                f"{out.folder} holds the results of {completed_stages[name]['input']}, not of {source}"
            )
        logger.info("%s leaves %d documents", name, completed_stages[name]["documents"])
        source = completed_stages[name]["table"]
        docs = spark.read.parquet(out.path(source))
    return {
        "tokens": out.path(source),
        "stages": [completed_stages[name] for name, _ in STAGES],
    }


if __name__ == "__main__":
    main(jobs=[prepare_corpus])
