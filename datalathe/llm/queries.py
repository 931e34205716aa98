"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Most queries return one compact row per document, with long texts replaced by digests, for audits and comparisons.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    btrim,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from datalathe.llm.byte_pairs import Tokenizer, encode_texts
from datalathe.llm.decontamination import decontaminate
from datalathe.llm.filter_audit import audit_filters, standard_rules
from datalathe.llm.language_id import (
    fit_text_model,
    identify_languages,
    extract_page_features,
)
from datalathe.llm.license_scan import scan_licenses
from datalathe.llm.mixing import mix_sources
from datalathe.llm.near_duplicates import near_duplicate_groups
from datalathe.llm.perplexity import grade_by_perplexity
from datalathe.llm.personal_data import PATTERNS, find_personal_data, fit_tagger
from datalathe.llm.quality_rules import apply_quality_rules, fit_references
from datalathe.llm.repeated_passages import remove_repeated_passages
from datalathe.llm.secret_scan import fit_secret_forest, scan_secrets
from datalathe.llm.starter_annotations import starter_annotations
from datalathe.llm.starter_findings import starter_findings
from datalathe.operators.joins import lookup_join
from datalathe.operators.ordering import with_position
from datalathe.runtime import repartition_small_scan
from datalathe.sources.tables import table_path

SCHEMAS = {
    "benchmark": "item_id BIGINT, text STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(_read_documents(spark, data_dir), threshold=0.85)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the pattern-matched spans."""
    detections = find_personal_data(
        _read_documents(spark, data_dir), fit_tagger(starter_annotations(spark))
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(_format_structs(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
        (size("spans") - size(pattern_spans)).cast("long").alias("n_tagged"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, distances from its language's reference, and ``kept`` flag."""
    docs = _read_documents(spark, data_dir)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = apply_quality_rules(docs, fit_references(docs))
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (keyed by ``doc_id``) and web page (keyed by ``page_id``).

    The text model is trained on the documents' language labels. A document's source is used as its host.
    """
    docs = _read_documents(spark, data_dir)
    pages = repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    combined = docs.select("doc_id", "text", col("source").alias("url")).unionByName(
        pages.select("page_id", "url", *extract_page_features()),
        allowMissingColumns=True,
    )
    return identify_languages(
        combined, fit_text_model(docs), keep=["doc_id", "page_id"]
    )


def perplexity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with trigram models trained on all documents labelled good; reject each language's worst 10%."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    train_docs = lookup_join(
        docs,
        labels.filter("quality = 1").select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )
    return grade_by_perplexity(docs, train_docs, keep=["doc_id", "lang"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, classifier-confirmed secrets as start:end, and redacted text digest."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumnRenamed(
        "source", "path"
    )
    return scan_secrets(docs, fit_secret_forest(starter_findings(spark))).select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        "n_secrets",
        _format_structs(
            F.filter("findings", lambda finding: finding.is_secret), "start", "end"
        ).alias("spans"),
        array_max("findings.probability").alias("max_probability"),
        sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels from exact phrase matches (with positions) and from notice templates."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and hash the matching item ids."""
    return decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    return encode_texts(
        _read_documents(spark, data_dir), Tokenizer.load(spark), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix sized at 150% of the corpus and capped at two epochs.

    Sources are sorted by name, nulls last, and assigned the repeating weights 3, 1, 2.
    """
    docs = _read_documents(spark, data_dir)
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = sources.selectExpr(
        "source", "array(3, 1, 2)[int(position % 3)] AS weight"
    )
    return mix_sources(docs, weights, budget_share=1.5, max_epochs=2).usage()


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed (total, good and toxic) per language and step for all 120 orderings of five filters.

    A to D are the standard rules on length, repetition, capitals and symbols, and E is exact deduplication.
    """
    audit = audit_filters(
        _read_documents(spark, data_dir),
        dict(zip("ABCD", standard_rules().values())),
        "E",
    )
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    steps = audit.steps(read_corpus_table(spark, data_dir, "labels"), label_conditions)
    return steps.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _format_structs(structs: Column, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
