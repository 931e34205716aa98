"""Corpus operators exposed as ``python -m datalathe.llm`` commands.

Each job reads a Parquet table, usually of documents (doc_id, text), writes its full result, and returns summary metrics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from datalathe.jobs.output import Output, Report, collect_first_row, collect_rows
from datalathe.llm.byte_pairs import Tokenizer, decode_tokens, encode_texts
from datalathe.llm.decontamination import decontaminate
from datalathe.llm.filter_audit import audit_filters, standard_rules
from datalathe.llm.language_id import fit_text_model, identify_languages
from datalathe.llm.license_scan import TEMPLATES, scan_licenses, collect_templates
from datalathe.llm.mixing import mix_sources
from datalathe.llm.near_duplicates import near_duplicate_groups
from datalathe.llm.perplexity import grade_by_perplexity
from datalathe.llm.personal_data import find_personal_data, fit_tagger
from datalathe.llm.prefix_trie import build_prefix_trie
from datalathe.llm.quality_rules import apply_quality_rules, fit_references
from datalathe.llm.repeated_passages import remove_repeated_passages
from datalathe.llm.secret_scan import fit_secret_forest, scan_secrets
from datalathe.llm.starter_annotations import starter_annotations
from datalathe.llm.starter_findings import starter_findings


def group_duplicates(
    spark: SparkSession, out: Output, *, documents: str, threshold: float = 0.8
) -> Report:
    """Group near-duplicate documents and flag one document to keep per group."""
    return _write_and_summarize(
        out,
        near_duplicate_groups(spark.read.parquet(documents), threshold),
        kept="count_if(kept)",
    )


def mask_personal_data(
    spark: SparkSession, out: Output, *, documents: str, annotations: str = ""
) -> Report:
    """Mask PII using patterns and a tagger trained on ``annotations`` (text, spans) or the starter set."""
    tagger = fit_tagger(
        spark.read.parquet(annotations) if annotations else starter_annotations(spark)
    )
    return _write_and_summarize(
        out,
        find_personal_data(spark.read.parquet(documents), tagger),
        spans="sum(size(spans))",
    )


def judge_quality(spark: SparkSession, out: Output, *, documents: str) -> Report:
    """Evaluate each document's quality from its text statistics and distance from the reference for its ``lang``."""
    documents_df = spark.read.parquet(documents)
    return _write_and_summarize(
        out,
        apply_quality_rules(documents_df, fit_references(documents_df)),
        kept="count_if(kept)",
    )


def tell_languages(
    spark: SparkSession,
    out: Output,
    *,
    documents: str,
    labelled: str,
    wanted: Sequence[str] = (),
) -> Report:
    """Identify languages using a model trained on ``labelled`` (text, lang), plus ``url`` and ``declared`` if present."""
    model = fit_text_model(spark.read.parquet(labelled))
    identified_df = identify_languages(
        spark.read.parquet(documents), model, wanted or None
    )
    return _write_and_summarize(out, identified_df, kept="count_if(kept)")


def grade_perplexity(
    spark: SparkSession,
    out: Output,
    *,
    documents: str,
    trusted: str,
    kept_share: float = 0.9,
) -> Report:
    """Grade documents by perplexity under models trained on the ``trusted`` texts (text, lang)."""
    graded_df = grade_by_perplexity(
        spark.read.parquet(documents), spark.read.parquet(trusted), kept_share
    )
    return _write_and_summarize(
        out, graded_df, scored="count(perplexity)", kept="count_if(kept)"
    )


def remove_repeats(
    spark: SparkSession, out: Output, *, documents: str, min_bytes: int = 200
) -> Report:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus."""
    cleaned_df = remove_repeated_passages(spark.read.parquet(documents), min_bytes)
    return _write_and_summarize(
        out, cleaned_df, bytes="sum(n_bytes)", kept_bytes="sum(length(kept_bytes))"
    )


def redact_secrets(
    spark: SparkSession, out: Output, *, documents: str, findings: str = ""
) -> Report:
    """Redact credentials using a forest classifier trained on reviewed ``findings`` or the starter set."""
    forest = fit_secret_forest(
        spark.read.parquet(findings) if findings else starter_findings(spark)
    )
    scanned_df = scan_secrets(spark.read.parquet(documents), forest)
    return _write_and_summarize(
        out, scanned_df, candidates="sum(size(findings))", secrets="sum(n_secrets)"
    )


def find_licenses(
    spark: SparkSession,
    out: Output,
    *,
    documents: str,
    templates: str = "",
    threshold: float = 0.8,
) -> Report:
    """Label documents by the license notices they contain, using built-in and optional ``templates`` (label, text)."""
    all_templates = TEMPLATES + (
        collect_templates(spark.read.parquet(templates)) if templates else []
    )
    scanned_df = out.table(
        "documents",
        scan_licenses(
            spark.read.parquet(documents), all_templates, threshold=threshold
        ),
    )
    return {
        "labels": collect_rows(
            scanned_df.selectExpr("explode(labels) AS label").groupBy("label").count()
        )
    }


def remove_benchmark(
    spark: SparkSession,
    out: Output,
    *,
    documents: str,
    benchmark: str,
    window_words: int = 10,
) -> Report:
    """Decontaminate documents by removing passages that match ``benchmark`` items (item_id, text)."""
    cleaned_df = decontaminate(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window_words
    )
    return _write_and_summarize(
        out,
        cleaned_df,
        contaminated="count_if(contaminated)",
        removed_words="sum(n_hit)",
    )


def encode(
    spark: SparkSession, out: Output, *, documents: str, ranks: str = ""
) -> Report:
    """Encode texts as byte-level BPE tokens, using the ``ranks`` file or the multilingual default in TOKENIZER_DIR."""
    encoded_df = encode_texts(
        spark.read.parquet(documents), Tokenizer.load(spark, ranks)
    )
    return _write_and_summarize(out, encoded_df, tokens="sum(n_tokens)")


def decode(
    spark: SparkSession, out: Output, *, documents: str, ranks: str = ""
) -> Report:
    """Decode the ``token_ids`` of encoded documents back into text."""
    decoded_df = decode_tokens(
        spark.read.parquet(documents), Tokenizer.load(spark, ranks)
    )
    return _write_and_summarize(out, decoded_df, characters="sum(length(text))")


def mix(
    spark: SparkSession,
    out: Output,
    *,
    documents: str,
    weights: str,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    block_length: int = 2048,
    blocks_per_shard: int = 8192,
    column: str = "text",
    seed: int = 0,
) -> Report:
    """Mix sources according to ``weights`` (source, weight) and write the token blocks partitioned by shard."""
    inputs = spark.read.parquet(documents), spark.read.parquet(weights)
    mixture = mix_sources(
        *inputs, budget_share, max_epochs, block_length, blocks_per_shard, column, seed
    )
    shards_df = mixture.shards()
    output_path = out.path("shards.parquet")
    shards_df.write.partitionBy("shard").parquet(output_path)
    out.table(
        "sources",
        mixture.sources.table.select(
            "origin.source", "weight", "source_size", "target"
        ),
    )
    agg_exprs = (
        "count(DISTINCT shard) AS shards",
        "count(*) AS blocks",
        "sum(n_tokens) AS tokens",
    )
    return collect_first_row(
        spark.read.schema(shards_df.schema).parquet(output_path).selectExpr(*agg_exprs)
    )


def compare_filters(
    spark: SparkSession,
    out: Output,
    *,
    documents: str,
    rules: Sequence[str] = (),
    labels: str = "",
    part: str = "lang",
) -> Report:
    """Report what each step removes for every filter order, including documents marked good or toxic in ``labels``.

    The filters are exact deduplication plus the standard rules or custom ``rules``, each given as name=SQL condition.
    """
    custom_rules = {
        name: F.expr(condition)
        for name, _, condition in (rule.partition("=") for rule in rules)
    }
    audit = audit_filters(
        spark.read.parquet(documents), custom_rules or standard_rules(), part=part
    )
    out.table("failures", audit.failures())
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    steps_df = out.table(
        "steps",
        (
            audit.steps(spark.read.parquet(labels), label_conditions)
            if labels
            else audit.steps()
        ),
    )
    given_order_steps = steps_df.filter(
        col("filter_order") == lit(list(audit.names))
    ).groupBy("step", "filter")
    totals_df = given_order_steps.agg(
        *(F.sum(name).alias(name) for name in ("removed", "unique_fails", "kept"))
    )
    return {"given_order": collect_rows(totals_df.orderBy("step"))}


def share_prefixes(spark: SparkSession, out: Output, *, conversations: str) -> Report:
    """Write the prefix trie of conversations (conv_id, turn, role, text) and report tokens saved by prefix sharing."""
    trie = build_prefix_trie(spark.read.parquet(conversations))
    out.table("endings", trie.endings)
    root_df = out.table("nodes", trie.nodes).filter("depth = 0")
    return {
        "root": collect_first_row(
            root_df.select("n_convs", "n_children", "n_leaves", "saved_tokens")
        )
    }


JOBS = [
    tell_languages,
    judge_quality,
    grade_perplexity,
    group_duplicates,
    remove_repeats,
    remove_benchmark,
    mask_personal_data,
    redact_secrets,
    find_licenses,
    encode,
    decode,
    mix,
    compare_filters,
    share_prefixes,
]


def _write_and_summarize(out: Output, result_df: DataFrame, **metrics: str) -> Report:
    agg_exprs = (f"{expr} AS {name}" for name, expr in metrics.items())
    return collect_first_row(
        out.table("documents", result_df).selectExpr(
            "count(*) AS documents", *agg_exprs
        )
    )
