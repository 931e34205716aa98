"""Grade documents by perplexity under language models trained on trusted text, using per-language quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, exp, lit, pmod, when, xxhash64

from datalathe.llm.frames import (
    PASSTHROUGH_COLUMN,
    optional_text,
    pack_passthrough,
    shuffle_cleanup,
    unpack_passthrough,
    valid_text,
    with_join_key,
)
from datalathe.llm.kneser_ney import NgramModels
from datalathe.operators.joins import lookup_join
from datalathe.operators.quantiles import quantiles
from datalathe.runtime import scratch_table


def grade_by_perplexity(
    docs: DataFrame,
    reference_docs: DataFrame,
    kept_share: float = 0.9,
    keep: Sequence[str] = ("doc_id",),
    low_share: float = 0.0,
) -> DataFrame:
    """Return each document's ``perplexity``, the ``limit`` for its ``lang``, its ``bucket`` and a ``kept`` flag.

    ``limit`` is the exact ``kept_share`` quantile over all documents in the language. Documents at or below it are
    kept, so ties get the same result. Repetitive text has suspiciously low perplexity, so documents below ``floor``,
    the ``low_share`` quantile, are also rejected. The buckets 'head', 'middle' and 'tail' are per-language tertiles.

    ``reference_docs`` (text, lang) may overlap ``docs``. To avoid leakage, it is split into two folds by text hash, one
    model is trained per fold, and each document is scored by the fold that can't contain it. The other fold is used
    only if that one is empty.

    A null or blank text has null perplexity and is not kept. A text whose language is null or has no reference text
    can't be scored: it has null perplexity and is kept.
    """
    has_words = col("text").rlike(r"\S")
    fold = pmod(xxhash64("text"), lit(2))

    def model_key(fold_id: Column) -> Column:
        return concat(col("lang"), lit("/"), fold_id.cast("string"))

    training = reference_docs.select(
        valid_text(), optional_text(reference_docs, "lang")
    ).filter(col("lang").isNotNull() & has_words)
    models = NgramModels.fit(training.select("text", model_key(fold).alias("model")))
    scoring_model = when(
        model_key(1 - fold).isin(list(models.lexicons.value)), model_key(1 - fold)
    ).otherwise(model_key(fold))

    with shuffle_cleanup(docs.sparkSession):
        rows = with_join_key(
            docs.select(
                pack_passthrough(keep),
                "doc_id",
                valid_text(),
                optional_text(docs, "lang"),
            ),
            "text",
            "lang",
        )
        scores = models.log_perplexities(
            rows.filter(has_words).select("key", "text", scoring_model.alias("model"))
        )
        scored = lookup_join(
            rows.select(
                PASSTHROUGH_COLUMN, "key", "lang", has_words.alias("has_words")
            ),
            scores,
            ["key"],
        )
        scored = scratch_table(scored.withColumn("perplexity", exp("log_perplexity")))
        quantile_levels = {
            "head": 1 / 3,
            "middle": 2 / 3,
            "limit": kept_share,
            "floor": low_share,
        }
        graded = lookup_join(
            scored, quantiles(scored, "perplexity", quantile_levels, ["lang"]), ["lang"]
        )

    perplexity = col("perplexity")
    bucket = (
        when(perplexity <= col("head"), "head")
        .when(perplexity <= col("middle"), "middle")
        .when(perplexity > 0, "tail")
    )
    is_kept = coalesce(perplexity.between(col("floor"), col("limit")), col("has_words"))
    return unpack_passthrough(
        graded.select(
            PASSTHROUGH_COLUMN,
            "perplexity",
            "limit",
            bucket.alias("bucket"),
            is_kept.alias("kept"),
            "floor",
        )
    )
