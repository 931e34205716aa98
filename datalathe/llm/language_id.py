"""Language identification by Bayesian fusion of a document's text, declared language and URL.

    P(language | all)  ~  P(language | host) * P(declared language | language) * P(text | language)

The text likelihood comes from character trigrams. The other two factors are estimated from the corpus by summing the
text-only posteriors of each group. The prior uses hierarchical smoothing (corpus, TLD, domain, host), so a host with
few documents backs off to its domain and TLD. Estimates are leave-one-out: a document never contributes to its own
prior. The text likelihood dominates for long texts, while short texts rely on the prior and the declared language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
    zip_with,
)

from datalathe.functions.columns import array_literal, select_without_pushdown
from datalathe.llm.arrays import to_list_array, segment_sums
from datalathe.llm.frames import (
    PASSTHROUGH_COLUMN,
    Columns,
    with_batch_columns,
    map_batches,
    optional_text,
    pack_passthrough,
    unpack_passthrough,
    valid_text,
)
from datalathe.llm.texts import Texts, is_letter, lookup_indices
from datalathe.operators.joins import Lookup
from datalathe.runtime import broadcast_model, collect_bounded, scratch_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
# Pseudo-count: the weight, in documents, that a group gives to its parent level's distribution.
SMOOTHING = 5.0
# Priors: the probability that a declared language is correct, and the odds multiplier for a country's languages.
DECLARATION_ACCURACY = 0.9
SUFFIX_ODDS = 30.0
# Maps each language to the country-code TLDs where it is a primary language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl co es mx pe",
    "fr": "be ca ch fr lu",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+))$"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_LEVELS = ["suffix", "domain", "host"]
_MIN_ESCAPE = 0.01


@dataclass(frozen=True)
class TextModel:
    """Character trigram model: a log probability ratio against a uniform baseline for each language and hash bucket."""

    languages: list[str]
    log_ratios: np.ndarray

    def likelihoods(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's likelihood per language, with 'und' last, scaled so that the maximum is 1."""
        buckets, offsets = _trigrams(Texts.of(batch["text"]))
        log_likelihoods = np.zeros((len(batch), len(self.languages) + 1))
        for lang_index, ratios in enumerate(self.log_ratios):
            # Each character appears in three trigrams, so divide by 3 to count it once.
            log_likelihoods[:, lang_index] = (
                segment_sums(ratios.take(buckets), offsets, np.float64) / 3
            )
        scaled = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        row_offsets = np.arange(len(batch) + 1) * log_likelihoods.shape[1]
        return {
            "n_letters": np.diff(offsets),
            "likelihoods": to_list_array(scaled.ravel(), row_offsets),
        }


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Fit a trigram model on each ``text`` that has a ``lang`` label. Tolerates a small amount of label noise."""
    training_df = labelled.select(valid_text(), optional_text(labelled, "lang")).filter(
        col("lang") != UNDETERMINED
    )
    languages = sorted(
        row.lang
        for row in collect_bounded(
            training_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )

    def count_trigrams(batch: pa.RecordBatch) -> Columns:
        buckets, offsets = _trigrams(Texts.of(batch["text"]))
        lang_offsets = (
            lookup_indices(batch["lang"], pa.array(languages, pa.string()))
            << BUCKET_BITS
        )
        counts = np.bincount(np.repeat(lang_offsets, np.diff(offsets)) + buckets)
        return {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    cells = (
        map_batches(training_df, count_trigrams, "cell INT, n LONG")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    has_letters = counts.any(axis=1)
    counts, languages = counts[has_letters], [
        lang for lang, has_data in zip(languages, has_letters) if has_data
    ]
    # Witten-Bell smoothing: estimate the probability of unseen trigrams from the rate of new ones in training.
    totals = counts.sum(axis=1, keepdims=True)
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    escape_prob = np.maximum(n_distinct / (n_distinct + totals), _MIN_ESCAPE)
    return TextModel(
        languages,
        np.log(
            (1 - escape_prob) * counts / totals * (1 << BUCKET_BITS) + escape_prob
        ).astype(np.float32),
    )


def extract_page_features(html_col: str = "html") -> list[Column]:
    """Return columns for an HTML page's visible content (``text``) and ``lang`` attribute (``declared``)."""
    content = regexp_replace(html_col, _BOILERPLATE_PATTERN, " ")
    declared = regexp_extract(html_col, _HTML_LANG_PATTERN, 1)
    return [content.alias("text"), declared.alias("declared")]


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's predicted ``language``, ``confidence``, text-only ``text_language`` and ``kept`` flag.

    The optional ``url`` (which may be a bare host or source name) and ``declared`` columns are used when populated.
    Text that is null, has no letters or matches no language in the model is labelled 'und' and not kept. Other rows are
    kept if their confidence is at least ``min_confidence`` and their language is in ``wanted`` (default: any). Ties are
    broken alphabetically. A model with no languages cannot classify, so it keeps every text that contains letters.
    """
    languages = [*model.languages, UNDETERMINED]
    model_broadcast = broadcast_model(docs.sparkSession, model)
    host = btrim(
        regexp_extract(lower(optional_text(docs, "url")), _HOST_PATTERN, 1), lit(".")
    )
    declared = regexp_extract(
        lower(optional_text(docs, "declared")), r"^\s*([a-z]*)", 1
    )
    group_values = [
        regexp_extract(host, r"\.([a-z][^.]*+)$", 1),
        regexp_extract(host, _DOMAIN_PATTERN, 1),
        host,
        declared,
    ]
    group_keys = {
        name: when(value != "", xxhash64(lit(name), value))
        for name, value in zip([*_LEVELS, "claim"], group_values)
    }
    features = {"country": group_values[0], "declared": declared} | group_keys
    df = docs.select(
        pack_passthrough(keep),
        valid_text(),
        *(value.alias(name) for name, value in features.items()),
    )
    schema = "n_letters LONG, likelihoods ARRAY<DOUBLE>"
    df = with_batch_columns(
        df,
        lambda batch: model_broadcast.value.likelihoods(batch),
        schema,
        [PASSTHROUGH_COLUMN, *features],
    )
    zero_vote = array_repeat(lit(0.0), len(languages))
    vote = when(col("n_letters") > 0, _normalize_weights(col("likelihoods"))).otherwise(
        zero_vote
    )
    posterior_df = _with_posterior(
        scratch_table(df.withColumn("vote", vote)), languages
    )

    def argmax_language(scores_col: str) -> Column:
        best = element_at(
            array_literal(languages, "string"),
            array_position(scores_col, array_max(scores_col)).cast("int"),
        )
        return when(col("n_letters") > 0, best).otherwise(UNDETERMINED)

    predictions_df = posterior_df.select(
        PASSTHROUGH_COLUMN,
        "n_letters",
        argmax_language("posterior").alias("language"),
        when(col("n_letters") > 0, array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        argmax_language("likelihoods").alias("text_language"),
    )
    allowed_languages = (
        (model.languages or languages) if wanted is None else list(wanted)
    )
    is_kept = (
        (col("n_letters") > 0)
        & col("language").isin(allowed_languages)
        & (col("confidence") >= min_confidence)
    )
    return unpack_passthrough(predictions_df.withColumn("kept", is_kept))


def _with_posterior(df: DataFrame, languages: list[str]) -> DataFrame:
    """Return each row's ``posterior`` along with its passthrough columns, ``n_letters`` and ``likelihoods``."""
    vote_sums = (
        coalesce(F.sum(col("vote")[i]), lit(0.0)) for i in range(len(languages))
    )
    votes = array(*vote_sums).alias("votes")
    corpus_votes = dict(df.groupBy(col("claim").isNotNull()).agg(votes).collect())
    declared_votes, undeclared_votes = (
        np.array(corpus_votes.get(is_declared, [0.0] * len(languages)))
        for is_declared in (True, False)
    )
    memberships_df = df.select(
        "vote", explode(array_compact(array(*_LEVELS, "claim"))).alias("group")
    )
    votes_lookup = Lookup(memberships_df.groupBy("group").agg(votes), ["group"])
    for level in [*_LEVELS, "claim"]:
        df = votes_lookup.renamed(
            {"group": level, "votes": f"{level}_votes"}
        ).attach_to(df)

    def leave_one_out(group_votes: Column) -> Column:
        return zip_with(
            group_votes,
            "vote",
            lambda total, row_vote: greatest(total - row_vote, lit(0.0)),
        )

    def smooth_counts(level: str, base_probs: Column) -> Column:
        counts = leave_one_out(coalesce(f"{level}_votes", "vote"))
        return zip_with(
            counts, base_probs, lambda count, prob: count + SMOOTHING * prob
        )

    country_suffixes = array_literal(
        [COUNTRY_SUFFIXES.get(lang, "").split() for lang in languages], "array<string>"
    )
    prior = zip_with(
        leave_one_out(
            array_literal((declared_votes + undeclared_votes).tolist(), "double")
        ),
        country_suffixes,
        lambda count, suffixes: (count + 1)
        * when(array_contains(suffixes, col("country")), SUFFIX_ODDS).otherwise(1.0),
    )
    for level in _LEVELS:
        prior = smooth_counts(level, _normalize_weights(prior))

    error_prob = (1 - DECLARATION_ACCURACY) / len(languages)
    declared_prior = transform(
        array_literal(languages, "string"),
        lambda lang: when(lang == col("declared"), DECLARATION_ACCURACY).otherwise(
            error_prob
        ),
    )
    declared_totals = leave_one_out(array_literal(declared_votes.tolist(), "double"))
    declared_likelihood = zip_with(
        smooth_counts("claim", declared_prior),
        declared_totals,
        lambda count, total: count / (total + SMOOTHING),
    )
    likelihood = when(
        col("claim").isNotNull(),
        _elementwise_product(declared_likelihood, col("likelihoods")),
    ).otherwise(col("likelihoods"))
    return select_without_pushdown(
        df,
        PASSTHROUGH_COLUMN,
        "n_letters",
        "likelihoods",
        _normalize_weights(_elementwise_product(prior, likelihood)).alias("posterior"),
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalize_weights(weights: Column) -> Column:
    """Normalize an array to sum to 1. The single-element wrapper array makes Spark evaluate ``weights`` only once."""

    def normalize(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return transform(values, lambda value: value / total)

        return aggregate(
            values, lit(0.0), lambda acc, value: acc + value, divide_by_total
        )

    return transform(array(weights), normalize)[0]


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each letter, and per-text offsets. Non-letters count as spaces."""
    letters, offsets = texts.characters(
        lambda char: ord(char.lower()[0]) if is_letter(char) else 0, np.uint32
    )
    padded = np.insert(letters, offsets, 0)
    hashes = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1]) * np.uint32(
        0x85EBCA77
    ) + padded[2:]
    letter_positions = np.flatnonzero(padded[1:-1] != 0)
    buckets = hashes[letter_positions] * np.uint32(0xC2B2AE3D) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        letter_positions, offsets + np.arange(len(offsets))
    )
