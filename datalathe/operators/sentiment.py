"""Lexicon-based sentiment analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr

from datalathe.functions.numeric import is_finite
from datalathe.functions.text import words
from datalathe.operators.joins import lookup_join

# Constant used to normalize a sum of valences to the range -1..1 (Hutto and Gilbert 2014).
COMPOUND_NORMALIZATION_ALPHA = 15


def lexicon_scores(
    df: DataFrame, keys: Sequence[str], text_column: str, lexicon: DataFrame
) -> DataFrame:
    """Compute each text's ``rated_tokens`` count, ``compound`` score from -1 to 1, and ``predicted`` 0/1 sentiment.

    ``lexicon`` maps each lowercase ``word`` to a ``valence``. Valences are summed as decimals, so that offsetting
    values add up to exactly 0 regardless of summation order.
    """
    valences = lexicon.filter(is_finite("valence")).select(
        "word", col("valence").cast("decimal(28, 18)")
    )
    scored_tokens = lookup_join(
        df.select(*keys, explode_outer(words(text_column)).alias("word")),
        valences,
        ["word"],
    )
    totals = scored_tokens.groupBy(*keys).agg(
        expr("int(count(valence)) AS rated_tokens"),
        expr("nvl(double(sum(valence)), 0) AS total"),
    )
    compound_sql = (
        f"total / sqrt(total * total + {COMPOUND_NORMALIZATION_ALPHA}) AS compound"
    )
    return totals.selectExpr(
        *keys, "rated_tokens", compound_sql, "int(total > 0) AS predicted"
    )
