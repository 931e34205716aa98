"""Text column expressions for tokenization, similarity and cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    concat_ws,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    trim,
    try_divide,
    when,
)

from datalathe.functions.columns import ColumnOrName, as_column
from datalathe.functions.numeric import ratio_or_zero

# Unicode letters, digits and the underscore. The JVM's \w only matches ASCII.
WORD_CHAR_CLASS = r"\p{L}\p{N}_"
WORD_PATTERN = f"[{WORD_CHAR_CLASS}]+"


def words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Split ``text`` into lowercase words, preserving order and duplicates. Null text gives an empty array."""
    matches = regexp_extract_all(coalesce(as_column(text), lit("")), lit(pattern), 0)
    return transform(matches, lambda word: lower(word))


def word_set(*texts: ColumnOrName) -> Column:
    """Return the distinct lowercase words across all the columns, sorted by code point."""
    return sort_array(array_distinct(words(concat_ws(" ", *map(as_column, texts)))))


def tokenize_with_punctuation(text: ColumnOrName) -> Column:
    """Split ``text`` into words, preserving case. Any other non-whitespace character becomes a separate token."""
    return regexp_extract_all(
        as_column(text), lit(WORD_PATTERN + r"|\P{IsWhite_Space}"), 0
    )


def token_shape(token: ColumnOrName) -> Column:
    """Return the word shape: X for uppercase, x for other letters, d for digits, runs cut to four ('Xxxxx', 'dd')."""
    shape = token = as_column(token)
    for pattern, symbol in (
        (r"[\p{L}&&\P{Lu}]", "x"),
        (r"\p{Lu}", "X"),
        (r"\p{N}", "d"),
        (r"(.)\1{4,}+", "$1$1$1$1"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    # Fast path: most tokens are plain lowercase words, which need no regex replacement.
    return when(
        token.rlike(r"^[a-z]++\z"), F.left(lit("xxxx"), length(token))
    ).otherwise(shape)


def is_alphabetic(token: ColumnOrName) -> Column:
    """Return true if the token consists of letters only."""
    return as_column(token).rlike(r"^\p{L}+\z")


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct elements; 0 if either is empty."""
    intersection_size = size(array_intersect(left, right))
    return ratio_or_zero(
        intersection_size, size(left) + size(right) - intersection_size
    )


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute 1 - Levenshtein distance / longer length, ignoring case; 0 if either string is null or empty."""
    left, right = lower(left), lower(right)
    normalized_distance = try_divide(
        levenshtein(left, right), greatest(length(left), length(right))
    )
    return coalesce(1 - normalized_distance, lit(0.0))


def remove_spaces(text: ColumnOrName) -> Column:
    """Remove all spaces from ``text``."""
    return replace(as_column(text), lit(" "), lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(as_column(text)), lit(""))


def earliest_year(text: ColumnOrName, min_year: int, max_year: int) -> Column:
    """Extract the earliest standalone four-digit year from ``min_year`` to ``max_year`` inclusive; null if none."""
    matches = regexp_extract_all(
        as_column(text), lit(r"(?<![\p{L}\p{N}])[0-9]{4}(?![\p{L}\p{N}])"), 0
    )
    return array_min(
        F.filter(
            matches.cast("array<int>"), lambda year: year.between(min_year, max_year)
        )
    )
