"""Token-level text processing against a vocabulary table, which may be of any size.

``texts`` has a unique ``key`` column and a ``text`` column. The vocabulary has one row per lowercase ``word``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    col,
    concat,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
)

from datalathe.functions.hashing import random_uniform
from datalathe.functions.text import (
    WORD_CHAR_CLASS,
    is_alphabetic,
    token_shape,
    words,
    tokenize_with_punctuation,
)
from datalathe.functions.vectors import is_valid_vector
from datalathe.operators.joins import lookup_join
from datalathe.operators.ordering import top_per_group, with_position

BEGIN, PADDING, END, UNKNOWN = 0, 1, 2, 3
UNKNOWN_WORD = "<unk>"
RANDOM_VECTOR_RANGE = 0.25

# Each pattern is split into its first character and the rest, so the expensive lookbehind runs only where the first
# character matches.
ENTITY_PATTERNS = {
    "MONEY": (r"\$", r"[0-9]+(?:[.,][0-9]+)*(?: million| billion)?"),
    "DATE": (r"[0-9]", r"[0-9]{3}-[0-9]{2}-[0-9]{2}"),
}
_CAPITALISED = (r"\p{Lu}", r"\p{L}*+")
# Java lookbehind steps by whole code points only if the pattern contains a non-BMP character, hence the Deseret letter.
_LEADING_WORD_BOUNDARY = f"(?<![{WORD_CHAR_CLASS}\U00010400].)"
_TRAILING_WORD_BOUNDARY = f"(?![{WORD_CHAR_CLASS}])"


def tokenize(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Return one row per word or punctuation mark: 0-based ``token_no``, original ``token`` and lowercase ``word``."""
    tokens = texts.select(
        key, posexplode(tokenize_with_punctuation(text)).alias("token_no", "token")
    )
    return tokens.withColumn("word", lower("token"))


def token_attributes(
    texts: DataFrame, key: str, text: str, vocabulary: DataFrame
) -> DataFrame:
    """Return each token with its ``shape``, an ``is_alpha`` flag and the vocabulary's ``is_stop`` flag."""
    tokens = lookup_join(
        tokenize(texts, key, text),
        vocabulary.filter("is_stop").select("word", "is_stop"),
        ["word"],
    )
    return tokens.select(
        key,
        "token_no",
        "token",
        token_shape("token").alias("shape"),
        is_alphabetic("token").alias("is_alpha"),
        col("is_stop").isNotNull().alias("is_stop"),
    )


def entity_spans(
    texts: DataFrame, key: str, text: str, vocabulary: DataFrame
) -> DataFrame:
    """Extract monetary amounts, dates, and capitalised words that have an ``entity_type`` in the vocabulary.

    ``start_char`` and ``end_char`` are 0-based code point offsets. Spark's regex extraction does not return match
    positions, so offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def extract_matches(entity_type: str | None, pattern: tuple[str, str]) -> Column:
        first, rest = pattern
        regex = lit(first + _LEADING_WORD_BOUNDARY + rest + _TRAILING_WORD_BOUNDARY)
        segments = arrays_zip(
            regexp_extract_all(text, regex, 0).alias("entity"),
            split(text, regex).alias("gap"),
        )
        return struct(
            lit(entity_type).cast("string").alias("kind"), segments.alias("pieces")
        )

    matches_by_pattern = array(
        *(
            extract_matches(*spec)
            for spec in [*ENTITY_PATTERNS.items(), (None, _CAPITALISED)]
        )
    )
    matches = (
        texts.select(key, inline(matches_by_pattern))
        .select(key, "kind", posexplode("pieces"))
        .selectExpr(
            key,
            "kind",
            "pos",
            "col.entity",
            "length(col.gap) + length(col.entity) AS advance",
        )
        .filter("entity IS NOT NULL")
    )
    cumulative_window = (
        Window.partitionBy(key, "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumns(
        {
            "end_char": F.sum("advance").over(cumulative_window).cast("int"),
            "word": lower("entity"),
        }
    )
    entity_types = vocabulary.select("word", "entity_type").dropna()
    spans = lookup_join(with_offsets, entity_types, ["word"]).selectExpr(
        key,
        "end_char - length(entity) AS start_char",
        "end_char",
        "entity",
        "nvl(kind, entity_type) AS entity_type",
    )
    return spans.filter("entity_type IS NOT NULL")


def encode_sequences(
    texts: DataFrame,
    key: str,
    text: str,
    vocabulary: DataFrame,
    max_length: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Encode each text as ``token_ids``, truncated to ``max_length`` including the begin and end tokens.

    ``decoded`` is the model input as text: the words left after truncation, with out-of-vocabulary words replaced.
    """
    tokens = texts.select(
        key,
        *passthrough_cols,
        posexplode_outer(F.slice(words(text), 1, max_length - 2)).alias("pos", "word"),
    )
    with_ids = lookup_join(tokens, vocabulary.select("word", "token_id"), ["word"])
    entry = f"struct(pos, nvl(token_id, {UNKNOWN}) AS id, nvl2(token_id, word, '{UNKNOWN_WORD}') AS word)"
    ordered = with_ids.groupBy(key, *passthrough_cols).agg(
        expr(f"sort_array(collect_list(if(pos >= 0, {entry}, NULL))) AS entries")
    )
    return ordered.selectExpr(
        key,
        *passthrough_cols,
        f"concat(array({BEGIN}L), entries.id, array({END}L)) AS token_ids",
        "array_join(entries.word, ' ') AS decoded",
    )


def pad_batches(
    sequences: DataFrame, key: str, batch_size: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign batches in ``key`` order within each group, and pad ``token_ids`` to the batch's longest sequence."""
    batched = with_position(sequences, [key], group_cols).selectExpr(
        *sequences.columns,
        f"position DIV {int(batch_size)} AS batch_no",
        "size(token_ids) AS sequence_length",
    )
    pad_length = F.max("sequence_length").over(
        Window.partitionBy(*group_cols, "batch_no")
    ) - col("sequence_length")
    padding = array_repeat(lit(PADDING).cast("bigint"), pad_length)
    return batched.withColumn("token_ids", concat("token_ids", padding))


def decode_sequences(
    sequences: DataFrame, key: str, vocabulary: DataFrame
) -> DataFrame:
    """Convert ``token_ids`` back to ``decoded`` text, dropping begin, end and padding tokens."""
    ids = sequences.select(key, posexplode_outer("token_ids").alias("pos", "token_id"))
    with_words = lookup_join(
        ids,
        vocabulary.groupBy("token_id").agg(F.min("word").alias("word")),
        ["token_id"],
    )
    entry = f"if(token_id >= {UNKNOWN}, struct(pos, nvl(word, '{UNKNOWN_WORD}') AS word), NULL)"
    return with_words.groupBy(key).agg(
        expr(f"array_join(sort_array(collect_list({entry})).word, ' ') AS decoded")
    )


def embedding_matrix(
    vocabulary: DataFrame, dimensions: int, seed: int = 0
) -> DataFrame:
    """Return an initial ``embedding`` and its ``origin`` for every token id, including the four special tokens.

    Id 0 is 'zero'. Words with a valid vector are 'pretrained'; all others are 'random', seeded by the token id.
    """
    special_tokens = vocabulary.sparkSession.range(
        UNKNOWN + 1, numPartitions=1
    ).withColumnRenamed("id", "token_id")
    entries = vocabulary.select("token_id", "word", "embedding").unionByName(
        special_tokens, allowMissingColumns=True
    )
    origin = when(col("token_id") == BEGIN, "zero").when(
        is_valid_vector("embedding", dimensions), "pretrained"
    )
    tokens = top_per_group(entries, ["token_id"], [asc_nulls_last("word")], 1)
    tokens = tokens.withColumn("origin", origin.otherwise("random"))
    init_range = when(col("origin") == "random", RANDOM_VECTOR_RANGE).otherwise(0.0)
    random_vector = transform(
        sequence(lit(1), lit(dimensions)),
        lambda dim: (
            2 * init_range * random_uniform("token_id", dim, seed=seed) - init_range
        ).cast("float"),
    )
    embedding = when(col("origin") == "pretrained", col("embedding")).otherwise(
        random_vector
    )
    return tokens.select("token_id", "word", "origin", embedding.alias("embedding"))
