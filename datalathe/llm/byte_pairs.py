"""Byte-level BPE encoding and decoding of a corpus.

The vocabulary is size-checked and broadcast, so no shuffle is needed. Each worker builds the transducer lazily.
"""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from datalathe.llm.arrays import lengths_to_offsets, to_list_array, ranges
from datalathe.llm.frames import (
    Columns,
    with_batch_columns,
    pack_passthrough,
    unpack_passthrough,
    valid_text,
)
from datalathe.llm.texts import Texts
from datalathe.llm.transducer import StreamDecoder, Transducer, Vocabulary
from datalathe.runtime import broadcast_model

# Pre-tokenization pattern of the public 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 << 20
DECODE_BATCH_SIZE = 4096
# Letters and digits added after Unicode 16. tiktoken splits using that version, so it treats them as symbols.
RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    """.split()
_RECENT_CHAR_CLASS = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in RECENT_CODE_POINTS
    )
)


class Tokenizer:
    """A BPE tokenizer that encodes each match of ``pattern`` separately. The pattern must have no capture groups."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a tokenizer from a rank file, by default the multilingual one in ``$TOKENIZER_DIR``.

        A path without a URI scheme is read from the driver's local filesystem. Other paths are read through Spark.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        if "://" in path:
            content_prefix = substring("content", 1, MAX_RANK_FILE_BYTES + 1)
            content = bytes(
                spark.read.format("binaryFile")
                .load(path)
                .select(content_prefix)
                .first()[0]
            )
        else:
            with open(path, "rb") as file:
                content = file.read(MAX_RANK_FILE_BYTES + 1)
        if len(content) > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_RANK_FILE_BYTES:,} bytes")
        return cls(Vocabulary.parse(content), pattern)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self.vocabulary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        has_recent_chars = pc.match_substring_regex(
            texts, _RECENT_CHAR_CLASS
        ).to_pylist()
        piece_lists = pa.array(
            map(self._split, texts.to_pylist(), has_recent_chars),
            pa.list_(pa.string()),
            size=len(texts),
        )
        pieces = piece_lists.flatten().cast(pa.binary()).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        piece_ranks = np.array(
            [self.vocabulary.ranks.get(piece, -1) for piece in distinct_pieces],
            np.int32,
        )
        ids, offsets = self._transducer.run(
            Texts.of(pieces.dictionary.filter(piece_ranks < 0))
        )
        starts = len(ids) + np.arange(len(piece_ranks))
        lengths = np.ones(len(piece_ranks), np.int64)
        starts[piece_ranks < 0], lengths[piece_ranks < 0] = offsets[:-1], np.diff(
            offsets
        )
        starts = starts[pieces.indices.to_numpy()]
        lengths = lengths[pieces.indices.to_numpy()]
        return to_list_array(
            np.append(ids, piece_ranks)[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[piece_lists.offsets.to_numpy()],
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        decoder = StreamDecoder(self.vocabulary)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        texts = []
        for row_start, row_end in pairwise(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ):
            chunks = (
                ids[start : min(start + DECODE_BATCH_SIZE, row_end)]
                for start in range(row_start, row_end, DECODE_BATCH_SIZE)
            )
            texts.append(
                "".join(decoder.feed(chunk.tolist()) for chunk in chunks)
                + decoder.finish()
            )
        return texts

    def _split(self, text: str, has_recent_chars: bool) -> list[str]:
        if not has_recent_chars:
            return self._pattern.findall(text)
        masked_text = regex.sub(_RECENT_CHAR_CLASS, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document into ``token_ids`` and ``n_tokens``. With ``round_trip``, also return ``decoded_text``.

    No special tokens are used, and a piece already in the vocabulary is not split. Null and empty texts have no tokens.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = tokenizer_bc.value.encode(batch["text"])
        decoded = {"decoded_text": tokenizer_bc.value.decode(ids)} if round_trip else {}
        return {"token_ids": ids, "n_tokens": ids.value_lengths()} | decoded

    schema = "token_ids ARRAY<INT>, n_tokens LONG" + (
        ", decoded_text STRING" if round_trip else ""
    )
    return unpack_passthrough(
        with_batch_columns(
            docs.select(pack_passthrough(keep), valid_text()), encode_batch, schema
        )
    )


def decode_tokens(
    encoded_df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` to ``text``. Null lists give empty text; unknown ids and partial characters give U+FFFD."""
    tokenizer_bc = broadcast_model(encoded_df.sparkSession, tokenizer)
    tokens_df = encoded_df.select(
        pack_passthrough(keep), col("token_ids").cast("ARRAY<INT>")
    )
    return unpack_passthrough(
        with_batch_columns(
            tokens_df,
            lambda batch: {"text": tokenizer_bc.value.decode(batch["token_ids"])},
            "text STRING",
        )
    )
