"""Test that the BPE transducer matches tiktoken and that encoding and decoding round-trip."""

import codecs
import random
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken

from datalathe.llm import transducer
from datalathe.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_texts,
)
from datalathe.llm.texts import Texts
from datalathe.llm.transducer import StreamDecoder, Transducer, Vocabulary
from tests.llm import plain

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
TEXTS = [
    "I'm sure they'LL've  come\t\n\n  by 2024!!",
    "naïve Straße 你好，世界 😀👍🏽",
    "<|endoftext|>",
]
TEXTS += ["\x00\x1c \x85\xa0 x ", ""]


def reference_token_ids(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return list(map(encoding.encode_ordinary, texts))


def test_encoding_matches_tiktoken_for_all_scripts_and_long_runs(tokenizer):
    rng = random.Random(0)
    chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        *TEXTS,
        "a" * 5000,
        " " * 999 + "x",
        "=-" * 700,
        "".join(f"a{char}{char} 1" for char in chars[:9000:3]),
    ]
    texts += [
        "".join(rng.choices(" \n'stermld.é1" + "".join(rng.choices(chars, k=3)), k=60))
        for _ in range(500)
    ]
    encoded = Tokenizer(tokenizer.vocabulary).encode(pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(tokenizer.vocabulary, texts)


def test_pretokenization_matches_tiktoken_across_unicode_versions(tokenizer):
    chars = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    texts = [
        " ".join(f"{char}'s" for char in chars[start : start + 20])
        for start in range(0, len(chars), 20)
    ]
    encoded = Tokenizer(tokenizer.vocabulary).encode(pa.array(texts)).to_pylist()
    expected = reference_token_ids(tokenizer.vocabulary, texts)
    assert [
        text
        for text, expected_ids, ids in zip(texts, expected, encoded, strict=True)
        if expected_ids != ids
    ] == []


@pytest.mark.parametrize("seed", range(12))
def test_random_merges_match_tiktoken_across_transducer_resets(seed, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 50)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    tokenizer = Tokenizer(
        Vocabulary(
            BYTE_VOCABULARY | {token: rank for rank, token in enumerate(tokens, 256)}
        )
    )
    for _ in range(2):
        texts = ["".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(100)]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer.vocabulary, texts
        )


def test_lookahead_does_not_grow_with_input_length(tokenizer):
    fst = Transducer(tokenizer.vocabulary)
    letters = "".join(random.Random(0).choices("ethanoi", k=20_000))
    fst.run(Texts.of(pa.array(["a" * 20_000, "." * 20_000, letters])))
    assert fst.lookahead < 2 * max(map(len, tokenizer.vocabulary.ranks))


def test_stream_decoder_matches_incremental_utf8_decoder():
    rng = random.Random(0)
    decoder = StreamDecoder(Vocabulary(BYTE_VOCABULARY))
    assert [decoder.feed([byte]) for byte in "é😀".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]
    for _ in range(2000):
        chunks = [
            rng.choices(
                b"a\x80\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff", k=rng.randrange(4)
            )
            for _ in range(5)
        ]
        expected = codecs.iterdecode(map(bytes, chunks), "utf-8", "replace")
        assert "".join(map(decoder.feed, chunks)) + decoder.finish() == "".join(
            expected
        )


def test_dataframe_round_trip_preserves_text(documents, tokenizer):
    encoded_df = encode_texts(documents([*TEXTS, "字😀" * 3000]), tokenizer)
    assert [
        row.text for row in plain.collect_sorted(decode_tokens(encoded_df, tokenizer))
    ] == [*TEXTS, "字😀" * 3000]


def test_invalid_token_sequences_decode_to_replacement_characters(table):
    df = table(
        [(0, None), (1, [97, None, 999]), (2, [0xC3]), (3, [0xA9])],
        "doc_id LONG, token_ids ARRAY<INT>",
    )
    decoded = plain.collect_sorted(
        decode_tokens(df, Tokenizer(Vocabulary(BYTE_VOCABULARY)))
    )
    assert [row.text for row in decoded] == ["", "a��", "�", "�"]


def test_load_reads_rank_file_via_spark_and_requires_all_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.load(spark, (tmp_path / "ranks").as_uri())
