"""Test the array helpers against pure-Python reference implementations on generated input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from datalathe.llm.arrays import lengths_to_offsets, suffix_ranks
from datalathe.llm.texts import ALPHANUMERIC, NON_WHITESPACE, Texts, Words
from tests.llm import plain

examples = settings(deadline=None, database=None, derandomize=True)


def decode_words(words: Words) -> list[list[str]]:
    return [
        words.spellings.take(ids).to_pylist()
        for ids in np.split(words.ids, words.bounds[1:-1])
    ]


@examples
@given(st.lists(st.lists(st.sampled_from([0, 1, 1, 70_000]), max_size=40), max_size=4))
def test_suffix_ranks_count_smaller_suffixes(sequences):
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    ranks = suffix_ranks(
        np.array(sum(sequences, []), np.int64),
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert ranks.tolist() == [
        sum(other < suffix for other in suffixes) for suffix in suffixes
    ]


@examples
@given(
    st.lists(
        st.text("aB9_ .\n\t\x00\x1c\xa0É字😀", max_size=12), min_size=1, max_size=4
    )
)
def test_word_splitting_matches_regex_tokenization(values):
    texts = Texts.of(pa.array(["before the slice", *values])[1:]).ascii_lower()
    for word_bytes, pattern in (
        (NON_WHITESPACE, plain.NON_WHITESPACE_PATTERN),
        (ALPHANUMERIC, plain.ALPHANUMERIC_PATTERN),
    ):
        assert decode_words(Words.of(texts, word_bytes)) == [
            plain.tokenize(value, pattern) for value in values
        ]


def test_punctuation_and_newlines_are_separate_tokens():
    tokens = Words.tokens(Texts.of(pa.array(["“Ça va”!!\nx_1\xa0字", "", "é"])))
    assert decode_words(tokens) == [
        ["“", "Ça", "va", "”", "!", "!", "\n", "x_1", "字"],
        [],
        ["é"],
    ]
