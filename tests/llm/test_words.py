from itertools import product
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import HASH_COLLISION_WORDS, reference_split_words
from tillgrid.llm.words import (
    NON_WHITESPACE_PATTERN,
    PROSE_TOKENIZER,
    WordTokenizer,
    hash_windows,
)

NON_WHITESPACE_ALPHABET = WordTokenizer(NON_WHITESPACE_PATTERN)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0 \n\x0b\x1c\xa0É😀", max_size=30), max_size=4))
def test_hashes_are_equal_iff_words_are_equal_across_texts(texts):
    pairs = set()
    for text in texts:
        hashes, starts, ends = NON_WHITESPACE_ALPHABET.words(text)
        assert [
            text[start:end] for start, end in zip(starts, ends, strict=True)
        ] == reference_split_words(text)
        pairs |= set(zip(hashes.tolist(), reference_split_words(text), strict=True))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@settings(deadline=None, database=None)
@given(st.text("aB \n.É😀", max_size=60), st.integers(1, 9))
def test_tokenization_is_independent_of_block_size(text, block_size):
    for tokenizer in NON_WHITESPACE_ALPHABET, PROSE_TOKENIZER:
        expected = [column.tolist() for column in tokenizer.words(text)]
        with patch("tillgrid.llm.words.BLOCK_CHARACTERS", block_size):
            assert [column.tolist() for column in tokenizer.words(text)] == expected


def test_word_can_span_multiple_blocks():
    word = "ab" * 100_000
    hashes, starts, ends = NON_WHITESPACE_ALPHABET.words(f"{word} x {word} {word}c")
    assert hashes[0] == hashes[2] != hashes[3] and (ends - starts).tolist() == [
        200_000,
        1,
        200_000,
        200_001,
    ]


def test_prose_tokenizer_ignores_case_and_punctuation():
    assert (
        PROSE_TOKENIZER.words("«ÉTÉ», Щука—42!").hashes.tolist()
        == PROSE_TOKENIZER.words("été щука 42").hashes.tolist()
    )


def test_window_hashes_are_order_sensitive_and_require_a_full_window():
    hashes = hash_windows(NON_WHITESPACE_ALPHABET.words("a b a b").hashes, 2).tolist()
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(hash_windows(NON_WHITESPACE_ALPHABET.words("a b").hashes, 3)) == 0


def test_polynomial_hash_collision_words_get_distinct_hashes():
    assert (
        len(
            set(
                NON_WHITESPACE_ALPHABET.words(
                    " ".join(HASH_COLLISION_WORDS)
                ).hashes.tolist()
            )
        )
        == 2
    )


def test_short_words_over_small_alphabet_have_no_hash_collisions():
    all_words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("abcd", repeat=length)
    ]
    assert len(
        set(NON_WHITESPACE_ALPHABET.words(" ".join(all_words)).hashes.tolist())
    ) == len(all_words)
