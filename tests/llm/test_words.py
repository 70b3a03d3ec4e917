"""Tests that the vectorised word helpers match Python reference implementations."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dissensus.llm.words import Words, bounded_slices, gram_hashes, sliding_min

TEXTS = st.lists(st.text("ab \n\x00é", max_size=60).map(str.encode), max_size=6)


def is_same_grouping(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS, st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(texts, n):
    words = Words(texts)
    tokenized_texts = [text.split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized_texts]
    expected = [
        tuple(tokens[start : start + n])
        for tokens in tokenized_texts
        for start in range(len(tokens) - n + 1)
    ]
    assert is_same_grouping(
        expected, gram_hashes(words.hashes(), n)[words.windows(n)].tolist()
    )


def test_long_words_differing_by_one_byte_have_distinct_hashes():
    variants = [
        b"a" * position + b"b" + b"a" * (40 - position) for position in range(41)
    ] + [b"a" * 8, b"a" * 8 + b"\x00"]
    assert len(set(Words([b" ".join(variants)]).hashes())) == len(variants)


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 9))
def test_sliding_min(values, width):
    expected = [min(values[start : start + width]) for start in range(len(values))]
    assert sliding_min(np.array(values, np.uint64), width).tolist() == expected


@given(st.lists(st.integers(0, 20), max_size=30))
def test_bounded_slices_cover_all_rows(sizes):
    slices = bounded_slices(np.array(sizes, np.int64), 10)
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(sum(sizes[row_slice][:-1]) < 10 for row_slice in slices)
