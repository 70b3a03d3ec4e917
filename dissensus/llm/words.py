"""Vectorised word tokenisation and hashing for batches of text within a Spark task."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
SPACES_AND_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
# Intermediate arrays use about 20 times the memory of the text, so Spark's batches are split into smaller chunks.
CHUNK_BYTES = 2**20
HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def run_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - run_offsets(counts)[run_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def list_array(values: np.ndarray, counts: Sequence[int]) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(run_offsets(counts).astype(np.int32), values)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, including n-grams that cross text boundaries."""
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    ngrams, length = padded, 1
    for bit in f"{n:b}"[1:]:
        ngrams = ngrams[:-length] * pow(HASH_BASE, length, 2**64) + ngrams[length:]
        length *= 2
        if bit == "1":
            ngrams = ngrams[:-1] * HASH_BASE + padded[length:]
            length += 1
    return mix64(ngrams[: len(hashes)])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum over the window of `width` values starting at each position."""
    minima = np.concatenate([values, np.full(width, 2**64 - 1, np.uint64)])
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima[: len(values)]


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most the size of their last row."""
    starts = np.flatnonzero(run_starts(run_offsets(sizes)[:-1] // limit))
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `limit` bytes of `text`. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in bounded_slices(sizes, limit))


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class Words:
    """Tokenised texts with batch-wide word indices. Text i spans the words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], separators: bytes = SPACES):
        # The padding lets every word be read eight bytes at a time.
        self.data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(
            self.data.translate(np.isin(np.arange(256), list(separators), invert=True)),
            bool,
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = run_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def windows(self, n: int) -> np.ndarray:
        """Return the start positions of n-grams that fit within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) <= np.repeat(self.bounds[1:] - n, self.counts)
        )

    def spelled(self, n: int, positions: np.ndarray) -> pa.LargeBinaryArray:
        """Return the n-gram at each position, with its words joined by single spaces."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        words = [words_and_separators.take(2 * (positions + i)) for i in range(n)]
        return (
            pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))
            if n > 1
            else words[0]
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give unrelated hashes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(
            starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
        ) -> np.ndarray:
            blocks = (
                uint64_view[starts + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths - offsets, 8)]
            )
            return mix64(blocks ^ mix64(offsets + ((seed + 1) << 32)))

        lengths = self.ends - self.starts
        hashes = hash_blocks(
            self.starts, lengths, np.zeros(1, np.int64)
        ) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        run_ids, block_ids = expand_runs((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[run_ids]
        np.add.at(
            hashes,
            word_ids,
            hash_blocks(self.starts[word_ids], lengths[word_ids], 8 * block_ids + 8),
        )
        return hashes

    def digests(self, n: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the high and low halves of a 128-bit digest of the n-gram at each position."""
        high, low = (
            gram_hashes(self.hashes(seed), n)[positions].view(np.int64)
            for seed in (1, 2)
        )
        return high, low

    def passages(self, first_ids: np.ndarray, last_ids: np.ndarray) -> list[bytes]:
        """Return the original text between each pair of first and last word indices, inclusive."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[first_ids].tolist(), self.ends[last_ids].tolist()
            )
        ]
