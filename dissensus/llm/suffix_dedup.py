"""Deduplicate long passages across documents using sparse suffix arrays.

Each window of `min_words` words selects its minimiser, the position whose n-gram has the lowest hash (Roberts
et al., 2004). Identical windows select the same minimiser, so the suffixes at those positions, about one in
thirteen, are enough to find every duplicate. Spark groups the suffixes by prefix. Each task sorts its
suffixes, compares adjacent entries, and extends the matches in both directions.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dissensus.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    lookup_corpus_counts,
    find_duplicate_positions,
)
from dissensus.llm.spans import remove_marked_windows
from dissensus.llm.words import (
    Words,
    encode_utf8,
    gram_hashes,
    list_array,
    mix64,
    run_starts,
    sliding_min,
)

BUCKET_SUFFIXES = 256

# The bitmask of the windows represented by one suffix must fit in a single long.
_MAX_MINIMISER_SPAN = 62
_SUFFIX_SCHEMA = "shard long, split boolean, doc_id long, places array<long>, before long, context binary"
_MATCH_SCHEMA = "high long, low long, doc_id long, places array<long>, mask long"


def _minimiser_span(min_words: int) -> int:
    """Return the number of candidate minimiser positions per window."""
    return min(min_words // 2 + 1, _MAX_MINIMISER_SPAN)


def _minimisers(words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Return each sampled suffix's position and prefix hash, and the first and last window that selected it."""
    prefixes = gram_hashes(words.hashes(), min_words - _minimiser_span(min_words) + 1)
    starts = words.windows(min_words)
    sort_keys = prefixes >> 32 << 32 | np.arange(len(prefixes), dtype=np.uint64)
    positions = sliding_min(sort_keys, _minimiser_span(min_words))[starts].astype(
        np.uint32
    )
    is_run_start = run_starts(positions)
    return (
        positions[is_run_start],
        mix64(prefixes[positions[is_run_start]]),
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)],
    )


def _shared_suffixes(blocks: Blocks, min_words: int, bucket_suffixes: int) -> DataFrame:
    """Return the suffixes that share a prefix with another suffix, each with the text of its windows as `context`."""
    n_shards = blocks.count

    def hash_prefixes(block: Block) -> np.ndarray:
        return _minimisers(Words(block.texts), min_words)[1]

    def extract_suffixes(block: Block, shared_prefixes: pa.Table) -> pa.Table:
        words = Words(block.texts)
        minimisers = _minimisers(words, min_words)
        counts = lookup_corpus_counts(shared_prefixes, minimisers[1])
        positions, prefixes, first_starts, last_starts, counts = (
            column[counts > 1] for column in (*minimisers, counts)
        )
        ids = block.ids[words.owner[first_starts]]
        n_splits = (-(-counts // bucket_suffixes)).astype(np.uint64)
        contexts = pa.array(
            words.passages(first_starts, last_starts + min_words - 1), pa.binary()
        )
        # Deduplicate contexts within each text so that each is shuffled once, with all of its positions.
        context_keys = (
            words.owner[first_starts].astype(np.int64) << 32
            | pc.dictionary_encode(contexts).indices.to_numpy()
        )
        _, unique_indices, context_counts = np.unique(
            context_keys, return_index=True, return_counts=True
        )
        return pa.table(
            {
                "shard": (mix64(prefixes + mix64(ids) % n_splits) % n_shards).astype(
                    np.int64
                )[unique_indices],
                "split": n_splits[unique_indices] > 1,
                "doc_id": ids[unique_indices],
                "places": list_array(
                    block.places(first_starts[np.argsort(context_keys)]), context_counts
                ),
                "before": (positions - first_starts)[unique_indices],
                "context": contexts.take(unique_indices),
            }
        )

    return blocks.meet(
        blocks.shared_keys(hash_prefixes), extract_suffixes, _SUFFIX_SCHEMA
    )


class _SuffixArray:
    """Sort order for rows of word hashes, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(rows.view(f"S{rows.strides[0]}").ravel())
        equal = rows[self.order[1:]] == rows[self.order[:-1]]
        self.shared = np.logical_and.accumulate(equal, axis=1).sum(axis=1)

    def matches(self, length: int) -> np.ndarray:
        """Return a group id per row. Rows share an id if their first `length` words match."""
        group_ids = np.zeros(len(self.order), np.int64)
        group_ids[self.order[1:]] = np.cumsum(self.shared < length)
        return group_ids


def _repeated_windows(
    words: Words, suffix_offsets: np.ndarray, ids: np.ndarray, min_words: int
) -> np.ndarray:
    """Return a bitmask per context of the windows also found in a lower-id document. Contexts must be in ascending id order."""
    hashes = np.append(words.hashes(), np.uint64(0))
    span = _minimiser_span(min_words)
    starts = words.bounds[:-1, None]
    ends = words.bounds[1:, None]

    def build_suffix_array(offsets: np.ndarray) -> _SuffixArray:
        positions = starts + suffix_offsets[:, None] + offsets
        return _SuffixArray(
            hashes[np.where((starts <= positions) & (positions < ends), positions, -1)]
        )

    right = build_suffix_array(np.arange(min_words))
    left = build_suffix_array(-1 - np.arange(span))
    masks = np.zeros(len(ids), np.int64)
    for left_length in range(span):
        window_starts = suffix_offsets - left_length
        rows = np.flatnonzero(
            (window_starts >= 0) & (window_starts + min_words <= words.counts)
        )
        match_keys = (
            right.matches(min_words - left_length)[rows] << 32
            | left.matches(left_length)[rows]
        )
        _, first_indices, group_ids = np.unique(
            match_keys, return_index=True, return_inverse=True
        )
        duplicate_rows = rows[ids[rows] > ids[rows[first_indices]][group_ids]]
        masks[duplicate_rows] |= 1 << window_starts[duplicate_rows]
    return masks


def _find_shard_duplicates(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Return a shard's confirmed duplicates, plus digests of the unresolved windows in split buckets."""
    suffixes = suffixes.sort_by("doc_id")
    words = Words(encode_utf8(suffixes["context"]))
    ids = suffixes["doc_id"].to_numpy()
    masks = _repeated_windows(words, suffixes["before"].to_numpy(), ids, min_words)

    def build_matches(
        rows: np.ndarray, high: np.ndarray, low: np.ndarray | pa.Array, mask: np.ndarray
    ) -> pa.Table:
        positions = suffixes["places"].take(rows)
        return pa.table(
            {
                "high": high,
                "low": low,
                "doc_id": ids[rows],
                "places": positions,
                "mask": mask,
            }
        )

    duplicate_rows = np.flatnonzero(masks)
    duplicates = build_matches(
        duplicate_rows,
        ids[duplicate_rows],
        pa.nulls(len(duplicate_rows), pa.int64()),
        masks[duplicate_rows],
    )
    split_rows = np.flatnonzero(suffixes["split"].to_numpy())
    words = Words(encode_utf8(suffixes["context"].take(split_rows)))
    starts = words.windows(min_words)
    rows = split_rows[words.owner[starts]]
    bits = 1 << (starts - words.bounds[words.owner[starts]])
    is_unresolved = masks[rows] & bits == 0
    candidates = build_matches(
        rows[is_unresolved],
        *words.digests(min_words, starts[is_unresolved]),
        bits[is_unresolved],
    )
    return pa.concat_tables([duplicates, candidates])


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs in a document with a lower id.

    Returns the documents with the deduplicated `text`, plus `n_words`, `n_removed` and the removed `spans`. Text is
    tokenized on ASCII whitespace. Suffixes with the same prefix are sorted in splits of about `bucket_suffixes`.
    The first occurrence of each window in a split is then compared across splits, so no duplicate is missed.

    Texts that are null, empty or shorter than `min_words` are unchanged, and long texts are not truncated. Rows with
    the same id, including duplicate rows, are not deduplicated against each other. Rows with a null id are unchanged
    and do not affect other rows. Empty input returns no rows. Output columns overwrite existing columns with the same
    names, and all other columns are preserved.
    """
    if min(min_words, bucket_suffixes) < 1:
        raise ValueError("min_words and bucket_suffixes must be at least 1")
    blocks = Blocks(documents, block_bytes)
    suffixes = _shared_suffixes(blocks, min_words, bucket_suffixes)
    matches = suffixes.groupBy("shard").applyInArrow(
        lambda shard: _find_shard_duplicates(shard, min_words), _MATCH_SCHEMA
    )
    # A widely duplicated passage is a hot key: it yields one row per split, and splits grow with the block count.
    n_salts = math.isqrt(blocks.count) + 1
    return remove_marked_windows(
        blocks, find_duplicate_positions(matches, ["doc_id"], n_salts), min_words
    )
