"""Deduplicate word windows across documents, using a count-min sketch as a prefilter.

Each block of documents counts its windows in a sparse count-min sketch (Cormode and Muthukrishnan, 2005).
The sketches are merged per shard, and each block receives only its own counters whose merged count exceeds 1.
The sketch width therefore scales with the corpus, and the sketch is never collected or broadcast. Counters never
underestimate, so the second pass can group only the windows whose counters all exceed 1 without false negatives.

Most candidate windows belong to long duplicate passages, so they are first grouped by segment. A segment found in an
earlier document is removed whole, and the earliest copy represents it when the remaining windows are grouped individually.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.llm.blocks import (
    BLOCK_BYTES,
    OCCURRENCES,
    Block,
    Blocks,
    with_block_position,
    lookup_corpus_counts,
    find_duplicate_positions,
    build_occurrences,
    mark_duplicates,
)
from dissensus.llm.spans import remove_marked_windows, marked_windows
from dissensus.llm.words import (
    Words,
    expand_runs,
    gram_hashes,
    list_array,
    mix64,
    run_starts,
    sliding_min,
)

# Longer segments produce fewer rows, but leave more windows at passage boundaries to be grouped individually.
_MEAN_SEGMENT_LENGTH = 16
# A segment's window bitmask must fit in a single long.
_MAX_SEGMENT_LENGTH = 63
_SEGMENT_SCHEMA = f"{OCCURRENCES}, mask long"


def _sketch_counters(
    words: Words, starts: np.ndarray, window: int, depth: int, n_shards: int
) -> Iterator[tuple]:
    """For each sketch row, yield a mask of the windows that start a run sharing a counter, and each run's counter index.

    Each row hashes a window by the minimum hash of its n-grams, where n is two thirds of the window length. Identical
    windows map to the same counter, and adjacent windows usually do too, which makes the sketch several times smaller.
    """
    ngram_size = max(1, 2 * window // 3)
    hashes = gram_hashes(words.hashes(), ngram_size)
    text_indices = words.owner[starts]
    width = (n_shards << 32) // depth
    for row in range(depth):
        min_hashes = sliding_min(mix64(hashes + row), window - ngram_size + 1)[starts]
        is_run_start = run_starts(min_hashes, text_indices)
        yield is_run_start, mix64(min_hashes[is_run_start]) % width + row * width


def _segment_starts(
    starts: np.ndarray, text_indices: np.ndarray, digests: np.ndarray
) -> np.ndarray:
    """Segment runs of consecutive windows by content-defined chunking, so copies of a passage split at the same points."""
    boundaries = np.flatnonzero(
        run_starts(starts - np.arange(len(starts)), text_indices)
        | (digests % _MEAN_SEGMENT_LENGTH == 0)
    )
    _, offsets = expand_runs(np.diff(boundaries, append=len(starts)))
    return np.flatnonzero(offsets % _MAX_SEGMENT_LENGTH == 0)


def _with_mask(table: pa.Table, length: int) -> pa.Table:
    return table.append_column("mask", pa.repeat(2**length - 1, len(table)))


def find_candidate_segments(blocks: Blocks, window: int, depth: int) -> DataFrame:
    """Return segment occurrences for the windows that the merged sketch estimates to occur in multiple documents.

    A segment's digest is the sum of its window digests, and its `mask` has one bit per window.
    """
    n_shards = blocks.count

    def build_sketch(block: Block) -> np.ndarray:
        words = Words(block.texts)
        starts, sketch_rows = words.windows(window), []
        for is_run_start, counters in _sketch_counters(
            words, starts, window, depth, n_shards
        ):
            _, unique_per_text = np.unique(
                counters ^ mix64(words.owner[starts[is_run_start]]), return_index=True
            )
            sketch_rows.append(counters[unique_per_text])
        return np.concatenate(sketch_rows)

    def find_block_candidates(block: Block, merged_sketch: pa.Table) -> pa.Table:
        words = Words(block.texts)
        starts = words.windows(window)
        counts = [
            lookup_corpus_counts(merged_sketch, counters)[np.cumsum(is_run_start) - 1]
            for is_run_start, counters in _sketch_counters(
                words, starts, window, depth, n_shards
            )
        ]
        starts = starts[np.minimum.reduce(counts) > 1]
        text_indices = words.owner[starts]
        digests = words.digests(window, starts)
        segment_starts = _segment_starts(starts, text_indices, digests[1])
        ids = block.ids[text_indices[segment_starts]]
        lengths = np.diff(segment_starts, append=len(starts))
        columns = (
            *(np.add.reduceat(half, segment_starts) for half in digests),
            ids,
            block.places(starts[segment_starts]),
        )

        def build_segments(length: int) -> pa.Table:
            indices = np.flatnonzero(lengths == length)
            return _with_mask(
                build_occurrences(
                    *(column[indices] for column in columns), rank=ids[indices]
                ),
                length,
            )

        return pa.concat_tables(
            build_segments(length) for length in range(1, lengths.max(initial=1) + 1)
        )

    return blocks.meet(
        blocks.shared_keys(build_sketch), find_block_candidates, _SEGMENT_SCHEMA
    )


def split_earliest_segments(
    blocks: Blocks, segments: DataFrame, window: int
) -> DataFrame:
    """Mark segments also found in a lower-id document as duplicates, and split the rest into per-window occurrences."""

    def split_segments(block: Block, block_marks: pa.Table) -> pa.Table:
        words = Words(block.texts)
        starts = marked_windows(block_marks.filter(~pc.field("settled")))
        ids = block.ids[words.owner[starts]]
        window_rows = _with_mask(
            build_occurrences(
                *words.digests(window, starts), ids, block.places(starts), rank=ids
            ),
            1,
        )
        duplicates = block_marks.filter(pc.field("settled")).sort_by(
            [("mask", "ascending"), ("position", "ascending")]
        )
        masks, counts = np.unique(duplicates["mask"].to_numpy(), return_counts=True)
        segment_rows = pa.table(
            {
                "places": list_array(
                    block.places(duplicates["position"].to_numpy()), counts
                ),
                "mask": masks,
            }
        )
        return pa.concat_tables([window_rows, segment_rows], promote_options="default")

    marked_segments = mark_duplicates(segments, ["doc_id"], blocks.heats)
    marks = marked_segments.select(
        F.explode("places").alias("place"), "mask", F.isnull("low").alias("settled")
    )
    return blocks.meet(with_block_position(marks), split_segments, _SEGMENT_SCHEMA)


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 13,
    depth: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a lower id.

    Returns the documents with the deduplicated `text`, plus `n_words`, `n_removed` and the removed `spans`. Text is
    tokenized on ASCII whitespace, and windows are compared by a 128-bit digest of their words, without normalization.

    Texts that are null, empty or shorter than `window` are unchanged, and long texts are not truncated. Rows with the
    same id, including duplicate rows, are not deduplicated against each other. Rows with a null id are unchanged and
    do not affect other rows. Empty input returns no rows. Output columns overwrite existing columns with the same
    names, and all other columns are preserved.
    """
    if min(window, depth) < 1:
        raise ValueError("window and depth must be at least 1")
    blocks = Blocks(documents, block_bytes)
    occurrences = split_earliest_segments(
        blocks, find_candidate_segments(blocks, window, depth), window
    )
    duplicates = find_duplicate_positions(occurrences, ["doc_id"], blocks.heats)
    # Sorted positions compress to just over half the size in the shuffle.
    return remove_marked_windows(
        blocks, duplicates.sortWithinPartitions("place"), window
    )
