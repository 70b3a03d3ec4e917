"""Remove exact and near-duplicate lines using a join on deletion neighborhoods.

A line variant has up to `max_edits` wildcards. Each one replaces a deleted word or is inserted where another
line may have an extra word (Mor and Fraenkel, 1982). Because a variant's join key encodes its wildcard
positions, all lines that share a key are within the maximum edit distance of each other. Each line is therefore
verified only against the earliest line for that key, so a hot key produces no more pairs than it has lines.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.llm.blocks import (
    BLOCK_BYTES,
    OCCURRENCES,
    Block,
    Blocks,
    lookup_corpus_counts,
    find_duplicate_positions,
    build_occurrences,
)
from dissensus.llm.words import (
    HASH_BASE,
    Words,
    bounded_slices,
    chunk_batches,
    encode_utf8,
    expand_runs,
    mix64,
    run_offsets,
)
from dissensus.operators.joins import with_group_aggregates

_WILDCARD_HASH = 0xD6E8FEB86659FD93
_VARIANT_BATCH_SIZE = 2**18


class _Lines:
    """The non-blank lines of a block, stripped of surrounding whitespace."""

    def __init__(self, block: Block):
        lines_by_doc = [text.split(b"\n") for text in block.texts]
        stripped_lines = [line.strip() for lines in lines_by_doc for line in lines]
        positions = np.flatnonzero([len(line) for line in stripped_lines])
        self.texts = [line for line in stripped_lines if line]
        self.ids = np.repeat(block.ids, [len(lines) for lines in lines_by_doc])[
            positions
        ]
        self.places = block.places(positions)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, self.texts)), "<i8"
        )
        self.high = digests[0::2].copy()
        self.low = digests[1::2].copy()


def _exact_line_occurrences(block: Block) -> pa.Table:
    lines = _Lines(block)
    return build_occurrences(
        lines.high, lines.low, lines.ids, lines.places, rank=lines.places
    )


def _find_candidate_lines(blocks: Blocks, max_edits: int, min_words: int) -> DataFrame:
    """Return the distinct lines that may have a near duplicate, each with its first occurrence as `line`.

    Words are hashed into 2 * max_edits + 1 buckets. An edit affects at most two, so near duplicates have the same
    words in at least one bucket. Lines that match no other line in any bucket need no variants. For a single edit,
    `may_lack` (a word may be missing) is set only if a bucket matches a line with the opposite word count parity.
    """
    n_buckets = 2 * max_edits + 1

    def compute_blocking_keys(lines: _Lines) -> tuple[np.ndarray, np.ndarray]:
        words = Words(lines.texts)
        hashes = words.hashes()
        bucket_sums = np.tile(np.arange(n_buckets, dtype=np.uint64), len(lines.texts))
        np.add.at(
            bucket_sums,
            words.owner * n_buckets + (hashes >> 40).astype(np.int32) % n_buckets,
            hashes,
        )
        eligible_indices = np.flatnonzero(words.counts >= min_words)
        bucket_keys = mix64(bucket_sums).reshape(-1, n_buckets)
        parity_keys = mix64(bucket_keys + (words.counts[:, None] % 2).astype(np.uint64))
        return (
            eligible_indices,
            np.column_stack([lines.high.view(np.uint64), bucket_keys, parity_keys])[
                eligible_indices
            ],
        )

    def select_candidates(block: Block, shared_keys: pa.Table) -> pa.Table:
        lines = _Lines(block)
        line_indices, keys = compute_blocking_keys(lines)
        counts = lookup_corpus_counts(shared_keys, keys.ravel()).reshape(keys.shape)
        exact_counts, bucket_counts, parity_counts = np.split(
            counts, [1, 1 + n_buckets], axis=1
        )
        is_candidate = (bucket_counts != exact_counts).any(axis=1)
        line_indices, allow_insertion = line_indices[is_candidate], (
            bucket_counts != parity_counts
        ).any(axis=1)[is_candidate] | (max_edits > 1)
        texts = pa.array([lines.texts[index] for index in line_indices], pa.binary())
        return pa.table(
            {
                "text": texts,
                "may_lack": allow_insertion,
                "doc_id": lines.ids[line_indices],
                "place": lines.places[line_indices],
            }
        )

    shared_keys = blocks.shared_keys(
        lambda block: compute_blocking_keys(_Lines(block))[1].ravel()
    )
    candidates_df = blocks.meet(
        shared_keys,
        select_candidates,
        "text binary, may_lack boolean, doc_id long, place long",
    )
    return candidates_df.groupBy("text", "may_lack").agg(
        F.min(F.struct("doc_id", "place")).alias("line")
    )


def variant_keys(
    words: Words, max_edits: int, allow_insertion: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the line index and polynomial hash of each variant with up to `max_edits` wildcards, in bounded batches."""
    powers = np.cumprod(np.full(words.counts.max(initial=0) + 1, HASH_BASE, np.uint64))
    terms = words.hashes() * powers[expand_runs(words.counts)[1]]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def hash_suffix(
        line_indices: np.ndarray, start: np.ndarray | int, shift: int
    ) -> np.ndarray:
        """Hash the words from `start` onward, shifted right by `shift` positions to account for inserted wildcards."""
        return (
            prefix_sums[words.bounds[line_indices + 1]]
            - prefix_sums[words.bounds[line_indices] + start]
        ) * pow(HASH_BASE, shift, 2**64)

    def expand_variants(
        line_indices: np.ndarray,
        suffix_starts: np.ndarray,
        keys: np.ndarray,
        shift: int,
        n_wildcards: int,
    ) -> Iterator:
        yield line_indices, keys
        if n_wildcards == max_edits:
            return
        for n_deleted in (1, 0):
            variant_counts = (
                words.counts[line_indices] - suffix_starts + 1 - n_deleted
            ) * (allow_insertion[line_indices] | n_deleted)
            for batch_slice in bounded_slices(variant_counts, _VARIANT_BATCH_SIZE):
                parents, offsets = expand_runs(variant_counts[batch_slice])
                variant_lines = line_indices[batch_slice][parents]
                wildcard_pos = suffix_starts[batch_slice][parents] + offsets
                new_shift = shift + 1 - n_deleted
                prefix_hashes = (
                    keys[batch_slice][parents]
                    - hash_suffix(variant_lines, wildcard_pos, shift)
                    + powers[wildcard_pos] * (_WILDCARD_HASH * HASH_BASE**shift % 2**64)
                )
                new_keys = prefix_hashes + hash_suffix(
                    variant_lines, wildcard_pos + n_deleted, new_shift
                )
                yield from expand_variants(
                    variant_lines,
                    wildcard_pos + n_deleted,
                    new_keys,
                    new_shift,
                    n_wildcards + 1,
                )

    all_indices = np.arange(len(words.counts))
    return expand_variants(
        all_indices, np.zeros_like(all_indices), hash_suffix(all_indices, 0, 0), 0, 0
    )


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_edits`."""
    first_mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        within_edit_distance(
            left[first_mismatch + left_skip :],
            right[first_mismatch + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def _find_near_duplicate_lines(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (`place`) of each candidate line within `max_edits` edits of an earlier one."""

    def generate_variants(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            for line_indices, keys in variant_keys(
                Words(encode_utf8(batch["text"])),
                max_edits,
                np.array(batch["may_lack"]),
            ):
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "line": batch["line"].take(line_indices),
                    }
                )

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            pairs = zip(encode_utf8(batch["text"]), encode_utf8(batch["earlier"]))
            yield batch.select(["place"]).filter(
                [
                    within_edit_distance(a.split(), b.split(), max_edits)
                    for a, b in pairs
                ]
            )

    variants_df = candidates_df.mapInArrow(
        generate_variants, "key long, line struct<doc_id: long, place: long>"
    )
    agg_exprs = F.min("line").alias("earliest"), F.count("*").alias("lines")
    joined_df = with_group_aggregates(
        variants_df, ["key"], *agg_exprs, spread_by="line", having=F.col("lines") > 1
    )
    pairs_df = (
        joined_df.filter("line != earliest").select("line", "earliest").distinct()
    )
    text_pairs_df = pairs_df.join(
        candidates_df.selectExpr("text AS earlier", "line AS earliest"), "earliest"
    ).join(candidates_df, "line")
    return text_pairs_df.select("line.place", "text", "earlier").mapInArrow(
        verify_pairs, "place long"
    )


def _remove_marked_lines(block: Block, marks: pa.Table) -> dict:
    positions_to_remove = set(marks["position"].to_numpy().tolist())
    lines_by_doc = [text.split(b"\n") for text in block.all_texts]
    retained_by_doc = [
        [
            line
            for position, line in enumerate(lines, offset)
            if position not in positions_to_remove
        ]
        for lines, offset in zip(
            lines_by_doc, run_offsets([len(lines) for lines in lines_by_doc]).tolist()
        )
    ]
    return {
        "text": [b"\n".join(lines) for lines in retained_by_doc],
        "n_lines": [sum(1 for line in lines if line.strip()) for lines in lines_by_doc],
        "n_removed": [
            len(before) - len(after)
            for before, after in zip(lines_by_doc, retained_by_doc)
        ],
    }


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_words: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate lines across all documents, keeping the first occurrence by doc_id and then line number.

    Two lines are duplicates if they are equal after stripping whitespace, or if both have at least `min_words` words
    and their word-level edit distance is at most `max_edits`. A line of n words has about (2n) ** max_edits
    variants. Returns the documents with the deduplicated `text`, `n_lines` and `n_removed`.

    Blank lines are neither counted nor removed, so null and empty texts are unchanged. Long texts and lines are
    not truncated. Rows with the same id are ordered by text hash, and one of each set of duplicate rows keeps its
    lines. Rows with a null id are left unchanged and do not cause removals from other rows.
    Empty input returns no rows. Output columns overwrite any with the same names, and all others are preserved.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    blocks = Blocks(documents, block_bytes)
    exact_duplicates_df = find_duplicate_positions(
        blocks.scan(_exact_line_occurrences, OCCURRENCES),
        ["doc_id", "places"],
        blocks.heats,
    )
    near_duplicates_df = _find_near_duplicate_lines(
        _find_candidate_lines(blocks, max_edits, min_words), max_edits
    )
    return blocks.rewrite(
        exact_duplicates_df.union(near_duplicates_df),
        _remove_marked_lines,
        "n_lines long, n_removed long",
    )
