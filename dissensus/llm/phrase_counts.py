"""Compute exact per-language counts of selected phrases in a corpus.

Each task pre-aggregates phrases per batch and packs those with the same count into one value per shard.
Even the most frequent phrase shuffles only a few bytes per batch, and rare phrases don't need a row each.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.llm.words import (
    Words,
    chunk_batches,
    encode_utf8,
    gram_hashes,
    list_array,
    run_starts,
)

# Phrases never span these delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_IS_DELIMITER = bytes(code in PHRASE_DELIMITERS for code in range(256))
_BATCH_BYTES = 4 * 2**20
_PARTIAL_COUNTS_SCHEMA = "shard int, lang string, uses long, phrases string"


class TextSegments:
    """The lowercased words of a (`lang`, `text`) batch, indexed batch-wide and segmented at phrase delimiters."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(
            [text.lower() for text in encode_utf8(batch["text"])],
            b" \t" + PHRASE_DELIMITERS,
        )
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.data.translate(_IS_DELIMITER), bool)
        )
        self._piece = np.searchsorted(delimiter_offsets, words.starts) + words.owner
        encoded_langs = pc.dictionary_encode(batch["lang"])
        self.langs = encoded_langs.dictionary
        self.lang = encoded_langs.indices.to_numpy()[words.owner]
        salts = np.array(
            [xxhash.xxh64_intdigest(name) for name in encode_utf8(self.langs)],
            np.uint64,
        )
        self._hashes = words.hashes() ^ salts[self.lang]

    def starts(self, n: int) -> np.ndarray:
        """Return the start positions of the n-grams that lie within a single segment."""
        end_segments = self._piece[n - 1 :]
        return np.flatnonzero(self._piece[: len(end_segments)] == end_segments)

    def keys(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each position, salted by language."""
        return gram_hashes(self._hashes, n)

    @cached_property
    def _vocabulary(self) -> pa.DictionaryArray:
        words = self.words
        offsets = np.column_stack([words.starts, words.ends]).ravel()
        spans = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data)
        )
        return (
            spans.take(np.arange(0, len(spans), 2))
            .cast(pa.string())
            .dictionary_encode()
        )

    def distinct(self, n: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the n-grams at `positions`, returning one position and the occurrence count for each."""
        word_ids = self._vocabulary.indices.to_numpy()
        vocab_size = len(self._vocabulary.dictionary)
        codes = self.lang[positions].astype(np.int64)
        for offset in range(n):
            if (int(codes.max()) + 1) * vocab_size >= 2**63:
                codes = np.unique(codes, return_inverse=True)[1]
            codes = codes * vocab_size + word_ids[positions + offset]
        order = np.argsort(codes)
        group_starts = np.flatnonzero(run_starts(codes[order]))
        return positions[order[group_starts]], np.diff(group_starts, append=len(order))

    def spelled(self, n: int, positions: np.ndarray) -> pa.Array:
        """Return the n-gram at each position as a space-separated string."""
        words = (
            self._vocabulary.take(positions + offset).dictionary_decode()
            for offset in range(n)
        )
        return pc.binary_join_element_wise(*words, " ")


# Given a batch, yields (phrase length, start positions) for the phrases to count.
PhraseSelector = Callable[[TextSegments], Iterable[tuple[int, np.ndarray]]]


def _partial_phrase_counts(
    segments: TextSegments, n: int, positions: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    positions, counts = segments.distinct(n, positions)
    lang_shard_keys = segments.lang[positions].astype(np.int64) * num_shards + (
        segments.keys(n)[positions] % num_shards
    ).astype(np.int64)
    order = np.lexsort((counts, lang_shard_keys))
    group_starts = np.flatnonzero(run_starts(lang_shard_keys[order], counts[order]))
    lang_ids, shard_ids = np.divmod(lang_shard_keys[order[group_starts]], num_shards)
    phrases = list_array(
        segments.spelled(n, positions[order]), np.diff(group_starts, append=len(order))
    )
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int32),
            "lang": segments.langs.take(lang_ids),
            "uses": counts[order[group_starts]],
            "phrases": pc.binary_join(phrases, "\n"),
        }
    )


def _word_totals(segments: TextSegments) -> pa.RecordBatch:
    counts = np.bincount(segments.lang, minlength=len(segments.langs))
    shard_ids = np.zeros(len(counts), np.int32)
    phrases = pa.repeat("", len(counts))
    return pa.record_batch(
        {"shard": shard_ids, "lang": segments.langs, "uses": counts, "phrases": phrases}
    )


def count_phrases(
    texts: DataFrame, selector: PhraseSelector, min_count: int
) -> DataFrame:
    """Count each selected `phrase` per `lang` in one pass over `text`, keeping those with at least `min_count` `uses`.

    The selector must pick all occurrences of a phrase or none. The empty phrase holds the total word count.
    """
    num_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in map(TextSegments, chunk_batches(batches, _BATCH_BYTES)):
            yield _word_totals(segments)
            yield from (
                _partial_phrase_counts(segments, n, positions, num_shards)
                for n, positions in selector(segments)
                if len(positions)
            )

    partial_counts = texts.mapInArrow(
        count_batches, _PARTIAL_COUNTS_SCHEMA
    ).repartitionById(num_shards, "shard")
    exploded = partial_counts.select(
        "shard", "lang", "uses", F.explode(F.split("phrases", "\n")).alias("phrase")
    )
    total_counts = exploded.groupBy("shard", "lang", "phrase").agg(
        F.sum("uses").alias("uses")
    )
    return total_counts.filter(F.col("uses") >= min_count).drop("shard")


def phrase_keys(phrases: DataFrame) -> DataFrame:
    """Return the hash `key` of each `lang` and `phrase`, as computed by `TextSegments.keys`."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in map(TextSegments, chunk_batches(batches)):
            starts = segments.words.bounds[:-1]
            lengths = segments.words.counts
            for n in np.unique(lengths).tolist():
                yield pa.record_batch(
                    {"key": segments.keys(n)[starts[lengths == n]].view(np.int64)}
                )

    return phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(
        hash_batches, "key long"
    )
