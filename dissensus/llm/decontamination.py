"""Detect documents that contain verbatim or edited copies of a benchmark's test items.

Documents and items are split into overlapping passages. Rare word n-grams from the items serve as seeds for joining
them to the document passages, and Smith-Waterman local alignment (1981) scores each candidate pair.

Text shared by many items, such as an instruction, is a seed for all of them. Its hits are aggregated before being
joined to those items, and a candidate pair skips alignment only if it has too few words in common to be a leak.
Items too short to have seeds are detected by exact match.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.llm.documents import (
    DOC_KEY_TYPE,
    attach_results,
    broadcast_if_small,
    select_keyed_texts,
    is_broadcastable,
    without,
)
from dissensus.llm.key_filter import KeyFilter
from dissensus.llm.words import (
    SPACES_AND_PUNCTUATION,
    Words,
    chunk_batches,
    encode_utf8,
    expand_runs,
    gram_hashes,
    list_array,
)
from dissensus.operators.joins import lookup_join, with_group_aggregates
from dissensus.session import collect_summary
from dissensus.sources.scratch import materialize, materialize_narrow

# Passages have twice this many words and overlap by half, so any copy up to this length fits in a single passage.
STRIDE = 96
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SEEDS = 2

_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_ALIGNMENT_BATCH_SIZE = 512
_PASSAGE_SCHEMA = f"doc {DOC_KEY_TYPE}, n_words long, start long, words array<long>, grams array<long>"
_ALIGNMENT_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, item_id long, item_words long, overlap double, last_word long"
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for leak detection and seed selection.

    An alignment's `overlap` is its score divided by the score of one matching word. The leak threshold is `min_share`
    of the item's word count, clamped between `min_words` and `enough_words`. Shorter items must match exactly and
    in full. Items under `min_inner_words` would match by chance, so they must equal the document's entire text.
    An n-gram of `seed_words` is rare if the product of its words' corpus frequencies is at most `max_seed_rate`.
    """

    seed_words: int = 3
    max_seed_rate: float = 1e-7
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    min_inner_words: int = 4

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.seed_words
            < self.min_words
            <= self.enough_words
            <= STRIDE // 3
        ):
            raise ValueError(
                f"expected 1 <= seed_words < min_words <= enough_words <= {STRIDE // 3}"
            )

    def needed(self, item_length: Column) -> Column:
        """Return the minimum overlap that counts as a leak for an item of `item_length` words."""
        capped_overlap = F.least(self.min_share * item_length, F.lit(self.enough_words))
        return F.least(F.greatest(capped_overlap, F.lit(self.min_words)), item_length)


@dataclass(frozen=True)
class _Probes:
    """A filter of all seed and exact-match keys to search for, plus the lengths of the exact-match items."""

    keys: KeyFilter
    run_lengths: Sequence[int]
    criteria: ContaminationCriteria

    def hits(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of filter hits, in position order. Exact matches count `MIN_SEEDS` times."""
        n = self.criteria.seed_words
        probe_groups = [(words.windows(n), gram_hashes(hashes, n), 1)]
        for length in self.run_lengths:
            allow_substring = length >= self.criteria.min_inner_words
            starts = (
                words.windows(length)
                if allow_substring
                else words.bounds[:-1][words.counts == length]
            )
            probe_groups.append((starts, _run_keys(hashes, length), MIN_SEEDS))
        positions, matched_keys = [], []
        for starts, keys, weight in probe_groups:
            positions.append(np.repeat(starts[self.keys.find(keys[starts])], weight))
            matched_keys.append(keys[positions[-1]])
        order = np.argsort(np.concatenate(positions), kind="stable")
        return np.concatenate(positions)[order], np.concatenate(matched_keys)[order]


def _run_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return exact-match keys, bit-inverted to distinguish them from seed keys for the same words."""
    return ~gram_hashes(hashes, length)


def _tokenize_normalized(batch: pa.RecordBatch) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(batch["text"]), _OTHER_SEPARATORS, " "
    )
    return Words(encode_utf8(normalized), SPACES_AND_PUNCTUATION)


def _passages(texts: DataFrame, n: int, probes: _Probes | None = None) -> DataFrame:
    """Split texts into passages of hashed words and n-grams.

    With `probes`, keep only the matching n-grams and the passages with at least `MIN_SEEDS` hits.
    """

    def gather_slices(
        values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        slice_indices, offsets = expand_runs(ends - starts)
        return list_array(
            values[starts[slice_indices] + offsets].view(np.int64), ends - starts
        )

    def split_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = _tokenize_normalized(batch)
            hashes = words.hashes()
            if probes:
                positions, ngrams = probes.hits(words, hashes)
            else:
                positions = words.windows(n)
                ngrams = gram_hashes(hashes, n)[words.windows(n)]
            rows, passage_indices = expand_runs(
                np.maximum((words.counts - 1) // STRIDE, 1)
            )
            starts = words.bounds[rows] + passage_indices * STRIDE
            ends = np.minimum(starts + 2 * STRIDE, words.bounds[rows + 1])
            ngram_starts, ngram_ends = np.searchsorted(
                positions, [starts, np.clip(ends - n + 1, starts + 1, ends)]
            )
            keep_mask = (
                ngram_ends - ngram_starts >= MIN_SEEDS if probes else ends > starts
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows[keep_mask]),
                    "n_words": words.counts[rows[keep_mask]],
                    "start": passage_indices[keep_mask] * STRIDE,
                    "words": gather_slices(hashes, starts[keep_mask], ends[keep_mask]),
                    "grams": gather_slices(
                        ngrams, ngram_starts[keep_mask], ngram_ends[keep_mask]
                    ),
                }
            )

    return select_keyed_texts(texts).mapInArrow(split_passages, _PASSAGE_SCHEMA)


def _word_counts(documents: DataFrame, vocabulary: KeyFilter) -> DataFrame:
    """Count each vocabulary `word` in the corpus. The row with a null `word` holds the total word count."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            hashes = _tokenize_normalized(batch).hashes()
            words, counts = np.unique(hashes, return_counts=True)
            in_vocabulary = vocabulary.find(words)
            word_keys = pa.concat_arrays(
                [pa.array(words[in_vocabulary].view(np.int64)), pa.nulls(1, pa.int64())]
            )
            yield pa.record_batch(
                {
                    "word": word_keys,
                    "uses": np.append(counts[in_vocabulary], len(hashes)),
                }
            )

    partial_counts = documents.select(F.col("text").alias("text")).mapInArrow(
        count_words, "word long, uses long"
    )
    return materialize_narrow(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )


def _with_piece_set_digest(keys: DataFrame) -> DataFrame:
    """Materialize the distinct (`piece`, `gram`) pairs with `sharers`, a digest of all pieces containing the n-gram."""
    digest = F.bit_xor("piece").alias("sharers")
    return materialize_narrow(
        with_group_aggregates(
            materialize_narrow(keys.distinct()), ["gram"], digest, spread_by="piece"
        )
    )


def _select_seeds(
    documents: DataFrame, items: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Select the rare n-grams (`gram`) of each item passage (`piece`) as seeds.

    Rarity uses word frequencies because a widely copied item would inflate the n-gram's own count. The rarest n-gram
    in each sliding window is always selected, so any exact match of `min_words` words has enough seeds.
    """
    words = items.select(
        "piece", F.posexplode(F.arrays_zip("words", "grams"))
    ).selectExpr("piece", "pos", "col.words AS word", "col.grams AS gram")
    counts = _word_counts(documents, KeyFilter.of(words, "word"))
    total_words = counts.agg(F.max("uses")).first()[0] or 1
    words_with_counts = lookup_join(
        words, counts, "word", "left", spread_by="piece", small=is_broadcastable(counts)
    )

    window = Window.partitionBy("piece").orderBy("pos")
    log_prob = F.sum(F.log(F.coalesce("uses", F.lit(1)) / total_words)).over(
        window.rowsBetween(0, criteria.seed_words - 1)
    )
    num_neighbours = (criteria.min_words - criteria.seed_words + 1) // MIN_SEEDS - 1
    scored_ngrams = (
        words_with_counts.withColumn("rate", log_prob)
        .filter("gram IS NOT NULL")
        .withColumn("rarest", F.min("rate").over(window.rowsBetween(0, num_neighbours)))
        .withColumn(
            "rarest", F.max("rarest").over(window.rowsBetween(-num_neighbours, 0))
        )
    )
    seeds = scored_ngrams.filter(
        F.col("rate") <= F.greatest("rarest", F.lit(math.log(criteria.max_seed_rate)))
    )
    return seeds.select("piece", "gram")


def _exact_match_grams(short_items: DataFrame) -> DataFrame:
    """Hash the full text of each `piece` that is too short for seeds into a single exact-match `gram`."""

    def hash_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["n_words"].to_numpy()
            hashes = batch["words"].flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(lengths) - lengths
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                keys = _run_keys(hashes, length)[starts[rows]].view(np.int64)
                yield pa.record_batch(
                    {"piece": batch["piece"].take(rows), "gram": keys}
                )

    return short_items.select("piece", "n_words", "words").mapInArrow(
        hash_items, "piece long, gram long"
    )


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    """Return a padded matrix with one column per sequence."""
    lengths = pc.list_value_length(sequences).to_numpy()
    matrix = np.full((lengths.max(), len(sequences)), pad_value, np.int64)
    matrix[expand_runs(lengths)[::-1]] = sequences.flatten().to_numpy()
    return matrix


def smith_waterman(
    passages: pa.ListArray, items: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score for each (passage, item) pair and its end position in the passage."""
    passage_matrix = _pad_sequences(passages, -1)
    gap_penalties = GAP * np.arange(len(passage_matrix), dtype=np.int16)[:, None]
    scores = np.zeros((len(passage_matrix) + 1, len(passages)), np.int16)
    best_scores = np.zeros(passage_matrix.shape, np.int16)
    for word in _pad_sequences(items, -2):
        diagonal_scores = scores[:-1] + np.where(
            passage_matrix == word, np.int16(MATCH), np.int16(MISMATCH)
        )
        partial_scores = np.maximum(np.maximum(diagonal_scores, scores[1:] + GAP), 0)
        # With a linear gap penalty, skipping any number of passage words reduces to a running maximum.
        scores[1:] = (
            np.maximum.accumulate(partial_scores - gap_penalties) + gap_penalties
        )
        np.maximum(best_scores, scores[1:], out=best_scores)
    return best_scores.max(axis=0), best_scores.argmax(axis=0)


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ALIGNMENT_BATCH_SIZE):
            pairs = batch.slice(offset, _ALIGNMENT_BATCH_SIZE)
            scores, ends = smith_waterman(pairs["words"], pairs["item"])
            scored = pairs.select(["doc", "item_id", "item_words"]).append_column(
                "overlap", pa.array(scores / MATCH)
            )
            yield scored.append_column(
                "last_word", pa.array(pairs["start"].to_numpy() + ends)
            )


class ContaminationSearch:
    """Match candidate document passages to benchmark items by joining on seeds and exact-match keys."""

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        criteria: ContaminationCriteria = ContaminationCriteria(),
    ):
        self._criteria = criteria
        item_passages = _passages(
            benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct(),
            criteria.seed_words,
        )
        keyed_items = item_passages.withColumns(
            {"piece": F.xxhash64("doc", "start"), "item_id": F.col("doc.doc_id")}
        )
        self._items = materialize_narrow(keyed_items)
        short_items = self._items.filter(F.col("n_words") < criteria.min_words)
        self._keys = _with_piece_set_digest(
            _select_seeds(documents, self._items, criteria).union(
                _exact_match_grams(short_items)
            )
        )

        lengths = [
            length
            for (length,) in collect_summary(
                short_items.select("n_words").distinct(), "lengths of runs"
            )
        ]
        probes = _Probes(KeyFilter.of(self._keys, "gram"), lengths, criteria)
        passages = _passages(documents, criteria.seed_words, probes)
        self._passages = materialize(
            passages.withColumn("passage", F.monotonically_increasing_id())
        )

    def _seeded(self) -> DataFrame:
        """Return (`passage`, `piece`) pairs with at least `MIN_SEEDS` hits, pre-aggregating hits by piece set."""
        seeds, piece_sets = (
            self._keys.select("sharers", name).distinct() for name in ("gram", "piece")
        )
        ngrams = self._passages.select("passage", F.explode("grams").alias("gram"))
        broadcastable = is_broadcastable(self._keys)
        hits = lookup_join(
            ngrams, seeds, "gram", "inner", spread_by="passage", small=broadcastable
        )
        hit_counts = hits.groupBy("passage", "sharers").count().repartition("passage")
        piece_hits = lookup_join(
            hit_counts,
            piece_sets,
            "sharers",
            "inner",
            spread_by="passage",
            small=broadcastable,
        )
        return (
            piece_hits.groupBy("passage", "piece")
            .agg(F.sum("count").alias("seeds"))
            .filter(F.col("seeds") >= MIN_SEEDS)
        )

    def pairs(self) -> DataFrame:
        """Return the candidate pairs to align: a document passage (`words`) and an item passage (`item`)."""
        candidates = self._seeded().join(self._passages, "passage")
        repeats_expr = "size(words) - size(array_distinct(words)) AS repeats"
        items = self._items.selectExpr(
            "piece", "item_id", "n_words AS item_words", "words AS item", repeats_expr
        )
        pairs = lookup_join(
            candidates,
            items,
            "piece",
            "inner",
            spread_by="passage",
            small=is_broadcastable(items),
        )
        # The number of matchable words is an upper bound on the overlap.
        max_overlap = F.size(F.array_intersect("words", "item")) + F.col("repeats")
        viable_pairs = pairs.filter(
            max_overlap >= self._criteria.needed(F.col("item_words"))
        )
        return viable_pairs.select(
            "doc", "start", "words", "item_id", "item_words", "item"
        )

    def leaks(self) -> DataFrame:
        """Return one row per contaminated (`doc`, `item_id`) pair, with the best `overlap` and its `last_word`."""
        alignments = self.pairs().mapInArrow(_align, _ALIGNMENT_SCHEMA)
        matches = alignments.filter(
            F.col("overlap") >= self._criteria.needed(F.col("item_words"))
        )
        best_matches = matches.groupBy("doc", "item_id").agg(
            F.max(F.struct("overlap", "last_word")).alias("best")
        )
        return best_matches.select("doc", "item_id", "best.*")


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Add a `contaminated` flag, the number of leaked items (`n_items`) and the best match to each document.

    The best match is given by `item_id`, `overlap` (0 if none) and `last_word`, the alignment's 0-based end position.
    `benchmark` has an integer `item_id` and a `text`. Words are runs of letters, digits and marks in any script,
    compared case-insensitively. A verbatim or edited copy of text shared by many items counts for all of them.

    Texts and items are not truncated. Null and empty texts are clean, and null and empty items never match. Each row
    is evaluated on its text, regardless of its ID or duplicates. Duplicate items count once, and all items with a
    null ID count as one. Ties go to the lowest item ID. Empty input returns no rows, and an empty benchmark leaves
    all documents clean. The five result columns replace any of the same name, and all other columns are preserved.
    """
    best_match = F.min(
        F.struct((-F.col("overlap")).alias("rank"), "item_id", "overlap", "last_word")
    )
    results = (
        ContaminationSearch(documents, benchmark, criteria)
        .leaks()
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            *(
                best_match[name].alias(name)
                for name in ("item_id", "overlap", "last_word")
            ),
        )
    )
    return attach_results(
        documents, broadcast_if_small(materialize_narrow(results))
    ).withColumns(
        {
            "n_items": F.zeroifnull("n_items"),
            "overlap": F.zeroifnull("overlap"),
            "contaminated": F.isnotnull("n_items"),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag and return the rest unchanged."""
    contaminated_keys = (
        ContaminationSearch(documents, benchmark, criteria)
        .leaks()
        .select("doc", F.lit(False).alias("keep_one"))
        .distinct()
    )
    return without(documents, materialize_narrow(contaminated_keys))
