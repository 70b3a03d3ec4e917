"""Detect license names and notices in documents using diagonal voting.

Each document k-gram is joined to its positions in the templates. Each hit votes for a diagonal, defined as the
document position minus the template position. A verbatim copy puts all its votes on one diagonal, and each
inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged
into bands, and the corresponding span is verified against the template word by word.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dissensus.llm.documents import (
    DOC_KEY_TYPE,
    attach_results,
    broadcast_if_small,
    select_keyed_texts,
    is_broadcastable,
    with_texts,
)
from dissensus.llm.license_templates import COMMON_LICENSES, Template
from dissensus.llm.words import (
    SPACES_AND_PUNCTUATION,
    Words,
    chunk_batches,
    encode_utf8,
    gram_hashes,
    list_array,
)
from dissensus.operators.joins import lookup_join
from dissensus.session import create_small_dataframe
from dissensus.sources.scratch import materialize_narrow

_MATCHES_TYPE = "array<struct<first_word: long, last_word: long, template: int, label: string, score: double>>"


def _tokenize_lowercase(texts: Sequence[bytes]) -> Words:
    return Words([text.lower() for text in texts], SPACES_AND_PUNCTUATION)


def _slice_words(words: Words, start: int, end: int) -> list[bytes]:
    positions = np.arange(start, end)
    return words.passages(positions, positions)


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template with its k-gram hashes.

    A match allows up to `slack` missing words or `reach` inserted words, which also bounds the diagonal shift.
    """

    template: Template
    words: list[bytes]
    k: int
    grams: list[int]
    slack: int
    reach: int

    @classmethod
    def of(cls, template: Template, k: int) -> "_Pattern":
        words = _tokenize_lowercase([template.text.encode()])
        length = len(words.starts)
        if not length or not 0 < template.min_score <= 1:
            raise ValueError(
                f"the template of {template.label!r} needs words and a min_score above 0, up to 1"
            )
        k = min(k, length)
        grams = gram_hashes(words.hashes(), k)[words.windows(k)].view(np.int64).tolist()
        max_deletions = sum(
            n_matched / length >= template.min_score for n_matched in range(length)
        )
        max_insertions = next(
            n_inserted
            for n_inserted in count()
            if length / (length + n_inserted + 1) < template.min_score
        )
        return cls(
            template,
            _slice_words(words, 0, length),
            k,
            grams,
            max_deletions,
            max_insertions,
        )

    @property
    def min_votes(self) -> int:
        """Minimum k-gram hits for a candidate. A deletion breaks at most k k-grams, and an insertion at most k - 1."""
        return max(
            1, len(self.grams) - max(self.k * self.slack, (self.k - 1) * self.reach)
        )

    def verify(self, words: Sequence[bytes]) -> tuple[int, int, float] | None:
        """Return the best match as (first word index, last word index, score), or None if it is below `min_score`.

        The score is the number of words matched in order, divided by the longer of the template and span lengths.
        """
        matching_blocks = SequenceMatcher(
            None, words, self.words, autojunk=False
        ).get_matching_blocks()[:-1]
        best_match = (0, 0, 0.0)
        for index, first_block in enumerate(matching_blocks):
            n_matched = 0
            for last_block in matching_blocks[index:]:
                n_matched = n_matched + last_block.size
                end = last_block.a + last_block.size
                score = n_matched / max(len(self.words), end - first_block.a)
                best_match = (
                    (first_block.a, end - 1, score)
                    if score > best_match[2]
                    else best_match
                )
        return best_match if best_match[2] >= self.template.min_score else None


def _template_grams(spark: SparkSession, patterns: Sequence[_Pattern]) -> DataFrame:
    rows = [
        (gram, position, template_index, pattern.reach, pattern.min_votes)
        for template_index, pattern in enumerate(patterns)
        for position, gram in enumerate(pattern.grams)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "gram long, template_position int, template int, gap int, min_votes int",
    )


def _document_grams(documents: DataFrame, gram_lengths: Sequence[int]) -> DataFrame:
    """Return the hash and `position` of every k-gram in each `doc`, for each k in `gram_lengths`."""

    def hash_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = _tokenize_lowercase(encode_utf8(batch["text"]))
            hashes = words.hashes()
            for k in gram_lengths:
                grams = gram_hashes(hashes, k)[words.windows(k)].view(np.int64)
                yield pa.record_batch(
                    {
                        "doc": batch["doc"],
                        "grams": list_array(grams, (words.counts - k + 1).clip(0)),
                    }
                )

    grams_df = select_keyed_texts(documents).mapInArrow(
        hash_grams, f"doc {DOC_KEY_TYPE}, grams array<long>"
    )
    return grams_df.select("doc", F.posexplode("grams").alias("position", "gram"))


def _candidate_bands(documents: DataFrame, patterns: Sequence[_Pattern]) -> DataFrame:
    """For each `doc`, collect the `bands` of nearby diagonals that meet a template's vote threshold."""
    document_grams_df = _document_grams(
        documents, sorted({pattern.k for pattern in patterns})
    )
    template_grams_df = _template_grams(documents.sparkSession, patterns)
    hits_df = lookup_join(
        document_grams_df,
        template_grams_df,
        "gram",
        "inner",
        spread_by="doc",
        small=is_broadcastable(template_grams_df),
    )

    group_cols = ["doc", "template", "gap", "min_votes"]
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    votes_df = hits_df.groupBy(*group_cols, diagonal).agg(F.count("*").alias("votes"))
    diagonal_window = Window.partitionBy("doc", "template").orderBy("diagonal")
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col("gap"),
        F.lit(True),
    )
    banded_votes_df = votes_df.repartition("doc").withColumn(
        "band", F.sum(is_band_start.cast("int")).over(diagonal_window)
    )
    bands_df = banded_votes_df.groupBy(*group_cols, "band").agg(
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
        F.sum("votes").alias("votes"),
    )
    candidates_df = bands_df.where("votes >= min_votes")
    return candidates_df.groupBy("doc").agg(
        F.collect_list(F.struct("template", "low", "high")).alias("bands")
    )


def _candidate_spans(
    bands: Sequence[dict], patterns: Sequence[_Pattern], n_words: int
) -> list[tuple[int, int, int]]:
    """Return (template index, start, end) for each span to verify, merging overlapping spans of a fuzzy template."""
    spans = []
    for template_index, low, high in sorted(tuple(band.values()) for band in bands):
        pattern = patterns[template_index]
        start = max(low - pattern.reach, 0)
        end = min(high + len(pattern.words) + pattern.reach, n_words)
        if (
            pattern.reach
            and spans
            and spans[-1][0] == template_index
            and start < spans[-1][2]
        ):
            start = spans.pop()[1]
        spans.append((template_index, start, end))
    return spans


def _find_matches(
    words: Sequence[bytes], pattern: _Pattern
) -> Iterator[tuple[int, int, float]]:
    """Yield the non-overlapping matches in a span from left to right, aligning one bounded window at a time."""
    max_match_length = len(pattern.words) + pattern.reach
    start = 0
    while len(words) - start >= len(pattern.words) - pattern.slack:
        match = pattern.verify(words[start : start + 2 * max_match_length])
        while match and (
            earlier_match := pattern.verify(words[start : start + match[0]])
        ):
            match = earlier_match
        if match and match[0] <= max_match_length:
            yield start + match[0], start + match[1], match[2]
            start += match[1] + 1
        else:
            start += max_match_length


def _verify_candidates(
    words: Words, row_index: int, bands: Sequence[dict], patterns: Sequence[_Pattern]
) -> list[tuple]:
    doc_offset = words.bounds[row_index]
    return sorted(
        (
            start + first,
            start + last,
            template_index,
            patterns[template_index].template.label,
            score,
        )
        for template_index, start, end in _candidate_spans(
            bands, patterns, words.counts[row_index]
        )
        for first, last, score in _find_matches(
            _slice_words(words, doc_offset + start, doc_offset + end),
            patterns[template_index],
        )
    )


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = COMMON_LICENSES, k: int = 3
) -> DataFrame:
    """Return the documents with `n_words` and their license `matches`, sorted by position.

    Each match has 0-based `first_word` and `last_word` indices, a `template` index, a `label` and a `score`. Text
    is split on non-alphanumeric ASCII characters, and only ASCII letters are lowercased. A template shorter than
    k words is treated as a single k-gram. Exact templates (`min_score` of 1) match every occurrence, including
    overlapping ones. Fuzzy templates need unedited runs of k words, and their matches never overlap.

    Each row's full text is scanned independently, regardless of its id or any duplicates. Null and empty texts
    have no words and no matches. Empty input returns no rows. The two output columns overwrite any with the same
    names, and all other columns are preserved.
    """
    patterns = [_Pattern.of(template, k) for template in templates]
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = _tokenize_lowercase(encode_utf8(batch["text"]))
            matches = [
                _verify_candidates(words, row_index, bands, patterns)
                for row_index, bands in enumerate(batch["bands"].to_pylist())
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "matches": pa.array(matches, matches_type)}
            )

    # This UDF is several times faster than a JVM regex, which would allocate a string for every word.
    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        batches = chunk_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    _tokenize_lowercase(encode_utf8(batch["text"])).counts
                    for batch in batches
                ]
            )
        )

    bands_df = materialize_narrow(_candidate_bands(documents, patterns))
    matches_df = materialize_narrow(
        with_texts(bands_df, documents).mapInArrow(
            verify_batches, f"doc {DOC_KEY_TYPE}, matches {_MATCHES_TYPE}"
        )
    )
    scanned_df = attach_results(
        documents.withColumn("n_words", count_words("text")),
        broadcast_if_small(matches_df),
    )
    return scanned_df.withColumn(
        "matches", F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    )
