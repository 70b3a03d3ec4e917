"""Sample the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modeled as bags of hashed word n-grams. The first pass counts n-grams per bucket, and the second
averages each document's log ratios. Adding Gumbel noise and taking the top scores gives a weighted sample without
replacement. Both passes intern each batch's n-grams in an `InternTable`, and no text is ever shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.llm.documents import DOC_KEY_TYPE, select_keyed_texts, join_documents
from dissensus.llm.intern_table import InternTable
from dissensus.llm.words import (
    SPACES_AND_PUNCTUATION,
    Words,
    chunk_batches,
    encode_utf8,
)
from dissensus.operators.ranking import add_row_numbers
from dissensus.session import run_concurrently
from dissensus.sources.scratch import materialize_narrow

# Capped because the driver holds a count and a log ratio for every bucket.
MAX_HASH_BUCKETS = 2**22
# Log ratios, weights and scores are natural logarithms stored as integer thousandths.
FIXED_POINT_SCALE = 1000

# The intern table for a batch of this size takes about 10 MB.
_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for importance resampling.

    Features are n-grams of up to `longest_gram` words. `percent` of the documents with at least `min_words` words
    are sampled.
    """

    buckets: int = 10_000
    longest_gram: int = 2
    min_words: int = 20
    percent: int = 25
    seed: int = 7

    def __post_init__(self) -> None:
        if not (
            1 <= self.buckets <= MAX_HASH_BUCKETS
            and self.longest_gram >= 1
            and 0 <= self.percent <= 100
        ):
            raise ValueError(
                f"expected 1 to {MAX_HASH_BUCKETS} buckets, a longest_gram from 1 and a percent up to 100"
            )


class _NgramFeatures:
    """N-gram features for a batch of texts. `table` interns them and `owns` maps each occurrence to its text index."""

    def __init__(self, texts: pa.Array, settings: ResamplingSettings):
        words = Words(
            [text.lower() for text in encode_utf8(texts)], SPACES_AND_PUNCTUATION
        )
        starts_by_length = {
            n: words.windows(n) for n in range(1, settings.longest_gram + 1)
        }
        self.table = InternTable(
            pa.concat_arrays(
                [words.spelled(*item) for item in starts_by_length.items()]
            ),
            settings.buckets,
        )
        self.owns = words.owner[np.concatenate(list(starts_by_length.values()))]
        self.n_words, self.n_features = words.counts, np.bincount(
            self.owns, minlength=len(texts)
        )


def bucket_counts(
    texts: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> np.ndarray:
    """Count the features of the `text` column per hash bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(settings.buckets, np.int64)
        for batch in chunk_batches(batches, _BATCH_BYTES):
            _NgramFeatures(batch["text"], settings).table.add_counts_to(totals)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts_df = texts.select(F.col("text").alias("text")).mapInArrow(
        count_partition, "bucket long, uses long"
    )
    buckets, counts = partial_counts_df.groupBy("bucket").sum("uses").toArrow().columns
    totals = np.zeros(settings.buckets, np.int64)
    totals[buckets.to_numpy()] = counts.to_numpy()
    return totals


def bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's target-to-source log probability ratio, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * source_total / ((source_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()],
        np.int64,
    )


def _compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray, settings: ResamplingSettings
) -> DataFrame:
    broadcast_log_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _BATCH_BYTES):
            features = _NgramFeatures(batch["text"], settings)
            totals = np.zeros(len(batch), np.int64)
            np.add.at(
                totals, features.owns, features.table.gather(broadcast_log_ratios.value)
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_words": features.n_words,
                    "n_features": features.n_features,
                    "weight": totals // np.maximum(features.n_features, 1),
                }
            )

    return select_keyed_texts(documents).mapInArrow(
        compute_weights,
        f"doc {DOC_KEY_TYPE}, n_words long, n_features long, weight long",
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive Gumbel noise deterministically from the id and seed, so task retries produce the same sample."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def score_and_sample(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Score every document against the `text` of a target corpus and sample the top-scoring ones.

    Returns one row per document with its key `doc`, `doc_id`, `n_words`, `n_features`, `weight` (the mean log
    ratio of its features), `score` (weight plus noise) and `rank` (1-based, or null if not sampled). Text is split
    on non-alphanumeric ASCII characters, and only ASCII letters are lowercased.

    Null and empty texts have no features and a weight of 0. Long texts are not truncated. Ties are broken by
    ascending id with nulls last, and all null ids get the same noise. Duplicate rows are counted and ranked
    individually. An empty target is treated as a uniform distribution, and empty input returns no rows. Other
    columns are ignored regardless of their names.
    """
    count_jobs = [
        partial(bucket_counts, texts, settings) for texts in (documents, target)
    ]
    weighted_df = _compute_importance_weights(
        documents,
        bucket_log_ratios(*run_concurrently(documents.sparkSession, count_jobs)),
        settings,
    )
    score = F.col("weight") + _gumbel_noise(F.col("doc.doc_id"), settings.seed)
    scored_df = materialize_narrow(
        weighted_df.select(
            "doc", "doc.doc_id", *weighted_df.columns[1:], score.alias("score")
        )
    )

    is_eligible = F.col("n_words") >= settings.min_words
    numbered_df = add_row_numbers(
        scored_df.filter(is_eligible),
        [],
        [F.desc("score"), F.asc_nulls_last("doc_id"), "doc.text_hash"],
    )
    is_sampled = F.expr(f"position < group_size * {settings.percent} DIV 100")
    ranked_df = numbered_df.select(
        *scored_df.columns, F.when(is_sampled, F.col("position") + 1).alias("rank")
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the documents sampled by `score_and_sample`, adding or overwriting `weight`, `score` and `rank`.

    For rows with the same id and text, one representative row is returned once per sampled rank.
    """
    sampled_df = score_and_sample(documents, target, settings).filter(
        "rank IS NOT NULL"
    )
    return join_documents(
        documents,
        materialize_narrow(sampled_df.select("doc", "weight", "score", "rank")),
    )
