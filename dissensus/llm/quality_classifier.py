"""Score text quality using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). In each epoch, every shard applies online updates
to a copy of the broadcast state, and Spark averages the per-shard deltas (McDonald, Hall and Mann, 2010).
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.llm.words import (
    Words,
    chunk_batches,
    encode_utf8,
    gram_hashes,
    mix64,
    run_offsets,
)
from dissensus.session import run_concurrently
from dissensus.sources.scratch import materialize

_INTERCEPT = 0
_CHARACTER_KINDS = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)
_FIXED_POINT = 2**36


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. `max_examples` caps the labelled documents used, and the model has 2 ** `bits` features."""

    max_examples: int = 40_000
    longest_gram: int = 2
    bits: int = 18
    epochs: int = 6
    shards: int = 8
    learning_rate: float = 80.0
    smoothing: float = 2.0
    l1_penalty: float = 0.001
    l2_penalty: float = 0.01

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from each feature's adjusted gradient sum and sum of squared gradients."""
        soft_thresholded = grad_sums - np.clip(
            grad_sums, -self.l1_penalty, self.l1_penalty
        )
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.learning_rate
            + self.l2_penalty
        )


def _word_shape_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its first and last character classes, and whether it repeats the previous word."""
    char_classes = np.frombuffer(words.data.translate(_CHARACTER_KINDS), np.uint8)
    bigram_starts = words.windows(2)
    shapes = (
        char_classes[words.starts].astype(np.int32) << 9
        | char_classes[words.ends - 1].astype(np.int32) << 1
    )
    shapes[bigram_starts + 1] |= hashes[bigram_starts] == hashes[bigram_starts + 1]
    return mix64(shapes)


def sparse_vectors(
    texts: pa.Array, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, feature, value) arrays sorted by row. Values are square roots of relative n-gram frequencies.

    Word shapes are also features, so all caps, repeated words and runs of symbols are recognised regardless of
    vocabulary. Every text, even an empty one, has an intercept feature with value 1.
    """
    words = Words(encode_utf8(texts))
    hashes = words.hashes()
    row_keys = np.arange(len(texts)) << settings.bits
    keys = [row_keys + _INTERCEPT]
    for tokens, n in [
        (_word_shape_hashes(words, hashes), 1),
        *((hashes, n + 1) for n in range(settings.longest_gram)),
    ]:
        features = np.maximum(
            gram_hashes(tokens, n) >> (64 - settings.bits), _INTERCEPT + 1
        ).view(np.int64)
        keys.append((row_keys[words.owner] + features)[words.windows(n)])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = unique_keys >> settings.bits
    features = unique_keys & (2**settings.bits - 1)
    ngram_totals = np.maximum(np.bincount(rows, counts) - 1, 1)
    return (
        rows,
        features,
        np.where(features == _INTERCEPT, 1.0, np.sqrt(counts / ngram_totals[rows])),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with one weight per hashed feature."""

    settings: TrainingSettings
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, computed solely from the full text.

        Rows are scored independently. Null and empty texts get the intercept-only score. Empty input returns
        no rows. An existing `score` column is overwritten, and all other columns are preserved.
        """
        settings = self.settings
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            margins = [np.zeros(0)]
            for batch in chunk_batches([pa.record_batch({"text": texts})]):
                rows, features, values = sparse_vectors(batch["text"], settings)
                margins.append(
                    np.bincount(rows, broadcast_weights.value[features] * values)
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return documents.withColumn("score", score_texts("text"))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample and shard the labelled texts in a deterministic pseudorandom order."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sample = F.broadcast(
        doc_labels.orderBy("draw", "doc_id").limit(settings.max_examples)
    )
    examples = documents.select("doc_id", "text").join(sample, "doc_id")
    sharded = examples.withColumn(
        "shard", F.pmod("draw", F.lit(settings.shards)).cast("int")
    )
    ordered = sharded.repartitionById(settings.shards, "shard").sortWithinPartitions(
        "shard", "draw", "text"
    )
    return materialize(ordered.select("shard", "label", "text"))


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def vectorize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in chunk_batches(batches):
            rows, features, values = sparse_vectors(batch["text"], settings)
            split_points = run_offsets(np.bincount(rows))[1:-1]
            shard_ids = batch["shard"].to_pylist()
            labels = batch["label"].to_pylist()
            yield from zip(
                shard_ids,
                labels,
                np.split(features, split_points),
                np.split(values, split_points),
            )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_examples in groupby(
            vectorize_examples(batches), key=itemgetter(0)
        ):
            grad_sums, sq_grad_sums = local_state = broadcast_state.value.copy()
            for _, label, features, values in shard_examples:
                old_sq_sums = sq_grad_sums[features]
                weights = settings.weights(grad_sums[features], old_sq_sums)
                gradient = (_sigmoid(weights @ values) - label) * values
                sq_grad_sums[features] = new_sq_sums = old_sq_sums + gradient**2
                grad_sums[features] += (
                    gradient
                    - weights
                    * (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / settings.learning_rate
                )
            grad_deltas, sq_grad_deltas = local_state - broadcast_state.value
            changed_features = np.flatnonzero(grad_deltas)
            yield pa.record_batch(
                {
                    "feature": changed_features,
                    "pull": grad_deltas[changed_features],
                    "square": sq_grad_deltas[changed_features],
                }
            )

    shard_deltas = examples.mapInArrow(
        train_partition, "feature long, pull double, square double"
    )
    # Sum in fixed point so the totals are order-independent. The collected result has at most one row per feature.
    sum_aggs = (
        (F.sum(F.floor(F.col(name) * _FIXED_POINT)) / _FIXED_POINT).alias(name)
        for name in ("pull", "square")
    )
    total_deltas = shard_deltas.groupBy("feature").agg(*sum_aggs).toArrow()
    broadcast_state.destroy()
    new_state = state.copy()
    new_state[:, total_deltas["feature"].to_numpy()] += (
        np.array([total_deltas["pull"], total_deltas["square"]]) / settings.shards
    )
    return new_state


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train the model on the documents whose `doc_id` has a `label` of 0 or 1.

    At most `settings.max_examples` labelled ids are used, chosen by smallest hash. Null ids and other label values
    are ignored, multiple labels for an id are averaged, and each row with a duplicate id is a separate example.
    With no examples, such as on empty input, every text scores 0.5. Other columns are ignored.
    """
    examples = _build_training_examples(documents, labels, settings)
    state = np.zeros((2, 2**settings.bits))
    for _ in range(settings.epochs):
        state = _train_epoch(examples, state, settings)
    return QualityModel(settings, settings.weights(*state))


def validation_losses(
    documents: DataFrame, labels: DataFrame, candidates: Sequence[TrainingSettings]
) -> list[float | None]:
    """Return each candidate's mean validation log loss on a 75/25 split of the labels, for hyperparameter tuning.

    Pass only training labels to avoid leaking held-out data. A loss is None if the validation split is empty.
    """
    is_validation = F.pmod(F.xxhash64(F.lit("validation"), "doc_id"), F.lit(4)) == 0
    validation_labels = labels.filter(is_validation & F.col("label").isin(0, 1)).select(
        "doc_id", "label"
    )
    validation_examples = materialize(
        documents.select("doc_id", "text").join(validation_labels, "doc_id")
    )

    def compute_loss(settings: TrainingSettings) -> float | None:
        scored = train(documents, labels.filter(~is_validation), settings).score(
            validation_examples
        )
        return scored.agg(
            F.expr("avg(-ln(greatest(abs(1 - label - score), 1e-15)))")
        ).first()[0]

    return run_concurrently(
        documents.sparkSession,
        [partial(compute_loss, settings) for settings in candidates],
    )
