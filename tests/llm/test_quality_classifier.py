"""Tests that the quality classifier follows the FTRL-Proximal update rule and is accurate on held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dissensus.llm import queries
from dissensus.llm.quality_classifier import TrainingSettings, train, validation_losses
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    spark_xxhash64,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"
ROWS = [
    (
        n,
        (
            generate_text(n, 40, vocabulary=50)
            if n % 2
            else f"buy{n % 5} " * 20 + generate_text(n, 9)
        ),
    )
    for n in range(40)
]


def mix_hash(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value %= 2**64
        value = (value ^ value >> shift) * factor
    return value


def word_hash(word: bytes) -> int:
    chunks = (
        (offset, int.from_bytes(word[offset : offset + 8], "little"))
        for offset in range(0, len(word), 8)
    )
    return len(word) + sum(
        mix_hash(chunk ^ mix_hash(2**32 + offset)) for offset, chunk in chunks
    )


def shape_hash(word: bytes, before: bytes | None) -> int:
    char_classes = re.sub(
        b"[0-9]", b"0", re.sub(b"[A-Z]", b"A", re.sub(b"[a-z]", b"a", word))
    )
    return mix_hash(512 * char_classes[0] + 2 * char_classes[-1] + (word == before))


def vectorize_text(text: str | None, settings: TrainingSettings) -> dict[int, float]:
    tokens = (text or "").encode().split()
    hashes = list(map(word_hash, tokens))
    bigram_hashes = [
        first * 0x9E3779B97F4A7C15 + second for first, second in zip(hashes, hashes[1:])
    ]
    feature_hashes = [
        *map(shape_hash, tokens, [None, *tokens]),
        *hashes,
        *bigram_hashes,
    ]
    counts = Counter(
        max(mix_hash(feature_hash) >> 64 - settings.bits, 1)
        for feature_hash in feature_hashes
    )
    return {0: 1.0} | {
        feature: math.sqrt(count / len(feature_hashes))
        for feature, count in counts.items()
    }


def weight(z: float, grad_sq_sum: float, settings: TrainingSettings) -> float:
    if abs(z) <= settings.l1_penalty:
        return 0.0
    denominator = (
        settings.smoothing + math.sqrt(grad_sq_sum)
    ) / settings.learning_rate + settings.l2_penalty
    return (math.copysign(settings.l1_penalty, z) - z) / denominator


def predict_probability(
    features: dict, state: dict, settings: TrainingSettings
) -> float:
    return 1 / (
        1
        + math.exp(
            -sum(
                weight(*state[feature], settings) * value
                for feature, value in features.items()
            )
        )
    )


def train_reference_model(
    examples: list[tuple[int, str, int]], settings: TrainingSettings
) -> dict[int, tuple[float, float]]:
    """Return each feature's FTRL state (z, sum of squared gradients), averaging shard updates after each epoch."""
    shuffled_examples = sorted(
        (spark_xxhash64(doc_id), vectorize_text(text, settings), label)
        for doc_id, text, label in examples
    )
    state = defaultdict(lambda: (0.0, 0.0))
    for _ in range(settings.epochs):
        shard_states = [state.copy() for _ in range(settings.shards)]
        for id_hash, features, label in shuffled_examples[: settings.max_examples]:
            shard_state = shard_states[id_hash % settings.shards]
            error = predict_probability(features, shard_state, settings) - label
            for feature, value in features.items():
                z, grad_sq_sum = shard_state[feature]
                new_grad_sq_sum = grad_sq_sum + (error * value) ** 2
                sigma = (
                    math.sqrt(new_grad_sq_sum) - math.sqrt(grad_sq_sum)
                ) / settings.learning_rate
                shard_state[feature] = (
                    z + error * value - sigma * weight(z, grad_sq_sum, settings),
                    new_grad_sq_sum,
                )
        for feature in set().union(*shard_states):
            state[feature] = tuple(
                sum(values) / len(shard_states)
                for values in zip(
                    *(shard_state[feature] for shard_state in shard_states)
                )
            )
    return state


def test_single_shard_weights_match_reference(spark):
    settings = TrainingSettings(shards=1, epochs=2, bits=12, max_examples=30)
    model = train(
        documents(spark, ROWS),
        documents(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA),
        settings,
    )
    state = train_reference_model([(n, text, n % 2) for n, text in ROWS], settings)
    np.testing.assert_allclose(
        model.weights, [weight(*state[n], settings) for n in range(2**12)], atol=1e-5
    )


def test_query_scores_match_reference_with_eight_shards(spark, tmp_path):
    labels = [(n, n % 2) for n in range(36)]
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    state = train_reference_model(
        [
            (n, ROWS[n][1], label)
            for n, label in labels
            if zlib.crc32(str(n).encode()) % 5
        ],
        TrainingSettings(),
    )
    expected = {
        n: predict_probability(
            vectorize_text(text, TrainingSettings()), state, TrainingSettings()
        )
        for n, text in ROWS
    }
    actual = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-5)


def test_training_reduces_validation_loss(spark):
    labels_df = documents(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA)
    untrained_loss, trained_loss = validation_losses(
        documents(spark, ROWS),
        labels_df,
        [TrainingSettings(epochs=0), TrainingSettings(epochs=2)],
    )
    assert (
        untrained_loss == pytest.approx(math.log(2)) and trained_loss < untrained_loss
    )


def test_edge_case_training_is_partition_invariant_and_scores_match_reference(spark):
    rows = ROWS + make_edge_case_rows(generate_text(1, 30))
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (3, 0),
        (9001, 1),
        (9004, 1),
        (9008, 1),
        (12345, 0),
    ]
    labels_df = with_conflicting_columns(
        documents(
            spark,
            [(n, n % 2) for n in range(40)] + edge_case_labels,
            "doc_id long, y int",
        )
    )
    labels_df = labels_df.withColumn("label", F.col("y"))
    docs_df = with_conflicting_columns(documents(spark, rows))
    settings = TrainingSettings(epochs=2)
    model = train(docs_df, labels_df, settings)
    assert np.array_equal(
        model.weights,
        train(docs_df.repartition(3), labels_df.repartition(2), settings).weights,
    )

    scored_df = model.score(docs_df)
    assert_columns_preserved(scored_df, ["score"])
    assert scored_df.count() == len(rows)
    for row in scored_df.select("text", "score").collect():
        margin = sum(
            model.weights[feature] * value
            for feature, value in vectorize_text(row.text, settings).items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_empty_training_set_scores_every_document_one_half(spark):
    model = train(
        documents(spark, []),
        documents(spark, [], LABEL_SCHEMA),
        TrainingSettings(epochs=1),
    )
    assert model.score(documents(spark, [])).count() == 0
    assert {row.score for row in model.score(documents(spark, ROWS)).collect()} == {0.5}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels_df = queries.read(spark, medium_data, "labels")
    true_labels = {row.doc_id: row.quality for row in labels_df.collect()}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_quality = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read(spark, medium_data, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = [
        row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in predictions
                    if row.held_out and true_labels[row.doc_id] == label
                ]
            )
            > 0.9
        )
