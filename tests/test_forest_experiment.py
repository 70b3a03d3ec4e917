"""Tests that the experiment also trains its per-fold random forests from aggregated counts."""

import pytest

from dissensus.operators import mllib_models
from dissensus.plans import classification


def test_large_experiment_does_not_expand_cells_into_rows(spark, output, monkeypatch):
    monkeypatch.setattr(
        mllib_models,
        "forest_shares",
        lambda *_: pytest.fail("the cells were expanded into rows"),
    )
    examples_df = spark.range(400_000).selectExpr(
        "3 AS k",
        "string(id) AS comment_id",
        "'place' AS subreddit",
        "int(id % 3) AS cluster",
        "1D AS emotional_entropy",
        "pmod(hash(id), 3) / 2 AS valence_mixing",
        "int(id % 6) AS multi_label_count",
        "false AS example_very_unclear",
        "0D AS annotator_disagreement_score",
    )
    scores = classification.experiment(
        examples_df, output, [3], ["random_forest"]
    ).collect()
    assert {
        (row.cv_mean, row.test_value, row.train_rows, row.test_rows) for row in scores
    } == {(1, 1, 360_000, 40_000)}
