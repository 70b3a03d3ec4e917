"""Test that random forests on large datasets are trained from aggregated example counts."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from dissensus.operators import mllib_models
from dissensus.queries.training import train_random_forest
from dissensus.sources.models import load_classifier, save_classifier
from tests import by_hand
from tests.compare import assert_rows_equal
from tests.test_classifiers import FEATURE_COMBINATIONS, INPUT_COLUMNS, fit_cells, parts


@pytest.fixture(autouse=True)
def no_row_per_example(monkeypatch):
    monkeypatch.setattr(
        mllib_models,
        "forest_shares",
        lambda *_: pytest.fail("the cells were expanded into rows"),
    )


def make_majority_cells(majority_weight, minority_weight):
    return [
        (2, c, *x, majority_weight if c == i % 2 else minority_weight)
        for i, x in enumerate(FEATURE_COMBINATIONS)
        for c in (0, 1)
    ]


def test_forest_on_billions_of_examples_predicts_majority_class_and_round_trips(
    spark, tmp_path
):
    _, df, forest = fit_cells(
        spark, make_majority_cells(101 * 10**6, 10**8), "random_forest"
    )
    majority_df = df.where(f"weight > {10**8}")
    scored = forest.predict(majority_df).collect()
    assert len(scored) == len(FEATURE_COMBINATIONS) and all(
        row.predicted == row.cluster for row in scored
    )
    assert len(forest.model.trees.treeWeights) == 100 and sum(
        forest.importances().values()
    ) == pytest.approx(1)
    save_classifier(spark, forest, str(tmp_path))
    assert_rows_equal(
        load_classifier(spark, str(tmp_path)).predict(majority_df), scored
    )
    assert_rows_equal(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(majority_df), scored
    )


def test_each_tree_uses_independent_row_level_bootstrap(spark):
    sizes = {(0, 0): 300_000, (1, 0): 200_000, (0, 1): 200_000, (1, 1): 300_000}
    rows = [
        (2, cluster, 0.0, 0.0, label_count, False, 0.0, size)
        for (cluster, label_count), size in sizes.items()
    ]
    _, _, forest = fit_cells(spark, rows, "random_forest")
    tree_probs = [
        tree.predictProbability(Vectors.dense(-1.0))[0]
        for tree in forest.model.trees.trees
    ]
    expected_std = np.sqrt(0.6 * 0.4 / 500_000)
    assert np.mean(tree_probs) == pytest.approx(0.6, abs=expected_std / 2)
    assert np.std(tree_probs) == pytest.approx(expected_std, rel=0.25)


def test_forest_is_deterministic_regardless_of_row_order(spark):
    rows = make_majority_cells(10_050, 10_000)
    (_, df, forest), (_, _, refit_forest) = (
        fit_cells(spark, cells, "random_forest") for cells in (rows, rows[::-1])
    )
    assert forest.predict(df).collect() == refit_forest.predict(df).collect()


def test_count_based_forest_accuracy_is_close_to_lookup_baseline(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(mllib_models, "MAX_EXPANDED_ROWS", 0)
    train, test = parts(medium_data)
    scored = train_random_forest(spark, medium_data).toPandas().merge(test)
    assert (
        len(scored) == len(test)
        and (scored.groupby(INPUT_COLUMNS)["predicted"].nunique() == 1).all()
    )
    assert (scored["predicted"] == scored["actual"]).mean() >= by_hand.lookup_accuracy(
        train, test
    ) - 0.02
