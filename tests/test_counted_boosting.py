"""Test that boosting runs all rounds in a single task and produces the same model as MLlib's GBTClassifier."""

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel

from dissensus.functions.exponential import portable_exp
from dissensus.operators.counted_boosting import fit_weighted_gbt
from dissensus.sources.scratch import materialize
from tests.conftest import boosting_rounds
from tests.test_classifiers import fit_cells, make_varied_cells


def fit_and_count_jobs(spark, rows, model):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        _, _, classifier = fit_cells(spark, rows, model)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group)), classifier


def test_job_count_does_not_grow_with_boosting_rounds(spark):
    with boosting_rounds(1):
        single_round_jobs, _ = fit_and_count_jobs(
            spark, make_varied_cells(100), "boosted_trees_deep"
        )
    full_fit_jobs, gbt = fit_and_count_jobs(
        spark, make_varied_cells(100), "boosted_trees_deep"
    )
    assert 0 < full_fit_jobs <= single_round_jobs
    assert gbt.model.trees.treeWeights == [1, *[0.3] * 99]


@pytest.mark.parametrize("model", ["boosted_trees_light", "random_forest"])
def test_fit_and_predict_do_not_fetch_individual_trees_from_jvm(
    spark, monkeypatch, model
):
    for tree_class in (DecisionTreeClassificationModel, DecisionTreeRegressionModel):
        monkeypatch.setattr(
            tree_class, "__init__", lambda *_: pytest.fail("a single tree was fetched")
        )
    cells, df, classifier = fit_cells(spark, make_varied_cells(10**6), model)
    assert len(classifier.predict(df).collect()) == len(cells)


@pytest.mark.parametrize(
    "options",
    [
        {"maxDepth": 6, "stepSize": 0.3, "maxBins": 1024},
        {
            "maxDepth": 5,
            "stepSize": 0.1,
            "maxBins": 1024,
            "minWeightFractionPerNode": 0.04,
        },
        {"maxDepth": 3, "stepSize": 0.3, "maxBins": 16},
    ],
)
def test_weighted_gbt_matches_mllib_on_training_data(spark, options):
    rng = np.random.default_rng(3)
    inputs = np.column_stack(
        [rng.normal(size=300), rng.integers(4, size=300), np.ones(300)]
    )
    labels = (inputs[:, 0] * inputs[:, 1] > rng.normal(size=300)).astype(float)
    rows = pd.DataFrame(
        {
            "inputs": inputs.tolist(),
            "label": labels,
            "weight": rng.integers(1, 1000, 300),
        }
    )
    cells_df = materialize(spark.createDataFrame(rows).coalesce(1))
    estimator = GBTClassifier(weightCol="weight", maxIter=6, **options)
    features_df = cells_df.withColumn("features", array_to_vector("inputs"))
    gbt = fit_weighted_gbt(cells_df, estimator, 3)
    mllib_gbt = estimator.fit(features_df)
    probs = [
        [row.probability[1] for row in model.transform(features_df).collect()]
        for model in (gbt, mllib_gbt)
    ]
    assert probs[0] == pytest.approx(probs[1], abs=1e-12)
    assert gbt.treeWeights == mllib_gbt.treeWeights


def test_portable_exp_matches_java_strict_math_exactly(spark):
    rng = np.random.default_rng(4)
    strict_exp = spark._jvm.java.lang.StrictMath.exp
    values = np.concatenate(
        [
            [0, -700, 700],
            *(rng.normal(scale=scale, size=200) for scale in (1e-8, 1, 30)),
        ]
    )
    assert portable_exp(values).tolist() == [
        strict_exp(value) for value in values.tolist()
    ]
