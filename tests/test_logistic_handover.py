"""Tests that logistic regression switches to Newton's method when MLlib converges slowly."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from dissensus.operators import convergence
from tests.test_classifiers import FEATURE_COMBINATIONS, fit_cells, gradient_norm


def make_imbalanced_cells():
    """Build weighted cells for two huge clusters, nearly separable by label count, and two tiny ones."""
    rng = np.random.default_rng(5)
    combinations = [(x[0], rng.random(), *x[2:]) for x in FEATURE_COMBINATIONS]
    rows = [(4, int(x[2] > 3), *x, rng.integers(10**5, 10**6)) for x in combinations]
    return [
        *rows,
        (4, 1, *combinations[8], 50),
        (4, 2, *combinations[0], 400),
        (4, 3, *combinations[-1], 300),
    ]


@pytest.fixture
def iterations(monkeypatch):
    """Record the iteration count of each MLlib fit."""
    iteration_counts = []
    original_fit = LogisticRegression.fit

    def fit_spy(estimator, df):
        model = original_fit(estimator, df)
        iteration_counts.append(model.summary.totalIterations)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    return iteration_counts


def assert_converges(spark):
    cells, _, classifier = fit_cells(
        spark, make_imbalanced_cells(), "logistic_regression"
    )
    assert gradient_norm(classifier, cells) <= 2 * convergence.get_gradient_tolerance(
        cells["weight"].sum()
    )


def test_imbalanced_fit_converges_with_few_mllib_iterations(spark, iterations):
    assert_converges(spark)
    assert iterations == [30]


@pytest.mark.parametrize(
    "failure", [convergence.ConvergenceError, np.linalg.LinAlgError]
)
def test_falls_back_to_full_mllib_fit_when_early_newton_steps_fail(
    spark, iterations, monkeypatch, failure
):
    original_converge = convergence.converge

    def fail_first_attempt(*args):
        if len(iterations) == 1:
            raise failure
        return original_converge(*args)

    monkeypatch.setattr(convergence, "converge", fail_first_attempt)
    assert_converges(spark)
    assert len(iterations) == 2 and iterations[1] > iterations[0]
