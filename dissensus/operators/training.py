"""Training and evaluation protocols: holdout testing, cross-validation, and an experiment that runs both.

Two sources of leakage inflate the scores, and both are part of the study's design: scaling is fitted
once, before splitting into folds, and the target clusters were derived from the same features.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dissensus.defaults import METRICS, MODELS, PREDICTORS, SEED
from dissensus.operators import evaluation
from dissensus.operators.cells import (
    Key,
    cells_and_test_rows,
    count_cells,
    leave_each_fold_out,
    summarize_cells,
)
from dissensus.operators.classifiers import (
    IMPORTANCE_MEASURES,
    Classifier,
    Importances,
    build_decision_table,
    fit_classifiers,
    plan_fits,
)
from dissensus.operators.joins import can_broadcast, lookup_join
from dissensus.operators.labelling import filter_by_ks
from dissensus.operators.ranking import get_top_n_per_group
from dissensus.operators.scaling import Scaling
from dissensus.operators.splits import (
    EXAMPLE_KEY,
    compute_class_distribution,
    assign_stratified_split,
)
from dissensus.session import run_concurrently, create_small_dataframe
from dissensus.sources.fit_results import FIT_KEY_COLUMNS, FitResultStore
from dissensus.sources.scratch import materialize

log = logging.getLogger(__name__)

Classifiers = Mapping[tuple[int, str], Classifier]


def _filter_by_split(split: str, df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == split)


def _fit_per_k(
    cells: DataFrame, models: Sequence[str], seed: int
) -> dict[tuple[Key, str], Classifier]:
    return fit_classifiers(
        cells, ["k"], Scaling.fit_per_k(cells, PREDICTORS, "weight"), models, seed
    )


def _build_predictions(test_rows: DataFrame, decisions: DataFrame) -> DataFrame:
    join_keys = ["k", *PREDICTORS]
    is_broadcastable = can_broadcast(decisions)
    predictions = lookup_join(
        test_rows,
        decisions,
        join_keys,
        "inner",
        spread_by="comment_id",
        small=is_broadcastable,
    )
    return predictions.select(
        "k",
        "model",
        *EXAMPLE_KEY,
        F.col("cluster").alias("actual"),
        "predicted",
        "probability",
    )


def _count_weighted_outcomes(
    cells: DataFrame, decisions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    predictions = cells.join(decisions, [*group_keys, *PREDICTORS])
    grouped = predictions.groupBy(
        *group_keys, "model", F.col("cluster").alias("actual"), "predicted"
    )
    return grouped.agg(F.sum("weight").alias("comments"))


def train(examples: DataFrame, models: Sequence[str], seed: int = SEED) -> Classifiers:
    """Fit scaling and models on each k's 'train' rows. Return classifiers keyed by (k, model name)."""
    cells = materialize(count_cells(_filter_by_split("train", examples), ["k"]))
    return {
        (k, name): classifier
        for ((k,), name), classifier in _fit_per_k(cells, models, seed).items()
    }


def train_and_test(
    examples: DataFrame, models: Sequence[str], seed: int = SEED
) -> tuple[Classifiers, DataFrame]:
    """Fit classifiers as in `train`, and return them with their predictions for the 'test' rows."""
    cells, test_rows = cells_and_test_rows(examples, ["k", "split"])
    classifiers = _fit_per_k(_filter_by_split("train", cells), models, seed)
    decisions = build_decision_table(
        classifiers, _filter_by_split("test", cells), ["k"]
    )
    return {
        (k, name): classifier for ((k,), name), classifier in classifiers.items()
    }, _build_predictions(test_rows, decisions)


def cross_validate(
    examples: DataFrame, models: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return metrics per k, model and `fold`, evaluating each fold with a model fitted on the others."""
    group_keys = ["k", "fold"]
    cells = materialize(count_cells(examples, group_keys))
    scalings = Scaling.fit_per_k(cells, PREDICTORS, "weight")
    training_sets = materialize(leave_each_fold_out(cells))
    classifiers = fit_classifiers(training_sets, group_keys, scalings, models, seed)
    outcomes = _count_weighted_outcomes(
        cells, build_decision_table(classifiers, cells, group_keys), group_keys
    )
    total_rows = F.sum("comments").over(Window.partitionBy(*evaluation.BY_MODEL))
    return evaluation.compute_classification_metrics(
        outcomes, evaluation.BY_FOLD
    ).select(
        *evaluation.BY_FOLD,
        (total_rows - F.col("comments")).alias("train_rows"),
        F.col("comments").alias("test_rows"),
        *METRICS,
    )


def rank_feature_importances(
    spark: SparkSession, classifiers: Classifiers, n: int = 10
) -> DataFrame:
    """Return the top n predictors by importance for each classifier trained on more than one cluster."""
    importances = run_concurrently(
        spark, [classifier.importances for classifier in classifiers.values()]
    )
    return _get_top_importances(spark, dict(zip(classifiers, importances)), n)


def _get_top_importances(
    spark: SparkSession, importances: Importances, n: int = 10
) -> DataFrame:
    rows = [
        (k, name, IMPORTANCE_MEASURES[name], feature, importance)
        for (k, name), model_importances in importances.items()
        for feature, importance in model_importances.items()
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "k int, model string, measure string, feature string, importance double",
    )
    return get_top_n_per_group(
        df, evaluation.BY_MODEL, [F.desc("importance"), "feature"], n
    )


@dataclass(frozen=True)
class ExperimentResult:
    """The results of cross-validating, refitting and testing models."""

    importances: DataFrame
    class_counts: DataFrame
    truth: DataFrame
    predictions: DataFrame
    test_outcomes: DataFrame
    scores: DataFrame


def _get_usable_ks(cells: DataFrame, ks: Sequence[int]) -> list[int]:
    summaries = summarize_cells(cells, ["k"])
    usable_ks = []
    for k in ks:
        summary = summaries.get((k,))
        if summary is None or len(summary.clusters) < 2:
            reason = (
                "its examples have fewer than two clusters"
                if summary
                else "it has no labelled comments"
            )
            log.warning("Skipping k=%d: %s", k, reason)
            continue
        constant_predictors = [
            name for name in PREDICTORS if name not in summary.predictors
        ]
        if constant_predictors:
            log.info(
                "k=%d: dropping the constant predictors %s",
                k,
                ", ".join(constant_predictors),
            )
        usable_ks.append(k)
    return usable_ks


def _compute_cv_and_test_scores(outcomes: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cross-validation mean and standard deviation, and the test score, per k, model and metric."""
    metrics = evaluation.compute_classification_metrics(outcomes, evaluation.BY_FOLD)
    unpivoted = metrics.unpivot(
        list(evaluation.BY_FOLD), list(METRICS), "metric", "value"
    )
    cv_value = F.when(F.col("fold").isNotNull(), F.col("value"))
    scores = unpivoted.groupBy(*evaluation.BY_MODEL, "metric").agg(
        F.avg(cv_value).alias("cv_mean"),
        F.stddev_pop(cv_value).alias("cv_std"),
        F.max(F.when(F.col("fold").isNull(), F.col("value"))).alias("test_value"),
    )
    split_sizes = cells.groupBy("k").agg(
        *(
            F.sum(F.when(F.col("split") == split, F.col("weight"))).alias(
                f"{split}_rows"
            )
            for split in ("train", "test")
        )
    )
    return scores.join(split_sizes, "k")


def run_experiment(
    examples: DataFrame,
    result_store: FitResultStore,
    ks: Sequence[int],
    models: Sequence[str] = MODELS,
    seed: int = SEED,
) -> ExperimentResult:
    """Split each k's examples, cross-validate on the training part, refit on all of it, and test.

    The test part is treated as one more fold, the null one, whose models learn from all the others.
    Fits that `results` holds from an earlier run on the same examples are not run again.
    """
    group_keys = FIT_KEY_COLUMNS
    projected = materialize(
        filter_by_ks(examples, ks).select("k", *EXAMPLE_KEY, "cluster", *PREDICTORS)
    )
    cells, test_rows = cells_and_test_rows(
        assign_stratified_split(projected, seed=seed), [*group_keys, "split"]
    )
    usable_ks = _get_usable_ks(cells, ks)
    cells = filter_by_ks(cells, usable_ks)
    test_rows = filter_by_ks(test_rows, usable_ks)

    train_cells = _filter_by_split("train", cells)
    refit_cells = count_cells(
        train_cells.withColumn("fold", F.lit(None).cast("int")), group_keys
    )
    training_sets = materialize(
        leave_each_fold_out(train_cells).unionByName(refit_cells)
    )
    scalings = Scaling.fit_per_k(train_cells, PREDICTORS, "weight")
    decisions, importances = result_store.complete(
        plan_fits(training_sets, group_keys, scalings, models, seed), cells
    )

    final_decisions = decisions.filter(F.col("fold").isNull()).drop("fold")
    test_outcomes = _count_weighted_outcomes(
        _filter_by_split("test", cells), final_decisions, ["k"]
    )
    outcomes = _count_weighted_outcomes(train_cells, decisions, group_keys).unionByName(
        test_outcomes, allowMissingColumns=True
    )
    return ExperimentResult(
        importances=_get_top_importances(cells.sparkSession, importances),
        class_counts=compute_class_distribution(cells, "weight"),
        truth=test_rows.select("k", *EXAMPLE_KEY, "cluster"),
        predictions=_build_predictions(test_rows, final_decisions).drop("probability"),
        test_outcomes=test_outcomes,
        scores=_compute_cv_and_test_scores(outcomes, cells),
    )
