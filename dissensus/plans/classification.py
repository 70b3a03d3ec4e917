"""Jobs that train, test, save and apply classifiers."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import MAIN_K, MODELS, SEED, STUDY_KS
from dissensus.operators import evaluation, labelling, metric_reports, splits, training
from dissensus.operators.classifiers import Classifier
from dissensus.operators.features import compute_comment_features
from dissensus.plans.reporting import report
from dissensus.session import collect_summary, run_concurrently, create_small_dataframe
from dissensus.sources.fit_results import FitResultStore
from dissensus.sources.metric_documents import write_metric_documents
from dissensus.sources.models import get_model_dir, save_classifier
from dissensus.sources.output import Output
from dissensus.sources.predictions import write_predictions
from dissensus.sources.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_MODEL = "logistic_regression"


def _build_save_tasks(
    classifiers: training.Classifiers, output: Output
) -> list[Callable[[], None]]:
    return [
        partial(
            save_classifier, output.spark, classifier, get_model_dir(output, k, model)
        )
        for (k, model), classifier in classifiers.items()
    ]


def drop_constant_columns(examples: DataFrame, output: Output) -> DataFrame:
    """Write each k's examples without constant columns. Return each column's distinct count and `dropped` flag."""
    examples = materialize(examples)
    column_stats = splits.find_constant_columns(examples)
    stats_rows = collect_summary(column_stats, "columns")
    write_tasks = []
    for k in sorted({row.k for row in stats_rows}):
        constant_columns = [
            row.column_name for row in stats_rows if row.k == k and row.dropped
        ]
        log.info("k=%d: constant columns: %s", k, ", ".join(constant_columns) or "none")
        pruned = labelling.filter_by_ks(examples, [k]).drop("k", *constant_columns)
        write_tasks.append(partial(output.parquet.store, f"examples/k={k}", pruned))
    run_concurrently(output.spark, write_tasks)
    return create_small_dataframe(output.spark, stats_rows, column_stats.schema)


def train(
    features: DataFrame,
    clusters: DataFrame,
    holdout: DataFrame,
    output: Output,
    model: str = DEFAULT_MODEL,
    k: int = MAIN_K,
    seed: int = SEED,
) -> DataFrame:
    """Fit a model on the comments outside a stored holdout; save it and its holdout predictions."""
    examples = splits.apply_stored_split(features, clusters, holdout, [k])
    classifiers, predictions = training.train_and_test(examples, [model], seed)
    if not classifiers:
        log.warning("k=%d has no training examples", k)
    store_predictions = partial(
        write_predictions, predictions, output.path("predictions")
    )
    run_concurrently(
        output.spark, [store_predictions, *_build_save_tasks(classifiers, output)]
    )
    return predictions.drop("k", "model")


def fit_and_save(
    features: DataFrame,
    clusters: DataFrame,
    holdout: DataFrame,
    output: Output,
    model: str = DEFAULT_MODEL,
    k: int = MAIN_K,
) -> str | None:
    """Fit and save a model without evaluating it. Return its directory, or None if no model could be trained."""
    classifiers = training.train(
        splits.apply_stored_split(features, clusters, holdout, [k]), [model]
    )
    run_concurrently(output.spark, _build_save_tasks(classifiers, output))
    return get_model_dir(output, k, model) if classifiers else None


def score(annotations: DataFrame, classifier: Classifier, output: Output) -> DataFrame:
    """Write a saved classifier's prediction for every comment, labelled or not."""
    predictions = classifier.predict(compute_comment_features(annotations))
    return output.parquet.store(
        "comment_scores", predictions.select("comment_id", "predicted", "probability")
    )


def cross_validate(
    features: DataFrame,
    clusters: DataFrame,
    folds: DataFrame,
    output: Output,
    model: str = DEFAULT_MODEL,
    ks: Sequence[int] = STUDY_KS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate a model on stored folds, and write the per-fold scores."""
    scores = training.cross_validate(
        splits.apply_stored_folds(features, clusters, folds, ks), [model], seed
    )
    stored = output.store("fold_scores", scores)
    report(
        log,
        "Scores over folds",
        evaluation.summarize_folds(stored),
        output,
        "fold_summary",
    )
    return stored.drop("model")


def _to_split_metrics(scores: DataFrame) -> DataFrame:
    stack_args = "'test', metric, test_value, 'cv', metric || '_mean', cv_mean, 'cv', metric || '_std', cv_std"
    unpivoted = scores.select(
        "k",
        "model",
        F.expr(f"stack(3, {stack_args})").alias("split", "metric", "value"),
    )
    return unpivoted.filter(F.col("value").isNotNull())


def experiment(
    examples: DataFrame,
    output: Output,
    ks: Sequence[int] = STUDY_KS,
    models: Sequence[str] = MODELS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate, refit and test the models; write predictions, models, metrics and reports.

    Comments with a null cluster are excluded. After an interruption, rerunning with the same
    output directory recomputes only the unfinished fits.
    """
    result = training.run_experiment(
        examples.dropna(subset="cluster"), FitResultStore(output), ks, models, seed
    )
    scores = output.csv.store("scores", result.scores)
    metrics = _to_split_metrics(scores)
    reports = {
        "confusion_matrix": evaluation.confusion_matrix(result.test_outcomes),
        "model_comparison": metric_reports.build_model_comparison(
            metrics, ["k"], models
        ),
        "baseline_comparison": metric_reports.compare_to_random_baseline(
            metrics, ["k"]
        ),
        "feature_importance": result.importances,
    }
    run_concurrently(
        output.spark,
        [
            partial(
                report,
                log,
                "Examples per cluster",
                result.class_counts,
                output,
                "class_counts",
            ),
            partial(output.parquet.store, "holdout_labels", result.truth, ["k"]),
            partial(
                write_predictions,
                result.predictions,
                output.path("predictions"),
                keep_others=False,
            ),
            partial(write_metric_documents, metrics, output.path("metrics")),
            *(partial(output.csv.store, name, df) for name, df in reports.items()),
        ],
    )
    return scores
