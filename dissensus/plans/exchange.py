"""Jobs that publish stored results in exchange formats for external tools."""

from pyspark.sql import DataFrame

from dissensus.operators import evaluation, sweep_lists
from dissensus.sources.metric_documents import (
    read_metric_documents,
    write_metric_documents,
)
from dissensus.sources.output import Output
from dissensus.sources.predictions import read_predictions, write_predictions


def publish_predictions(
    predictions: DataFrame, holdout: DataFrame, output: Output
) -> DataFrame:
    """Write predictions joined with their ground truth, overwriting only the ks and models in the input."""
    path = output.path("predictions")
    write_predictions(
        evaluation.join_ground_truth(predictions, holdout, how="left"), path
    )
    return read_predictions(output.spark, path)


def publish_metrics(
    predictions: DataFrame,
    holdout: DataFrame,
    fold_predictions: DataFrame,
    output: Output,
) -> DataFrame:
    """Evaluate stored test and cross-validation predictions, and write one JSON document per k."""
    test_outcomes = evaluation.count_outcomes(
        evaluation.join_ground_truth(predictions, holdout)
    )
    metrics = evaluation.combine_test_and_cv_metrics(
        evaluation.compute_classification_metrics(test_outcomes),
        evaluation.fold_summary(fold_predictions),
    )
    path = output.path("metrics")
    write_metric_documents(metrics, path)
    return read_metric_documents(output.spark, path)


def publish_cluster_lists(clusters: DataFrame, output: Output) -> DataFrame:
    """Write each clustering as one list of cluster labels, ordered by community name."""
    return output.store("cluster_lists", sweep_lists.encode(clusters))
