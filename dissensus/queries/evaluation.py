"""Queries that evaluate stored predictions and historical runs."""

from pyspark.sql import DataFrame, SparkSession

from dissensus.operators import evaluation, metric_reports, significance
from dissensus.operators.features import comment_features
from dissensus.sources.tables import Dataset


def _count_test_outcomes(dataset: Dataset) -> DataFrame:
    return evaluation.count_outcomes(
        evaluation.join_ground_truth(dataset.predictions, dataset.holdout)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each k and model, including zero counts."""
    return evaluation.confusion_matrix(_count_test_outcomes(Dataset(spark, data_dir)))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each cluster."""
    return evaluation.build_class_report(_count_test_outcomes(Dataset(spark, data_dir)))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven test metrics for each k and model."""
    return evaluation.compute_classification_metrics(
        _count_test_outcomes(Dataset(spark, data_dir))
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each metric across the stored folds."""
    return evaluation.fold_summary(Dataset(spark, data_dir).table("fold_predictions"))


def community_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per community, along with mean rater disagreement."""
    dataset = Dataset(spark, data_dir)
    labeled_predictions = evaluation.join_ground_truth(
        dataset.predictions, dataset.holdout
    )
    return evaluation.compute_community_accuracy(
        labeled_predictions, comment_features(dataset.annotations)
    )


def model_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models with each other and with the majority-class baseline using McNemar's test."""
    dataset = Dataset(spark, data_dir)
    baselines = significance.get_majority_clusters(dataset.table("fold_predictions"))
    return significance.compute_model_significance(
        evaluation.join_ground_truth(dataset.predictions, dataset.holdout), baselines
    )


def read_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid metric reports from historical runs into one row per metric value."""
    return metric_reports.flatten_documents(
        Dataset(spark, data_dir).table("metric_reports")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each historical run's cross-validation and test metrics by model."""
    return metric_reports.build_model_comparison(read_metric_reports(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of test metrics per historical run, k and model."""
    return metric_reports.build_scorecard(read_metric_reports(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize historical test metrics against a random baseline so they are comparable across k."""
    return metric_reports.compare_to_random_baseline(
        read_metric_reports(spark, data_dir)
    )
