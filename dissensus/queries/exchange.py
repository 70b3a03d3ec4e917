"""Queries that read and write results in data exchange formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.operators import sweep_lists
from dissensus.plans import exchange
from dissensus.sources.output import Output
from dissensus.sources.tables import Dataset


def csv_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the annotation texts to CSV and read them back."""
    texts = Dataset(spark, data_dir).annotations.select(
        "seq",
        F.col("id").alias("comment_id"),
        "subreddit",
        "text",
        "rater_id",
        "example_very_unclear",
    )
    return Output.scratch(spark, "texts").csv.store("texts", texts)


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test predictions with their ground truth, partitioned by k and model."""
    dataset = Dataset(spark, data_dir)
    return exchange.publish_predictions(
        dataset.predictions, dataset.holdout, Output.scratch(spark, "predictions")
    )


def write_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON metric report per k and read the metrics back."""
    dataset = Dataset(spark, data_dir)
    folds = dataset.table("fold_predictions")
    return exchange.publish_metrics(
        dataset.predictions, dataset.holdout, folds, Output.scratch(spark, "metrics")
    )


def encode_cluster_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each clustering as a positional list of cluster labels."""
    return exchange.publish_cluster_lists(
        Dataset(spark, data_dir).clusters, Output.scratch(spark, "lists")
    )


def decode_sweep_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the positional label lists from historical sweeps into one row per community."""
    dataset = Dataset(spark, data_dir)
    return sweep_lists.decode(
        dataset.table("sweep_lists"), dataset.table("sweep_members")
    )


def sweep_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each positional label list parses and has one entry per community in its run."""
    dataset = Dataset(spark, data_dir)
    return sweep_lists.validate_lists(
        dataset.table("sweep_lists"), dataset.table("sweep_members")
    )
