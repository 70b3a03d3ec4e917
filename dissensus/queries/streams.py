"""Streaming queries that process all available data in the input tables and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.operators.features import comment_features
from dissensus.plans import classification
from dissensus.session import create_small_dataframe
from dissensus.sources.models import load_classifier
from dissensus.sources.output import Output
from dissensus.sources.tables import Dataset
from dissensus.streaming import aggregates, communities, deduplication


def stream_ingest_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the annotation stream, deduplicating redelivered records."""
    annotation_stream = Dataset(spark, data_dir).stream("annotations")
    ingested = deduplication.ingest(
        annotation_stream, Output.scratch(spark, "verdicts")
    )
    return ingested.select(
        "seq",
        F.col("id").alias("comment_id"),
        "subreddit",
        "rater_id",
        "text",
        "created_day",
    )


def stream_comment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each comment's features from the annotation stream."""
    annotation_stream = Dataset(spark, data_dir).stream("annotations")
    return aggregates.comment_features(
        annotation_stream, Output.scratch(spark, "live-features")
    )


def stream_daily_label_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily vote counts per label from the annotation stream."""
    annotation_stream = Dataset(spark, data_dir).stream("annotations")
    return aggregates.daily_votes(
        annotation_stream, Output.scratch(spark, "daily-votes")
    )


def stream_community_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each community's mean scores as annotations change its comment features."""
    annotation_stream = Dataset(spark, data_dir).stream("annotations")
    return communities.community_disagreement(
        annotation_stream, Output.scratch(spark, "live-communities")
    )


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's accuracy from the prediction stream."""
    dataset = Dataset(spark, data_dir)
    output = Output.scratch(spark, "live-accuracy")
    return deduplication.model_accuracy(
        dataset.stream("model_predictions"), dataset.holdout, output
    )


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic regression model, then rescore comments as annotations arrive."""
    dataset = Dataset(spark, data_dir)
    output = Output.scratch(spark, "live-scores")
    model_dir = classification.fit_and_save(
        comment_features(dataset.annotations), dataset.clusters, dataset.holdout, output
    )
    if model_dir is None:
        return create_small_dataframe(
            spark,
            [],
            "comment_id string, row_count bigint, predicted int, probability double",
        )
    return aggregates.comment_scores(
        dataset.stream("annotations"), load_classifier(spark, model_dir), output
    )
