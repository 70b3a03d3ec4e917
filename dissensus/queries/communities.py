"""Queries that compare rater disagreement across communities."""

from pyspark.sql import DataFrame, SparkSession

from dissensus.operators import communities, points
from dissensus.operators.features import comment_features
from dissensus.plans import clustering
from dissensus.sources.output import Output
from dissensus.sources.tables import Dataset


def community_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the 30 feature statistics for each community."""
    features = comment_features(Dataset(spark, data_dir).annotations)
    return clustering.community_vectors(features, Output.scratch(spark, "vectors"))


def scaled_community_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each of the 30 feature statistics across all communities."""
    features = comment_features(Dataset(spark, data_dir).annotations)
    return points.standardize_vectors(communities.community_vectors(features))


def community_emotion_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each community's emotion vote distribution."""
    return communities.vote_entropy(Dataset(spark, data_dir).annotations)


def most_disputed_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 communities with the highest mean rater disagreement."""
    return communities.get_most_disputed_communities(
        comment_features(Dataset(spark, data_dir).annotations)
    )


def most_disputed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's five most disputed comments, with text snippets."""
    annotations = Dataset(spark, data_dir).annotations
    return communities.get_most_disputed_comments(
        comment_features(annotations), annotations
    )


def approx_community_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature medians per community in bounded memory."""
    return communities.estimate_medians(
        comment_features(Dataset(spark, data_dir).annotations)
    )


def approx_community_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct comment, rater and text counts per community in bounded memory."""
    return communities.estimate_distinct_counts(Dataset(spark, data_dir).annotations)
