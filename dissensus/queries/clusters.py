"""Queries that profile the stored clusterings and relate them to the current comments."""

from pyspark.sql import DataFrame, SparkSession

from dissensus.defaults import LABELLED_KS, STUDY_KS
from dissensus.operators import clusters, labelling
from dissensus.operators.features import get_comment_communities, comment_features
from dissensus.operators.variance import decompose_variance
from dissensus.plans import clustering
from dissensus.sources.member_lists import read_member_lists, write_member_lists
from dissensus.sources.output import Output
from dissensus.sources.scratch import new_scratch_path
from dissensus.sources.tables import Dataset


def _load_active_members(dataset: Dataset) -> DataFrame:
    return clusters.get_active_members(
        get_comment_communities(dataset.annotations), dataset.clusters
    )


def labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every comment with its community's cluster, for k from 2 to 5."""
    dataset = Dataset(spark, data_dir)
    output = Output.scratch(spark, "labelled")
    return clustering.label_comments(
        comment_features(dataset.annotations), dataset.clusters, output
    )


def unassigned_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments with no cluster assignment, for k from 2 to 5."""
    dataset = Dataset(spark, data_dir)
    return labelling.get_unassigned_comments(
        get_comment_communities(dataset.annotations), dataset.clusters, LABELLED_KS
    )


def characterize_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cluster's members and its feature means as z-scores relative to all comments."""
    dataset = Dataset(spark, data_dir)
    output = Output.scratch(spark, "profiles")
    return clustering.characterize(
        comment_features(dataset.annotations), dataset.clusters, output
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's communities with their comment counts, for k = 3 and 4."""
    dataset = Dataset(spark, data_dir)
    labelled_df = labelling.label_comments(
        get_comment_communities(dataset.annotations), dataset.clusters, STUDY_KS
    )
    return labelling.extract_cluster_members(labelled_df)


def cluster_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sorted text list of each cluster's communities, and read the lines back."""
    path = new_scratch_path(spark, "member-lists")
    write_member_lists(_load_active_members(Dataset(spark, data_dir)), path)
    return read_member_lists(spark, path)


def member_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 communities of each cluster and the number remaining."""
    return clusters.member_preview(_load_active_members(Dataset(spark, data_dir)))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the communities and comments in each cluster."""
    dataset = Dataset(spark, data_dir)
    return clusters.sizes(
        get_comment_communities(dataset.annotations), dataset.clusters
    )


def assignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each clustering's coverage of the communities that currently have comments."""
    dataset = Dataset(spark, data_dir)
    return clusters.coverage(
        get_comment_communities(dataset.annotations), dataset.clusters
    )


def cluster_emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and lift of each emotion in each cluster."""
    dataset = Dataset(spark, data_dir)
    return clusters.compute_emotion_profile(dataset.annotations, dataset.clusters)


def cluster_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count community transitions between the clusters at k and at k + 1."""
    return clusters.count_cluster_transitions(Dataset(spark, data_dir).clusters)


def cluster_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cluster to its counterpart at k + 1, if any, by membership overlap."""
    return clusters.match_clusters_by_overlap(Dataset(spark, data_dir).clusters)


def feature_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each feature's variance into between-cluster, between-community and within-community components."""
    dataset = Dataset(spark, data_dir)
    return decompose_variance(
        comment_features(dataset.annotations),
        labelling.filter_by_ks(dataset.clusters, STUDY_KS),
    )
