"""Queries that cluster communities and evaluate cluster quality."""

from pyspark.sql import DataFrame, SparkSession

from dissensus.defaults import MAIN_K, STUDY_KS
from dissensus.operators import kmeans, points, silhouette
from dissensus.operators.communities import community_vectors
from dissensus.operators.features import comment_features
from dissensus.operators.labelling import filter_by_ks
from dissensus.plans import clustering
from dissensus.plans import features as feature_jobs
from dissensus.sources.output import Output
from dissensus.sources.scratch import materialize
from dissensus.sources.stored import StageTableReader
from dissensus.sources.tables import Dataset


def _vectors(dataset: Dataset) -> DataFrame:
    return community_vectors(comment_features(dataset.annotations))


def _load_clustered_points(dataset: Dataset, clusters_df: DataFrame) -> DataFrame:
    return points.with_scaled_vector(
        materialize(
            points.with_clusters(
                points.assemble_raw_vectors(_vectors(dataset)), clusters_df
            )
        )
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the communities for k from 2 to 15, and compute each k's inertia and silhouette score."""
    features_df = comment_features(Dataset(spark, data_dir).annotations)
    return clustering.store_vectors_and_sweep(
        features_df, Output.scratch(spark, "sweep")
    )


def community_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the communities to four clusters, and compute each community's distance to its centroid."""
    scaled_df = points.with_scaled_vector(
        materialize(points.assemble_raw_vectors(_vectors(Dataset(spark, data_dir))))
    )
    clustered_df = kmeans.assign(scaled_df, kmeans.fit_kmeans(scaled_df, [MAIN_K]))
    return points.compute_centre_distances(clustered_df).select(
        "subreddit", "cluster", "distance"
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit every stored clustering on the current annotations, preserving its cluster IDs."""
    dataset = Dataset(spark, data_dir)
    return kmeans.warm_start(_load_clustered_points(dataset, dataset.clusters))


def assign_new_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest stored cluster for each unassigned community."""
    dataset = Dataset(spark, data_dir)
    return points.assign_new_points(_load_clustered_points(dataset, dataset.clusters))


def cluster_example_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five communities nearest to each stored cluster's centroid, for k = 3 and 4."""
    dataset = Dataset(spark, data_dir)
    return points.get_nearest_members(
        _load_clustered_points(dataset, filter_by_ks(dataset.clusters, STUDY_KS))
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia of each stored clustering, for the elbow curve."""
    dataset = Dataset(spark, data_dir)
    inertia_df = points.inertia(_load_clustered_points(dataset, dataset.clusters))
    return points.fill_missing_ks(
        inertia_df, dataset.clusters, zero=["points", "clusters", "inertia"]
    )


def _compute_silhouettes(dataset: Dataset, sample_size: int | None) -> DataFrame:
    scores_df = silhouette.compute_silhouette_scores(
        _load_clustered_points(dataset, dataset.clusters), sample_size=sample_size
    )
    return points.fill_missing_ks(scores_df, dataset.clusters, zero=["points"])


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of each stored clustering, on both scaled and raw vectors."""
    return _compute_silhouettes(Dataset(spark, data_dir), sample_size=None)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette scores by sampling, at a cost linear in the number of communities."""
    return _compute_silhouettes(Dataset(spark, data_dir), silhouette.SAMPLE_SIZE)


def select_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster labels for the k with the best silhouette score and for k = 3, 4 and 5."""
    dataset = Dataset(spark, data_dir)
    return clustering.select_labels(
        _vectors(dataset), dataset.clusters, Output.scratch(spark, "selection")
    )


def best_k_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features and the selected cluster labels, then label every comment using the best k."""
    dataset = Dataset(spark, data_dir)
    output = Output.scratch(spark, "best-k")
    reader = StageTableReader(spark, output.folder)
    feature_jobs.comment_features(dataset.annotations, output)
    clustering.select_labels(
        community_vectors(reader.features()), dataset.clusters, output
    )
    return clustering.label_with_best_k(
        reader.features(), reader.labels(), reader.scores(), output
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on each half of every community's comments, and compare the results per k (split-half stability)."""
    features_df = comment_features(Dataset(spark, data_dir).annotations)
    return clustering.cluster_stability(features_df, Output.scratch(spark, "stability"))
