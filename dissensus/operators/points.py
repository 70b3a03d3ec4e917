"""Community feature vectors and their distances to cluster centres.

A points DataFrame has `subreddit` and the vectors `raw` and `scaled`. Clustered points also have
`clusters`, a map from each k to the community's cluster. All distances use the scaled vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dissensus.defaults import VECTOR_COLUMNS
from dissensus.operators.labelling import group_clusters_by_community
from dissensus.operators.ranking import get_top_n_per_group
from dissensus.operators.scaling import Scaling
from dissensus.session import collect_summary, create_small_dataframe
from dissensus.sources.scratch import materialize

DISTANCE_DECIMALS = 6
MAX_CLUSTERS = 10_000

_CENTRES_SCHEMA = "k int, cluster int, centre array<double>"


def arrow_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one vector per row."""
    array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return array.flatten().to_numpy().reshape(len(vectors), -1)


def assemble_raw_vectors(vectors_df: DataFrame) -> DataFrame:
    """Assemble each community's statistics into a `raw` vector.

    Nulls, such as the standard deviations of a single-comment community, are filled with 0.
    """
    elements_sql = ", ".join(f"coalesce({name}, 0D)" for name in VECTOR_COLUMNS)
    return vectors_df.selectExpr("subreddit", f"array({elements_sql}) AS raw")


def with_scaled_vector(points_df: DataFrame) -> DataFrame:
    """Add the `scaled` vector. The input is read twice, so it should be materialised."""
    return points_df.withColumn(
        "scaled", Scaling.fit_vectors(points_df, "raw", VECTOR_COLUMNS).of_vector("raw")
    )


def standardize_vectors(vectors_df: DataFrame) -> DataFrame:
    """Standardise each statistic in the vector table across all communities."""
    scaled_df = with_scaled_vector(materialize(assemble_raw_vectors(vectors_df)))
    return scaled_df.selectExpr(
        "subreddit",
        *(f"scaled[{axis}] AS {name}" for axis, name in enumerate(VECTOR_COLUMNS)),
    )


def with_clusters(points_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Left join the stored cluster assignments. Unassigned communities get an empty map."""
    joined_df = points_df.join(
        group_clusters_by_community(clusters_df), "subreddit", "left"
    )
    return joined_df.withColumn("clusters", F.coalesce("clusters", F.create_map()))


def explode_memberships(clustered_df: DataFrame) -> DataFrame:
    """Explode the `clusters` map into one row per point and assigned `k`, with its `cluster`."""
    return clustered_df.select(F.explode("clusters").alias("k", "cluster"), "*").drop(
        "clusters"
    )


def fill_missing_ks(
    scores_df: DataFrame, clusters_df: DataFrame, zero: list[str]
) -> DataFrame:
    """Ensure every stored k has a row, filling the columns in `zero` with 0 where it has no points."""
    return (
        clusters_df.select("k")
        .distinct()
        .join(scores_df, "k", "left")
        .fillna(0, subset=zero)
    )


def _explode_coordinates(clustered_df: DataFrame) -> DataFrame:
    return explode_memberships(clustered_df).select(
        "k", "cluster", F.posexplode("scaled").alias("axis", "value")
    )


def inertia(clustered_df: DataFrame) -> DataFrame:
    """Compute the sum of squared distances from points to their cluster centres for each k."""
    axis_stats_df = (
        _explode_coordinates(clustered_df)
        .groupBy("k", "cluster", "axis")
        .agg(F.count("*").alias("points"), F.var_pop("value").alias("variance"))
    )
    is_first_axis = F.col("axis") == 0
    return axis_stats_df.groupBy("k").agg(
        F.sum(F.when(is_first_axis, F.col("points"))).alias("points"),
        F.count_if(is_first_axis).cast("int").alias("clusters"),
        F.sum(F.col("points") * F.col("variance")).alias("inertia"),
    )


def collect_cluster_centres(clustered_df: DataFrame) -> list[Row]:
    """Collect a sorted list of (`k`, `cluster`, `centre`) rows, one per non-empty cluster."""
    axis_means_df = (
        _explode_coordinates(clustered_df)
        .groupBy("k", "cluster", "axis")
        .agg(F.avg("value").alias("mean"))
    )
    centre = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    centres_df = axis_means_df.groupBy("k", "cluster").agg(centre.alias("centre"))
    return sorted(collect_summary(centres_df, "clusters", MAX_CLUSTERS))


def _broadcast_centres(clustered_df: DataFrame) -> DataFrame:
    return F.broadcast(
        create_small_dataframe(
            clustered_df.sparkSession,
            collect_cluster_centres(clustered_df),
            _CENTRES_SCHEMA,
        )
    )


def _distance_to_centre() -> Column:
    squared_diffs = F.zip_with(
        "scaled", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def compute_centre_distances(clustered_df: DataFrame) -> DataFrame:
    """Compute each point's Euclidean distance to its cluster centre for every k."""
    joined_df = explode_memberships(clustered_df).join(
        _broadcast_centres(clustered_df), ["k", "cluster"]
    )
    return joined_df.select(
        "k", "cluster", "subreddit", _distance_to_centre().alias("distance")
    )


def get_nearest_members(clustered_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the n communities in each cluster that are nearest to its centre."""
    distances_df = compute_centre_distances(clustered_df).withColumn(
        "distance", F.round("distance", DISTANCE_DECIMALS)
    )
    nearest_df = get_top_n_per_group(
        distances_df, ["k", "cluster"], ["distance", "subreddit"], n
    )
    return nearest_df.select("k", "cluster", "rank", "subreddit", "distance")


def assign_new_points(clustered_df: DataFrame) -> DataFrame:
    """Assign points to the nearest existing cluster for each unassigned k, without updating the centres."""
    centres = collect_cluster_centres(clustered_df)
    ks = F.lit(sorted({row.k for row in centres})).cast("array<int>")
    unassigned_df = clustered_df.withColumn(
        "k", F.explode(F.array_except(ks, F.map_keys("clusters")))
    )
    centres_df = create_small_dataframe(
        clustered_df.sparkSession, centres, _CENTRES_SCHEMA
    )
    candidate = F.struct(
        F.round(_distance_to_centre(), DISTANCE_DECIMALS).alias("distance"), "cluster"
    )
    nearest_df = (
        unassigned_df.join(F.broadcast(centres_df), "k")
        .groupBy("k", "subreddit")
        .agg(F.min(candidate).alias("best"))
    )
    return nearest_df.select("k", "subreddit", "best.cluster", "best.distance")
