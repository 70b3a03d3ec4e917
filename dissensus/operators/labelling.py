"""Label comments with their community's cluster assignments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.operators.joins import can_broadcast, lookup_join
from dissensus.session import collect_summary


def filter_by_ks(df: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return the rows whose cluster count `k` is in `ks`."""
    return df.filter(F.col("k").isin(list(ks)))


def get_distinct_ks(df: DataFrame) -> list[int]:
    """Return the distinct values of `k` in ascending order."""
    return sorted(
        k for (k,) in collect_summary(df.select("k").distinct(), "values of k")
    )


def group_clusters_by_community(clusters: DataFrame) -> DataFrame:
    """Return one row per community, with a `clusters` map from k to cluster ID."""
    entries = F.collect_list(F.struct("k", "cluster"))
    return clusters.groupBy("subreddit").agg(
        F.map_from_entries(entries).alias("clusters")
    )


def label_comments(
    comments: DataFrame, clusters: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Return one row per comment and k with the community's `cluster`, or null if it is unassigned.

    Comments are joined once to a map of their community's clusters before being exploded by k.
    """
    assignments_df = filter_by_ks(clusters, ks).select("subreddit", "k", "cluster")
    lookup_df = group_clusters_by_community(assignments_df)
    joined_df = lookup_join(
        comments,
        lookup_df,
        "subreddit",
        "left",
        spread_by="comment_id",
        small=can_broadcast(assignments_df),
    )
    exploded_df = joined_df.withColumn(
        "k", F.explode(F.lit(sorted(set(ks))).cast("array<int>"))
    )
    return exploded_df.select(
        "k", *comments.columns, F.try_element_at("clusters", "k").alias("cluster")
    )


def examples(comments: DataFrame, clusters: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return the labelled comments that have a cluster assignment."""
    return label_comments(comments, clusters, ks).filter(F.col("cluster").isNotNull())


def get_unassigned_comments(
    comments: DataFrame, clusters: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Return the comments that have no cluster assignment, per k."""
    unassigned_df = label_comments(comments, clusters, ks).filter(
        F.col("cluster").isNull()
    )
    return unassigned_df.select("k", "comment_id", "subreddit")


def extract_cluster_members(labelled_df: DataFrame) -> DataFrame:
    """Derive each community's cluster assignment and comment count from labelled comments."""
    assigned_df = labelled_df.filter(F.col("cluster").isNotNull())
    return assigned_df.groupBy("k", "cluster", "subreddit").agg(
        F.count("*").alias("comments")
    )
