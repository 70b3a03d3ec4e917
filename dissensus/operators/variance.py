"""Nested analysis of variance (ANOVA): how much comment feature variance communities and their clusters explain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES
from dissensus.functions.moments import snap_to_zero
from dissensus.operators.joins import with_group_aggregates
from dissensus.sources.scratch import materialize

VARIANCE_COMPONENTS = ("between_clusters", "between_communities", "within_communities")


def _compute_community_moments(features: DataFrame) -> DataFrame:
    def build_moments(name: str) -> Column:
        value = f"DOUBLE({name})"
        return F.expr(
            f"struct('{name}' AS feature, avg({value}) AS mean, count(*) * var_pop({value}) AS squares, "
            f"min({value}) AS low, max({value}) AS high)"
        )

    return features.groupBy("subreddit").agg(
        F.count("*").alias("n"), F.array(*map(build_moments, FEATURES)).alias("moments")
    )


def decompose_variance(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the proportion of variance in each of the `VARIANCE_COMPONENTS`, and `community_f`, per k and feature.

    All comments in clustered communities are weighted equally. The proportions are null for a constant feature.
    The F statistic tests whether community means differ, and is null when there are no degrees of freedom or no
    within-community variance. Comments are aggregated to per-community moments before the join with clusters, and
    each sum of squares is centred on its own mean to avoid loss of precision.
    """
    members = _compute_community_moments(features).join(
        clusters.select("subreddit", "k", "cluster"), "subreddit"
    )
    communities = materialize(members).select("*", F.inline("moments")).drop("moments")
    group_keys = ["k", "feature", "cluster"]
    cluster_mean = F.expr("sum(n * mean) / sum(n) AS centre")
    cluster_stats = (
        with_group_aggregates(
            communities, group_keys, cluster_mean, spread_by="subreddit"
        )
        .groupBy(*group_keys)
        .agg(
            cluster_mean,
            F.sum("n").alias("n"),
            F.count("*").alias("communities"),
            F.expr("sum(n * pow(mean - centre, 2)) AS between_communities"),
            F.sum("squares").alias("within_communities"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    feature_window = Window.partitionBy("k", "feature")
    grand_mean = F.sum(F.col("n") * F.col("centre")).over(feature_window) / F.sum(
        "n"
    ).over(feature_window)
    cluster_stats = cluster_stats.withColumn(
        "between_clusters", F.col("n") * (F.col("centre") - grand_mean) ** 2
    )

    total_sum_of_squares = F.when(
        F.min("low") < F.max("high"), sum(map(F.sum, VARIANCE_COMPONENTS))
    )
    proportions = cluster_stats.groupBy("k", "feature").agg(
        F.sum("n").alias("examples"),
        F.sum("communities").alias("communities"),
        *(
            snap_to_zero(F.try_divide(F.sum(component), total_sum_of_squares)).alias(
                component
            )
            for component in VARIANCE_COMPONENTS
        ),
    )
    mean_square_between = (
        "try_divide(between_clusters + between_communities, communities - 1)"
    )
    mean_square_within = "try_divide(within_communities, examples - communities)"
    return proportions.withColumn(
        "community_f",
        F.expr(f"try_divide({mean_square_between}, {mean_square_within})"),
    )
