"""Summaries of stored clusterings: sizes, members, distinguishing features and transitions across k.

Comments are always aggregated to one row per community before being joined to the clusters, so large
communities do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.defaults import PREDICTORS, STUDY_KS
from dissensus.functions.labels import mask_counts
from dissensus.operators import features
from dissensus.operators.labelling import filter_by_ks
from dissensus.operators.ranking import get_top_n_per_group
from dissensus.sources.scratch import materialize
from dissensus.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# A feature is considered weak for a cluster when its absolute z-score is below this threshold.
WEAK_Z_THRESHOLD = 0.1


def _comments_per_community(comments: DataFrame) -> DataFrame:
    return comments.groupBy("subreddit").agg(F.count("*").alias("comments"))


def sizes(comments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count the communities and comments in each cluster."""
    joined = clusters.join(_comments_per_community(comments), "subreddit", "left")
    counts = joined.groupBy("k", "cluster").agg(
        F.count("*").alias("communities"),
        F.zeroifnull(F.sum("comments")).alias("comments"),
    )
    share = F.col("communities") / F.sum("communities").over(Window.partitionBy("k"))
    return counts.select(
        "k", "cluster", "communities", share.alias("share"), "comments"
    )


def coverage(comments: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each k, count unassigned communities and comments, and stale labels with no matching community."""
    comment_counts = materialize(_comments_per_community(comments))
    totals = comment_counts.agg(
        F.struct(
            F.count("subreddit").alias("named"), F.sum("comments").alias("comments")
        )
    )
    per_k = (
        clusters.join(comment_counts, "subreddit", "left")
        .groupBy("k")
        .agg(
            F.count("*").alias("labelled"),
            F.count("comments").alias("matched"),
            F.zeroifnull(F.sum("comments")).alias("assigned"),
        )
    )
    num_communities = F.col("totals.named")
    return per_k.withColumn("totals", totals.scalar()).select(
        "k",
        num_communities.alias("communities"),
        "labelled",
        (num_communities - F.col("matched")).alias("missing"),
        (F.col("labelled") - F.col("matched")).alias("stale"),
        (F.zeroifnull("totals.comments") - F.col("assigned")).alias(
            "unassigned_comments"
        ),
        (num_communities == F.col("labelled")).alias("counts_match"),
    )


def get_active_members(
    comments: DataFrame, clusters: DataFrame, ks: Sequence[int] = STUDY_KS
) -> DataFrame:
    """Return the cluster assignments of communities that have comments."""
    return filter_by_ks(clusters, ks).join(
        comments.select("subreddit").distinct(), "subreddit", "left_semi"
    )


def member_preview(members: DataFrame, n: int = 25) -> DataFrame:
    """Return the first n members of each cluster by name, with a count of the remaining members."""
    top_members = get_top_n_per_group(
        members, ["k", "cluster"], ["subreddit"], n, rank="position"
    )
    totals = members.groupBy("k", "cluster").agg(F.count("*").alias("members"))
    remaining = F.greatest(F.col("members") - n, F.lit(0))
    return top_members.join(totals, ["k", "cluster"]).select(
        "k", "cluster", "position", "subreddit", "members", remaining.alias("remaining")
    )


def compute_predictor_moments(
    comments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `moments` per group: the count, sum, sum of squares, minimum and maximum of each predictor."""

    def build_moments(name: str) -> Column:
        value = f"DOUBLE({name})"
        return F.expr(
            f"struct('{name}' AS feature, count(*) AS comments, sum({value}) AS total,"
            f" sum({value} * {value}) AS squares, min({value}) AS least, max({value}) AS most)"
        )

    return comments.groupBy(*group_cols).agg(
        F.array(*map(build_moments, PREDICTORS)).alias("moments")
    )


def compute_labelled_moments(
    comments: DataFrame, clusters: DataFrame, ks: Sequence[int] = STUDY_KS
) -> DataFrame:
    """Return the predictor moments and `cluster` (null if unassigned) for each k and community."""
    communities = compute_predictor_moments(comments, ["subreddit"]).withColumn(
        "k", F.explode(F.lit(sorted(set(ks))))
    )
    return communities.join(filter_by_ks(clusters, ks), ["subreddit", "k"], "left")


def compute_cluster_z_scores(labelled_moments: DataFrame) -> DataFrame:
    """Compute each cluster's predictor means and their z-scores relative to all comments."""
    agg_funcs = {
        "comments": F.sum,
        "total": F.sum,
        "squares": F.sum,
        "least": F.min,
        "most": F.max,
    }
    per_cluster = (
        labelled_moments.select("k", "cluster", F.inline("moments"))
        .groupBy("k", "cluster", "feature")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )

    # Unassigned comments count towards the overall statistics, so they are filtered out only at the end.
    overall = {
        name: agg_func(name).over(Window.partitionBy("k", "feature"))
        for name, agg_func in agg_funcs.items()
    }
    mean = overall["total"] / overall["comments"]
    sum_sq_deviations = F.when(
        overall["least"] < overall["most"], overall["squares"] - mean * overall["total"]
    )
    stats = per_cluster.select(
        "k",
        "cluster",
        "feature",
        "comments",
        (F.col("total") / F.col("comments")).alias("centroid"),
        mean.alias("overall_mean"),
        F.sqrt(
            F.try_divide(
                F.greatest(sum_sq_deviations, F.lit(0.0)), overall["comments"] - 1
            )
        ).alias("overall_std"),
    )
    z = F.try_divide(F.col("centroid") - F.col("overall_mean"), "overall_std")
    return stats.filter(F.col("cluster").isNotNull()).withColumns(
        {"z": z, "weak": F.abs(z) < WEAK_Z_THRESHOLD}
    )


def compute_emotion_profile(
    annotations: DataFrame,
    clusters: DataFrame,
    ks: Sequence[int] = STUDY_KS,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Compute the share of each cluster's comments labelled with each emotion, and its lift over all clusters."""
    emotions = taxonomy.emotions
    comments = features.merge_aggregates_by_comment(
        features.aggregate_annotations(
            annotations, features.BY_COMMENT_COMMUNITY, taxonomy
        ),
        taxonomy,
    )
    emotion_counts = F.map_values(mask_counts("any_mask", taxonomy)).alias("showing")
    communities = comments.groupBy("subreddit").agg(
        F.count("*").alias("_rows"), emotion_counts
    )
    totals = F.expr(
        f"array({', '.join(f'sum(showing[{index}])' for index in range(len(emotions)))})"
    )
    counts = (
        communities.join(filter_by_ks(clusters, ks), "subreddit")
        .groupBy("k", "cluster")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.map_from_arrays(F.lit(list(emotions)), totals).alias("showing"),
        )
        .select(
            "k", "cluster", "_rows", F.explode("showing").alias("emotion", "comments")
        )
    )
    emotion_window = Window.partitionBy("k", "emotion")
    share = F.col("comments") / F.col("_rows")
    overall_share = F.sum("comments").over(emotion_window) / F.sum("_rows").over(
        emotion_window
    )
    return counts.select(
        "k",
        "cluster",
        "emotion",
        "comments",
        share.alias("share"),
        F.try_divide(share, overall_share).alias("lift"),
    )


def count_cluster_transitions(clusters: DataFrame) -> DataFrame:
    """Count the communities that move from each cluster at k to each cluster at k + 1."""
    community_window = Window.partitionBy("subreddit").orderBy("k")
    transitions = clusters.select(
        F.col("k").alias("k_from"),
        F.lead("k").over(community_window).alias("k_to"),
        F.col("cluster").alias("cluster_from"),
        F.lead("cluster").over(community_window).alias("cluster_to"),
    ).filter(F.col("k_to") - 1 == F.col("k_from"))
    counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("communities")
    )
    source_total = F.sum("communities").over(
        Window.partitionBy("k_from", "cluster_from")
    )
    return counts.withColumn("share", F.col("communities") / source_total)


def match_clusters_by_overlap(clusters: DataFrame) -> DataFrame:
    """Match clusters at consecutive ks by mutual best overlap. Unmatched clusters get a null counterpart."""

    def is_best_match(cluster_col: str, candidate_col: str) -> Column:
        overlap_window = Window.partitionBy("k_from", cluster_col).orderBy(
            F.desc("communities"), candidate_col
        )
        return F.row_number().over(overlap_window) == 1

    is_mutual_match = is_best_match("cluster_from", "cluster_to") & is_best_match(
        "cluster_to", "cluster_from"
    )
    pair = F.struct("cluster_from", "cluster_to", F.col("communities").alias("overlap"))
    pairs = (
        count_cluster_transitions(clusters)
        .repartition("k_from")
        .withColumn("pair", F.when(is_mutual_match, pair))
        .groupBy("k_from")
        .agg(F.collect_list("pair").alias("pairs"))
    )

    cluster_ids = clusters.groupBy("k").agg(F.collect_set("cluster").alias("numbers"))
    source_ids = cluster_ids.toDF("k_from", "before")
    target_ids = cluster_ids.toDF("k_to", "after")
    consecutive_ks = source_ids.join(
        target_ids, F.col("k_from").cast("long") + 1 == F.col("k_to")
    )
    paired = consecutive_ks.join(pairs, "k_from", "left").withColumn(
        "pairs", F.coalesce("pairs", F.array())
    )

    def build_unmatched(cluster_from: Column, cluster_to: Column) -> Column:
        overlap = F.lit(0).cast("long").alias("overlap")
        return F.struct(
            cluster_from.alias("cluster_from"), cluster_to.alias("cluster_to"), overlap
        )

    null_id = F.lit(None).cast("int")
    unmatched_from = F.transform(
        F.array_except("before", "pairs.cluster_from"),
        lambda x: build_unmatched(x, null_id),
    )
    unmatched_to = F.transform(
        F.array_except("after", "pairs.cluster_to"),
        lambda x: build_unmatched(null_id, x),
    )
    return paired.select(
        "k_from", "k_to", F.inline(F.concat("pairs", unmatched_from, unmatched_to))
    )
