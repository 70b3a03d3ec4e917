"""Community-level aggregations of comment features and emotion votes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from dissensus.defaults import FEATURES, STATISTICS
from dissensus.functions.entropy import shannon_entropy
from dissensus.functions.labels import quoted, vote_counts
from dissensus.functions.moments import stable_mean, stable_std
from dissensus.functions.text import snippet
from dissensus.operators.joins import semi_join
from dissensus.operators.lookup import first_non_null
from dissensus.operators.ranking import get_top_n_per_group, get_top_n
from dissensus.sources.scratch import materialize
from dissensus.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# Maps each disagreement summary column to the feature it averages.
DISAGREEMENT_MEAN_COLUMNS = {
    "mean_disagreement": "annotator_disagreement_score",
    "mean_entropy": "emotional_entropy",
    "mean_valence_mixing": "valence_mixing",
}
RANKING_DECIMALS = 9


def _drop_null_communities(df: DataFrame) -> DataFrame:
    return df.filter(F.col("subreddit").isNotNull())


def cast_booleans_to_numeric(df: DataFrame) -> DataFrame:
    """Cast every boolean column to an integer (0 or 1)."""
    boolean_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    return df.withColumns({name: F.col(name).cast("int") for name in boolean_cols})


def _compute_feature_statistics(combination_counts: DataFrame) -> DataFrame:
    """Compute count-weighted statistics per community and feature index."""
    group_cols = ["subreddit", "feature"]
    values = combination_counts.select(
        "subreddit", "count", F.posexplode(F.array(*FEATURES)).alias("feature", "value")
    )
    value_counts = values.groupBy(*group_cols, "value").agg(
        F.sum("count").alias("count")
    )

    window = Window.partitionBy(*group_cols).orderBy("value")
    cumulative_counts = value_counts.withColumns(
        {
            "reached": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    median_sql = "(min(IF(2 * reached >= total, value, NULL)) + min(IF(2 * reached > total, value, NULL))) / 2"
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("comments"),
        stable_mean("value", "count").alias("mean"),
        stable_std("value", "count", sample=True).alias("std"),
        F.expr(median_sql).alias("median"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def community_vectors(features: DataFrame) -> DataFrame:
    """Compute each feature's mean, sample standard deviation, exact median, min and max per community.

    Features have low cardinality, so comments are pre-aggregated into counts per combination of values.
    This distributes a large community across many tasks. The small result is then shuffled once,
    and the median is derived from cumulative counts without buffering values in memory.
    """
    combination_counts = (
        cast_booleans_to_numeric(_drop_null_communities(features))
        .groupBy("subreddit", *FEATURES)
        .count()
    )
    pivot_exprs = (
        F.expr(
            f"max(IF(feature = {index}, {statistic}, NULL)) AS {feature}_{statistic}"
        )
        for index, feature in enumerate(FEATURES)
        for statistic in STATISTICS
    )
    statistics = _compute_feature_statistics(
        combination_counts.repartition("subreddit")
    )
    return statistics.groupBy("subreddit").agg(
        *pivot_exprs, F.max("comments").alias("comment_count")
    )


def estimate_medians(features: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median per community and feature using a fixed-size quantile sketch."""
    accuracy = round(1 / rank_error)
    medians = (
        F.percentile_approx(F.col(name).cast("double"), 0.5, accuracy).alias(name)
        for name in FEATURES
    )
    wide_df = (
        _drop_null_communities(features)
        .groupBy("subreddit")
        .agg(F.count("*").alias("comments"), *medians)
    )
    long_df = wide_df.unpivot(
        ["subreddit", "comments"], list(FEATURES), "feature", "median"
    )
    return long_df.select("subreddit", "feature", "comments", "median")


def estimate_distinct_counts(
    annotations: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Return each community's row count and HyperLogLog estimates of its distinct comments, raters and texts."""
    source_cols = {"comments": "id", "raters": "rater_id", "texts": "text"}
    # Hashes are cheaper to sort than text. Hashing also keeps empty strings, which the sketch would ignore.
    hashes = (
        F.when(F.col(source).isNotNull(), F.xxhash64(source)).alias(name)
        for name, source in source_cols.items()
    )

    def estimate_cardinality(name: str) -> Column:
        sketch = F.hll_sketch_agg(name, precision_bits)
        # Union the sketch with itself to make the estimate independent of row order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)

    hashed = _drop_null_communities(annotations).select("subreddit", *hashes)
    return hashed.groupBy("subreddit").agg(
        F.count("*").alias("row_count"), *map(estimate_cardinality, source_cols)
    )


def vote_entropy(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compute the Shannon entropy of each community's vote distribution over emotions."""
    vote_cols = [F.col(quoted(name)) for name in taxonomy.emotions]
    community_votes = (
        _drop_null_communities(annotations)
        .groupBy("subreddit")
        .agg(*vote_counts(taxonomy.emotions))
    )
    return community_votes.select(
        "subreddit",
        sum(vote_cols).alias("votes"),
        F.size(F.array_remove(F.array(*vote_cols), 0)).alias("emotions_used"),
        shannon_entropy(vote_cols).alias("vote_entropy"),
    )


def get_most_disputed_communities(features: DataFrame, n: int = 15) -> DataFrame:
    """Return the n communities with the highest mean disagreement."""
    means = (
        F.avg(feature).alias(name)
        for name, feature in DISAGREEMENT_MEAN_COLUMNS.items()
    )
    summary = (
        _drop_null_communities(features)
        .groupBy("subreddit")
        .agg(F.count("*").alias("comments"), *means)
    )
    return get_top_n(
        summary, [F.round("mean_disagreement", RANKING_DECIMALS).desc(), "subreddit"], n
    )


def get_most_disputed_comments(
    features: DataFrame, annotations: DataFrame, n: int = 5
) -> DataFrame:
    """Return the n most disputed comments per community, each with a text snippet."""
    score_cols = ["annotator_disagreement_score", "valence_mixing"]
    order_by = [*(F.desc(name) for name in score_cols), "comment_id"]
    top_comments = materialize(
        get_top_n_per_group(
            _drop_null_communities(features), ["subreddit"], order_by, n
        )
    )
    texts = annotations.select(F.col("id").alias("comment_id"), "seq", "text")
    matched_texts = semi_join(texts, top_comments.select("comment_id"), spread_by="seq")
    snippets = matched_texts.groupBy("comment_id").agg(
        first_non_null(snippet(F.col("text"))).alias("snippet")
    )
    return top_comments.join(snippets, "comment_id", "left").select(
        "subreddit", "rank", "comment_id", *score_cols, "snippet"
    )
