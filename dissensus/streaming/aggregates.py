"""Streaming aggregations backed by Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES
from dissensus.functions.labels import vote_counts
from dissensus.operators import features
from dissensus.operators.classifiers import Classifier
from dissensus.sources.output import Output
from dissensus.streaming.runner import open_sink_table, upsert_updates
from dissensus.taxonomy import DEFAULT_TAXONOMY


def _upsert_stream(
    stream_df: DataFrame,
    name: str,
    key_cols: Sequence[str],
    output: Output,
    every: str | None,
) -> DataFrame:
    return upsert_updates(
        stream_df, open_sink_table(output, name, stream_df.schema, key_cols), every
    )


def _aggregate_comment_features(annotations: DataFrame) -> DataFrame:
    return features.with_features(features.aggregate_annotations(annotations)).select(
        "comment_id", "row_count", *FEATURES
    )


def comment_features(
    annotations: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Incrementally update each comment's features. The state holds four aggregate values per comment."""
    return _upsert_stream(
        _aggregate_comment_features(annotations),
        "live_features",
        features.BY_COMMENT,
        output,
        every,
    )


def comment_scores(
    annotations: DataFrame,
    classifier: Classifier,
    output: Output,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each comment's predicted cluster. Only changed comments are rescored."""
    scored_df = classifier.predict(_aggregate_comment_features(annotations)).drop(
        *FEATURES
    )
    return _upsert_stream(scored_df, "live_scores", features.BY_COMMENT, output, every)


def daily_votes(
    annotations: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Incrementally update vote counts by label and comment creation date."""
    labels = list(DEFAULT_TAXONOMY.labels)
    daily_counts_df = (
        annotations.filter(F.col("created_utc").isNotNull())
        .groupBy(F.col("created_utc").cast("date").alias("created_day"))
        .agg(F.count("*").alias("row_count"), *vote_counts(labels))
    )
    votes_df = daily_counts_df.unpivot(
        ["created_day", "row_count"], labels, "label", "votes"
    ).select(
        "created_day",
        "label",
        "votes",
        "row_count",
        (F.col("votes") / F.col("row_count")).alias("share"),
    )
    return _upsert_stream(
        votes_df, "daily_label_votes", ["created_day", "label"], output, every
    )
