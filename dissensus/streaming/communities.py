"""Incrementally maintained per-community means of comment scores.

Spark can't chain aggregations in update mode, because the downstream one would count a comment again
each time it changed. Instead, each batch retracts the old scores of the affected comments and adds
their new ones. Totals use fixed-point decimals so that retractions accumulate no rounding error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dissensus.operators import features
from dissensus.operators.communities import DISAGREEMENT_MEAN_COLUMNS
from dissensus.sources.output import Output
from dissensus.sources.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    AGGREGATE_TYPES,
    build_schema,
)
from dissensus.sources.scratch import materialize
from dissensus.streaming.runner import run_stream, open_sink_table

_FIXED_POINT = DecimalType(38, 18)
_TOTAL_COLUMNS = {
    f"total_{feature}": feature for feature in DISAGREEMENT_MEAN_COLUMNS.values()
}
_COMMENT_STATE_SCHEMA = build_schema(
    comment_id=STRING, subreddit=STRING, **AGGREGATE_TYPES
)
_COMMUNITY_SCHEMA = build_schema(
    subreddit=STRING,
    comments=BIGINT,
    **dict.fromkeys(DISAGREEMENT_MEAN_COLUMNS, DOUBLE),
    **dict.fromkeys(_TOTAL_COLUMNS, _FIXED_POINT),
)


def _compute_community_deltas(comment_state_df: DataFrame, sign: int) -> DataFrame:
    """Return each comment's signed contribution to the totals of every community it appears in."""
    scored_df = features.with_features(
        features.merge_aggregates_by_comment(comment_state_df)
    )
    delta_cols = (
        (sign * F.col(feature)).cast(_FIXED_POINT).alias(name)
        for name, feature in _TOTAL_COLUMNS.items()
    )
    return scored_df.filter(F.col("subreddit").isNotNull()).select(
        "subreddit", F.lit(sign).alias("comments"), *delta_cols
    )


def _aggregate_community_totals(partials_df: DataFrame) -> DataFrame:
    totals_df = partials_df.groupBy("subreddit").agg(
        *(F.sum(name).alias(name) for name in ("comments", *_TOTAL_COLUMNS))
    )
    return totals_df.withColumns(
        {
            mean: F.col(total).cast("double") / F.col("comments")
            for mean, total in zip(DISAGREEMENT_MEAN_COLUMNS, _TOTAL_COLUMNS)
        }
    )


def community_disagreement(
    annotations: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Incrementally update each community's mean disagreement, entropy and valence mixing."""
    state_table = open_sink_table(
        output,
        "comment_sightings",
        _COMMENT_STATE_SCHEMA,
        features.BY_COMMENT_COMMUNITY,
    )
    community_table = open_sink_table(
        output, "community_disagreement", _COMMUNITY_SCHEMA, ["subreddit"]
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in state_table.deliveries:
            return
        new_state_df = materialize(
            features.aggregate_packed_annotations(
                batch_df, features.BY_COMMENT_COMMUNITY
            )
        )
        partials_df = _compute_community_deltas(new_state_df, +1)
        if state_table.version:
            old_state_df = materialize(
                state_table.read(new_state_df.select("comment_id"))
            )
            new_state_df = materialize(
                old_state_df.unionByName(new_state_df)
                .groupBy(*features.BY_COMMENT_COMMUNITY)
                .agg(*features.build_merge_aggregates())
            )
            old_totals_df = community_table.read(
                new_state_df.select("subreddit").distinct()
            ).drop(*DISAGREEMENT_MEAN_COLUMNS)
            partials_df = old_totals_df.unionByName(
                _compute_community_deltas(old_state_df, -1)
            ).unionByName(_compute_community_deltas(new_state_df, +1))
        # Commit the comment state last so that a replay retracts the same old scores.
        community_table.apply(batch_id, _aggregate_community_totals(partials_df))
        state_table.apply(batch_id, new_state_df)

    # Spark can't prune columns from inside foreachBatch, so select the required ones up front.
    packed_df = features.verdicts(annotations).select(
        *features.BY_COMMENT_COMMUNITY, "chosen", "example_very_unclear"
    )
    return run_stream(packed_df, community_table, process_batch, every).drop(
        *_TOTAL_COLUMNS
    )
