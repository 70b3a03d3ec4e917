"""Jobs that build per-comment tables from annotations."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES, STUDY_KS
from dissensus.operators import features, lookup, profile
from dissensus.plans.reporting import observed, report
from dissensus.session import run_concurrently, create_small_dataframe
from dissensus.sources.output import Output
from dissensus.sources.schemas import (
    FEATURE_STAGE_SCHEMAS,
    FEATURE_TYPES,
    INT,
    STRING,
    AGGREGATE_TYPES,
    build_schema,
)
from dissensus.sources.scratch import materialize
from dissensus.sources.upserts import UpsertTable
from dissensus.taxonomy import DEFAULT_TAXONOMY, Taxonomy

log = logging.getLogger(__name__)

_MERGED_FEATURES_SCHEMA = build_schema(
    comment_id=STRING,
    **FEATURE_TYPES,
    **AGGREGATE_TYPES,
    first_delivery=INT,
    last_delivery=INT
)


def _store_and_count(name: str, df: DataFrame, output: Output) -> DataFrame:
    observed_df, observation = observed(df)
    stored_df = output.store(name, observed_df)
    log.info("Wrote %d rows to %s", observation.get["rows"], output.path(name))
    return stored_df


def _run_stage(
    name: str,
    annotations: DataFrame,
    output: Output,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    stage_df = features.compute_comment_features(annotations, taxonomy).select(
        *FEATURE_STAGE_SCHEMAS[name].names
    )
    return _store_and_count(name, stage_df, output)


def label_counts(annotations: DataFrame, output: Output) -> DataFrame:
    """Write each comment's emotion count and how often raters flagged it as unclear."""
    stored_df = _run_stage(
        "comment_label_counts",
        annotations,
        output,
        features.infer_taxonomy(annotations),
    )
    summary_df = profile.describe(
        profile.value_counts(stored_df, ["multi_label_count"])
    )
    report(log, "Emotions per comment", summary_df, output, "label_count_summary")
    return stored_df


def disagreement(annotations: DataFrame, output: Output) -> DataFrame:
    """Write the fraction of emotions on which each comment's raters disagree."""
    return _run_stage("comment_disagreement", annotations, output)


def entropy_valence(annotations: DataFrame, output: Output) -> DataFrame:
    """Write each comment's emotional entropy and valence mixing."""
    return _run_stage("comment_entropy_valence", annotations, output)


def comment_features(
    annotations: DataFrame, output: Output, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Write all six features and the community of each comment, computed in a single scan."""
    return _store_and_count(
        "comment_features", features.comment_features(annotations, taxonomy), output
    )


def integrate(
    annotations: DataFrame, stage_output: Output, output: Output
) -> DataFrame:
    """Merge the three stage tables and write the feature table. A comment may be missing from any stage table."""
    stage_dfs = [
        stage_output.load(name, schema)
        for name, schema in FEATURE_STAGE_SCHEMAS.items()
    ]
    merged_df = features.merge_stage_tables(
        stage_dfs, features.get_comment_communities(annotations)
    )
    return _store_and_count("comment_features", merged_df, output)


def text_lookup(
    annotations: DataFrame,
    holdout: DataFrame,
    output: Output,
    ks: Sequence[int] = STUDY_KS,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Write the text, community and first three annotations of every holdout comment."""
    holdout_ids_df = materialize(lookup.get_holdout_ids(holdout, ks))
    lookup_df = lookup.build_rater_lookup(
        materialize(lookup.held_out(annotations, holdout_ids_df, taxonomy)), taxonomy
    )
    lookup_df, observation = observed(
        lookup_df, F.zeroifnull(F.sum("row_count")).alias("verdicts")
    )
    stored_df = output.store("holdout_text_lookup", lookup_df.drop("row_count"))
    metrics = [
        (holdout_ids_df.count(), observation.get["verdicts"], observation.get["rows"])
    ]
    summary_df = create_small_dataframe(
        output.spark,
        metrics,
        "wanted_ids bigint, matching_rows bigint, found_comments bigint",
    )
    report(
        log,
        "How many of the wanted comments were found",
        summary_df,
        output,
        "lookup_summary",
    )
    return stored_df


def store_features_and_lookup(
    export_df: DataFrame,
    holdout: DataFrame,
    categories: Mapping[str, Sequence[str]],
    output: Output,
) -> DataFrame:
    """Write the feature table and the holdout lookup, inferring the label columns from the export.

    `categories` maps each category to its labels and replaces the valence groups. Returns one row per
    comment with the label-dependent features and, for holdout comments, the first annotations.
    """
    taxonomy = features.infer_taxonomy(export_df, categories)
    features_df, lookup_df = run_concurrently(
        output.spark,
        [
            partial(comment_features, export_df, output, taxonomy),
            partial(text_lookup, export_df, holdout, output, taxonomy=taxonomy),
        ],
    )
    comments_df = features_df.drop(
        "subreddit", "example_very_unclear", "unclear_fraction"
    ).dropDuplicates(["comment_id"])
    return comments_df.join(
        lookup_df.select("comment_id", *lookup.SLOTS), "comment_id", "left"
    )


def merge_delivery(
    annotations: DataFrame, delivery_id: str, output: Output
) -> DataFrame:
    """Idempotently upsert a delivery (a named batch of annotations) into the feature table.

    The table stores per-comment aggregates, so earlier deliveries are never reread. It is returned
    with a `change` column: whether the latest delivery 'inserted', 'updated' or 'kept' the comment.
    """
    table = UpsertTable(
        output.spark,
        output.path("merged_features"),
        _MERGED_FEATURES_SCHEMA,
        features.BY_COMMENT,
    )
    if delivery_id in table.deliveries:
        log.info("Delivery %s has been merged before", delivery_id)
    else:
        next_version = F.lit(table.version + 1)
        aggregates_df = features.aggregate_annotations(annotations).withColumn(
            "first_delivery", next_version
        )
        if table.version:
            aggregates_df = materialize(aggregates_df)
            existing_df = table.read(aggregates_df.select("comment_id")).select(
                *aggregates_df.columns
            )
            aggregates_df = (
                existing_df.union(aggregates_df)
                .groupBy("comment_id")
                .agg(
                    *features.build_merge_aggregates(),
                    F.min("first_delivery").alias("first_delivery")
                )
            )
        table.apply(
            delivery_id,
            features.with_features(aggregates_df).withColumn(
                "last_delivery", next_version
            ),
        )
        log.info("Merged delivery %s into %s", delivery_id, table.path)
    change_type = (
        F.when(F.col("first_delivery") == table.version, "inserted")
        .when(F.col("last_delivery") == table.version, "updated")
        .otherwise("kept")
    )
    return table.read().select(
        "comment_id", *FEATURES, "row_count", change_type.alias("change")
    )
