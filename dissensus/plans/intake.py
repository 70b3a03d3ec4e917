"""Jobs that ingest an annotation file, quarantine invalid rows and write the exploratory report."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.operators import profile
from dissensus.plans.reporting import observed
from dissensus.session import run_concurrently, create_small_dataframe
from dissensus.sources.output import Output
from dissensus.sources.scratch import materialize

log = logging.getLogger(__name__)

WORD_COUNT_BINS = 50


def ingest(annotations: DataFrame, output: Output) -> DataFrame:
    """Write valid rows to `accepted` and invalid rows, with their validation error, to `quarantine`."""
    validated_df = profile.with_validation_error(annotations)
    accepted_df, accepted_observation = observed(
        validated_df.filter(F.col("problem").isNull()).drop("problem")
    )
    quarantine_df, quarantine_observation = observed(
        validated_df.filter(F.col("problem").isNotNull())
    )
    store = output.parquet.store
    accepted_df, quarantine_df = run_concurrently(
        output.spark,
        [
            partial(store, "accepted", accepted_df),
            partial(store, "quarantine", quarantine_df),
        ],
    )
    log.info(
        "Accepted %d rows and quarantined %d",
        accepted_observation.get["rows"],
        quarantine_observation.get["rows"],
    )
    return accepted_df.unionByName(quarantine_df, allowMissingColumns=True)


def _store_length_tables(annotations: DataFrame, output: Output) -> int:
    """Write the text length statistics and word count histogram, and return the number of non-null texts."""
    counts_df = profile.value_counts(
        profile.compute_text_lengths(annotations), profile.LENGTH_COLUMNS
    )
    counts_df, observation = observed(counts_df, F.sum("count").alias("lengths"))
    counts_df = materialize(counts_df)
    output.store("describe_text_lengths", profile.describe(counts_df))
    output.store(
        "word_count_histogram",
        profile.build_histogram(counts_df, "word_len", WORD_COUNT_BINS),
    )
    return observation.get["lengths"] // len(profile.LENGTH_COLUMNS)


def _store_top_communities(annotations: DataFrame, output: Output) -> int:
    """Write the largest communities and return the total number of communities."""
    sizes_df, observation = observed(profile.compute_community_sizes(annotations))
    output.store(
        "top_communities", profile.get_largest_communities(materialize(sizes_df))
    )
    return observation.get["rows"]


def write_exploratory_report(annotations: DataFrame, output: Output) -> DataFrame:
    """Write every table of the exploratory report and return its overview metrics.

    The flag columns are scanned once and the text column twice. The expensive distinct counts (texts, comments
    and comment-rater pairs) are derived from metrics observed while the report tables are written.
    """

    def sum_or_zero(expression: str, alias: str) -> Column:
        return F.expr(f"coalesce(sum({expression}), 0) AS {alias}")

    duplicates_df, duplicates_observation = observed(
        profile.repeated_texts(annotations), sum_or_zero("row_count - 1", "copies")
    )
    raters_per_comment_df, raters_observation = observed(
        profile.raters_per_comment(annotations),
        sum_or_zero("comments", "comments"),
        sum_or_zero("comments * raters", "pairs"),
    )
    counts, text_count, community_count, rater_count, distinct_annotation_count, *_ = (
        run_concurrently(
            output.spark,
            [
                partial(profile.AnnotationCounts, annotations),
                partial(_store_length_tables, annotations, output),
                partial(_store_top_communities, annotations, output),
                *(
                    annotations.select(name).dropna().distinct().count
                    for name in ("rater_id", "seq")
                ),
                partial(output.store, "repeated_texts", duplicates_df),
                partial(output.store, "raters_per_comment", raters_per_comment_df),
            ],
        )
    )
    non_null_flag_count = counts.rows - counts.marks["missing"]
    metrics = {
        "row_count bigint": counts.rows,
        "column_count int": len(annotations.columns),
        "comments bigint": raters_observation.get["comments"],
        "communities bigint": community_count,
        "raters bigint": rater_count,
        "texts bigint": text_count - duplicates_observation.get["copies"],
        "repeated_rows bigint": counts.rows - distinct_annotation_count,
        "null_cells bigint": counts.nulls.total() + counts.rows - text_count,
        "comment_rater_unique boolean": counts.rows_with_rater
        == raters_observation.get["pairs"],
        "unclear_percent double": (
            100 * counts.marks["true"] / non_null_flag_count
            if non_null_flag_count
            else None
        ),
    }
    overview_df = create_small_dataframe(
        output.spark, [metrics.values()], ", ".join(metrics)
    )
    tables = {"overview": overview_df} | counts.tables(
        null_texts=counts.rows - text_count
    )
    stored_df, *_ = run_concurrently(
        output.spark, [partial(output.store, name, df) for name, df in tables.items()]
    )
    log.info("Wrote the report on %d rows to %s", counts.rows, output.folder)
    return stored_df
