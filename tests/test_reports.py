"""Tests that jobs write correct reports regardless of the log level."""

import logging

import pytest

from dissensus.defaults import METRICS
from dissensus.operators import communities, features
from dissensus.plans import classification, clustering, intake
from dissensus.plans import features as feature_jobs
from dissensus.queries import (
    all_queries,
    clustering_sql,
    clusters_sql,
    comments_sql,
    profile_sql,
)
from dissensus.session import create_small_dataframe
from dissensus.sources.output import Output
from dissensus.sources.schemas import SILHOUETTE_SCORES_SCHEMA
from dissensus.sources.tables import Dataset
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    with_read_counter,
    query_to_pandas,
    read_output_csv,
)

PROFILE_TABLES = (
    "null_counts",
    "unclear_rate",
    "describe_text_lengths",
    "word_count_histogram",
    "repeated_texts",
    "label_frequency",
    "labels_per_annotation",
    "raters_per_comment",
    "top_communities",
)


@pytest.fixture
def data(spark, small_data, caplog):
    caplog.set_level(logging.ERROR, "dissensus")
    return Dataset(spark, small_data)


def read_report_rows(output: Output, name: str):
    return read_output_csv(output.folder, name).itertuples(index=False)


def test_profile_tables_match_sql(spark, awkward_data, output):
    intake.write_exploratory_report(Dataset(spark, awkward_data).annotations, output)
    for name in PROFILE_TABLES:
        stored_df = output.load(name, all_queries()[name](spark, awkward_data).schema)
        assert_matches_sql(stored_df, getattr(profile_sql, name.upper()), awkward_data)


def test_profile_reads_flags_once_and_text_twice(data, output):
    annotations_df, flags_read = with_read_counter(
        data.annotations.dropna(subset="text"), "joy"
    )
    annotations_df, texts_read = with_read_counter(annotations_df, "text")
    (overview,) = intake.write_exploratory_report(annotations_df, output).collect()
    assert (flags_read.value, texts_read.value) == (
        overview.row_count,
        2 * overview.row_count,
    )


def test_label_count_summary_matches_sql(data, output):
    feature_jobs.label_counts(data.annotations, output)
    count, *stats = query_to_pandas(comments_sql.COMMENT_LABEL_COUNTS, data.folder)[
        "multi_label_count"
    ].describe()
    assert_rows_equal(
        read_report_rows(output, "label_count_summary"),
        [("multi_label_count", int(count), *stats)],
    )


def test_lookup_summary_matches_sql(data, output):
    feature_jobs.text_lookup(data.annotations, data.holdout, output)
    holdout_ids = query_to_pandas("FROM holdout_labels WHERE k IN (3, 4)", data.folder)[
        "comment_id"
    ]
    matched_ids = query_to_pandas(comments_sql.HOLDOUT_ANNOTATIONS, data.folder)[
        "comment_id"
    ]
    assert_rows_equal(
        read_report_rows(output, "lookup_summary"),
        [(holdout_ids.nunique(), len(matched_ids), matched_ids.nunique())],
    )


def test_selected_cluster_sizes_match_sql(data, output):
    vectors_df = communities.community_vectors(
        features.comment_features(data.annotations)
    )
    clustering.select_labels(vectors_df, data.clusters, output)
    expected_sizes = query_to_pandas(
        clustering_sql.SELECT_CLUSTER_LABELS, data.folder
    ).value_counts(["k", "cluster"])
    assert_rows_equal(
        read_report_rows(output, "cluster_sizes"),
        expected_sizes.reset_index().itertuples(index=False),
    )


def test_characterize_writes_z_scores_and_member_preview(data, output):
    profiles_df = clustering.characterize(
        features.comment_features(data.annotations), data.clusters, output
    )
    z_scores = read_output_csv(output.folder, "cluster_z_scores").melt(["k", "cluster"])
    assert_rows_equal(
        z_scores.itertuples(index=False),
        [(*row[:3], round(row.z, 2)) for row in profiles_df.collect()],
    )
    expected_preview = query_to_pandas(clusters_sql.MEMBER_PREVIEW, data.folder)
    assert_rows_equal(
        read_report_rows(output, "member_preview"),
        expected_preview.itertuples(index=False),
    )


def test_fold_summary_reports_mean_and_std_per_metric(data, output):
    input_dfs = (
        features.comment_features(data.annotations),
        data.clusters,
        data.table("fold_predictions"),
    )
    scores = classification.cross_validate(*input_dfs, output, ks=[3]).toPandas()
    summary = read_output_csv(output.folder, "fold_summary")[["metric", "mean", "std"]]
    expected = [
        (name, float(scores[name].mean()), float(scores[name].std(ddof=0)))
        for name in METRICS
    ]
    assert_rows_equal(summary.itertuples(index=False), expected)


def test_labelling_with_new_best_k_overwrites_table(spark, data, output):
    comments_df = features.comment_features(data.annotations)
    for best_k in (3, 12):
        scores_df = create_small_dataframe(
            spark,
            [(k, 1 / k, k == best_k, False) for k in (3, 12)],
            SILHOUETTE_SCORES_SCHEMA,
        )
        labelled_df = clustering.label_with_best_k(
            comments_df, data.clusters, scores_df, output
        )
        assert_rows_equal(
            labelled_df.groupBy("k", "silhouette").count(),
            [(best_k, 1 / best_k, comments_df.count())],
        )
