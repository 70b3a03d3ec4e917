"""End-to-end tests of the study pipeline, sharing one run that is interrupted and resumed."""

import json
import logging
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from dissensus.defaults import METRICS, MODELS, STUDY_KS
from dissensus.operators import labelling, lookup
from dissensus.operators.features import comment_features
from dissensus.plans import classification, clustering
from dissensus.plans.study import STAGES, Study
from dissensus.queries import comments_sql
from dissensus.queries.clustering import kmeans_sweep
from dissensus.queries.training import run_staged_study, run_full_study
from dissensus.sources.models import load_classifier
from dissensus.sources.output import Output
from dissensus.sources.predictions import read_model_predictions
from dissensus.sources.schemas import INPUT_SCHEMAS, SchemaError
from dissensus.sources.tables import Dataset, read_table
from tests import by_hand
from tests.compare import assert_rows_equal, query_to_pandas, read_output_csv

pytestmark = pytest.mark.usefixtures("brief_boosting")


def stop_halfway(clusters, scores, output):
    output.store("cluster_labels", clusters.limit(1), ["k"])
    raise InterruptedError


@pytest.fixture(scope="module")
def study(spark, medium_data, tmp_path_factory, brief_boosting):
    study = Study(
        f"{medium_data}/annotations.parquet",
        Output(spark, str(tmp_path_factory.mktemp("study"))),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clustering, "store_labels", stop_halfway)
        study.run()
    assert study.run() == ["selection", "labelling", "experiment"]
    return study


def read_report(output, name):
    return read_output_csv(output.folder, name)


def test_completed_study_is_skipped_unless_seed_or_input_changes(study, small_data):
    assert study.run() == []
    assert replace(study, seed=1).unfinished() == list(STAGES)
    assert replace(
        study, annotations_path=f"{small_data}/annotations.parquet"
    ).unfinished() == list(STAGES)


def test_resumed_study_clusters_match_uninterrupted_sweep(spark, study, medium_data):
    columns = ["k", "subreddit", "cluster"]
    expected_df = labelling.filter_by_ks(kmeans_sweep(spark, medium_data), STUDY_KS)
    assert_rows_equal(
        study.summary().select(*columns), expected_df.select(*columns).collect()
    )


def test_resumed_study_matches_uninterrupted_run(spark, study, medium_data):
    assert_rows_equal(study.summary(), run_full_study(spark, medium_data).collect())


def test_staged_study_matches_full_study(spark, study, medium_data):
    staged_pdf = run_staged_study(spark, medium_data).toPandas()
    scores_pdf = read_report(study.output, "silhouette_scores").drop(
        columns="is_estimate"
    )
    assert_rows_equal(
        staged_pdf[scores_pdf.columns].drop_duplicates().itertuples(index=False),
        scores_pdf.itertuples(index=False),
    )
    is_selected_k = staged_pdf["is_best"] | staged_pdf["k"].isin([3, 4, 5])
    is_study_k = staged_pdf["k"].isin(STUDY_KS)
    assert staged_pdf["labelled_rows"].equals(
        staged_pdf["comment_count"].where(is_selected_k)
    )
    assert (
        staged_pdf.loc[~is_study_k, ["disagreement_z", "test_comments"]]
        .isna()
        .all(axis=None)
    )

    expected_pdf = staged_pdf.loc[
        is_study_k, ["k", "subreddit", "cluster", "comment_count", "test_comments"]
    ]
    summary_df = study.summary().select(
        "k", "subreddit", "cluster", "comments", "test_comments"
    )
    assert_rows_equal(
        summary_df, expected_pdf.astype({"test_comments": int}).itertuples(index=False)
    )
    comments_pdf = query_to_pandas(comments_sql.COMMENT_FEATURES, medium_data)
    score = comments_pdf["annotator_disagreement_score"]
    clustered_pdf = comments_pdf.assign(z=(score - score.mean()) / score.std()).merge(
        staged_pdf[is_study_k]
    )
    assert clustered_pdf.groupby(["k", "cluster"])["z"].transform(
        "mean"
    ).tolist() == pytest.approx(clustered_pdf["disagreement_z"])


def test_label_partitions_exist_for_best_and_published_ks(study):
    (best_k,) = read_report(study.output, "silhouette_scores").query("is_best")["k"]
    partitions = {
        path.name for path in Path(study.output.path("cluster_labels")).glob("k=*")
    }
    assert partitions == {f"k={k}" for k in (best_k, 3, 4, 5)}
    assert partitions <= {
        path.name for path in Path(study.output.path("labelled_comments")).glob("k=*")
    }


def test_summary_matches_train_quotas_and_scores(study):
    accuracy_pdf = (
        read_report(study.output, "scores")
        .query("metric == 'accuracy'")
        .set_index(["k", "model"])
    )
    for k, k_pdf in study.summary().toPandas().groupby("k"):
        totals_pdf = k_pdf.groupby("cluster")[["comments", "test_comments"]].sum()
        train_counts = totals_pdf["comments"] - totals_pdf["test_comments"]
        assert train_counts.to_dict() == by_hand.allocate_train_quotas(
            totals_pdf["comments"].to_dict()
        )
        for model in MODELS:
            score = accuracy_pdf.loc[k, model]
            assert (score.train_rows, score.test_rows) == (
                train_counts.sum(),
                k_pdf["test_comments"].sum(),
            )
            assert k_pdf[f"correct_{model}"].sum() == pytest.approx(
                score.test_value * score.test_rows
            )
            assert (
                score.test_value
                >= totals_pdf["test_comments"].max() / score.test_rows - 0.03
            )


def test_experiment_stores_models_metrics_and_reports(spark, study):
    output = study.output
    scores_pdf = (
        read_report(output, "scores").set_index(["metric", "k", "model"]).sort_index()
    )
    assert len(scores_pdf) == len(METRICS) * len(STUDY_KS) * len(MODELS)
    assert scores_pdf[["cv_mean", "cv_std", "test_value"]].stack().between(0, 1).all()
    pd.testing.assert_frame_equal(
        scores_pdf.loc["weighted_recall"], scores_pdf.loc["accuracy"]
    )
    for k in STUDY_KS:
        (path,) = Path(output.path(f"metrics/k={k}")).glob("part-*")
        metrics = json.loads(path.read_text())
        for model in MODELS:
            assert (len(metrics[model]["test"]), len(metrics[model]["cv"])) == (7, 14)
            assert (
                load_classifier(
                    spark, classification.get_model_dir(output, k, model)
                ).name
                == model
            )
    confusion_totals = (
        read_report(output, "confusion_matrix")
        .groupby(["k", "model"])["comments"]
        .sum()
    )
    assert (
        confusion_totals.to_dict() == scores_pdf.loc["accuracy"]["test_rows"].to_dict()
    )
    assert read_report(output, "model_comparison").notna().all(axis=None)
    assert len(read_report(output, "baseline_comparison")) == 4 * len(STUDY_KS) * len(
        MODELS
    )


def test_inference_view_over_study_outputs_matches_summary(spark, study, medium_data):
    view_df = lookup.inference_view(
        Dataset(spark, medium_data).annotations,
        read_table(
            spark,
            study.output.path("community_clusters"),
            INPUT_SCHEMAS["community_clusters"],
        ),
        read_table(
            spark, study.output.path("holdout_labels"), INPUT_SCHEMAS["holdout_labels"]
        ),
        read_model_predictions(spark, study.output.path("predictions")),
    )
    holdout_df = view_df.join(
        spark.read.parquet(study.output.path("holdout_labels")),
        ["k", "comment_id", "subreddit"],
    )
    correct_counts_df = holdout_df.where("correct_random_forest").groupBy("k").count()
    assert_rows_equal(
        correct_counts_df,
        study.summary().groupBy("k").sum("correct_random_forest").collect(),
    )


def test_run_stage_requires_upstream_and_invalidates_downstream_stages(
    small_data, output
):
    study = Study(f"{small_data}/annotations.parquet", output.parquet)
    with pytest.raises(ValueError, match="wait for features"):
        study.run_stage("vectors")
    study.run_stage("features")
    study.run_stage("vectors")
    assert study.unfinished()[0] == "sweep"
    study.run_stage("features")
    assert study.unfinished()[0] == "vectors"


def test_stage_with_completion_marker_but_no_table_is_unfinished(
    spark, study, tmp_path
):
    shutil.copytree(study.output.path("_receipts"), tmp_path / "_receipts")
    shutil.copytree(
        study.output.path("comment_features"), tmp_path / "comment_features"
    )
    assert replace(study, output=Output(spark, str(tmp_path))).unfinished() == list(
        STAGES[1:]
    )


def test_invalid_input_schema_fails_before_writing_output(small_data, output):
    with pytest.raises(SchemaError):
        Study(f"{small_data}/holdout_labels.parquet", output).run()
    assert not Path(output.folder).exists()


def test_summary_is_empty_with_too_few_communities(single_row_data, output):
    study = Study(f"{single_row_data}/annotations.parquet", output.parquet)
    study.run()
    assert study.summary().collect() == []


def test_experiment_skips_k_with_fewer_than_two_clusters(
    spark, awkward_data, output, caplog
):
    dataset = Dataset(spark, awkward_data)
    ks = [3, 6, 11]
    examples_df = labelling.examples(
        comment_features(dataset.annotations), dataset.clusters, ks
    )
    with caplog.at_level(logging.INFO, "dissensus"):
        scores_df = classification.experiment(
            examples_df, output, ks, ["boosted_trees_light"]
        )
    assert {row.k for row in scores_df.collect()} == {3}
    assert all(
        message in caplog.text
        for message in ("Skipping k=6", "Skipping k=11", "Examples per cluster")
    )
