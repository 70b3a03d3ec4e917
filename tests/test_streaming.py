"""Test that streaming results match batch results regardless of arrival order or failure point."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dissensus.operators import training
from dissensus.operators.features import comment_features, compute_comment_features
from dissensus.operators.splits import apply_stored_split
from dissensus.queries import streams, streams_sql
from dissensus.queries.training import score_with_saved_model
from dissensus.sources import filesystem
from dissensus.sources.schemas import INPUT_SCHEMAS
from dissensus.sources.tables import Dataset, stream_table
from dissensus.streaming import aggregates, communities, deduplication
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    make_arrow_table,
    make_edge_case_tables,
    assign_annotation_ids,
    verdict,
)

NUM_FILES = 3


def write_stream_files(table_name, inbox):
    """Split a table's shuffled rows across Parquet files in `inbox`, yielding the file index after each write."""
    rows = make_edge_case_tables()[table_name]
    random.Random(3).shuffle(rows)
    for file_index in range(NUM_FILES):
        pq.write_table(
            make_arrow_table(table_name, rows[file_index::NUM_FILES]),
            inbox / f"{file_index}.parquet",
        )
        yield file_index


@pytest.fixture
def inbox(tmp_path, settings):
    settings("spark.sql.shuffle.partitions", "2")
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run_with_stops(spark, inbox, monkeypatch):
    """Return a function that runs a streaming job after each input file is written.

    Every batch but the first fails once, just after or just before writing its commit marker, and is retried.
    """
    original_write_bytes = filesystem.write_bytes

    def fail_on_marker(session, path, content, fail_after_write):
        if fail_after_write or "_applied" not in path:
            original_write_bytes(session, path, content)
        if "_applied" in path:
            raise InterruptedError("power cut")

    def run(table_name, job):
        def process_available():
            return job(
                stream_table(
                    spark, str(inbox), INPUT_SCHEMAS[table_name], files_per_batch=1
                )
            )

        assert process_available().count() == 0
        for file_index in write_stream_files(table_name, inbox):
            if file_index:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(
                        filesystem,
                        "write_bytes",
                        partial(fail_on_marker, fail_after_write=file_index == 1),
                    )
                    process_available()
            result_df = process_available()
        return result_df

    return run


def test_ingest_is_idempotent_on_batch_replay(spark, inbox, output, awkward_data):
    def process_available():
        return deduplication.ingest(
            stream_table(spark, str(inbox), INPUT_SCHEMAS["annotations"]), output
        )

    assert process_available().count() == 0
    for file_index in write_stream_files("annotations", inbox):
        process_available()
        # Delete the commit log entry so Spark treats the batch as incomplete and replays it.
        for commit_file in Path(output.path("verdicts/_checkpoint/commits")).glob(
            f"*{file_index}*"
        ):
            commit_file.unlink()
        ingested_df = process_available()
    assert_matches_sql(
        ingested_df,
        "SELECT DISTINCT *, created_utc::DATE AS created_day FROM annotations",
        awkward_data,
    )


def test_ingest_shuffles_little_text_beyond_duplicate_annotations(spark, inbox, output):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    # Use random text so shuffle compression can't shrink it.
    rows = assign_annotation_ids(
        [
            verdict(f"c{n}", text=random.Random(n).randbytes(1000).hex())
            for n in range(1000)
        ]
    )
    bytes_before = get_shuffle_write_bytes()
    for file_index, batch_rows in enumerate(
        [rows[:600] + rows[:10], rows[590:] + rows[595:605]]
    ):
        pq.write_table(
            make_arrow_table("annotations", batch_rows), inbox / f"{file_index}.parquet"
        )
        ingested_df = deduplication.ingest(
            stream_table(spark, str(inbox), INPUT_SCHEMAS["annotations"]), output
        )
    assert get_shuffle_write_bytes() - bytes_before < 500_000
    assert_rows_equal(
        ingested_df.select("seq", "text"), [(row["seq"], row["text"]) for row in rows]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (aggregates.comment_features, streams_sql.STREAM_COMMENT_FEATURES),
        (aggregates.daily_votes, streams_sql.STREAM_DAILY_LABEL_VOTES),
        (communities.community_disagreement, streams_sql.STREAM_COMMUNITY_DISAGREEMENT),
    ],
    ids=["features", "daily votes", "communities"],
)
def test_aggregates(run_with_stops, output, awkward_data, job, sql):
    assert_matches_sql(
        run_with_stops("annotations", partial(job, output=output)), sql, awkward_data
    )


def test_stream_uses_rocksdb_state_store_in_new_session(spark, output, awkward_data):
    session = spark.newSession()
    deduplication.ingest(Dataset(session, awkward_data).stream("annotations"), output)
    assert any(Path(output.path("verdicts/_checkpoint/state")).rglob("*.changelog"))


def test_model_accuracy(spark, run_with_stops, output, awkward_data):
    job = partial(
        deduplication.model_accuracy,
        holdout=Dataset(spark, awkward_data).holdout,
        output=output,
    )
    assert_matches_sql(
        run_with_stops("model_predictions", job),
        streams_sql.STREAM_MODEL_ACCURACY,
        awkward_data,
    )


def test_predictions_are_updated_as_annotations_arrive(
    spark, run_with_stops, output, awkward_data, brief_boosting
):
    dataset = Dataset(spark, awkward_data)
    examples_df = apply_stored_split(
        comment_features(dataset.annotations), dataset.clusters, dataset.holdout, [4]
    )
    (classifier,) = training.train(examples_df, ["boosted_trees_deep"]).values()
    streamed_df = run_with_stops(
        "annotations",
        partial(aggregates.comment_scores, classifier=classifier, output=output),
    )
    batch_df = classifier.predict(compute_comment_features(dataset.annotations))
    assert_rows_equal(
        streamed_df.drop("row_count"),
        batch_df.select("comment_id", "predicted", "probability").collect(),
    )


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, inbox, output, awkward_data, tmp_path
):
    source_df = stream_table(spark, str(inbox), INPUT_SCHEMAS["annotations"])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            aggregates.comment_features, source_df, output, every="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for file_index in write_stream_files("annotations", tmp_path):
                (inbox / f"{file_index}.parquet").hardlink_to(
                    tmp_path / f"{file_index}.parquet"
                )
                query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_sql(
            future.result(), streams_sql.STREAM_COMMENT_FEATURES, awkward_data
        )


def test_stream_scoring_matches_batch_scoring(spark, awkward_data, empty_data):
    streamed_df = streams.stream_score_comments(spark, awkward_data)
    assert_rows_equal(
        streamed_df.drop("row_count"),
        score_with_saved_model(spark, awkward_data).collect(),
    )
    empty_df = streams.stream_score_comments(spark, empty_data)
    assert empty_df.dtypes == streamed_df.dtypes and empty_df.collect() == []
