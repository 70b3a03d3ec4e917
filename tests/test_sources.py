import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dissensus.session import collect_summary, create_small_dataframe
from dissensus.sources import scratch
from dissensus.sources.csv_tables import read_csv
from dissensus.sources.exports import read_export
from dissensus.sources.member_lists import read_member_lists, write_member_lists
from dissensus.sources.metric_documents import (
    read_metric_documents,
    write_metric_documents,
)
from dissensus.sources.predictions import read_predictions, write_predictions
from dissensus.sources.schemas import (
    INPUT_SCHEMAS,
    INT,
    PREDICTIONS_SCHEMA,
    STRING,
    SchemaError,
    build_schema,
)
from dissensus.sources.tables import read_table, stream_table
from dissensus.sources.upserts import UpsertTable
from tests.compare import assert_rows_equal
from tests.tables import EDGE_CASE_TEXTS, START_TIME, annotations, verdict

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=INT)


@pytest.mark.parametrize("reader", [read_table, stream_table])
def test_schema_validation_reports_all_mismatches(spark, tmp_path, reader):
    path = str(tmp_path / "wrong")
    annotations(spark, [verdict("c")]).drop("joy").withColumn(
        "seq", F.lit("1")
    ).write.parquet(path)
    with pytest.raises(
        SchemaError, match="seq is string, expected bigint; column joy is missing"
    ):
        reader(spark, path, INPUT_SCHEMAS["annotations"])


def test_read_table_widens_types_and_keeps_extra_columns(spark, tmp_path):
    path = str(tmp_path / "narrow")
    source_types = {"joy": "tinyint", "rater_id": "int", "created_utc": "timestamp"}
    source_df = annotations(spark, [verdict("c", "joy")]).withColumn(
        "note", F.lit("kept")
    )
    source_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in source_types.items()}
    ).write.parquet(path)
    result_df = read_table(spark, path, INPUT_SCHEMAS["annotations"])
    assert result_df.drop("note").schema == INPUT_SCHEMAS["annotations"]
    assert_rows_equal(
        result_df.select(*source_types, "note"), [(1, 0, START_TIME, "kept")]
    )


def test_read_export_assigns_seq_in_file_order_and_converts_unix_timestamps(
    spark, tmp_path, settings
):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    for filename, comment_ids in [("b.parquet", "zx"), ("a.parquet", "qpr")]:
        rows = [
            verdict(comment_id, created_utc=86400.5, rater_id=1)
            for comment_id in comment_ids
        ]
        pd.DataFrame(rows).assign(author="a", link_id="l", parent_id="p").to_parquet(
            tmp_path / filename
        )
    export_df = read_export(spark, str(tmp_path))
    assert dict(export_df.dtypes) == {
        field.name: field.dataType.simpleString()
        for field in INPUT_SCHEMAS["annotations"]
    }
    rows = export_df.orderBy("seq").collect()
    assert (
        "".join(row.id for row in rows) == "qprzx"
        and len({row.seq for row in rows}) == 5
    )
    assert {row.created_utc for row in rows} == {
        datetime(1970, 1, 2, microsecond=500_000)
    }


any_text = (
    st.none() | st.sampled_from(EDGE_CASE_TEXTS) | st.text(' ,"\\\r\n\t#a') | st.text()
)


@given(st.lists(st.tuples(any_text, any_text), min_size=20))
@hypothesis_settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_csv_round_trips_arbitrary_text(spark, output, rows):
    assert_rows_equal(
        output.csv.store(
            "texts", create_small_dataframe(spark, rows, "left string, right string")
        ),
        rows,
    )


@pytest.mark.parametrize("content", ["value,key\n1,2\n", "key,value\na,many\n"])
def test_read_csv_rejects_mismatched_header_or_malformed_value(
    spark, tmp_path, content
):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_store_overwrites_all_partitions_and_preserves_other_tables(
    spark, output, settings, kind
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table_store = getattr(output, kind)
    table_store.store(
        "other", create_small_dataframe(spark, [("x", 9)], KEY_VALUE_SCHEMA)
    )
    table_store.store(
        "pairs",
        create_small_dataframe(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA),
        ["value"],
    )
    assert_rows_equal(
        table_store.store(
            "pairs",
            create_small_dataframe(spark, [("c", 2)], KEY_VALUE_SCHEMA),
            ["value"],
        ),
        [("c", 2)],
    )
    assert_rows_equal(table_store.load("other", KEY_VALUE_SCHEMA), [("x", 9)])


def test_write_predictions_overwrites_only_matching_partitions(spark, tmp_path):
    path = str(tmp_path / "predictions")
    unchanged_rows = [(3, "forest", "a", 0, 1), (4, "linear", "a", None, 2)]
    write_predictions(
        create_small_dataframe(
            spark, [*unchanged_rows, (3, "linear", "a", 0, 0)], PREDICTIONS_SCHEMA
        ),
        path,
    )
    write_predictions(
        create_small_dataframe(spark, [(3, "linear", "b", 1, 1)], PREDICTIONS_SCHEMA),
        path,
    )
    assert_rows_equal(
        read_predictions(spark, path), [*unchanged_rows, (3, "linear", "b", 1, 1)]
    )
    assert_rows_equal(spark.read.parquet(f"{path}/k=3/model=forest"), [("a", 0, 1)])


def test_metric_documents_handle_nesting_overwrite_and_missing_path(spark, tmp_path):
    path = tmp_path / "metrics"
    schema = "k int, model string, split string, metric string, value double"
    assert read_metric_documents(spark, str(path)).count() == 0
    rows = [
        (3, "m", "test", "accuracy", 0.1 + 0.2),
        (3, "m", "cv", "accuracy_std", 0.0),
        (4, "m", "test", "f", 1.0),
    ]
    write_metric_documents(create_small_dataframe(spark, rows, schema), str(path))
    (document,) = path.glob("k=3/part-*")
    assert json.loads(document.read_text()) == {
        "m": {"cv": {"accuracy_std": 0.0}, "test": {"accuracy": 0.1 + 0.2}}
    }
    write_metric_documents(create_small_dataframe(spark, rows[2:], schema), str(path))
    assert_rows_equal(read_metric_documents(spark, str(path)), rows[2:])


def test_member_list_is_single_sorted_file_and_keeps_order_across_input_splits(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    path = tmp_path / "lists"
    names = [f"name{number}" for number in range(1500)]
    members_df = create_small_dataframe(
        spark, [(3, 0, name) for name in names], "k int, cluster int, subreddit string"
    )
    write_member_lists(members_df.repartition(5), str(path))
    lines = [f"r/{name}" for name in sorted(names)]
    assert [
        file.read_text().splitlines() for file in path.glob("k=3/cluster=0/part-*")
    ] == [lines]
    assert_rows_equal(
        read_member_lists(spark, str(path)).select("position", "line"),
        enumerate(lines, start=1),
    )


def test_uncommitted_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    def open_table():
        return UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])

    assert open_table().read().count() == 0
    assert open_table().apply(
        "day-1/a", create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    create_small_dataframe(spark, [("half", 0)], KEY_VALUE_SCHEMA).write.parquet(
        str(tmp_path / "version=2")
    )
    assert_rows_equal(open_table().read(), [("a", 1)])
    assert open_table().apply(
        "day-2", create_small_dataframe(spark, [("b", 2)], KEY_VALUE_SCHEMA)
    )
    assert not open_table().apply(
        "day-1/a", create_small_dataframe(spark, [("again", 3)], KEY_VALUE_SCHEMA)
    )
    assert_rows_equal(open_table().read(), [("a", 1), ("b", 2)])


def get_scanned_partitions(df) -> set[tuple[str, str]]:
    return {Path(file).parts[-3:-1] for file in df.inputFiles()}


def test_upsert_table_returns_same_rows_before_and_after_compaction(
    spark, tmp_path, settings
):
    settings("spark.sql.shuffle.partitions", "2")
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=2)
    expected = {}
    for batch_number, keys in enumerate(
        ["abcdef", "bc", "", "ad", "c", "abef", "cf", "abcd"]
    ):
        changes = dict.fromkeys(keys, batch_number)
        table.apply(
            f"delivery {batch_number}",
            create_small_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA),
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    settings("spark.sql.shuffle.partitions", "5")
    reopened_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert_rows_equal(
        reopened_table.read(
            create_small_dataframe(spark, [("b",), ("e",), ("z",)], "key string")
        ),
        [("b", 7), ("e", 5)],
    )
    superseded_partitions = {
        Path(folder).parts[-2:] for folder in table.superseded_folders()
    }
    scanned_partitions = get_scanned_partitions(table.read())
    # Pairwise compaction leaves about log2(number of batches) directories per bucket.
    assert (
        len(scanned_partitions) <= 3 * table.buckets
        and superseded_partitions
        and not superseded_partitions & scanned_partitions
    )
    assert superseded_partitions | scanned_partitions == {
        folder.parts[-2:] for folder in tmp_path.glob("version=*/bucket=*")
    }


def test_single_key_upsert_and_lookup_touch_one_bucket(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.apply(
        "all",
        create_small_dataframe(
            spark, [(f"key {number}", 0) for number in range(200)], KEY_VALUE_SCHEMA
        ),
    )
    table.apply("one", create_small_dataframe(spark, [("key 7", 1)], KEY_VALUE_SCHEMA))
    matched_df = table.read(create_small_dataframe(spark, [("key 7",)], "key string"))
    assert_rows_equal(matched_df, [("key 7", 1)])
    assert len(get_scanned_partitions(table.read())) == table.buckets + 1
    assert len({bucket for _, bucket in get_scanned_partitions(matched_df)}) == 1


def test_writer_cleans_up_only_its_own_versions(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).apply(
        "earlier run", create_small_dataframe(spark, [("a", 0)], KEY_VALUE_SCHEMA)
    )
    table = UpsertTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        merge_every=1,
        remembered=1,
        grace=1,
    )
    for batch_number in range(2, 7):
        table.apply(
            f"batch {batch_number}",
            create_small_dataframe(spark, [("a", batch_number)], KEY_VALUE_SCHEMA),
        )
    assert sorted(folder.name for folder in tmp_path.glob("version=*")) == [
        "version=1",
        "version=5",
        "version=6",
    ]
    assert sorted(int(marker.name) for marker in tmp_path.glob("_applied/0*")) == [
        1,
        5,
        6,
    ]
    assert_rows_equal(
        UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).read(), [("a", 6)]
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert scratch.materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert scratch.new_scratch_path(spark, "name").startswith(f"file:{checkpoint_dir}/")


def test_non_local_master_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_summary_raises_instead_of_truncating_when_over_limit(spark):
    assert len(collect_summary(spark.range(5), "numbers", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 4 numbers"):
        collect_summary(spark.range(5), "numbers", limit=4)
