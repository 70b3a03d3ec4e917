"""Tests that query plans read only the required data and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F

from dissensus.operators import communities, features, joins, labelling, lookup, ranking
from dissensus.session import create_small_dataframe
from dissensus.sources import filesystem
from dissensus.sources.scratch import IterationStore, get_scratch_dir
from dissensus.sources.tables import Dataset
from tests.compare import (
    assert_rows_equal,
    with_read_counter,
    physical_plan,
    count_rows_per_partition,
)


@pytest.fixture
def data(spark, small_data, settings):
    settings("spark.sql.maxMetadataStringLength", "10000")
    return Dataset(spark, small_data)


def count_shuffles(df):
    return len(re.findall(r"[-:] Exchange ", physical_plan(df)))


def test_features_and_vectors_scan_once_prune_text_and_limit_shuffles(data):
    features_df = features.comment_features(data.annotations)
    dfs = [
        features.compute_comment_features(data.annotations),
        features_df,
        communities.community_vectors(features_df),
    ]
    assert [count_shuffles(df) for df in dfs] == [1, 2, 4]
    for plan in map(physical_plan, dfs):
        assert plan.count("FileScan") == 1 and "text" not in plan
        assert (
            "partial_bit_or" in plan
            and "ObjectHashAggregate" not in plan
            and "Python" not in plan
        )


@pytest.fixture
def one_plan(monkeypatch):
    """Disable the lookup's checkpoint so that a single plan shows all steps."""
    monkeypatch.setattr(lookup, "materialize", lambda df: df)


def test_holdout_annotations_are_filtered_and_partially_aggregated_before_shuffle(
    data, as_if_large
):
    plan = physical_plan(
        lookup.build_rater_lookup(
            lookup.held_out(data.annotations, lookup.get_holdout_ids(data.holdout))
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(comment_id.*\n.*WindowGroupLimit .* 3, Partial",
        plan,
    )
    assert re.search(r"Exchange hashpartitioning\(comment_id.*\n.*partial_min_by", plan)
    assert "Exchange hashpartitioning(id" not in plan
    assert_filter_precedes_text_aggregate(plan)


def test_snippets_are_computed_only_for_selected_comments(data, as_if_large):
    most_disputed_df = communities.get_most_disputed_comments(
        features.comment_features(data.annotations), data.annotations
    )
    assert_filter_precedes_text_aggregate(physical_plan(most_disputed_df))


def assert_filter_precedes_text_aggregate(plan):
    subplan = plan[plan.index("partial_min_by") :].partition("FileScan")[0]
    assert re.search(
        r"(?s)SortMergeJoin .* LeftSemi.*Exchange .*_salt.*BroadcastHashJoin .* LeftSemi",
        subplan,
    )


def test_inference_view_scans_annotations_once(data, as_if_large):
    annotations_df, rows_read = with_read_counter(data.annotations, "id")
    view_df = lookup.inference_view(
        annotations_df, data.clusters, data.holdout, data.predictions
    )
    assert view_df.collect() and rows_read.value == data.annotations.count()


def test_semi_join_distributes_hot_key_across_partitions(spark, as_if_large, settings):
    settings("spark.sql.shuffle.partitions", "32")
    annotations_df = spark.range(30_000).selectExpr(
        "id AS seq", "string(IF(id % 3 = 0, 0, id)) AS comment_id"
    )
    matched_df = joins.semi_join(
        annotations_df,
        spark.range(3).selectExpr("string(id) AS comment_id"),
        spread_by="seq",
    )
    partition_sizes = count_rows_per_partition(matched_df)
    assert sum(partition_sizes) == 10_002 and max(partition_sizes) < 3_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(string(id), '7') AS comment_id")
    keys_df = df.where("comment_id IS NULL OR int(comment_id) < 10000")
    candidate_ids, excluded_ids = (
        {row.comment_id for row in split_df.collect()}
        for split_df in joins.split_by_bloom_filter(df, keys_df, 10_000)
    )
    assert {row.comment_id for row in keys_df.collect()} <= candidate_ids and len(
        candidate_ids
    ) < 11_000
    assert (
        len(candidate_ids | excluded_ids)
        == len(candidate_ids) + len(excluded_ids)
        == 100_000
    )


def test_largest_bloom_filter_broadcast_is_at_most_32_mb(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    candidates_df, _ = joins.split_by_bloom_filter(
        spark.range(5000), spark.range(1000), count=10**12
    )
    assert_rows_equal(candidates_df, [(number,) for number in range(1000)])
    node = candidates_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "BroadcastExchange":
        node = node.children().last()
    serializer = spark._jvm.org.apache.spark.SparkEnv.get().serializer().newInstance()
    serialized_relation = serializer.serialize(
        node.relationFuture().get().value(), spark._jvm.scala.reflect.ClassTag.Any()
    )
    assert (
        8 * joins.BLOOM_WORDS_PER_PAGE * joins.MAX_BLOOM_PAGES
        < serialized_relation.limit()
        <= 32_000_000
    )
    assert node.metrics().apply("dataSize").value() < 33 * 2**20


def test_inspect_pushes_id_filter_down_to_every_annotations_scan(data, one_plan):
    plan = physical_plan(
        lookup.inspect(
            data.annotations, data.clusters, data.holdout, data.predictions, ["a", "b"]
        )
    )
    scans = [line for line in plan.splitlines() if "annotations.parquet" in line]
    assert scans and all("In(id, [a,b])" in scan for scan in scans)


def test_can_broadcast_compares_measured_size_to_threshold(spark, settings):
    names_df = create_small_dataframe(spark, [("n" * 1000,)] * 3, "name string")
    for threshold, expected in [
        ("3k", True),
        ("3000b", False),
        ("10MB", True),
        ("-1", False),
    ]:
        settings("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert joins.can_broadcast(names_df) == expected


def test_label_comments_distributes_hot_subreddit_across_partitions(
    spark, as_if_large, settings
):
    settings("spark.sql.shuffle.partitions", "32")
    comments_df = spark.range(30_000).selectExpr(
        "string(id) AS comment_id", "string(IF(id % 3 = 0, 0, id % 500)) AS subreddit"
    )
    clusters_df = spark.range(400).selectExpr(
        "string(id) AS subreddit", "3 AS k", "int(id % 3) AS cluster"
    )
    labelled_df = labelling.label_comments(comments_df, clusters_df, [3])
    assert "Broadcast" not in physical_plan(labelled_df)
    rows = labelled_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(rows) == 30_000 and rows["task"].value_counts().max() < 3_000
    subreddit_ids = rows["subreddit"].astype(int)
    assert rows["cluster"].equals(
        (subreddit_ids % 3).where(subreddit_ids < 400).rename("cluster")
    )


def test_aqe_splits_salted_partitions_that_remain_skewed(spark, as_if_large, settings):
    settings("spark.sql.shuffle.partitions", "64")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    comments_df = spark.range(200_000, numPartitions=8).selectExpr(
        "string(id) AS comment_id", "'hot' AS subreddit"
    )
    clusters_df = spark.range(2).selectExpr(
        "'hot' AS subreddit", "int(id + 3) AS k", "1 AS cluster"
    )
    counts_df = (
        labelling.label_comments(comments_df, clusters_df, [3])
        .groupBy("cluster")
        .count()
    )
    assert_rows_equal(counts_df, [(1, 200_000)])
    assert "SortMergeJoin(skew=true)" in physical_plan(counts_df)


def test_row_numbers_follow_sort_order_when_group_spans_partitions(spark, as_if_large):
    groups = {
        0: [f"n{number}" for number in range(3000)],
        1: ["b", "B", "a"],
        2: ["only"],
    }
    df = create_small_dataframe(
        spark,
        [(run, name) for run, names in groups.items() for name in names],
        "run int, name string",
    )
    expected = [
        (run, name, position, len(names))
        for run, names in groups.items()
        for position, name in enumerate(sorted(names))
    ]
    assert_rows_equal(
        ranking.add_row_numbers(df, ["run"], ["name"]).select(
            "run", "name", "position", "group_size"
        ),
        expected,
    )


def test_repeated_self_joins_keep_accurate_size_estimate_and_only_latest_iteration(
    spark, capsys
):
    def count_stored_iterations():
        return sum(
            name.startswith("pass-")
            for name in filesystem.list_names(spark, get_scratch_dir(spark))
        )

    df = spark.range(100)
    iteration_store = IterationStore()
    initial_count = count_stored_iterations()
    for _ in range(4):
        df = iteration_store.store(df.join(df, "id"))
    assert count_stored_iterations() == initial_count + 1
    df.explain("cost")
    assert df.count() == 100
    assert set(
        re.findall(r"sizeInBytes=(?:[\d.]+ (\w+))?", capsys.readouterr().out)
    ) in ({"B"}, {"KiB"})
