"""Tests for group aggregates, connected components, tiling and the key filter."""

import random

import numpy as np
from pyspark.sql import functions as F

from dissensus.llm.components import connected_components
from dissensus.llm.key_filter import KeyFilter
from dissensus.llm.tiles import in_parts, pair_candidate_parts
from dissensus.llm.words import mix64
from dissensus.operators.joins import with_group_aggregates
from dissensus.session import create_small_dataframe
from tests.compare import assert_rows_equal


def test_skewed_group_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(3000).withColumn("key", F.greatest("id", F.lit(2000)))
    result = with_group_aggregates(
        df,
        ["key"],
        F.count("*").alias("rows"),
        spread_by="id",
        having=F.expr("rows > 1"),
    )
    partition_counts = result.groupBy(F.spark_partition_id(), "rows").count().collect()
    assert {row.rows for row in partition_counts} == {2001} and sum(
        row["count"] for row in partition_counts
    ) == 2001
    assert max(row["count"] for row in partition_counts) < 600


def test_connected_components_of_chains_cycles_and_self_loops(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (9, 8)]
    expected = [*((node, 100) for node in range(101, 160)), (2, 1), (3, 1), (9, 8)]
    assert_rows_equal(
        connected_components(
            create_small_dataframe(spark, edges, "node long, root long")
        ),
        expected,
    )


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(5000).selectExpr("id + 1 AS node", "id AS root")
    assert_rows_equal(
        connected_components(edges_df).groupBy("root").count(), [(0, 5000)]
    )


def test_long_chain_nodes_are_paired_only_with_neighbouring_parts(spark):
    members_df = spark.range(2000).selectExpr(
        "id AS node", "0 AS root", "id < 300 AS core"
    )
    buckets_df = members_df.selectExpr(
        "node", "explode(array(node, node + 1)) AS bucket"
    )
    parts_df = in_parts(members_df, ["root"], F.lit(1 / 8))
    part_by_node = {row.node: row.part for row in parts_df.collect()}
    adjacent_pairs = (
        (node, other)
        for node in part_by_node
        for other in (node - 1, node, node + 1)
        if other in part_by_node
    )
    expected = {
        (node, part_by_node[other])
        for node, other in adjacent_pairs
        if max(node, other) >= 300
    }
    assert len(set(part_by_node.values())) > 200
    assert_rows_equal(
        pair_candidate_parts(parts_df, ["root"], buckets_df).select("node", "other"),
        list(expected),
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix64(np.arange(50_000))
    inserted_keys_df = create_small_dataframe(
        spark, zip(keys[:2000].view(np.int64).tolist()), "key long"
    )
    matched_indexes = KeyFilter.of(inserted_keys_df, "key").find(keys)
    assert (
        matched_indexes[:2000].tolist() == list(range(2000))
        and len(matched_indexes) < 2100
    )
