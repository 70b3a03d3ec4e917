"""Test that sketch-based queries stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES
from dissensus.operators.communities import estimate_distinct_counts
from dissensus.queries import comments_sql, communities, profile, profile_sql
from tests.compare import assert_matches_sql, assert_rows_equal, query_to_pandas


def assert_within_rank_error(estimate, values, quantile, relative_error):
    sorted_values = np.sort(np.asarray(values, dtype=float))
    min_rank = max(math.floor(len(sorted_values) * (quantile - relative_error)), 1)
    max_rank = min(
        math.ceil(len(sorted_values) * (quantile + relative_error)) + 1,
        len(sorted_values),
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.fixture(params=["medium_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_community_medians_are_within_rank_error(spark, folder):
    exact = query_to_pandas(comments_sql.COMMENT_FEATURES, folder).groupby("subreddit")
    estimates = communities.approx_community_medians(spark, folder).collect()
    assert len(estimates) == len(FEATURES) * exact.ngroups
    for row in estimates:
        values = exact.get_group(row.subreddit)[row.feature]
        assert row.comments == len(values)
        assert_within_rank_error(row.median, values, 0.5, 0.01)


def test_length_quartiles_are_within_rank_error(spark, folder):
    exact = query_to_pandas(profile_sql.TEXT_LENGTHS, folder)
    estimates = profile.approx_length_quartiles(spark, folder).collect()
    assert len(estimates) == 6
    for row in estimates:
        values = exact[row.variable].dropna()
        assert row.n == len(values)
        assert_within_rank_error(row.estimate, values, row.percent / 100, 0.001)


def test_length_quartiles_are_null_for_empty_input(spark, empty_data):
    expected = [
        (variable, percent, 0, None)
        for variable in ("char_len", "word_len")
        for percent in (25, 50, 75)
    ]
    assert_rows_equal(profile.approx_length_quartiles(spark, empty_data), expected)


def test_small_distinct_counts_are_exact_and_include_empty_strings(spark, awkward_data):
    reference_sql = """
        SELECT subreddit, count(*) AS row_count, count(DISTINCT id) AS comments,
               count(DISTINCT rater_id) AS raters, count(DISTINCT text) AS texts
        FROM annotations WHERE subreddit IS NOT NULL GROUP BY subreddit"""
    assert_matches_sql(
        communities.approx_community_counts(spark, awkward_data),
        reference_sql,
        awkward_data,
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    # Community n has 2 ** n rows, each with a distinct comment, rater and text.
    df = spark.range(1, 2**18, numPartitions=1).selectExpr(
        "string(length(bin(id)) - 1) AS subreddit",
        "id AS rater_id",
        "hex(id) AS text",
        "string(id) AS id",
    )
    baseline = estimate_distinct_counts(df).drop("row_count").collect()
    for community, *estimates in baseline:
        assert estimates == pytest.approx([2 ** int(community)] * 3, rel=0.05)
    duplicated_df = (
        df.union(df.sample(0.3, seed=1)).repartition(5).sortWithinPartitions(F.rand(2))
    )
    assert_rows_equal(
        estimate_distinct_counts(duplicated_df).drop("row_count"), baseline
    )
