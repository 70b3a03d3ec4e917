"""Tests that the data collected to the driver per k-means iteration does not grow with the partition count."""

import numpy as np

from dissensus.operators import kmeans
from tests.test_clustering import make_points_df


def test_partition_totals_are_merged_before_collect(spark, monkeypatch):
    points_df = make_points_df(
        spark, [[n, 1] for n in range(60)], k2=[0] * 60
    ).repartition(12)
    collected_tables = []
    original_to_arrow = type(points_df).toArrow
    monkeypatch.setattr(
        type(points_df),
        "toArrow",
        lambda self: collected_tables.append(original_to_arrow(self))
        or collected_tables[-1],
    )
    with kmeans._cached_totals_aggregator(points_df) as aggregate_totals:
        (totals,) = aggregate_totals([np.array([[0.0, 1.0], [59.0, 1.0]])])
    assert totals[:, [0, 1, 3]].tolist() == [
        [sum(range(30)), 30, 30],
        [sum(range(30, 60)), 30, 30],
    ]
    assert [len(table) for table in collected_tables] == [totals.size]
