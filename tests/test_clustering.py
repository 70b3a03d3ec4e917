import tracemalloc
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from dissensus.defaults import SWEEP_KS
from dissensus.operators import clusters, kmeans, points, silhouette
from dissensus.operators.scaling import Scaling
from dissensus.queries import clustering, communities_sql
from dissensus.session import create_small_dataframe
from dissensus.sources.scratch import materialize
from tests import by_hand
from tests.compare import assert_rows_equal, query_to_pandas
from tests.tables import make_dataframe


def make_points_df(spark, vectors, **labels_by_k):
    """Build a DataFrame of sequentially named points. `k3=[...]` sets the labels for k=3; None means unassigned."""
    rows = [
        (
            f"p{index:05d}",
            list(map(float, vector)),
            [(int(k[1:]), labels[index]) for k, labels in labels_by_k.items()],
        )
        for index, vector in enumerate(vectors)
    ]
    df = create_small_dataframe(
        spark, rows, "subreddit string, scaled array<double>, clusters map<int, int>"
    )
    non_null_clusters = F.map_filter("clusters", lambda _, cluster: cluster.isNotNull())
    return materialize(df.withColumn("clusters", non_null_clusters).repartition(3))


def make_blobs(sizes, seed=0, spread=1.0):
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    return (
        rng.normal(size=(len(sizes), 6))[labels] * 6
        + rng.normal(size=(len(labels), 6)) * spread,
        labels,
    )


def collect_cluster_labels(clustered_df, k):
    return np.array(
        [row.clusters[k] for row in clustered_df.orderBy("subreddit").collect()]
    )


def load_scaled_points(data_dir):
    return (
        query_to_pandas(communities_sql.SCALED_COMMUNITY_VECTORS, data_dir)
        .set_index("subreddit")
        .sort_index()
    )


def assert_good_clustering(vectors, labels, k):
    assert list(dict.fromkeys(labels)) == list(range(k))
    nearest = by_hand.squared_distances(
        vectors, by_hand.cluster_means(vectors, labels)
    ).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99
    assert by_hand.inertia(vectors, labels) <= 1.01 * by_hand.median_inertia(vectors, k)


@pytest.fixture(params=["medium_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_scaling_inertia_and_silhouette_match_known_1d_values(spark):
    df = make_points_df(spark, [[0], [1], [4], [6]], k2=[0, 0, 1, 1])
    assert Scaling.fit_vectors(df, "scaled", ["x"]).stds == pytest.approx([2.3848480])
    assert_rows_equal(points.inertia(df), [(2, 4, 2, 2.5)])
    assert silhouette.compute_silhouette_scores(
        df, ["scaled"]
    ).first().scaled_silhouette == pytest.approx(0.6537338)


def test_tiled_silhouette_matches_brute_force(spark):
    vectors, labels = make_blobs([500, 300, 99, 1], spread=4)
    vectors[:300] = vectors[0]
    partial_labels = [
        None if index % 3 else -7 * (index % 2) for index in range(len(labels))
    ]
    df = make_points_df(
        spark, vectors, k4=labels, k2=partial_labels, k1=[0] * len(labels)
    )
    expected = [
        (4, 900, by_hand.silhouette(vectors, labels)),
        (2, 300, by_hand.silhouette(vectors[::3], np.array(partial_labels[::3]))),
        (1, 900, None),
    ]
    assert_rows_equal(
        silhouette.compute_silhouette_scores(df, ["scaled"], block_size=50), expected
    )


@pytest.mark.parametrize("rate", [1.0, 0.1])
def test_distance_is_computed_once_per_distinct_pair_with_a_scored_point(
    spark, monkeypatch, rate
):
    df = make_points_df(
        spark,
        [[index % 70] for index in range(280)],
        k3=[index % 3 for index in range(280)],
    )
    codes = 3 * 2**32 + np.arange(3)
    weighted_df = silhouette._build_weighted_points(
        df, dict.fromkeys(codes.tolist(), rate), ["scaled"], seed=1
    )
    tiles = silhouette._replicate_to_tiles(weighted_df, block_size=9).toArrow()
    pair_counts = Counter()
    distance_fn = silhouette._distances

    def spy_distances(left, right):
        pair_counts.update(map(frozenset, product(left[:, 0], right[:, 0])))
        return distance_fn(left, right)

    monkeypatch.setattr(silhouette, "_distances", spy_distances)
    cluster_index = silhouette._ClusterIndex(
        np.full(3, 3), codes, np.array([94, 93, 93])
    )
    for tile in tiles["tile"].unique():
        list(
            silhouette._sum_tile_distances(
                tiles.filter(pc.field("tile") == tile), cluster_index, ["scaled"]
            )
        )
    scored = {
        vector[0]
        for vector in tiles.filter(pc.field("is_scored"))["scaled"].to_pylist()
    }
    assert (len(scored) == 70) == (rate == 1)
    assert pair_counts == {
        frozenset(pair): 1
        for pair in combinations(range(70), 2)
        if scored.intersection(pair)
    }


def test_tile_buffers_distance_sums_for_only_one_block():
    block_size, num_clusters = 4000, 200
    rows = [
        {
            "low": 0,
            "high": 1,
            "block": n % 2,
            "name": n,
            "is_scored": True,
            "scaled": [float(n)],
        }
        | {"counts": [{"code": n % num_clusters, "members": 1, "scored": 1}]}
        for n in range(2 * block_size)
    ]
    cluster_index = silhouette._ClusterIndex(
        np.full(num_clusters, num_clusters),
        np.arange(num_clusters),
        np.full(num_clusters, 2 * block_size // num_clusters),
    )
    tile = pa.Table.from_pylist(rows)
    tracemalloc.start()
    total = sum(
        np.frombuffer(chunk["sums"]).sum()
        for chunk in silhouette._sum_tile_distances(tile, cluster_index, ["scaled"])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == pytest.approx(
        2 * sum(dist * (2 * block_size - dist) for dist in range(1, 2 * block_size, 2))
    )
    assert peak_bytes < 2.5 * block_size * num_clusters * 8


def test_identical_points_in_different_clusters_have_zero_silhouette(spark):
    df = make_points_df(
        spark, [[0.1, 0.7, 1 / 3]] * 4, k2=[0, 0, 1, 1], k4=[0, 1, 2, 3]
    )
    assert_rows_equal(
        silhouette.compute_silhouette_scores(df, ["scaled"]),
        [(2, 4, 0.0), (4, 4, None)],
    )


def test_sampled_silhouette_is_accurate_and_deterministic(spark):
    vectors, labels = make_blobs([3000, 1500, 500], spread=4)
    df = make_points_df(spark, vectors, k3=labels)
    estimate = silhouette.compute_silhouette_scores(
        df, ["scaled"], sample_size=1000
    ).collect()
    assert estimate[0].points == 5000
    assert (
        0
        < abs(estimate[0].scaled_silhouette - by_hand.silhouette(vectors, labels))
        < 0.02
    )
    assert_rows_equal(
        silhouette.compute_silhouette_scores(
            df.repartition(7), ["scaled"], sample_size=1000, block_size=300
        ),
        estimate,
    )


def test_sampled_silhouette_meets_error_bound_with_extreme_scores(spark):
    # Clusters 0 and 1 each occupy one coordinate. Cluster 2 has points at both, all of which score -1.
    df = spark.range(20_000).selectExpr(
        "string(id) AS subreddit",
        "array(double(id % 2)) AS scaled",
        "map(3, int(IF(id < 10100, id % 2, 2))) AS clusters",
    )
    scores = silhouette.compute_silhouette_scores(
        materialize(df), ["scaled"], sample_size=2000
    )
    (estimate,) = scores.select("*", silhouette.is_estimate(2000)).collect()
    assert estimate.is_estimate and estimate.scaled_silhouette == pytest.approx(
        0.01, abs=1e-6
    )


def test_default_sample_size_satisfies_hoeffding_bound():
    assert 2 * np.exp(-silhouette.SAMPLE_SIZE * 0.02**2 / 2) < 1e-6


def test_approx_silhouette_is_exact_for_few_communities(spark, awkward_data):
    exact = clustering.silhouette_by_k(spark, awkward_data).collect()
    assert_rows_equal(clustering.approx_silhouette(spark, awkward_data), exact)


def test_best_k_breaks_ties_by_smallest_k(spark):
    scores = create_small_dataframe(
        spark,
        [(2, None), (3, 0.5), (4, 0.5 + 1e-12), (5, 0.1)],
        "k int, raw_silhouette double",
    )
    assert silhouette.best_k(scores).first().k == 3


def test_kmeans_quality_holds_with_two_nearly_equal_optima(spark):
    # Splitting the largest blob gives only 1.4% more inertia than giving the smallest its own cluster.
    vectors, _ = make_blobs([1500, 400, 90, 10])
    df = make_points_df(spark, vectors)
    assert_good_clustering(
        vectors,
        collect_cluster_labels(kmeans.assign(df, kmeans.fit_kmeans(df, [4])), 4),
        4,
    )


def test_kmeans_recovers_well_separated_imbalanced_blobs(spark):
    vectors, labels = make_blobs([1500, 400, 90, 10], spread=0.25)
    df = make_points_df(spark, vectors)
    models = kmeans.fit_kmeans(df, [4])
    assert np.array_equal(collect_cluster_labels(kmeans.assign(df, models), 4), labels)
    assert models[4].inertia == pytest.approx(by_hand.inertia(vectors, labels))


def test_kmeans_with_few_candidates_converges_independently_of_partitioning(spark):
    vectors, _ = make_blobs([250, 150, 100], spread=6)
    df = make_points_df(spark, vectors)
    settings = kmeans.KMeansSettings(seeding_rounds=2, oversampling=2)
    labels = collect_cluster_labels(
        kmeans.assign(df, kmeans.fit_kmeans(df, [3], settings)), 3
    )
    assert_good_clustering(vectors, labels, 3)
    reordered_df = materialize(
        df.repartition(20).sortWithinPartitions(F.desc("subreddit"))
    )
    assert np.array_equal(
        collect_cluster_labels(
            kmeans.assign(reordered_df, kmeans.fit_kmeans(reordered_df, [3], settings)),
            3,
        ),
        labels,
    )


def test_kmeans_quality_holds_for_every_k_on_large_input(spark):
    vectors, _ = make_blobs(
        [1500, 700, 400, 200, 100, 60, 25, 10, 4, 1], seed=3, spread=1.5
    )
    df = make_points_df(spark, vectors)
    clustered_df = materialize(kmeans.assign(df, kmeans.fit_kmeans(df, SWEEP_KS)))
    for k in SWEEP_KS:
        assert_good_clustering(vectors, collect_cluster_labels(clustered_df, k), k)


def test_duplicate_points_count_as_one_distinct_point(spark):
    df = make_points_df(spark, [[0.0]] * 50 + [[1.0]] * 2 + [[5.0]])
    assert list(kmeans.fit_kmeans(df, [2, 3, 4], surplus=1)) == [2]
    models = kmeans.fit_kmeans(df, [3, 4])
    assert list(models) == [3]
    assert list(collect_cluster_labels(kmeans.assign(df, models), 3)) == [0] * 50 + [
        1,
        1,
        2,
    ]


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_spread_out", lambda costs, weights, k, rng: [0] * k)
    df = make_points_df(spark, [[0.0], [0.1], [5.0], [5.1], [9.0]])
    assert list(
        collect_cluster_labels(kmeans.assign(df, kmeans.fit_kmeans(df, [3])), 3)
    ) == [0, 0, 1, 1, 2]


def test_kmeans_sweep_matches_reference_metrics(spark, folder):
    scaled = load_scaled_points(folder)
    vectors = scaled.to_numpy()
    sweep = (
        clustering.kmeans_sweep(spark, folder)
        .toPandas()
        .sort_values("subreddit")
        .groupby("k")
    )
    assert list(sweep.groups) == [
        k for k in SWEEP_KS if k < len(scaled.round(9).drop_duplicates())
    ]
    for k, rows in sweep:
        labels = rows["cluster"].to_numpy()
        assert list(rows["subreddit"]) == list(scaled.index)
        assert_good_clustering(vectors, labels, k)
        assert set(rows["inertia"]) == {round(by_hand.inertia(vectors, labels), 4)}
        assert set(rows["silhouette_score"]) == {
            round(by_hand.silhouette(vectors, labels), 4)
        }


def test_community_kmeans_returns_four_clusters_with_centroid_distances(spark, folder):
    vectors = load_scaled_points(folder).to_numpy()
    rows = (
        clustering.community_kmeans(spark, folder).toPandas().sort_values("subreddit")
    )
    labels = rows["cluster"].to_numpy()
    assert_good_clustering(vectors, labels, 4)
    residuals = vectors - by_hand.cluster_means(vectors, labels)[labels]
    assert np.allclose(rows["distance"], np.linalg.norm(residuals, axis=1))


def test_warm_start_matches_reference_lloyd_iterations(spark, folder):
    scaled, expected = load_scaled_points(folder), []
    for k, rows in query_to_pandas("FROM community_clusters", folder).groupby("k"):
        stored_labels = rows.set_index("subreddit")["cluster"]
        centroids = scaled.join(stored_labels, how="inner").groupby("cluster").mean()
        if len(centroids):
            labels = centroids.index[
                by_hand.run_lloyd(scaled.to_numpy(), centroids.to_numpy())
            ]
            expected += [
                (k, name, cluster, stored_labels.to_dict().get(name))
                for name, cluster in zip(scaled.index, labels)
            ]
    assert_rows_equal(clustering.kmeans_warm_start(spark, folder), expected)


@pytest.mark.parametrize("data", ["empty_data", "single_row_data"])
@pytest.mark.parametrize(
    "query", [clustering.kmeans_sweep, clustering.community_kmeans]
)
def test_returns_no_clusters_for_too_few_communities(spark, request, data, query):
    assert query(spark, request.getfixturevalue(data)).collect() == []


def test_warm_start_returns_no_rows_for_empty_input(spark, empty_data):
    assert clustering.kmeans_warm_start(spark, empty_data).collect() == []


def test_clusters_match_only_on_mutual_largest_overlap(spark):
    overlap_counts = {
        (0, 3): 4,
        (1, 0): 5,
        (1, 1): 14,
        (1, 2): 1,
        (2, 0): 11,
        (2, 2): 15,
    }
    rows = [
        (f"{source}-{target}-{index}", k, cluster)
        for (source, target), count in overlap_counts.items()
        for index in range(count)
        for k, cluster in ((3, source), (4, target))
    ]
    pairs = clusters.match_clusters_by_overlap(
        make_dataframe(spark, "community_clusters", rows)
    )
    assert_rows_equal(
        pairs, [(3, 4, 0, 3, 4), (3, 4, 1, 1, 14), (3, 4, 2, 2, 15), (3, 4, None, 0, 0)]
    )
