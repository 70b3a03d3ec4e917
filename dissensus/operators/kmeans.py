"""Batched k-means over multiple values of k and restarts.

A sweep runs 140 fits on the same points, which would take thousands of scans if run sequentially.
Instead, each Spark job runs one Lloyd iteration for all unconverged fits: tasks aggregate their
points by nearest centre, and only those totals are collected to the driver.

Centres are initialised with k-means|| (Bahmani et al., 2012), as in MLlib. All fits share the sampling rounds
over the full dataset, then each fit selects its own initial centres from the weighted candidates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import SEED
from dissensus.functions.draws import hash_to_uniform
from dissensus.operators.points import (
    MAX_CLUSTERS,
    arrow_to_matrix,
    collect_cluster_centres,
    explode_memberships,
)
from dissensus.session import collect_summary
from dissensus.sources.scratch import materialize

# Multiplied by the cluster index so that ties go to the lowest index despite floating-point error.
_TIE_BREAK = 1e-11
# A centre shift below this is only summation-order noise: the assignments have not changed.
_STANDSTILL = 1e-22

ClusterTotalsFn = Callable[[Sequence[np.ndarray]], list[np.ndarray]]


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. A fit converges when the sum of squared centre shifts is at most `tolerance`.

    Each of the `seeding_rounds` samples `oversampling` * max(k) candidate centres for initialisation.
    """

    restarts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seeding_rounds: int = 3
    oversampling: int = 8
    seed: int = SEED


@dataclass(frozen=True)
class KMeansResult:
    """The centres used in a fit's final assignment step, and the inertia of that assignment."""

    centres: np.ndarray
    inertia: float
    empty_clusters: int


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    bias = (centres**2).sum(axis=1) + _TIE_BREAK * np.arange(len(centres))
    return (bias - vectors @ (2 * centres.T)).argmin(axis=1)


def _compute_cluster_totals(
    vectors: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per fit and cluster with the vector sum, sum of squared norms and point count."""
    point_stats = np.column_stack(
        [vectors, (vectors**2).sum(axis=1), np.ones(len(vectors))]
    )
    return np.vstack(
        [
            np.eye(len(centres))[_find_nearest_centres(vectors, centres)].T
            @ point_stats
            for centres in centre_sets
        ]
    )


@contextmanager
def _cached_totals_aggregator(points: DataFrame) -> Iterator[ClusterTotalsFn]:
    """Cache the vectors and yield a function that computes cluster totals for multiple fits in one pass.

    Partial totals are merged in a shuffle, so the collected result does not grow with the number of partitions.
    """
    vectors_df = points.select("scaled").persist()
    needs_merge = vectors_df.rdd.getNumPartitions() > 1

    def compute_totals(centre_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.ravel(
                sum(
                    (
                        _compute_cluster_totals(
                            arrow_to_matrix(batch["scaled"]), centre_sets
                        )
                        for batch in batches
                    ),
                    0.0,
                )
            )
            yield pa.record_batch(
                {"cell": np.arange(len(totals), dtype=np.int32), "value": totals}
            )

        partials_df = vectors_df.mapInArrow(
            aggregate_partition, "cell int, value double"
        )
        indices, values = (
            (partials_df.groupBy("cell").sum("value") if needs_merge else partials_df)
            .toArrow()
            .columns
        )
        ks = [len(centres) for centres in centre_sets]
        return np.split(
            np.bincount(indices, values).reshape(sum(ks), -1), np.cumsum(ks)[:-1]
        )

    try:
        yield compute_totals
    finally:
        vectors_df.unpersist()


def _run_lloyd(
    initial_centres: Sequence[np.ndarray],
    compute_totals: ClusterTotalsFn,
    max_iterations: int,
    tolerance: float,
    find_farthest: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[KMeansResult]:
    """Run Lloyd's algorithm for all fits together. Empty clusters are reseeded only if `find_farthest` is given."""
    active_runs = dict(enumerate(initial_centres))
    results = {}
    for _ in range(max_iterations):
        if not active_runs:
            break
        current_runs, active_runs = active_runs, {}
        for (run, centres), totals in zip(
            current_runs.items(), compute_totals(list(current_runs.values()))
        ):
            sums = totals[:, :-2]
            squared_norms = totals[:, -2]
            sizes = totals[:, -1:]
            means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
            empty_indices = np.flatnonzero(sizes == 0)
            results[run] = KMeansResult(
                centres,
                max(squared_norms.sum() - (sums * means).sum(), 0.0),
                len(empty_indices),
            )
            should_reseed = find_farthest is not None and len(empty_indices) > 0
            if should_reseed:
                means[empty_indices[0]] = find_farthest(
                    np.delete(means, empty_indices, axis=0)
                )
            if ((means - centres) ** 2).sum() > (
                _STANDSTILL if should_reseed else tolerance
            ):
                active_runs[run] = means
    return [results[run] for run in range(len(initial_centres))]


def _min_squared_distance(centres: np.ndarray) -> Column:
    """Return a column with each point's squared distance to its nearest centre."""

    @F.arrow_udf("double")
    def squared_distances(scaled: pa.Array) -> pa.Array:
        vectors = arrow_to_matrix(scaled)
        return pa.array(
            ((vectors - centres[_find_nearest_centres(vectors, centres)]) ** 2).sum(
                axis=1
            )
        )

    return squared_distances("scaled")


def _collect_top_points(points: DataFrame, priority: Column, n: int) -> np.ndarray:
    """Collect the top n points by priority. Each task returns only its local top n."""
    top_df = (
        points.select("scaled", priority.alias("priority"))
        .orderBy(F.desc("priority"), "scaled")
        .limit(n)
    )
    return np.array([row.scaled for row in top_df.collect()])


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    return _collect_top_points(points, _min_squared_distance(centres), 1)[0]


def _sample_candidate_centres(
    points: DataFrame, samples_per_round: int, settings: KMeansSettings
) -> np.ndarray:
    """Sample distinct points in rounds, weighted by squared distance to the nearest existing candidate.

    Dividing each weight by an exponential variate gives weighted sampling without replacement. The variates
    are derived from hashes, so the sample does not depend on partitioning.
    """
    distinct_df = points.groupBy("scaled").agg(
        F.count("*").alias("copies"), F.min(F.xxhash64("subreddit")).alias("name")
    )
    distinct_df = materialize(distinct_df)

    def sampling_priority(round_index: int) -> Column:
        return F.try_divide(
            "copies", -F.log(hash_to_uniform(settings.seed + round_index, "name"))
        )

    candidates = _collect_top_points(distinct_df, sampling_priority(0), 1)
    for round_index in range(settings.seeding_rounds if len(candidates) else 0):
        candidates = np.unique(
            [
                *candidates,
                *_collect_top_points(
                    distinct_df,
                    _min_squared_distance(candidates)
                    * sampling_priority(round_index + 1),
                    samples_per_round,
                ),
            ],
            axis=0,
        )
    return candidates


def _spread_out(
    costs: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Select k candidate indices with greedy k-means++, taking the best of several cost-weighted trials per step.

    `costs[i, j]` is the weighted squared distance from candidate j to candidate centre i.
    """
    selected = [rng.choice(len(costs), p=weights / weights.sum())]
    while len(selected) < k:
        min_costs = costs[selected].min(axis=0)
        trials = rng.choice(
            len(costs), size=2 + int(np.log(k)), p=min_costs / min_costs.sum()
        )
        selected.append(
            trials[np.minimum(min_costs, costs[trials]).sum(axis=1).argmin()]
        )
    return selected


def fit_kmeans(
    points: DataFrame,
    ks: Sequence[int],
    settings: KMeansSettings = KMeansSettings(),
    surplus: int = 0,
) -> dict[int, KMeansResult]:
    """Return the lowest-inertia restart for each k, skipping any k with fewer than k + `surplus` distinct points.

    `points` is scanned several times, so it should be materialised.
    """
    candidates = _sample_candidate_centres(
        points, settings.oversampling * (max(ks) + surplus), settings
    )
    runs = [
        (k, restart)
        for k in ks
        if k + surplus <= len(candidates)
        for restart in range(settings.restarts)
    ]
    if not runs:
        return {}
    with _cached_totals_aggregator(points) as compute_totals:
        weights = np.maximum(compute_totals([candidates])[0][:, -1], 1)
        costs = np.array(
            [weights * ((candidates - point) ** 2).sum(axis=1) for point in candidates]
        )
        initial_centres = [
            candidates[
                _spread_out(
                    costs,
                    weights,
                    k,
                    np.random.default_rng([settings.seed, k, restart]),
                )
            ]
            for k, restart in runs
        ]
        fits = _run_lloyd(
            initial_centres,
            compute_totals,
            settings.max_iterations,
            settings.tolerance,
            partial(_find_farthest_point, points),
        )

    def ranking_key(fit: KMeansResult) -> tuple[int, float]:
        return fit.empty_clusters, float(f"{fit.inertia:.9g}")

    return {
        k: min(restarts, key=ranking_key)
        for k, restarts in groupby(fits, lambda fit: len(fit.centres))
    }


def _assign_nearest_cluster(
    points: DataFrame,
    centres: Mapping[int, np.ndarray],
    cluster_ids: Mapping[int, Sequence[int]],
) -> DataFrame:
    """Set the `clusters` column to a map from each k to the ID of the nearest cluster."""
    if not centres:
        return points.withColumn("clusters", F.create_map().cast("map<int, int>"))

    @F.arrow_udf("array<int>")
    def nearest_clusters(scaled: pa.Array) -> pa.Array:
        vectors = arrow_to_matrix(scaled)
        assignments = np.column_stack(
            [
                np.take(cluster_ids[k], _find_nearest_centres(vectors, centres[k]))
                for k in centres
            ]
        )
        offsets = np.arange(0, assignments.size + 1, len(centres), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, assignments.ravel().astype(np.int32))

    return points.withColumn(
        "clusters", F.map_from_arrays(F.lit(list(centres)), nearest_clusters("scaled"))
    )


def assign(points: DataFrame, fits: Mapping[int, KMeansResult]) -> DataFrame:
    """Assign points to clusters. Cluster IDs are ordered by each cluster's lexicographically first community name."""
    centres_by_k = {k: fit.centres for k, fit in fits.items()}
    memberships_df = explode_memberships(
        _assign_nearest_cluster(points, centres_by_k, {k: range(k) for k in fits})
    )
    min_names_df = (
        memberships_df.groupBy("k", "cluster")
        .agg(F.min("subreddit").alias("name"))
        .select("k", "name", "cluster")
    )
    cluster_ids = {k: [0] * k for k in fits}
    for k, rows in groupby(
        sorted(collect_summary(min_names_df, "clusters", MAX_CLUSTERS)),
        lambda row: row.k,
    ):
        for cluster_id, row in enumerate(rows):
            cluster_ids[k][row.cluster] = cluster_id
    return _assign_nearest_cluster(points, centres_by_k, cluster_ids)


def warm_start(
    clustered_df: DataFrame, max_iterations: int = KMeansSettings.max_iterations
) -> DataFrame:
    """Resume Lloyd's algorithm from each stored clustering's centres until the assignments stop changing."""
    stored_by_k = {
        k: list(rows)
        for k, rows in groupby(collect_cluster_centres(clustered_df), lambda row: row.k)
    }
    initial_centres = [
        np.array([row.centre for row in rows]) for rows in stored_by_k.values()
    ]
    with _cached_totals_aggregator(clustered_df) as compute_totals:
        fits = _run_lloyd(initial_centres, compute_totals, max_iterations, _STANDSTILL)
    reassigned_df = _assign_nearest_cluster(
        clustered_df.withColumnRenamed("clusters", "stored"),
        {k: fit.centres for k, fit in zip(stored_by_k, fits)},
        {k: [row.cluster for row in rows] for k, rows in stored_by_k.items()},
    )
    return explode_memberships(reassigned_df).select(
        "k",
        "subreddit",
        "cluster",
        F.try_element_at("stored", "k").alias("stored_cluster"),
    )
