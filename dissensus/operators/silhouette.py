"""Mean silhouette scores using Euclidean distance, computed for all values of k in one pass.

MLlib's evaluator uses squared distances, which gives a different score. The standard silhouette needs
each scored point's sum of distances to every cluster. Identical vectors are deduplicated into weighted
points, which are hash-partitioned into blocks. Each task processes one tile: a pair of blocks, or a
block paired with itself. It computes each distance once and adds it to the sums of both points, so
pairs are never materialised as rows and no task holds more than two blocks.

Scoring every point is quadratic in the number of communities. Scoring a fixed-size sample, stratified
by cluster and still compared against all points, is linear.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dissensus.defaults import SEED
from dissensus.functions.draws import hash_to_uniform
from dissensus.functions.moments import stable_sum
from dissensus.operators.points import (
    MAX_CLUSTERS,
    arrow_to_matrix,
    explode_memberships,
)
from dissensus.session import collect_summary, create_small_dataframe
from dissensus.sources.scratch import materialize

log = logging.getLogger(__name__)

SPACES = ("scaled", "raw")
# Each tile emits sums for all its points, so larger blocks shuffle less. This size takes about 180 MB for k up to 15.
BLOCK_SIZE = 32_768
# Scores lie in [-1, 1]. By Hoeffding's bound, the mean of this many is off by 0.02 with probability below 1e-6.
SAMPLE_SIZE = 75_000
# Minimum expected sample size per cluster. Smaller clusters are scored in full.
MIN_PER_CLUSTER = 100
TIE_PLACES = 9

# Shape of each distance matrix chunk, sized to fit in the CPU cache.
# The column count is a multiple of the row count, so a block has the same chunk boundaries in all its tiles.
_STRIP_ROWS, _STRIP_COLUMNS = 128, 512
_CANCELLATION = 1e-14
_MANY_POINTS = 500_000


@dataclass(frozen=True)
class _ClusterIndex:
    """Parallel arrays describing the clusters of every k, sorted by cluster code: k * 2^32 + cluster."""

    ks: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    def matrix(self, counts: pa.ChunkedArray, field: str) -> np.ndarray:
        """Build a dense point-by-cluster matrix from one field of `counts`."""
        matrix = np.zeros(
            (len(counts), len(self.codes)), np.min_scalar_type(self.sizes.max())
        )
        for chunk in _split_into_chunks(range(len(counts)), _STRIP_COLUMNS):
            lists = counts[chunk].combine_chunks()
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            entries = lists.flatten()
            matrix[chunk][rows, np.searchsorted(self.codes, entries.field("code"))] = (
                entries.field(field)
            )
        return matrix


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_squared_norms = (left**2).sum(axis=1, keepdims=True)
    squared_distances = -2 * left @ right.T
    squared_distances += left_squared_norms
    squared_distances += (right**2).sum(axis=1)
    # Identical points must have a distance of exactly 0, despite floating-point cancellation error.
    squared_distances[squared_distances <= _CANCELLATION * left_squared_norms] = 0
    return np.sqrt(squared_distances, out=squared_distances)


def _split_into_chunks(indices: range, size: int) -> list[slice]:
    return [slice(start, min(start + size, indices.stop)) for start in indices[::size]]


class _DistanceAccumulator:
    """Accumulates per-cluster distance sums in `totals` for the first `num_points` points of a tile."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray, num_points: int):
        self._vectors = vectors
        self._members = members
        self.totals = np.zeros((num_points, members.shape[1]))

    def meet(
        self, left_rows: range, right_rows: slice, symmetric: bool = True
    ) -> np.ndarray:
        """Add the distances to `right_rows` to the totals of `left_rows`.

        Return the right rows' distance sums over the left rows if `symmetric`, otherwise zeros.
        """
        right_members = self._members[right_rows].astype(float)
        right_totals = np.zeros_like(right_members)
        for rows in _split_into_chunks(left_rows, _STRIP_ROWS):
            distances = _distances(self._vectors[rows], self._vectors[right_rows])
            self.totals[rows] += distances @ right_members
            if symmetric:
                right_totals += distances.T @ self._members[rows].astype(float)
        return right_totals

    def add_within(self, indices: range) -> None:
        if len(indices) > 1:
            first_half = indices[: len(indices) // 2]
            second_half = indices[len(indices) // 2 :]
            for chunk in _split_into_chunks(second_half, _STRIP_COLUMNS):
                self.totals[chunk] += self.meet(first_half, chunk)
            self.add_within(first_half)
            self.add_within(second_half)


def _sum_tile_distances(
    tile: pa.Table, cluster_index: _ClusterIndex, spaces: Sequence[str]
) -> Iterator[dict]:
    """Yield, for each chunk of a scored block, its per-cluster sums of distances to the other block.

    A diagonal tile (a block paired with itself) also emits each point's `scored` member count per cluster.
    Only the low block's sums are kept in memory. The high block's are emitted as soon as they are complete.
    """
    order = pc.sort_indices(
        tile, [("block", "ascending"), ("name", "ascending")]
    ).to_numpy()
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    block_ids, point_ids, is_scored = (
        tile[column].to_numpy()[order] for column in ("block", "name", "is_scored")
    )
    low_rows = range(np.count_nonzero(block_ids == low_block))
    members = cluster_index.matrix(tile["counts"], "members")[order]
    scored = (
        cluster_index.matrix(tile["counts"], "scored")[order]
        if low_block == high_block
        else None
    )
    accumulators = [
        _DistanceAccumulator(
            arrow_to_matrix(tile[space])[order], members, len(low_rows)
        )
        for space in spaces
    ]

    def emit_partial_sums(
        indices: range, totals: Sequence[np.ndarray]
    ) -> Iterator[dict]:
        for rows, local_rows in zip(
            _split_into_chunks(indices, _STRIP_ROWS),
            _split_into_chunks(range(len(indices)), _STRIP_ROWS),
        ):
            if is_scored[rows.start]:
                yield {
                    "strip": point_ids[rows.start],
                    "scored": (
                        scored[rows].astype(float).tobytes()
                        if low_block == high_block
                        else None
                    ),
                    "sums": np.stack(
                        [space_totals[local_rows] for space_totals in totals]
                    ).tobytes(),
                }

    if low_block == high_block:
        for acc in accumulators:
            acc.add_within(low_rows)
    for high_rows in _split_into_chunks(
        range(len(low_rows), len(tile)), _STRIP_COLUMNS
    ):
        yield from emit_partial_sums(
            range(len(tile))[high_rows],
            [acc.meet(low_rows, high_rows, is_scored[-1]) for acc in accumulators],
        )
    yield from emit_partial_sums(low_rows, [acc.totals for acc in accumulators])


def _score_chunk(
    scored: np.ndarray, sums: np.ndarray, cluster_index: _ClusterIndex
) -> Iterator[dict]:
    """Yield, for each cluster, the chunk's scored member count and its silhouette sum in each vector space."""
    for k in np.unique(cluster_index.ks):
        k_mask = cluster_index.ks == k
        counts = scored[:, k_mask]
        distance_sums = sums[:, :, k_mask]
        sizes = cluster_index.sizes[k_mask]
        intra_dist = distance_sums / np.maximum(sizes - 1, 1)
        means = distance_sums / sizes
        nearest, second_nearest = np.split(np.partition(means, 1)[:, :, :2], 2, axis=2)
        inter_dist = np.where(means == nearest, second_nearest, nearest)
        max_dist = np.maximum(intra_dist, inter_dist)
        scores = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros_like(max_dist),
            where=(max_dist > 0) & (sizes > 1),
        )
        for code, size, count, totals in zip(
            cluster_index.codes[k_mask],
            sizes,
            counts.sum(0),
            (scores * counts).sum(1).T,
        ):
            yield {
                "k": k,
                "code": code,
                "size": size,
                "scored": int(count),
                "totals": totals,
            }


def _build_weighted_points(
    clustered_df: DataFrame,
    sample_rates: dict[int, float],
    spaces: Sequence[str],
    seed: int,
) -> DataFrame:
    """Deduplicate vectors, recording in `counts` each one's total `members` and `scored` members per cluster.

    `sample_rates` maps each cluster code to the probability that a member is sampled for scoring.
    """
    sample_rate = F.expr(
        f"map({', '.join(f'{code}L, {rate!r}D' for code, rate in sample_rates.items())})[code]"
    )
    members_df = explode_memberships(clustered_df).withColumn(
        "code", F.col("k").cast("long") * 2**32 + F.col("cluster")
    )
    counts_df = (
        members_df.filter(sample_rate.isNotNull())
        .groupBy(*spaces, "code")
        .agg(
            F.min(F.xxhash64("subreddit")).alias("name"),
            F.count("*").alias("members"),
            F.count_if(hash_to_uniform(seed, "subreddit") <= sample_rate).alias(
                "scored"
            ),
        )
    )
    return counts_df.groupBy(*spaces).agg(
        F.min("name").alias("name"),
        F.collect_list(F.struct("code", "members", "scored")).alias("counts"),
        (F.sum("scored") > 0).alias("is_scored"),
    )


def _replicate_to_tiles(points_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate each point to every `tile` whose `low` or `high` block contains it, and repartition by tile.

    Scored blocks are numbered first, and each is paired with itself and every later block.
    Unscored blocks are never paired with each other.
    """
    observation = Observation()
    points_df = materialize(
        points_df.observe(
            observation,
            F.count("*").alias("all"),
            F.count_if("is_scored").alias("scored"),
        )
    )
    num_scored = observation.get["scored"]
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    if num_scored > _MANY_POINTS:
        log.warning(
            "Scoring %d points against all others will be slow; consider a sample",
            num_scored,
        )
    unscored_blocks = math.ceil((observation.get["all"] - num_scored) / block_size)
    # For small inputs, use smaller blocks to keep all cores busy.
    min_scored_blocks = min(
        math.isqrt(2 * parallelism + unscored_blocks**2) - unscored_blocks,
        num_scored // _STRIP_ROWS,
    )
    scored_blocks = max(math.ceil(num_scored / block_size), min_scored_blocks, 1)
    total_blocks = scored_blocks + unscored_blocks
    block_sql = f"int(IF(is_scored, pmod(name, {scored_blocks}), {scored_blocks} + pmod(name, {max(unscored_blocks, 1)}))) AS block"
    replicated_df = points_df.selectExpr(
        "*",
        block_sql,
        f"explode(sequence(0, IF(is_scored, {total_blocks}, {scored_blocks}) - 1)) AS other",
    )
    paired_df = replicated_df.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    tiled_df = paired_df.withColumn(
        "tile", F.expr(f"int(low * (2L * {total_blocks} - low - 1) DIV 2 + high)")
    )
    return tiled_df.repartitionById(
        scored_blocks * total_blocks - math.comb(scored_blocks, 2), "tile"
    )


def compute_silhouette_scores(
    clustered_df: DataFrame,
    spaces: Sequence[str] = SPACES,
    sample_size: int | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Compute, per k, the number of `points` and a mean `<space>_silhouette` for each vector column in `spaces`.

    A point in a singleton cluster scores 0. The mean is null unless there are at least two clusters and
    more points than clusters. It is exact unless `sample_size` is set and below the number of points.
    The input is read several times, so it should be materialised.
    """
    spark = clustered_df.sparkSession
    cluster_sizes = sorted(
        collect_summary(
            explode_memberships(clustered_df).groupBy("k", "cluster").count(),
            "clusters",
            MAX_CLUSTERS,
        )
    )
    sizes_by_k: dict[int, list[int]] = {}
    for k, _, size in cluster_sizes:
        sizes_by_k.setdefault(k, []).append(size)
    totals_df = create_small_dataframe(
        spark,
        [(k, sum(sizes)) for k, sizes in sizes_by_k.items()],
        "k int, points bigint",
    )
    strata = [
        (k, k * 2**32 + cluster, size)
        for k, cluster, size in cluster_sizes
        if 1 < len(sizes_by_k[k]) < sum(sizes_by_k[k])
    ]
    if not strata:
        return totals_df.withColumns(
            {f"{space}_silhouette": F.lit(None).cast("double") for space in spaces}
        )
    cluster_index = _ClusterIndex(*np.array(strata).T)
    sample_rates = {
        code: (
            max(sample_size / sum(sizes_by_k[k]), MIN_PER_CLUSTER / size)
            if sample_size
            else 1.0
        )
        for k, code, size in strata
    }

    def sum_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"strip": pa.int64(), "scored": pa.binary(), "sums": pa.binary()}
        )
        for chunk in _sum_tile_distances(
            pa.Table.from_batches(batches), cluster_index, spaces
        ):
            yield pa.RecordBatch.from_pylist([chunk], schema)

    def score_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scored, sums = 0, 0
        for batch in batches:
            scored = sum(
                (np.frombuffer(part.as_py()) for part in batch["scored"].drop_null()),
                scored,
            )
            sums = sum((np.frombuffer(part.as_py()) for part in batch["sums"]), sums)
        num_clusters = len(cluster_index.codes)
        scores = _score_chunk(
            scored.reshape(-1, num_clusters),
            sums.reshape(len(spaces), -1, num_clusters),
            cluster_index,
        )
        int64_fields = dict.fromkeys(("code", "size", "scored"), pa.int64())
        schema = pa.schema(
            {"k": pa.int32(), **int64_fields, "totals": pa.list_(pa.float64())}
        )
        yield pa.RecordBatch.from_pylist(list(scores), schema)

    chunk_scores_df = (
        _replicate_to_tiles(
            _build_weighted_points(clustered_df, sample_rates, spaces, seed), block_size
        )
        .groupBy("tile")
        .applyInArrow(sum_tile_batches, "strip long, scored binary, sums binary")
        .groupBy("strip")
        .applyInArrow(
            score_chunk_batches,
            "k int, code bigint, size bigint, scored bigint, totals array<double>",
        )
    )
    cluster_means = (
        F.try_divide(stable_sum(f"totals[{index}]"), F.sum("scored")).alias(space)
        for index, space in enumerate(spaces)
    )
    weighted_means = (
        (stable_sum(f"size * {space}") / F.sum("size")).alias(f"{space}_silhouette")
        for space in spaces
    )
    return totals_df.join(
        chunk_scores_df.groupBy("k", "code", "size")
        .agg(*cluster_means)
        .groupBy("k")
        .agg(*weighted_means),
        "k",
        "left",
    )


def is_estimate(sample_size: int | None) -> Column:
    """Return a column indicating whether a row of `compute_silhouette_scores` was estimated from a sample."""
    return (F.col("points") > sample_size if sample_size else F.lit(False)).alias(
        "is_estimate"
    )


def best_k(scores: DataFrame, by: str = "raw_silhouette") -> DataFrame:
    """Return the row with the highest non-null score, if any. Ties go to the smallest k."""
    return (
        scores.filter(F.col(by).isNotNull())
        .orderBy(F.round(by, TIE_PLACES).desc(), "k")
        .limit(1)
    )
