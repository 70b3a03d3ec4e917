"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a DataFrame.

In each tree, a set has a `path` of eight one-byte MinHash labels packed into one integer. Sorted by path, a
tree's rows form a prefix trie in which each trie node is a contiguous range of rows. Two sets with Jaccard
similarity s share a prefix of length d with probability at least s ** d.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.llm.words import mix64
from dissensus.operators.joins import with_group_aggregates
from dissensus.session import collect_summary
from dissensus.sources.scratch import materialize_narrow

DEPTH = 8


def compute_signatures(
    shingles: np.ndarray, set_starts: np.ndarray, trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one path per tree and a sketch of one extra bit per MinHash for each set starting at `set_starts`."""
    values = shingles.astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, trees * DEPTH + 1)).astype(np.uint32) | 1
    minhashes = mix64(
        np.column_stack(
            [
                np.minimum.reduceat(values * multiplier, set_starts)
                for multiplier in multipliers
            ]
        )
    )
    sketch_bits = np.pad(minhashes >> 63 == 1, ((0, 0), (0, -len(multipliers) % 64)))
    return minhashes.astype(np.uint8).view("<i8"), np.packbits(
        sketch_bits, axis=1
    ).view("<i8")


def recall(depths: Sequence[int], similarity: float) -> float:
    """Return the probability that two sets share a prefix in at least one tree, given each tree's depth."""
    return 1 - math.prod(1 - similarity**depth for depth in depths)


def _prefix(depth: Column | int) -> Column:
    return F.call_function("shiftright", F.col("path"), 8 * (DEPTH - F.lit(depth)))


def _count_pairs_by_depth(
    entries: DataFrame, floor: int
) -> dict[tuple[int, int], float]:
    """Count the pairs of sets that share a prefix, for each tree and depth.

    Counts are aggregated map-side, so even a prefix shared by a third of all sets shuffles only one row per task.
    """
    levels = entries.withColumn(
        "depth", F.explode(F.sequence(F.lit(floor), F.lit(DEPTH)))
    )
    bucket_sizes = levels.groupBy("tree", "depth", _prefix(F.col("depth"))).agg(
        F.count("*").cast("double").alias("sets")
    )
    pair_counts = bucket_sizes.groupBy("tree", "depth").agg(
        F.expr("sum(sets * (sets - 1) / 2)")
    )
    return {
        (tree, depth): count
        for tree, depth, count in collect_summary(pair_counts, "levels of trees")
    }


def shorten_prefixes(
    pair_counts: Mapping[tuple[int, int], float],
    trees: int,
    floor: int,
    threshold: float,
    target_recall: float,
) -> list[int]:
    """Choose a depth per tree by greedily shortening full paths until recall at the threshold meets the target.

    Each step drops one label from the tree that adds the fewest candidate pairs relative to the recall gained.
    A tree in which boilerplate gives many texts the same leading labels therefore keeps its long prefixes.
    """
    depths = [DEPTH] * trees

    def marginal_cost(tree: int) -> tuple[float, int]:
        depth = depths[tree]
        added_pairs = pair_counts.get((tree, depth - 1), 0) - pair_counts.get(
            (tree, depth), 0
        )
        return (
            added_pairs
            / math.log((1 - threshold**depth) / (1 - threshold ** (depth - 1))),
            -depth,
        )

    while recall(depths, threshold) < target_recall:
        depths[
            min(
                (tree for tree in range(trees) if depths[tree] > floor),
                key=marginal_cost,
            )
        ] -= 1
    return depths


def matched_prefixes(
    sets: DataFrame, trees: int, threshold: float, target_recall: float
) -> DataFrame:
    """Expand each set's `paths` into (`tree`, `prefix`, `node`) rows, keeping prefixes another set may share."""
    feasible_depths = [
        depth
        for depth in range(1, DEPTH + 1)
        if recall([depth] * trees, threshold) >= target_recall
    ]
    if not feasible_depths:
        raise ValueError(
            f"{trees} trees can't reach a recall of {target_recall} at a similarity of {threshold}"
        )
    floor = max(1, feasible_depths[-1] - 1)
    entries = sets.select(
        "node", F.posexplode("paths").alias("tree", "path")
    ).withColumn("stem", _prefix(floor))
    bucket_size = F.count("*").alias("company")
    is_shared = F.expr("company > 1")
    entries = materialize_narrow(
        with_group_aggregates(
            entries, ["tree", "stem"], bucket_size, spread_by="node", having=is_shared
        )
    )
    depths = shorten_prefixes(
        _count_pairs_by_depth(entries, floor), trees, floor, threshold, target_recall
    )
    return entries.select(
        "tree", _prefix(F.lit(depths)[F.col("tree")]).alias("prefix"), "node"
    )
