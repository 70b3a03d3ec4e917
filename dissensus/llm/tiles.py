"""Pairwise comparison within groups, using bounded-size tiles that emit per-node summaries instead of pairs."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.operators.joins import lookup_join, with_group_aggregates

# Maps a tile's left and right contents to a boolean adjacency matrix. Both arguments may be the same object.
Comparison = Callable[[Sequence, Sequence], np.ndarray]


def pair_single_part(members: DataFrame) -> DataFrame:
    """Assign all members to one self-paired partition, for groups known to fit in a single tile."""
    return members.withColumns({"part": F.lit(0), "other": F.lit(0)})


def in_parts(members: DataFrame, group: Sequence[str], load: Column) -> DataFrame:
    """Hash-partition each group so that every partition has a total `load` of about 1.

    Each member must be compared with the first `partners` partitions. Members flagged as `core` need not be
    compared with each other, so their partitions are numbered last and paired only with the `outer` ones.
    """
    is_core = F.col("core")
    node_hash = F.xxhash64("node")
    num_outer, num_inner = (
        F.ceil(F.sum(F.when(condition, load).otherwise(0)))
        for condition in (~is_core, is_core)
    )
    part_counts = num_outer.alias("outer"), num_inner.alias("inner")
    with_counts = with_group_aggregates(
        members, group, *part_counts, spread_by="node", having=F.col("outer") > 0
    )
    return with_counts.withColumns(
        {
            "part": F.when(
                is_core, F.col("outer") + F.pmod(node_hash, "inner")
            ).otherwise(F.pmod(node_hash, "outer")),
            "partners": F.col("outer") + F.when(is_core, 0).otherwise(F.col("inner")),
        }
    ).drop("inner")


def pair_all_parts(partitioned: DataFrame) -> DataFrame:
    """Explode each member into one row per partner partition, identified by `other`."""
    return partitioned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )


def pair_candidate_parts(
    partitioned: DataFrame, group: Sequence[str], buckets: DataFrame
) -> DataFrame:
    """Pair each member with only the partner partitions that contain a node from one of its buckets.

    `buckets` has a `node` column and the bucket key columns. In a chain of similar members, each member is
    replicated to only a few tiles regardless of chain length. Partition sets are stored as paged bitmaps,
    with 64 partitions per row.
    """
    bucket_key = [*group, *buckets.drop("node").columns]
    nodes = buckets.join(partitioned.select("node", *group, "part", "partners"), "node")
    bitmaps = nodes.groupBy(*bucket_key, F.expr("part div 64 AS page")).agg(
        F.expr("bit_or(shiftleft(1L, int(part % 64))) AS bits")
    )
    joined = lookup_join(
        nodes, bitmaps, bucket_key, "inner", spread_by="node", small=False
    ).filter("page * 64 < partners")
    pages = joined.groupBy("node", "page").agg(F.bit_or("bits").alias("bits"))
    part_ids = F.expr(
        "filter(sequence(page * 64, page * 64 + 63), part -> getbit(bits, int(part % 64)) = 1)"
    )
    return partitioned.join(
        pages.select("node", F.explode(part_ids).alias("other")), "node"
    ).filter("other < partners")


def _build_tiles(paired: DataFrame, group: Sequence[str]) -> DataFrame:
    """Build one row per partition pair. A self-pair is flagged `alone` and has all its members in `left`."""
    member = F.struct("node", "copies", "content")
    tiles = paired.groupBy(
        *group,
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
    ).agg(
        F.collect_list(F.when(F.expr("part <= other"), member)).alias("left"),
        F.collect_list(F.when(F.expr("part > other"), member)).alias("right"),
    )
    return tiles.select("left", "right", F.expr("low = high AS alone"))


def _component_roots(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum node ID in each node's connected component, for both sides of a tile."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        next_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _summarize_tile(
    left: list[dict], right: list[dict], compare: Comparison
) -> Iterator[np.ndarray]:
    left_nodes, left_copies, left_contents = left_cols = list(
        zip(*(row.values() for row in left))
    )
    right_nodes, right_copies, right_contents = (
        left_cols if right is left else zip(*(row.values() for row in right))
    )
    adjacency = compare(left_contents, right_contents)
    left_roots, right_roots = _component_roots(
        np.array(left_nodes), np.array(right_nodes), adjacency
    )
    if right is left:
        np.fill_diagonal(adjacency, False)
    else:
        yield np.array([right_nodes, right_roots, left_copies @ adjacency])
    yield np.array([left_nodes, left_roots, adjacency @ right_copies])


def compare_parts(
    paired: DataFrame, group: Sequence[str], compare: Comparison
) -> DataFrame:
    """Compare the members of each partition pair. Each member has a `node` ID, `content` and a count of `copies`.

    Returns one row per tile and linked node, with the minimum node ID in its component as `root` and its
    degree, weighted by its neighbours' `copies`, as `links`.
    """

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_index in range(len(batch)):
            left, right, is_self_pair = (
                column[row_index].as_py() for column in batch.columns
            )
            if is_self_pair or (left and right):
                yield from _summarize_tile(
                    left, left if is_self_pair else right, compare
                )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if summaries := list(summarize_batch(batch)):
                yield pa.record_batch(
                    list(np.hstack(summaries)), ["node", "root", "links"]
                )

    return (
        _build_tiles(paired, group)
        .mapInArrow(compare_tiles, "node long, root long, links long")
        .filter("links > 0")
    )
