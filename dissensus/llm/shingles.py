"""Word shingle sets and exact Jaccard verification of candidate links within each group.

Texts are compared in bounded-size tiles. In a large group, every member is first compared with a single leader, and
members similar enough to it skip pairwise comparison with each other. Members with too many unique shingles, such as
pages generated from one template, are pruned. If many members remain, as in a long chain of revisions, each is
routed only to the tiles that contain its candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.llm.documents import with_texts
from dissensus.llm.tiles import (
    compare_parts,
    pair_single_part,
    in_parts,
    pair_all_parts,
    pair_candidate_parts,
)
from dissensus.llm.words import (
    Words,
    encode_utf8,
    gram_hashes,
    list_array,
    mix64,
    run_offsets,
    run_starts,
)
from dissensus.operators.joins import with_group_aggregates
from dissensus.sources.scratch import materialize, materialize_narrow

# Approximate text count and maximum total shingle count for one side of a tile.
TILE_TEXTS = 512
TILE_SHINGLES = 2**19
# Up to this many parts, comparing a text with every part is cheaper than looking up which contain its candidates.
FEW_PARTS = 4

_COLUMNS_AT_ONCE = 4096
_MEMBERS = "root long, node long, copies long, size long, content binary, to_leader double, extras array<long>"


@dataclass(frozen=True)
class Shingles:
    """Word n-grams, tokenized on ASCII whitespace. If `fold_case` is set, ASCII letters are lowercased."""

    n: int
    fold_case: bool = False

    def sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each distinct shingle. A text with fewer than n words is a single shingle."""
        n = self.n
        words = Words([text.lower() for text in texts] if self.fold_case else texts)
        padded_hashes = np.zeros(len(words.starts) + n * len(texts), np.uint64)
        positions = np.arange(len(words.starts)) + n * words.owner
        padded_hashes[positions] = words.hashes()
        starts = np.concatenate(
            [
                words.windows(n),
                words.bounds[:-1][(words.counts > 0) & (words.counts < n)],
            ]
        )
        starts.sort(kind="stable")
        text_indices = words.owner[starts]
        shingles = gram_hashes(padded_hashes, n)[positions[starts]]
        for text_shingles in np.split(
            shingles, np.flatnonzero(run_starts(text_indices))
        ):
            text_shingles.sort()
        distinct = run_starts(text_indices, shingles)
        return text_indices[distinct], shingles[distinct]

    def jaccard(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Compute exact Jaccard similarities. Intersections are a product of incidence matrices over shared shingles."""
        texts = left if left is right else [*left, *right]
        text_indices, shingles = self.sets(texts)
        sizes = np.bincount(text_indices)
        order = np.argsort(shingles)
        is_run_start = run_starts(shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = text_indices[order][is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        intersections = (
            np.diag(sizes - np.bincount(rows, minlength=len(sizes)))
            if left is right
            else np.int64(0)
        )
        batch_offsets = run_offsets(np.bincount(columns // _COLUMNS_AT_ONCE))
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            incidence = np.zeros(
                (len(texts), columns[end - 1] % _COLUMNS_AT_ONCE + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] % _COLUMNS_AT_ONCE] = 1
            intersections = intersections + (
                incidence[: len(left)] @ incidence[-len(right) :].T
            ).astype(np.int64)
        return intersections / (
            sizes[: len(left), None] + sizes[-len(right) :] - intersections
        )


def set_digests(shingles: np.ndarray, set_starts: np.ndarray) -> dict[str, np.ndarray]:
    """Return the 128-bit digest (`high` and `low` halves) and `size` of each set starting at `set_starts`."""
    return {
        "high": np.add.reduceat(shingles, set_starts).view(np.int64),
        "low": np.add.reduceat(mix64(shingles), set_starts).view(np.int64),
        "size": np.diff(set_starts, append=len(shingles)),
    }


def _compare_to_leaders(members: DataFrame, shingles: Shingles) -> DataFrame:
    """Add each member's similarity to its group's leader (`to_leader`) and its shingles not in the leader (`extras`).

    The leader is the most central text. It is replicated to each of the group's `parts` and compared one part at a time.
    """

    def compare_to_leader(part: pa.Table, leader: pa.Table) -> pa.Table:
        (text_indices, hashes), (_, leader_hashes) = (
            shingles.sets(encode_utf8(side["content"])) for side in (part, leader)
        )
        is_extra = ~np.isin(hashes, leader_hashes)
        extra_counts = np.bincount(text_indices[is_extra], minlength=len(part))
        similarities = pa.array(
            (part["size"].to_numpy() - extra_counts)
            / (len(leader_hashes) + extra_counts)
        )
        scored = part.drop_columns("part").append_column("to_leader", similarities)
        return scored.append_column(
            "extras", list_array(hashes[is_extra].view(np.int64), extra_counts)
        )

    leaders = members.groupBy("root", "parts").agg(
        F.expr("min_by(content, struct(-centrality, doc)) AS content")
    )
    leaders = leaders.selectExpr(
        "root AS led", "explode(sequence(0L, parts - 1)) AS number", "content"
    )
    parts = members.selectExpr(
        "root",
        "node",
        "copies",
        "size",
        "content",
        "pmod(xxhash64(node), parts) AS part",
    )
    cogrouped = parts.groupBy("root", "part").cogroup(leaders.groupBy("led", "number"))
    return materialize(cogrouped.applyInArrow(compare_to_leader, _MEMBERS))


def _filter_linkable_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes that are linked to their leader or could be linked to another member.

    A shingle unique to one member adds to all its unions but no intersection, giving an upper bound on its similarity.
    """
    by_shingle = members.select(
        "root", "node", F.explode("extras").alias("shingle")
    ).groupBy("root", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    counts = members.drop("content", "extras").join(
        unique_shingles.groupBy("node").count().hint("merge"), "node", "left"
    )
    counts = materialize_narrow(counts.withColumn("own", F.zeroifnull("count")))
    stats = with_group_aggregates(
        counts,
        ["root"],
        F.expr("min(IF(to_leader < 1, own, NULL)) AS fewest"),
        spread_by="node",
    )
    upper_bound = F.expr("greatest(to_leader, (size - own) / (size + fewest))")
    return materialize_narrow(stats.filter(upper_bound >= threshold).select("node"))


def _route_to_candidate_parts(parts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Route each member of a large group to every part containing a node that shares a bucket with it."""
    has_few_parts = F.col("outer") <= FEW_PARTS
    paired = pair_all_parts(parts.filter(has_few_parts))
    remaining = parts.filter(~has_few_parts)
    return (
        paired
        if remaining.isEmpty()
        else paired.unionByName(pair_candidate_parts(remaining, ["root"], buckets))
    )


def confirm_links(
    documents: DataFrame,
    groups: DataFrame,
    buckets: DataFrame,
    shingles: Shingles,
    threshold: float,
    closeness: float,
) -> DataFrame:
    """Return rows of a `node`, a `root` connected to it by verified links, and a partial count of its document `links`.

    `groups` contains each candidate `node` with its group's `root`, a representative `doc`, its `copies`, its `size`
    and its `centrality`, which is used to select leaders. Nodes are candidate pairs if they share a row of `buckets`.
    Members whose similarity to a leader is at least `closeness` are treated as linked to each other.
    """

    def meets_threshold(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        return shingles.jaccard(left, right) >= threshold

    load = F.greatest(F.col("size") / TILE_SHINGLES, F.lit(1 / TILE_TEXTS))
    is_large = F.col("parts") > 1
    members = with_group_aggregates(
        groups, ["root"], F.ceil(F.sum(load)).alias("parts"), spread_by="node"
    )
    members = materialize_narrow(
        members.select("doc", "root", "parts", "node", "copies", "size", "centrality")
    )
    texts = materialize(
        with_texts(members, documents)
        .withColumn("content", F.col("text").cast("binary"))
        .drop("text")
    )
    links = compare_parts(
        pair_single_part(texts.filter(~is_large)), ["root"], meets_threshold
    )
    if not members.filter(is_large).isEmpty():
        scored = _compare_to_leaders(texts.filter(is_large), shingles).withColumn(
            "core", F.col("to_leader") >= closeness
        )
        aggs = F.min("node").alias("first"), F.sum("copies").alias("documents")
        cores = with_group_aggregates(
            scored.filter("core").select("node", "root", "copies"),
            ["root"],
            *aggs,
            spread_by="node"
        )
        links = links.union(cores.selectExpr("node", "first", "documents - copies"))
        linkable = scored.drop("extras", "to_leader").join(
            _filter_linkable_nodes(scored, threshold).hint("merge"), "node"
        )
        links = links.union(
            compare_parts(
                _route_to_candidate_parts(in_parts(linkable, ["root"], load), buckets),
                ["root"],
                meets_threshold,
            )
        )
    return materialize_narrow(links)
