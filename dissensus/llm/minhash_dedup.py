"""Cluster near-duplicate documents using an inverted index of MinHash signatures (Broder, 1997).

1. Documents with identical shingle sets collapse into one node, which is indexed under each (coordinate, value) of
   its signature. Sets with Jaccard similarity s collide in a coordinate with probability s, so a pair at the
   threshold reaches some minimum number of collisions T with high probability.
2. Such a pair must share a posting list outside the T - 1 longest lists of either node (Li, Lu and Lu, 2008). Those
   lists are skipped, and only the rest, the node's prefix, are merged. The skipped coordinates are then probed for
   each candidate pair, and a pair is pruned as soon as it can no longer reach T.
3. The remaining pairs are verified on their full shingle sets, and the edges are grouped into connected components.

The members of a posting list are first compared with its head, the member with the highest centrality. Those that
match are already connected, so pairs among them are skipped too, and a list of a million near duplicates needs only
a million comparisons. Unmatched members are compared with all members in tiles.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.llm.components import connected_components
from dissensus.llm.documents import DOC_KEY_TYPE, select_keyed_texts, without
from dissensus.llm.shingles import Shingles, confirm_links, set_digests
from dissensus.llm.tiles import compare_parts, in_parts, pair_all_parts
from dissensus.llm.words import (
    chunk_batches,
    encode_utf8,
    list_array,
    mix64,
    run_starts,
)
from dissensus.operators.joins import lookup_join, with_group_aggregates
from dissensus.sources.scratch import materialize_narrow

# Approximate number of signatures on each side of a tile.
TILE_SIGNATURES = 512

_SIGNED = f"doc {DOC_KEY_TYPE}, high long, low long, size long, signature array<int>, labels binary"
_SET = ["high", "low"]


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for linking documents whose sets of `shingles` have a Jaccard similarity of at least `threshold`.

    `coordinates` is the signature length. `miss_rate` bounds the false negative probability for a pair exactly at
    the threshold; more similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingles: Shingles = Shingles(5, fold_case=True)
    coordinates: int = 96
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.shingles.n >= 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], miss_rate in (0, 1) and a shingle at least one word"
            )
        if self.coordinates % 8 or self.min_collisions < 1:
            raise ValueError(
                "coordinates must be a multiple of 8, and enough for this threshold and miss_rate"
            )

    @property
    def min_collisions(self) -> int:
        """The number of collisions required for a match, set as high as `miss_rate` allows."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def _compute_signatures(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each row's set digest, set `size` (0 without words), `signature` and `labels` (each value's low byte)."""
    num_hashes = settings.coordinates
    multipliers = mix64(np.arange(1, num_hashes + 1)) | 1

    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            row_indices, shingles = settings.shingles.sets(encode_utf8(batch["text"]))
            set_starts = np.flatnonzero(run_starts(row_indices))
            minhashes = mix64(
                np.column_stack(
                    [
                        np.minimum.reduceat(shingles * multiplier, set_starts)
                        for multiplier in multipliers
                    ]
                )
            )
            signatures = pa.record_batch(
                {
                    **set_digests(shingles, set_starts),
                    "signature": list_array(
                        minhashes.astype(np.int32).ravel(),
                        [num_hashes] * len(set_starts),
                    ),
                    "labels": pa.array(
                        [row.tobytes() for row in minhashes.astype(np.uint8)],
                        pa.binary(),
                    ),
                }
            )
            set_indices = np.full(len(batch), -1)
            set_indices[row_indices[set_starts]] = np.arange(len(set_starts))
            yield signatures.take(
                pa.array(set_indices, mask=set_indices < 0)
            ).add_column(0, "doc", batch["doc"])

    return (
        select_keyed_texts(documents)
        .mapInArrow(minhash_batches, _SIGNED)
        .withColumn("size", F.zeroifnull("size"))
    )


def prefix_postings(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return one row per `node` and `posting` list in its prefix, excluding singleton lists.

    Posting lists are ordered globally, shortest first. The hash of a shingle shared by a third of the corpus
    therefore appears only in the prefixes of nodes with few rarer values. A node's `centrality` is the total length
    of its posting lists; among variants of a text, it is highest for the original.
    """
    # Repartition first: exploding to one row per coordinate is far more work than the stored size suggests.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = nodes.select("node", "signature").repartition(
        num_partitions, "node"
    )
    postings = repartitioned.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    ).selectExpr("node", "shiftleft(bigint(value), 32) + coordinate AS posting")
    list_length = F.count("*").alias("length")
    shared_postings = with_group_aggregates(
        postings, ["posting"], list_length, spread_by="node", having=F.col("length") > 1
    )
    node_postings = (
        shared_postings.repartition("node")
        .groupBy("node")
        .agg(F.collect_list(F.struct("length", "posting")).alias("lists"))
    )
    prefix = F.slice(F.sort_array("lists"), 1, F.size("lists") - (min_collisions - 1))
    centrality = F.expr(
        "aggregate(lists.length, 0L, (total, length) -> total + length)"
    )
    candidate_nodes = node_postings.filter(
        F.size("lists") >= min_collisions
    ).withColumn("centrality", centrality)
    return candidate_nodes.select(
        "node", "centrality", F.explode(prefix["posting"]).alias("posting")
    )


def has_enough_collisions(
    left: Sequence[bytes],
    right: Sequence[bytes],
    pairs: tuple[np.ndarray, np.ndarray],
    settings: MinHashSettings,
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs with at least `settings.min_collisions` matching labels.

    Coordinates are compared eight at a time, and pairs with too many mismatches are pruned early. Equal values
    have equal labels, so collisions may be overcounted by chance but are never undercounted.
    """
    num_chunks = settings.coordinates // 8
    left_chunks, right_chunks = (
        np.frombuffer(b"".join(side), np.uint64).reshape(-1, num_chunks).T
        for side in (left, right)
    )
    left_idx, right_idx = pairs
    is_match, active_idx = np.zeros(len(left_idx), bool), np.arange(len(left_idx))
    mismatch_budget = np.full(
        len(left_idx), settings.coordinates - settings.min_collisions
    )
    for left_chunk, right_chunk in zip(left_chunks, right_chunks):
        mismatch_budget -= np.bitwise_count(
            (
                left_chunk[left_idx].view(np.uint8)
                != right_chunk[right_idx].view(np.uint8)
            ).view(np.uint64)
        )
        if (mismatch_budget < 0).any():
            active_idx, left_idx, right_idx, mismatch_budget = (
                values[mismatch_budget >= 0]
                for values in (active_idx, left_idx, right_idx, mismatch_budget)
            )
    is_match[active_idx] = True
    return is_match


def _matches_with_heads(
    postings: DataFrame, labelled: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the matching pairs of a `node` and a head (`root`) of its posting lists, comparing each pair once."""

    @F.arrow_udf("boolean")
    def matches_head(node_labels: pa.Array, head_labels: pa.Array) -> pa.Array:
        row_indices = np.arange(len(node_labels))
        return pa.array(
            has_enough_collisions(
                encode_utf8(node_labels),
                encode_utf8(head_labels),
                (row_indices, row_indices),
                settings,
            )
        )

    pairs = postings.select("node", "root").distinct().join(labelled, "node")
    head_agg = F.max(F.when(F.expr("node = root"), F.col("labels"))).alias("head")
    pairs_with_head = with_group_aggregates(
        materialize_narrow(pairs), ["root"], head_agg, spread_by="node"
    )
    return materialize_narrow(
        pairs_with_head.filter(matches_head("labels", "head")).select("node", "root")
    )


def _retained_pairs(
    nodes: DataFrame, prefixes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (`node`, `root`) edges connecting all nodes that share a posting list and have enough collisions."""

    def compute_match_matrix(
        left: Sequence[bytes], right: Sequence[bytes]
    ) -> np.ndarray:
        all_pairs = np.divmod(np.arange(len(left) * len(right)), len(right))
        return has_enough_collisions(left, right, all_pairs, settings).reshape(
            len(left), len(right)
        )

    labelled = nodes.select("node", "copies", "labels").hint("merge")
    posting_aggs = F.expr("max_by(node, struct(centrality, node)) AS root"), F.count(
        "*"
    ).alias("members")
    postings = with_group_aggregates(
        prefixes,
        ["posting"],
        *posting_aggs,
        spread_by="node",
        having=F.col("members") > 1,
    )
    postings = materialize_narrow(postings.drop("centrality"))
    head_matches = _matches_with_heads(postings, labelled, settings)

    # Skip two-member lists: the head comparison already covered their only pair.
    non_head_postings = postings.filter("members > 2 AND node != root")
    flagged = non_head_postings.join(
        head_matches.withColumn("core", F.lit(True)).hint("merge"),
        ["node", "root"],
        "left",
    )
    members = materialize_narrow(
        flagged.select("posting", "node", F.isnotnull("core").alias("core"))
    )
    parts = in_parts(members, ["posting"], F.lit(1 / TILE_SIGNATURES)).join(
        labelled, "node"
    )
    tile_matches = compare_parts(
        pair_all_parts(parts.withColumnRenamed("labels", "content")),
        ["posting"],
        compute_match_matrix,
    )
    return head_matches.union(tile_matches.drop("links"))


def _earliest_doc() -> Column:
    return F.min(F.struct(F.isnull("doc.doc_id"), "doc"))["doc"]


def _assign_components(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each document's `doc` key, shingle set `size` and component's `first` doc (null if it has no duplicates)."""
    signatures = materialize_narrow(_compute_signatures(documents, settings))
    signature_aggs = (
        F.first(name).alias(name) for name in ("size", "signature", "labels")
    )
    non_empty_docs = signatures.filter("size > 0")
    empty_docs = signatures.filter("size = 0")
    distinct_sets = non_empty_docs.groupBy(*_SET).agg(
        _earliest_doc().alias("doc"), F.count("*").alias("copies"), *signature_aggs
    )
    nodes = materialize_narrow(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    prefixes = materialize_narrow(prefix_postings(nodes, settings.min_collisions))
    candidate_components = connected_components(
        _retained_pairs(nodes, prefixes, settings)
    )
    groups = candidate_components.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()
    groups = groups.join(
        nodes.select("node", "doc", "copies", "size").hint("merge"), "node"
    )
    groups = groups.join(
        prefixes.select("node", "centrality").dropDuplicates(["node"]).hint("merge"),
        "node",
    )
    buckets = prefixes.select("node", "posting")
    verified_edges = confirm_links(
        documents,
        groups,
        buckets,
        settings.shingles,
        settings.threshold,
        settings.threshold,
    )

    node_roots = nodes.select("node", "doc", "copies", *_SET).join(
        connected_components(verified_edges).hint("merge"), "node", "left"
    )
    component_aggs = _earliest_doc().alias("first"), F.sum("copies").alias("rows")
    components = node_roots.withColumn("root", F.coalesce("root", "node"))
    representatives = with_group_aggregates(
        components,
        ["root"],
        *component_aggs,
        spread_by="node",
        having=F.col("rows") > 1,
    ).select(*_SET, "first")
    assigned_docs = lookup_join(
        non_empty_docs, representatives, _SET, "left", spread_by="doc", small=False
    )
    return assigned_docs.unionByName(empty_docs, allowMissingColumns=True).select(
        "doc", "size", "first"
    )


def minhash_components(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Group documents into connected components by shingle set similarity, with no false positive edges.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`
    (whether the two ids match). Texts are not truncated, and a text shorter than a shingle counts as one shingle.

    Null and blank texts have no shingles and no edges. Duplicate rows each produce an output row, and are all
    `kept` if their id is the smallest. Rows are compared regardless of id; a row with a null id is `kept` only if
    every id in its component is null. Empty input returns no rows. Other columns are ignored, whatever their names.
    """
    doc_id = F.col("doc.doc_id")
    component_id = F.coalesce("first.doc_id", "doc.doc_id")
    return _assign_components(documents, settings).select(
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_minhash_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, with the smallest id and all its columns. Rows without words are all kept."""
    duplicates = _assign_components(documents, settings).filter("first IS NOT NULL")
    return without(
        documents,
        materialize_narrow(
            duplicates.selectExpr("doc", "doc = first AS keep_one").distinct()
        ),
    )
