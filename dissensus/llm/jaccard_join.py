"""Jaccard similarity join and near-duplicate removal over word shingle sets.

1. Collapse documents with identical shingle sets into a single node.
2. Generate candidate pairs from nodes that share an LSH forest prefix, then filter them by sketch distance.
3. Verify candidates within each connected component using exact Jaccard similarity.

Both comparison stages run in bounded tiles and skip pairs whose members are both close to their group's leader.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.llm.components import connected_components
from dissensus.llm.documents import (
    DOC_KEY_TYPE,
    attach_results,
    broadcast_if_small,
    select_keyed_texts,
    document_key,
    without,
)
from dissensus.llm.lsh_forest import DEPTH, matched_prefixes, compute_signatures
from dissensus.llm.shingles import Shingles, confirm_links, set_digests
from dissensus.llm.tiles import compare_parts, in_parts, pair_all_parts
from dissensus.llm.words import chunk_batches, encode_utf8, list_array, run_starts
from dissensus.operators.joins import lookup_join, with_group_aggregates
from dissensus.session import run_concurrently
from dissensus.sources.scratch import materialize_narrow

# Approximate number of sketches on each side of a comparison tile.
TILE_SKETCHES = 1024

_SKETCH_DEVIATIONS = 6
_SIGNED = f"doc {DOC_KEY_TYPE}, high long, low long, size long, paths array<long>, sketch array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose sets of `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    The LSH forest finds a pair exactly at the threshold with probability `target_recall`. Recall is higher for
    more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], target_recall in (0, 1) and shingle_words at least 1"
            )


def _compute_signatures(
    documents: DataFrame, shingle_words: int, trees: int
) -> DataFrame:
    """Compute the 128-bit digest, size and LSH signature of each non-blank document's shingle set."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            doc_indices, shingles = Shingles(shingle_words).sets(
                encode_utf8(batch["text"])
            )
            doc_offsets = np.flatnonzero(run_starts(doc_indices))
            paths, sketches = compute_signatures(shingles, doc_offsets, trees)
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_indices[doc_offsets]),
                    **set_digests(shingles, doc_offsets),
                    "paths": list_array(paths.ravel(), [trees] * len(doc_offsets)),
                    "sketch": list_array(
                        sketches.ravel(), [sketches.shape[1]] * len(doc_offsets)
                    ),
                }
            )

    return select_keyed_texts(documents).mapInArrow(compute_batch_signatures, _SIGNED)


def _candidate_components(
    shingle_sets: DataFrame, prefix_matches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each `node` in the candidate graph with the `root` of its connected component.

    The sketch filter only rejects pairs whose Hamming distance is far above that expected at the threshold.
    """
    num_bits = similarity.trees * DEPTH
    mismatch_prob = (1 - similarity.threshold) / 2
    max_distance = num_bits * mismatch_prob + _SKETCH_DEVIATIONS * math.sqrt(
        num_bits * mismatch_prob * (1 - mismatch_prob)
    )

    def sketches_match(left: Sequence, right: Sequence) -> np.ndarray:
        left_words, right_words = (
            np.array(side, np.int64).view(np.uint64).T for side in (left, right)
        )
        mismatch_counts = (
            np.bitwise_count(a[:, None] ^ b).astype(np.int32)
            for a, b in zip(left_words, right_words)
        )
        return sum(mismatch_counts) <= max_distance

    bucket_keys = ["tree", "prefix"]
    sketches = prefix_matches.join(
        shingle_sets.select("node", "copies", F.col("sketch").alias("content")), "node"
    )
    bucket_aggs = (
        F.count("*").alias("nodes"),
        F.min("node").alias("root"),
        F.min_by("content", "node").alias("leader"),
    )
    with_leaders = with_group_aggregates(
        sketches,
        bucket_keys,
        *bucket_aggs,
        spread_by="node",
        having=F.expr("nodes > 1"),
    )
    leader_distance = F.expr(
        "aggregate(zip_with(content, leader, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
    )
    members = materialize_narrow(
        with_leaders.withColumn("core", leader_distance <= max_distance).drop("leader")
    )

    non_core_edges = compare_parts(
        pair_all_parts(in_parts(members, bucket_keys, F.lit(1 / TILE_SKETCHES))),
        bucket_keys,
        sketches_match,
    )
    components = connected_components(
        members.filter("core")
        .select("node", "root")
        .union(non_core_edges.drop("links"))
    )
    return components.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()


def _similarity_classes(
    documents: DataFrame,
    similarity: SimilaritySettings,
    closeness: float,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return each linked `doc` with its row count (`rows`), its cluster's representative (`first`) and `n_links`.

    Members with similarity >= `closeness` to the leader of a large group are treated as linked to each other.
    If `among` is given, only rows whose `doc` appears in it are considered.
    """
    signatures = _compute_signatures(
        documents, similarity.shingle_words, similarity.trees
    )
    signatures = materialize_narrow(
        signatures
        if among is None
        else signatures.join(among.hint("merge"), "doc", "semi")
    )
    min_doc = F.min(F.struct(F.isnull("doc.doc_id"), "doc"))["doc"]
    signature_aggs = (F.first(name).alias(name) for name in ("size", "paths", "sketch"))
    shingle_sets = signatures.groupBy("high", "low").agg(
        min_doc.alias("doc"), F.count("*").alias("copies"), *signature_aggs
    )
    shingle_sets = materialize_narrow(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )

    prefix_matches = matched_prefixes(
        shingle_sets, similarity.trees, similarity.threshold, similarity.target_recall
    )
    node_metadata = shingle_sets.selectExpr(
        "node", "doc", "copies", "size", "copies AS centrality"
    )
    candidates = _candidate_components(shingle_sets, prefix_matches, similarity).join(
        node_metadata, "node"
    )
    shingles = Shingles(similarity.shingle_words)
    verified_links = confirm_links(
        documents, candidates, prefix_matches, shingles, similarity.threshold, closeness
    )

    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_sets = (
        shingle_sets.join(link_counts, "node", "left")
        .join(connected_components(verified_links), "node", "left")
        .selectExpr(
            "high",
            "low",
            "doc",
            "coalesce(root, node) AS root",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
    )
    clusters = with_group_aggregates(
        labelled_sets.filter("n_links > 0"),
        ["root"],
        min_doc.alias("first"),
        spread_by="high",
    ).drop("doc")
    row_counts = signatures.groupBy("doc", "high", "low").agg(
        F.count("*").alias("rows")
    )
    labelled_docs = lookup_join(
        row_counts, clusters, ["high", "low"], "inner", spread_by="doc", small=False
    )
    return materialize_narrow(labelled_docs.select("doc", "rows", "first", "n_links"))


def jaccard_join(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Link documents with similar word shingle sets, with no false positives.

    Returns the documents with `n_links`, the number of other rows each is linked to, and `class_id`, the minimum
    id in its cluster (connected component). Exact duplicates need no pairwise comparisons. Neither do texts within
    half the maximum distance of their group's leader, which are linked by the triangle inequality. Every other
    text is compared with all its candidates, with no cap on their number.

    Texts are tokenized on ASCII whitespace and never truncated. A text shorter than one shingle is linked only to
    its exact duplicates. Null and blank texts have no links. Duplicate rows are linked like any other exact
    duplicates, and rows are compared regardless of id; `class_id` is null if all ids in the cluster are null.
    Empty input returns no rows. Existing `n_links` and `class_id` columns are overwritten, and all other columns
    are preserved.
    """
    clusters = _similarity_classes(
        documents, similarity, closeness=(1 + similarity.threshold) / 2 + 1e-12
    )
    results = broadcast_if_small(
        clusters.select("doc", F.col("first.doc_id").alias("class_id"), "n_links")
    )
    return attach_results(documents, results).withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "n_links": F.zeroifnull("n_links"),
        }
    )


def _find_duplicates(documents: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each duplicate `doc`, with `keep_one` set if one of its rows should be retained."""
    clusters = _similarity_classes(
        documents, similarity, closeness=similarity.threshold
    )
    return clusters.filter("doc != first OR rows > 1").selectExpr(
        "doc", "doc = first AS keep_one"
    )


def _find_duplicates_by_originals(
    documents: DataFrame, originals: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find duplicates by comparing the documents' original texts, which are matched to them by id and line hashes."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    current_lines = documents.select(
        "doc_id", document_key().alias("row"), line_hashes.alias("left_over")
    )
    original_lines = originals.select(
        "doc_id", document_key().alias("doc"), line_hashes.alias("lines")
    )
    matched = original_lines.join(current_lines.hint("merge"), "doc_id").filter(
        F.size(F.array_except("left_over", "lines")) == 0
    )
    lineage = materialize_narrow(matched.select("doc", "row"))
    clusters = _similarity_classes(
        originals, similarity, closeness=similarity.threshold, among=lineage
    )
    duplicates = clusters.filter("first.doc_id < doc.doc_id").join(
        lineage.hint("merge"), "doc"
    )
    return duplicates.selectExpr("row AS doc", "false AS keep_one")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate each `jaccard_join` cluster to exactly one row with the minimum id. Unlinked rows are all kept.

    Link counts are not needed, so a text linked to its group's leader requires no further comparisons.

    Line deduplication can hide a near duplicate by leaving only the lines in which it differs. If the `originals`
    from before that step are given, a row is also dropped when its original shares a cluster with the original of
    a row with a smaller id. A row's original has the same id and contains all its lines. Rows without an original
    are compared on their current text only.

    Empty input returns no rows. Retained rows keep all their columns, regardless of column names.
    """
    if originals is None:
        return without(documents, _find_duplicates(documents, similarity))
    jobs = [
        partial(_find_duplicates, documents, similarity),
        partial(_find_duplicates_by_originals, documents, originals, similarity),
    ]
    current_duplicates, original_duplicates = run_concurrently(
        documents.sparkSession, jobs
    )
    duplicates = (
        current_duplicates.union(original_duplicates)
        .groupBy("doc")
        .agg(F.min("keep_one").alias("keep_one"))
    )
    return without(documents, materialize_narrow(duplicates))
