"""Tests for the Jaccard join against a brute-force comparison of all document pairs."""

import numpy as np
import pytest

from dissensus.llm import jaccard_join as module
from dissensus.llm import queries, shingles
from dissensus.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_join,
)
from dissensus.llm.lsh_forest import DEPTH, recall, shorten_prefixes, compute_signatures
from dissensus.llm.words import mix64
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    Rows,
    assert_columns_preserved,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

TEXT = generate_text(0, 120)


def corpus() -> Rows:
    sliding_tokens = generate_text(1, 400).split()
    boundary_tokens = generate_text(2, 104).split()
    return [
        *((100 + n, edited(TEXT, n, n % 4)) for n in range(50)),
        *((200 + n, " ".join(sliding_tokens[9 * n : 9 * n + 100])) for n in range(20)),
        *(
            (300 + n, f"{generate_text(3, 70)} {generate_text(300 + n, 25)}")
            for n in range(30)
        ),
        # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
        (400, " ".join(boundary_tokens)),
        (401, " ".join(boundary_tokens[:84])),
        (402, " ".join(boundary_tokens[21:])),
        *enumerate(
            (
                "two words",
                "two  words",
                "words two",
                "two",
                "la " * 9,
                "la " * 90,
                "la la",
            ),
            500,
        ),
        *make_edge_case_rows(TEXT),
    ]


def reference_jaccard_join(
    rows: Rows, threshold: float = 0.8, n: int = 5
) -> list[tuple]:
    token_lists = [words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap / (len(left) + len(right) - overlap) >= threshold

    adjacency = [
        [
            i
            for i, right in enumerate(shingle_sets)
            if right is not left and is_similar(left, right)
        ]
        for left in shingle_sets
    ]
    results = []
    for start, (doc_id, _) in enumerate(rows):
        visited, frontier = {start}, {start}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in adjacency[node]
            }
            - visited
        ):
            visited |= frontier
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        results.append((doc_id, min(ids, default=None), len(adjacency[start])))
    return results


def test_link_counts_and_classes_match_reference(spark):
    result = jaccard_join(with_conflicting_columns(documents(spark, corpus())))
    assert_rows_equal(
        result.select("doc_id", "class_id", "n_links"), reference_jaccard_join(corpus())
    )
    assert_columns_preserved(result, ["class_id", "n_links"])


def test_finds_all_similar_pairs_in_groups_exceeding_tile_size(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(module, "TILE_SKETCHES", 9)
    monkeypatch.setattr(shingles, "TILE_TEXTS", 4)
    docs_df = documents(spark, corpus())
    settings = SimilaritySettings(0.85, 3)
    expected = reference_jaccard_join(corpus(), 0.85, 3)
    assert_rows_equal(
        jaccard_join(docs_df, settings).select("doc_id", "class_id", "n_links"),
        expected,
    )
    retained_ids = {
        row.doc_id for row in drop_near_duplicates(docs_df, settings).collect()
    }
    assert retained_ids == {class_id for _, class_id, _ in expected}


def test_finds_all_similar_pairs_in_long_revision_chain(spark, monkeypatch):
    monkeypatch.setattr(shingles, "TILE_TEXTS", 4)
    tokens = generate_text(7, 2500).split()
    rows = [(n, " ".join(tokens[8 * n : 8 * n + 100])) for n in range(300)]
    assert_rows_equal(
        jaccard_join(documents(spark, rows)).select("doc_id", "class_id", "n_links"),
        reference_jaccard_join(rows),
    )


def test_deduplication_keeps_one_row_per_class(spark):
    expected = [
        (1, TEXT),
        (4, generate_text(4, 30)),
        (None, generate_text(5, 30)),
        (6, None),
        (6, None),
        (7, ""),
    ]
    rows = [
        *expected,
        (None, TEXT),
        (1, TEXT),
        (2, edited(TEXT, 1, 1)),
        (None, generate_text(5, 30)),
    ]
    result = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(result.select("doc_id", "text"), expected)
    assert_columns_preserved(result, [])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_table_or_blank_text(spark, rows):
    assert_rows_equal(
        jaccard_join(documents(spark, rows)), [(*row, row[0], 0) for row in rows]
    )


def test_query_matches_reference_on_sample_data(spark, small_data):
    rows = [
        (row.doc_id, row.text)
        for row in queries.read(spark, small_data, "documents").collect()
    ]
    assert_rows_equal(
        queries.near_duplicate_classes(spark, small_data), reference_jaccard_join(rows)
    )


def test_shorten_prefixes_reaches_target_recall_and_skips_high_collision_tree():
    pair_counts = {(0, depth): 10.0 ** (12 - depth) for depth in range(1, DEPTH + 1)}
    depths = shorten_prefixes(
        pair_counts, trees=32, floor=5, threshold=0.8, target_recall=0.9999
    )
    assert depths[0] == DEPTH and max(depths[1:]) < DEPTH
    assert 0.9999 <= recall(depths, 0.8) < 0.99992


def test_path_collision_rate_matches_recall_model():
    n_pairs = 1500
    elements = np.concatenate([np.arange(90), np.arange(10, 100)])
    hashes = mix64((100 * np.arange(n_pairs)[:, None] + elements).ravel() + 1)
    paths, _ = compute_signatures(hashes, np.arange(0, len(hashes), 90), trees=32)
    matched = (paths[0::2] ^ paths[1::2]) >> 8 * (DEPTH - 6) == 0
    assert matched.mean() == pytest.approx(0.8**6, abs=0.01)
    assert matched[:, :8].any(axis=1).mean() == pytest.approx(
        recall([6] * 8, 0.8), abs=0.02
    )
