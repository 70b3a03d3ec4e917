"""Tests that the inverted-index join on MinHash signatures finds the same components as an all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from dissensus.llm import minhash_dedup, queries, queries_sql, shingles
from dissensus.llm.minhash_dedup import (
    MinHashSettings,
    drop_minhash_duplicates,
    has_enough_collisions,
    minhash_components,
    prefix_postings,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    Rows,
    assert_columns_preserved,
    assert_matches_corpus_sql,
    documents,
    edited,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_jaccard_join import TEXT, reference_jaccard_join
from tests.llm.test_jaccard_join import corpus as near_copies


def corpus() -> Rows:
    boundary_tokens = generate_text(20, 102).split()
    return [
        *near_copies(),
        # Sharing 85 of 100 shingles meets the similarity threshold; sharing 84 does not.
        (600, " ".join(boundary_tokens)),
        (601, " ".join(boundary_tokens[:87])),
        (602, " ".join(boundary_tokens[16:])),
        *enumerate(
            ("Mixed CASE words here", "mixed case WORDS here", "Été", "été"), 700
        ),
        *((800 + n, edited(generate_text(21, 150), n, 2 + n % 9)) for n in range(60)),
    ]


def expected_rows(rows: Rows) -> list[tuple]:
    lowercased = [(doc_id, lowercase_ascii(text)) for doc_id, text in rows]
    token_lists = [words(text) for _, text in lowercased]
    shingle_counts = [
        max(len(set(zip(tokens, tokens[1:], tokens[2:]))), int(bool(tokens)))
        for tokens in token_lists
    ]
    classes = reference_jaccard_join(lowercased, 0.85, 3)
    return [
        (doc_id, count, class_id, doc_id == class_id)
        for (doc_id, class_id, _), count in zip(classes, shingle_counts)
    ]


def test_components_match_reference_when_posting_lists_and_groups_exceed_tile_size(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "TILE_SIGNATURES", 7)
    monkeypatch.setattr(shingles, "TILE_TEXTS", 6)
    docs_df = with_conflicting_columns(documents(spark, corpus()))
    assert_rows_equal(
        minhash_components(docs_df, queries.NEAR_COPIES), expected_rows(corpus())
    )


def test_large_variant_and_template_groups_skip_tiling(spark, monkeypatch):
    # The variants are connected only through the original, which has the highest id. The templated rows have no matches.
    original = generate_text(30, 100)
    template = generate_text(31, 100)
    variants = [(n, f"{original} {generate_text(n, 14, 10**9)}") for n in range(1000)]
    templated = [
        (n, f"{template} {generate_text(n, 14, 10**9)}") for n in range(1000, 2000)
    ]
    tiled_dfs, real_in_parts = [], shingles.in_parts
    monkeypatch.setattr(
        shingles,
        "in_parts",
        lambda *args: tiled_dfs.append(real_in_parts(*args)) or tiled_dfs[-1],
    )
    result = minhash_components(
        documents(spark, [*variants, *templated, (5000, original)]), queries.NEAR_COPIES
    )
    expected = [
        *((n, 0) for n in (*range(1000), 5000)),
        *((n, n) for n, _ in templated),
    ]
    assert_rows_equal(result.select("doc_id", "component_id"), expected)
    assert [df.count() for df in tiled_dfs] == [0]


def test_prefix_filter_keeps_all_similar_pairs_and_skips_longest_posting_lists(spark):
    rng = random.Random(5)
    signatures = [
        [0, 0, *(rng.randrange(-1, 2) for _ in range(10))] for _ in range(150)
    ]
    signatures_df = documents(
        spark, enumerate(signatures), "node long, signature array<int>"
    )
    prefixes = [set() for _ in signatures]
    for node, _, posting in prefix_postings(signatures_df, min_collisions=9).collect():
        prefixes[node].add(posting)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if np.equal(signatures[a], signatures[b]).sum() >= 9
    ]
    assert len(similar_pairs) > 100 and all(
        prefixes[a] & prefixes[b] for a, b in similar_pairs
    )
    assert {len(prefix) for prefix in prefixes} == {4} and not {0, 1} & set().union(
        *prefixes
    )


def test_early_pruning_matches_full_collision_count():
    settings = MinHashSettings()
    rng = np.random.default_rng(0)
    labels = (
        rng.random((60, settings.coordinates)) < np.linspace(0, 0.6, 60)[:, None]
    ).astype(np.uint8) * 128
    rows = [row.tobytes() for row in labels]
    pairs = np.divmod(np.arange(3600), 60)
    expected = (labels[pairs[0]] == labels[pairs[1]]).sum(
        axis=1
    ) >= settings.min_collisions
    assert 0.2 < expected.mean() < 0.8 and np.array_equal(
        has_enough_collisions(rows, rows, pairs, settings), expected
    )


def test_min_collisions_is_highest_threshold_within_miss_rate():
    def miss_probability(min_collisions: int) -> float:
        return sum(
            math.comb(96, hits) * 0.85**hits * 0.15 ** (96 - hits)
            for hits in range(min_collisions)
        )

    min_collisions = queries.NEAR_COPIES.min_collisions
    assert (
        miss_probability(min_collisions) <= 1e-7 < miss_probability(min_collisions + 1)
    )
    assert MinHashSettings(threshold=1).min_collisions == 96
    with pytest.raises(ValueError, match="coordinates"):
        MinHashSettings(threshold=0.1, coordinates=8)


def test_signature_collisions_have_binomial_mean_and_variance(spark):
    token_lists = [
        generate_text(seed, 102, vocabulary=10**9).split() for seed in range(1000)
    ]
    rows = [
        (2 * n + truncate, " ".join(tokens[: 102 - 15 * truncate]))
        for n, tokens in enumerate(token_lists)
        for truncate in (0, 1)
    ]
    signature_rows = (
        minhash_dedup._compute_signatures(documents(spark, rows), queries.NEAR_COPIES)
        .orderBy("doc")
        .collect()
    )
    signatures = np.array([row.signature for row in signature_rows])
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.85, abs=0.4)
    assert collisions.var() == pytest.approx(96 * 0.85 * 0.15, rel=0.15)


def test_deduplication_keeps_one_row_per_component(spark):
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
        (2, edited(TEXT, 1, 1).replace("w", "W")),
        (None, generate_text(5, 30)),
    ]
    result = drop_minhash_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(result.select("doc_id", "text"), expected)
    assert_columns_preserved(result, [])


def test_empty_table(spark):
    assert minhash_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.near_copy_components(spark, medium_data)
    assert_matches_corpus_sql(result, queries_sql.NEAR_COPY_COMPONENTS, medium_data)
