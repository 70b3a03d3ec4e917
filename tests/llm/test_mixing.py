"""Tests that source mixing meets its token targets using whole blocks of the input documents' words."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dissensus.llm import queries
from dissensus.llm.mixing import OutputLayout, SourceMix, permute_index
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    spark_xxhash64,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, text string, source string"
SMALL_LAYOUT = OutputLayout(block_tokens=16, shard_blocks=20)
SOURCES = ("b", "B", "a", None, "é", "\U0001f600", "\uffee", "")


def make_traceable_rows() -> list[tuple]:
    """Build rows in which each word encodes its document id and position."""
    lengths = {n: (n * 37) % 90 if n % 8 != 7 else 3 for n in range(160)}
    return [
        (n, " ".join(f"{n}:{pos}" for pos in range(length)), SOURCES[n % 8])
        for n, length in lengths.items()
    ]


def reference_targets(rows, weights=(5, 2, 1)) -> tuple[dict, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped_weights.values())
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del uncapped_weights[source]


def swap_or_not_permute(index: int, size: int, key: int) -> int:
    for round_number in range(1, 25):
        salt = round_number.to_bytes(4, "little")
        partner = (spark_xxhash64(key, salt) - index) % size
        index = partner if spark_xxhash64(key, salt, max(index, partner)) < 0 else index
    return index


def reference_mixture(rows, budgets: dict, layout: OutputLayout) -> list[tuple]:
    """Count the tokens sampled per document by reading each source's blocks, shuffled per epoch, up to its budget."""
    seed = layout.seed.to_bytes(4, "little")
    block_size = layout.block_tokens
    sampled_counts = Counter()
    for source_number, source in enumerate(
        sorted(budgets, key=lambda source: (source is None, source or ""))
    ):
        row_indexes = [i for i, row in enumerate(rows) if row[2] == source]
        row_indexes.sort(
            key=lambda i: spark_xxhash64(seed, rows[i][0], spark_xxhash64(rows[i][1]))
        )
        row_by_token, stream = [i for i in row_indexes for _ in words(rows[i][1])], []
        n_full_blocks = len(row_by_token) // block_size
        for epoch in range(3):
            order = [
                swap_or_not_permute(
                    step, n_full_blocks, spark_xxhash64(seed, source_number, epoch)
                )
                for step in range(n_full_blocks)
            ]
            stream += [
                i
                for block in [*order, n_full_blocks]
                for i in row_by_token[block * block_size : (block + 1) * block_size]
            ]
        sampled_counts.update(stream[: budgets[source]])
    return [
        (doc_id, source, sampled_counts[i])
        for i, (doc_id, _, source) in enumerate(rows)
    ]


def assert_meets_targets(result, rows, layout: OutputLayout = OutputLayout()) -> None:
    sizes, targets = reference_targets(rows)
    budgets = {row.source: math.floor(row.target) for row in result}
    assert_rows_equal(
        [(row.doc_id, row.source, row.taken) for row in result],
        reference_mixture(rows, budgets, layout),
    )
    expected = [
        (doc_id, len(words(text)), sizes[source], targets[source], source)
        for doc_id, text, source in rows
    ]
    assert_rows_equal([(*row[:4], row.source) for row in result], expected)
    for source, target in targets.items():
        assert sum(
            row.taken for row in result if row.source == source
        ) == pytest.approx(target, abs=1)
    for row in result:
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )


def test_permutations_are_bijections_that_differ_by_key(spark):
    indexes_df = spark.range(1, 70).select(
        F.col("id").alias("size"), F.expr("explode(sequence(0, id - 1)) AS at")
    )
    permuted = indexes_df.select(
        "*", *(permute_index(F.col("at"), F.col("size"), F.lit(key)) for key in (1, 2))
    ).collect()
    for size in range(1, 70):
        _, original, first, second = zip(*(row for row in permuted if row.size == size))
        assert sorted(first) == sorted(second) == sorted(original)
    assert len({original, first, second}) == 3


def test_shard_contents_match_reported_token_counts(spark, as_if_large):
    rows = make_traceable_rows()
    mix = SourceMix(documents(spark, rows, SCHEMA), (5, 2, 1), layout=SMALL_LAYOUT)
    allocations = mix.taken().collect()
    blocks = mix.shards().collect()
    assert_meets_targets(allocations, rows, SMALL_LAYOUT)
    assert not re.search("Python|Pandas|Arrow", physical_plan(mix.shards()))

    seen = Counter()
    epochs_by_source = defaultdict(list)
    for block in sorted(blocks, key=lambda block: (block.shard, block.epoch)):
        lines = [
            [tuple(map(int, word.split(":"))) for word in line.split()]
            for line in block.text.split("\n")
        ]
        assert [line[0][0] for line in lines] == block.doc_ids and sum(
            map(len, lines)
        ) == block.n_tokens
        for line in lines:
            assert line == [
                (line[0][0], line[0][1] + offset) for offset in range(len(line))
            ]
            assert SOURCES[line[0][0] % 8] == block.source
            seen.update((*word, block.epoch) for word in line)
        epochs_by_source[block.source].append(block.epoch)
    assert max(seen.values()) == 1 and all(
        epochs == sorted(epochs) for epochs in epochs_by_source.values()
    )
    assert Counter(doc_id for doc_id, _, _ in seen) == {
        row.doc_id: row.taken for row in allocations if row.taken
    }
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(
            Counter(
                (block.source, block.epoch) for block in blocks if block.n_tokens != 16
            ).values()
        )
        == 1
    )

    reordered_mix = SourceMix(
        documents(spark, rows[::-1], SCHEMA).repartition(3),
        (5, 2, 1),
        layout=SMALL_LAYOUT,
    )
    assert_rows_equal(reordered_mix.shards(), blocks)


def test_shard_counts_have_multinomial_variance(spark):
    rows = [
        (n, generate_text(n, 2000), source)
        for n, source in enumerate(["a", "b", None, "unused"] * 5)
    ]
    mix = SourceMix(
        documents(spark, rows, SCHEMA),
        {"a": 1, "b": 2, None: 1},
        share=0.5,
        layout=OutputLayout(1, 100),
    )
    counts = mix.shard_counts().collect()
    source_a_counts = [row["count"] for row in counts if row.source_number == 0]
    assert (
        len(source_a_counts) == 200
        and sum(source_a_counts) == 5000
        and {row.source_number for row in counts} == {0, 1, 3}
    )
    assert np.var(source_a_counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


def test_edge_case_rows(spark):
    rows = [
        (*row, SOURCES[i // 4])
        for i, row in enumerate(make_edge_case_rows(generate_text(1, 30)))
    ]
    mix = SourceMix(with_conflicting_columns(documents(spark, rows, SCHEMA)), (5, 2, 1))
    allocations = mix.taken().collect()
    assert_meets_targets(allocations, rows)
    assert sum(len(words(block.text)) for block in mix.shards().collect()) == sum(
        row.taken for row in allocations
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_empty_table_or_blank_text(spark, rows):
    mix = SourceMix(documents(spark, rows, SCHEMA), (5, 2, 1))
    assert_rows_equal(
        mix.taken(), [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    )


def test_query_matches_reference_on_sample_data(spark, small_data):
    rows = (
        queries.read(spark, small_data, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(queries.source_mix(spark, small_data).collect(), rows)
