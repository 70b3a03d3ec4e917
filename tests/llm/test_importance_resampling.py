"""Tests for the intern table and importance resampling against pure-Python references."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from dissensus.llm import queries, queries_sql
from dissensus.llm.byte_hashes import crc32, xxhash64
from dissensus.llm.importance_resampling import (
    ResamplingSettings,
    score_and_sample,
    resample,
)
from dissensus.llm.intern_table import InternTable
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    Rows,
    assert_columns_preserved,
    assert_matches_corpus_sql,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TARGET_ROWS = [
    *((n, generate_text(n, 60, vocabulary=30)) for n in range(20)),
    (20, None),
    (21, ""),
]
RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def test_hashes_match_reference_libraries_across_input_lengths():
    rng = np.random.default_rng(0)
    values = [rng.bytes(size) for size in rng.permutation(700) % 70]
    sliced = pa.array([b"skipped", *values], pa.large_binary())[1:]
    assert xxhash64(sliced).tolist() == list(map(xxhash.xxh64_intdigest, values))
    assert crc32(sliced).tolist() == list(map(zlib.crc32, values))


@hypothesis_settings(deadline=None)
@given(
    st.lists(st.one_of(st.binary(max_size=40), st.sampled_from([b"a", b"a\0", b"b"]))),
    st.sampled_from(
        [
            xxhash64,
            lambda ngrams: xxhash64(ngrams) << 62,
            lambda ngrams: xxhash64(ngrams) | 2**64 - 1,
        ]
    ),
)
def test_intern_table_assigns_unique_slots_despite_hash_collisions(ngrams, hash_fn):
    table = InternTable(pa.array(ngrams, pa.large_binary()), 7, hash_fn)
    totals = np.zeros(7, np.int64)
    buckets = [zlib.crc32(ngram) % 7 for ngram in ngrams]
    table.add_counts_to(totals)
    assert (
        len(set(zip(ngrams, table.slots))) == len(set(ngrams)) == len(set(table.slots))
    )
    assert table.counts[table.slots].tolist() == [
        ngrams.count(ngram) for ngram in ngrams
    ]
    assert table.gather(np.arange(7)).tolist() == buckets and totals.tolist() == [
        buckets.count(n) for n in range(7)
    ]


def reference_resampling(
    rows: Rows, target: Rows, settings: ResamplingSettings
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, settings.longest_gram + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % settings.buckets for ngram in ngrams
        ]

    corpus_counts, target_counts = (
        Counter(bucket for _, text in table for bucket in hash_ngrams(text))
        for table in (rows, target)
    )
    corpus_total, target_total = (
        counts.total() + settings.buckets for counts in (corpus_counts, target_counts)
    )
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * corpus_total
            / ((corpus_counts[bucket] + 1) * target_total)
            for bucket in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        hash_input = f"{settings.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_input.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        scored.append(
            (
                doc_id,
                len(ratios),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
            )
        )
    eligible = [
        i
        for i, (_, text) in enumerate(rows)
        if len(tokenize(text)) >= settings.min_words
    ]
    eligible.sort(key=lambda i: (-scored[i][3], rows[i][0] is None, rows[i][0]))
    ranks = {
        i: rank
        for rank, i in enumerate(eligible[: len(eligible) * settings.percent // 100], 1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(scored)]


@pytest.mark.parametrize(
    "resampling, target",
    [
        (ResamplingSettings(), TARGET_ROWS),
        (
            ResamplingSettings(
                buckets=1, longest_gram=3, min_words=0, percent=70, seed=1
            ),
            [],
        ),
    ],
)
def test_score_and_sample_matches_reference(spark, as_if_large, resampling, target):
    rows = [
        *((n, generate_text(n, n % 45, vocabulary=10 + n)) for n in range(600)),
        (600, "Don't SHOUT_at me, É é!"),
        *make_edge_case_rows(generate_text(1, 30)),
    ]
    result = score_and_sample(
        with_conflicting_columns(documents(spark, rows)),
        documents(spark, target),
        resampling,
    )
    expected = reference_resampling(rows, target, resampling)
    sampled_scores = [score for *_, score, rank in expected if rank]
    assert len(set(sampled_scores)) < len(sampled_scores)
    assert_rows_equal(result.select(*RESULT_COLUMNS), expected)


def test_resample_favours_target_like_documents_and_preserves_columns(spark):
    rows = [
        (n, generate_text(n, 50, vocabulary=5000 if n % 2 else 30))
        for n in range(100, 400)
    ] * 2
    target = [(n, generate_text(n, 2000, vocabulary=30)) for n in range(100)]
    result = resample(
        with_conflicting_columns(documents(spark, rows)), documents(spark, target)
    )
    sampled = [
        (*scored, text)
        for scored, (_, text) in zip(
            reference_resampling(rows, target, ResamplingSettings()), rows
        )
        if scored[-1]
    ]
    assert_rows_equal(
        result.select("doc_id", "weight", "score", "rank", "text"),
        [row[:1] + row[2:] for row in sampled],
    )
    assert sum(row[0] % 2 == 0 for row in sampled) > 0.8 * len(sampled) > 0
    assert_columns_preserved(result, ["weight", "score", "rank"])


def test_empty_table(spark):
    assert (
        score_and_sample(documents(spark, []), documents(spark, TARGET_ROWS)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.benchmark_like_draw(spark, medium_data)
    assert_matches_corpus_sql(result, queries_sql.BENCHMARK_LIKE_DRAW, medium_data)
