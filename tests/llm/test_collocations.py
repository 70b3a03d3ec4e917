"""Tests that best-first search returns the same collocations as brute-force counting and scoring."""

import logging
import random
import re
from collections import Counter, defaultdict

import pytest

from dissensus.llm import collocations, queries, queries_sql
from dissensus.llm.collocations import (
    CollocationSettings,
    dice_score,
    mine_collocations,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"


def reference_collocations(rows, settings: CollocationSettings) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\n-\r]", lowercase_ascii(text)):
            words = re.findall(r"[^ \t]+", segment)
            for n in range(1, settings.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(n)))
                )
    results = []
    for lang, counts in counts_by_lang.items():
        candidates = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= settings.min_count
        ]
        subsumed = {
            longer[start : start + n]
            for longer in candidates
            for n in range(2, len(longer))
            for start in range(len(longer) - n + 1)
            if 100 * counts[longer]
            >= settings.absorbing_percent * counts[longer[start : start + n]]
        }
        scored, total_words = [], sum(
            count for phrase, count in counts.items() if len(phrase) == 1
        )
        for phrase in set(candidates) - subsumed:
            split_counts = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, k = min(
                (2_000_000 * counts[phrase] // sum(pair), k)
                for k, pair in enumerate(split_counts)
            )
            scored.append(
                (" ".join(phrase), counts[phrase], *split_counts[k], total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: settings.top], 1)
        ]
    return results


def generate_collocation_text(seed: int, length: int) -> str:
    """Generate text with common and rare words, overlapping phrases of two to six words, and every separator."""
    rng = random.Random(seed)
    phrases = [
        " ".join(f"i{start + offset}" for offset in range(2 + start % 5))
        for start in range(0, 60, 3)
    ]
    vocabulary = [*(f"W{n}" for n in range(40)), *phrases, "É", "é", "\U0001f600", "￮"]
    tokens = rng.choices(
        vocabulary, [1 / (n % 40 + 2) for n in range(len(vocabulary))], k=length
    )
    return "".join(
        token + rng.choice([" "] * 60 + ["\t", "  ", *".,;:!?\n\v\f\r"])
        for token in tokens
    )


def corpus() -> list[tuple]:
    return [
        *(
            (
                n,
                generate_collocation_text(n, 400),
                ("en", "en", None, "und", "", "de")[n % 6],
            )
            for n in range(42)
        ),
        *(
            (*row, "odd")
            for row in make_edge_case_rows(
                "One two three. one TWO three, two three; " * 3
            )
        ),
        (100, "la " * 50, "song"),
        *((200 + n, f"first{n} second{n}. " * 6, "tied") for n in range(40)),
    ]


@pytest.mark.parametrize(
    "mining",
    [
        CollocationSettings(top=25, min_count=5),
        CollocationSettings(
            top=12, min_count=3, max_words=5, absorbing_percent=60, widening=4
        ),
    ],
)
def test_search_matches_brute_force(spark, as_if_large, mining):
    df = with_conflicting_columns(documents(spark, corpus(), SCHEMA))
    assert_rows_equal(
        mine_collocations(df, mining), reference_collocations(corpus(), mining)
    )


def test_pruned_phrases_still_subsume_subphrases(spark, monkeypatch, caplog):
    # "the" is so frequent that phrases starting with it are pruned, but "the old mill" must still subsume "old mill".
    segment_counts = {
        "the": 500,
        "the old mill": 10,
        "hot dog": 9,
        "ice tea. ice": 8,
        "the far end. far. end": 5,
    }
    text = "".join(f"{segment}. " * count for segment, count in segment_counts.items())
    captured_dfs = []
    original_extensions = collocations._extensions
    monkeypatch.setattr(
        collocations,
        "_extensions",
        lambda *args: captured_dfs.append(original_extensions(*args))
        or captured_dfs[-1],
    )
    with caplog.at_level(logging.INFO, "dissensus"):
        result_df = mine_collocations(
            documents(spark, [(1, text, "en")], SCHEMA),
            CollocationSettings(top=1, min_count=5),
        )
    assert_rows_equal(result_df, [("en", 1, "hot dog", 9, 9, 9, 597, 1_000_000)])
    assert [row.phrase for df in captured_dfs for row in df.collect()] == [
        "the old mill"
    ]
    assert "in 2 passes" in caplog.text


def test_dice_score_is_exact_when_products_exceed_64_bits(spark):
    counts_df = documents(
        spark, [(2**62 + 1, 2**63 - 1, 2**62 + 3)], "a long, l long, r long"
    )
    assert counts_df.select(dice_score("a", "l", "r")).first()[0] == 2_000_000 * (
        2**62 + 1
    ) // (2**63 + 2**62 + 2)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, "too rare", "en")]]
)
def test_returns_empty_result_without_candidates(spark, rows):
    assert mine_collocations(documents(spark, rows, SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_corpus_sql(
        queries.top_collocations(spark, medium_data),
        queries_sql.TOP_COLLOCATIONS,
        medium_data,
    )
