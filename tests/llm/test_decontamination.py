"""Tests for decontamination against a brute-force alignment of every benchmark item with every document."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from dissensus.llm import queries
from dissensus.llm.decontamination import (
    ContaminationSearch,
    drop_contaminated,
    flag_contamination,
    smith_waterman,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM = generate_text(1, 40)
SHORT_ITEM = generate_text(2, 14)
LONG_ITEM = generate_text(3, 300)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def tokenize(text: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())


def best_alignment_score(left, right) -> int:
    best, row = 0, [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if left_token == right_token else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best = max(best, *row)
    return best


@hypothesis_settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_batched_smith_waterman_matches_reference(pairs):
    scores, _ = smith_waterman(*(pa.array(side) for side in zip(*pairs)))
    assert scores.tolist() == [best_alignment_score(*pair) for pair in pairs]


def test_flags_for_verbatim_and_edited_copies_match_full_alignment(spark, as_if_large):
    tokens = ITEM.split()
    passages = [
        *(edited(ITEM, n, n) for n in range(14)),
        ", ".join(tokens).upper(),
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(tokens)),
        " ".join(tokens[20:] + tokens[:20]),
        *(" ".join(tokens[5 : 5 + length]) for length in (4, 12, 13)),
        *(" ".join(SHORT_ITEM.split()[:length]) for length in (7, 8, 14)),
        " ".join(LONG_ITEM.split()[180:210]),
        f"{ITEM} {SHORT_ITEM}",
        " ".join(reversed(tokens)),
        "",
    ]
    rows = [
        (n, f"{generate_text(100 + n, 9 * n)} {text} {generate_text(200 + n, 20)}")
        for n, text in enumerate(passages)
    ]
    items = [(1, ITEM), (2, SHORT_ITEM), (3, LONG_ITEM)]

    expected = []
    for doc_id, text in rows:
        overlaps = [
            (best_alignment_score(tokenize(text), tokenize(item)) / 2, item_id, item)
            for item_id, item in items
        ]
        leaks = [
            match
            for match in overlaps
            if match[0] >= max(8, min(13, len(tokenize(match[2])) / 2))
        ]
        overlap, item_id, _ = max(leaks, default=(0.0, None, None))
        expected.append((doc_id, bool(leaks), len(leaks), item_id, overlap))
    result = flag_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        result.select("doc_id", "contaminated", "n_items", "item_id", "overlap"),
        expected,
    )
    assert sum(row[1] for row in expected) == len(rows) - 5


def test_edge_case_documents_and_items(spark):
    items = [
        (5, ITEM),
        (5, ITEM),
        (4, ITEM),
        (None, SHORT_ITEM),
        (6, None),
        (7, ""),
        (8, "too short"),
    ]
    rows = [*make_edge_case_rows(ITEM), (1, SHORT_ITEM), (2, "too short to tell")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)

    def expected_result(text: str | None) -> tuple:
        if tokenize(ITEM) == tokenize(text or "")[-40:]:
            return True, 2, 4, len(tokenize(text)) - 1
        return (True, 1, None, 13) if text == SHORT_ITEM else (False, 0, None, None)

    result = flag_contamination(docs_df, benchmark_df)
    actual = result.select("doc_id", "contaminated", "n_items", "item_id", "last_word")
    assert_rows_equal(
        actual, [(doc_id, *expected_result(text)) for doc_id, text in rows]
    )
    assert_columns_preserved(
        result, ["contaminated", "n_items", "item_id", "overlap", "last_word"]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not expected_result(row[1])[0]],
    )


def test_short_items_require_full_match_and_unicode_separators_split_words(spark):
    question = "Which river runs through the old town?"
    items = [(1, question), (2, "Name a prime."), (3, "Why?"), (4, ITEM)]
    expected_item_ids = {
        question: 1,
        f"{generate_text(5, 200)} “{question.upper()}” {generate_text(6, 9)}": 1,
        "Which river runs through the new town?": None,
        "name a prime": 2,
        "Name a prime minister": None,
        "¿why?": 3,
        "": None,
        "why": 3,
        "why not": None,
        ITEM.replace(" ", "\N{NO-BREAK SPACE}"): 4,
        ITEM.replace(" ", "\N{EM DASH}\N{ZERO WIDTH SPACE}"): 4,
    }
    result = flag_contamination(
        documents(spark, enumerate(expected_item_ids)),
        documents(spark, items, BENCHMARK_SCHEMA),
    )
    assert {row.text: row.item_id for row in result.collect()} == expected_item_ids


def test_shared_boilerplate_costs_about_one_alignment_per_document(spark):
    def generate_boilerplate_text(seed: int) -> str:
        return f"{generate_text(seed, 12, 10**9)} answer the question with a single letter {generate_text(-seed - 10**6, 12, 10**9)}"

    items = [(n, generate_boilerplate_text(n)) for n in range(1000)]
    rows = [(n, generate_boilerplate_text(n)) for n in range(999, 2000)]
    search = ContaminationSearch(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert search.pairs().count() < 2000
    assert_rows_equal(
        search.leaks().select("doc.doc_id", "item_id", "overlap"), [(999, 999, 31.0)]
    )


def test_counts_all_items_sharing_a_copied_passage(spark, as_if_large):
    passage_a = generate_text(7, 20, 10**9)
    passage_b = generate_text(8, 15, 10**9)
    phrase = generate_text(9, 7, 10**9)
    prefixes = (
        [passage_a] * 20
        + [f"{passage_a} {passage_b}"] * 10
        + [passage_b] * 10
        + [phrase] * 20
    )
    items = [
        (n, f"{text} {generate_text(100 + n, 6, 10**9)}")
        for n, text in enumerate(prefixes)
    ]
    extended_phrase = " ".join(items[55][1].split()[:8])
    texts = [
        passage_a,
        passage_b,
        items[12][1],
        items[25][1],
        f"{passage_b} {items[50][1]}",
        phrase,
        extended_phrase,
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(n + 50, 5)}")
        for n, text in enumerate(texts * 2)
    ]
    expected = []
    for doc_id, text in rows:
        overlaps = [
            (
                best_alignment_score(tokenize(text), tokenize(item)) / 2,
                -n,
                len(tokenize(item)),
            )
            for n, item in items
        ]
        leaks = [
            (overlap, n)
            for overlap, n, length in overlaps
            if overlap >= max(8, min(13, length / 2))
        ]
        expected.append(
            (
                doc_id,
                len(leaks),
                *((max(leaks)[0], -max(leaks)[1]) if leaks else (0.0, None)),
            )
        )
    result = flag_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert [n_items for _, n_items, *_ in expected[:7]] == [30, 20, 30, 40, 21, 0, 1]
    assert_rows_equal(
        result.select("doc_id", "n_items", "overlap", "item_id"), expected
    )


def test_edited_shared_passage_is_aligned_with_every_item_containing_it(
    spark, as_if_large
):
    # The shared passage is below the overlap threshold for the longer first item, but above it for all the others.
    shared_tokens = generate_text(7, 12, 10**9).split()
    items = [
        (
            n,
            f"{' '.join(shared_tokens)} {generate_text(100 + n, 4 if n else 30, 10**9)}",
        )
        for n in range(20)
    ]
    edited_copy = " ".join([*shared_tokens[:5], "other", *shared_tokens[6:]])
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(1, 30)} {edited_copy}"),
            (2, " ".join(shared_tokens[:7])),
        ],
    )
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)
    actual = flag_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_items", "item_id", "overlap"
    )
    assert_rows_equal(
        actual,
        [
            (
                1,
                19,
                1,
                best_alignment_score(tokenize(edited_copy), tokenize(items[1][1])) / 2,
            ),
            (2, 0, None, 0.0),
        ],
    )
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(2,)])


def test_flags_every_copy_of_a_frequent_item_made_of_common_words(spark):
    item = generate_text(4, 30, vocabulary=12)
    rows = [(n, f"{generate_text(n, 10)} {item}") for n in range(200)]
    result = flag_contamination(
        documents(spark, rows), documents(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert result.filter("contaminated").count() == 200


@pytest.mark.parametrize("rows, items", [([], [(1, ITEM)]), ([(1, ITEM)], [])])
def test_empty_tables(spark, rows, items):
    result = flag_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert [row.contaminated for row in result.collect()] == [False] * len(rows)


def test_query_flags_sample_documents_sharing_long_ngrams_with_items(
    spark, medium_data
):
    def extract_ngrams(text: str, length: int) -> set[tuple]:
        tokens = tokenize(text)
        return set(zip(*(tokens[offset:] for offset in range(length))))

    def find_overlapping_doc_ids(length: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(extract_ngrams(row.text, length) for row in items)
        )
        return {
            row.doc_id
            for row in corpus
            if extract_ngrams(row.text, length) & benchmark_ngrams
        }

    corpus, items = (
        queries.read(spark, medium_data, name).collect()
        for name in ("documents", "benchmark")
    )
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_data).collect()
        if row.contaminated
    }
    assert flagged_ids and find_overlapping_doc_ids(
        13
    ) <= flagged_ids <= find_overlapping_doc_ids(5)
