"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dissensus.llm import queries
from dissensus.llm.line_dedup import (
    remove_repeated_lines,
    variant_keys,
    within_edit_distance,
)
from dissensus.llm.words import Words
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    Rows,
    assert_columns_preserved,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
    words,
)

LINES = st.lists(st.sampled_from("abc"), min_size=1, max_size=6)


def distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(rows: Rows, max_edits: int, min_words: int) -> list[tuple]:
    def is_near_duplicate(left: list[str], right: list[str]) -> bool:
        if (
            min(len(left), len(right)) < min_words
            or abs(len(left) - len(right)) > max_edits
        ):
            return False
        return (
            len(set(left) - set(right)) <= max_edits
            and distance(left, right) <= max_edits
        )

    seen, results = {}, []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            stripped, tokens = line.strip(" \t\v\f\r"), words(line)
            if not stripped or not (
                stripped in seen
                or any(is_near_duplicate(tokens, other) for other in seen.values())
            ):
                retained_lines.append(line)
            seen[stripped] = tokens
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                sum(map(bool, map(words, lines))),
                len(lines) - len(retained_lines),
            )
        )
    return results


@given(LINES, LINES, st.integers(1, 3))
def test_lines_share_variant_key_iff_within_edit_distance(left, right, max_edits):
    keys = [set(), set()]
    tokenized = Words([" ".join(line).encode() for line in (left, right)])
    for line_indexes, variants in variant_keys(tokenized, max_edits, np.ones(2, bool)):
        for line_index, key in zip(line_indexes, variants):
            keys[line_index].add(key)
    assert (
        bool(keys[0] & keys[1])
        == within_edit_distance(left, right, max_edits)
        == (distance(left, right) <= max_edits)
    )


@pytest.mark.parametrize("max_edits, min_words", [(1, 6), (2, 4), (0, 6)])
def test_near_duplicate_line_removal_matches_reference(
    spark, as_if_large, max_edits, min_words
):
    rng = random.Random(7)
    lines = [
        *(edited(generate_text(n % 12, 3 + n % 12), n, n % 4) for n in range(150)),
        *(generate_text(n, 5 + n % 3, vocabulary=3) for n in range(80)),
        *(f"posted by visitor {n} in the evening" for n in range(60)),
        *("", "  ", "Yes.", "No.", " Yes.\r", "posted  by\tvisitor 3 in the evening")
        * 3,
    ]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[i::40]))
        for i, doc_id in enumerate(rng.sample(range(-50, 50), 40))
    ]
    result = remove_repeated_lines(
        documents(spark, rows), max_edits, min_words, block_bytes=1000
    )
    assert_rows_equal(result, reference_line_dedup(rows, max_edits, min_words))


def test_edge_case_rows(spark):
    line = generate_text(1, 9)
    long_line = generate_text(2, 50_000)
    rows = [(1, None), (2, ""), (None, line), (3, line), (3, line), (4, long_line)]
    rows.append((5, f"{edited(long_line, 1, 1)}\nend"))
    expected = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (None, line, 1, 0),
        (3, line, 1, 0),
        (3, "", 1, 1),
    ]
    expected += [(4, long_line, 1, 0), (5, "end", 2, 1)]
    result = remove_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(result.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert_columns_preserved(result, ["n_lines", "n_removed"])


def test_shared_line_is_kept_once_across_duplicate_ids(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, f"shared\nown{n}") for n in range(9)])
    )
    assert sorted(row.n_removed for row in result.collect()) == [0] + [1] * 8


def test_result_is_unchanged_when_duplicates_exceed_block_size(spark):
    docs_df = documents(
        spark,
        [(1, f"shared\nown{n}") for n in range(9)] * 40 + [(2, "shared\nown3\nend")],
    )
    baseline = remove_repeated_lines(docs_df).collect()
    assert sorted(row.n_removed for row in baseline) == [0] + [1] * 8 + [2] * 352
    assert_rows_equal(remove_repeated_lines(docs_df, block_bytes=1000), baseline)


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark, small_data):
    rows = [
        (row.doc_id, row.text)
        for row in queries.read(spark, small_data, "documents").collect()
    ]
    assert_rows_equal(
        queries.repeated_lines_removed(spark, small_data),
        reference_line_dedup(rows, 1, 6),
    )
