"""Tests that substring and suffix deduplication both match a reference that indexes every word n-gram."""

from functools import partial

import pytest

from dissensus.llm import blocks, queries, queries_sql
from dissensus.llm.blocks import OCCURRENCES, Blocks, find_duplicate_positions
from dissensus.llm.substring_dedup import (
    find_candidate_segments,
    remove_repeated_windows,
    split_earliest_segments,
)
from dissensus.llm.suffix_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal, connect, count_rows_per_partition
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

PASSAGE = generate_text(0, 64)
OPERATORS = [remove_repeated_windows, remove_repeated_passages]


def corpus() -> Rows:
    passage_tokens = PASSAGE.split()
    return [
        *(
            (
                100 + n,
                f"{generate_text(100 + n, n % 40)} {PASSAGE}\n{generate_text(200 + n, n % 7)}",
            )
            for n in range(60)
        ),
        *(
            (
                300 + n,
                f"{generate_text(300 + n, 30)} {' '.join(passage_tokens[:n])} end{n}",
            )
            for n in (12, 13, 14, 49, 50, 51)
        ),
        *((400 + n, edited(generate_text(400, 400), n, n)) for n in range(12)),
        *((500 + n, generate_text(500 + n, 300, vocabulary=2)) for n in range(8)),
        *(
            (600 + n, f"{'again ' * (30 + 15 * n)}{generate_text(600, 9 + n % 2)} " * 9)
            for n in range(5)
        ),
        (700, " ".join(passage_tokens[:30])),
        (701, " ".join(passage_tokens[30:])),
        *make_edge_case_rows(PASSAGE),
    ]


def reference_window_dedup(rows: Rows, window: int) -> list[tuple]:
    def get_ngrams(tokens: list[str]) -> list[tuple]:
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_doc_id_by_ngram, results = {}, []
    for doc_id, text in sorted(row for row in rows if None not in row):
        min_doc_id_by_ngram = (
            dict.fromkeys(get_ngrams(words(text)), doc_id) | min_doc_id_by_ngram
        )
    for doc_id, text in rows:
        tokens = words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(tokens))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                sorted(removed_positions),
                remaining_tokens,
                None if removed_positions else text,
            )
        )
    return results


def observed(result_df) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [start + offset for start, length in row.spans for offset in range(length)],
            words(row.text),
            None if row.n_removed else row.text,
        )
        for row in result_df.collect()
    ]


@pytest.mark.parametrize(
    "remove, window",
    [
        (remove_repeated_windows, 13),
        (partial(remove_repeated_windows, window=2, depth=3, block_bytes=20_000), 2),
        (partial(remove_repeated_windows, window=1, depth=1), 1),
        (remove_repeated_passages, 50),
        (partial(remove_repeated_passages, bucket_suffixes=3, block_bytes=20_000), 50),
        (partial(remove_repeated_passages, min_words=9, bucket_suffixes=20), 9),
        (partial(remove_repeated_passages, min_words=150), 150),
    ],
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, as_if_large, remove, window
):
    assert_rows_equal(
        observed(remove(documents(spark, corpus()))),
        reference_window_dedup(corpus(), window),
    )


@pytest.mark.parametrize("remove, window", list(zip(OPERATORS, (13, 50))))
def test_multi_level_count_fan_out_matches_reference(
    spark, monkeypatch, remove, window
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 5)
    result_df = remove(documents(spark, corpus()), block_bytes=20_000)
    assert_rows_equal(observed(result_df), reference_window_dedup(corpus(), window))


@pytest.mark.parametrize("remove, window", list(zip(OPERATORS, (13, 50))))
def test_duplicate_rows_exceeding_block_size_match_reference(spark, remove, window):
    rows = (
        corpus()
        + [(50, PASSAGE), (800, f"{generate_text(800, 20)} {PASSAGE}"), (None, PASSAGE)]
        * 60
    )
    assert_rows_equal(
        observed(remove(documents(spark, rows), block_bytes=20_000)),
        reference_window_dedup(rows, window),
    )


@pytest.mark.parametrize("remove, passes", list(zip(OPERATORS, (4, 3))))
def test_preserves_whitespace_and_extra_columns_and_shuffles_text_once(
    spark, remove, passes
):
    rows = [(1, PASSAGE), (2, f"one\n\ntwo {PASSAGE}\nthree\tfour")]
    result_df = remove(with_conflicting_columns(documents(spark, rows)))
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        1: PASSAGE,
        2: "one\n\ntwo three\tfour",
    }
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") == passes - 1
    assert_columns_preserved(result_df, ["n_words", "n_removed", "spans"])


@pytest.mark.parametrize("remove", OPERATORS)
@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")]])
def test_tables_without_words(spark, remove, rows):
    assert_rows_equal(
        remove(documents(spark, rows)), [(*row, 0, 0, []) for row in rows]
    )


def test_columns_of_any_type_pass_through(spark, settings):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    extra_columns = (
        "timestamp'2025-03-01' AS seen",
        "map('a', array(1)) AS tags",
        "struct(1.5 AS x) AS point",
        "NULL AS gap",
    )
    docs_df = documents(spark, [(1, "one"), (2, None)]).selectExpr("*", *extra_columns)
    assert_rows_equal(
        remove_repeated_windows(docs_df).select(*docs_df.columns), docs_df.collect()
    )


def test_sketch_prunes_unique_windows_before_exact_matching(spark):
    rows = [(n, generate_text(n, 500)) for n in range(1, 40)] + [
        (50, PASSAGE),
        (51, PASSAGE),
        (52, "same " * 200),
    ]
    candidates = find_candidate_segments(
        Blocks(documents(spark, rows)), 13, 2
    ).collect()
    assert sum(len(row.places) * row.mask.bit_count() for row in candidates) == 2 * (
        64 - 12
    )


def test_only_earliest_duplicate_is_grouped_per_window(spark):
    n_copies, n_windows = 60, 2000 - 12
    doc_blocks = Blocks(
        documents(spark, [(n, generate_text(1, 2000)) for n in range(n_copies)]),
        block_bytes=50_000,
    )
    actual = split_earliest_segments(
        doc_blocks, find_candidate_segments(doc_blocks, 13, 2), 13
    ).collect()
    assert [row.doc_id for row in actual if row.low is not None] == [0] * n_windows
    duplicate_masks = [
        row.mask for row in actual if row.low is None for _ in row.places
    ]
    assert (
        sum(mask.bit_count() for mask in duplicate_masks)
        == (n_copies - 1) * n_windows
        > 10 * len(duplicate_masks)
    )


def test_skewed_digest_is_ranked_across_partitions(spark, as_if_large):
    occurrences_df = documents(
        spark, [(7, 7, n // 2, [n]) for n in range(4000)], OCCURRENCES
    )
    duplicates_df = find_duplicate_positions(occurrences_df, ["doc_id"], heats=32)
    assert_rows_equal(duplicates_df, [(position,) for position in range(2, 4000)])
    assert max(count_rows_per_partition(duplicates_df)) < 700


def test_passage_query_matches_reference_on_sample_data(spark, small_data):
    rows = [
        (row.doc_id, row.text)
        for row in queries.read(spark, small_data, "documents").collect()
    ]
    expected = reference_window_dedup(rows, 50)
    assert any(n_removed for _, _, n_removed, *_ in expected)
    assert_rows_equal(
        observed(queries.repeated_passages_removed(spark, small_data)), expected
    )


def test_window_query_matches_sql_reference(spark, small_data, tmp_path):
    sample_df = queries.read(spark, small_data, "documents").select("doc_id", "text")
    sample_df.union(documents(spark, make_edge_case_rows(PASSAGE))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with connect(str(tmp_path)) as connection:
        connection.read_parquet(
            str(tmp_path / "documents.parquet" / "*.parquet")
        ).create_view("documents")
        expected = connection.sql(queries_sql.REPEATED_WINDOWS_REMOVED).fetchall()
    assert_rows_equal(queries.repeated_windows_removed(spark, str(tmp_path)), expected)
