"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from dissensus.llm.mixing import OutputLayout
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_mixing import reference_mixture, reference_targets

DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(99, 30)


def table(spark, rows):
    rows_with_metadata = [
        (doc_id, text, ("a", "b", None)[(doc_id or 0) % 3], text and len(text) or None)
        for doc_id, text in rows
    ]
    return documents(spark, rows_with_metadata, DOCUMENT_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    original = generate_text(1, 200)
    footer = f"{generate_text(2, 8)}."
    paragraphs = [f"{generate_text(seed, 60)}." for seed in range(10, 14)]
    revised = [*paragraphs[:3], f"Two more {paragraphs[3]}"]
    rows = [
        (1, f"{original}.\n{footer}"),
        (2, f"Home | News | Contact\n{generate_text(3, 50)}.\n{footer}"),
        (3, "spam " * 50),
        (4, f"{original}.\n{footer}"),
        (5, f"Three more words {original}."),
        (6, f"{generate_text(4, 40)} {BENCHMARK_TEXT} {generate_text(5, 40)}."),
        (7, f"{generate_text(6, 80)}."),
        (8, None),
        (9, "\n".join(paragraphs)),
        (10, "\n".join(revised)),
        (11, f"{paragraphs[0]}\nHardly anything new."),
    ]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    blocks = corpus_pipeline.run(spark, folder, f"{folder}/out").collect()

    stage_outputs = [
        spark.read.parquet(f"{folder}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [
        sorted(row.doc_id for row in stage_rows) for stage_rows in stage_outputs
    ]
    assert doc_ids_by_stage == [
        [1, 2, 4, 5, 6, 7, 9, 10, 11],
        [1, 2, 5, 6, 7, 9, 10],
        [1, 2, 6, 7, 9],
        [1, 2, 7, 9],
    ]
    assert [row.text for row in stage_outputs[1] if row.doc_id == 10] == [revised[3]]
    assert all(
        row.n_chars == len(row.text)
        for stage_rows in stage_outputs
        for row in stage_rows
    )
    texts = {row.doc_id: row.text for row in stage_outputs[-1]}
    assert texts == {
        1: rows[0][1],
        2: f"{generate_text(3, 50)}.",
        7: rows[6][1],
        9: rows[8][1],
    }
    assert {word for block in blocks for word in words(block.text)} <= set(
        words(" ".join(texts.values()))
    )
    assert sum(block.n_tokens for block in blocks) == pytest.approx(
        208 + 50 + 80 + 240, abs=2
    )


def test_deduplication_ignores_raw_text_the_row_was_not_derived_from(spark, folder):
    raw_text = "\n".join(generate_text(seed, 40) for seed in range(4))
    table(spark, [(n, raw_text) for n in (1, 2, 3, 4)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    docs_df = table(
        spark,
        [
            (2, generate_text(0, 40)),
            (3, generate_text(9, 40)),
            (4, generate_text(1, 40)),
        ],
    )
    assert_rows_equal(
        corpus_pipeline.deduplicate_documents(spark, docs_df, folder).select("doc_id"),
        [(2,), (3,)],
    )


# Indices of the edge-case rows that each stage drops. For a pair of duplicate rows, the second is listed.
DROPPED_IDS_BY_STAGE = {
    "quality_rules": {0, 1, 2, 3, 8, 9, 11, 12},
    "line_dedup": {6, 9, 10},
    "near_duplicates": {4, 6, 9, 10, 12},
    "decontamination": {14},
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, name, stage
):
    rows = [
        *make_edge_case_rows(f"{generate_text(1, 40)}."),
        (None, f"{BENCHMARK_TEXT}."),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    empty_result_df = stage(spark, docs_df.limit(0), folder)
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    assert empty_result_df.count() == 0 and empty_result_df.dtypes == result_df.dtypes
    if name == "mixing":
        blocks = result_df.collect()
        assert sum(block.n_tokens for block in blocks) == pytest.approx(
            sum(len(words(row[1])) for row in rows), abs=3
        )
        input_rows = docs_df.select("doc_id", "text", "source").collect()
        budgets = {
            source: round(target)
            for source, target in reference_targets(input_rows)[1].items()
        }
        expected = {
            doc_id
            for doc_id, _, sampled in reference_mixture(
                input_rows, budgets, OutputLayout()
            )
            if sampled
        }
        assert {doc_id for block in blocks for doc_id in block.doc_ids} == expected
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_rows_equal(
            result_df.select("doc_id", "text"),
            [
                row
                for index, row in enumerate(rows)
                if index not in DROPPED_IDS_BY_STAGE[name]
            ],
        )
        assert_columns_preserved(result_df, [])
