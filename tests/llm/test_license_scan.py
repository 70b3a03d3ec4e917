"""Tests for license scanning: exact phrase positions and fuzzy matching of edited notices by alignment diagonal."""

import re

from dissensus.llm import queries
from dissensus.llm.license_scan import scan_licenses
from dissensus.llm.license_templates import COMMON_LICENSES, Template
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edited,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

NOTICE = generate_text(1, 40)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def reference_phrase_matches(text: str | None) -> tuple:
    tokens = tokenize(text)
    matches = [
        (start, label)
        for label, phrase, _ in queries.LICENSE_PHRASES
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_finds_every_phrase_occurrence(spark, small_data, tmp_path):
    texts = [
        "CC BY cc-by CC_BY cc cc by by",
        "cc",
        "by general public\nLICENSE; all rights, reserved. All rights are reserved",
        "ccby cc\u00a0by ÇC BY general public licenses",
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        "cc by " * 3000,
    ]
    sample = (
        queries.read(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    rows = [
        *sample,
        *make_edge_case_rows("Text. All Rights Reserved."),
        *enumerate(texts, 5000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.license_findings(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in result],
        [(doc_id, *reference_phrase_matches(text)) for doc_id, text in rows],
    )
    assert all(row.score == bool(row.labels) for row in result)
    assert [row.labels for row in result if row.doc_id == 5004] == [
        "cc-by,cc-by-nc,mit"
    ]


def test_edited_notices_match_and_fragments_do_not(spark, as_if_large):
    tokens = NOTICE.split()
    cases = {
        1: (NOTICE, [(10, 49, 1.0)]),
        2: (
            " ".join([*tokens[:10], "a", "b", *tokens[10:25], *tokens[28:]]),
            [(10, 48, 37 / 40)],
        ),
        3: (
            " ".join([*tokens[:20], "the", "named", "holder", *tokens[20:]]),
            [(10, 52, 40 / 43)],
        ),
        4: (f"{NOTICE} {NOTICE}", [(10, 49, 1.0), (50, 89, 1.0)]),
        5: (" ".join(tokens[:30]), [(10, 39, 0.75)]),
        6: (" ".join(tokens[:29]), []),
        7: (" ".join(tokens[20:] + tokens[:20]), []),
    }
    rows = [
        (n, f"{generate_text(n + 50, 10)} {text} {generate_text(n + 70, 5)}")
        for n, (text, _) in cases.items()
    ]
    rows += [(n, edited(NOTICE, n, 6)) for n in range(100, 130)]
    result = scan_licenses(
        with_conflicting_columns(documents(spark, rows)),
        [Template("own", NOTICE, 0.75)],
    )
    actual = {
        row.doc_id: [(m.first_word, m.last_word, m.score) for m in row.matches]
        for row in result.collect()
    }
    assert {n: actual[n] for n in cases} == {
        n: matches for n, (_, matches) in cases.items()
    }
    assert all(len(actual[n]) == 1 for n in range(100, 130))
    assert_columns_preserved(result, ["n_words", "matches"])


def test_insertions_do_not_split_long_notice_into_multiple_matches(spark):
    tokens = generate_text(2, 100).split()
    insertions = (9, 26, 33, 34)
    rows = [
        (n, " ".join([*tokens[:50], *["holder"] * n, *tokens[50:]])) for n in insertions
    ]
    rows += [
        (100, " ".join([*tokens[:20], *["holder"] * 26, *tokens[20:]])),
        (101, " ".join(tokens * 40)),
    ]
    result = scan_licenses(
        documents(spark, rows), [Template("own", " ".join(tokens), 0.75)]
    )
    actual = {
        row.doc_id: [(m.first_word, m.last_word, m.score) for m in row.matches]
        for row in result.collect()
    }
    assert [actual[n] for n in insertions] == [
        *([(0, 99 + n, 100 / (100 + n))] for n in insertions[:-1]),
        [],
    ]
    assert actual[100] == [(46, 125, 0.8)] and actual[101] == [
        (100 * n, 100 * n + 99, 1.0) for n in range(40)
    ]


def best_span_score(tokens: list[str], template: list[str]) -> float:
    """Return the best score of any span: its longest common subsequence with the template, divided by the longer length."""
    best = 0.0
    for start in (i for i, word in enumerate(tokens) if word in template):
        row = [0] * (len(template) + 1)
        for length, word in enumerate(tokens[start:], 1):
            prev_row, row = row, [0]
            for j, template_word in enumerate(template):
                row.append(
                    max(prev_row[j] + (word == template_word), prev_row[j + 1], row[j])
                )
            best = max(best, row[-1] / max(length, len(template)))
    return best


def test_query_labels_and_scores_for_edited_notices_match_brute_force(spark, tmp_path):
    notices = [template.text for template in COMMON_LICENSES if template.min_score < 1]
    texts = [
        edited(notice, edits, edits) for notice in notices for edits in (1, 2, 3, 20)
    ]
    rows = [
        (n, f"{generate_text(n, 5)} {text} {generate_text(n + 50, 5)}")
        for n, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        templates = queries.LICENSE_PHRASES + COMMON_LICENSES
        scored = [
            (best_span_score(tokenize(text), tokenize(template_text)), min_score, label)
            for label, template_text, min_score in templates
        ]
        scores, labels = zip(
            (0.0, ""),
            *(
                (score, label)
                for score, min_score, label in scored
                if score >= min_score
            ),
        )
        expected.append((doc_id, ",".join(sorted(set(labels[1:]))), max(scores)))
    assert sum(0 < score < 1 for *_, score in expected) > 10
    assert_rows_equal(
        queries.license_findings(spark, str(tmp_path)).select(
            "doc_id", "labels", "score"
        ),
        expected,
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
