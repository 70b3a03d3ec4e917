"""Tests that the quality rules match a Python reference and remove failing lines before filtering documents."""

import random
import re
from collections import Counter

from dissensus.llm import queries
from dissensus.llm.quality_rules import BOILERPLATE, MEASURES, NAVIGATION, apply_rules
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

SENTENCE = f"{generate_text(1, 30)}."


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    n_repeated_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeated_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rows = [
        *make_edge_case_rows(SENTENCE),
        *((n, generate_text(n, 5 * n, vocabulary=2)) for n in range(20)),
        *((n, "same " * n) for n in (7, 8, 9, 19, 20, 30_000)),
        *(
            (n, f"{generate_text(2, 9)} {generate_text(3, n)} {generate_text(2, 9)}.")
            for n in (41, 42, 43)
        ),
        (1, "a\n\na\n a\na\r\n \n \na\n#*$%&|<>! \U0001f600»"),
    ]
    result_df = apply_rules(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        result_df.select("doc_id", *MEASURES, "base_failed"),
        [(n, *reference_quality_metrics(text)) for n, text in rows],
    )
    assert result_df.filter("kept AND base_failed OR kept IS NULL").count() == 0
    assert_columns_preserved(result_df, [*MEASURES, "kept", "clean_text"])


def test_removes_failing_lines_and_rejects_documents_with_most_text_removed(spark):
    fault_by_line = {
        "Home | News | Sport | Contact us.": "navigation",
        "Start » Shop » Shoes": "navigation",
        "  READ MORE...": "navigation",
        "This site uses cookies.": "boilerplate",
        "a caption without any end": "punctuation",
        "WIN!! BIG!! NOW!! $$$": "punctuation",
    }
    valid_lines = [
        "",
        "Is it over?",
        "He said “no.”",
        "It ended. Then a word",
        "これは文です。",
        f"{SENTENCE * 2} Terms of use.",
    ]
    rows = [
        (n, f"{SENTENCE}\n{line}")
        for n, line in enumerate([*fault_by_line, *valid_lines])
    ]
    rows += [
        (100, f"{SENTENCE}\n{' | '.join(generate_text(2, 40).split())}"),
        (101, None),
    ]
    actual = {row.doc_id: row for row in apply_rules(documents(spark, rows)).collect()}
    for n, fault in enumerate(fault_by_line.values()):
        assert (actual[n].line_faults, actual[n].clean_text, actual[n].kept) == (
            [fault],
            SENTENCE,
            True,
        )
    for n, text in rows[len(fault_by_line) : -2]:
        assert (
            actual[n].n_removed_lines,
            actual[n].lost_chars,
            actual[n].clean_text,
        ) == (0, 0, text)
    assert not (actual[100].base_failed or actual[100].kept or actual[101].kept)


def is_faulty(line: str) -> bool:
    n_separators, n_symbols = (
        sum(map(line.count, characters)) for characters in ("|»›•·", "#*$%&|<>!")
    )
    normalized_line = line.lower().strip(
        "".join(char for char in line if not char.isalnum() and char != "_")
    )
    is_boilerplate = normalized_line in NAVIGATION or any(
        phrase in line.lower() for phrase in BOILERPLATE
    )
    sentence_end_flags = [
        word.rstrip("\"'”’»)]").endswith(tuple(".!?:;…")) for word in words(line)
    ]
    has_sentence = any(sentence_end_flags) or any(char in line for char in "。！？؟।")
    is_menu = n_separators >= 2 and 3 * n_separators >= line.count(" ")
    return bool(sentence_end_flags) and (
        is_menu
        or len(line) <= 200
        and is_boilerplate
        or not has_sentence
        or 10 * n_symbols > len(line)
    )


def reference_clean_text(text: str | None) -> tuple:
    lines = (text or "").split("\n")
    removed_lines = list(filter(is_faulty, lines))
    clean_text = "\n".join(line for line in lines if not is_faulty(line))
    lost_chars, (_, word_chars, *_, base_failed) = len(
        "".join(words(" ".join(removed_lines)))
    ), reference_quality_metrics(text)
    return (
        not base_failed
        and 2 * lost_chars <= word_chars
        and len(words(clean_text)) >= 20,
        len(removed_lines),
        lost_chars,
        clean_text,
    )


def test_line_cleaning_and_verdicts_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "|",
        "»",
        "•",
        "end.",
        'so?")',
        "a.b",
        "文。",
        "$$!",
        "Menu",
        "...",
        "Read More",
        "Terms of Use",
    ]
    fragments += ["\t", "x" * 190]

    def generate_line() -> str:
        tokens = generate_text(
            rng.randrange(10**6), rng.choice([0, 0, 3, 9, 15])
        ).split()
        return " ".join(
            rng.sample(
                parts := tokens + rng.choices(fragments, k=rng.randrange(5)), len(parts)
            )
        )

    rows = [(n, "\n".join(generate_line() for _ in range(n % 9))) for n in range(600)]
    rows += [
        (600, f"{generate_text(1, 19)}.\nMenu"),
        (601, f"{generate_text(1, 20)}.\nMenu"),
        *make_edge_case_rows(SENTENCE),
    ]
    expected = [(doc_id, *reference_clean_text(text)) for doc_id, text in rows]
    assert sum(row[1] for row in expected) > 20 and [
        row[1] for row in expected[600:602]
    ] == [False, True]
    result_df = apply_rules(documents(spark, rows))
    assert_rows_equal(
        result_df.select(
            "doc_id", "kept", "n_removed_lines", "lost_chars", "clean_text"
        ),
        expected,
    )


def test_filtering_on_verdict_does_not_recompute_or_shuffle(spark, small_data):
    result_df = apply_rules(queries.read(spark, small_data, "documents"))
    plan = physical_plan(result_df.filter("kept"))
    assert plan.count("regexp_extract_all") == physical_plan(result_df).count(
        "regexp_extract_all"
    )
    # One xxhash64 call hashes the words, and three more double the window size up to eight words.
    assert plan.count("xxhash64") == 4 and not re.search("Exchange|Python|Arrow", plan)


def test_describe_false_only_omits_descriptive_metrics(spark):
    docs_df = documents(
        spark, [*make_edge_case_rows(SENTENCE), (1, f"{SENTENCE}\nMenu\nMenu\n$$$")]
    )
    full_df = apply_rules(docs_df)
    minimal_df = apply_rules(docs_df, describe=False)
    assert set(full_df.columns) - set(minimal_df.columns) == {
        "n_symbols",
        "n_dup_lines",
    }
    assert_rows_equal(minimal_df, full_df.select(*minimal_df.columns).collect())


def test_empty_table(spark):
    assert apply_rules(documents(spark, [])).count() == 0


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_data):
    verdicts = queries.quality_verdicts(spark, medium_data).collect()
    texts = {
        row.doc_id: row.text
        for row in queries.read(spark, medium_data, "documents").collect()
    }
    assert_rows_equal(
        verdicts,
        [
            (doc_id, *reference_quality_metrics(text), *reference_clean_text(text)[:3])
            for doc_id, text in texts.items()
        ],
    )
    true_labels = {
        row.doc_id: row.quality
        for row in queries.read(spark, medium_data, "labels").collect()
    }
    evaluated_rows = [
        row for row in verdicts if row.doc_id in true_labels and not row.base_failed
    ]
    assert sum(
        row.kept == true_labels[row.doc_id] for row in evaluated_rows
    ) >= 0.99 * len(evaluated_rows)
