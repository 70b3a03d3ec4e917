"""Line-level text cleaning and document-level quality filtering. Uses only built-in Spark functions, with no shuffle."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.llm.documents import WORD_PATTERN, let, split_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Measures used by the filtering rules. The others are informational only.
DECISIVE_MEASURES = ("n_words", "word_chars", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
# Phrases from common site-wide notices.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
# Link and button labels, matched only when they make up a whole line.
NAVIGATION = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "skip to content",
)

_MENU_SEPARATORS = "|»›•·"
_SENTENCE_END_PATTERN = r"""[.!?:;…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level rules."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    max_symbol_percent: int = 10
    max_notice_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE
    navigation: tuple[str, ...] = NAVIGATION


def _count_characters(text: Column, characters: str) -> Column:
    """Count occurrences of the given characters. Most texts have none, so a cheaper byte search runs before the regex."""
    has_any = reduce(or_, map(text.contains, characters))
    return (
        F.when(has_any, F.regexp_count(text, F.lit(f"[{re.escape(characters)}]")))
        .otherwise(0)
        .cast("long")
    )


def _word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule the line violates, or null. Blank lines always pass.

    navigation: the line is only a link label, or has at least two menu separators and at least one per three spaces.
    boilerplate: the line is short and contains a boilerplate phrase.
    punctuation: the line has no sentence-ending punctuation, or too high a ratio of symbols and exclamation marks.
    """
    is_short = F.length(line) <= rules.max_notice_chars
    is_menu = let(
        _count_characters(line, _MENU_SEPARATORS),
        lambda n: (n >= 2) & (3 * n >= _count_characters(line, " ")),
    )
    is_noisy = 100 * _count_characters(
        line, f"{SYMBOLS}!"
    ) > rules.max_symbol_percent * F.length(line).cast("long")
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(
            is_menu
            | is_short
            & line.rlike(rf"(?iU)^\W*{_alternation_pattern(rules.navigation)}\W*$"),
            "navigation",
        )
        .when(
            is_short & line.rlike(f"(?i){_alternation_pattern(rules.boilerplate)}"),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _window_hashes(words: Column, window: int) -> Column:
    """Hash each sliding window. Words are hashed once, then each pass up to doubles the number of words per hash."""

    def combine_hashes(hashes: Column, step: int) -> Column:
        left_hashes, right_hashes = (
            F.slice(hashes, start, F.size(hashes) - step) for start in (1, 1 + step)
        )
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < window:
        step = min(width, window - width)
        hashes, width = let(hashes, partial(combine_hashes, step=step)), width + step
    return hashes


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by windows that occur more than once in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - window + 1)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return (F.get(sorted_ngrams, index - 1)["gram"] == entry["gram"]) | (
                F.get(sorted_ngrams, index + 1)["gram"] == entry["gram"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        counts = F.transform(
            positions,
            lambda start, index: F.least(
                start - F.get(positions, index - 1), F.lit(window)
            ),
        )
        return F.aggregate(counts, F.lit(0), lambda total, count: total + count)

    def build_ngram(start: Column) -> Column:
        # Avoid slice, which would copy the whole word array for each window.
        gram = F.concat_ws(
            " ", *(F.element_at(words, start + offset) for offset in range(window))
        )
        return F.struct(gram.alias("gram"), start.alias("start"))

    # Fast path: most texts have no duplicate windows, and checking hashes is much cheaper than sorting the windows.
    hashes = _window_hashes(words, window)
    all_unique = (F.size(words) <= window) | (
        F.size(F.array_distinct(hashes)) == F.size(words) - window + 1
    )
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(all_unique, 0).otherwise(exact_count)


def _compute_measures(
    text: Column, rules: QualityRules, names: Sequence[str]
) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_measures(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": _word_chars(words),
            "n_symbols": _count_characters(text, SYMBOLS),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return F.struct(*(values[name].cast("long").alias(name) for name in names))

    return let(split_words(text), build_measures)


def _evaluate_document(
    measures: Column, lines: Column, rules: QualityRules, names: Sequence[str]
) -> Column:
    clean_text = F.array_join(
        F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
    )
    removed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
    lost_words = split_words(F.array_join(removed_lines["text"], " "))
    lost_chars = _word_chars(lost_words)
    n_words = measures["n_words"]
    has_min_words = n_words - F.size(lost_words) >= rules.min_words
    failed = (n_words < rules.min_words) | (
        100 * measures["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    return F.struct(
        *(measures[name].alias(name) for name in names),
        failed.alias("base_failed"),
        (
            ~failed
            & has_min_words
            & (100 * lost_chars <= rules.max_lost_percent * measures["word_chars"])
        ).alias("kept"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        lost_chars.alias("lost_chars"),
        F.sort_array(F.array_distinct(removed_lines["fault"])).alias("line_faults"),
        clean_text.alias("clean_text"),
    )


def apply_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), describe: bool = True
) -> DataFrame:
    """Remove the lines flagged by `first_line_violation` and evaluate the document-level quality rules.

    Returns the documents with these columns, computed from the full original text:

    - `n_words`, `word_chars` and `n_symbols`; `n_dup_lines`, the number of non-blank lines that duplicate an
      earlier one; and `n_repeat_words`, the number of words in windows that occur more than once in the text;
    - `base_failed`, true if the text has too few words or too many repeated words;
    - `kept`, true if `base_failed` is false, the removed lines account for at most `max_lost_percent` of
      `word_chars`, and at least `min_words` words remain;
    - `n_removed_lines`, `lost_chars`, the distinct violations as `line_faults`, and the remaining lines as `clean_text`.

    No rule uses `n_symbols` or `n_dup_lines`, so they are only computed and returned when `describe` is true.

    Each row is evaluated on its text alone, so ids and duplicate rows have no effect. Null text is treated as empty:
    its measures are 0 and `kept` is false. Empty input returns no rows. Output columns overwrite existing columns
    with the same names, and all other columns are preserved.
    """
    text = F.coalesce("text", F.lit(""))
    checked_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), first_line_violation(line, rules).alias("fault")
        ),
    )
    names = MEASURES if describe else DECISIVE_MEASURES
    measures_col = _compute_measures(text, rules, names)
    result = let(
        checked_lines,
        lambda lines: let(
            measures_col,
            lambda measures: _evaluate_document(measures, lines, rules, names),
        ),
    )
    # A generator expression is evaluated once per row, even if a downstream filter also references the result.
    columns = F.inline(F.array(result))
    return documents.drop(*documents.select(columns).columns).select("*", columns)
