"""Column expressions for text metrics and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by Unicode White_Space and the separators U+001C to U+001F.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
SNIPPET_LENGTH = 80

_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*\z"


def word_count(text: Column) -> Column:
    """Count words, using a faster split for printable ASCII text, where spaces are the only delimiter."""
    split_count = F.size(F.array_remove(F.split(text, " "), ""))
    return F.when(text.rlike(_PRINTABLE_ASCII_PATTERN), split_count).otherwise(
        F.regexp_count(text, F.lit(WORD_PATTERN))
    )


def snippet(text: Column, max_length: int = SNIPPET_LENGTH) -> Column:
    """Truncate text for display, appending '...' only if it exceeds `max_length`."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def display_label(comment_id: Column, text: Column) -> Column:
    """Format a comment's label for a selection list as its ID, an em dash and its snippet."""
    return F.concat(comment_id, F.lit(" \N{EM DASH} "), snippet(text))


def to_title_case(name: Column) -> Column:
    """Convert snake case to title case, e.g. 'random_forest' to 'Random Forest'."""
    return F.initcap(F.translate(name, "_", " "))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number to `decimals` decimal places, rounding half away from zero. Nulls are preserved."""
    return F.when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", F.round(value, decimals))
    )
