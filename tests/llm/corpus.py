"""Small test corpora. All text is synthetic, including the deliberately garbled samples."""

import random
import re
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.session import create_small_dataframe
from tests.compare import assert_matches_sql

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "block",
        "draw",
        "place",
        "position",
        "mask",
        "salt",
        "node",
        "root",
        "first",
        "copy",
        "row",
        "page",
    ),
    *(
        "n_words",
        "N_Removed",
        "size",
        "score",
        "label",
        "kept",
        "class_id",
        "item_id",
        "matches",
        "host",
        "offset",
    ),
    *("carried_2", "count", "a.b", "odd `name`"),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def spark_xxhash64(*values: int | str | bytes | None) -> int:
    """Reproduce Spark's xxhash64. Integers are hashed as longs; pass narrower integer types as bytes."""
    state = 42
    for value in values:
        if isinstance(value, int):
            value = value.to_bytes(8, "little", signed=True)
        state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return (state + 2**63) % 2**64 - 2**63


def generate_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate random words of varying length, some with non-ASCII characters."""
    numbers = random.Random(seed).choices(range(vocabulary), k=length)
    return " ".join(
        f"w{number}{'é' * (number % 3)}{'x' * (number % 17)}" for number in numbers
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[position : position + n_deleted] = [f"edit{seed}n{i}"] * n_inserted
    return " ".join(tokens)


def make_edge_case_rows(text: str) -> Rows:
    """Build rows with nulls, blanks, duplicates, tied and extreme IDs, unusual characters and a very long text and word."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (None, None),
        (None, text),
        (9004, text),
        (9004, text),
        (9004, f"{generate_text(9004, 70)} {text}"),
        (9005, generate_text(9005, 60)),
        (9005, generate_text(9005, 60)),
        (2**63 - 1, text.replace(" ", " \t\v")),
        (
            -(2**63),
            f"nul\x00 no\u00a0break \u2003 \U0001f600 {generate_text(9006, 55)}",
        ),
        (9007, f"nul no break {generate_text(9006, 55)} {'y' * 100_000}"),
        (9008, f"{generate_text(9008, 60_000)} {text}"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, output_cols: Iterable[str]) -> None:
    """Assert that each conflicting column is either unchanged or replaced by a single output column of that name."""
    row = result_df.first()
    replaced_cols = set(output_cols)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert replaced_cols <= set(result_df.columns)
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced_cols
    )
    assert all(row[name] != name for name in replaced_cols)


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_matches_sql(result_df, sql, data_dir, tables=("documents", "benchmark"))
