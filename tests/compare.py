"""Helpers for comparing Spark results with DuckDB queries and expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.sources.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(
    data_dir: str, tables: Iterable[str] = tuple(INPUT_SCHEMAS)
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each of `tables` found in `data_dir`."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def read_output_csv(output_dir: str | Path, name: str) -> pd.DataFrame:
    """Read a CSV output table with pandas, as an external consumer would."""
    return pd.concat(
        map(pd.read_csv, Path(output_dir, name).glob("*.csv")), ignore_index=True
    )


def with_read_counter(table: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented copy of the table and an accumulator that counts the values read from `column`."""
    read_count = table.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_count.add(1) or value, table.schema[column].dataType
    )
    return (
        table.withColumn(column, counting_udf.asNondeterministic()(column)),
        read_count,
    )


def count_rows_per_partition(table: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the table's final stage."""
    return [
        row_count
        for _, row_count in table.groupBy(F.spark_partition_id()).count().collect()
    ]


def physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [float if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(
    actual: DataFrame,
    sql: str,
    data_dir: str,
    tables: Iterable[str] = tuple(INPUT_SCHEMAS),
) -> None:
    """Assert that column names, types and rows match the result of running `sql` on the tables in `data_dir`."""
    with connect(data_dir, tables) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(actual, expected.fetchall())
