"""SparkSession setup for the CLI, and utilities that work with any session."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent streaming queries from accumulating checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative training creates broadcasts in every job, and removing one scans all remaining broadcasts. With
    # blocking cleanup, the cleaner falls behind and each scan gets slower.
    "spark.cleaner.referenceTracking.blocking": "false",
    # Every broadcast allocates a whole block, and most are a few kilobytes of task code.
    "spark.broadcast.blockSize": "512k",
    # Recording a Python call site for each column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12
MAX_SUMMARY_ROWS = 100_000


def build_session(
    app_name: str = "dissensus", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are configured through spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions on up to `max_workers` threads and return their results in input order.

    If an action fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_summary(
    summary_df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a DataFrame of bounded size to the driver, raising ValueError if it exceeds `limit` rows."""
    rows = summary_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from model parameters or a collected summary, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
