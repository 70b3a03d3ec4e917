"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dissensus.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_NARROW_ROWS_PER_TASK = 250_000
_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder of its own,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        current_dir = sc.getCheckpointDir()
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if configured_dir:
            if not (current_dir or "").startswith(
                f"{filesystem.qualify_path(spark, configured_dir)}/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="dissensus-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch directory so that it can be reused without recomputation."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with narrow rows, then coalesce it based on row count and default parallelism."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed_df.coalesce(
        max(parallelism, observation.get["rows"] // _NARROW_ROWS_PER_TASK)
    )


class IterationStore:
    """Stores each iteration's result as Parquet in the scratch directory, keeping only the latest.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. With iterative self-joins, the
    estimate's digit count would keep doubling until query planning stalls. Parquet estimates use file sizes instead.
    """

    def __init__(self) -> None:
        self._latest: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write an iteration's result and read it back. The previous result is deleted and can no longer be read."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "pass")
        df.write.parquet(path)
        if self._latest:
            filesystem.remove(spark, self._latest)
        self._latest = path
        return spark.read.schema(df.schema).parquet(path)
