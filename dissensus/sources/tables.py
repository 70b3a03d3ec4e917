"""Batch and streaming readers for Parquet input tables, with schema validation."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dissensus.sources import filesystem
from dissensus.sources.schemas import INPUT_SCHEMAS, validate_schema

# By default, the file stream source ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def _read_validated_schema(
    spark: SparkSession, path: str, declared: StructType
) -> StructType:
    actual_schema = spark.read.parquet(path).schema
    validate_schema(actual_schema, declared, path)
    return StructType(
        [
            *declared,
            *(field for field in actual_schema if field.name not in declared.names),
        ]
    )


def read_table(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a Parquet file or directory after validating its footer schema. Extra columns are preserved."""
    return spark.read.schema(_read_validated_schema(spark, path, declared)).parquet(
        path
    )


def stream_table(
    spark: SparkSession,
    path: str,
    declared: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. The directory may be empty when the stream starts."""
    schema = (
        _read_validated_schema(spark, path, declared)
        if filesystem.has_data(spark, path)
        else declared
    )
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # The file stream source requires a directory or glob, so pass a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


class Dataset:
    """A directory containing each input table as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path(name), INPUT_SCHEMAS[name])

    @cached_property
    def annotations(self) -> DataFrame:
        return self.table("annotations")

    @cached_property
    def clusters(self) -> DataFrame:
        return self.table("community_clusters")

    @cached_property
    def holdout(self) -> DataFrame:
        return self.table("holdout_labels")

    @cached_property
    def predictions(self) -> DataFrame:
        return self.table("model_predictions")
