"""Read and write tables in a job's output directory."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dissensus.sources.csv_tables import read_csv, write_csv
from dissensus.sources.scratch import new_scratch_path

FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class Output:
    """A job's output directory. Each table has its own subdirectory, so writes leave other contents untouched."""

    spark: SparkSession
    folder: str
    format: str = "csv"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown format {self.format!r}; choose from {', '.join(FORMATS)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Output":
        """Return an Output at a unique path in the session's scratch directory."""
        return cls(spark, new_scratch_path(spark, name))

    @property
    def csv(self) -> "Output":
        """The same directory in CSV format, for human-readable tables."""
        return replace(self, format="csv")

    @property
    def parquet(self) -> "Output":
        """The same directory in Parquet format, for tables consumed only by jobs."""
        return replace(self, format="parquet")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back so that downstream steps don't recompute it."""
        if self.format == "csv":
            write_csv(df, self.path(name), partition_by)
        else:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.load(name, df.schema)

    def load(self, name: str, schema: StructType) -> DataFrame:
        """Read a previously written table."""
        if self.format == "csv":
            return read_csv(self.spark, self.path(name), schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )
