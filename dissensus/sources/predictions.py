"""Read and write predictions as Parquet, partitioned by k and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dissensus.session import create_small_dataframe
from dissensus.sources import filesystem
from dissensus.sources.schemas import INPUT_SCHEMAS, PREDICTIONS_SCHEMA
from dissensus.sources.tables import read_table


def write_predictions(
    predictions: DataFrame, path: str, keep_others: bool = True
) -> None:
    """Overwrite the (k, model) partitions in `predictions`. Other partitions are dropped if `keep_others` is False."""
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = predictions.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy("k", "model").parquet(path)


def read_predictions(
    spark: SparkSession, path: str, schema: StructType = PREDICTIONS_SCHEMA
) -> DataFrame:
    """Read stored predictions. Filters on k and model benefit from partition pruning."""
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    predictions_df = spark.read.schema(schema).parquet(path).select(*schema.names)
    # Partition paths can't encode an empty string, so it is read back as null.
    return predictions_df.fillna("", subset=["model"])


def read_model_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions in the `model_predictions` input format, from either an input table or job output."""
    if "predicted" not in spark.read.parquet(path).columns:
        return read_table(spark, path, INPUT_SCHEMAS["model_predictions"])
    return (
        read_predictions(spark, path)
        .withColumnRenamed("predicted", "cluster")
        .drop("actual")
    )
