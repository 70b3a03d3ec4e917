"""Read annotation exports from labelling tools, which lack sequence numbers and may use Unix epoch seconds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from dissensus.operators.joins import can_broadcast, lookup_join
from dissensus.operators.ranking import add_row_numbers
from dissensus.sources.schemas import INPUT_SCHEMAS, validate_schema
from dissensus.sources.scratch import materialize

# Number of low bits in an annotation's `seq` that hold the row index. The high bits hold the file index.
_ROW_BITS = 34


def _conform_column(actual_field: StructField, expected_field: StructField) -> Column:
    if actual_field.name == "created_utc" and isinstance(
        actual_field.dataType, NumericType
    ):
        return F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + DOUBLE(created_utc) * INTERVAL '1' SECOND"
        )
    if isinstance(actual_field.dataType, IntegralType) and isinstance(
        expected_field.dataType, IntegralType
    ):
        return F.col(actual_field.name).try_cast(expected_field.dataType)
    return F.col(actual_field.name)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export as annotations, assigning `seq` in order of file path, then row index."""
    expected_schema = INPUT_SCHEMAS["annotations"]
    export_df = spark.read.parquet(path)
    rows_df = export_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )

    files_df = add_row_numbers(
        rows_df.select("_file", F.lit(0).alias("export")).distinct(),
        ["export"],
        ["_file"],
    )
    offsets_df = materialize(
        files_df.select("_file", (F.col("position") * 2**_ROW_BITS).alias("_start"))
    )
    joined_df = lookup_join(
        rows_df,
        offsets_df,
        "_file",
        "inner",
        spread_by="_row",
        small=can_broadcast(offsets_df),
    )
    annotations_df = joined_df.select(
        (F.col("_start") + F.col("_row")).alias("seq"),
        *(name for name in export_df.columns if name != "seq")
    )
    known_fields = [
        field for field in annotations_df.schema if field.name in expected_schema.names
    ]
    annotations_df = annotations_df.withColumns(
        {
            field.name: _conform_column(field, expected_schema[field.name])
            for field in known_fields
        }
    )
    validate_schema(annotations_df.schema, expected_schema, path)
    return annotations_df
