"""Published metrics: one nested JSON document per k, each in a `k=<k>` partition directory."""

from pyspark.sql import DataFrame, SparkSession

from dissensus.operators.metric_reports import flatten_documents, build_json_documents
from dissensus.session import create_small_dataframe
from dissensus.sources import filesystem

_DOCUMENT_SCHEMA = "body string, k int"


def write_metric_documents(metrics: DataFrame, path: str) -> None:
    """Write (k, model, split, metric, value) rows as JSON documents, overwriting existing output."""
    documents_df = build_json_documents(metrics, ["k"])
    documents_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("k").text(path)


def read_metric_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents and flatten them into rows. Missing or malformed documents produce no rows."""
    if filesystem.has_data(spark, path):
        documents_df = spark.read.schema(_DOCUMENT_SCHEMA).text(path, wholetext=True)
    else:
        documents_df = create_small_dataframe(spark, [], _DOCUMENT_SCHEMA)
    return flatten_documents(documents_df, ["k"])
