"""Read and write CSV with a header so that values round-trip losslessly.

Null is written as an empty field and the empty string as a pair of quotes, so no sentinel value is reserved.
This requires at least two columns, since readers skip blank lines.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap their size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV, overwriting the directory at `path`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or a malformed value."""
    # The reader maps unquoted empty fields to nullValue. With the default (the empty string), quoted
    # empty fields would also become null, so use a random sentinel that won't collide with the data.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path).select(*schema.names)
