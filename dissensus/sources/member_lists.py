"""Human-readable cluster member lists: one sorted text file per k and cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.operators.ranking import (
    SLICE_COLUMN,
    add_row_numbers_from_offsets,
    compute_slice_offsets,
)
from dissensus.session import create_small_dataframe
from dissensus.sources import filesystem

COMMUNITY_PREFIX = "r/"

_LIST_KEY_COLUMNS = ("k", "cluster")


def write_member_lists(members: DataFrame, path: str) -> None:
    """Overwrite the member lists. One task writes each file, streaming names from a sort that can spill to disk."""
    line_col = F.concat(F.lit(COMMUNITY_PREFIX), F.translate("subreddit", "\r\n", "  "))
    sorted_df = members.repartition(*_LIST_KEY_COLUMNS).sortWithinPartitions(
        *_LIST_KEY_COLUMNS, "subreddit"
    )
    writer = sorted_df.select(*_LIST_KEY_COLUMNS, line_col.alias("line")).write.mode(
        "overwrite"
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).partitionBy(
        *_LIST_KEY_COLUMNS
    ).text(path)


def read_member_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its 1-based line number as `position`. Large files are read in splits."""
    if not filesystem.has_data(spark, path):
        return create_small_dataframe(
            spark, [], "k int, cluster int, position bigint, line string"
        )
    lines_df = (
        spark.read.schema("line string, k int, cluster int")
        .text(path)
        .select(
            *_LIST_KEY_COLUMNS,
            "line",
            F.col("_metadata.file_block_start").alias(SLICE_COLUMN),
            F.monotonically_increasing_id().alias("_read_order"),
        )
    )
    numbered_df = add_row_numbers_from_offsets(
        lines_df,
        compute_slice_offsets(lines_df, _LIST_KEY_COLUMNS),
        _LIST_KEY_COLUMNS,
        ["_read_order"],
    )
    return numbered_df.select(
        *_LIST_KEY_COLUMNS, (F.col("position") + 1).alias("position"), "line"
    )
