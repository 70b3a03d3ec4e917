"""Ranking and row numbering without sorting an entire group in a single task.

A large group is range-partitioned into ordered slices. Each slice is counted and then numbered
independently, offset by the total row count of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.sources.scratch import materialize

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"


def get_top_n(
    df: DataFrame, order_by: SortOrder, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the top n rows with their rank. Each task emits only its local top n."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank), "*")


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top n rows of each group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def compute_slice_offsets(sliced_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and slice, with the `offset` of its first row and the `group_size`."""
    group_window = Window.partitionBy(*group_cols)
    counts_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).count()
    return counts_df.select(
        *group_cols,
        SLICE_COLUMN,
        (
            F.sum("count").over(group_window.orderBy(SLICE_COLUMN)) - F.col("count")
        ).alias("offset"),
        F.sum("count").over(group_window).alias("group_size"),
    )


def add_row_numbers_from_offsets(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
) -> DataFrame:
    """Add each row's zero-based `position` within its group, plus any extra columns of `offsets_df`."""
    slice_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_by)
    )
    joined_df = sliced_df.join(offsets_df, [*group_cols, SLICE_COLUMN])
    return joined_df.withColumn(
        "position", F.col("offset") + slice_row_number - 1
    ).drop(SLICE_COLUMN, "offset")


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a zero-based `position` and the `group_size`, using range partitions as slices."""
    # Range boundaries are resampled on every evaluation, so materialise to keep the partition IDs stable.
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    sliced_df = materialize(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )
    return add_row_numbers_from_offsets(
        sliced_df, compute_slice_offsets(sliced_df, group_cols), group_cols, order_by
    )
