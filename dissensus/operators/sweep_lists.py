"""Positional exchange format for sweep results: lists of cluster labels ordered by community name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.functions.json_values import parse_int_array
from dissensus.operators.ranking import SLICE_COLUMN, add_row_numbers

SEPARATOR = ", "


def _concat_in_subreddit_order(text: Column) -> list[Column]:
    """Return aggregate expressions for the first `subreddit` and for `text` concatenated in `subreddit` order."""
    ordered = F.sort_array(F.collect_list(F.struct("subreddit", text.alias("text"))))
    return [
        F.min("subreddit").alias("subreddit"),
        F.array_join(ordered["text"], SEPARATOR).alias("text"),
    ]


def encode(clusters: DataFrame) -> DataFrame:
    """Serialise each k's cluster labels as one list, such as '[2, 0, 1]'.

    Each range partition of names is serialised separately, so the final aggregation only shuffles
    the string fragments that make up the result.
    """
    partitioned = clusters.repartitionByRange("k", "subreddit").withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    fragments = partitioned.groupBy("k", SLICE_COLUMN).agg(
        F.count("*").alias("communities"),
        *_concat_in_subreddit_order(F.col("cluster").cast("string"))
    )
    label_lists = fragments.groupBy("k").agg(
        F.sum("communities").alias("communities"),
        *_concat_in_subreddit_order(F.col("text"))
    )
    return label_lists.select(
        "k",
        "communities",
        F.concat(F.lit("["), "text", F.lit("]")).alias("cluster_labels"),
    )


def decode(label_lists: DataFrame, members: DataFrame) -> DataFrame:
    """Explode label lists into one row per run, k and community. Skip malformed or wrong-length lists."""
    parsed = label_lists.select(
        "run_id", "k", parse_int_array(F.col("cluster_labels")).alias("labels")
    )
    entries = parsed.select(
        "run_id",
        "k",
        F.array_size("labels").cast("long").alias("group_size"),
        "labels",
    ).select(
        "run_id", "k", "group_size", F.posexplode("labels").alias("position", "cluster")
    )
    numbered_members = add_row_numbers(members, ["run_id"], ["subreddit"])
    # Force a sort-merge join: Spark would estimate the entries at their pre-explode size and broadcast them.
    matched = entries.join(
        numbered_members.hint("merge"), ["run_id", "group_size", "position"]
    )
    return matched.select("run_id", "k", "subreddit", "cluster")


def validate_lists(label_lists: DataFrame, members: DataFrame) -> DataFrame:
    """Return each list's validation `status`: 'missing', 'unreadable', 'length_mismatch' or 'ok'."""
    text = F.col("cluster_labels")
    parsed = label_lists.select(
        "run_id",
        "k",
        text.isNull().alias("missing"),
        parse_int_array(text).alias("labels"),
    )
    list_stats = parsed.withColumns(
        {
            "entries": F.array_size("labels").cast("long"),
            "clusters": F.array_size(F.array_distinct("labels")).cast("long"),
        }
    )
    community_count = F.zeroifnull("count")
    status = (
        F.when(F.col("missing"), "missing")
        .when(F.col("entries").isNull(), "unreadable")
        .when(F.col("entries") != community_count, "length_mismatch")
        .otherwise("ok")
    )
    return list_stats.join(members.groupBy("run_id").count(), "run_id", "left").select(
        "run_id",
        "k",
        community_count.alias("communities"),
        "entries",
        "clusters",
        status.alias("status"),
    )
