"""Shared helpers for document DataFrames: tokenization, document keys and joins back to the source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.operators.joins import split_by_bloom_filter, can_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside an array function, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the document key, as `doc`, and the text."""
    return documents.select(document_key().alias("doc"), "text")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a DataFrame, including nested columns, fits within the session's broadcast threshold."""
    return can_broadcast(df.select(F.to_json(F.struct("*")).alias("row")))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame to avoid a shuffle if it is small enough, otherwise hint a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def with_texts(keys_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join `text` onto a materialized DataFrame with one row per `doc`, using a Bloom filter to limit the shuffle."""
    candidates_df, _ = split_by_bloom_filter(
        select_keyed_texts(documents), keys_df.select("doc"), keys_df.count()
    )
    return candidates_df.dropDuplicates(["doc"]).join(keys_df.hint("merge"), "doc")


def join_documents(documents: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join all document columns onto a materialized DataFrame, using a Bloom filter to limit the shuffle.

    `results_df` may have any number of rows per `doc`, and its columns take precedence on name conflicts.
    """
    key_col = unused_column_name(documents, "doc")
    lookup_df = results_df.withColumnRenamed("doc", key_col)
    keyed_df = documents.withColumn(key_col, document_key()).drop(
        *results_df.drop("doc").columns
    )
    candidates_df, _ = split_by_bloom_filter(
        keyed_df, lookup_df.select(key_col), lookup_df.count()
    )
    return (
        candidates_df.dropDuplicates([key_col])
        .join(lookup_df.hint("merge"), key_col)
        .drop(key_col)
    )


def without(documents: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Drop rows whose `doc` is in the materialized `exclusions_df`, retaining one row where `keep_one` is true.

    A Bloom filter lets most unaffected rows skip the shuffle.
    """
    key_col, keep_one_col, row_num_col = (
        unused_column_name(documents, name) for name in ("doc", "keep_one", "copy")
    )
    lookup_df = exclusions_df.select(
        F.col("doc").alias(key_col), F.col("keep_one").alias(keep_one_col)
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        documents.withColumn(key_col, document_key()),
        lookup_df.select(key_col),
        lookup_df.count(),
    )
    numbered_df = candidates_df.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    should_keep = F.isnull(keep_one_col) | F.col(keep_one_col) & (
        F.col(row_num_col) == 1
    )
    retained_df = numbered_df.join(lookup_df.hint("merge"), key_col, "left").filter(
        should_keep
    )
    return unmatched_df.drop(key_col).union(
        retained_df.drop(key_col, keep_one_col, row_num_col)
    )


def attach_results(documents: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join `results_df`, which has at most one row per `doc`, onto the documents. Unmatched rows get nulls."""
    key_col = unused_column_name(documents, "doc")
    keyed_df = documents.withColumn(key_col, document_key()).drop(
        *(name for name in results_df.columns if name != "doc")
    )
    return keyed_df.join(
        results_df.withColumnRenamed("doc", key_col), key_col, "left"
    ).drop(key_col)
