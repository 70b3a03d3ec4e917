"""Helpers for writing a stream to a table with exactly-once semantics.

Spark replays the batch that was in progress when a stream stopped. Each table records its committed
batches, so replays are idempotent. None of the jobs uses a watermark, so late data is never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dissensus.sources.output import Output
from dissensus.sources.upserts import UpsertTable

# State grows with the data and is never evicted, so keep it off-heap in RocksDB unless the session overrides this.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], None]


def open_sink_table(
    output: Output, name: str, schema: StructType, key_cols: Sequence[str]
) -> UpsertTable:
    """Open an upsert table as a streaming sink. It tracks only the last batch ID, as no earlier batch is replayed."""
    return UpsertTable(output.spark, output.path(name), schema, key_cols, remembered=1)


def run(
    stream_df: DataFrame,
    table_path: str,
    process_batch: BatchHandler,
    every: str | None,
) -> None:
    """Call `process_batch` with each micro-batch and its ID until all available data is processed.

    If `every` is a trigger interval such as '1 minute', the query runs until stopped. The checkpoint is stored
    inside the table directory so that the two stay in sync.
    """
    conf = stream_df.sparkSession.conf
    for name, value in STATE_STORE_CONF.items():
        conf.set(name, conf.get(name, value))
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, n: process_batch(batch_df, f"batch={n}")
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    triggered_writer.option(
        "checkpointLocation", f"{table_path}/_checkpoint"
    ).start().awaitTermination()


def run_stream(
    stream_df: DataFrame,
    table: UpsertTable,
    process_batch: BatchHandler,
    every: str | None,
) -> DataFrame:
    """Run a stream that updates `table`, and return the table's rows once the query terminates."""
    run(stream_df, table.path, process_batch, every)
    return table.read()


def upsert_updates(
    aggregate_df: DataFrame,
    table: UpsertTable,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert each batch of updates from a streaming aggregation, after applying the optional `transform`."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not table.apply(batch_id, transform(batch_df)):
            # Spark commits aggregation state only when the batch is evaluated, so a replay must still run.
            batch_df.write.format("noop").mode("overwrite").save()

    return run_stream(aggregate_df, table, process_batch, every)
