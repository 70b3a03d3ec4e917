"""Deduplication for streams in which duplicates can arrive arbitrarily late.

Previously seen keys are kept in Spark's state store. Duplicates are combined map-side before the shuffle,
so a row that is delivered a million times does not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.operators.evaluation import BY_MODEL, join_ground_truth
from dissensus.operators.joins import split_by_bloom_filter
from dissensus.sources import filesystem
from dissensus.sources.output import Output
from dissensus.sources.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from dissensus.sources.scratch import new_scratch_path, materialize_narrow
from dissensus.streaming import runner

_COUNT_COLUMNS = ("scored", "correct", "unmatched")
_ACCURACY_SCHEMA = build_schema(
    k=INT, model=STRING, **dict.fromkeys(_COUNT_COLUMNS, BIGINT), accuracy=DOUBLE
)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a narrow stream once, in the batch where it first appears."""
    # In a stream, current_timestamp() is the batch timestamp, which is preserved on replay.
    timestamped_df = stream_df.withColumn("arrival", F.current_timestamp())
    seen_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("arrival") == F.max("arrival")).alias("is_new")
    )
    return seen_df.filter("is_new").drop("is_new")


def _deduplicate_new_annotations(staged_df: DataFrame) -> DataFrame:
    """Return one annotation per `seq` flagged as `_new` in a staged batch.

    Full rows are shuffled only for duplicates and a few Bloom filter false positives.
    """
    seq_counts_df = staged_df.groupBy("seq").agg(
        F.count_if(F.isnull("_new")).alias("copies"), F.count("_new").alias("marks")
    )
    duplicate_keys_df = materialize_narrow(
        seq_counts_df.filter("copies > 1 OR marks = 0")
    )
    annotations = staged_df.filter(F.isnull("_new")).drop("_new")
    candidates_df, unique_df = split_by_bloom_filter(
        annotations, duplicate_keys_df.select("seq"), duplicate_keys_df.count()
    )
    seen_keys_df = duplicate_keys_df.filter("marks = 0").select(
        F.col("seq").alias("_earlier")
    )
    deduplicated_df = candidates_df.dropDuplicates(["seq"]).join(
        seen_keys_df.hint("merge"), F.expr("seq <=> _earlier"), "anti"
    )
    return unique_df.unionByName(deduplicated_df)


def ingest(
    annotations: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Append each annotation to a Parquet table exactly once, even if it is redelivered.

    Only the `seq` keys go through the state store. Each batch then keeps one row per new key.
    """
    dated_df = annotations.withColumn("created_day", F.col("created_utc").cast("date"))
    new_keys_df = _deduplicate_stream(annotations.select("seq")).withColumn(
        "_new", F.lit(True)
    )
    combined_df = dated_df.unionByName(new_keys_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Stage the batch: it is read several times, but must pass through the state store only once.
        staging_path = new_scratch_path(output.spark, "arrivals")
        try:
            batch_df.write.parquet(staging_path, compression="zstd")
            staged_df = output.spark.read.schema(batch_df.schema).parquet(staging_path)
            # A replayed batch overwrites its own directory.
            output.parquet.store(
                f"verdicts/{batch_id}", _deduplicate_new_annotations(staged_df)
            )
        finally:
            filesystem.remove(output.spark, staging_path)

    runner.run(combined_df, output.path("verdicts"), process_batch, every)
    return output.parquet.load("verdicts", dated_df.schema)


def model_accuracy(
    predictions: DataFrame, holdout: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Incrementally update each model's accuracy. Duplicate predictions are counted once."""
    accuracy_table = runner.open_sink_table(
        output, "model_accuracy", _ACCURACY_SCHEMA, BY_MODEL
    )

    def compute_updated_accuracy(batch_df: DataFrame) -> DataFrame:
        counts_df = (
            join_ground_truth(batch_df, holdout, how="left")
            .groupBy(*BY_MODEL)
            .agg(
                F.count("actual").alias("scored"),
                F.count_if(F.col("actual") == F.col("predicted")).alias("correct"),
                F.count_if(F.col("actual").isNull()).alias("unmatched"),
            )
        )
        combined_df = accuracy_table.read().drop("accuracy").unionByName(counts_df)
        totals_df = combined_df.groupBy(*BY_MODEL).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        return totals_df.withColumn("accuracy", F.try_divide("correct", "scored"))

    deduplicated_df = _deduplicate_stream(
        predictions.select("comment_id", *BY_MODEL, "cluster")
    )
    return runner.upsert_updates(
        deduplicated_df, accuracy_table, every, compute_updated_accuracy
    )
