"""From raw documents to shards of training text: clean, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names, and every stage returns an empty DataFrame for empty
input. See each stage's operator for how it handles null text, empty text and duplicate rows.
"""

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.llm.decontamination import drop_contaminated
from dissensus.llm.documents import WORD_PATTERN
from dissensus.llm.jaccard_join import drop_near_duplicates
from dissensus.llm.line_dedup import remove_repeated_lines
from dissensus.llm.mixing import SourceMix
from dissensus.llm.quality_rules import QualityRules, apply_rules
from dissensus.llm.queries import SOURCE_WEIGHTS, read
from dissensus.session import build_session
from dissensus.sources.output import Output


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack the input columns into a `row` struct so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns with the given text, recomputing `n_chars` if present."""
    row = F.col("row").withField("text", text)
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
        )
    return packed_df.select(row.alias("row")).select("row.*")


def _has_min_words() -> Column:
    """Check that the text meets the quality rules' minimum word count. Matching stops once the minimum is reached."""
    return F.col("text").rlike(rf"\A(?:\s*+\S++){{{QualityRules.min_words}}}")


def _read_raw_documents(spark: SparkSession, sf_dir: str) -> DataFrame | None:
    try:
        return read(spark, sf_dir, "documents")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove low-quality lines from the rest.

    Rows with null or empty text are dropped, and duplicate rows get the same result. Other columns are preserved,
    and empty input produces empty output.
    """
    return _unpack_with_text(
        apply_rules(_pack_columns(docs), describe=False).filter("kept"),
        F.col("clean_text"),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence.

    A document is dropped if this removes all its words or takes it below the minimum word count, so only one copy of
    a duplicate row is kept. Rows with null or empty text pass through unchanged. Other columns are preserved, and
    empty input produces empty output.
    """
    deduped_df = remove_repeated_lines(
        _pack_columns(docs).withColumn("was_long_enough", _has_min_words())
    )
    still_usable = F.when(F.col("was_long_enough"), _has_min_words()).otherwise(
        F.col("text").rlike(WORD_PATTERN)
    )
    return _unpack_with_text(
        deduped_df.filter((F.col("n_removed") == 0) | still_usable), F.col("text")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact or near duplicates.

    Line deduplication has already removed the lines that near duplicates share, so rows are compared on both their
    current text and their original text in the `documents` table, if it exists. Rows with no words are always kept;
    other duplicate rows are reduced to one. Other columns are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, originals=_read_raw_documents(spark, sf_dir))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Rows with null or empty text are kept, and duplicate rows get the same result. Other columns are preserved, and
    empty input produces empty output.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' words into blocks and distribute the blocks across shards by source weight.

    Null or empty text contributes nothing, and duplicate rows are each included. Other columns are ignored, and
    empty input produces empty output.
    """
    return SourceMix(docs, SOURCE_WEIGHTS).shards()


STAGES = [
    ("quality_rules", clean),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to Parquet and reading it back.

    Results are written to subdirectories of `output`, or of a new directory under `spark.checkpoint.dir`.
    """
    parquet_output = (
        Output(spark, output) if output else Output.scratch(spark, "corpus")
    ).parquet
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = parquet_output.store(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder in which each stage stores its result"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)


if __name__ == "__main__":
    main()
