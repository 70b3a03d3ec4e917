"""Queries that profile the volume, quality and distribution of the raw annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.operators import profile
from dissensus.plans import intake
from dissensus.sources.output import Output
from dissensus.sources.scratch import materialize
from dissensus.sources.tables import Dataset

LABEL_COUNT_BINS = 10


def _build_column_histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    return profile.build_histogram(
        materialize(profile.value_counts(df, [column])), column, num_bins
    )


def ingest_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split annotations into accepted and quarantined rows, and return all rows with any validation error."""
    ingested = intake.ingest(
        Dataset(spark, data_dir).annotations, Output.scratch(spark, "ingest")
    )
    return ingested.select(
        "seq",
        F.col("id").alias("comment_id"),
        "subreddit",
        "rater_id",
        "text",
        "problem",
    )


def annotation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory report and return its summary statistics."""
    return intake.write_exploratory_report(
        Dataset(spark, data_dir).annotations, Output.scratch(spark, "profile")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profile.null_counts(Dataset(spark, data_dir).annotations)


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters and words in each annotation's text."""
    return profile.compute_text_lengths(Dataset(spark, data_dir).annotations)


def describe_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of text length."""
    return profile.describe(
        profile.value_counts(text_lengths(spark, data_dir), profile.LENGTH_COLUMNS)
    )


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quartiles in bounded memory."""
    return profile.estimate_quartiles(
        text_lengths(spark, data_dir), profile.LENGTH_COLUMNS
    )


def describe_comment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of per-comment features and rater counts."""
    measures = profile.compute_comment_measures(Dataset(spark, data_dir).annotations)
    return profile.describe(profile.value_counts(measures, profile.COMMENT_MEASURES))


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of word counts with 50 equal-width bins."""
    return _build_column_histogram(
        text_lengths(spark, data_dir), "word_len", intake.WORD_COUNT_BINS
    )


def label_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of emotion labels per annotation with 10 equal-width bins."""
    counts = profile.label_counts(Dataset(spark, data_dir).annotations)
    return _build_column_histogram(counts, "label_count", LABEL_COUNT_BINS)


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that appear in multiple rows and count the distinct comments for each."""
    return profile.repeated_texts(Dataset(spark, data_dir).annotations)


def label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes for each label, including neutral."""
    return profile.label_frequency(Dataset(spark, data_dir).annotations)


def labels_per_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count annotations by number of selected emotions."""
    return profile.labels_per_annotation(Dataset(spark, data_dir).annotations)


def raters_per_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by number of distinct raters."""
    return profile.raters_per_comment(Dataset(spark, data_dir).annotations)


def unclear_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of annotations that flag their comment as unclear."""
    return profile.unclear_rate(Dataset(spark, data_dir).annotations)


def annotation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five annotations in submission order."""
    return profile.preview_annotations(Dataset(spark, data_dir).annotations)


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 communities with the most comments."""
    return profile.top_communities(Dataset(spark, data_dir).annotations)


def top_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten emotions with the most votes."""
    return profile.top_emotions(Dataset(spark, data_dir).annotations)
