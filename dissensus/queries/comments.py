"""Queries for per-comment features, rater agreement and holdout lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.operators import disputes, features, lookup, profile, reliability
from dissensus.plans import features as feature_jobs
from dissensus.sources.output import Output
from dissensus.sources.tables import Dataset

NUM_INSPECTED_COMMENTS = 25


def comment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each comment's emotion count and how often raters flagged it as unclear."""
    return feature_jobs.label_counts(
        Dataset(spark, data_dir).annotations, Output.scratch(spark, "counts")
    )


def comment_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each comment's disagreement score."""
    return feature_jobs.disagreement(
        Dataset(spark, data_dir).annotations, Output.scratch(spark, "disputes")
    )


def comment_entropy_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each comment's emotional entropy and valence mixing."""
    return feature_jobs.entropy_valence(
        Dataset(spark, data_dir).annotations, Output.scratch(spark, "entropy")
    )


def comment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six features and the community of each comment."""
    return feature_jobs.comment_features(
        Dataset(spark, data_dir).annotations, Output.scratch(spark, "features")
    )


def comment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct comment-community pairs."""
    return features.get_comment_communities(Dataset(spark, data_dir).annotations)


def comment_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emotions selected by any, all and only some of each comment's raters."""
    return features.compute_label_sets(Dataset(spark, data_dir).annotations)


def comment_valence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each comment's positive, negative and ambiguous emotions."""
    return features.count_valences(Dataset(spark, data_dir).annotations)


def unclear_comment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many comments were flagged as unclear by at least one rater."""
    rates_df = profile.unclear_rate(
        features.compute_comment_features(Dataset(spark, data_dir).annotations)
    )
    return rates_df.filter(F.col("mark") != "missing").withColumnRenamed(
        "row_count", "comments"
    )


def emotion_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each emotion's disagreement rate over the comments where it was selected."""
    return features.compute_emotion_disagreement(Dataset(spark, data_dir).annotations)


def emotion_pair_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often raters select each pair of emotions together, or one instead of the other."""
    return disputes.count_emotion_pair_disputes(Dataset(spark, data_dir).annotations)


def rater_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each rater increases disagreement on the comments they annotated."""
    return disputes.compute_rater_influence(Dataset(spark, data_dir).annotations)


def rater_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected inter-rater agreement for each emotion, overall and per community."""
    return reliability.compute_rater_reliability(Dataset(spark, data_dir).annotations)


def annotation_label_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each annotation's emotions as a readable string."""
    return lookup.format_label_strings(Dataset(spark, data_dir).annotations)


def rater_slot_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each comment's first three annotations agree, and whether all of its annotations do."""
    return lookup.compute_slot_agreement(Dataset(spark, data_dir).annotations)


def holdout_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all annotations of each holdout comment, including those beyond the three in the lookup."""
    dataset = Dataset(spark, data_dir)
    return lookup.get_holdout_annotations(dataset.annotations, dataset.holdout)


def holdout_text_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text, community and first three annotations of each holdout comment."""
    dataset = Dataset(spark, data_dir)
    return feature_jobs.text_lookup(
        dataset.annotations, dataset.holdout, Output.scratch(spark, "lookup")
    )


def inference_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout comment with its text, annotations, features and predictions flagged for correctness."""
    dataset = Dataset(spark, data_dir)
    return lookup.inference_view(
        dataset.annotations, dataset.clusters, dataset.holdout, dataset.predictions
    )


def inspect_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 holdout comments by ID, with one row per model prediction."""
    dataset = Dataset(spark, data_dir)
    first_ids_df = (
        dataset.holdout.select("comment_id")
        .distinct()
        .orderBy("comment_id")
        .limit(NUM_INSPECTED_COMMENTS)
    )
    comment_ids = [row.comment_id for row in first_ids_df.collect()]
    return lookup.inspect(
        dataset.annotations,
        dataset.clusters,
        dataset.holdout,
        dataset.predictions,
        comment_ids,
    )
