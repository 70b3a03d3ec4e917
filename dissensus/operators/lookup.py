"""Lookup views for inspecting a comment's text, rater labels and model predictions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES, MODELS, STUDY_KS
from dissensus.functions.labels import emotion_masks, label_string, mask_size
from dissensus.functions.text import display_label
from dissensus.operators import features
from dissensus.operators.joins import semi_join
from dissensus.operators.labelling import filter_by_ks, label_comments
from dissensus.operators.ranking import get_top_n_per_group
from dissensus.sources.scratch import materialize
from dissensus.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# Display columns for a comment's first three annotations.
SLOTS = tuple(f"annotator_{rank}_emotions" for rank in (1, 2, 3))


def first_non_null(value: Column) -> Column:
    """Aggregate to the first non-null value in submission order."""
    return F.min_by(value, F.when(value.isNotNull(), F.col("seq")))


def _all_slots_equal(suffixes: Iterable[str] = ("",)) -> Column:
    """Check all annotator slots for null-safe equality. An empty slot never equals a populated one."""
    return F.expr(
        " AND ".join(
            f"{SLOTS[0]}{suffix} <=> {slot}{suffix}"
            for slot in SLOTS[1:]
            for suffix in suffixes
        )
    )


def _build_slot_masks(packed_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Pivot the emotion bitmasks of each comment's first annotations into slot columns. Unused slots are null."""
    earliest_df = get_top_n_per_group(
        packed_df, ["comment_id"], ["seq"], len(SLOTS), rank="place"
    )
    mask_cols = (
        F.max(F.when(F.col("place") == rank, F.col(f"chosen{suffix}"))).alias(
            f"{slot}{suffix}"
        )
        for rank, slot in enumerate(SLOTS, start=1)
        for suffix in taxonomy.parts
    )
    return earliest_df.groupBy("comment_id").agg(*mask_cols)


def format_label_strings(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return each annotation with its emotion labels formatted as a string."""
    return annotations.select("seq", "id", "rater_id", *emotion_masks(taxonomy)).select(
        "seq",
        F.col("id").alias("comment_id"),
        "rater_id",
        label_string("chosen", taxonomy).alias("emotions"),
    )


def compute_slot_agreement(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Flag whether each comment's first three annotations agree, and whether all of its annotations do."""
    packed_df = features.verdicts(annotations, taxonomy)
    agg_df = features.aggregate_packed_annotations(
        packed_df, features.BY_COMMENT, taxonomy
    )
    return agg_df.join(_build_slot_masks(packed_df, taxonomy), "comment_id").select(
        "comment_id",
        "row_count",
        _all_slots_equal(taxonomy.parts).alias("slots_agree"),
        (mask_size("any_mask", taxonomy) == mask_size("all_mask", taxonomy)).alias(
            "rows_agree"
        ),
    )


def get_holdout_ids(holdout: DataFrame, ks: Sequence[int] = STUDY_KS) -> DataFrame:
    """Return the distinct IDs of comments in the holdout set for any k in `ks`."""
    return filter_by_ks(holdout, ks).select("comment_id").distinct()


def held_out(
    annotations: DataFrame, ids: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return packed annotations for the given comment IDs, keeping each comment's rows distributed to avoid skew."""
    return semi_join(features.verdicts(annotations, taxonomy), ids, spread_by="seq")


def get_holdout_annotations(
    annotations: DataFrame, holdout: DataFrame, ks: Sequence[int] = STUDY_KS
) -> DataFrame:
    """Return all annotations of holdout comments, with their emotion labels formatted as strings."""
    packed_df = held_out(annotations, get_holdout_ids(holdout, ks))
    return packed_df.select(
        "seq",
        "comment_id",
        "rater_id",
        label_string("chosen", DEFAULT_TAXONOMY).alias("emotions"),
    )


def build_rater_lookup(
    packed_df: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return each comment's first non-null text and community, first three annotations and `row_count`.

    The packed annotations are scanned twice, so they should be materialised.
    """
    comments_df = packed_df.groupBy("comment_id").agg(
        first_non_null(F.col("text")).alias("text"),
        first_non_null(F.col("subreddit")).alias("subreddit"),
        F.count("*").alias("row_count"),
    )
    label_cols = (
        F.coalesce(label_string(slot, taxonomy), F.lit("")).alias(slot)
        for slot in SLOTS
    )
    joined_df = comments_df.join(_build_slot_masks(packed_df, taxonomy), "comment_id")
    return joined_df.select("comment_id", "text", "subreddit", *label_cols, "row_count")


def _pivot_complete_predictions(
    predictions: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per k and comment with a `pred_` column per model, dropping rows missing any prediction."""
    prediction_cols = (
        F.max(F.when(F.col("model") == model, F.col("cluster"))).alias(f"pred_{model}")
        for model in models
    )
    return predictions.groupBy("k", "comment_id").agg(*prediction_cols).dropna()


def inference_view(
    annotations: DataFrame,
    clusters: DataFrame,
    holdout: DataFrame,
    predictions: DataFrame,
    ks: Sequence[int] = STUDY_KS,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Return the holdout comments scored by every model, flagging whether each prediction is correct."""
    packed_df = materialize(held_out(annotations, get_holdout_ids(holdout, ks)))
    agg_df = features.merge_aggregates_by_comment(
        features.aggregate_packed_annotations(packed_df, features.BY_COMMENT_COMMUNITY)
    )
    rater_lookup_df = build_rater_lookup(packed_df).select("comment_id", "text", *SLOTS)
    comments_df = features.with_features(agg_df).join(rater_lookup_df, "comment_id")
    pivoted_df = _pivot_complete_predictions(filter_by_ks(predictions, ks), models)
    return (
        label_comments(comments_df, clusters, ks)
        .join(pivoted_df, ["k", "comment_id"])
        .select(
            "k",
            "comment_id",
            "subreddit",
            "cluster",
            *FEATURES,
            "text",
            display_label(F.col("comment_id"), F.col("text")).alias("label"),
            *SLOTS,
            _all_slots_equal().alias("all_agree"),
            *(f"pred_{model}" for model in models),
            *(
                (F.col(f"pred_{model}") == F.col("cluster")).alias(f"correct_{model}")
                for model in models
            ),
        )
    )


def inspect(
    annotations: DataFrame,
    clusters: DataFrame,
    holdout: DataFrame,
    predictions: DataFrame,
    comment_ids: Sequence[str],
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Return the inference view for the given comments, one row per model. The ID filter is pushed down to the scans."""
    ids = list(comment_ids)
    view_df = inference_view(
        annotations.filter(F.col("id").isin(ids)),
        clusters,
        holdout.filter(F.col("comment_id").isin(ids)),
        predictions.filter(F.col("comment_id").isin(ids)),
        models=models,
    )
    stack_args = ", ".join(
        f"'{model}', pred_{model}, correct_{model}" for model in models
    )
    unpivot_expr = F.expr(f"stack({len(models)}, {stack_args})").alias(
        "model", "predicted", "correct"
    )
    return view_df.select("*", unpivot_expr).select(
        "k",
        "comment_id",
        "subreddit",
        "model",
        "text",
        *SLOTS,
        "emotional_entropy",
        "valence_mixing",
        "multi_label_count",
        "annotator_disagreement_score",
        "cluster",
        "predicted",
        "correct",
    )
