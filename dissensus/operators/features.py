"""Comment complexity features derived from rater disagreement.

Every feature is computed from a per-comment aggregate: the union and intersection of the chosen
emotions, and two counts. These aggregates are mergeable, which allows partial aggregation before
any shuffle and incremental updates without rereading earlier annotations.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES
from dissensus.functions.entropy import shannon_entropy, uniform_entropy
from dissensus.functions.labels import (
    emotion_masks,
    label_string,
    mask_counts,
    mask_size,
)
from dissensus.sources.schemas import (
    BIGINT,
    METADATA_TYPES,
    validate_schema,
    build_schema,
)
from dissensus.taxonomy import DEFAULT_TAXONOMY, NEUTRAL, Taxonomy

BY_COMMENT = ("comment_id",)
BY_COMMENT_COMMUNITY = ("comment_id", "subreddit")


def infer_taxonomy(
    annotations: DataFrame, valences: Mapping[str, Sequence[str]] | None = None
) -> Taxonomy:
    """Infer a taxonomy, treating every column except metadata and neutral as an emotion, in schema order."""
    emotions = tuple(
        name for name in annotations.columns if name not in (*METADATA_TYPES, NEUTRAL)
    )
    validate_schema(
        annotations.schema,
        build_schema(**METADATA_TYPES, **dict.fromkeys(emotions, BIGINT)),
        "the annotation table",
    )
    return Taxonomy(
        emotions, {valence: tuple(names) for valence, names in (valences or {}).items()}
    )


def verdicts(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return annotations with a non-null comment ID, packing their emotion flags into the `chosen` bitmasks."""
    return annotations.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("comment_id"),
        "seq",
        "subreddit",
        "rater_id",
        "text",
        "example_very_unclear",
        *emotion_masks(taxonomy),
    )


def aggregate_packed_annotations(
    packed: DataFrame, group_cols: Sequence[str], taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Aggregate a batch or stream of packed annotations to one row per group. Duplicate rows are counted."""
    return packed.groupBy(*group_cols).agg(
        *(
            F.bit_or(f"chosen{part}").alias(f"any_mask{part}")
            for part in taxonomy.parts
        ),
        *(
            F.bit_and(f"chosen{part}").alias(f"all_mask{part}")
            for part in taxonomy.parts
        ),
        F.count("*").alias("row_count"),
        F.count_if("example_very_unclear").alias("unclear_rows"),
    )


def aggregate_annotations(
    annotations: DataFrame,
    group_cols: Sequence[str] = BY_COMMENT,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Aggregate raw annotations to one row per group."""
    return aggregate_packed_annotations(
        verdicts(annotations, taxonomy), group_cols, taxonomy
    )


def _get_merge_functions(taxonomy: Taxonomy) -> dict[str, Callable[[str], Column]]:
    """Map each aggregate column to the function that merges its values."""
    return (
        {f"any_mask{part}": F.bit_or for part in taxonomy.parts}
        | {f"all_mask{part}": F.bit_and for part in taxonomy.parts}
        | {"row_count": F.sum, "unclear_rows": F.sum}
    )


def build_merge_aggregates(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> list[Column]:
    """Build the expressions that merge a group's partial aggregates."""
    return [
        merge_fn(name).alias(name)
        for name, merge_fn in _get_merge_functions(taxonomy).items()
    ]


def merge_aggregates_by_comment(
    partial_aggregates: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Replace each comment's per-community aggregates with its aggregate across all communities."""
    window = Window.partitionBy("comment_id")
    return partial_aggregates.withColumns(
        {
            name: merge_fn(name).over(window)
            for name, merge_fn in _get_merge_functions(taxonomy).items()
        }
    )


def _valence_count_columns(taxonomy: Taxonomy) -> dict[str, Column]:
    return {
        valence: mask_size("any_mask", taxonomy, emotions)
        for valence, emotions in taxonomy.valences.items()
    }


def with_features(
    aggregates: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Add the six feature columns. They depend on which emotions were chosen, not on how often."""
    label_count = mask_size("any_mask", taxonomy)
    return aggregates.withColumns(
        {
            "emotional_entropy": uniform_entropy(label_count),
            "valence_mixing": shannon_entropy(
                list(_valence_count_columns(taxonomy).values())
            ),
            "multi_label_count": label_count,
            "example_very_unclear": F.col("unclear_rows") > 0,
            "unclear_fraction": F.col("unclear_rows") / F.col("row_count"),
            "annotator_disagreement_score": (
                label_count - mask_size("all_mask", taxonomy)
            )
            / len(taxonomy.emotions),
        }
    )


def compute_comment_features(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return one row per comment with its six features, using a single shuffle."""
    aggregates = aggregate_annotations(annotations, BY_COMMENT, taxonomy)
    return with_features(aggregates, taxonomy).select("comment_id", *FEATURES)


def comment_features(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return one row per comment and community, with features computed from all of the comment's annotations.

    Annotations are pre-aggregated by comment and community, so the second shuffle moves only one
    narrow row per pair, regardless of how many annotations a comment has.
    """
    aggregates = merge_aggregates_by_comment(
        aggregate_annotations(annotations, BY_COMMENT_COMMUNITY, taxonomy), taxonomy
    )
    return with_features(aggregates, taxonomy).select(
        "comment_id", *FEATURES, "subreddit"
    )


def get_comment_communities(annotations: DataFrame) -> DataFrame:
    """Return the distinct (comment, community) pairs, including those with a null community."""
    valid_annotations = annotations.filter(F.col("id").isNotNull())
    return valid_annotations.select(
        F.col("id").alias("comment_id"), "subreddit"
    ).distinct()


def merge_stage_tables(
    stage_tables: Sequence[DataFrame], communities: DataFrame
) -> DataFrame:
    """Outer-join partial feature tables, each with one row per comment, and add the communities.

    Chained outer joins would shuffle the growing result once per table; a union and aggregation needs one shuffle.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        stage_tables,
    )
    merged = unioned.groupBy("comment_id").agg(
        *(F.max(name).alias(name) for name in FEATURES)
    )
    return communities.join(merged, "comment_id", "full").select(
        "comment_id", *FEATURES, "subreddit"
    )


def compute_label_sets(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return the emotions chosen by any, all and only some of each comment's annotations."""
    disputed_masks = {
        f"disputed_mask{part}": F.expr(f"any_mask{part} ^ all_mask{part}")
        for part in taxonomy.parts
    }
    aggregates = aggregate_annotations(annotations, BY_COMMENT, taxonomy).withColumns(
        disputed_masks
    )
    return aggregates.select(
        "comment_id",
        label_string("any_mask", taxonomy).alias("union_emotions"),
        label_string("all_mask", taxonomy).alias("consensus_emotions"),
        label_string("disputed_mask", taxonomy).alias("disputed_emotions"),
    )


def count_valences(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Count the distinct emotions chosen for each comment, by valence."""
    count_cols = (
        count.alias(f"{valence}_count")
        for valence, count in _valence_count_columns(taxonomy).items()
    )
    return aggregate_annotations(annotations, BY_COMMENT, taxonomy).select(
        "comment_id", *count_cols
    )


def compute_emotion_disagreement(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Count the comments on which each emotion was chosen at least once, chosen unanimously, and disputed."""
    totals = aggregate_annotations(annotations, BY_COMMENT, taxonomy).agg(
        mask_counts("any_mask", taxonomy).alias("by_any"),
        mask_counts("all_mask", taxonomy).alias("by_all"),
    )
    unanimous_count = F.element_at("by_all", F.col("emotion"))
    disputed_count = F.col("chosen") - unanimous_count
    return totals.select(
        F.explode("by_any").alias("emotion", "chosen"), "by_all"
    ).select(
        "emotion",
        "chosen",
        unanimous_count.alias("unanimous"),
        disputed_count.alias("disputed"),
        F.try_divide(disputed_count, "chosen").alias("disputed_share"),
    )
