"""Disagreement analysis by rater and by emotion pair."""

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.operators import features
from dissensus.operators.joins import split_by_bloom_filter, with_group_aggregates
from dissensus.session import create_small_dataframe
from dissensus.sources.scratch import materialize
from dissensus.taxonomy import DEFAULT_TAXONOMY, MASK_BITS, Taxonomy

VERDICTS_PER_TASK = 500_000
# A comment with more annotations than this is a skewed key and is never shuffled into a single task.
MAX_GATHERED = 10_000

_BY_RATER = ("comment_id", "rater_id")
_PAIR_COUNTS = ("comments", "together", "swapped")


def _with_rater_stats(rater_aggregates: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add each comment's `raters` count and masks of the emotions chosen or skipped by any and by multiple raters."""
    agg_exprs = [F.count("*").alias("raters")]
    for part, emotions in taxonomy.parts.items():
        for name, mask in (
            ("chosen", f"any_mask{part}"),
            ("skipped", f"~all_mask{part}"),
        ):
            repeated_bits = (
                f"IF(sum(getbit({mask}, {bit})) > 1, {1 << bit}L, 0L)"
                for bit in range(len(emotions))
            )
            agg_exprs.append(F.expr(f"bit_or({mask}) AS {name}{part}"))
            agg_exprs.append(
                F.expr(" | ".join(repeated_bits)).alias(f"{name}_twice{part}")
            )
    return with_group_aggregates(
        rater_aggregates, ["comment_id"], *agg_exprs, spread_by="rater_id"
    )


def _with_rater_stats_windowed(
    rater_aggregates: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Add the same columns as `_with_rater_stats` using a window, avoiding a counter per comment and emotion."""
    window = Window.partitionBy("comment_id").orderBy("rater_id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_pass_cols = {"raters": F.count("*").over(full_window)}
    second_pass_cols = {}
    for part in taxonomy.parts:
        for name, mask in (
            ("chosen", F.col(f"any_mask{part}")),
            ("skipped", F.bitwise_not(f"all_mask{part}")),
        ):
            first_pass_cols[f"{name}{part}"] = F.bit_or(mask).over(full_window)
            first_pass_cols[f"{name}_twice{part}"] = (
                F.bit_or(mask).over(preceding_window).bitwiseAND(mask)
            )
            second_pass_cols[f"{name}_twice{part}"] = F.zeroifnull(
                F.bit_or(f"{name}_twice{part}").over(full_window)
            )
    return rater_aggregates.withColumns(first_pass_cols).withColumns(second_pass_cols)


def _build_rater_comparison(annotations: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Aggregate by comment and rater, then add comment-level rater stats. The partition count scales with input size."""
    packed = features.verdicts(annotations, taxonomy)
    num_partitions = max(
        packed.sparkSession.sparkContext.defaultParallelism,
        packed.count() // VERDICTS_PER_TASK + 1,
    )

    def compute_windowed_stats(df: DataFrame) -> DataFrame:
        rater_aggregates = features.aggregate_packed_annotations(
            df.repartition(num_partitions, "comment_id"), _BY_RATER, taxonomy
        )
        return _with_rater_stats_windowed(rater_aggregates, taxonomy)

    skewed_keys = materialize(
        packed.groupBy("comment_id")
        .count()
        .filter(F.col("count") > MAX_GATHERED)
        .drop("count")
    )
    if not (num_skewed_keys := skewed_keys.count()):
        return compute_windowed_stats(packed)
    skewed_rows, regular_rows = split_by_bloom_filter(
        packed, skewed_keys, num_skewed_keys
    )
    skewed_stats = _with_rater_stats(
        features.aggregate_packed_annotations(skewed_rows, _BY_RATER, taxonomy),
        taxonomy,
    )
    return compute_windowed_stats(regular_rows).unionByName(skewed_stats)


def compute_rater_influence(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compute the mean disagreement on each rater's shared comments, with and without that rater's annotations.

    An emotion is disputed if it is both chosen and skipped. With a rater left out, it remains chosen if multiple
    raters chose it or this rater did not, which avoids a self-join on raters. Annotations with a null rater ID
    count as another rater's. `sole_dissents` counts the disputed comments on which all other raters agree.
    """

    def count_set_bits(mask_template: str) -> Column:
        return reduce(
            add,
            (
                F.expr(f"bit_count({mask_template.format(part)})")
                for part in taxonomy.parts
            ),
        )

    comparison = _build_rater_comparison(annotations, taxonomy)
    leave_one_out_mask = "(chosen_twice{0} | chosen{0} & ~any_mask{0}) & (skipped_twice{0} | skipped{0} & all_mask{0})"
    is_shared = F.col("raters") > 1
    dispute_counts = comparison.select(
        "rater_id",
        F.when(is_shared, count_set_bits("chosen{0} & skipped{0}")).alias("disputed"),
        F.when(is_shared, count_set_bits(leave_one_out_mask)).alias("without"),
    )

    def compute_mean_disagreement(emotion_count: Column) -> Column:
        return F.try_divide(
            F.sum(emotion_count), len(taxonomy.emotions) * F.count("disputed")
        )

    # Exclude null raters by counting IDs. Filtering on rater_id directly would make the join scan its input twice.
    per_rater = dispute_counts.groupBy("rater_id").agg(
        F.count("rater_id").alias("comments"),
        F.count("disputed").alias("shared_comments"),
        compute_mean_disagreement(F.col("disputed")).alias("mean_disagreement"),
        compute_mean_disagreement(F.col("without")).alias("mean_without"),
        compute_mean_disagreement(F.col("disputed") - F.col("without")).alias(
            "influence"
        ),
        F.count_if(F.expr("disputed > 0 AND without = 0")).alias("sole_dissents"),
    )
    return per_rater.filter("comments > 0")


def _collect_cooccurrence_masks(
    annotations: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Collect each comment's chosen emotions by index (`number`), with OR and AND masks of the annotations choosing each."""
    mask_cols = [f"chosen{part}" for part in taxonomy.parts]
    exploded = features.verdicts(annotations, taxonomy).select(
        "comment_id",
        *mask_cols,
        F.explode(F.sequence(F.lit(0), F.lit(len(taxonomy.emotions) - 1))).alias(
            "number"
        ),
    )
    cooccurrences = (
        exploded.filter(_is_bit_set(f"array({', '.join(mask_cols)})", "number"))
        .groupBy("comment_id", "number")
        .agg(
            F.array(*map(F.bit_or, mask_cols)).alias("with_any"),
            F.array(*map(F.bit_and, mask_cols)).alias("with_all"),
        )
    )
    return cooccurrences.groupBy("comment_id").agg(
        F.collect_list(F.struct("number", "with_any", "with_all")).alias("chosen")
    )


def _is_bit_set(masks: str, bit_index: str) -> Column:
    return F.expr(
        f"getbit({masks}[{bit_index} div {MASK_BITS}], {bit_index} % {MASK_BITS}) = 1"
    )


def count_emotion_pair_disputes(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """For every pair of emotions, count the `comments` on which both were chosen.

    Of those, `together` counts comments where one annotation has both, and `swapped` those where each appears without
    the other. Pairs are formed from a comment's emotions, not its annotations, so the taxonomy size bounds the fan-out.
    """
    pairs = (
        _collect_cooccurrence_masks(annotations, taxonomy)
        .select(F.explode("chosen").alias("a"), "chosen")
        .select("a", F.explode("chosen").alias("b"))
        .filter("a.number < b.number")
    )
    is_swapped = ~_is_bit_set("a.with_all", "b.number") & ~_is_bit_set(
        "b.with_all", "a.number"
    )
    observed_pairs = pairs.select(
        "a.number",
        "b.number",
        F.lit(True),
        _is_bit_set("a.with_any", "b.number"),
        is_swapped,
        F.lit(False),
    )

    def has_same_valence(pair: tuple[int, int]) -> bool:
        return any(
            all(taxonomy.emotions[index] in names for index in pair)
            for names in taxonomy.valences.values()
        )

    all_pairs = create_small_dataframe(
        annotations.sparkSession,
        [
            (*pair, False, False, False, has_same_valence(pair))
            for pair in combinations(range(len(taxonomy.emotions)), 2)
        ],
        "a int, b int, comments boolean, together boolean, swapped boolean, same_valence boolean",
    )
    pair_counts = (
        all_pairs.union(observed_pairs)
        .groupBy("a", "b")
        .agg(
            F.max("same_valence").alias("same_valence"),
            *(F.count_if(name).alias(name) for name in _PAIR_COUNTS),
        )
    )
    emotion_names = F.lit(list(taxonomy.emotions))
    return pair_counts.select(
        emotion_names[F.col("a")].alias("emotion_a"),
        emotion_names[F.col("b")].alias("emotion_b"),
        "same_valence",
        *_PAIR_COUNTS,
        F.try_divide("swapped", "comments").alias("swapped_share"),
    )
