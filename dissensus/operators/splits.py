"""Training data preparation: stratified splits, folds, constant column detection and feature scaling."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES, PREDICTORS, SEED
from dissensus.functions.draws import hash_to_int64
from dissensus.operators import labelling
from dissensus.operators.ranking import (
    SLICE_COLUMN,
    add_row_numbers_from_offsets,
    compute_slice_offsets,
)
from dissensus.operators.scaling import compute_column_moments, standardize_per_k

TRAIN_FRACTION = Fraction(9, 10)
NUM_FOLDS = 5
EXAMPLE_KEY = ("comment_id", "subreddit")
PROTECTED_COLUMNS = ("comment_id", "cluster")

_STRATUM_KEY = ("k", "cluster")


def _with_train_quotas(offsets: DataFrame, train_fraction: Fraction) -> DataFrame:
    """Add each cluster's training `quota` (largest remainder method) and `dealt`, the sum of the preceding quotas."""
    k_window = Window.partitionBy("k")
    is_first_slice = F.col("offset") == 0

    def sum_over_clusters(name: str, window: WindowSpec = k_window) -> Column:
        return F.sum(F.when(is_first_slice, F.col(name))).over(window)

    # Cast to decimal because the product of two row counts can overflow 64 bits.
    quota_numerator = "CAST(group_size AS DECIMAL(18)) * CAST(places AS DECIMAL(18))"
    remainder_rank = F.dense_rank().over(
        k_window.orderBy(F.expr(f"{quota_numerator} % total").desc(), "cluster")
    )
    gets_extra_row = remainder_rank <= F.col("places") - sum_over_clusters("sure")
    return (
        offsets.withColumn("total", sum_over_clusters("group_size"))
        .withColumn(
            "places",
            F.expr(
                f"total * {train_fraction.numerator} DIV {train_fraction.denominator}"
            ),
        )
        .withColumn("sure", F.expr(f"{quota_numerator} DIV total"))
        .withColumn("quota", F.col("sure") + gets_extra_row.cast("int"))
        .withColumn(
            "dealt",
            sum_over_clusters("quota", k_window.orderBy("cluster")) - F.col("quota"),
        )
        .select(*_STRATUM_KEY, SLICE_COLUMN, "offset", "quota", "dealt")
    )


def assign_stratified_split(
    examples: DataFrame,
    train_fraction: Fraction = TRAIN_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` and, for training rows, `fold`, with exact stratification by cluster.

    Each cluster's examples are ordered by a seeded hash. The first rows form the training set and are
    assigned to folds round-robin, continuing from one cluster to the next. The hash's leading bits
    divide each cluster into evenly sized slices, so no task sorts a whole cluster. The result is
    independent of both row order and the number of slices.
    """
    if not 0 <= train_fraction <= 1 or num_folds < 1:
        raise ValueError("expected a training share from 0 to 1 and at least one fold")
    slice_bits = (
        int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 2
    )
    hashed = examples.withColumn("_draw", hash_to_int64(seed, "k", *EXAMPLE_KEY))
    sliced = hashed.withColumn(SLICE_COLUMN, F.shiftright("_draw", 64 - slice_bits))
    quotas = _with_train_quotas(
        compute_slice_offsets(sliced, _STRATUM_KEY), train_fraction
    )
    numbered = add_row_numbers_from_offsets(
        sliced, quotas, _STRATUM_KEY, ["_draw", *EXAMPLE_KEY]
    )

    is_train = F.col("position") < F.col("quota")
    fold = (F.col("dealt") + F.col("position")) % num_folds + 1
    return numbered.select(
        *examples.columns,
        F.when(is_train, "train").otherwise("test").alias("split"),
        F.when(is_train, fold.cast("int")).alias("fold"),
    )


def assign_stratified_folds(
    examples: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add `fold`. Fold sizes differ by at most one, both overall and within each cluster."""
    return assign_stratified_split(examples, Fraction(1), num_folds, seed).drop("split")


def apply_stored_split(
    comments: DataFrame, clusters: DataFrame, holdout: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Return examples with `split` set to 'test' for comments in that k's stored holdout, and 'train' otherwise."""
    # Join before exploding the comments per k to reuse their partitioning by comment.
    holdout_ks = (
        labelling.filter_by_ks(holdout, ks)
        .groupBy("comment_id")
        .agg(
            F.array(*(F.max(F.when(F.col("k") == k, k)) for k in ks)).alias("held_out")
        )
    )
    examples = labelling.examples(
        comments.join(holdout_ks, "comment_id", "left"), clusters, ks
    )
    split = F.when(F.array_contains("held_out", F.col("k")), "test").otherwise("train")
    return examples.withColumn("split", split).drop("held_out")


def apply_stored_folds(
    comments: DataFrame, clusters: DataFrame, folds: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Return examples with their stored `fold` for each k, dropping those without one."""
    map_entries = ", ".join(
        f"{k}, max(IF(k = {k}, fold, NULL))" for k in sorted(set(ks))
    )
    fold_lookup = (
        labelling.filter_by_ks(folds, ks)
        .groupBy("comment_id")
        .agg(F.expr(f"map({map_entries})").alias("folds"))
    )
    examples = labelling.examples(
        comments.join(fold_lookup, "comment_id"), clusters, ks
    )
    return (
        examples.withColumn("fold", F.try_element_at("folds", "k"))
        .drop("folds")
        .dropna(subset="fold")
    )


def compute_class_distribution(examples: DataFrame, weight: str = "1") -> DataFrame:
    """Return each cluster's example count and proportion per k and split."""
    counts = examples.groupBy("k", "split", "cluster").agg(
        F.sum(F.expr(weight)).alias("examples")
    )
    split_total = F.sum("examples").over(Window.partitionBy("k", "split"))
    return counts.withColumn("share", F.col("examples") / split_total)


def find_constant_columns(examples: DataFrame) -> DataFrame:
    """Count distinct values per k and column, and flag unprotected constant columns as `dropped`.

    Multiple distinct counts in one aggregation expand every row once per column. The features and the
    cluster have few distinct combinations, so they are deduplicated before counting.
    """

    def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        counts = df.groupBy("k").agg(
            *(F.count_distinct(name).alias(name) for name in columns)
        )
        return counts.unpivot("k", list(columns), "column_name", "distinct_values")

    low_cardinality_columns = [
        name for name in examples.columns if name in (*FEATURES, "cluster")
    ]
    counts = count_distinct_values(
        examples.select("k", *low_cardinality_columns).distinct(),
        low_cardinality_columns,
    )
    for name in examples.drop("k", *low_cardinality_columns).columns:
        counts = counts.union(count_distinct_values(examples, [name]))
    return counts.withColumn(
        "dropped",
        (F.col("distinct_values") <= 1)
        & ~F.col("column_name").isin(*PROTECTED_COLUMNS),
    )


def standardize_predictors(examples: DataFrame) -> DataFrame:
    """Standardise the predictors using statistics from each k's training split only."""
    combinations = (
        examples.filter(F.col("split") == "train").groupBy("k", *PREDICTORS).count()
    )
    moments = compute_column_moments(combinations, PREDICTORS, by=["k"], weight="count")
    inputs = examples.select("k", *EXAMPLE_KEY, "split", "cluster", *PREDICTORS)
    return standardize_per_k(inputs, moments, PREDICTORS)
