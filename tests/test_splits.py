from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dissensus.operators import labelling, splits
from dissensus.operators.features import comment_features
from dissensus.plans import classification
from dissensus.queries import clusters_sql, training, training_sql
from dissensus.session import create_small_dataframe
from tests import by_hand
from tests.compare import assert_rows_equal, query_to_pandas
from tests.tables import annotations, make_dataframe, verdict

KEY_COLUMNS = ["k", "comment_id", "subreddit", "cluster"]
# Cluster sizes per k: a single example, singleton clusters, tied remainders, and one dominant cluster.
CLUSTER_SIZES_BY_K = {
    1: [1],
    2: [1, 1],
    3: [5, 5, 5],
    4: [1, 2, 3, 6000],
    5: [7, 13, 29, 1, 50],
}


def assert_exact_quotas(split_pdf):
    for _, k_pdf in split_pdf.groupby("k"):
        train_counts = (k_pdf["split"] == "train").groupby(k_pdf["cluster"]).sum()
        assert train_counts.to_dict() == by_hand.allocate_train_quotas(
            k_pdf["cluster"].value_counts().to_dict()
        )


def assert_balanced_folds(folds_pdf):
    for group_columns in (["k"], ["k", "cluster"]):
        for _, group in folds_pdf.groupby(group_columns):
            fold_sizes = [(group["fold"] == fold).sum() for fold in range(1, 6)]
            assert (
                sum(fold_sizes) == len(group) and max(fold_sizes) - min(fold_sizes) <= 1
            )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (k, f"{index:05d}-{cluster}", "place", cluster)
        for k, sizes in CLUSTER_SIZES_BY_K.items()
        for cluster, size in enumerate(sizes)
        for index in range(size)
    ]
    return create_small_dataframe(
        spark, rows, "k int, comment_id string, subreddit string, cluster int"
    )


def test_split_is_randomized_with_exact_quotas_and_balanced_folds(examples):
    split_pdf = splits.assign_stratified_split(examples).toPandas()
    assert_exact_quotas(split_pdf)
    assert_balanced_folds(split_pdf[split_pdf["split"] == "train"])
    large_pdf = split_pdf[split_pdf["k"] == 4]
    low_id_fraction = (
        (large_pdf["comment_id"] < "03000").groupby(large_pdf["fold"].fillna(0)).mean()
    )
    assert low_id_fraction.between(0.4, 0.6).all()


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(examples, settings):
    baseline_rows = splits.assign_stratified_split(examples).collect()
    assert set(splits.assign_stratified_split(examples, seed=1).collect()) != set(
        baseline_rows
    )
    settings("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(
        splits.assign_stratified_split(
            examples.repartition(5).sortWithinPartitions(F.desc("comment_id"))
        ),
        baseline_rows,
    )


def test_split_query_covers_every_example(spark, awkward_data, as_if_large):
    split_pdf = training.stratified_split(spark, awkward_data).toPandas()
    assert_rows_equal(
        split_pdf[KEY_COLUMNS].to_numpy(),
        query_to_pandas(clusters_sql.EXAMPLES, awkward_data)[KEY_COLUMNS].to_numpy(),
    )
    assert_exact_quotas(split_pdf)


def test_folds_query_excludes_stored_holdout(spark, awkward_data):
    folds_pdf = training.stratified_folds(spark, awkward_data).toPandas()
    train_pdf = query_to_pandas(training_sql.SCALED_MODEL_INPUTS, awkward_data).query(
        "split == 'train'"
    )
    assert_rows_equal(
        folds_pdf[KEY_COLUMNS].to_numpy(), train_pdf[KEY_COLUMNS].to_numpy()
    )
    assert_balanced_folds(folds_pdf)


def test_examples_are_stored_without_constant_columns(spark, output):
    annotations_df = annotations(
        spark,
        [
            verdict("a", "joy"),
            verdict("b"),
            verdict("c", "joy", "love", subreddit="other"),
        ],
    )
    clusters_df = make_dataframe(
        spark, "community_clusters", [("place", 3, 0), ("place", 4, 0), ("other", 4, 1)]
    )
    classification.drop_constant_columns(
        labelling.examples(comment_features(annotations_df), clusters_df, [3, 4]),
        output,
    )
    columns_by_partition = {
        path.name: set(spark.read.parquet(str(path)).columns)
        for path in Path(output.path("examples")).iterdir()
    }
    common_columns = {"comment_id", "cluster", "multi_label_count"}
    assert columns_by_partition == {
        "k=3": common_columns,
        "k=4": common_columns | {"emotional_entropy", "subreddit"},
    }
