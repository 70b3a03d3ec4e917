"""Tests for reliability, variance, significance and stability metrics, using hand-computable cases."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dissensus import cli
from dissensus.defaults import FEATURES, STATISTICS, SWEEP_KS
from dissensus.operators import significance, stability
from dissensus.operators.reliability import compute_rater_reliability
from dissensus.operators.variance import decompose_variance
from dissensus.queries import comments_sql
from dissensus.queries.clustering import cluster_stability
from dissensus.session import create_small_dataframe
from tests.compare import assert_rows_equal, query_to_pandas, read_output_csv
from tests.tables import make_dataframe, assign_annotation_ids, verdict
from tests.test_clustering import assert_good_clustering


def test_krippendorff_alpha_uses_latest_annotation_per_rater(spark):
    # Krippendorff's worked example for binary data, whose alpha is 0.095.
    flags_by_rater = {
        1: [0, 1, 0, 0, 0, 0, 0, 0, 1, 0],
        2: [1, 1, 1, 0, 0, 1, 0, 0, 0, 0],
    }
    rows = [
        verdict("c0", "joy", "fear", rater_id=1),
        *(
            verdict(f"c{n}", joy=flag, rater_id=rater)
            for rater in flags_by_rater
            for n, flag in enumerate(flags_by_rater[rater])
        ),
        verdict("c0", "joy", rater_id=None, subreddit="elsewhere"),
        verdict("alone", "joy"),
    ]
    result_df = compute_rater_reliability(
        make_dataframe(spark, "annotations", assign_annotation_ids(rows))
    ).where("emotion IN ('joy', 'fear')")
    expected_overall = [
        ("joy", 10, 20, 6, 1 - 19 * 4 / (6 * 14)),
        ("fear", 10, 20, 0, None),
    ]
    expected_elsewhere = [
        ("elsewhere", "joy", 1, 2, 1, 0.0),
        ("elsewhere", "fear", 1, 2, 0, None),
    ]
    assert_rows_equal(
        result_df,
        [
            *(
                (subreddit, *row)
                for subreddit in ("place", None)
                for row in expected_overall
            ),
            *expected_elsewhere,
        ],
    )


def test_variance_decomposition_is_accurate_with_large_offset(spark):
    values_by_subreddit = {
        "a": (0, 2),
        "b": (4, 6),
        "c": (8, 10),
        "unclustered": (99,),
        None: (77,),
    }
    rows = [
        (subreddit, 1e6 + x, float(len(subreddit or "")), float(values[0]))
        for subreddit, values in values_by_subreddit.items()
        for x in values
    ]
    features_df = create_small_dataframe(
        spark,
        rows,
        f"subreddit string, {', '.join(f'{name} double' for name in FEATURES[:3])}",
    )
    features_df = features_df.selectExpr(
        "*", *(f"0 AS {name}" for name in FEATURES[3:])
    )
    clusters_df = make_dataframe(
        spark,
        "community_clusters",
        [("a", 3, 2), ("b", 3, 2), ("c", 3, 0), ("silent", 3, 1)],
    )
    decomposition = {
        row.feature: row[2:]
        for row in decompose_variance(features_df, clusters_df).collect()
    }
    assert decomposition[FEATURES[0]] == pytest.approx(
        (6, 3, 48 / 70, 16 / 70, 6 / 70, 16), rel=1e-9
    )
    assert decomposition[FEATURES[1]] == (6, 3, None, None, None, None)
    assert decomposition[FEATURES[2]] == (6, 3, 0.75, 0.25, 0, None)


def test_model_significance_uses_discordant_pairs(spark):
    correct_by_model = {"Z": range(10), "a": range(4), "b": range(4)}
    rows = [
        (3, model, str(n), n % 2, n % 2 if n in correct_ids else 2)
        for model, correct_ids in correct_by_model.items()
        for n in range(10)
    ]
    rows.append((4, "a", "0", 0, 0))
    predictions_df = create_small_dataframe(
        spark, rows, "k int, model string, comment_id string, actual int, predicted int"
    )
    baselines = significance.get_majority_clusters(
        create_small_dataframe(spark, [(3, 2), (3, 1)], "k int, cluster int")
    )
    assert_rows_equal(
        significance.compute_model_significance(predictions_df, baselines),
        [
            *(
                (3, "Z", other_model, 10, 4, 6, 0, 0.6, 6.0, True)
                for other_model in "ab"
            ),
            (3, "a", "b", 10, 4, 0, 0, 0.0, 0.0, False),
            (3, "Z", None, 10, 5, 5, 0, 0.5, 5.0, True),
            *((3, model, None, 10, 2, 2, 3, -0.1, 0.2, False) for model in "ab"),
        ],
    )


def reference_adjusted_rand_index(labels_a, labels_b) -> float:
    same_in_a, same_in_b = (
        np.array([x == y for x, y in combinations(labels, 2)])
        for labels in (labels_a, labels_b)
    )
    expected_index = same_in_a.mean() * same_in_b.mean()
    return ((same_in_a & same_in_b).mean() - expected_index) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - expected_index
    )


def test_adjusted_rand_index_handles_identical_clusterings_and_large_counts():
    assert (
        stability.adjusted_rand({(0, 1): 3, (1, 0): 4})
        == stability.adjusted_rand({(0, 0): 1, (1, 1): 1})
        == 1
    )
    assert stability.adjusted_rand(
        {(a, b): 10**12 for a in (0, 1) for b in (0, 1)}
    ) == pytest.approx(0, abs=1e-9)


def test_split_half_stability_matches_reference(spark, awkward_data, as_if_large):
    comments = (
        query_to_pandas(comments_sql.COMMENT_FEATURES, awkward_data)
        .dropna()
        .sort_values("comment_id")
    )
    comments = comments[comments.duplicated("subreddit", keep=False)].astype(
        dict.fromkeys(FEATURES, float)
    )
    halves = []
    for _, half in comments.groupby(comments.groupby("subreddit").cumcount() % 2):
        vectors = (
            half.groupby("subreddit")[list(FEATURES)]
            .agg(list(STATISTICS))
            .fillna(0)
            .round(11)
        )
        halves.append(
            ((vectors - vectors.mean()) / vectors.std(ddof=0)).loc[
                :, vectors.nunique() > 1
            ]
        )

    results_by_k = (
        cluster_stability(spark, awkward_data)
        .toPandas()
        .sort_values("subreddit")
        .groupby("k")
    )
    assert (
        list(results_by_k.groups)
        == [
            k
            for k in SWEEP_KS
            if k < min(len(half.drop_duplicates()) for half in halves)
        ]
        != []
    )
    for k, rows in results_by_k:
        labels_a, labels_b = rows["cluster_a"].to_numpy(), rows["cluster_b"].to_numpy()
        assert dict(zip(rows["subreddit"], rows["comments"])) == Counter(
            comments["subreddit"]
        )
        for half, labels in zip(halves, (labels_a, labels_b)):
            assert_good_clustering(half.to_numpy(), labels, k)
        expected_jaccard = [
            ((labels_a == x) & (labels_b == y)).sum()
            / ((labels_a == x) | (labels_b == y)).sum()
            for x, y in zip(labels_a, labels_b)
        ]
        assert np.allclose(rows["jaccard"], expected_jaccard) and np.allclose(
            rows["adjusted_rand"], reference_adjusted_rand_index(labels_a, labels_b)
        )


def test_stability_command_reports_adjusted_rand_index_per_k(
    spark, small_data, tmp_path
):
    args = [
        "--annotations",
        f"{small_data}/annotations.parquet",
        "--ks",
        "2",
        "3",
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["stability", *args]) == 0
    stored_scores = read_output_csv(tmp_path, "cluster_stability")[
        ["k", "adjusted_rand"]
    ].drop_duplicates()
    assert_rows_equal(
        stored_scores.itertuples(index=False),
        read_output_csv(tmp_path, "adjusted_rand").itertuples(index=False),
    )
    assert sorted(stored_scores["k"]) == [2, 3]


@pytest.mark.parametrize("data", ["empty_data", "single_row_data"])
def test_stability_is_empty_with_too_few_comments(spark, request, data):
    assert cluster_stability(spark, request.getfixturevalue(data)).collect() == []
