"""Tests that rater comparison bounds partition sizes and that skew handling does not change the result."""

from dissensus.operators import disputes
from dissensus.queries import comments_sql
from dissensus.sources.tables import Dataset
from dissensus.taxonomy import DEFAULT_TAXONOMY
from tests.compare import assert_matches_sql, count_rows_per_partition
from tests.tables import annotations, verdict


def test_partition_size_is_bounded_with_many_annotations_and_a_hot_comment(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(disputes, "VERDICTS_PER_TASK", 100)
    monkeypatch.setattr(disputes, "MAX_GATHERED", 50)
    regular_rows = [verdict(f"c{n // 3}", "joy", rater_id=n % 7) for n in range(3000)]
    hot_key_rows = [verdict("crowded", "fear", rater_id=n) for n in range(500)]
    partition_sizes = count_rows_per_partition(
        disputes._build_rater_comparison(
            annotations(spark, regular_rows + hot_key_rows), DEFAULT_TAXONOMY
        )
    )
    assert sum(partition_sizes) == 3500 and max(partition_sizes) < 200


def test_influence_matches_sql_with_regular_and_hot_comments(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(disputes, "MAX_GATHERED", 3)
    influence_df = disputes.compute_rater_influence(
        Dataset(spark, awkward_data).annotations
    )
    assert_matches_sql(influence_df, comments_sql.RATER_INFLUENCE, awkward_data)
