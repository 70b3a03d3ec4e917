import itertools
import math
import sys

import pytest
from pyspark.sql import functions as F

from dissensus.functions.entropy import shannon_entropy, uniform_entropy
from dissensus.functions.text import word_count
from dissensus.operators import communities, disputes, features, lookup
from dissensus.plans import features as jobs
from dissensus.session import create_small_dataframe
from dissensus.sources.schemas import SchemaError
from dissensus.sources.tables import Dataset
from dissensus.taxonomy import EMOTIONS, Taxonomy
from tests.compare import assert_rows_equal
from tests.tables import annotations, make_dataframe, verdict

CASES = {
    "unanimous": [["joy"], ["joy"], ["joy"]],
    "all neutral": [["neutral"], ["neutral"], ["neutral"]],
    "disjoint": [["joy"], ["anger"], ["surprise"]],
    "overlap": [["joy", "love"], ["joy"], ["anger", "joy"]],
    "one abstains": [["joy"], ["joy"], []],
    "one rater": [["desire", "love"]],
    "five raters": [["joy"], ["joy"], ["joy"], ["fear", "love"], ["curiosity"]],
    "extreme": [list(EMOTIONS), ["neutral"]],
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = (
        verdict(name, *labels, example_very_unclear=not labels)
        for name, label_sets in CASES.items()
        for labels in label_sets
    )
    return annotations(spark, rows)


def test_comment_features_match_hand_computed_values(cases):
    assert_rows_equal(
        features.compute_comment_features(cases),
        [
            ("unanimous", 0.0, 0.0, 1, False, 0.0, 0.0),
            ("all neutral", 0.0, 0.0, 0, False, 0.0, 0.0),
            ("disjoint", 1.5849625, 1.5849625, 3, False, 0.0, 3 / 27),
            ("overlap", 1.5849625, 0.9182958, 3, False, 0.0, 2 / 27),
            ("one abstains", 0.0, 0.0, 1, True, 1 / 3, 1 / 27),
            ("one rater", 1.0, 1.0, 2, False, 0.0, 0.0),
            ("five raters", 2.0, 1.5, 4, False, 0.0, 4 / 27),
            ("extreme", 4.7548875, 1.5061047, 27, False, 0.0, 1.0),
        ],
    )


def test_slot_agreement_requires_three_raters_and_ignores_additional_raters(cases):
    agreement = {
        row.comment_id: (row.slots_agree, row.rows_agree)
        for row in lookup.compute_slot_agreement(cases).collect()
    }
    assert agreement["five raters"] == (True, False)
    assert agreement["one rater"] == (False, True)
    assert agreement["all neutral"] == (True, True)


def test_comment_in_multiple_subreddits_uses_all_annotations_in_each(spark):
    rows = [
        verdict("c", "joy", subreddit="old"),
        verdict("c", "fear", subreddit="new"),
        verdict("c", subreddit=None),
    ]
    features_df = features.comment_features(annotations(spark, rows))
    assert_rows_equal(
        features_df.select("subreddit", "multi_label_count"),
        [("old", 2), ("new", 2), (None, 2)],
    )


def test_entropies_match_python_rounding_for_all_count_combinations(spark):
    counts_df = create_small_dataframe(
        spark, itertools.product(range(12), range(12), range(6)), "a int, b int, c int"
    )
    columns = [F.col(name) for name in counts_df.columns]
    entropies_df = counts_df.select(
        "*", shannon_entropy(columns), uniform_entropy(sum(columns))
    )
    for *counts, mixing, entropy in entropies_df.collect():
        total = sum(counts)
        assert mixing == round(
            sum(n / total * math.log2(total / n) for n in counts if n), 7
        )
        assert entropy == round(math.log2(total or 1), 7)
        assert math.copysign(1, mixing) == 1 and mixing <= entropy


def test_word_count_splits_on_same_whitespace_as_python(spark):
    code_points_df = spark.range(sys.maxunicode + 1).filter(
        ~F.col("id").between(0xD800, 0xDFFF)
    )
    character = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    separators_df = code_points_df.filter(
        word_count(F.concat(F.lit("a"), character, F.lit("b"))) == 2
    )
    assert {row.id for row in separators_df.collect()} == {
        code for code in range(0x4000) if chr(code).isspace()
    }


def test_comment_features_support_custom_taxonomy(spark):
    taxonomy = Taxonomy(
        ("joy", "fear", "grief"), {"up": ("joy",), "down": ("fear", "grief")}
    )
    annotations_df = annotations(
        spark, [verdict("c", "joy", "love"), verdict("c", "joy", "fear")]
    )
    assert_rows_equal(
        features.compute_comment_features(annotations_df, taxonomy),
        [("c", 1.0, 1.0, 2, False, 0.0, 1 / 3)],
    )


@pytest.mark.parametrize(
    ("emotions", "valences"),
    [((), {}), (("joy", "joy"), {}), (("joy",), {"up": ("glee",)})],
)
def test_rejects_invalid_taxonomies(emotions, valences):
    with pytest.raises(ValueError):
        Taxonomy(emotions, valences)


def test_export_supports_arbitrary_label_count_and_names(spark, output):
    labels = [*(f"mood {number}" for number in range(70, 0, -1)), "it's `odd`", "a.b|c"]
    labels_by_seq = {
        0: [labels[0], labels[65], labels[70]],
        1: [labels[65], labels[71]],
        2: [labels[62]],
    }
    flags = (
        F.col("seq")
        .isin([seq for seq in labels_by_seq if name in labels_by_seq[seq]])
        .cast("long")
        .alias(name)
        for name in labels
    )
    export_df = (
        annotations(spark, map(verdict, "ccd"))
        .drop(*EMOTIONS, "neutral")
        .select("*", *flags)
    )
    categories = {"plain": labels[:70], "odd": labels[70:]}
    assert_rows_equal(
        jobs.store_features_and_lookup(
            export_df,
            make_dataframe(spark, "holdout_labels", [("c", 3, 0)]),
            categories,
            output,
        ),
        [
            (
                "c",
                2.0,
                1.0,
                4,
                3 / 72,
                "mood 70, mood 5, it's `odd`",
                "mood 5, a.b|c",
                "",
            ),
            ("d", 0.0, 0.0, 1, 0.0, None, None, None),
        ],
    )
    taxonomy = features.infer_taxonomy(export_df, categories)
    assert_rows_equal(
        disputes.count_emotion_pair_disputes(export_df, taxonomy)
        .filter("swapped > 0")
        .drop("swapped_share"),
        [("mood 70", "a.b|c", False, 1, 0, 1), ("it's `odd`", "a.b|c", True, 1, 0, 1)],
    )
    influence_df = disputes.compute_rater_influence(export_df, taxonomy).select(
        "rater_id", "influence", "sole_dissents"
    )
    assert_rows_equal(influence_df, [(0, 3 / 72, 1), (1, 3 / 72, 1), (2, None, 0)])


def test_label_counts_treat_extra_flag_as_emotion_and_reject_extra_string_column(
    spark, output
):
    annotations_df = annotations(spark, [verdict("c", "joy", "neutral")])
    assert_rows_equal(
        jobs.label_counts(annotations_df.withColumn("awe", F.lit(1)), output),
        [("c", 2, False, 0.0)],
    )
    with pytest.raises(SchemaError, match="note is string"):
        jobs.label_counts(annotations_df.withColumn("note", F.lit("x")), output)


def test_integrate_keeps_comments_missing_from_some_stage_tables(spark, output):
    annotations_df = annotations(
        spark, [verdict("a", "joy"), verdict("b", "fear", "joy"), verdict("late")]
    )
    jobs.entropy_valence(annotations_df.filter("id = 'a'"), output)
    jobs.label_counts(annotations_df.filter("id != 'late'"), output)
    jobs.disagreement(annotations(spark, [verdict("b"), verdict("withdrawn")]), output)
    assert_rows_equal(
        jobs.integrate(annotations_df, output, output),
        [
            ("a", 0.0, 0.0, 1, False, 0.0, None, "place"),
            ("b", None, None, 2, False, 0.0, 0.0, "place"),
            ("late", None, None, None, None, None, None, "place"),
            ("withdrawn", None, None, None, None, None, 0.0, None),
        ],
    )


def test_merge_delivery_is_idempotent_and_table_stays_readable_after_failure(
    spark, output
):
    def merge(batch_df, batch_id):
        merged_df = jobs.merge_delivery(batch_df, batch_id, output)
        return merged_df.select(
            "comment_id", "multi_label_count", "row_count", "change"
        ).collect()

    first_batch_df = annotations(spark, [verdict("old", "joy"), verdict("both", "joy")])
    second_batch_df = annotations(spark, [verdict("both", "fear"), verdict("new")])
    first_result = merge(first_batch_df, "monday")
    with pytest.raises(Exception, match="cable cut"):
        merge(
            second_batch_df.withColumn("joy", F.raise_error("cable cut").cast("int")),
            "tuesday/late",
        )
    assert_rows_equal(merge(first_batch_df, "monday"), first_result)

    expected = [
        ("old", 1, 1, "kept"),
        ("both", 2, 2, "updated"),
        ("new", 0, 1, "inserted"),
    ]
    assert_rows_equal(merge(second_batch_df, "tuesday/late"), expected)
    assert_rows_equal(merge(second_batch_df, "tuesday/late"), expected)


def test_community_vectors_are_identical_regardless_of_row_order(
    spark, medium_data, as_if_large
):
    features_df = features.comment_features(Dataset(spark, medium_data).annotations)
    shuffled_df = features_df.repartition(13).sortWithinPartitions(F.rand(1))
    assert sorted(communities.community_vectors(features_df).collect()) == sorted(
        communities.community_vectors(shuffled_df).collect()
    )
