"""McNemar's test for significant differences between models on the same held-out comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Critical value at the 0.05 significance level with one degree of freedom.
CRITICAL_CHI_SQUARE = 3.841459


def get_majority_clusters(examples_df: DataFrame) -> DataFrame:
    """Return the most frequent cluster per k as the baseline `guess`. Ties go to the lowest cluster ID."""
    sizes_df = examples_df.groupBy("k", "cluster").count()
    return sizes_df.groupBy("k").agg(
        F.expr("min_by(cluster, struct(-count, cluster)) AS guess")
    )


def compute_model_significance(
    predictions_df: DataFrame, baselines_df: DataFrame
) -> DataFrame:
    """Run McNemar's test per k for each pair of models, and for each model against the baseline.

    `predictions_df` holds each model's `predicted` cluster and the `actual` one. A pair is compared on the `comments`
    that both models predicted. A null `model_b` denotes the baseline. `chi_square` depends only on discordant
    comments, where exactly one model is correct, and has no continuity or multiple-comparison correction.
    Comments are pre-aggregated by which models predicted them correctly, so models are paired once per pattern.
    """
    model_results = F.sort_array(
        F.collect_list(F.expr("struct(model, actual = predicted AS correct)"))
    ).alias("marks")
    patterns_df = (
        predictions_df.groupBy("k", "comment_id", "actual")
        .agg(model_results)
        .groupBy("k", "actual", "marks")
        .count()
    )
    baseline_sql = "struct(STRING(NULL) AS model, actual = guess AS correct)"
    model_pairs_df = (
        patterns_df.join(baselines_df, "k", "left")
        .selectExpr(
            "*",
            f"IF(guess IS NULL, marks, array_append(marks, {baseline_sql})) AS rivals",
        )
        .selectExpr("*", "posexplode(marks) AS (place, a)")
        .selectExpr("*", "explode(slice(rivals, place + 2, size(rivals))) AS b")
    )
    outcome_conditions = {
        "comments": "true",
        "both_right": "a.correct AND b.correct",
        "only_a": "a.correct AND NOT b.correct",
        "only_b": "b.correct AND NOT a.correct",
    }
    contingency_df = model_pairs_df.groupBy(
        "k", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        *(
            F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
            for name, condition in outcome_conditions.items()
        )
    )
    chi_square = F.expr(
        "zeroifnull(try_divide(pow(only_a - only_b, 2), only_a + only_b))"
    )
    return contingency_df.withColumns(
        {
            "accuracy_gap": F.expr("(only_a - only_b) / comments"),
            "chi_square": chi_square,
            "significant": chi_square > CRITICAL_CHI_SQUARE,
        }
    )
