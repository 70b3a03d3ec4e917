"""Classification metrics for model predictions.

All metrics are derived from outcome counts: the number of `comments` per model for each combination of
`actual` and `predicted`. `group_cols` lists the columns that identify a model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import METRICS, MODELS

BY_MODEL = ("k", "model")
BY_FOLD = ("k", "model", "fold")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def join_ground_truth(
    predictions: DataFrame, holdout: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate predictions and join them to the true clusters on `k` and `comment_id`."""
    deduplicated = predictions.select(
        "k", "model", "comment_id", F.col("cluster").alias("predicted")
    ).distinct()
    ground_truth = holdout.select("k", "comment_id", F.col("cluster").alias("actual"))
    label_pairs = deduplicated.join(ground_truth, ["k", "comment_id"], how)
    return label_pairs.select("k", "model", "comment_id", "actual", "predicted")


def unpivot_fold_predictions(
    fold_predictions: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Unpivot the `pred_` columns into one row per model, dropping null predictions."""
    stack_args = ", ".join(f"'{model}', pred_{model}" for model in models)
    stack_expr = F.expr(f"stack({len(models)}, {stack_args})").alias(
        "model", "predicted"
    )
    label_pairs = fold_predictions.select(
        "k", "fold", F.col("cluster").alias("actual"), stack_expr
    )
    return label_pairs.filter(F.col("predicted").isNotNull())


def count_outcomes(
    label_pairs: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count comments per group, actual label and predicted label."""
    return label_pairs.groupBy(*group_cols, "actual", "predicted").agg(
        F.count("*").alias("comments")
    )


def confusion_matrix(
    outcomes: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Build a dense confusion matrix over the observed classes, filling missing counts with zero."""
    cell_key = F.struct("actual", "predicted")
    per_model = outcomes.groupBy(*group_cols).agg(
        F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias(
            "classes"
        ),
        F.map_from_entries(F.collect_list(F.struct(cell_key, "comments"))).alias(
            "counts"
        ),
    )
    class_grid = per_model.withColumn("actual", F.explode("classes")).withColumn(
        "predicted", F.explode("classes")
    )
    comment_count = F.zeroifnull(F.try_element_at("counts", cell_key))
    return class_grid.select(
        *group_cols, "actual", "predicted", comment_count.alias("comments")
    )


def _compute_class_scores(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    def count_comments_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("comments")).otherwise(0))

    is_actual, is_predicted = (
        F.col(name) == F.col("cluster") for name in ("actual", "predicted")
    )
    class_label = F.explode(F.array_distinct(F.array("actual", "predicted")))
    # Each model has few outcome rows, so repartition by model once to avoid downstream shuffles.
    per_class = (
        outcomes.repartition(*group_cols)
        .withColumn("cluster", class_label)
        .groupBy(*group_cols, "cluster")
        .agg(
            count_comments_if(is_actual & is_predicted).alias("hits"),
            count_comments_if(is_actual).alias("support"),
            count_comments_if(is_predicted).alias("claims"),
        )
    )
    true_positives = F.col("hits")
    support = F.col("support")
    predicted_positives = F.col("claims")
    return per_class.withColumns(
        {
            "precision": _safe_divide(true_positives, predicted_positives),
            "recall": _safe_divide(true_positives, support),
            "f1": _safe_divide(2 * true_positives, support + predicted_positives),
        }
    )


def build_class_report(
    outcomes: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return precision, recall, F1 and support per class. Division by zero yields 0."""
    return _compute_class_scores(outcomes, group_cols).select(
        *group_cols, "cluster", "precision", "recall", "f1", "support"
    )


def compute_classification_metrics(
    outcomes: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute accuracy and the macro and support-weighted averages of precision, recall and F1."""
    total_support = F.sum("support")
    score_cols = ("precision", "recall", "f1")
    return (
        _compute_class_scores(outcomes, group_cols)
        .groupBy(*group_cols)
        .agg(
            total_support.alias("comments"),
            (F.sum("hits") / total_support).alias("accuracy"),
            *(F.avg(score).alias(f"macro_{score}") for score in score_cols),
            *(
                (F.sum(F.col(score) * F.col("support")) / total_support).alias(
                    f"weighted_{score}"
                )
                for score in score_cols
            ),
        )
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot the metric columns into rows of `k`, `model`, `metric` and `value`."""
    return metrics.unpivot(list(BY_MODEL), list(METRICS), "metric", "value")


def summarize_folds(fold_metrics: DataFrame) -> DataFrame:
    """Compute each metric's unweighted mean and population standard deviation across folds."""
    return (
        unpivot_metrics(fold_metrics)
        .groupBy(*BY_MODEL, "metric")
        .agg(
            F.count("*").cast("int").alias("folds"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
        )
    )


def fold_summary(fold_predictions: DataFrame) -> DataFrame:
    """Score each fold of stored cross-validation predictions and summarise across folds."""
    outcomes = count_outcomes(unpivot_fold_predictions(fold_predictions), BY_FOLD)
    return summarize_folds(compute_classification_metrics(outcomes, BY_FOLD))


def combine_test_and_cv_metrics(
    test_metrics: DataFrame, cv_summary: DataFrame
) -> DataFrame:
    """Union test metrics and cross-validation summaries into rows of `k`, `model`, `split`, `metric` and `value`."""
    test_rows = unpivot_metrics(test_metrics).select(
        *BY_MODEL, F.lit("test").alias("split"), "metric", "value"
    )
    stack_expr = F.expr(
        "stack(2, metric || '_mean', mean, metric || '_std', std)"
    ).alias("metric", "value")
    return test_rows.unionByName(
        cv_summary.select(*BY_MODEL, F.lit("cv").alias("split"), stack_expr)
    )


def compute_community_accuracy(
    label_pairs: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute each model's accuracy per community, along with the mean disagreement of the same comments."""
    joined = label_pairs.join(
        comments.filter(F.col("subreddit").isNotNull()), "comment_id"
    )
    correct_count = F.count_if(F.col("actual") == F.col("predicted"))
    return joined.groupBy(*BY_MODEL, "subreddit").agg(
        F.count("*").alias("comments"),
        correct_count.alias("correct"),
        (correct_count / F.count("*")).alias("accuracy"),
        F.avg("annotator_disagreement_score").alias("mean_disagreement"),
    )
