"""Convert metrics to and from nested JSON documents, and build model comparison tables.

Long-format metrics have the `by` columns, which identify a document, followed by `model`, `split`,
`metric` and `value`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import MODELS
from dissensus.functions.json_values import (
    deduplicate_map_entries,
    parse_nested_numbers,
)
from dissensus.functions.text import format_fixed_point, to_title_case

BY_RUN = ("run_id", "k")
NESTING_LEVELS = ("model", "split", "metric")
SUMMARY_METRICS = (
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_f1",
)
DISPLAY_DECIMALS = 3
# Metrics that are compared against the random baseline of 1 / k.
BASELINE_METRICS = ("accuracy", "macro_precision", "macro_recall", "macro_f1")


def flatten_documents(documents: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Flatten each JSON `body` to one row per metric value. A body with an unexpected schema produces no rows."""
    parsed_body = parse_nested_numbers(F.col("body"), len(NESTING_LEVELS))
    df = documents.select(*by, parsed_body.alias("value"))
    key_cols = list(by)
    for level in NESTING_LEVELS:
        df = df.select(
            *key_cols,
            F.inline(deduplicate_map_entries(F.col("value"))).alias(level, "value"),
        )
        key_cols.append(level)
    return df.filter(F.col("value").isNotNull())


def _compare_by_name(left: Column, right: Column) -> Column:
    return (
        F.when(left["name"] < right["name"], -1)
        .when(left["name"] > right["name"], 1)
        .otherwise(0)
    )


def build_json_documents(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Serialise long-format metrics to one JSON `body` per document, with sorted keys."""
    df = metrics.repartition(*by)
    for depth, level in reversed(list(enumerate(NESTING_LEVELS))):
        entries = F.array_sort(
            F.collect_list(F.struct(F.col(level).alias("name"), "value")),
            _compare_by_name,
        )
        df = df.groupBy(*by, *NESTING_LEVELS[:depth]).agg(
            F.map_from_entries(entries).alias("value")
        )
    return df.select(*by, F.to_json("value", {"pretty": "true"}).alias("body"))


def _get_comparison_paths(metric: str, models: Sequence[str]) -> dict[str, str]:
    """Map each of a metric's comparison columns to its path in the JSON document."""
    stat_paths = {
        "mean": f"cv/{metric}_mean",
        "std": f"cv/{metric}_std",
        "test": f"test/{metric}",
    }
    return {
        f"{model}_{stat}": f"{model}/{path}"
        for model in models
        for stat, path in stat_paths.items()
    }


def _extract_comparison_values(
    metrics: DataFrame, by: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Return one row of comparison values per document and summary metric, even if all values are missing."""
    paths_by_metric = {
        metric: _get_comparison_paths(metric, models) for metric in SUMMARY_METRICS
    }
    # Resolve each row's path to an index once, so that each of the many aggregates only compares integers.
    paths = [
        path
        for metric_paths in paths_by_metric.values()
        for path in metric_paths.values()
    ]
    indexed_df = metrics.withColumn(
        "slot", F.array_position(F.lit(paths), F.concat_ws("/", *NESTING_LEVELS)) - 1
    )

    def build_struct_sql(metric: str) -> str:
        fields = (
            f"max(IF(slot = {paths.index(path)}, value, NULL)) AS {name}"
            for name, path in paths_by_metric[metric].items()
        )
        return f"struct('{metric}' AS metric, {', '.join(fields)})"

    agg_df = indexed_df.groupBy(*by).agg(
        F.expr(f"array({', '.join(map(build_struct_sql, paths_by_metric))}) AS lines")
    )
    return agg_df.select(*by, F.inline("lines"))


def build_model_comparison(
    metrics: DataFrame, by: Sequence[str] = BY_RUN, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return one row per summary metric with each model's cross-validation 'mean ± std' and test score."""
    score_cols = []
    for model in models:
        mean, std, test = (
            format_fixed_point(F.col(f"{model}_{stat}"), DISPLAY_DECIMALS)
            for stat in ("mean", "std", "test")
        )
        score_cols += [
            F.concat(mean, F.lit(" ± "), std).alias(f"{model}_cv"),
            test.alias(f"{model}_test"),
        ]
    return _extract_comparison_values(metrics, by, models).select(
        *by, to_title_case(F.col("metric")).alias("metric"), *score_cols
    )


def build_scorecard(metrics: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Return one row per model with its display name and summary metrics on the test split."""
    score_cols = (
        F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
        for name in SUMMARY_METRICS
    )
    test_df = metrics.filter(F.col("split") == "test")
    return test_df.groupBy(*by, "model").agg(
        to_title_case(F.col("model")).alias("model_name"), *score_cols
    )


def compare_to_random_baseline(
    metrics: DataFrame, by: Sequence[str] = BY_RUN
) -> DataFrame:
    """Return test scores with the random baseline (1 / k) and the relative gain over it."""
    k = F.col("k")
    test_df = metrics.filter(
        (k > 0) & (F.col("split") == "test") & F.col("metric").isin(*BASELINE_METRICS)
    )
    return test_df.select(
        *by,
        "model",
        "metric",
        "value",
        (1 / k).alias("chance"),
        (F.col("value") * k - 1).alias("gain"),
    )
