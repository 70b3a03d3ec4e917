"""DuckDB SQL for the evaluation queries."""

from dissensus.defaults import METRICS, MODELS
from dissensus.operators.metric_reports import SUMMARY_METRICS
from dissensus.queries import comments_sql

PREDICTIONS_WITH_TRUTH = """
SELECT DISTINCT k, model, comment_id, truth.cluster AS actual, said.cluster AS predicted
FROM model_predictions said LEFT JOIN holdout_labels truth USING (k, comment_id)"""

_TEST_PAIRS = f"SELECT * FROM ({PREDICTIONS_WITH_TRUTH}) WHERE actual IS NOT NULL"
_FOLD_PAIRS = " UNION ALL ".join(
    f"""SELECT k, '{model}' AS model, fold, cluster AS actual, pred_{model} AS predicted
        FROM fold_predictions WHERE pred_{model} IS NOT NULL""" for model in MODELS
)


def _class_report_sql(pairs_sql: str, group_keys: str) -> str:
    return f"""
    WITH pairs AS ({pairs_sql}),
    classes AS (SELECT DISTINCT {group_keys}, unnest([actual, predicted]) AS cluster FROM pairs),
    scores AS (
        SELECT {group_keys}, cluster, count(*) FILTER (actual = cluster) AS support,
               coalesce(avg((actual = cluster)::INT) FILTER (predicted = cluster), 0) AS precision,
               coalesce(avg((predicted = cluster)::INT) FILTER (actual = cluster), 0) AS recall
        FROM classes JOIN pairs USING ({group_keys}) GROUP BY ALL)
    SELECT {group_keys}, cluster, precision, recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM scores"""


def _metrics_sql(pairs_sql: str, group_keys: str) -> str:
    metrics = ("precision", "recall", "f1")
    return f"""
    SELECT * FROM (SELECT {group_keys}, count(*) AS comments, avg((actual = predicted)::INT) AS accuracy
                   FROM ({pairs_sql}) GROUP BY ALL)
    JOIN (SELECT {group_keys}, {", ".join(f"avg({metric}) AS macro_{metric}" for metric in metrics)},
                 {", ".join(f"sum({metric} * support) / sum(support) AS weighted_{metric}" for metric in metrics)}
          FROM ({_class_report_sql(pairs_sql, group_keys)}) GROUP BY ALL) USING ({group_keys})"""


def _title_case_sql(column: str) -> str:
    words = f"string_split(replace({column}, '_', ' '), ' ')"
    return f"array_to_string(list_transform({words}, lambda word: upper(word[:1]) || lower(word[2:])), ' ')"


def _comparison_columns_sql(model: str) -> str:
    def format_metric_sql(split: str, suffix: str) -> str:
        condition = f"model = '{model}' AND split = '{split}' AND metric = headline || '{suffix}'"
        return f"(max(value) FILTER ({condition}))::VARCHAR::DECIMAL(30, 3)::VARCHAR"

    return f"""{format_metric_sql("cv", "_mean")} || ' ± ' || {format_metric_sql("cv", "_std")} AS {model}_cv,
               {format_metric_sql("test", "")} AS {model}_test"""


def _explode_json_object_sql(source: str, parent_keys: str, key_column: str) -> str:
    return f"""
    SELECT {parent_keys}, member.key AS {key_column}, member.value AS content, member.type AS kind
    FROM (SELECT * FROM {source} WHERE kind = 'OBJECT') parent, json_each(parent.content) member
    QUALIFY row_number() OVER (PARTITION BY {parent_keys}, member.key ORDER BY member.id DESC) = 1"""


CONFUSION_MATRIX = f"""
WITH pairs AS ({_TEST_PAIRS}),
classes AS (SELECT DISTINCT k, model, unnest([actual, predicted]) AS cluster FROM pairs)
SELECT k, model, actual, predicted, count(comment_id) AS comments
FROM classes down(k, model, actual) JOIN classes across(k, model, predicted) USING (k, model)
LEFT JOIN pairs USING (k, model, actual, predicted) GROUP BY ALL"""

CLASS_REPORT = _class_report_sql(_TEST_PAIRS, "k, model")

CLASSIFICATION_METRICS = _metrics_sql(_TEST_PAIRS, "k, model")

CV_SUMMARY = f"""
SELECT k, model, metric, count(*)::INT AS folds, avg(value) AS mean, stddev_pop(value) AS std
FROM ({_metrics_sql(_FOLD_PAIRS, "k, model, fold")}) UNPIVOT (value FOR metric IN ({", ".join(METRICS)}))
GROUP BY ALL"""

COMMUNITY_ACCURACY = f"""
SELECT k, model, subreddit, count(*) AS comments, count(*) FILTER (actual = predicted) AS correct,
       avg((actual = predicted)::INT) AS accuracy, avg(annotator_disagreement_score) AS mean_disagreement
FROM ({_TEST_PAIRS}) JOIN ({comments_sql.COMMENT_FEATURES}) USING (comment_id)
WHERE subreddit IS NOT NULL GROUP BY ALL"""

READ_METRIC_REPORTS = f"""
WITH documents AS (
    SELECT run_id, k, try_cast(body AS JSON) AS content, json_type(content) AS kind FROM metric_reports),
models AS ({_explode_json_object_sql("documents", "run_id, k", "model")}),
splits AS ({_explode_json_object_sql("models", "run_id, k, model", "split")}),
numbers AS ({_explode_json_object_sql("splits", "run_id, k, model, split", "metric")}),
misshapen AS (
    SELECT run_id, k FROM models WHERE kind NOT IN ('OBJECT', 'NULL')
    UNION SELECT run_id, k FROM splits WHERE kind NOT IN ('OBJECT', 'NULL')
    UNION SELECT run_id, k FROM numbers WHERE kind NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))
SELECT run_id, k, model, split, metric, try_cast(content AS DOUBLE) AS value
FROM numbers ANTI JOIN misshapen USING (run_id, k) WHERE kind <> 'NULL'"""

MODEL_COMPARISON = f"""
SELECT run_id, k, {_title_case_sql("headline")} AS metric, {", ".join(_comparison_columns_sql(model) for model in MODELS)}
FROM (SELECT *, unnest({list(SUMMARY_METRICS)}) AS headline FROM ({READ_METRIC_REPORTS}))
GROUP BY run_id, k, headline"""

MODEL_SCORECARD = f"""
SELECT run_id, k, model, {_title_case_sql("model")} AS model_name,
       {", ".join(f"max(value) FILTER (metric = '{name}') AS {name}" for name in SUMMARY_METRICS)}
FROM ({READ_METRIC_REPORTS}) WHERE split = 'test' GROUP BY run_id, k, model"""

BASELINE_COMPARISON = f"""
SELECT run_id, k, model, metric, value, 1 / k AS chance, value * k - 1 AS gain FROM ({READ_METRIC_REPORTS})
WHERE k > 0 AND split = 'test' AND metric IN ('accuracy', 'macro_precision', 'macro_recall', 'macro_f1')"""

MODEL_SIGNIFICANCE = f"""
WITH tested AS ({_TEST_PAIRS}),
guesses AS (
    SELECT k, cluster AS guess FROM fold_predictions GROUP BY k, cluster
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, cluster) = 1),
duels AS (
    SELECT k, one.model AS model_a, other.model AS model_b, one.predicted = actual AS a, other.predicted = actual AS b
    FROM tested one JOIN tested other USING (k, comment_id, actual) WHERE one.model < other.model
    UNION ALL SELECT k, model, NULL, predicted = actual, guess = actual FROM tested JOIN guesses USING (k)),
counts AS (
    SELECT k, model_a, model_b, count(*) AS comments, count(*) FILTER (a AND b) AS both_right,
           count(*) FILTER (a AND NOT b) AS only_a, count(*) FILTER (b AND NOT a) AS only_b
    FROM duels GROUP BY ALL)
SELECT *, (only_a - only_b) / comments AS accuracy_gap,
       coalesce((only_a - only_b) ** 2 / nullif(only_a + only_b, 0), 0) AS chi_square,
       chi_square > 3.841459 AS significant
FROM counts"""
