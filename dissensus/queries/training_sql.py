"""DuckDB SQL for the training data preparation queries."""

from dissensus.defaults import FEATURES, PREDICTORS
from dissensus.queries import clusters_sql

_SPLIT_CTE = f"""
WITH examples AS (
    SELECT *, CASE WHEN (k, comment_id) IN (SELECT (k, comment_id) FROM holdout_labels)
                   THEN 'test' ELSE 'train' END AS split
    FROM ({clusters_sql.EXAMPLES}))"""


def _distinct_count_sql(column: str) -> str:
    return f"""
    SELECT k, '{column}' AS column_name, count(DISTINCT {column}) AS distinct_values,
           distinct_values <= 1 AND column_name NOT IN ('comment_id', 'cluster') AS dropped
    FROM examples GROUP BY k"""


def _standardize_sql(column: str) -> str:
    def train_stat_sql(agg_func: str) -> str:
        return f"{agg_func}({column}::DOUBLE) FILTER (split = 'train') OVER (PARTITION BY k)"

    return f"""CASE WHEN {train_stat_sql("min")} < {train_stat_sql("max")}
        THEN ({column}::DOUBLE - {train_stat_sql("avg")}) / {train_stat_sql("stddev_pop")} ELSE 0 END AS {column}"""


CONSTANT_COLUMNS = _SPLIT_CTE + " UNION ALL ".join(
    _distinct_count_sql(name)
    for name in ("comment_id", "subreddit", "cluster", *FEATURES)
)

CLASS_DISTRIBUTION = f"""{_SPLIT_CTE}
SELECT k, split, cluster, count(*) AS examples, count(*) / sum(count(*)) OVER (PARTITION BY k, split) AS share
FROM examples GROUP BY k, split, cluster"""

SCALED_MODEL_INPUTS = f"""{_SPLIT_CTE}
SELECT k, comment_id, subreddit, split, cluster, {", ".join(_standardize_sql(name) for name in PREDICTORS)}
FROM examples WHERE k IN (SELECT k FROM examples WHERE split = 'train')"""
