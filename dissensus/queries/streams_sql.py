"""DuckDB SQL for the expected final output of each streaming query, computed over the full input."""

from dissensus.queries import comments_sql, communities_sql, evaluation_sql
from dissensus.taxonomy import DEFAULT_TAXONOMY

_LABELS = DEFAULT_TAXONOMY.labels

STREAM_INGEST_ANNOTATIONS = """
SELECT DISTINCT seq, id AS comment_id, subreddit, rater_id, text, created_utc::DATE AS created_day
FROM annotations"""

STREAM_COMMENT_FEATURES = comments_sql.features_by_comment_sql()

STREAM_DAILY_LABEL_VOTES = f"""
SELECT created_day, label, count(*) FILTER (flag = 1) AS votes, count(*) AS row_count,
       votes / row_count AS share
FROM (SELECT created_utc::DATE AS created_day, unnest({list(_LABELS)}) AS label,
             unnest([{", ".join(_LABELS)}]) AS flag
      FROM annotations WHERE created_utc IS NOT NULL)
GROUP BY created_day, label"""

STREAM_COMMUNITY_DISAGREEMENT = communities_sql.DISPUTE_MEANS

STREAM_MODEL_ACCURACY = f"""
SELECT k, model, count(actual) AS scored, count(*) FILTER (actual = predicted) AS correct,
       count(*) - count(actual) AS unmatched, avg((actual = predicted)::INT) AS accuracy
FROM ({evaluation_sql.PREDICTIONS_WITH_TRUTH}) GROUP BY k, model"""
