"""DuckDB SQL for the expected results of the exchange format queries."""

from dissensus.defaults import METRICS
from dissensus.queries import evaluation_sql

_INTEGER_PATTERN = r"\s*-?(0|[1-9][0-9]*)\s*"
_PARSED_LISTS = rf"""(
    SELECT *, CASE WHEN regexp_full_match(cluster_labels, '\s*\[(\s*|{_INTEGER_PATTERN}(,{_INTEGER_PATTERN})*)\]\s*')
                   THEN try(cluster_labels::INT[]) END AS labels,
           (SELECT count(*) FROM sweep_members m WHERE m.run_id = l.run_id) AS communities
    FROM sweep_lists l)"""

CSV_TEXT_ROUNDTRIP = """
SELECT seq, id AS comment_id, subreddit, text, rater_id, example_very_unclear FROM annotations"""

WRITE_PREDICTIONS = evaluation_sql.PREDICTIONS_WITH_TRUTH

WRITE_METRICS_JSON = f"""
SELECT k, model, 'test' AS split, metric, value
FROM ({evaluation_sql.CLASSIFICATION_METRICS}) UNPIVOT (value FOR metric IN ({", ".join(METRICS)}))
UNION ALL
SELECT k, model, 'cv', metric || '_' || statistic, value
FROM ({evaluation_sql.CV_SUMMARY}) UNPIVOT (value FOR statistic IN (mean, std))"""

ENCODE_CLUSTER_LISTS = """
SELECT k, count(*) AS communities, '[' || string_agg(cluster, ', ' ORDER BY subreddit) || ']' AS cluster_labels
FROM community_clusters GROUP BY k"""

DECODE_SWEEP_LISTS = f"""
SELECT run_id, k, subreddit, labels[place] AS cluster
FROM {_PARSED_LISTS}
JOIN (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY subreddit) AS place FROM sweep_members)
USING (run_id) WHERE len(labels) = communities"""

SWEEP_LIST_CHECK = f"""
SELECT run_id, k, communities, len(labels) AS entries, len(list_distinct(labels)) AS clusters,
       CASE WHEN cluster_labels IS NULL THEN 'missing' WHEN labels IS NULL THEN 'unreadable'
            WHEN len(labels) <> communities THEN 'length_mismatch' ELSE 'ok' END AS status
FROM {_PARSED_LISTS}"""
