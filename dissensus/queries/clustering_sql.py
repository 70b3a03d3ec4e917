"""Brute-force DuckDB SQL reference implementations of the distance-based queries on stored clusterings."""

from dissensus.defaults import FEATURES, VECTOR_COLUMNS
from dissensus.queries import comments_sql, communities_sql

_VECTOR_EXPR = f"[{', '.join(f'coalesce({name}, 0)' for name in VECTOR_COLUMNS)}]"
_CENTRE_EXPR = (
    f"[{', '.join(f'avg(scaled[{dim}])' for dim in range(1, len(VECTOR_COLUMNS) + 1))}]"
)

_POINTS_CTE = f"""
WITH points AS MATERIALIZED (
    SELECT * FROM (SELECT subreddit, {_VECTOR_EXPR} AS scaled FROM ({communities_sql.SCALED_COMMUNITY_VECTORS}))
    JOIN (SELECT subreddit, {_VECTOR_EXPR} AS raw FROM ({communities_sql.COMMUNITY_VECTORS})) USING (subreddit)),
members AS (SELECT * FROM points JOIN community_clusters USING (subreddit)),
centres AS (SELECT k, cluster, {_CENTRE_EXPR} AS centre FROM members GROUP BY k, cluster),
placed AS (SELECT *, list_distance(scaled, centre) AS gap FROM members JOIN centres USING (k, cluster)),
ks AS (SELECT DISTINCT k FROM community_clusters)"""


def _silhouette(vector_col: str) -> str:
    return f"""
    SELECT k, count(*) AS points,
           CASE WHEN count(DISTINCT cluster) BETWEEN 2 AND count(*) - 1
                THEN avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS {vector_col}_silhouette
    FROM (SELECT k, cluster, max(gap) FILTER (other = cluster) AS a, min(gap) FILTER (other <> cluster) AS b
          FROM (SELECT p.k, p.subreddit, p.cluster, q.cluster AS other,
                       avg(list_distance(p.{vector_col}, q.{vector_col})) FILTER (p.subreddit <> q.subreddit) AS gap
                FROM members p JOIN members q ON p.k = q.k GROUP BY ALL)
          GROUP BY k, cluster, subreddit)
    GROUP BY k"""


ASSIGN_NEW_COMMUNITIES = f"""{_POINTS_CTE}
SELECT k, subreddit, cluster, round(list_distance(scaled, centre), 6) AS distance
FROM (SELECT *, unnest((SELECT list(k) FROM ks)) AS k FROM points)
ANTI JOIN members USING (k, subreddit) JOIN centres USING (k)
QUALIFY row_number() OVER (PARTITION BY k, subreddit ORDER BY distance, cluster) = 1"""

CLUSTER_EXAMPLE_COMMUNITIES = f"""{_POINTS_CTE}
SELECT k, cluster,
       (row_number() OVER (PARTITION BY k, cluster ORDER BY round(gap, 6), subreddit))::INT AS rank,
       subreddit, round(gap, 6) AS distance
FROM placed WHERE k IN (3, 4) QUALIFY rank <= 5"""

CLUSTER_INERTIA = f"""{_POINTS_CTE}
SELECT k, count(subreddit) AS points, count(DISTINCT cluster)::INT AS clusters,
       coalesce(sum(gap * gap), 0) AS inertia
FROM ks LEFT JOIN placed USING (k) GROUP BY k"""

SILHOUETTE_BY_K = f"""{_POINTS_CTE}
SELECT k, coalesce(points, 0) AS points, scaled_silhouette, raw_silhouette
FROM ks LEFT JOIN ({_silhouette("scaled")}) USING (k) LEFT JOIN ({_silhouette("raw")}) USING (k, points)"""

SELECT_CLUSTER_LABELS = f"""{_POINTS_CTE},
scores AS (
    SELECT k, raw_silhouette AS silhouette,
           raw_silhouette IS NOT NULL
               AND row_number() OVER (ORDER BY round(raw_silhouette, 9) DESC NULLS LAST, k) = 1 AS is_best
    FROM ({_silhouette("raw")}))
SELECT k, subreddit, cluster, silhouette, is_best
FROM members JOIN scores USING (k) WHERE is_best OR k IN (3, 4, 5)"""

BEST_K_COMMENTS = f"""
WITH best AS MATERIALIZED (SELECT * FROM ({SELECT_CLUSTER_LABELS}) WHERE is_best)
SELECT k, silhouette, comment_id, {", ".join(FEATURES)}, subreddit, cluster
FROM (SELECT * FROM ({comments_sql.COMMENT_FEATURES}), (SELECT DISTINCT k, silhouette FROM best))
LEFT JOIN (SELECT subreddit, cluster FROM best) USING (subreddit)"""
