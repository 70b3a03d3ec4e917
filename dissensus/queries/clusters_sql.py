"""DuckDB SQL reference implementations of the queries that profile stored clusterings."""

from dissensus.defaults import FEATURES, PREDICTORS
from dissensus.queries import comments_sql
from dissensus.taxonomy import EMOTIONS

_COMMENT_COMMUNITY_PAIRS = f"({comments_sql.COMMENT_COMMUNITIES})"
_MEMBERS = f"""(
    SELECT *, row_number() OVER (PARTITION BY k, cluster ORDER BY subreddit) AS place,
           count(*) OVER (PARTITION BY k, cluster) AS members
    FROM community_clusters SEMI JOIN {_COMMENT_COMMUNITY_PAIRS} USING (subreddit) WHERE k IN (3, 4))"""

LABELLED_COMMENTS = f"""
SELECT k, comment_id, {", ".join(FEATURES)}, subreddit, cluster
FROM (SELECT *, unnest([2, 3, 4, 5]) AS k FROM ({comments_sql.COMMENT_FEATURES}))
LEFT JOIN community_clusters USING (k, subreddit)"""

EXAMPLES = (
    f"SELECT * FROM ({LABELLED_COMMENTS}) WHERE k IN (3, 4) AND cluster IS NOT NULL"
)

UNASSIGNED_COMMENTS = (
    f"SELECT k, comment_id, subreddit FROM ({LABELLED_COMMENTS}) WHERE cluster IS NULL"
)

CHARACTERIZE_CLUSTERS = f"""
WITH measures AS (
    SELECT k, cluster, unnest({list(PREDICTORS)}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in PREDICTORS)}]) AS x
    FROM ({LABELLED_COMMENTS}) WHERE k IN (3, 4)),
overall AS (SELECT k, feature, avg(x) AS overall_mean, stddev_samp(x) AS overall_std,
                   min(x) < max(x) AS varies FROM measures GROUP BY ALL),
own AS (SELECT k, cluster, feature, count(*) AS comments, avg(x) AS centroid FROM measures GROUP BY ALL)
SELECT k, cluster, feature, comments, centroid, overall_mean, overall_std,
       CASE WHEN varies THEN (centroid - overall_mean) / overall_std END AS z, abs(z) < 0.1 AS weak
FROM own JOIN overall USING (k, feature) WHERE cluster IS NOT NULL"""

CLUSTER_MEMBERS = (
    f"SELECT k, cluster, subreddit, count(*) AS comments FROM ({EXAMPLES}) GROUP BY ALL"
)

CLUSTER_MEMBER_LISTS = f"""
SELECT k, cluster, place AS position, 'r/' || replace(replace(subreddit, chr(13), ' '), chr(10), ' ') AS line
FROM {_MEMBERS}"""

MEMBER_PREVIEW = f"""
SELECT k, cluster, place::INT AS position, subreddit, members, greatest(members - 25, 0) AS remaining
FROM {_MEMBERS} WHERE place <= 25"""

CLUSTER_SIZES = f"""
SELECT k, cluster, count(DISTINCT subreddit) AS communities,
       communities / sum(communities) OVER (PARTITION BY k) AS share, count(comment_id) AS comments
FROM community_clusters LEFT JOIN {_COMMENT_COMMUNITY_PAIRS} USING (subreddit) GROUP BY k, cluster"""

ASSIGNMENT_COVERAGE = f"""
WITH pairs AS {_COMMENT_COMMUNITY_PAIRS}
SELECT k, (SELECT count(DISTINCT subreddit) FROM pairs) AS communities, len(names) AS labelled,
       (SELECT count(DISTINCT subreddit) FROM pairs WHERE NOT list_contains(names, subreddit)) AS missing,
       (SELECT count(*) FROM community_clusters c ANTI JOIN pairs USING (subreddit) WHERE c.k = ks.k) AS stale,
       (SELECT count(*) FROM pairs WHERE subreddit IS NULL OR NOT list_contains(names, subreddit))
           AS unassigned_comments,
       len(names) = (SELECT count(DISTINCT subreddit) FROM pairs) AS counts_match
FROM (SELECT k, list(subreddit) AS names FROM community_clusters GROUP BY k) ks"""

CLUSTER_EMOTION_PROFILE = f"""
SELECT k, cluster, emotion, comments, comments / size AS share,
       comments / size / nullif(sum(comments) OVER whole / sum(size) OVER whole, 0) AS lift
FROM (SELECT k, cluster, emotion, count(*) AS size,
             count(*) FILTER (list_contains(by_any, emotion)) AS comments
      FROM (SELECT k, cluster, by_any, unnest({list(EMOTIONS)}) AS emotion
            FROM ({EXAMPLES}) JOIN ({comments_sql.label_sets_sql()}) USING (comment_id))
      GROUP BY ALL)
WINDOW whole AS (PARTITION BY k, emotion)"""

CLUSTER_FLOWS = """
SELECT a.k AS k_from, b.k AS k_to, a.cluster AS cluster_from, b.cluster AS cluster_to,
       count(*) AS communities, count(*) / sum(count(*)) OVER (PARTITION BY a.k, a.cluster) AS share
FROM community_clusters a JOIN community_clusters b ON a.subreddit = b.subreddit AND b.k = a.k + 1
GROUP BY a.k, b.k, a.cluster, b.cluster"""

CLUSTER_PAIRINGS = f"""
WITH pairs AS (
    SELECT k_from, k_to, cluster_from, cluster_to, communities AS overlap FROM ({CLUSTER_FLOWS})
    QUALIFY row_number() OVER (PARTITION BY k_from, cluster_from ORDER BY communities DESC, cluster_to) = 1
        AND row_number() OVER (PARTITION BY k_from, cluster_to ORDER BY communities DESC, cluster_from) = 1),
numbers AS (SELECT DISTINCT k, cluster FROM community_clusters)
SELECT * FROM pairs
UNION ALL
SELECT k, k + 1, cluster, NULL, 0 FROM numbers ANTI JOIN pairs ON k = k_from AND cluster = cluster_from
WHERE k + 1 IN (SELECT k FROM numbers)
UNION ALL
SELECT k - 1, k, NULL, cluster, 0 FROM numbers ANTI JOIN pairs ON k = k_to AND cluster = cluster_to
WHERE k - 1 IN (SELECT k FROM numbers)"""

FEATURE_VARIANCE_SPLIT = f"""
WITH measures AS (
    SELECT k, cluster, subreddit, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS x
    FROM ({EXAMPLES})),
means AS (
    SELECT *, avg(x) OVER (PARTITION BY k, feature) AS overall,
           avg(x) OVER (PARTITION BY k, feature, cluster) AS centre,
           avg(x) OVER (PARTITION BY k, feature, subreddit) AS own
    FROM measures),
squares AS (
    SELECT k, feature, count(*) AS examples, count(DISTINCT subreddit) AS communities, min(x) < max(x) AS varies,
           [sum((centre - overall) ** 2), sum((own - centre) ** 2), sum((x - own) ** 2)] AS parts
    FROM means GROUP BY k, feature),
split AS (
    SELECT *, list_transform(parts, lambda part: if(part / total < 1e-12, 0, part / total)) AS shares
    FROM (SELECT *, CASE WHEN varies THEN list_sum(parts) END AS total FROM squares))
SELECT k, feature, examples, communities,
       shares[1] AS between_clusters, shares[2] AS between_communities, shares[3] AS within_communities,
       (shares[1] + shares[2]) / nullif(communities - 1, 0)
           / nullif(shares[3] / nullif(examples - communities, 0), 0) AS community_f
FROM split"""
