"""DuckDB SQL for the community queries."""

from dissensus.defaults import FEATURES, VECTOR_COLUMNS
from dissensus.queries import comments_sql

_FEATURES_WITH_COMMUNITY = (
    f"(SELECT * FROM ({comments_sql.COMMENT_FEATURES}) WHERE subreddit IS NOT NULL)"
)
_AGGREGATES = {
    "mean": "avg",
    "std": "stddev_samp",
    "median": "median",
    "min": "min",
    "max": "max",
}
_STATISTICS = ", ".join(
    f"{agg_func}({feature}::DOUBLE) AS {feature}_{statistic}"
    for feature in FEATURES
    for statistic, agg_func in _AGGREGATES.items()
)


def _z_score_sql(expr: str) -> str:
    return f"""CASE WHEN max({expr}) OVER () - min({expr}) OVER () > 1e-13
                    THEN ({expr} - avg({expr}) OVER ()) / stddev_pop({expr}) OVER () ELSE 0 END"""


COMMUNITY_VECTORS = f"""
SELECT subreddit, {_STATISTICS}, count(*) AS comment_count FROM {_FEATURES_WITH_COMMUNITY} GROUP BY subreddit"""

SCALED_COMMUNITY_VECTORS = f"""
SELECT subreddit, {", ".join(_z_score_sql(f"coalesce({name}, 0)") + f" AS {name}" for name in VECTOR_COLUMNS)}
FROM ({COMMUNITY_VECTORS})"""

COMMUNITY_EMOTION_ENTROPY = f"""
WITH counts AS (
    SELECT subreddit, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share
    FROM (SELECT subreddit, unnest({comments_sql.ANNOTATION_EMOTIONS_EXPR}) AS emotion FROM annotations)
    GROUP BY subreddit, emotion)
SELECT subreddit, coalesce(sum(n), 0)::BIGINT AS votes, count(n)::INT AS emotions_used,
       round(coalesce(sum(share * log2(1 / share)), 0), 7) AS vote_entropy
FROM (SELECT DISTINCT subreddit FROM annotations WHERE subreddit IS NOT NULL)
LEFT JOIN counts USING (subreddit) GROUP BY subreddit"""

DISPUTE_MEANS = f"""
SELECT subreddit, count(*) AS comments, avg(annotator_disagreement_score) AS mean_disagreement,
       avg(emotional_entropy) AS mean_entropy, avg(valence_mixing) AS mean_valence_mixing
FROM {_FEATURES_WITH_COMMUNITY} GROUP BY subreddit"""

MOST_DISPUTED_COMMUNITIES = f"""
SELECT (row_number() OVER (ORDER BY round(mean_disagreement, 9) DESC, subreddit))::INT AS rank, *
FROM ({DISPUTE_MEANS}) QUALIFY rank <= 15"""

MOST_DISPUTED_COMMENTS = f"""
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit
            ORDER BY annotator_disagreement_score DESC, valence_mixing DESC, comment_id))::INT AS rank,
       comment_id, annotator_disagreement_score, valence_mixing, {comments_sql.snippet("text")} AS snippet
FROM {_FEATURES_WITH_COMMUNITY} JOIN (SELECT comment_id, text FROM ({comments_sql.FIRST_VALUES})) USING (comment_id)
QUALIFY rank <= 5"""
