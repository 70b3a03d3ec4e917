"""DuckDB SQL for the per-comment queries, using lists of emotion names instead of bitmasks."""

from dissensus.defaults import FEATURES, MODELS
from dissensus.taxonomy import EMOTIONS, VALENCES


def _emotion_names_sql(condition: str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END" for name in EMOTIONS
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


def _format_names_sql(names: str) -> str:
    return f"CASE WHEN len({names}) = 0 THEN '(none)' ELSE array_to_string({names}, ', ') END"


def _entropy_term_sql(count: str) -> str:
    return f"CASE WHEN {count} > 0 THEN {count} / len(by_any) * log2(len(by_any) / {count}) ELSE 0 END"


def snippet(text: str) -> str:
    return f"CASE WHEN length({text}) > 80 THEN substr({text}, 1, 80) || '...' ELSE {text} END"


def label_sets_sql(source: str = "annotations") -> str:
    valence_counts = ", ".join(
        f"len(list_intersect(by_any, {list(names)}))::INT AS {valence}_count"
        for valence, names in VALENCES.items()
    )
    return f"""
    SELECT *, {valence_counts}
    FROM (SELECT id AS comment_id, count(*) AS row_count,
                 count(*) FILTER (example_very_unclear) AS unclear_rows,
                 {_emotion_names_sql("bool_or({} = 1)")} AS by_any,
                 {_emotion_names_sql("bool_and({} IS NOT DISTINCT FROM 1)")} AS by_all
          FROM {source} WHERE id IS NOT NULL GROUP BY id)"""


def features_by_comment_sql(source: str = "annotations") -> str:
    valence_entropy = " + ".join(
        _entropy_term_sql(f"{valence}_count") for valence in VALENCES
    )
    return f"""
    SELECT comment_id, row_count,
           round(log2(greatest(len(by_any), 1)), 7) AS emotional_entropy,
           round({valence_entropy}, 7) AS valence_mixing,
           len(by_any)::INT AS multi_label_count,
           unclear_rows > 0 AS example_very_unclear,
           unclear_rows / row_count AS unclear_fraction,
           (len(by_any) - len(by_all)) / {len(EMOTIONS)} AS annotator_disagreement_score
    FROM ({label_sets_sql(source)})"""


ANNOTATION_EMOTIONS_EXPR = _emotion_names_sql("{} = 1")

COMMENT_LABEL_COUNTS = f"""
SELECT comment_id, multi_label_count, example_very_unclear, unclear_fraction FROM ({features_by_comment_sql()})"""

COMMENT_DISAGREEMENT = f"SELECT comment_id, annotator_disagreement_score FROM ({features_by_comment_sql()})"

COMMENT_ENTROPY_VALENCE = f"""
SELECT comment_id, emotional_entropy, valence_mixing FROM ({features_by_comment_sql()})"""

COMMENT_COMMUNITIES = (
    "SELECT DISTINCT id AS comment_id, subreddit FROM annotations WHERE id IS NOT NULL"
)

COMMENT_FEATURES = f"""
SELECT comment_id, {", ".join(FEATURES)}, subreddit
FROM ({features_by_comment_sql()}) JOIN ({COMMENT_COMMUNITIES}) USING (comment_id)"""

COMMENT_LABEL_SETS = f"""
SELECT comment_id, {_format_names_sql("by_any")} AS union_emotions, {_format_names_sql("by_all")} AS consensus_emotions,
       {_format_names_sql("list_filter(by_any, lambda name: NOT list_contains(by_all, name))")} AS disputed_emotions
FROM ({label_sets_sql()})"""

COMMENT_VALENCE_COUNTS = f"""
SELECT comment_id, positive_count, negative_count, ambiguous_count FROM ({label_sets_sql()})"""

UNCLEAR_COMMENT_RATE = f"""
SELECT mark, count(comment_id) AS comments,
       100 * count(comment_id) / nullif(sum(count(comment_id)) OVER (), 0) AS percent
FROM (VALUES ('true'), ('false')) marks(mark)
LEFT JOIN ({features_by_comment_sql()}) ON mark = example_very_unclear::VARCHAR
GROUP BY mark"""

EMOTION_DISAGREEMENT = f"""
SELECT *, chosen - unanimous AS disputed, (chosen - unanimous) / nullif(chosen, 0) AS disputed_share
FROM (SELECT emotion, count(comment_id) AS chosen,
             count(*) FILTER (list_contains(by_all, emotion)) AS unanimous
      FROM unnest({list(EMOTIONS)}) emotions(emotion)
      LEFT JOIN (SELECT comment_id, by_all, unnest(by_any) AS emotion FROM ({label_sets_sql()})) USING (emotion)
      GROUP BY emotion)"""

_RATER_EMOTIONS = f"SELECT id, rater_id, {ANNOTATION_EMOTIONS_EXPR} AS chosen FROM annotations WHERE id IS NOT NULL"
_VALENCE_ROWS = ", ".join(
    f"('{name}', '{valence}')" for valence, names in VALENCES.items() for name in names
)

EMOTION_PAIR_DISPUTES = f"""
WITH said AS MATERIALIZED (SELECT DISTINCT id, unnest(chosen) AS emotion, chosen FROM ({_RATER_EMOTIONS})),
emotions(emotion, valence) AS (VALUES {_VALENCE_ROWS}),
seen AS (
    SELECT id, a.emotion AS emotion_a, b.emotion AS emotion_b, bool_or(b.emotion IN a.chosen) AS in_one,
           bool_or(b.emotion NOT IN a.chosen AND a.emotion NOT IN b.chosen) AS apart
    FROM said a JOIN said b USING (id) WHERE a.emotion < b.emotion GROUP BY ALL)
SELECT emotion_a, emotion_b, same_valence, count(id) AS comments, count(*) FILTER (in_one) AS together,
       count(*) FILTER (apart) AS swapped, swapped / nullif(comments, 0) AS swapped_share
FROM (SELECT a.emotion AS emotion_a, b.emotion AS emotion_b, a.valence = b.valence AS same_valence
      FROM emotions a JOIN emotions b ON a.emotion < b.emotion)
LEFT JOIN seen USING (emotion_a, emotion_b) GROUP BY emotion_a, emotion_b, same_valence"""

_DISPUTED_COUNT_TEMPLATE = "len(list_distinct(flatten({0}))) - len(list_reduce({0}, lambda a, b: list_intersect(a, b)))"

RATER_INFLUENCE = f"""
WITH said AS MATERIALIZED ({_RATER_EMOTIONS}),
views AS (
    SELECT judge, id, list(chosen) AS everyone, list(chosen) FILTER (rater_id IS DISTINCT FROM judge) AS rest
    FROM (SELECT DISTINCT id, rater_id AS judge FROM said WHERE rater_id IS NOT NULL) JOIN said USING (id)
    GROUP BY ALL),
scores AS (
    SELECT judge, ({_DISPUTED_COUNT_TEMPLATE.format("rest")}) / {len(EMOTIONS)} AS lacking,
           CASE WHEN rest IS NOT NULL THEN ({_DISPUTED_COUNT_TEMPLATE.format("everyone")}) / {len(EMOTIONS)} END AS score
    FROM views)
SELECT judge AS rater_id, count(*) AS comments, count(score) AS shared_comments, avg(score) AS mean_disagreement,
       avg(lacking) AS mean_without, avg(score - lacking) AS influence,
       count(*) FILTER (score > 0 AND lacking = 0) AS sole_dissents
FROM scores GROUP BY judge"""

ANNOTATION_LABEL_STRINGS = f"""
SELECT seq, id AS comment_id, rater_id, {_format_names_sql("chosen")} AS emotions
FROM (SELECT *, {ANNOTATION_EMOTIONS_EXPR} AS chosen FROM annotations)"""

_ORDERED_ANNOTATIONS = f"""
SELECT comment_id, list(emotions ORDER BY seq) AS said FROM ({ANNOTATION_LABEL_STRINGS})
WHERE comment_id IS NOT NULL GROUP BY comment_id"""

RATER_SLOT_AGREEMENT = f"""
SELECT comment_id, len(said) AS row_count,
       len(said) >= 3 AND len(list_distinct(said[1:3])) = 1 AS slots_agree,
       len(list_distinct(said)) = 1 AS rows_agree
FROM ({_ORDERED_ANNOTATIONS})"""

_IS_HELD_OUT = "comment_id IN (SELECT comment_id FROM holdout_labels WHERE k IN (3, 4))"

HOLDOUT_ANNOTATIONS = f"SELECT * FROM ({ANNOTATION_LABEL_STRINGS}) WHERE {_IS_HELD_OUT}"

FIRST_VALUES = """
SELECT id AS comment_id,
       first(text ORDER BY seq) FILTER (text IS NOT NULL) AS text,
       first(subreddit ORDER BY seq) FILTER (subreddit IS NOT NULL) AS subreddit
FROM annotations GROUP BY id"""

HOLDOUT_TEXT_LOOKUP = f"""
SELECT comment_id, text, subreddit, said[1] AS annotator_1_emotions,
       coalesce(said[2], '') AS annotator_2_emotions, coalesce(said[3], '') AS annotator_3_emotions
FROM ({FIRST_VALUES}) JOIN ({_ORDERED_ANNOTATIONS}) USING (comment_id) WHERE {_IS_HELD_OUT}"""

_PREDICTION_JOINS = "\n".join(
    f"JOIN (SELECT DISTINCT k, comment_id, cluster AS pred_{model} FROM model_predictions"
    f" WHERE model = '{model}') USING (k, comment_id)"
    for model in MODELS
)

INFERENCE_VIEW = f"""
SELECT k, comment_id, subreddit, cluster, {", ".join(FEATURES)}, text,
       comment_id || ' — ' || {snippet("text")} AS label,
       annotator_1_emotions, annotator_2_emotions, annotator_3_emotions,
       annotator_1_emotions = annotator_2_emotions
           AND annotator_2_emotions = annotator_3_emotions AS all_agree,
       {", ".join(f"pred_{model}" for model in MODELS)},
       {", ".join(f"pred_{model} = cluster AS correct_{model}" for model in MODELS)}
FROM (SELECT *, unnest([3, 4]) AS k FROM ({COMMENT_FEATURES}))
LEFT JOIN community_clusters USING (k, subreddit)
JOIN (SELECT * EXCLUDE (subreddit) FROM ({HOLDOUT_TEXT_LOOKUP})) USING (comment_id)
{_PREDICTION_JOINS}"""

INSPECT_COMMENTS = f"""
SELECT k, comment_id, subreddit, unnest({list(MODELS)}) AS model, text,
       annotator_1_emotions, annotator_2_emotions, annotator_3_emotions,
       emotional_entropy, valence_mixing, multi_label_count, annotator_disagreement_score, cluster,
       unnest([{", ".join(f"pred_{model}" for model in MODELS)}]) AS predicted,
       unnest([{", ".join(f"correct_{model}" for model in MODELS)}]) AS correct
FROM ({INFERENCE_VIEW})
WHERE comment_id IN (SELECT DISTINCT comment_id FROM holdout_labels ORDER BY comment_id LIMIT 25)"""

RATER_RELIABILITY = f"""
WITH latest AS (
    SELECT * FROM annotations WHERE id IS NOT NULL AND rater_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, rater_id ORDER BY seq DESC) = 1),
flags AS (SELECT id, unnest({list(EMOTIONS)}) AS emotion, unnest([{", ".join(EMOTIONS)}]) AS flag FROM latest),
units AS (SELECT id, emotion, count(*) AS m, count(*) FILTER (flag = 1) AS v FROM flags GROUP BY ALL HAVING m >= 2),
places AS (SELECT id, subreddit FROM annotations UNION SELECT id, NULL FROM annotations),
totals AS (
    SELECT subreddit, emotion, count(*) AS comments, sum(m)::BIGINT AS verdicts, sum(v)::BIGINT AS votes,
           1 - (verdicts - 1) * sum(v * (m - v) / (m - 1)) / nullif(votes * (verdicts - votes), 0) AS alpha
    FROM units JOIN places USING (id) GROUP BY subreddit, emotion)
SELECT * REPLACE (CASE WHEN abs(alpha) <= 1e-12 THEN 0 ELSE alpha END AS alpha) FROM totals"""
