"""DuckDB SQL for the profiling queries."""

from collections.abc import Sequence

from dissensus.operators.profile import COMMENT_MEASURES, LENGTH_COLUMNS
from dissensus.queries.comments_sql import (
    ANNOTATION_EMOTIONS_EXPR,
    features_by_comment_sql,
)
from dissensus.sources.schemas import build_annotation_schema
from dissensus.taxonomy import DEFAULT_TAXONOMY

_COLUMNS = build_annotation_schema().names
_LABELS = DEFAULT_TAXONOMY.labels


def _describe_sql(source: str, columns: Sequence[str]) -> str:
    summaries = (
        f"""SELECT '{name}' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
                   min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
                   quantile_cont(x, 0.75) AS p75, max(x) AS max_value
            FROM (SELECT {name}::DOUBLE AS x FROM measures)"""
        for name in columns
    )
    return f"WITH measures AS ({source}) {' UNION ALL '.join(summaries)}"


def _histogram_sql(values_sql: str, num_bins: int) -> str:
    return f"""
    WITH numbers(x) AS ({values_sql}),
    edges AS (SELECT min(x) - 0.5 * (min(x) = max(x))::INT AS low, greatest(max(x) - min(x), 1) AS width,
                     unnest(range({num_bins}))::INT AS bin
              FROM numbers HAVING count(x) > 0)
    SELECT bin, low + bin * width / {num_bins} AS lower_edge, low + (bin + 1) * width / {num_bins} AS upper_edge,
           count(x) AS row_count
    FROM edges LEFT JOIN numbers
      ON (x - low) * {num_bins} >= bin * width AND ((x - low) * {num_bins} < (bin + 1) * width OR bin = {num_bins - 1})
    GROUP BY bin, low, width"""


INGEST_ANNOTATIONS = f"""
SELECT seq, id AS comment_id, subreddit, rater_id, text,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN subreddit IS NULL THEN 'no_subreddit'
            WHEN {" OR ".join(f"coalesce({name}, -1) NOT IN (0, 1)" for name in _LABELS)} THEN 'bad_flag'
            WHEN example_very_unclear IS NULL THEN 'no_unclear_mark' END AS problem
FROM annotations"""

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
               (count(*) - count({name})) / nullif(count(*), 0) AS null_share FROM annotations"""
    for name in _COLUMNS
)

ANNOTATION_PROFILE = f"""
SELECT count(*) AS row_count, {len(_COLUMNS)} AS column_count, count(DISTINCT id) AS comments,
       count(DISTINCT subreddit) AS communities, count(DISTINCT rater_id) AS raters,
       count(DISTINCT text) AS texts, count(*) - count(DISTINCT seq) AS repeated_rows,
       (SELECT sum(null_count)::BIGINT FROM ({NULL_COUNTS})) AS null_cells,
       NOT EXISTS (SELECT 1 FROM annotations WHERE id IS NOT NULL AND rater_id IS NOT NULL
                   GROUP BY id, rater_id HAVING count(*) > 1) AS comment_rater_unique,
       100 * avg(example_very_unclear::INT) AS unclear_percent
FROM annotations"""

TEXT_LENGTHS = r"""
SELECT seq, id AS comment_id, length(text)::INT AS char_len,
       len(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INT AS word_len
FROM annotations"""

DESCRIBE_TEXT_LENGTHS = _describe_sql(TEXT_LENGTHS, LENGTH_COLUMNS)

_RATERS = """
SELECT id AS comment_id, count(DISTINCT rater_id) AS raters FROM annotations WHERE id IS NOT NULL GROUP BY id"""

DESCRIBE_COMMENT_MEASURES = _describe_sql(
    f"SELECT * FROM ({features_by_comment_sql()}) JOIN ({_RATERS}) USING (comment_id)",
    COMMENT_MEASURES,
)

WORD_COUNT_HISTOGRAM = _histogram_sql(f"SELECT word_len FROM ({TEXT_LENGTHS})", 50)

LABEL_COUNT_HISTOGRAM = _histogram_sql(
    f"SELECT len({ANNOTATION_EMOTIONS_EXPR}) FROM annotations", 10
)

REPEATED_TEXTS = """
SELECT text, count(*) AS row_count, count(DISTINCT id) AS comments
FROM annotations WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1"""

LABEL_FREQUENCY = " UNION ALL ".join(
    f"""SELECT '{name}' AS label, count(*) FILTER ({name} = 1) AS votes,
               count(*) FILTER ({name} = 1) / nullif(count(*), 0) AS share FROM annotations"""
    for name in _LABELS
)

LABELS_PER_ANNOTATION = f"""
SELECT len({ANNOTATION_EMOTIONS_EXPR})::INT AS label_count, count(*) AS row_count FROM annotations GROUP BY 1"""

RATERS_PER_COMMENT = (
    f"SELECT raters, count(*) AS comments FROM ({_RATERS}) GROUP BY raters"
)

UNCLEAR_RATE = """
SELECT mark, count(seq) AS row_count,
       CASE WHEN mark <> 'missing'
            THEN 100 * count(seq) / (SELECT nullif(count(example_very_unclear), 0) FROM annotations)
       END AS percent
FROM (VALUES ('true'), ('false'), ('missing')) marks(mark)
LEFT JOIN annotations ON mark = coalesce(example_very_unclear::VARCHAR, 'missing')
GROUP BY mark"""

ANNOTATION_PREVIEW = """
SELECT (row_number() OVER (ORDER BY seq))::INT AS position, seq, id AS comment_id, subreddit, rater_id,
       text, example_very_unclear
FROM annotations QUALIFY position <= 5"""

TOP_COMMUNITIES = """
SELECT (row_number() OVER (ORDER BY count(DISTINCT id) DESC, subreddit))::INT AS rank, subreddit,
       count(DISTINCT id) AS comments
FROM annotations WHERE id IS NOT NULL AND subreddit IS NOT NULL GROUP BY subreddit QUALIFY rank <= 15"""

TOP_EMOTIONS = f"""
SELECT (row_number() OVER (ORDER BY votes DESC, label))::INT AS rank, label AS emotion, votes
FROM ({LABEL_FREQUENCY}) WHERE label <> 'neutral' QUALIFY rank <= 10"""
