"""Builders for small test input tables. All names, texts and documents are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dissensus.defaults import METRICS, MODELS
from dissensus.sources.schemas import INPUT_SCHEMAS
from dissensus.taxonomy import DEFAULT_TAXONOMY, EMOTIONS

START_TIME = datetime(2025, 3, 1)

# Values that often fail to round-trip through text formats.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    "null",
    "nan",
    "\\N",
    '"',
    '""',
    'say "hi", then',
    "ends with \\",
    '\\"',
    "a\rb",
    "a\r\nb",
    "a\nb",
    "\n",
    "ends with\r",
    "  padded  ",
    "\t",
    "#hash",
    "a\0b",
    "\N{BYTE ORDER MARK}marked",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}em\N{IDEOGRAPHIC SPACE}wide",
    "zero\N{ZERO WIDTH SPACE}width",
    "sep\x1cara\x85tors\N{LINE SEPARATOR}",
    "e\N{COMBINING ACUTE ACCENT}",
    "😀" * 80,
    "😀" * 81,
    "word " * 700,
)
EDGE_CASE_NAMES = (
    "Zed",
    "zed",
    "zed ",
    "9lives",
    "_under",
    "Café",
    "two\nlines",
    "",
    'a,"b"',
    "～",
    "😀",
    "NA",
)

# A mix of valid, deliberately truncated and wrongly structured JSON lists and documents.
SERIALIZED_LISTS = (
    "[2, 0, 1]",
    "[2,0,1]",
    " [ 1 ,\n-1,\t1 ] ",
    "[2147483647, -2147483648, 0]",
    "[]",
    "[1, 2]",
    "[1, 2, 3, 4]",
    None,
    "",
    "[1, 2,",
    "[1, 2, 3,]",
    "[1, null, 3]",
    "[1, 2.0, 3]",
    '[1, "2", 3]',
    "[1, 2147483648, 3]",
    "[1, 02, 3]",
    "[1, 2, 3] extra",
    "[1, 2, 3][4]",
    "[[1], 2, 3]",
    "7",
    "null",
)
METRIC_BODIES = (
    '{"random_forest": {"test": {"accuracy": 0.4105, "macro_f1": 1, "macro_recall": 5e-4}}}',
    '{"random_forest": {"cv": {"accuracy_mean": 0.0625, "accuracy_std": 1.0005, "macro_f1_mean": 0.2}}}',
    '{"k_NEAREST  two": {"test": {"accuracy": 0.5, "Accuracy": 0.7}, "other": {"loss": -2.5}}}',
    '{"a": {"test": {"accuracy": 0.1, "accuracy": 0.2}}, "b": {"test": {"f": 1}}, "b": {"cv": {"g": 2}}}',
    '{"a": {"test": {"accuracy": 0.1, "accuracy": null, "macro_f1": 0.3}, "cv": null}, "b": null}',
    '{"a": 3, "a": {"test": {"accuracy": 0.5}}}',
    '{"a": {"test": {"accuracy": "x", "accuracy": 0.30000000000000004}}, "$\\"\\u00e9": {"cv": [], "cv": {"": 1}}}',
    '{"a": 3, "a": {"test": {"accuracy": "0.5"}}}',
    '{"a": {"test": {"accuracy": 0.5}}, "b": "{}"}',
    '{"a": 3, "a": {"test": {"accuracy": 0.5}}} trailing',
    '{"a": {"test": {"accuracy": 0.1}}, "b": {"test": {"accur',
    '{"a": {"test": {"accuracy": 0.1}}} trailing',
    '{"a": {"test": {"accuracy": 0.1, "macro_f1": "0.2"}}}',
    '{"a": {"test": {"accuracy": 0.1, "macro_f1": true}}}',
    '{"a": {"test": {"accuracy": 0.1}}, "b": 3}',
    '{"a": {"test": {"accuracy": {"value": 0.1}}}}',
    '[{"a": {"test": {"accuracy": 0.1}}}]',
    "{'a': {'test': {'accuracy': 0.1}}}",
    "{}",
    "null",
    "",
    None,
)


def verdict(comment: str | None, *labels: str, **columns) -> dict:
    """Build an annotation row with the given labels set to 1. Keyword arguments set or override columns."""
    flags = {name: int(name in labels) for name in DEFAULT_TAXONOMY.labels}
    defaults = {
        "text": "some text",
        "subreddit": "place",
        "created_utc": START_TIME,
        "example_very_unclear": False,
    }
    return {"id": comment, **defaults, **flags, **columns}


def assign_annotation_ids(rows: Iterable[dict]) -> list[dict]:
    """Assign each annotation a sequential `seq` and `rater_id`, preserving any existing values."""
    return [{"seq": index, "rater_id": index, **row} for index, row in enumerate(rows)]


def make_arrow_table(table_name: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    schema = INPUT_SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def annotations(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, "annotations", assign_annotation_ids(rows))


def write_tables(output_dir: Path, **tables: Sequence) -> str:
    """Write every input table to `output_dir` as Parquet. Tables not provided are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def _make_edge_case_annotations(
    rng: random.Random, comment_ids: Sequence[str]
) -> list[dict]:
    def maybe_replace(value, *alternatives):
        return value if rng.random() < 0.9 else rng.choice(alternatives)

    rows = []
    for index, comment_id in enumerate(comment_ids):
        subreddit = EDGE_CASE_NAMES[index % len(EDGE_CASE_NAMES)]
        text = EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)]
        created_utc = START_TIME + timedelta(hours=rng.randrange(100))
        candidate_labels = rng.sample(DEFAULT_TAXONOMY.labels, 1 + index % 4)
        for _ in range(rng.choice([1, 2, 3, 3, 3, 5])):
            row = verdict(
                maybe_replace(comment_id, comment_id, None),
                *rng.choices(candidate_labels, k=2),
                subreddit=maybe_replace(subreddit, None, "zed"),
                text=maybe_replace(text, None, "edited"),
                created_utc=maybe_replace(created_utc, None, START_TIME),
                rater_id=maybe_replace(rng.randrange(6), None),
                example_very_unclear=maybe_replace(False, True, None),
            )
            row[candidate_labels[0]] = maybe_replace(
                row[candidate_labels[0]], None, 2, -1
            )
            rows.append(row)
    rows += [
        verdict("everything", *EMOTIONS, subreddit="lone"),
        verdict("twin 1", "joy", subreddit="twin 1", rater_id=None),
        verdict("twin 2", "joy", subreddit="twin 2"),
        verdict("nowhere", "fear", subreddit=None),
        verdict(None, "neutral", subreddit="nameless"),
        dict.fromkeys(verdict(None)),
    ]
    rng.shuffle(rows)
    rows = assign_annotation_ids(rows)
    rows += rng.sample(rows, 25) + rows[:1]
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list]:
    """Build rows for every input table, covering nulls, duplicates, gaps, ties and special characters."""
    rng = random.Random(7)
    comment_ids = ["", "a", "A", "a ", *(f"c{index}" for index in range(140))]
    communities = [*EDGE_CASE_NAMES, "lone", "twin 1", "twin 2", "nameless", "gone"]
    clusters = [
        (name, k, rng.randrange(k))
        for k in (3, 4, 5, 7, 8)
        for name in communities
        if rng.random() < 0.85
    ]
    clusters += [
        ("gone", 9, 3),
        ("Zed", 11, 5),
        ("zed", 11, 5),
        ("Zed", 12, 0),
        ("zed", 12, 9),
    ]
    clusters += [("twin 1", 13, 4), ("twin 2", 13, 2), ("Zed", 13, 7), ("zed", 13, 7)]
    candidate_ids = [*comment_ids, "nowhere", "unknown"]
    holdout = [
        (comment_id, k, rng.randrange(k))
        for k in (3, 4, 5)
        for comment_id in rng.sample(candidate_ids, 40)
    ]
    predictions = [
        (comment_id, k, model, rng.randrange(1 if model == MODELS[0] else 0, k + 1))
        for comment_id, k, _ in [*holdout, ("untested", 3, 0), ("untested", 6, 0)]
        for model in (*MODELS, "007", "", "a/b=c d")
        if rng.random() < 0.95
    ]
    folds = [
        (comment_id, k, 1 if k == 5 else rng.randint(1, 5), rng.randrange(k))
        + tuple(rng.choice([None, *range(k)]) for _ in MODELS[1:])
        + (None if k == 4 else 0,)
        for k in (3, 4, 5)
        for comment_id in rng.sample(candidate_ids, 110)
    ]
    scores = {
        "test": dict.fromkeys(METRICS, 0.25),
        "cv": {f"{name}_mean": 0.5 for name in METRICS},
    }
    bodies = [*METRIC_BODIES, json.dumps(dict.fromkeys(MODELS, scores), indent=2)]
    return {
        "annotations": _make_edge_case_annotations(rng, comment_ids),
        "community_clusters": clusters,
        "holdout_labels": holdout,
        "model_predictions": predictions + rng.sample(predictions, 30),
        "fold_predictions": folds,
        "metric_reports": [
            (run, k, body) for run, body in enumerate(bodies) for k in (0, 3)
        ],
        "sweep_members": [
            (1, "b"),
            (1, "B"),
            (1, "a"),
            *((2, name) for name in EDGE_CASE_NAMES),
            (4, "unlisted"),
        ],
        "sweep_lists": [
            *(
                (run, k, text)
                for run in (1, 3)
                for k, text in enumerate(SERIALIZED_LISTS)
            ),
            (2, 2, str(list(range(len(EDGE_CASE_NAMES))))),
        ],
    }
