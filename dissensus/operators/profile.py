"""Exploratory profiling of raw annotations. Input rows are not deduplicated."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import FEATURES
from dissensus.functions.labels import (
    emotion_masks,
    has_invalid_flag,
    mask_size,
    quoted,
)
from dissensus.functions.text import word_count
from dissensus.operators import features
from dissensus.operators.ranking import get_top_n
from dissensus.session import collect_summary, create_small_dataframe
from dissensus.taxonomy import DEFAULT_TAXONOMY, Taxonomy

LENGTH_COLUMNS = ("char_len", "word_len")
COMMENT_MEASURES = (
    *(name for name in FEATURES if name != "example_very_unclear"),
    "raters",
)
QUARTILES = (25, 50, 75)


@dataclass(frozen=True)
class CountConditions:
    """Named SQL conditions for counting rows, with output column names for the name, count and share."""

    sql: Mapping[str, str]
    headings: tuple[str, str, str]

    def counts(self) -> Column:
        """Build an aggregate expression that returns an array with one row count per condition."""
        return F.expr(
            f"array({', '.join(f'count_if({condition})' for condition in self.sql.values())})"
        )

    def tabulate(self, totals_df: DataFrame) -> DataFrame:
        """Explode a single row of `counts` and total `rows` into one row per condition."""
        name_col, count_col, share_col = self.headings
        exploded_df = totals_df.select(
            F.explode(F.map_from_arrays(F.lit(list(self.sql)), "counts")).alias(
                name_col, count_col
            ),
            "rows",
        )
        return exploded_df.select(
            name_col, count_col, F.try_divide(count_col, "rows").alias(share_col)
        )

    def of(self, df: DataFrame, rows: str = "*") -> DataFrame:
        """Count the rows matching each condition. Shares are relative to the non-null count of the column `rows`."""
        return self.tabulate(
            df.agg(self.counts().alias("counts"), F.count(rows).alias("rows"))
        )


def _build_null_conditions(columns: Sequence[str]) -> CountConditions:
    conditions = {name: f"{quoted(name)} IS NULL" for name in columns}
    return CountConditions(conditions, ("column_name", "null_count", "null_share"))


def _build_vote_conditions(labels: Sequence[str]) -> CountConditions:
    return CountConditions(
        {name: f"{quoted(name)} = 1" for name in labels}, ("label", "votes", "share")
    )


_UNCLEAR_FLAG_CONDITIONS = CountConditions(
    {
        "true": "example_very_unclear",
        "false": "NOT example_very_unclear",
        "missing": "example_very_unclear IS NULL",
    },
    ("mark", "row_count", "share"),
)


def with_validation_error(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Add a `problem` column with the first failed validation check, or null for a valid row."""
    validation_error = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("subreddit").isNull(), "no_subreddit")
        .when(has_invalid_flag(taxonomy.labels), "bad_flag")
        .when(F.col("example_very_unclear").isNull(), "no_unclear_mark")
    )
    return annotations.withColumn("problem", validation_error)


def null_counts(df: DataFrame) -> DataFrame:
    """Compute the count and share of nulls in each column."""
    return _build_null_conditions(df.columns).of(df)


def label_frequency(
    annotations: DataFrame, labels: Sequence[str] = DEFAULT_TAXONOMY.labels
) -> DataFrame:
    """Compute each label's vote count and its share of all rows."""
    return _build_vote_conditions(labels).of(annotations)


def top_emotions(
    annotations: DataFrame, n: int = 10, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return the top n emotions by vote count."""
    votes_df = label_frequency(annotations, taxonomy.emotions).select(
        F.col("label").alias("emotion"), "votes"
    )
    return get_top_n(votes_df, [F.desc("votes"), "emotion"], n)


def label_counts(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Count the emotions selected in each annotation."""
    return annotations.select(*emotion_masks(taxonomy)).select(
        mask_size("chosen", taxonomy).alias("label_count")
    )


def labels_per_annotation(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Count annotations by their number of selected emotions."""
    return (
        label_counts(annotations, taxonomy)
        .groupBy("label_count")
        .agg(F.count("*").alias("row_count"))
    )


def raters_per_comment(annotations: DataFrame) -> DataFrame:
    """Count comments by their number of distinct raters."""
    with_id_df = annotations.filter(F.col("id").isNotNull())
    rater_counts_df = with_id_df.groupBy("id").agg(
        F.count_distinct("rater_id").alias("raters")
    )
    return rater_counts_df.groupBy("raters").agg(F.count("*").alias("comments"))


def _to_percentages(rates_df: DataFrame) -> DataFrame:
    return rates_df.select(
        "mark",
        "row_count",
        F.when(F.col("mark") != "missing", 100 * F.col("share")).alias("percent"),
    )


def unclear_rate(df: DataFrame) -> DataFrame:
    """Count rows whose unclear flag is true, false or null. Percentages exclude the nulls."""
    return _to_percentages(_UNCLEAR_FLAG_CONDITIONS.of(df, rows="example_very_unclear"))


def compute_community_sizes(annotations: DataFrame) -> DataFrame:
    """Count distinct `comments` per community. The count is 0 if all of its comment IDs are null."""
    return (
        annotations.dropna(subset="subreddit")
        .groupBy("subreddit")
        .agg(F.count_distinct("id").alias("comments"))
    )


def get_largest_communities(sizes_df: DataFrame, n: int = 15) -> DataFrame:
    """Return the top n communities by comment count, given precomputed community sizes."""
    return get_top_n(
        sizes_df.filter("comments > 0"), [F.desc("comments"), "subreddit"], n
    )


def top_communities(annotations: DataFrame, n: int = 15) -> DataFrame:
    """Return the top n communities by comment count."""
    return get_largest_communities(compute_community_sizes(annotations), n)


def preview_annotations(annotations: DataFrame, n: int = 5) -> DataFrame:
    """Return the first n annotations in submission order.

    The cutoff `seq` is looked up first, so that Parquet predicate pushdown can skip nearly all of the text.
    """
    max_seq = (
        annotations.select("seq").orderBy("seq").limit(n).agg(F.max("seq")).first()[0]
    )
    preview_df = annotations.filter(F.col("seq") <= max_seq).select(
        "seq",
        F.col("id").alias("comment_id"),
        "subreddit",
        "rater_id",
        "text",
        "example_very_unclear",
    )
    return get_top_n(preview_df, ["seq"], n, rank="position")


def repeated_texts(annotations: DataFrame) -> DataFrame:
    """Return each duplicated text with its row count and distinct comment count."""
    by_text = annotations.filter(F.col("text").isNotNull()).groupBy("text")
    counts_df = by_text.agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("comments")
    )
    return counts_df.filter(F.col("row_count") > 1)


def compute_text_lengths(annotations: DataFrame) -> DataFrame:
    """Compute each annotation's text length in code points and in words."""
    return annotations.select(
        "seq",
        F.col("id").alias("comment_id"),
        F.length("text").alias("char_len"),
        word_count(F.col("text")).alias("word_len"),
    )


def compute_comment_measures(
    annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compute each comment's numeric features and distinct rater count."""
    by_rater_df = features.aggregate_annotations(
        annotations, ["comment_id", "rater_id"], taxonomy
    )
    by_comment_df = by_rater_df.groupBy("comment_id").agg(
        *features.build_merge_aggregates(), F.count("rater_id").alias("raters")
    )
    return features.with_features(by_comment_df, taxonomy).select(
        "comment_id", *COMMENT_MEASURES
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into `variable` and `value`, adding a null row each so they appear even for empty input."""
    stack_args = ", ".join(f"'{name}', DOUBLE(`{name}`)" for name in columns)
    unpivoted_df = df.select(
        F.expr(f"stack({len(columns)}, {stack_args})").alias("variable", "value")
    )
    placeholders = [(name, None) for name in columns]
    return unpivoted_df.union(
        create_small_dataframe(
            df.sparkSession, placeholders, "variable string, value double"
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each `value` per `variable`. The result is small for lengths and scores."""
    return (
        _unpivot_columns(df, columns)
        .groupBy("variable", "value")
        .agg(F.count("value").alias("count"))
    )


def describe(counts_df: DataFrame) -> DataFrame:
    """Compute each variable's count, mean, sample standard deviation, min, max and exact quartiles.

    The input is the result of `value_counts`.
    """
    value, count = F.col("value"), F.col("count")
    n = F.sum(count)
    mean = F.try_divide(F.sum(value * count), n)
    sum_squared_deviations = F.when(
        F.min(value) < F.max(value), F.sum(value * value * count) - n * mean * mean
    )
    quartiles = F.percentile(value, [percent / 100 for percent in QUARTILES], count)
    return counts_df.groupBy("variable").agg(
        n.alias("n"),
        mean.alias("mean"),
        F.when(
            n > 1, F.sqrt(F.greatest(sum_squared_deviations, F.lit(0.0)) / (n - 1))
        ).alias("std"),
        F.min(value).alias("min_value"),
        *(
            F.get(quartiles, index).alias(f"p{percent}")
            for index, percent in enumerate(QUARTILES)
        ),
        F.max(value).alias("max_value"),
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0001
) -> DataFrame:
    """Compute approximate quartiles for each column using a fixed-size sketch."""
    probabilities = [percent / 100 for percent in QUARTILES]
    estimates_df = (
        _unpivot_columns(df, columns)
        .groupBy("variable")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx(
                "value", probabilities, round(1 / relative_error)
            ).alias("estimates"),
        )
    )
    exploded_df = estimates_df.select(
        "*", F.posexplode(F.lit(list(QUARTILES))).alias("index", "percent")
    )
    return exploded_df.select(
        "variable", "percent", "n", F.get("estimates", "index").alias("estimate")
    )


def build_histogram(counts_df: DataFrame, variable: str, num_bins: int) -> DataFrame:
    """Build an equal-width histogram of an integer variable from materialised value counts.

    The bins span the minimum to the maximum, and the last bin includes its upper edge.
    If there is only one distinct value, the range extends 0.5 to either side.
    """
    counts_df = (
        counts_df.filter(F.col("variable") == variable)
        .select(F.col("value").cast("long"), "count")
        .dropna()
    )
    min_value, max_value = counts_df.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        schema = "bin int, lower_edge double, upper_edge double, row_count bigint"
        return create_small_dataframe(counts_df.sparkSession, [], schema)

    # Doubling keeps the widened range in integer arithmetic, avoiding rounding errors at bin edges.
    start, width = (
        (2 * min_value, 2 * (max_value - min_value))
        if min_value < max_value
        else (2 * min_value - 1, 2)
    )
    bin_index = F.expr(
        f"least((2 * value - {start}) * {num_bins} DIV {width}, {num_bins - 1})"
    )
    binned_df = counts_df.select(bin_index.alias("bin"), "count")
    empty_bins_df = counts_df.sparkSession.range(num_bins, numPartitions=1).select(
        "id", F.lit(0)
    )
    histogram_df = (
        binned_df.union(empty_bins_df)
        .groupBy("bin")
        .agg(F.sum("count").alias("row_count"))
    )

    def get_bin_edge(index: Column) -> Column:
        return (start + index * width / num_bins) / 2

    return histogram_df.select(
        F.col("bin").cast("int"),
        get_bin_edge(F.col("bin")).alias("lower_edge"),
        get_bin_edge(F.col("bin") + 1).alias("upper_edge"),
        "row_count",
    )


class AnnotationCounts:
    """Row-level profile counts, computed in a single scan of all columns except `text`."""

    def __init__(self, annotations: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY):
        self._spark = annotations.sparkSession
        self._columns = annotations.columns
        self._labels = taxonomy.labels
        pruned_df = annotations.drop("text")
        condition_sets = (
            _build_null_conditions(pruned_df.columns),
            _build_vote_conditions(taxonomy.labels),
            _UNCLEAR_FLAG_CONDITIONS,
        )
        grouped = pruned_df.select("*", *emotion_masks(taxonomy)).groupBy(
            mask_size("chosen", taxonomy)
        )
        count_with_rater = F.count_if(
            F.col("id").isNotNull() & F.col("rater_id").isNotNull()
        )
        groups = collect_summary(
            grouped.agg(
                F.count("*"),
                count_with_rater,
                *(conditions.counts() for conditions in condition_sets),
            ),
            "sizes",
        )

        self.by_label_count = {
            label_count: row_count for label_count, row_count, *_ in groups
        }
        self.rows, self.rows_with_rater = (
            sum(group[index] for group in groups) for index in (1, 2)
        )
        self.nulls, self.votes, self.marks = (
            sum(
                (Counter(dict(zip(conditions.sql, group[index]))) for group in groups),
                Counter(),
            )
            for index, conditions in enumerate(condition_sets, start=3)
        )

    def tables(self, null_texts: int) -> dict[str, DataFrame]:
        """Build the profile tables from the counts, keyed by the name of the equivalent standalone function."""

        def build_table(
            conditions: CountConditions, counts: Counter, rows: int = self.rows
        ) -> DataFrame:
            totals = [([counts[name] for name in conditions.sql], rows)]
            return conditions.tabulate(
                create_small_dataframe(
                    self._spark, totals, "counts array<bigint>, rows bigint"
                )
            )

        label_counts_df = create_small_dataframe(
            self._spark,
            self.by_label_count.items(),
            "label_count int, row_count bigint",
        )
        return {
            "null_counts": build_table(
                _build_null_conditions(self._columns),
                self.nulls + Counter(text=null_texts),
            ),
            "label_frequency": build_table(
                _build_vote_conditions(self._labels), self.votes
            ),
            "unclear_rate": _to_percentages(
                build_table(
                    _UNCLEAR_FLAG_CONDITIONS,
                    self.marks,
                    self.rows - self.marks["missing"],
                )
            ),
            "labels_per_annotation": label_counts_df.coalesce(1),
        }
