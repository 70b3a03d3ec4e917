"""Predefined corpus queries with default settings. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.llm import quality_classifier
from dissensus.llm.collocations import mine_collocations
from dissensus.llm.decontamination import flag_contamination
from dissensus.llm.importance_resampling import score_and_sample
from dissensus.llm.jaccard_join import jaccard_join
from dissensus.llm.license_scan import scan_licenses
from dissensus.llm.license_templates import COMMON_LICENSES, Template
from dissensus.llm.line_dedup import remove_repeated_lines
from dissensus.llm.minhash_dedup import MinHashSettings, minhash_components
from dissensus.llm.mixing import SourceMix
from dissensus.llm.quality_rules import MEASURES, apply_rules
from dissensus.llm.shingles import Shingles
from dissensus.llm.substring_dedup import remove_repeated_windows
from dissensus.llm.suffix_dedup import remove_repeated_passages
from dissensus.llm.url_filters import ALLOW, BLOCK, Rule, classify_urls
from dissensus.sources.tables import Dataset

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
NEAR_COPIES = MinHashSettings(threshold=0.85, shingles=Shingles(3, fold_case=True))
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, pharmacy or advertising spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
LICENSE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(Dataset(spark, sf_dir).path(table))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard_join(read(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality labels for training and tuning, excluding the 20% holdout set."""
    return (
        read(spark, sf_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the holdout labels."""
    documents = read(spark, sf_dir, "documents")
    scored = quality_classifier.train(documents, training_labels(spark, sf_dir)).score(
        documents
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-aligned item."""
    flagged = flag_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "overlap", "last_word"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document, with weights 5, 2, 1 assigned cyclically to the sources in order."""
    return SourceMix(read(spark, sf_dir, "documents"), SOURCE_WEIGHTS).taken()


def repeated_windows_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows found in earlier documents and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_windows(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    return remove_repeated_lines(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return remove_repeated_passages(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality measures, line removal counts and pass/fail flags."""
    evaluated = apply_rules(read(spark, sf_dir, "documents"))
    return evaluated.select(
        "doc_id", *MEASURES, "base_failed", "kept", "n_removed_lines", "lost_chars"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by URL rule, falling back to its host's trust and distrust scores."""
    classified = classify_urls(
        read(spark, sf_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's `LICENSE_PHRASES` match positions and all licenses it names or quotes."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    scanned = scan_licenses(
        read(spark, sf_dir, "documents"), LICENSE_PHRASES + COMMON_LICENSES
    )
    phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(LICENSE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with phrase count `a`, part counts `l` and `r`, and word total `n`."""
    collocations = mine_collocations(read(spark, sf_dir, "documents"))
    return collocations.withColumnsRenamed(
        {"uses": "a", "left_uses": "l", "right_uses": "r", "n_words": "n"}
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, at a Jaccard threshold of 0.85 on lowercased 3-word shingles."""
    return minhash_components(read(spark, sf_dir, "documents"), NEAR_COPIES)


def benchmark_like_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by similarity to the benchmark texts and rank those selected for the 25% sample."""
    scored = score_and_sample(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
