"""Mine the top collocations per language using best-first branch and bound.

A phrase's score is its minimum Dice coefficient over all split points. Any extension of a prefix P is no more
frequent than P, and the suffix after its first word w is at least as frequent as the extension. The split after w
thus bounds its score by 2 f(P) / (f(w) + f(P)). The bound never rises as a prefix grows and needs only prefix counts.

Single words have the highest possible bound, so the search starts from all bigrams. Each subsequent pass over the
corpus expands the best frontier nodes: it counts right extensions of the prefixes with the highest bounds and left
extensions of the phrases with the highest scores, since an extension on either side may subsume them. A language
has converged once no open node can match or exceed the lowest score in its top-k list.
"""

import itertools
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dissensus.llm.key_filter import KeyFilter
from dissensus.llm.phrase_counts import TextSegments, count_phrases, phrase_keys
from dissensus.operators.joins import can_broadcast, lookup_join, with_group_aggregates
from dissensus.session import run_concurrently
from dissensus.sources.scratch import IterationStore, materialize_narrow

log = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts occur nowhere else.
FULL_SCORE = 1_000_000

_NODE = ["lang", "phrase"]
_TIE_SALTS = 1024
_LEVEL_BITS = 5
_KEYS_PER_CELL = 4


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for mining each language's `top` phrases of 2 to `max_words` words with at least `min_count` uses.

    A candidate is subsumed (`absorbed`) by a longer one that contains it and covers at least `absorbing_percent` of
    its occurrences. Each pass multiplies the rank cutoff for frontier expansion by `widening`, which affects only
    the number and size of the passes.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    absorbing_percent: int = 80
    widening: int = 2

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.max_words - 1, self.widening) < 1:
            raise ValueError(
                "top, min_count and widening must be at least 1, and max_words at least 2"
            )


def dice_score(joint_count: str, left_count: str, right_count: str) -> Column:
    """Return a split's scaled Dice coefficient, rounded down. Decimal arithmetic avoids 64-bit overflow."""
    return F.expr(
        f"CAST({joint_count} AS DECIMAL(19)) * {2 * FULL_SCORE} DIV (CAST({left_count} AS DECIMAL(19)) + {right_count})"
    )


def _init_nodes(phrase_counts: DataFrame) -> DataFrame:
    """Initialize search nodes with their number of `words`, null scores, and all state flags set to false."""
    num_words = F.when(F.col("phrase") == "", 0).otherwise(
        F.size(F.split("phrase", " "))
    )
    null_metrics = dict.fromkeys(
        ("score", "left_uses", "right_uses", "bound"), F.lit(None).cast("long")
    )
    initial_flags = dict.fromkeys(("grown", "vetted", "absorbed"), F.lit(False))
    return phrase_counts.withColumns(
        {"words": num_words, **null_metrics, **initial_flags}
    )


def _with_scores(nodes: DataFrame) -> DataFrame:
    """Score the unscored phrases whose parts all have counts. A left extension may be deferred to a later pass."""
    splits = nodes.filter("words > 1 AND score IS NULL").selectExpr(
        "*", "explode(sequence(1, words - 1)) AS cut"
    )
    parts_expr = "stack(2, true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - words))"
    split_parts = splits.selectExpr(
        *_NODE, "uses", "cut", f"{parts_expr} AS (is_left, part)"
    )
    known_counts = nodes.selectExpr("lang", "phrase AS part", "uses AS known")
    with_counts = with_group_aggregates(
        split_parts.unionByName(known_counts, allowMissingColumns=True),
        ["lang", "part"],
        F.max("known").alias("part_uses"),
        F.count("phrase").alias("askers"),
        spread_by="phrase",
        having=F.col("askers") > 0,
    )
    part_counts = with_counts.filter("phrase IS NOT NULL").repartition(*_NODE)
    split_counts = part_counts.groupBy(*_NODE, "uses", "cut").agg(
        F.expr("max(IF(is_left, part_uses, NULL)) AS left_uses"),
        F.expr("max(IF(is_left, NULL, part_uses)) AS right_uses"),
    )
    scored_split = F.struct(
        dice_score("uses", "left_uses", "right_uses").alias("score"),
        "cut",
        "left_uses",
        "right_uses",
    )
    # A split with a missing part count has a null score, which sorts first.
    scores = split_counts.groupBy(*_NODE).agg(
        F.min(scored_split).alias("weakest"),
        F.min(dice_score("uses", "left_uses", "uses")).alias("new_bound"),
    )
    updates = {
        name: F.col("weakest")[name] for name in ("score", "left_uses", "right_uses")
    } | {"bound": "new_bound"}
    joined = nodes.join(
        scores.filter("weakest.score IS NOT NULL").hint("merge"), _NODE, "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in updates.items()}
    ).select(*nodes.columns)


def _join_by_language(nodes: DataFrame, languages: DataFrame) -> DataFrame:
    return lookup_join(
        nodes,
        languages,
        "lang",
        "inner",
        spread_by="phrase",
        small=can_broadcast(languages),
    )


def _compute_cutoffs(nodes: DataFrame, top: int, depth: int) -> DataFrame:
    """Compute per-language score cutoffs at ranks `top` (`needed`) and `depth` (`reach`), or 0 with too few phrases.

    Phrases that may still be subsumed are included. Scores are bucketed by rounding down to their leading bits,
    which keeps the cutoffs conservative and leaves fewer than 300 rows to rank for a language of any size.
    """
    dropped_bits = f"greatest(length(bin(score)) - {_LEVEL_BITS}, 0)"
    bucket = F.expr(
        f"shiftleft(shiftright(score, {dropped_bits}), {dropped_bits}) AS score"
    )
    histogram = (
        nodes.filter("score IS NOT NULL")
        .groupBy("lang", bucket)
        .agg(F.expr("count_if(NOT absorbed) AS phrases"))
    )
    ranks = histogram.withColumn(
        "rank",
        F.sum("phrases").over(Window.partitionBy("lang").orderBy(F.desc("score"))),
    )
    cutoff_exprs = (
        f"max(IF(rank >= {rank}, score, 0)) AS {name}"
        for name, rank in (("needed", top), ("reach", depth))
    )
    return materialize_narrow(ranks.groupBy("lang").agg(*map(F.expr, cutoff_exprs)))


def _expansion_conditions(
    limit: str, settings: CollocationSettings
) -> tuple[Column, Column]:
    """Return two predicates: unseen right extensions may reach `limit`; the phrase reaches it but may be subsumed."""
    extensible = F.col("words") < settings.max_words
    return (
        extensible & F.expr(f"NOT grown AND bound >= {limit}"),
        extensible & F.expr(f"NOT vetted AND NOT absorbed AND score >= {limit}"),
    )


def _select_frontier(
    nodes: DataFrame, cutoffs: DataFrame, settings: CollocationSettings
) -> DataFrame:
    """Select phrases in unconverged languages to extend right (`grow`) or check against left extensions (`vet`).

    A phrase's suffixes are extended with it, since they form the right-hand parts of its extensions' splits.
    """
    (may_qualify, may_be_subsumed), (extend_right, check_left) = _expansion_conditions(
        "needed", settings
    ), _expansion_conditions("reach", settings)
    active_cutoffs = (
        _join_by_language(nodes, cutoffs)
        .filter(may_qualify | may_be_subsumed)
        .select(*cutoffs.columns)
        .distinct()
    )
    flagged = _join_by_language(nodes, materialize_narrow(active_cutoffs)).withColumns(
        {"grow": extend_right, "vet": check_left}
    )
    suffixes = flagged.filter("grow OR vet").selectExpr(
        "*", "explode(sequence(IF(grow, 2, words), words)) AS kept"
    )
    candidates = suffixes.groupBy(
        "lang", F.expr("substring_index(phrase, ' ', -kept) AS phrase")
    ).agg(F.max("grow").alias("grow"), F.expr("max(vet AND kept = words) AS vet"))
    frontier = candidates.join(nodes.hint("merge"), _NODE).selectExpr(
        *_NODE, "grow AND NOT grown AS grow", "vet"
    )
    return materialize_narrow(frontier.filter("grow OR vet"))


def _build_phrase_filter(phrases: DataFrame) -> KeyFilter:
    return KeyFilter.of(materialize_narrow(phrase_keys(phrases)), "key", _KEYS_PER_CELL)


def _extensions(
    texts: DataFrame,
    frontier: DataFrame,
    pairs: KeyFilter,
    settings: CollocationSettings,
) -> DataFrame:
    """Count one-word extensions of frontier phrases where the new word and its neighbour form a bigram in `pairs`.

    A filter false positive applies to every occurrence of a phrase, so it can add phrases but counts stay exact.
    """
    filter_builders = [
        partial(_build_phrase_filter, frontier.filter(flag)) for flag in ("grow", "vet")
    ]
    right_filter, left_filter = run_concurrently(texts.sparkSession, filter_builders)

    def select_ngrams(segments: TextSegments) -> Iterator[tuple[int, np.ndarray]]:
        bigram_keys = segments.keys(2)
        for n in range(3, settings.max_words + 1):
            starts = segments.starts(n)
            keys = segments.keys(n - 1)
            right = starts[right_filter.find(keys[starts])]
            left = starts[left_filter.find(keys[starts + 1])]
            yield n, np.union1d(
                right[pairs.find(bigram_keys[right + n - 2])],
                left[pairs.find(bigram_keys[left])],
            )

    return materialize_narrow(
        _init_nodes(count_phrases(texts, select_ngrams, settings.min_count)).filter(
            "words > 0"
        )
    )


def _expand_nodes(
    nodes: DataFrame,
    frontier: DataFrame,
    extensions: DataFrame,
    settings: CollocationSettings,
) -> DataFrame:
    """Merge a pass's extensions into the nodes. Any subsumed phrase is also subsumed by a one-word extension."""
    subphrases_expr = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    subphrases = extensions.selectExpr(
        "lang", f"{subphrases_expr} AS phrase", "uses AS outer_uses"
    )
    combined = (
        nodes.unionByName(extensions)
        .unionByName(subphrases, True)
        .unionByName(frontier, True)
    )
    merged = combined.groupBy(*_NODE).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in _NODE)
    )
    is_subsumed = f"100 * CAST(outer_uses AS DECIMAL(19)) >= {settings.absorbing_percent} * CAST(uses AS DECIMAL(19))"
    flags = {"grown": "grow", "vetted": "vet", "absorbed": is_subsumed}
    updated = merged.withColumns(
        {
            name: F.expr(f"{name} OR ({condition}) IS TRUE")
            for name, condition in flags.items()
        }
    )
    return updated.filter("uses IS NOT NULL").select(*nodes.columns)


def _rank_top_phrases(nodes: DataFrame, cutoffs: DataFrame, top: int) -> DataFrame:
    """Rank each language's top non-subsumed phrases. A salted first stage avoids skew from ties at the cutoff."""
    language_stats = cutoffs.join(
        nodes.filter("words = 0").selectExpr("lang", "uses AS n_words"), "lang"
    )
    candidates = _join_by_language(nodes, materialize_narrow(language_stats)).filter(
        "score >= needed AND NOT absorbed"
    )
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(_TIE_SALTS))],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("uses"), "phrase"
        )
        candidates = candidates.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
    output_cols = "phrase", "uses", "left_uses", "right_uses", "n_words", "score"
    return candidates.select("lang", F.col("rank").cast("long"), *output_cols)


def mine_collocations(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top non-subsumed phrases per `lang`, ranked by `score`, then `uses`, then byte order.

    The output has `lang`, a 1-based `rank`, `phrase`, its count `uses`, the `left_uses` and `right_uses` at its
    lowest-scoring split (the first, on ties), the language's `n_words`, and `score`. A to Z are lowercased, words
    are delimited by spaces and tabs, and no phrase crosses a line break or any of `.,;:!?`. All counts are exact,
    use the words as written, and include overlapping occurrences.

    Null and empty texts have no words, and long texts are not truncated. A null language becomes `und`. Duplicate
    rows are each counted. Empty input returns no rows. IDs and other columns are ignored, whatever their names.
    """
    texts = documents.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.col("text").alias("text"),
    )
    initial_counts = count_phrases(
        texts,
        lambda segments: [(n, segments.starts(n)) for n in (1, 2)],
        settings.min_count,
    )
    checkpoints = IterationStore()
    nodes = checkpoints.store(_init_nodes(initial_counts))
    bigram_filter = _build_phrase_filter(nodes.filter("words = 2"))
    for iteration in itertools.count(1):
        nodes = checkpoints.store(_with_scores(nodes))
        cutoffs = _compute_cutoffs(
            nodes, settings.top, settings.top * settings.widening**iteration
        )
        frontier = _select_frontier(nodes, cutoffs, settings)
        if frontier.isEmpty():
            log.info("Settled the collocations in %d passes over the corpus", iteration)
            return _rank_top_phrases(nodes, cutoffs, settings.top)
        nodes = checkpoints.store(
            _expand_nodes(
                nodes,
                frontier,
                _extensions(texts, frontier, bigram_filter, settings),
                settings,
            )
        )
