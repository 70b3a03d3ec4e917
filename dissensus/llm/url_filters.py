"""Rule-based URL filtering with a fallback to link-based trust and distrust. Uses only built-in Spark functions.

Trust is a personalised PageRank seeded from trusted hosts (Gyongyi, Garcia-Molina and Pedersen, 2004). Distrust is
the same random walk seeded from blocked hosts on the reversed graph, so it reaches the hosts that link to them.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dissensus.llm.documents import is_broadcastable, unused_column_name
from dissensus.operators.joins import lookup_join, with_group_aggregates
from dissensus.sources.scratch import IterationStore, materialize_narrow

ALLOW, BLOCK = "allow", "block"

_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_EDGES_PER_PART = 100_000
_NODE = ["kind", "host"]
_PART = [*_NODE, "part"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for trust and distrust propagation.

    A fully trusted or blocked host starts with a score of 1. Each host propagates a `damping` fraction of the mass
    it receives. Iteration stops once the total remaining gain across all hosts is at most `tolerance`, which bounds
    each score's error regardless of graph size. A host is blocked if its distrust is at least `min_distrust` and
    exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.5

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "the walk ends only with a damping in [0, 1) and a tolerance above 0"
            )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `rule` and `verdict` of the longest rule matching `host` and `path`. Block rules win ties."""
    host, path = F.col("host"), F.col("path")
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], passthrough_col: Column
) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        passthrough_col, _lower_ascii(host).alias("host"), path.alias("path")
    )
    return parsed.withColumn("ruling", _longest_matching_rule(rules)).select(
        *parsed.columns, "ruling.*"
    )


def _summarize_hosts(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate each host's outbound links and rule verdicts in a single pass.

    Returns one row per `host` and external `target`, plus a row with a null `target` that holds the fractions
    of the host's pages that the rules allow and block.
    """
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINKED_HOST), 1
    )
    labelled = _apply_url_rules(
        pages, rules, F.transform(linked_hosts, _lower_ascii).alias("targets")
    ).filter("host != ''")
    targets = F.array_append(
        F.array_except("targets", F.array("host")), F.lit(None).cast("string")
    )
    shares = (
        F.avg(F.col("verdict").eqNullSafe(kind).cast("int")).alias(kind)
        for kind in (ALLOW, BLOCK)
    )
    return (
        labelled.select("host", "verdict", F.explode(targets).alias("target"))
        .groupBy("host", "target")
        .agg(*shares)
    )


def _seed_scores(summary: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Compute the initial `mass` per host and `kind`: the fraction of the host's pages with that rule verdict.

    Hosts with a blocked word in their name get a block mass of 1.
    """
    rule_seeds = summary.filter("target IS NULL").unpivot(
        "host", [ALLOW, BLOCK], "kind", "mass"
    )
    has_keyword = F.col("host").rlike(
        f"(?<![a-z])(?:{'|'.join(map(re.escape, blocked_words)) or '(?!)'})(?![a-z])"
    )
    hosts = summary.select(F.coalesce("target", "host").alias("host"))
    keyword_seeds = hosts.filter(has_keyword).select("host", F.lit(BLOCK), F.lit(1.0))
    return (
        rule_seeds.union(keyword_seeds)
        .filter("mass > 0")
        .groupBy(*_NODE)
        .agg(F.max("mass").alias("mass"))
    )


def _run_random_walk(
    edges: DataFrame, seeds: DataFrame, settings: PropagationSettings
) -> DataFrame:
    """Propagate `mass` until convergence, accumulating it into a `score` per kind and host.

    The residual mass decays by at least the damping factor per iteration, so a geometric series bounds the error.
    """
    edge_parts = materialize_narrow(edges.select(*_PART).distinct())
    iteration_store = IterationStore()
    state = seeds.select(*_NODE, "mass", F.col("mass").alias("score"))
    while True:
        observation = Observation()
        state = iteration_store.store(
            state.observe(observation, F.zeroifnull(F.sum("mass")).alias("moving"))
        )
        if (
            observation.get["moving"] * settings.damping / (1 - settings.damping)
            <= settings.tolerance
        ):
            return state
        active_edges = (
            state.filter("mass > 0")
            .join(edge_parts.hint("merge"), _NODE)
            .join(edges.hint("merge"), _PART)
        )
        contrib = settings.damping * F.col("mass") / F.col("degree")
        merged = state.withColumn("mass", F.lit(0.0)).union(
            active_edges.select("kind", "target", contrib, contrib)
        )
        state = merged.groupBy(*_NODE).agg(
            *(F.sum(name).alias(name) for name in ("mass", "score"))
        )


def propagate(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` that receives either.

    `links` has distinct pairs of `host` and `target`. `seeds` has a `mass` per `host` and `kind`, allow or block.
    The edges of high-degree hosts are salted to spread their joins across tasks.
    """
    forward = links.select(F.lit(ALLOW).alias("kind"), "host", "target")
    directed = forward.union(links.select(F.lit(BLOCK), "target", "host"))
    with_degree = with_group_aggregates(
        directed, _NODE, F.count("*").alias("degree"), spread_by="target"
    )
    salt = F.pmod(F.xxhash64("target"), F.ceil(F.col("degree") / _EDGES_PER_PART))
    # Cache the edges partitioned and sorted by the join key so they are shuffled only once across all iterations.
    # Lost partitions are recomputed.
    edges = (
        with_degree.withColumn("part", salt)
        .repartition(*_PART)
        .sortWithinPartitions(*_PART)
        .persist()
    )
    try:
        state = _run_random_walk(edges, seeds, settings)
    finally:
        edges.unpersist()

    def sum_scores(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))

    return state.groupBy("host").agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` to pages with `url` and `html` columns.

    The longest matching rule sets the verdict, falling back to the host's scores if none matches. Each host is
    seeded from the rule verdicts on its pages. A host with one of the `blocked_words` in its name is also a blocked
    seed, even if it only appears as a link target. Edges come from anchors that point to another host and are
    deduplicated per host pair.

    A null URL or one without `://` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links, and long HTML is not truncated. Duplicate rows each count as a page and get a verdict. Empty
    input returns no rows. The six output columns overwrite any of the same name; all other columns are preserved.
    """
    summary = materialize_narrow(_summarize_hosts(pages, rules))
    links = summary.filter("target IS NOT NULL")
    seeds = _seed_scores(summary, blocked_words)
    scores = materialize_narrow(propagate(links, seeds, settings))

    output_cols = ("host", "path", "rule", "verdict", "trust", "distrust")
    page_col = unused_column_name(pages, "page")
    labelled = _apply_url_rules(
        pages.drop(*output_cols), rules, F.struct("*").alias(page_col)
    )
    scored = lookup_join(
        labelled,
        scores,
        "host",
        "left",
        spread_by="path",
        small=is_broadcastable(scores),
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    fallback = F.when(
        (distrust >= settings.min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "verdict": F.coalesce("verdict", fallback),
            "trust": trust,
            "distrust": distrust,
        }
    )
    return classified.select(f"{page_col}.*", *output_cols)
