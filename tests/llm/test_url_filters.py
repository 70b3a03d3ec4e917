"""Tests that URL rules match a Python reference and link scores match exact PageRank. All hosts are fictional."""

import random
import re

import numpy as np
import pytest

from dissensus.llm import queries, url_filters
from dissensus.llm.url_filters import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    Rule,
    classify_urls,
    propagate,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def match_url_rule(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def assert_follows_rules(result_df, pages) -> None:
    actual = [
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in result_df.collect()
    ]
    assert_rows_equal(
        actual, [(page_id, *match_url_rule(url)) for page_id, url, _ in pages]
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://planet/",
            "http://x.net?a=/en/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/A?b#c",
            "http://example.net/EN/",
            "http://example.net/en",
        ),
        *(
            "http://É.example.com/de/é",
            "http://example.com:80/de/",
            "http://a.org/fr/#x",
            "a://b/c://d.net/",
        ),
        *("http://badexample.net/en/", "x://a\n.net/\nb"),
        *(
            "http://example.net/en/",
            "http://example.net/en/",
            f"http://a.org/fr/{'x' * 100_000}",
        ),
    ]
    pages = [
        (n % 18 or None, url, None if n % 2 else f"<a {'x' * 100_000}")
        for n, url in enumerate(urls)
    ]
    result_df = classify_urls(
        with_conflicting_columns(documents(spark, pages, PAGE_SCHEMA)),
        queries.URL_RULES,
    )
    assert_follows_rules(result_df, pages)
    assert {row.verdict for row in result_df.filter("host = ''").collect()} == {ALLOW}
    assert_columns_preserved(
        result_df, ["host", "path", "rule", "verdict", "trust", "distrust"]
    )


def test_scores_match_exact_pagerank(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(url_filters, "_EDGES_PER_PART", 4)
    rng, n_hosts = random.Random(3), 30
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(60)} | {
        (0, n) for n in range(1, 20)
    }
    edges |= {(n, 1) for n in range(10, 30)}
    seeds = [
        (ALLOW, "0", 1.0),
        (ALLOW, "5", 0.5),
        (BLOCK, "1", 1.0),
        (BLOCK, "5", 0.25),
    ]
    scores = propagate(
        documents(
            spark,
            [(str(host), str(target)) for host, target in edges],
            "host string, target string",
        ),
        documents(spark, seeds, "kind string, host string, mass double"),
        PropagationSettings(damping=0.3, tolerance=1e-5),
    ).collect()

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for kind, column, oriented_adjacency in (
        (ALLOW, "trust", adjacency),
        (BLOCK, "distrust", adjacency.T),
    ):
        seed_vector = [
            sum(mass for *seed, mass in seeds if seed == [kind, str(host)])
            for host in range(n_hosts)
        ]
        transition_matrix = oriented_adjacency / np.maximum(
            oriented_adjacency.sum(axis=1, keepdims=True), 1
        )
        actual = {int(row.host): row[column] for row in scores}
        expected = np.linalg.solve(
            np.eye(n_hosts) - 0.3 * transition_matrix.T, seed_vector
        )
        assert [actual.get(host, 0) for host in range(n_hosts)] == pytest.approx(
            expected, abs=1e-4
        )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    html_by_host = {
        "trusted.test": '<a href="https://reviewer.test/">a review</a>',
        "reviewer.test": "<a class=x href='//Casino-Win.test/play'>avoid this</a>",
        "farm.test": '<A HREF=http://bad.test>1</A> <a href="http://bad.test/2">2</a> <a href="//farm.test/">3</a>',
        "feeder.test": '<a href="https://farm.test/">more</a>',
        "tout.test": '<a href="https://casino-win.test/">1</a> <a href="https://casino.test/">2</a>',
        "bad.test": '<a href="https://victim.test/">we like them</a>',
        "victim.test": '<a href="/bad.test">own page</a> <img src="http://bad.test/"> <a data-href="//bad.test">',
        "casinos-history.test": "",
    }
    pages_df = documents(
        spark,
        [
            (n, f"https://{host}/", html)
            for n, (host, html) in enumerate(html_by_host.items())
        ],
        PAGE_SCHEMA,
    )
    actual = classify_urls(
        pages_df, [Rule(ALLOW, "trusted.test"), Rule(BLOCK, "bad.test")], ["casino"]
    ).collect()
    assert {row.host for row in actual if row.verdict == BLOCK} == {
        "bad.test",
        "farm.test",
        "feeder.test",
        "tout.test",
    }


def test_distrust_propagates_to_hub_regardless_of_link_farm_size(spark):
    sizes = (800, 900, 5000)
    edges = [(f"hub{size}", f"farm{size}-{n}") for size in sizes for n in range(size)]
    edges += [(f"farm{size}-{n}", f"bad{size}") for size in sizes for n in range(size)]
    seeds_df = documents(
        spark,
        [(BLOCK, f"bad{size}", 1.0) for size in sizes],
        "kind string, host string, mass double",
    )
    scores_df = propagate(
        documents(spark, edges, "host string, target string"), seeds_df
    )
    assert_rows_equal(
        scores_df.filter("host LIKE 'hub%'"),
        [(f"hub{size}", 0.0, 0.7225) for size in sizes],
    )


def test_query_verdicts_match_exact_pagerank_on_large_graph(spark, tmp_path):
    rng, n_hosts = random.Random(4), 2500
    tlds = ["net", "org", *["test"] * 10] * 100 + ["test"] * (n_hosts - 1200)
    hosts = [f"h{n}.{tld}" for n, tld in enumerate(tlds)]
    edges = {tuple(rng.sample(range(1, 1200), 2)) for _ in range(1300)}
    edges |= {edge for n in range(1201, n_hosts) for edge in ((1200, n), (n, 0))}
    anchors = [(host, f'<a href="https://{hosts[target]}/">') for host, target in edges]
    host_html_pairs = [*anchors, *((n, "") for n in range(n_hosts))]
    pages = [
        (n, f"https://{hosts[host]}/fr/", html)
        for n, (host, html) in enumerate(host_html_pairs)
    ]
    documents(spark, pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    def solve_pagerank(adjacency: np.ndarray, seed_suffix: str) -> np.ndarray:
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        return np.linalg.solve(
            np.eye(n_hosts) - 0.85 * transition_matrix.T,
            [host.endswith(seed_suffix) for host in hosts],
        )

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    trust = solve_pagerank(adjacency, ".org")
    distrust = solve_pagerank(adjacency.T, ".net")
    actual = {
        row.host: row for row in queries.url_verdicts(spark, str(tmp_path)).collect()
    }
    errors = np.array(
        [(actual[host].trust, actual[host].distrust) for host in hosts]
    ).T - [trust, distrust]
    assert np.abs(errors).sum() <= 1e-3
    blocked_hosts = {
        hosts[n] for n in np.flatnonzero((distrust >= 0.5) & (distrust > trust + 1e-9))
    }
    unmatched_hosts = [host for host in hosts if host.endswith(".test")]
    assert [actual[host].verdict for host in unmatched_hosts] == [
        BLOCK if host in blocked_hosts else ALLOW for host in unmatched_hosts
    ]
    assert (
        hosts[1200] in blocked_hosts
        and len(blocked_hosts.intersection(unmatched_hosts)) > 30
    )


def test_rejects_non_convergent_damping_factor():
    with pytest.raises(ValueError, match="damping"):
        PropagationSettings(damping=1)


def test_empty_table(spark):
    assert classify_urls(documents(spark, [], PAGE_SCHEMA), []).count() == 0


def test_query_follows_rules_on_sample_data(spark, medium_data):
    assert_follows_rules(
        queries.url_verdicts(spark, medium_data),
        queries.read(spark, medium_data, "pages").collect(),
    )
