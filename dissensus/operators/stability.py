"""Split-half cluster stability: check whether disjoint halves of each community's comments give the same clusters."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import SEED
from dissensus.operators import kmeans, points
from dissensus.operators.communities import community_vectors
from dissensus.operators.ranking import add_row_numbers
from dissensus.session import collect_summary, run_concurrently, create_small_dataframe
from dissensus.sources.scratch import materialize

# Maps (cluster in half A, cluster in half B) to the number of communities assigned to both.
ContingencyTable = Mapping[tuple[int, int], int]


def split_into_halves(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each community's comments into two halves, alternating in id order. Drop single-comment communities.

    Row numbers for a large community are computed in slices, so no task sorts all its comments.
    """
    numbered = add_row_numbers(
        features.filter(F.col("subreddit").isNotNull()), ["subreddit"], ["comment_id"]
    )
    halves = materialize(
        numbered.filter("group_size > 1").select(
            *features.columns, F.expr("position % 2 AS half")
        )
    )
    return halves.filter("half = 0").drop("half"), halves.filter("half = 1").drop(
        "half"
    )


def _cluster_half(half: DataFrame, ks: Sequence[int], seed: int) -> DataFrame:
    vectors = materialize(community_vectors(half))
    scaled = points.with_scaled_vector(points.assemble_raw_vectors(vectors))
    fits = kmeans.fit_kmeans(scaled, ks, kmeans.KMeansSettings(seed=seed), surplus=1)
    return (
        kmeans.assign(scaled, fits)
        .join(vectors, "subreddit")
        .select("subreddit", "comment_count", "clusters")
    )


def cluster_halves(
    features: DataFrame, ks: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Aggregate, standardise and cluster each half independently. Keep the ks with enough distinct points in both."""
    a, b = run_concurrently(
        features.sparkSession,
        [
            partial(_cluster_half, half, ks, seed)
            for half in split_into_halves(features)
        ],
    )
    joined = a.join(b.toDF("subreddit", "other_count", "other_clusters"), "subreddit")
    paired = points.explode_memberships(joined).select(
        "k",
        "subreddit",
        F.expr("comment_count + other_count AS comments"),
        F.col("cluster").alias("cluster_a"),
        F.try_element_at("other_clusters", "k").alias("cluster_b"),
    )
    return paired.dropna(subset="cluster_b")


def _compute_marginals(contingency: ContingencyTable) -> tuple[Counter, Counter]:
    sizes_a, sizes_b = Counter(), Counter()
    for (a, b), count in contingency.items():
        sizes_a[a] += count
        sizes_b[b] += count
    return sizes_a, sizes_b


def adjusted_rand(contingency: ContingencyTable) -> float:
    """Return the adjusted Rand index: 1 for identical clusterings and about 0 for independent ones.

    Pair counts use arbitrary-precision integers, so they cannot overflow.
    """
    pairs_both, pairs_a, pairs_b = (
        sum(comb(size, 2) for size in sizes.values())
        for sizes in (contingency, *_compute_marginals(contingency))
    )
    total_pairs = comb(sum(contingency.values()), 2)
    denominator = (pairs_a + pairs_b) * total_pairs - 2 * pairs_a * pairs_b
    return (
        2 * (pairs_both * total_pairs - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )


def compute_cluster_agreement(paired: DataFrame) -> DataFrame:
    """Return a small DataFrame with `jaccard` per k and overlapping cluster pair, plus that k's `adjusted_rand`."""
    contingency_by_k: dict[int, dict] = defaultdict(dict)
    for k, a, b, count in collect_summary(
        paired.groupBy("k", "cluster_a", "cluster_b").count(), "pairs of clusters"
    ):
        contingency_by_k[k][a, b] = count
    rows = []
    for k, contingency in contingency_by_k.items():
        (sizes_a, sizes_b), ari = _compute_marginals(contingency), adjusted_rand(
            contingency
        )
        rows += [
            (k, a, b, count / (sizes_a[a] + sizes_b[b] - count), ari)
            for (a, b), count in contingency.items()
        ]
    schema = "k int, cluster_a int, cluster_b int, jaccard double, adjusted_rand double"
    return create_small_dataframe(paired.sparkSession, rows, schema)
