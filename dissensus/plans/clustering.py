"""Jobs that cluster communities, select the best k, label comments and profile clusters."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import (
    LABELLED_KS,
    PREDICTORS,
    PUBLISHED_KS,
    SEED,
    STUDY_KS,
    SWEEP_KS,
    VECTOR_COLUMNS,
)
from dissensus.operators import clusters as cluster_reports
from dissensus.operators import (
    communities,
    kmeans,
    labelling,
    points,
    silhouette,
    stability,
)
from dissensus.plans.reporting import observed, report
from dissensus.session import collect_summary, run_concurrently, create_small_dataframe
from dissensus.sources.member_lists import write_member_lists
from dissensus.sources.output import Output
from dissensus.sources.schemas import SILHOUETTE_SCORES_SCHEMA
from dissensus.sources.scratch import materialize

log = logging.getLogger(__name__)

ELBOW_PLACES = 4


def _store_vectors(vectors: DataFrame, output: Output) -> DataFrame:
    vectors, observation = observed(
        vectors, F.zeroifnull(F.sum("comment_count")).alias("comments")
    )
    stored = output.store("community_vectors", vectors)
    log.info(
        "Summarised %d comments in %d communities",
        observation.get["comments"],
        observation.get["rows"],
    )
    return stored


def community_vectors(features: DataFrame, output: Output) -> DataFrame:
    """Compute and write the 30 summary statistics of each community's comment features."""
    return _store_vectors(communities.community_vectors(features), output)


def _store_silhouette_scores(
    silhouettes: DataFrame, sample_size: int | None, output: Output
) -> DataFrame:
    """Write each k's silhouette score on unscaled vectors, flagging the best k. Return them as a small DataFrame."""
    raw_scores = silhouettes.select(
        "k",
        F.col("raw_silhouette").alias("silhouette"),
        silhouette.is_estimate(sample_size),
    )
    scores = create_small_dataframe(
        output.spark, sorted(collect_summary(raw_scores, "ks")), raw_scores.schema
    )
    best_ks = [row.k for row in silhouette.best_k(scores, "silhouette").collect()]
    scores = scores.withColumn("is_best", F.col("k").isin(best_ks)).select(
        *SILHOUETTE_SCORES_SCHEMA.names
    )
    report(log, "Silhouettes on unscaled vectors", scores, output, "silhouette_scores")
    return scores


def sweep(
    vectors: DataFrame,
    output: Output,
    ks: Sequence[int] = SWEEP_KS,
    seed: int = SEED,
    silhouette_sample: int | None = None,
    choose_k: bool = False,
) -> DataFrame:
    """Cluster community vectors for every k; write the assignments and the elbow table.

    With `choose_k`, the same pairwise pass over the communities also computes the scores from `select_labels`.
    """
    scaled = points.with_scaled_vector(
        materialize(points.assemble_raw_vectors(vectors))
    )
    fits = kmeans.fit_kmeans(scaled, ks, kmeans.KMeansSettings(seed=seed), surplus=1)
    skipped_ks = [k for k in ks if k not in fits]
    if skipped_ks:
        log.warning("Too few distinct communities for k in %s", skipped_ks)
    clustered = materialize(kmeans.assign(scaled, fits))

    def store_elbow() -> DataFrame:
        inertia = create_small_dataframe(
            output.spark,
            [(k, fit.inertia) for k, fit in fits.items()],
            "k int, inertia double",
        )
        spaces = silhouette.SPACES if choose_k else ["scaled"]
        scores = materialize(
            silhouette.compute_silhouette_scores(
                clustered, spaces, silhouette_sample, seed=seed
            )
        )
        if choose_k:
            _store_silhouette_scores(scores, silhouette_sample, output)
        elbow = scores.join(inertia, "k").select(
            "k",
            F.round("inertia", ELBOW_PLACES).alias("inertia"),
            F.round("scaled_silhouette", ELBOW_PLACES).alias("silhouette_score"),
            *([silhouette.is_estimate(silhouette_sample)] if silhouette_sample else []),
        )
        return output.csv.store("elbow", elbow.repartition(1).sortWithinPartitions("k"))

    assignments = points.explode_memberships(clustered).select(
        "subreddit", "k", "cluster"
    )
    elbow, assignments = run_concurrently(
        output.spark,
        [store_elbow, partial(output.parquet.store, "community_clusters", assignments)],
    )
    return assignments.join(F.broadcast(elbow), "k")


def store_vectors_and_sweep(
    features: DataFrame,
    output: Output,
    ks: Sequence[int] = SWEEP_KS,
    seed: int = SEED,
    silhouette_sample: int | None = None,
) -> DataFrame:
    """Write the community vectors and cluster them for every k."""
    vectors = materialize(communities.community_vectors(features))
    jobs = [
        partial(sweep, vectors, output, ks, seed, silhouette_sample),
        partial(_store_vectors, vectors, output),
    ]
    return run_concurrently(output.spark, jobs)[0]


def cluster_stability(
    features: DataFrame, output: Output, ks: Sequence[int] = SWEEP_KS, seed: int = SEED
) -> DataFrame:
    """Cluster communities independently on each half of their comments; write and report the agreement metrics."""
    paired = materialize(stability.cluster_halves(features, ks, seed))
    agreement = stability.compute_cluster_agreement(paired)
    ari_scores = agreement.select("k", "adjusted_rand").distinct()
    report(
        log,
        "Adjusted Rand index of the halves' clusterings",
        ari_scores,
        output,
        "adjusted_rand",
    )
    scored = paired.join(F.broadcast(agreement), ["k", "cluster_a", "cluster_b"])
    return output.store(
        "cluster_stability", scored.select(*paired.columns, "jaccard", "adjusted_rand")
    )


def store_labels(
    clusters: DataFrame,
    scores: DataFrame,
    output: Output,
    ks: Sequence[int] = PUBLISHED_KS,
) -> DataFrame:
    """Write the cluster labels for `ks` and for the best k in `scores`, and report cluster sizes."""
    selected = labelling.filter_by_ks(
        clusters,
        [*ks, *(row.k for row in collect_summary(scores, "ks") if row.is_best)],
    )
    labels = output.store(
        "cluster_labels", selected.select("k", "subreddit", "cluster"), ["k"]
    )
    sizes = labels.groupBy("k", "cluster").agg(F.count("*").alias("communities"))
    report(log, "Communities per cluster", sizes, output, "cluster_sizes")
    return labels.join(F.broadcast(scores.drop("is_estimate")), "k")


def select_labels(
    vectors: DataFrame,
    clusters: DataFrame,
    output: Output,
    ks: Sequence[int] = PUBLISHED_KS,
    silhouette_sample: int | None = None,
) -> DataFrame:
    """Score every clustering on unscaled vectors; write the labels for the best k and for `ks`."""
    null_count = F.zeroifnull(
        F.sum(len(VECTOR_COLUMNS) - F.size(F.array_compact(F.array(*VECTOR_COLUMNS))))
    )
    vectors, observation = observed(vectors, null_count.alias("gaps"))
    clustered = materialize(
        points.with_clusters(points.assemble_raw_vectors(vectors), clusters)
    )
    if observation.get["gaps"]:
        log.warning(
            "The community vectors have %d missing values, taken as 0",
            observation.get["gaps"],
        )

    silhouettes = points.fill_missing_ks(
        silhouette.compute_silhouette_scores(clustered, ["raw"], silhouette_sample),
        clusters,
        ["points"],
    )
    return store_labels(
        points.explode_memberships(clustered),
        _store_silhouette_scores(silhouettes, silhouette_sample, output),
        output,
        ks,
    )


def _store_labelled(
    name: str, labelled: DataFrame, ks: Sequence[int], output: Output
) -> DataFrame:
    metric_exprs = []
    for k in ks:
        metric_exprs.append(
            F.expr(f"count_if(k = {k} AND cluster IS NULL) AS `missing {k}`")
        )
        metric_exprs.append(
            F.expr(f"collect_set(IF(k = {k}, cluster, NULL)) AS `clusters {k}`")
        )
    labelled, observation = observed(labelled, *metric_exprs)
    stored = output.store(name, labelled, ["k"])
    for k in ks:
        metrics = observation.get
        log.info(
            "k=%d: %d rows in clusters %s",
            k,
            metrics["rows"] // len(ks),
            sorted(metrics[f"clusters {k}"]),
        )
        if metrics[f"missing {k}"]:
            log.warning("k=%d: %d rows have no cluster", k, metrics[f"missing {k}"])
    return stored


def label_comments(
    features: DataFrame,
    clusters: DataFrame,
    output: Output,
    ks: Sequence[int] = LABELLED_KS,
) -> DataFrame:
    """Label each comment with its community's cluster and write the result partitioned by k."""
    ks = sorted(set(ks))
    return _store_labelled(
        "labelled_comments",
        labelling.label_comments(features, clusters, ks),
        ks,
        output,
    )


def label_with_best_k(
    features: DataFrame, labels: DataFrame, scores: DataFrame, output: Output
) -> DataFrame:
    """Write the comments with the best k's cluster labels and silhouette score. The output is empty without a best k."""
    best_scores = {
        row.k: row.silhouette for row in collect_summary(scores, "ks") if row.is_best
    }
    if not best_scores:
        log.warning("The selection has no best k")
    labelled = labelling.label_comments(features, labels, list(best_scores)).select(
        "k",
        F.lit(max(best_scores.values(), default=None))
        .cast("double")
        .alias("silhouette"),
        *features.columns,
        "cluster",
    )
    return _store_labelled("best_k_comments", labelled, list(best_scores), output)


def _store_cluster_profiles(moments: DataFrame, output: Output) -> DataFrame:
    moments = materialize(moments)
    members = moments.select("k", "cluster", "subreddit").dropna(subset="cluster")

    def store_profiles() -> DataFrame:
        profiles = output.store(
            "cluster_profiles", cluster_reports.compute_cluster_z_scores(moments)
        )
        z_scores = (
            profiles.groupBy("k", "cluster")
            .pivot("feature", PREDICTORS)
            .agg(F.round(F.max("z"), 2))
        )
        report(
            log,
            "Cluster means as z-scores against all comments",
            z_scores,
            output,
            "cluster_z_scores",
        )
        return profiles

    preview = cluster_reports.member_preview(members)
    jobs = [
        store_profiles,
        partial(write_member_lists, members, output.path("cluster_member_lists")),
        partial(
            report,
            log,
            "First communities of each cluster",
            preview,
            output,
            "member_preview",
        ),
    ]
    return run_concurrently(output.spark, jobs)[0]


def characterize(
    features: DataFrame,
    clusters: DataFrame,
    output: Output,
    ks: Sequence[int] = STUDY_KS,
) -> DataFrame:
    """Write each cluster's feature profile (z-scores) and its list of member communities."""
    return _store_cluster_profiles(
        cluster_reports.compute_labelled_moments(features, clusters, ks), output
    )


def characterize_labelled(
    labelled: DataFrame, output: Output, ks: Sequence[int] = STUDY_KS
) -> DataFrame:
    """Write the same outputs as `characterize` from comments that already have cluster labels."""
    group_keys = ["k", "cluster", "subreddit"]
    return _store_cluster_profiles(
        cluster_reports.compute_predictor_moments(
            labelling.filter_by_ks(labelled, ks), group_keys
        ),
        output,
    )
