"""End-to-end study pipeline, run as separate jobs that each read only the stored output of upstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import SEED, STUDY_KS
from dissensus.operators import labelling
from dissensus.plans import classification, clustering, features
from dissensus.sources.output import Output
from dissensus.sources.schemas import INT, STRING, build_schema
from dissensus.sources.stored import StageTableReader


def run_pipeline(annotations: DataFrame, output: Output, seed: int = SEED) -> None:
    """Run all stages. Equivalent to running the commands `features` through `experiment` with one output directory."""
    reader = StageTableReader(output.spark, output.folder)
    features.comment_features(annotations, output)
    clustering.community_vectors(reader.features(), output)
    clustering.sweep(reader.vectors(), output, seed=seed)
    clustering.select_labels(reader.vectors(), reader.sweep(), output)
    clustering.label_comments(
        reader.features(),
        reader.labels(),
        output,
        labelling.get_distinct_ks(reader.labels()),
    )
    clustering.characterize_labelled(reader.labelled(), output)
    classification.experiment(reader.labelled(), output, seed=seed)


def summarize_pipeline(output: Output) -> DataFrame:
    """Join downstream outputs onto the sweep, one row per k and community. Values are null where a job skipped that k."""
    reader = StageTableReader(output.spark, output.folder)
    labelled_counts = labelling.extract_cluster_members(
        reader.labelled()
    ).withColumnRenamed("comments", "labelled_rows")
    disagreement = reader.profiles().filter(
        F.col("feature") == "annotator_disagreement_score"
    )
    holdout = output.parquet.load(
        "holdout_labels", build_schema(subreddit=STRING, k=INT)
    )
    return (
        reader.sweep()
        .join(reader.vectors().select("subreddit", "comment_count"), "subreddit")
        .join(labelled_counts, ["k", "cluster", "subreddit"], "left")
        .join(holdout.groupBy("k", "subreddit").count(), ["k", "subreddit"], "left")
        .join(F.broadcast(reader.scores()), "k")
        .join(
            F.broadcast(disagreement.select("k", "cluster", "z")),
            ["k", "cluster"],
            "left",
        )
        .select(
            *(
                "k",
                "subreddit",
                "cluster",
                "comment_count",
                "silhouette",
                "is_best",
                "labelled_rows",
            ),
            F.col("z").alias("disagreement_z"),
            F.when(F.col("k").isin(*STUDY_KS), F.zeroifnull("count")).alias(
                "test_comments"
            ),
        )
    )
