"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dissensus.defaults import (
    LABELLED_KS,
    MAIN_K,
    MODELS,
    PUBLISHED_KS,
    SEED,
    STUDY_KS,
    SWEEP_KS,
)
from dissensus.operators import labelling, lookup
from dissensus.operators.communities import community_vectors
from dissensus.operators.features import comment_features, infer_taxonomy
from dissensus.plans import classification, clustering, exchange, features, intake
from dissensus.plans.study import STAGES, Study
from dissensus.queries import all_queries
from dissensus.session import build_session
from dissensus.sources.exports import read_export
from dissensus.sources.models import load_classifier
from dissensus.sources.output import FORMATS, Output
from dissensus.sources.predictions import read_model_predictions
from dissensus.sources.schemas import (
    INPUT_SCHEMAS,
    METADATA_TYPES,
    SchemaError,
    build_schema,
)
from dissensus.sources.stored import StageTableReader, read_stored_table
from dissensus.sources.tables import read_table, stream_table
from dissensus.streaming import aggregates, communities, deduplication

log = logging.getLogger(__name__)

OPTIONS = {
    "export": {
        "required": True,
        "help": "Parquet file or folder of verdicts that have no seq column",
    },
    "annotations": {
        "required": True,
        "help": "Parquet file or folder with one row per verdict",
    },
    "clusters": {
        "required": True,
        "help": "CSV or Parquet table of subreddit, k and cluster",
    },
    "features": {
        "required": True,
        "help": "output folder of the features or integrate command",
    },
    "vectors": {
        "required": True,
        "help": "output folder of the vectors or sweep command",
    },
    "selection": {
        "required": True,
        "help": "output folder of the select-labels command",
    },
    "labelled": {
        "required": True,
        "help": "output folder of the label-comments command",
    },
    "categories": {
        "required": True,
        "type": json.loads,
        "help": 'labels by category, as in {"warm": ["joy", "love"]}',
    },
    "holdout": {
        "required": True,
        "help": "Parquet table of held-out comment_id, k and cluster",
    },
    "predictions": {
        "required": True,
        "help": "Parquet table of comment_id, k, model and predicted cluster",
    },
    "folds": {
        "required": True,
        "help": "Parquet table of cross-validation folds and their predictions",
    },
    "stages": {
        "required": True,
        "help": "output folder of the three partial feature commands",
    },
    "saved-model": {"required": True, "help": "folder of a saved classifier"},
    "delivery": {
        "required": True,
        "help": "name of this delivery; a name is merged only once",
    },
    "data": {
        "required": True,
        "help": "folder that holds the input tables as <name>.parquet",
    },
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "a query listed below",
    },
    "ids": {
        "required": True,
        "nargs": "+",
        "metavar": "ID",
        "help": "ids of held-out comments",
    },
    "ks": {
        "type": int,
        "nargs": "+",
        "metavar": "K",
        "help": "numbers of clusters (default: %(default)s)",
    },
    "k": {
        "type": int,
        "default": MAIN_K,
        "help": "number of clusters (default: %(default)s)",
    },
    "model": {
        "choices": MODELS,
        "default": classification.DEFAULT_MODEL,
        "help": "default: %(default)s",
    },
    "models": {
        "choices": MODELS,
        "nargs": "+",
        "default": MODELS,
        "help": "default: all",
    },
    "seed": {
        "type": int,
        "default": SEED,
        "help": "seed of all random choices (default: %(default)s)",
    },
    "silhouette-sample": {
        "type": int,
        "metavar": "N",
        "help": "estimate silhouettes from about N communities",
    },
    "stage": {
        "choices": STAGES,
        "help": "run only this stage, even if it has finished before",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running at an interval such as '1 minute'",
    },
    "files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "take at most N files in each batch",
    },
    "output": {"required": True, "help": "folder in which the job keeps its tables"},
    "format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "format of the stage tables (default: %(default)s)",
    },
}
# An input table can be read from an earlier command's output or computed from its upstream tables.
FEATURE_INPUT_OPTIONS = "annotations|features"
VECTOR_INPUT_OPTIONS = "annotations|features|vectors"
LABELLED_INPUT_OPTIONS = ("annotations|features|labelled", "clusters?")


class UsageError(ValueError):
    """Raised when a command receives an invalid combination of options."""


class Job:
    """Holds a command's parsed options and loads its input tables on demand."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.output = Output(spark, options.output, options.format)

    def _table(self, path: str, table_name: str) -> DataFrame:
        return read_table(self.spark, path, INPUT_SCHEMAS[table_name])

    def annotations(self) -> DataFrame:
        return self._table(self.options.annotations, "annotations")

    def export(self) -> DataFrame:
        """Read the annotations without requiring a specific set of label columns."""
        return read_table(
            self.spark, self.options.annotations, build_schema(**METADATA_TYPES)
        )

    def clusters(self) -> DataFrame:
        if not self.options.clusters:
            raise UsageError("--clusters is needed unless --labelled is given")
        return read_stored_table(
            self.spark, self.options.clusters, INPUT_SCHEMAS["community_clusters"]
        )

    def holdout(self) -> DataFrame:
        return self._table(self.options.holdout, "holdout_labels")

    def predictions(self) -> DataFrame:
        return read_model_predictions(self.spark, self.options.predictions)

    def folds(self) -> DataFrame:
        return self._table(self.options.folds, "fold_predictions")

    def features(self) -> DataFrame:
        if self.options.features:
            return StageTableReader(self.spark, self.options.features).features()
        return comment_features(self.annotations())

    def vectors(self) -> DataFrame:
        if self.options.vectors:
            return StageTableReader(self.spark, self.options.vectors).vectors()
        return community_vectors(self.features())

    def selection(self) -> StageTableReader:
        return StageTableReader(self.spark, self.options.selection)

    def labelled(self) -> DataFrame:
        if self.options.labelled:
            return labelling.filter_by_ks(
                StageTableReader(self.spark, self.options.labelled).labelled(),
                self.options.ks,
            )
        return labelling.label_comments(
            self.features(), self.clusters(), self.options.ks
        )

    def arriving_annotations(self) -> DataFrame:
        options = self.options
        return stream_table(
            self.spark,
            options.annotations,
            INPUT_SCHEMAS["annotations"],
            options.files_per_batch,
        )

    def arriving_predictions(self) -> DataFrame:
        options = self.options
        return stream_table(
            self.spark,
            options.predictions,
            INPUT_SCHEMAS["model_predictions"],
            options.files_per_batch,
        )


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and option specs. 'a|b' requires exactly one of the options, and 'a?' is optional."""

    run: Callable[[Job], None]
    options: Sequence[str]
    defaults: dict = field(default_factory=dict)


COMMANDS: dict[str, Command] = {}


def command(name: str, *options: str, **defaults) -> Callable:
    """Register a function as a command; its docstring becomes the help text."""

    def register(handler: Callable[[Job], None]) -> Callable[[Job], None]:
        COMMANDS[name] = Command(handler, (*options, "output", "format"), defaults)
        return handler

    return register


@command("import", "export")
def _import(job: Job) -> None:
    """Number the verdicts of an export in file order, and store them as annotations.parquet."""
    job.output.parquet.store(
        "annotations.parquet", read_export(job.spark, job.options.export)
    )


@command("ingest", "annotations")
def _ingest(job: Job) -> None:
    """Store valid annotations and quarantine invalid ones."""
    intake.ingest(job.annotations(), job.output)


@command("profile", "annotations")
def _profile(job: Job) -> None:
    """Write the exploratory report on raw annotations."""
    intake.write_exploratory_report(job.annotations(), job.output).show(vertical=True)


@command("label-counts", "annotations")
def _label_counts(job: Job) -> None:
    """Store each comment's emotion count and unclear flags."""
    features.label_counts(job.export(), job.output)


@command("disagreement", "annotations")
def _disagreement(job: Job) -> None:
    """Store each comment's disagreement score."""
    features.disagreement(job.annotations(), job.output)


@command("entropy-valence", "annotations")
def _entropy_valence(job: Job) -> None:
    """Store each comment's emotional entropy and valence mixing."""
    features.entropy_valence(job.annotations(), job.output)


@command("integrate", "annotations", "stages")
def _integrate(job: Job) -> None:
    """Merge the three partial feature tables into the feature table."""
    features.integrate(
        job.annotations(),
        Output(job.spark, job.options.stages, job.options.format),
        job.output,
    )


@command("features", "annotations")
def _features(job: Job) -> None:
    """Store the whole feature table in one pass."""
    features.comment_features(job.annotations(), job.output)


@command("merge-delivery", "annotations", "delivery")
def _merge_delivery(job: Job) -> None:
    """Incrementally merge a delivery of annotations into the feature table."""
    features.merge_delivery(job.annotations(), job.options.delivery, job.output)


@command("text-lookup", "annotations", "holdout", "ks", ks=STUDY_KS)
def _text_lookup(job: Job) -> None:
    """Store the text and first three verdicts of each held-out comment, for any set of label columns."""
    annotations_df = job.export()
    features.text_lookup(
        annotations_df,
        job.holdout(),
        job.output,
        job.options.ks,
        infer_taxonomy(annotations_df),
    )


@command("custom-taxonomy", "annotations", "holdout", "categories")
def _custom_taxonomy(job: Job) -> None:
    """Store the feature table and holdout lookup for annotations with a custom taxonomy."""
    features.store_features_and_lookup(
        job.export(), job.holdout(), job.options.categories, job.output
    )


@command("vectors", FEATURE_INPUT_OPTIONS)
def _vectors(job: Job) -> None:
    """Store each community's vector of 30 summary statistics."""
    clustering.community_vectors(job.features(), job.output)


@command("sweep", VECTOR_INPUT_OPTIONS, "ks", "seed", "silhouette-sample", ks=SWEEP_KS)
def _sweep(job: Job) -> None:
    """Cluster the communities for each k, and also store their vectors unless provided as input."""
    sweep_args = job.options.ks, job.options.seed, job.options.silhouette_sample
    if job.options.vectors:
        clustering.sweep(job.vectors(), job.output, *sweep_args)
    else:
        clustering.store_vectors_and_sweep(job.features(), job.output, *sweep_args)


@command("stability", FEATURE_INPUT_OPTIONS, "ks", "seed", ks=SWEEP_KS)
def _stability(job: Job) -> None:
    """Split each community's comments in half, cluster the halves independently, and report their agreement."""
    clustering.cluster_stability(
        job.features(), job.output, job.options.ks, job.options.seed
    )


@command(
    "select-labels",
    VECTOR_INPUT_OPTIONS,
    "clusters",
    "ks",
    "silhouette-sample",
    ks=PUBLISHED_KS,
)
def _select_labels(job: Job) -> None:
    """Select the best k by silhouette score and store its labels along with those for --ks."""
    options = job.options
    clustering.select_labels(
        job.vectors(), job.clusters(), job.output, options.ks, options.silhouette_sample
    )


@command(
    "label-comments", FEATURE_INPUT_OPTIONS, "clusters|selection", "ks", ks=LABELLED_KS
)
def _label_comments(job: Job) -> None:
    """Store the comments with their communities' clusters, for --ks or for every k of a selection."""
    if job.options.selection:
        labels_df = job.selection().labels()
        clustering.label_comments(
            job.features(), labels_df, job.output, labelling.get_distinct_ks(labels_df)
        )
    else:
        clustering.label_comments(
            job.features(), job.clusters(), job.output, job.options.ks
        )


@command("label-best", FEATURE_INPUT_OPTIONS, "selection")
def _label_best(job: Job) -> None:
    """Store the comments with their communities' clusters at the best k of a selection."""
    clustering.label_with_best_k(
        job.features(), job.selection().labels(), job.selection().scores(), job.output
    )


@command("characterize", *LABELLED_INPUT_OPTIONS, "ks", ks=STUDY_KS)
def _characterize(job: Job) -> None:
    """Report each cluster's distinguishing features and list its communities."""
    if job.options.labelled:
        clustering.characterize_labelled(job.labelled(), job.output, job.options.ks)
    else:
        clustering.characterize(
            job.features(), job.clusters(), job.output, job.options.ks
        )


@command("examples", *LABELLED_INPUT_OPTIONS, "ks", ks=STUDY_KS)
def _examples(job: Job) -> None:
    """Store the labelled examples for each k, dropping constant columns."""
    classification.drop_constant_columns(
        job.labelled().dropna(subset="cluster"), job.output
    )


@command("experiment", *LABELLED_INPUT_OPTIONS, "ks", "models", "seed", ks=STUDY_KS)
def _experiment(job: Job) -> None:
    """Cross-validate, refit and test classifiers on a new train/test split."""
    classification.experiment(
        job.labelled(), job.output, job.options.ks, job.options.models, job.options.seed
    )


@command("train", FEATURE_INPUT_OPTIONS, "clusters", "holdout", "model", "k", "seed")
def _train(job: Job) -> None:
    """Fit and save one classifier, then predict on a stored holdout set."""
    options = job.options
    tables = job.features(), job.clusters(), job.holdout()
    classification.train(*tables, job.output, options.model, options.k, options.seed)


@command(
    "cross-validate",
    FEATURE_INPUT_OPTIONS,
    "clusters",
    "folds",
    "model",
    "ks",
    "seed",
    ks=STUDY_KS,
)
def _cross_validate(job: Job) -> None:
    """Cross-validate one classifier on stored folds."""
    options = job.options
    tables = job.features(), job.clusters(), job.folds()
    classification.cross_validate(
        *tables, job.output, options.model, options.ks, options.seed
    )


@command("score", "annotations", "saved-model")
def _score(job: Job) -> None:
    """Predict every comment's cluster with a saved classifier."""
    classification.score(
        job.annotations(),
        load_classifier(job.spark, job.options.saved_model),
        job.output,
    )


@command("inference-view", "annotations", "clusters", "holdout", "predictions")
def _inference_view(job: Job) -> None:
    """Store each held-out comment with its text, verdicts, features and evaluated predictions."""
    tables = job.annotations(), job.clusters(), job.holdout(), job.predictions()
    job.output.store("inference_view", lookup.inference_view(*tables))


@command("inspect", "annotations", "clusters", "holdout", "predictions", "ids")
def _inspect(job: Job) -> None:
    """Store and show the rater labels and model predictions for selected held-out comments."""
    tables = job.annotations(), job.clusters(), job.holdout(), job.predictions()
    inspected_df = job.output.store(
        "inspected_comments", lookup.inspect(*tables, job.options.ids)
    )
    inspected_df.show(truncate=False, vertical=True)


@command("study", "annotations", "stage", "seed", "silhouette-sample", format="parquet")
def _study(job: Job) -> None:
    """Run the whole study, or resume it where it stopped."""
    options = job.options
    study = Study(
        options.annotations, job.output, options.seed, options.silhouette_sample
    )
    if options.stage:
        study.run_stage(options.stage)
    else:
        study.run()


@command("publish-predictions", "predictions", "holdout")
def _publish_predictions(job: Job) -> None:
    """Store predictions with their ground truth, partitioned by k and model."""
    exchange.publish_predictions(job.predictions(), job.holdout(), job.output)


@command("publish-metrics", "predictions", "holdout", "folds")
def _publish_metrics(job: Job) -> None:
    """Evaluate stored predictions and write one JSON document per k."""
    exchange.publish_metrics(job.predictions(), job.holdout(), job.folds(), job.output)


@command("publish-cluster-lists", "clusters")
def _publish_cluster_lists(job: Job) -> None:
    """Store each clustering as one positional list."""
    exchange.publish_cluster_lists(job.clusters(), job.output)


@command("stream-ingest", "annotations", "every", "files-per-batch")
def _stream_ingest(job: Job) -> None:
    """Append incoming verdicts to a table exactly once."""
    deduplication.ingest(job.arriving_annotations(), job.output, job.options.every)


@command("stream-features", "annotations", "every", "files-per-batch")
def _stream_features(job: Job) -> None:
    """Incrementally update each comment's features."""
    aggregates.comment_features(
        job.arriving_annotations(), job.output, job.options.every
    )


@command("stream-daily-votes", "annotations", "every", "files-per-batch")
def _stream_daily_votes(job: Job) -> None:
    """Incrementally update the daily vote counts per label."""
    aggregates.daily_votes(job.arriving_annotations(), job.output, job.options.every)


@command("stream-communities", "annotations", "every", "files-per-batch")
def _stream_communities(job: Job) -> None:
    """Incrementally update each community's mean disagreement."""
    communities.community_disagreement(
        job.arriving_annotations(), job.output, job.options.every
    )


@command("stream-scores", "annotations", "saved-model", "every", "files-per-batch")
def _stream_scores(job: Job) -> None:
    """Incrementally update each comment's prediction using a saved classifier."""
    classifier = load_classifier(job.spark, job.options.saved_model)
    aggregates.comment_scores(
        job.arriving_annotations(), classifier, job.output, job.options.every
    )


@command("stream-accuracy", "predictions", "holdout", "every", "files-per-batch")
def _stream_accuracy(job: Job) -> None:
    """Incrementally update each model's accuracy."""
    deduplication.model_accuracy(
        job.arriving_predictions(), job.holdout(), job.output, job.options.every
    )


@command("query", "name", "data")
def _query(job: Job) -> None:
    """Store the result of a predefined query and show its first rows."""
    name = job.options.name
    job.output.store(name, all_queries()[name](job.spark, job.options.data)).show()


def _format_query_catalogue() -> str:
    return "\n".join(
        [
            "queries:",
            *(f"  {name:<31}{query.__doc__}" for name, query in all_queries().items()),
        ]
    )


def _add_option(parser: argparse.ArgumentParser, option: str) -> None:
    if option in OPTIONS:
        parser.add_argument(f"--{option}", **OPTIONS[option])
        return
    group = parser.add_mutually_exclusive_group(required=not option.endswith("?"))
    for name in option.removesuffix("?").split("|"):
        group.add_argument(f"--{name}", help=OPTIONS[name]["help"])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dissensus", description="Measure and study rater disagreement on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, cmd in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=cmd.run.__doc__,
            description=cmd.run.__doc__,
            epilog=_format_query_catalogue() if "name" in cmd.options else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in cmd.options:
            _add_option(subparser, option)
        subparser.set_defaults(**cmd.defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dissensus").setLevel(logging.INFO)
    try:
        COMMANDS[options.command].run(
            Job(build_session(f"dissensus {options.command}"), options)
        )
    except (SchemaError, UsageError, AnalysisException) as error:
        log.error("%s", error)
        return 2
    return 0
