"""The end-to-end study pipeline, from raw annotations to evaluated classifiers, in resumable stages.

A stage reads only the output of upstream stages. On completion it writes a commit marker that records its
lineage. A stage is skipped while its marker still matches, so a restart reruns the partially written
stage, and a changed input or a rerun stage invalidates everything downstream. The experiment, which is by far
the longest stage, also checkpoints its completed fits.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.defaults import LABELLED_KS, MODELS, SEED, STUDY_KS, SWEEP_KS
from dissensus.operators import labelling
from dissensus.plans import classification, clustering, features
from dissensus.sources import filesystem, schemas
from dissensus.sources.output import Output
from dissensus.sources.predictions import read_predictions
from dissensus.sources.receipts import CommitMarker
from dissensus.sources.stored import StageTableReader
from dissensus.sources.tables import read_table

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to its main output table.
_MAIN_TABLES = {
    "features": "comment_features",
    "vectors": "community_vectors",
    "sweep": "community_clusters",
    "selection": "cluster_labels",
    "labelling": "labelled_comments",
    "experiment": "scores",
}
STAGES = tuple(_MAIN_TABLES)


@dataclass(frozen=True)
class Study:
    """A resumable study pipeline for one annotations path and one output folder."""

    annotations_path: str
    output: Output
    seed: int = SEED
    silhouette_sample: int | None = None

    def run(self) -> list[str]:
        """Run the unfinished stages in order, and return their names."""
        annotations = self._annotations()
        unfinished = self.unfinished()
        log.info("Stages to run: %s", ", ".join(unfinished) or "none")
        for stage in unfinished:
            self._run(stage, annotations)
        return unfinished

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already completed. All upstream stages must be complete."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        annotations = self._annotations()
        unfinished_upstream = [
            name
            for name in self.unfinished()
            if STAGES.index(name) < STAGES.index(stage)
        ]
        if unfinished_upstream:
            raise ValueError(
                f"stage {stage} has to wait for {', '.join(unfinished_upstream)}"
            )
        self._run(stage, annotations)

    def unfinished(self) -> list[str]:
        """Return the first stage that lacks its table or a matching commit marker, and all downstream stages."""
        for index, (stage, table) in enumerate(_MAIN_TABLES.items()):
            table_exists = filesystem.exists(self.output.spark, self.output.path(table))
            if not table_exists or self._receipt(stage).read().get(
                "built_from"
            ) != self._basis(stage):
                return list(STAGES[index:])
        return []

    def summary(self) -> DataFrame:
        """Return the cluster, comment count and holdout prediction results for each k and community."""
        spark = self.output.spark
        predictions_df = read_predictions(
            spark,
            self.output.path("predictions"),
            schemas.EXPERIMENT_PREDICTIONS_SCHEMA,
        )
        model = F.col("model")
        is_correct = F.col("actual") == F.col("predicted")
        test_counts_df = predictions_df.groupBy("k", "subreddit").agg(
            F.count_if(model == MODELS[0]).alias("test_comments"),
            *(
                F.count_if(is_correct & (model == name)).alias(f"correct_{name}")
                for name in MODELS
            ),
        )
        sizes_df = self._stored.vectors().select(
            "subreddit", F.col("comment_count").alias("comments")
        )
        members_df = sizes_df.join(
            labelling.filter_by_ks(self._stored.sweep(), STUDY_KS), "subreddit"
        )
        return members_df.join(test_counts_df, ["k", "subreddit"], "left").fillna(0)

    def _run(self, stage: str, annotations: DataFrame) -> None:
        lineage = self._basis(stage)
        self._receipt(stage).withdraw()
        self._build(stage, annotations)
        self._receipt(stage).leave({"built_from": lineage, "id": uuid.uuid4().hex})
        log.info("Finished stage %s", stage)

    def _build(self, stage: str, annotations: DataFrame) -> None:
        output, reader = self.output, self._stored
        match stage:
            case "features":
                features.comment_features(annotations, output)
            case "vectors":
                clustering.community_vectors(reader.features(), output)
            case "sweep":
                clustering.sweep(
                    reader.vectors(),
                    output,
                    SWEEP_KS,
                    self.seed,
                    self.silhouette_sample,
                    choose_k=True,
                )
            case "selection":
                clustering.store_labels(reader.sweep(), reader.scores(), output)
            case "labelling":
                ks = [*LABELLED_KS, *labelling.get_distinct_ks(reader.labels())]
                clustering.label_comments(reader.features(), reader.sweep(), output, ks)
            case "experiment":
                classification.experiment(reader.labelled(), output, seed=self.seed)

    @property
    def _stored(self) -> StageTableReader:
        return StageTableReader(self.output.spark, self.output.folder)

    def _annotations(self) -> DataFrame:
        return read_table(
            self.output.spark,
            self.annotations_path,
            schemas.INPUT_SCHEMAS["annotations"],
        )

    def _basis(self, stage: str) -> dict:
        if stage != STAGES[0]:
            return {
                "stage": self._receipt(STAGES[STAGES.index(stage) - 1]).read().get("id")
            }
        return {
            "input": filesystem.fingerprint_path(
                self.output.spark, self.annotations_path
            ),
            "format": self.output.format,
            "seed": self.seed,
            "silhouette_sample": self.silhouette_sample,
        }

    def _receipt(self, stage: str) -> CommitMarker:
        return CommitMarker(
            self.output.spark, self.output.path(f"_receipts/{stage}.json")
        )
