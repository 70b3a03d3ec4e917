"""Persist each fit's results on completion so that a restarted experiment only runs unfinished fits.

Each fit writes its decisions (the model's prediction for each predictor combination in its test data), followed by
a commit marker. Final fits also save their model. The marker holds a fingerprint of all the fit's inputs, so
changes to the examples, hyperparameters or seeds invalidate only the affected fits.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dissensus import __version__
from dissensus.operators.cells import digest_per_k
from dissensus.operators.classifiers import (
    BOOSTING,
    Fit,
    Importances,
    predictor_combinations,
    decision_schema,
    run_fits,
)
from dissensus.session import create_small_dataframe
from dissensus.sources import filesystem
from dissensus.sources.models import get_model_dir, save_classifier, read_saved_origin
from dissensus.sources.output import Output
from dissensus.sources.receipts import CommitMarker
from dissensus.sources.scratch import materialize

log = logging.getLogger(__name__)

# Fits are keyed by k and held-out fold. The final fit holds out the test set and has a null fold.
FIT_KEY_COLUMNS = ("k", "fold")


@dataclass(frozen=True)
class FitResultStore:
    """Stores fit results under an output directory."""

    output: Output

    def complete(
        self, fits: Sequence[Fit], cells_df: DataFrame
    ) -> tuple[DataFrame, Importances]:
        """Run pending fits. Return every fit's decisions on its held-out cells and the final fits' feature importances."""
        spark = self.output.spark
        digests = digest_per_k(cells_df)
        fit_fingerprints = [
            (fit, self._basis(fit, digests[fit.key[0]])) for fit in fits
        ]
        pending_fits = [
            (fit, fingerprint)
            for fit, fingerprint in fit_fingerprints
            if not self._is_finished(fit, fingerprint)
        ]
        log.info("Fits to run: %d of %d", len(pending_fits), len(fits))
        if pending_fits:
            combinations_df = predictor_combinations(cells_df, FIT_KEY_COLUMNS)
            run_fits(
                spark,
                [
                    partial(self._run, fit, fingerprint, combinations_df)
                    for fit, fingerprint in pending_fits
                ],
            )

        fit_metadata = {
            (fit.key[0], fit.name): self._receipt(fit).read()
            for fit in fits
            if self._model_folder(fit)
        }
        importances = {
            key: metadata["importances"] for key, metadata in fit_metadata.items()
        }
        return (
            self._decisions(fits, decision_schema(cells_df, FIT_KEY_COLUMNS)),
            importances,
        )

    def _run(self, fit: Fit, fingerprint: str, combinations_df: DataFrame) -> None:
        marker = self._receipt(fit)
        metadata = {"built_from": fingerprint}
        marker.withdraw()
        classifier = fit.run()
        classifier.decisions(combinations_df, FIT_KEY_COLUMNS, fit.key).write.parquet(
            self._path(fit, "decisions"), "overwrite"
        )
        if model_dir := self._model_folder(fit):
            save_classifier(
                self.output.spark, classifier, model_dir, origin=fingerprint
            )
            metadata["importances"] = classifier.importances()
        marker.leave(metadata)

    def _is_finished(self, fit: Fit, fingerprint: str) -> bool:
        """Check the marker and the outputs, since another job may have deleted the decisions or overwritten the model."""
        spark = self.output.spark
        model_dir = self._model_folder(fit)
        return (
            self._receipt(fit).read().get("built_from") == fingerprint
            and filesystem.has_data(spark, self._path(fit, "decisions"))
            and (
                model_dir is None or read_saved_origin(spark, model_dir) == fingerprint
            )
        )

    def _decisions(self, fits: Sequence[Fit], schema: StructType) -> DataFrame:
        spark = self.output.spark
        paths = [self._path(fit, "decisions") for fit in fits]
        return (
            materialize(spark.read.schema(schema).parquet(*paths))
            if paths
            else create_small_dataframe(spark, [], schema)
        )

    @staticmethod
    def _basis(fit: Fit, digest: int) -> str:
        inputs = (
            __version__,
            digest,
            fit.key,
            fit.name,
            BOOSTING.get(fit.name),
            fit.seed,
        )
        return hashlib.sha256(repr(inputs).encode()).hexdigest()

    def _path(self, fit: Fit, name: str) -> str:
        k, fold = fit.key
        return self.output.path(
            f"fits/k{k}-{'final' if fold is None else f'fold{fold}'}-{fit.name}/{name}"
        )

    def _receipt(self, fit: Fit) -> CommitMarker:
        return CommitMarker(self.output.spark, self._path(fit, "receipt.json"))

    def _model_folder(self, fit: Fit) -> str | None:
        k, fold = fit.key
        return get_model_dir(self.output, k, fit.name) if fold is None else None
