"""Classifier persistence. Each model directory holds the model, its scaling parameters and its predictor names.

The `pipeline` subdirectory is a Spark ML pipeline, so `PipelineModel.load` alone is enough to score a feature table.
"""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from dissensus.operators.cells import CellSummary
from dissensus.operators.classifiers import BOOSTING, Classifier
from dissensus.operators.mllib_models import (
    BoostedTreesModel,
    RandomForestModel,
    LinearModel,
)
from dissensus.operators.scaling import Scaling
from dissensus.sources import filesystem
from dissensus.sources.arrays import serialize_arrays, deserialize_arrays
from dissensus.sources.output import Output
from dissensus.sources.pipelines import TREES_STAGE_INDEX, build_scoring_pipeline
from dissensus.sources.receipts import CommitMarker

METADATA_FILE = "classifier.json"
PIPELINE_DIR = "pipeline"
PARAMETERS_FILE = "parameters.npz"


def get_model_dir(output: Output, k: int, model_name: str) -> str:
    """Return the model directory for the given k and model name."""
    return output.path(f"models/k={k}/{model_name}")


def _get_metadata_marker(spark: SparkSession, folder: str) -> CommitMarker:
    return CommitMarker(spark, f"{folder}/{METADATA_FILE}")


def save_classifier(
    spark: SparkSession, classifier: Classifier, folder: str, origin: str | None = None
) -> None:
    """Overwrite the classifier in `folder`. `origin` is a provenance tag that lets a job identify its model later."""
    model = classifier.model
    marker = _get_metadata_marker(spark, folder)
    marker.withdraw()
    build_scoring_pipeline(classifier).write().overwrite().save(
        f"{folder}/{PIPELINE_DIR}"
    )
    if isinstance(model, LinearModel):
        filesystem.write_bytes(
            spark, f"{folder}/{PARAMETERS_FILE}", serialize_arrays(vars(model))
        )
    marker.leave(
        {
            "name": classifier.name,
            "origin": origin,
            "has_model": model is not None,
            "scaling": asdict(classifier.scaling),
            "training": asdict(classifier.training),
        }
    )


def read_saved_origin(spark: SparkSession, folder: str) -> str | None:
    """Return the saved classifier's `origin`, or None if the classifier is missing or incomplete."""
    return _get_metadata_marker(spark, folder).read().get("origin")


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load a classifier from its self-contained model directory."""
    metadata = _get_metadata_marker(spark, folder).read()
    if not metadata:
        raise ValueError(
            f"the classifier in {folder} is missing or was not saved completely"
        )

    def parse_section(section: str) -> dict[str, tuple]:
        return {field: tuple(values) for field, values in metadata[section].items()}

    model_name = metadata["name"]
    training_summary = CellSummary(**parse_section("training"))
    if not metadata["has_model"]:
        model = None
    elif model_name == "logistic_regression":
        model = LinearModel(
            **deserialize_arrays(
                filesystem.read_bytes(spark, f"{folder}/{PARAMETERS_FILE}")
            )
        )
    else:
        tree_model = PipelineModel.load(f"{folder}/{PIPELINE_DIR}").stages[
            TREES_STAGE_INDEX
        ]
        model = (
            BoostedTreesModel(tree_model, len(training_summary.clusters))
            if model_name in BOOSTING
            else RandomForestModel(tree_model)
        )
    return Classifier(
        model_name, Scaling(**parse_section("scaling")), training_summary, model
    )
