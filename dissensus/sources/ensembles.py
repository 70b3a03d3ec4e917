"""Trees that tasks have grown, as MLlib models. They then score, and are saved, like any other."""

import json
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.sources import filesystem
from dissensus.sources.scratch import new_scratch_path

NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
LEAF_NODE_DEFAULTS = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


# To list a model's parameters, PySpark reads every attribute that is no plain property. Its own `trees` is a cached
# one, so it would wrap each tree of each model, in thousands of calls to the JVM that take longer than the fit.
class _ForestModel(RandomForestClassificationModel):
    @property
    def trees(self) -> list:
        return super().trees


class _BoostedModel(GBTClassificationModel):
    @property
    def trees(self) -> list:
        return super().trees


# For each kind of ensemble, its wrapper and MLlib's class of its trees.
_ENSEMBLE_TYPES = {
    RandomForestClassificationModel: (
        _ForestModel,
        "classification.DecisionTreeClassificationModel",
    ),
    GBTClassificationModel: (_BoostedModel, "regression.DecisionTreeRegressionModel"),
}


def build_ensemble_model[T](
    kind: type[T],
    nodes: DataFrame,
    tree_weights: Sequence[float],
    estimator: Estimator,
    width: int,
    classes: int,
) -> T:
    """Store the nodes as MLlib saves an ensemble of this kind with the estimator's settings, and load that."""
    spark, (wrapper, tree_class) = nodes.sparkSession, _ENSEMBLE_TYPES[kind]

    def metadata(name: str, settings: dict) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        sizes = {
            "numFeatures": width,
            "numClasses": classes,
            "numTrees": len(tree_weights),
        }
        return json.dumps(
            {
                **origin,
                **sizes,
                "uid": estimator.uid,
                "paramMap": settings,
                "defaultParamMap": {},
            }
        )

    folder = new_scratch_path(spark, "ensemble")
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    weights = f"posexplode(array({', '.join(f'{weight!r}D' for weight in tree_weights)})) AS (treeID, weights)"
    of_tree = F.lit(metadata(tree_class, {})).alias("metadata")
    listed = (
        spark.range(1, numPartitions=1)
        .selectExpr(weights)
        .select("treeID", of_tree, "weights")
    )
    nodes.write.parquet(f"{folder}/data")
    listed.write.parquet(f"{folder}/treesMetadata")
    of_ensemble = metadata(f"classification.{kind.__name__}", settings)
    filesystem.write_bytes(spark, f"{folder}/metadata/part-00000", of_ensemble.encode())
    model = wrapper(
        getattr(spark._jvm, f"org.apache.spark.ml.classification.{kind.__name__}").load(
            folder
        )
    )
    filesystem.remove(spark, folder)
    for param in filter(estimator.isSet, estimator.params):
        model.set(model.getParam(param.name), settings[param.name])
    return model
