"""Random forest training that scales with the number of weighted rows, not the examples they represent.

A bootstrap sample is fully described by how many examples are drawn from each weighted row, and those counts are
multinomial. MLlib can only resample whole rows, so the rows are replicated to one group per tree, which draws its own
counts and builds the tree using MLlib's algorithm. The result is stored and scored as a standard MLlib model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dissensus.operators.points import arrow_to_matrix
from dissensus.sources.ensembles import (
    LEAF_NODE_DEFAULTS,
    NODE_SCHEMA,
    build_ensemble_model,
)


def _gini_impurity(counts: np.ndarray) -> np.ndarray:
    return 1 - ((counts / counts.sum(axis=-1, keepdims=True)) ** 2).sum(axis=-1)


@dataclass(frozen=True)
class _DecisionTreeBuilder:
    """Builds a classification tree, storing its `nodes` in preorder."""

    max_depth: int
    tried_predictors: int
    random: np.random.Generator
    nodes: list[dict]

    def grow(self, inputs: np.ndarray, counts: np.ndarray, depth: int = 0) -> dict:
        """Build the subtree for these inputs and their class counts, merging sibling leaves with equal predictions."""
        class_totals = counts.sum(axis=0)
        node = {
            "id": len(self.nodes),
            "prediction": float(class_totals.argmax()),
            "impurity": _gini_impurity(class_totals),
            "impurityStats": class_totals,
            "rawCount": int(class_totals.sum()),
            **LEAF_NODE_DEFAULTS,
        }
        self.nodes.append(node)
        if depth == self.max_depth or node["impurity"] == 0:
            return node
        gain, feature_index, threshold = self._best_split(inputs, counts)
        if gain <= 0:
            return node
        left_mask = inputs[:, feature_index] <= threshold
        left, right = (
            self.grow(inputs[mask], counts[mask], depth + 1)
            for mask in (left_mask, ~left_mask)
        )
        if (
            left["leftChild"] < 0
            and right["leftChild"] < 0
            and left["prediction"] == right["prediction"]
        ):
            del self.nodes[-2:]
        else:
            split = {
                "featureIndex": feature_index,
                "leftCategoriesOrThreshold": [threshold],
                "numCategories": -1,
            }
            node.update(
                gain=gain, leftChild=left["id"], rightChild=right["id"], split=split
            )
        return node

    def _best_split(
        self, inputs: np.ndarray, counts: np.ndarray
    ) -> tuple[float, int, float]:
        """Return the Gini gain, feature index and threshold of the best split in a random feature subset."""
        class_totals = counts.sum(axis=0)
        best_split = (0.0, -1, 0.0)
        for feature_index in self.random.permutation(inputs.shape[1])[
            : self.tried_predictors
        ]:
            order = np.argsort(inputs[:, feature_index], kind="stable")
            values = inputs[order, feature_index]
            split_indices = np.flatnonzero(values[:-1] < values[1:])
            if len(split_indices):
                left_counts = counts[order].cumsum(axis=0)[split_indices]
                left_fraction = left_counts.sum(axis=1) / class_totals.sum()
                gains = (
                    _gini_impurity(class_totals)
                    - left_fraction * _gini_impurity(left_counts)
                    - (1 - left_fraction) * _gini_impurity(class_totals - left_counts)
                )
                if gains.max() > best_split[0]:
                    low, high = values[split_indices[gains.argmax()] :][:2]
                    # The midpoint of adjacent floats may round up to the higher value.
                    best_split = (
                        gains.max(),
                        int(feature_index),
                        min((low + high) / 2, np.nextafter(high, low)),
                    )
        return best_split


def fit_weighted_forest(
    weighted_rows: DataFrame,
    estimator: RandomForestClassifier,
    num_features: int,
    num_classes: int,
) -> RandomForestClassificationModel:
    """Fit the estimator's forest on rows that each represent `weight` examples with the same `inputs` and `label`.

    Trees split on Gini impurity. The estimator's feature subset strategy must be an integer number of features.
    The result is deterministic for a given seed and counts, regardless of row order.
    """
    num_trees = estimator.getNumTrees()
    seed = estimator.getSeed() % 2**64
    depth = estimator.getMaxDepth()
    features_per_split = int(estimator.getFeatureSubsetStrategy())
    schema = StructType.fromDDL(NODE_SCHEMA)

    def fit_tree(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        inputs = arrow_to_matrix(group["inputs"])
        labels = group["label"].to_numpy()
        order = np.lexsort([labels, *inputs.T])
        weights = group["weight"].to_numpy()[order]
        rng = np.random.default_rng([seed, tree_id])
        sample_counts = rng.multinomial(weights.sum(), weights / weights.sum())
        sample_indices = order[sample_counts > 0]
        tree = _DecisionTreeBuilder(depth, features_per_split, rng, [])
        tree.grow(
            inputs[sample_indices],
            np.eye(num_classes)[labels[sample_indices]]
            * sample_counts[sample_counts > 0, None],
        )
        rows = [{"treeID": tree_id, "nodeData": node} for node in tree.nodes]
        return pa.Table.from_pylist(rows, to_arrow_schema(schema))

    num_partitions = min(
        num_trees, weighted_rows.sparkSession.sparkContext.defaultParallelism
    )
    replicated = weighted_rows.selectExpr(
        "*", f"explode(sequence(0, {num_trees - 1})) AS tree"
    ).repartitionById(num_partitions, "tree")
    nodes = replicated.groupBy("tree").applyInArrow(fit_tree, schema)
    return build_ensemble_model(
        RandomForestClassificationModel,
        nodes,
        [1.0] * num_trees,
        estimator,
        num_features,
        num_classes,
    )
