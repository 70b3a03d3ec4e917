"""Gradient boosting on weighted rows, with a Spark job count independent of iterations and tree depth.

MLlib launches a job per level of each tree, and the aggregated data is so small that scheduling dominates the runtime.
Here, Spark aggregates identical examples, then each fit runs all iterations of MLlib's algorithm in a single task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dissensus.functions.exponential import portable_exp
from dissensus.operators.points import arrow_to_matrix
from dissensus.sources.ensembles import (
    LEAF_NODE_DEFAULTS,
    NODE_SCHEMA,
    build_ensemble_model,
)

_VARIANCE_EPSILON = np.finfo(float).eps


def _find_split_thresholds(
    column: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between adjacent distinct values, chosen by weighted quantile if the values exceed `max_bins`."""
    values, inverse_indices = np.unique(column, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum()
    thresholds = []
    target = stride = cumulative_weights[-1] / max_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def _weighted_variance(stats: np.ndarray) -> np.ndarray:
    total_weight, weighted_sum, sum_squares = stats
    return (sum_squares - weighted_sum * weighted_sum / total_weight) / total_weight


@dataclass(frozen=True)
class _RegressionTreeBuilder:
    """Builds a regression tree, storing its `nodes` in preorder and its per-row `predictions`.

    Each row has a bin index per feature in `bins`, and three `terms`: weight, weight * target and weight * target**2.
    """

    bins: np.ndarray
    thresholds: list[np.ndarray]
    terms: np.ndarray
    max_depth: int
    min_leaf_weight: float
    nodes: list[dict]
    predictions: np.ndarray

    def sides(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum the rows' terms to the left and right of each candidate split, indexed by term, feature and split."""
        num_features = len(self.thresholds)
        num_bins = max(map(len, self.thresholds)) + 1
        flat_bins = (
            self.bins[row_indices] + num_bins * np.arange(num_features)
        ).ravel()
        histograms = [
            np.bincount(
                flat_bins,
                term[row_indices].repeat(num_features),
                num_features * num_bins,
            )
            for term in self.terms
        ]
        left_stats = np.reshape(histograms, (-1, num_features, num_bins)).cumsum(axis=2)
        return left_stats, left_stats[:, :, -1:] - left_stats

    def grow(self, row_indices: np.ndarray, stats: np.ndarray, depth: int = 0) -> dict:
        """Build the subtree for these rows and their summed terms, merging sibling leaves with equal predictions."""
        node = {
            "id": len(self.nodes),
            "prediction": stats[1] / stats[0],
            "impurity": _weighted_variance(stats),
            "impurityStats": stats.tolist(),
            "rawCount": len(row_indices),
            **LEAF_NODE_DEFAULTS,
        }
        self.nodes.append(node)
        if depth < self.max_depth and abs(node["impurity"]) >= _VARIANCE_EPSILON:
            self._split(node, row_indices, stats[0], depth)
        if node["leftChild"] < 0:
            self.predictions[row_indices] = node["prediction"]
        return node

    def _split(
        self, node: dict, row_indices: np.ndarray, weight: float, depth: int
    ) -> None:
        """Apply the split that most reduces variance, if any does while both children meet `min_leaf_weight`."""
        left_stats, right_stats = self.sides(row_indices)
        smaller_child_weight = np.minimum(left_stats[0], right_stats[0])
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                node["impurity"]
                - left_stats[0] / weight * _weighted_variance(left_stats)
                - right_stats[0] / weight * _weighted_variance(right_stats)
            )
        gains[
            (smaller_child_weight == 0) | (smaller_child_weight < self.min_leaf_weight)
        ] = 0
        feature_index, split_index = divmod(int(gains.argmax()), gains.shape[1])
        if gains[feature_index, split_index] <= 0:
            return
        left_mask = self.bins[row_indices, feature_index] <= split_index
        left = self.grow(
            row_indices[left_mask], left_stats[:, feature_index, split_index], depth + 1
        )
        right = self.grow(
            row_indices[~left_mask],
            right_stats[:, feature_index, split_index],
            depth + 1,
        )
        if (
            left["leftChild"] < 0
            and right["leftChild"] < 0
            and left["prediction"] == right["prediction"]
        ):
            del self.nodes[-2:]
            node["prediction"] = left["prediction"]
        else:
            split = {
                **LEAF_NODE_DEFAULTS["split"],
                "featureIndex": feature_index,
                "leftCategoriesOrThreshold": [
                    self.thresholds[feature_index][split_index]
                ],
            }
            node.update(
                gain=gains[feature_index, split_index],
                leftChild=left["id"],
                rightChild=right["id"],
                split=split,
            )


def fit_weighted_gbt(
    weighted_rows: DataFrame, estimator: GBTClassifier, num_features: int
) -> GBTClassificationModel:
    """Fit the estimator's ensemble on rows that each represent `weight` examples with the same `inputs` and `label`.

    Labels must be 0 or 1, and all rows must be in a single partition. Every tree uses all rows and features.
    The first tree is fitted to the labels, and each later one to the negative gradient of the log loss.
    """
    depth = estimator.getMaxDepth()
    max_bins = estimator.getMaxBins()
    schema = StructType.fromDDL(NODE_SCHEMA)
    tree_weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    min_weight_fraction = estimator.getMinWeightFractionPerNode()

    def fit_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        inputs = arrow_to_matrix(table["inputs"])
        weights = table["weight"].to_numpy().astype(float)
        thresholds = [
            _find_split_thresholds(column, weights, max_bins) for column in inputs.T
        ]
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, inputs.T)
            ]
        )
        row_indices = np.arange(len(table))
        margins = np.zeros(len(table))
        targets = signed_labels = 2.0 * table["label"].to_numpy() - 1
        for tree_id, tree_weight in enumerate(tree_weights):
            terms = np.array([weights, weights * targets, weights * targets * targets])
            tree = _RegressionTreeBuilder(
                bins,
                thresholds,
                terms,
                depth,
                min_weight_fraction * weights.sum(),
                [],
                np.empty(len(table)),
            )
            tree.grow(row_indices, sum(tree.sides(row_indices))[:, 0, 0])
            margins += tree_weight * tree.predictions
            # Rounding breaks ties between equally good splits, so results must be bit-identical across executors.
            targets = (
                4 * signed_labels / (1 + portable_exp(2 * signed_labels * margins))
            )
            rows = [{"treeID": tree_id, "nodeData": node} for node in tree.nodes]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return build_ensemble_model(
        GBTClassificationModel,
        weighted_rows.mapInArrow(fit_trees, schema),
        tree_weights,
        estimator,
        num_features,
        2,
    )
