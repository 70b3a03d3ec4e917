"""Logistic regression, random forest and gradient-boosted tree models, trained on scaled, weighted cells."""

import math
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dissensus.operators import convergence
from dissensus.operators.cells import CellSummary
from dissensus.operators.counted_boosting import fit_weighted_gbt
from dissensus.operators.counted_forest import fit_weighted_forest
from dissensus.sources.scratch import new_scratch_path

INPUTS = "_inputs"
PROBABILITIES = "_probabilities"
# The random forest stores a sample count and node ID per row and tree, so a task of this size uses about 250 MB.
MAX_TASK_ROWS = 2**18
# Minimum rows to justify a task's overhead. A fit with at least twice this many always uses multiple tasks.
MIN_TASK_ROWS = 3000
# Up to this many examples, the random forest trains on one row per example. Above it, it trains on aggregated counts.
MAX_EXPANDED_ROWS = 2**18
MAX_ITERATIONS = 1000
# Most logistic regression fits converge within this many MLlib iterations. A very small cluster can require hundreds.
USUAL_ITERATIONS = 30

_NO_VARIANCE = 1e-12
# Use more bins than any feature has distinct values, so that the trees can split between any two values.
_BINS = 1024
_COLUMNS = {
    "featuresCol": INPUTS,
    "labelCol": "label",
    "weightCol": "weight",
    "probabilityCol": PROBABILITIES,
    "rawPredictionCol": "_margins",
    "predictionCol": "_class",
}


def _affine_transform_sql(matrix: np.ndarray, offsets: np.ndarray) -> str:
    """Build a SQL array expression for `matrix @ inputs + offsets`."""
    row_exprs = (
        " + ".join(
            [
                f"({offset!r}D)",
                *(f"({coef!r}D) * {INPUTS}[{index}]" for index, coef in enumerate(row)),
            ]
        )
        for row, offset in zip(matrix.tolist(), offsets.tolist())
    )
    return f"array({', '.join(row_exprs)})"


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one weight vector and intercept per class."""

    weights: np.ndarray
    intercepts: np.ndarray

    def margins_sql(self) -> str:
        return _affine_transform_sql(self.weights, self.intercepts)

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add softmax class probabilities, using expressions that support whole-stage codegen."""
        class_indices = range(len(self.intercepts))
        exp_sql = ", ".join(
            f"exp(_margins[{index}] - array_max(_margins))" for index in class_indices
        )
        sum_sql = " + ".join(f"_odds[{index}]" for index in class_indices)
        softmax_sql = ", ".join(
            f"_odds[{index}] / ({sum_sql})" for index in class_indices
        )
        return (
            rows.withColumn("_margins", F.expr(self.margins_sql()))
            .withColumn("_odds", F.expr(f"array({exp_sql})"))
            .withColumn(PROBABILITIES, F.expr(f"array({softmax_sql})"))
        )


@dataclass(frozen=True)
class RandomForestModel:
    """A wrapper around a fitted MLlib random forest classifier."""

    trees: RandomForestClassificationModel

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a column of class probabilities."""
        scored_df = self.trees.transform(
            rows.withColumn(INPUTS, array_to_vector(INPUTS))
        )
        return scored_df.withColumn(PROBABILITIES, vector_to_array(PROBABILITIES))


@dataclass(frozen=True)
class BoostingSettings:
    depth: int
    learning_rate: float
    min_leaf_rows: int = 0
    rounds: int = 100


def build_class_codes(num_classes: int) -> list[dict[int, int]]:
    """Encode each class, most frequent first, as a binary search path: a map from decision ID to binary label.

    Classes are assigned to the leaves of a binary tree alternately from both ends, and decision d tests whether the
    leaf position is >= d. The number of leaves is a power of two, so all codes have the same length.
    """
    depth = (num_classes - 1).bit_length()
    positions = [
        2**depth - 1 - index // 2 if index % 2 else index // 2
        for index in range(num_classes)
    ]
    return [
        {(position >> bit | 1) << bit: position >> bit & 1 for bit in range(depth)}
        for position in positions
    ]


@dataclass(frozen=True)
class BoostedTreesModel:
    """A GBT model that predicts the binary decisions from `build_class_codes`. Its last feature is the decision ID."""

    trees: GBTClassificationModel
    classes: int

    @property
    def questions(self) -> list[int]:
        """The IDs of the decisions that separate classes, excluding those that only rule out unused leaves."""
        outcomes = {
            entry for code in build_class_codes(self.classes) for entry in code.items()
        }
        return sorted(
            decision
            for decision, label in outcomes
            if label and (decision, 0) in outcomes
        )

    def asking(self, decision: int) -> GBTClassificationModel:
        """Return a copy of the model with feature and probability columns specific to the given decision."""
        model = self.trees.copy().setRawPredictionCol("").setPredictionCol("")
        return model.setFeaturesCol(f"_asked{decision}").setProbabilityCol(
            f"_answers{decision}"
        )

    def shares_sql(self, as_array: Callable[[str], str] = str) -> str:
        """Build SQL for the class probabilities, each the product of the decision probabilities along its path."""
        factors = (
            [
                f"{as_array(f'_answers{decision}')}[{code[decision]}]"
                for decision in self.questions
                if decision in code
            ]
            for code in build_class_codes(self.classes)
        )
        return f"array({', '.join(map(' * '.join, factors))})"

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a column of class probabilities."""
        for decision in self.questions:
            model = self.asking(decision)
            inputs = array_to_vector(F.array_append(INPUTS, float(decision)))
            scored_df = model.transform(rows.withColumn(model.getFeaturesCol(), inputs))
            rows = scored_df.withColumn(
                model.getProbabilityCol(), vector_to_array(model.getProbabilityCol())
            )
        return rows.withColumn(PROBABILITIES, F.expr(self.shares_sql()))

    def nodes(self) -> DataFrame:
        """Return MLlib's saved node data, one row per `tree` and `node`. Leaf nodes have a negative `feature`."""
        spark = SparkSession.active()
        model_path = new_scratch_path(spark, "trees")
        self.trees.save(model_path)
        return spark.read.parquet(f"{model_path}/data").selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.leftChild AS left_child",
            "nodeData.rightChild AS right_child",
        )

    def split_counts(self) -> np.ndarray:
        """Return the number of splits on each feature across all trees, excluding the decision ID feature."""
        counts = dict(self.nodes().groupBy("feature").count().collect())
        return np.array(
            [counts.get(feature, 0) for feature in range(self.trees.numFeatures - 1)]
        )


def _order_deterministically(cells: DataFrame) -> DataFrame:
    """Sort the cells in a single partition, since floating-point sums and random sampling depend on row order.

    The number of cells per fit has a small, enforced limit. More partitions would only add tasks to
    each of MLlib's many jobs; parallelism comes from running the fits concurrently.
    """
    return cells.coalesce(1).sortWithinPartitions(*cells.columns)


def _class_index(training: CellSummary) -> Column:
    return F.expr(
        f"array_position(array({', '.join(map(str, training.clusters))}), cluster) - 1"
    )


def _build_training_table(
    cells: DataFrame, inputs: Column, num_features: int, training: CellSummary
) -> DataFrame:
    label = _class_index(training).cast("double")
    # The metadata avoids two MLlib jobs that would otherwise infer the number of classes and features.
    return cells.select(
        array_to_vector(inputs).alias(
            INPUTS, metadata={"ml_attr": {"num_attrs": num_features}}
        ),
        label.alias(
            "label",
            metadata={
                "ml_attr": {"type": "nominal", "num_vals": len(training.clusters)}
            },
        ),
        "weight",
    )


def _compute_principal_axes(cells: DataFrame, num_features: int) -> np.ndarray:
    """Return one row per principal axis with non-zero variance. The optimal weights along the other axes are 0."""
    terms = ["1", *(f"{INPUTS}[{index}]" for index in range(num_features))]
    moment_exprs = (
        f"sum(weight * {left} * {right}) / sum(weight)"
        for left in terms
        for right in terms
    )
    moments = np.reshape(
        cells.agg(F.expr(f"array({', '.join(moment_exprs)})")).collect()[0][0],
        (num_features + 1, -1),
    )
    variances, axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    )
    return axes.T[variances > _NO_VARIANCE * variances.max()]


def fit_logistic_regression(cells: DataFrame, training: CellSummary) -> LinearModel:
    """Fit a multinomial logistic regression, minimising total log loss plus half the squared L2 norm of the weights.

    The features are strongly correlated, and each optimiser iteration is a Spark job. Rotating the features
    onto their principal axes preserves the loss and penalty, but usually saves most of the iterations.

    MLlib stops at its default tolerance or after `USUAL_ITERATIONS`, then Newton steps run until the gradient is small.
    If they fail, the fit is retried from scratch with MLlib's full iteration budget. A second failure raises.
    """
    cells, num_examples = _order_deterministically(cells), sum(training.sizes)
    axes = _compute_principal_axes(cells, len(training.predictors))
    rotated_inputs = F.expr(_affine_transform_sql(axes, np.zeros(len(axes))))
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / num_examples,
        standardization=False,
        **_COLUMNS,
    )
    labelled_df = cells.select(
        rotated_inputs.alias("inputs"), _class_index(training).alias("label"), "weight"
    )

    def fit_and_refine(max_iterations: int) -> LinearModel:
        model = estimator.setMaxIter(max_iterations).fit(
            _build_training_table(cells, rotated_inputs, len(axes), training)
        )
        initial_parameters = np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )
        parameters = convergence.converge(labelled_df, initial_parameters, num_examples)
        return LinearModel(parameters[:, :-1] @ axes, parameters[:, -1])

    iteration_budget = MAX_ITERATIONS - convergence.MAX_STEPS
    if iteration_budget > USUAL_ITERATIONS:
        with suppress(convergence.ConvergenceError, np.linalg.LinAlgError):
            return fit_and_refine(USUAL_ITERATIONS)
    return fit_and_refine(iteration_budget)


def forest_shares(cells: DataFrame, num_examples: int) -> DataFrame:
    """Partition cells by cumulative weight, returning one row per cell and `task` with its example count in `rows`.

    Small datasets get smaller partitions to use multiple cores. MLlib draws bootstrap samples row by row within each
    partition, so the layout must depend only on the counts. The unpartitioned window is safe because there are few cells.
    """
    task_size = min(128 * math.isqrt(num_examples), MAX_TASK_ROWS)
    if task_size >= num_examples >= 2 * MIN_TASK_ROWS:
        task_size = math.ceil(num_examples / 2)
    cumulative_window = Window.orderBy(INPUTS, "cluster").rowsBetween(
        Window.unboundedPreceding, 0
    )
    exploded_df = cells.withColumn(
        "end", F.sum("weight").over(cumulative_window)
    ).selectExpr(
        "*",
        f"explode(sequence(int((end - weight) DIV {task_size}), int((end - 1) DIV {task_size}))) AS task",
    )
    row_count_sql = f"int(least(end, (task + 1L) * {task_size}) - greatest(end - weight, task * {task_size}L)) AS rows"
    allocations_df = exploded_df.selectExpr("task", "cluster", INPUTS, row_count_sql)
    return allocations_df.repartitionById(
        math.ceil(num_examples / task_size), "task"
    ).sortWithinPartitions(INPUTS, "cluster")


def fit_random_forest(
    cells: DataFrame, training: CellSummary, seed: int
) -> RandomForestModel:
    """Fit a random forest of 100 trees, each on a bootstrap sample of all examples."""
    estimator = RandomForestClassifier(
        numTrees=100,
        maxDepth=30,
        maxBins=_BINS,
        impurity="gini",
        cacheNodeIds=True,
        featureSubsetStrategy=str(min(2, len(training.predictors))),
        seed=seed,
        **_COLUMNS,
    )
    if sum(training.sizes) > MAX_EXPANDED_ROWS:
        labelled_df = cells.select(
            F.col(INPUTS).alias("inputs"),
            _class_index(training).alias("label"),
            "weight",
        )
        return RandomForestModel(
            fit_weighted_forest(
                labelled_df, estimator, len(training.predictors), len(training.clusters)
            )
        )
    examples_df = forest_shares(cells, sum(training.sizes)).selectExpr(
        "*", "explode(array_repeat(1, rows)) AS weight"
    )
    # Copying drops the training summary, which references the SparkSession and can't be serialised to executors.
    return RandomForestModel(
        estimator.fit(
            _build_training_table(
                examples_df, F.col(INPUTS), len(training.predictors), training
            )
        ).copy()
    )


def fit_boosted_trees(
    cells: DataFrame, training: CellSummary, settings: BoostingSettings, seed: int
) -> BoostedTreesModel | None:
    """Fit a single GBT ensemble on the binary decisions that encode each class, since MLlib's GBT is binary-only.

    Every example expands to the same number of decisions, so all have equal weight, and a leaf's weight fraction is at
    most its fraction of the examples. The minimum leaf size is therefore measured in examples. A leaf that covers only
    some of the decisions counts its examples fractionally. Return None if there are too few examples for two leaves.
    """
    num_classes = len(training.clusters)
    num_features = len(training.predictors)
    num_examples = sum(training.sizes)
    if num_examples < 2 * settings.min_leaf_rows:
        return None
    map_args = (
        ", ".join(f"{decision}D, {label}D" for decision, label in code.items())
        for code in build_class_codes(num_classes)
    )
    class_code = F.expr(
        f"array({', '.join(f'map({entries})' for entries in map_args)})"
    )[_class_index(training)]
    exploded_df = _order_deterministically(
        cells.select("*", F.explode(class_code).alias("question", "label"))
    )
    labelled_df = exploded_df.select(
        F.array_append(INPUTS, F.col("question")).alias("inputs"), "label", "weight"
    )
    estimator = GBTClassifier(
        featuresCol=INPUTS,
        weightCol="weight",
        maxIter=settings.rounds,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minWeightFractionPerNode=max(settings.min_leaf_rows - 0.5, 0) / num_examples,
        maxBins=_BINS,
        seed=seed,
    )
    return BoostedTreesModel(
        fit_weighted_gbt(labelled_df, estimator, num_features + 1), num_classes
    )
