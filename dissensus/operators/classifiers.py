"""The four classifiers that predict a comment's cluster from its predictors."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dissensus.defaults import MODELS, PREDICTORS, SEED
from dissensus.operators.cells import (
    CellSummary,
    Key,
    matches_group_key,
    summarize_cells,
)
from dissensus.operators.mllib_models import (
    INPUTS,
    PROBABILITIES,
    BoostedTreesModel,
    BoostingSettings,
    RandomForestModel,
    LinearModel,
    fit_boosted_trees,
    fit_logistic_regression,
    fit_random_forest,
)
from dissensus.operators.scaling import Scaling
from dissensus.session import run_concurrently, create_small_dataframe
from dissensus.sources.schemas import DOUBLE, INT, STRING, build_schema
from dissensus.sources.scratch import materialize

BOOSTING = {
    "boosted_trees_deep": BoostingSettings(depth=6, learning_rate=0.3),
    "boosted_trees_light": BoostingSettings(
        depth=5, learning_rate=0.1, min_leaf_rows=20
    ),
}
# The feature importance measure used by each model. The measures can't be compared across models.
IMPORTANCE_MEASURES = {
    "logistic_regression": "mean_absolute_weight",
    "random_forest": "impurity_decrease",
    "boosted_trees_deep": "total_gain",
    "boosted_trees_light": "split_count",
}
# Each boosted fit is a single task, so all 24 in the experiment run concurrently. Two more fits use the idle cores.
MAX_CONCURRENT_FITS = 26

Model = LinearModel | RandomForestModel | BoostedTreesModel
# Feature importances keyed by (k, model name).
Importances = Mapping[tuple[int, str], Mapping[str, float]]

_LONGEST_FIRST = (
    "boosted_trees_deep",
    "boosted_trees_light",
    "random_forest",
    "logistic_regression",
)


@dataclass(frozen=True)
class Classifier:
    """A fitted model with the scaling and training metadata needed to score unscaled features.

    Training is skipped if there is only one cluster, all predictors are constant, or there are too few
    examples for two leaves. `model` is then None, and the most frequent cluster is predicted.
    """

    name: str
    scaling: Scaling
    training: CellSummary
    model: Model | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely cluster as `predicted`, along with its `probability`."""
        scored = self._with_probabilities(df)
        probability = F.array_max(PROBABILITIES)
        position = F.array_position(PROBABILITIES, probability).cast("int")
        predicted = F.element_at(F.lit(list(self.training.clusters)), position)
        return scored.select(
            *df.columns, predicted.alias("predicted"), probability.alias("probability")
        )

    def decisions(
        self, combinations: DataFrame, group_cols: Sequence[str], key: Key
    ) -> DataFrame:
        """Score the predictor combinations in group `key`, adding the classifier's name as `model`."""
        return self.predict(
            combinations.filter(matches_group_key(group_cols, key))
        ).withColumn("model", F.lit(self.name))

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        model, sizes = self.model, self.training.sizes
        if model is None:
            return df.withColumn(
                PROBABILITIES, F.lit([size / sum(sizes) for size in sizes])
            )
        return model.with_probabilities(
            df.withColumn(INPUTS, self.scaling.of_columns(self.training.predictors))
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances, with 0 for constant predictors. Tree model importances sum to 1.

        The result is empty if the training data had fewer than two clusters.
        """
        if len(self.training.clusters) < 2:
            return {}
        importance_by_predictor = dict(
            zip(self.training.predictors, map(float, self._measure()))
        )
        return {
            name: importance_by_predictor.get(name, 0.0)
            for name in self.scaling.columns
        }

    def _measure(self) -> Sequence[float]:
        model = self.model
        if model is None:
            return ()
        if isinstance(model, LinearModel):
            return np.abs(model.weights).mean(axis=0)
        if IMPORTANCE_MEASURES[self.name] == "split_count":
            values = model.split_counts()
        else:
            values = model.trees.featureImportances.toArray()[
                : len(self.training.predictors)
            ]
        return values / (values.sum() or 1)


@dataclass(frozen=True)
class Fit:
    """A planned fit of one model on the group of cells whose `by` columns equal `key`."""

    name: str
    cells: DataFrame
    by: Sequence[str]
    key: Key
    scaling: Scaling
    training: CellSummary
    seed: int

    def run(self) -> Classifier:
        return Classifier(self.name, self.scaling, self.training, self._model())

    def _model(self) -> Model | None:
        summary = self.training
        if len(summary.clusters) < 2 or not summary.predictors:
            return None
        inputs = self.scaling.of_columns(summary.predictors).alias(INPUTS)
        scaled = self.cells.filter(matches_group_key(self.by, self.key)).select(
            "cluster", inputs, "weight"
        )
        if self.name in BOOSTING:
            return fit_boosted_trees(scaled, summary, BOOSTING[self.name], self.seed)
        if self.name == "random_forest":
            return fit_random_forest(scaled, summary, self.seed)
        return fit_logistic_regression(scaled, summary)


def plan_fits(
    cells: DataFrame,
    group_cols: Sequence[str],
    scalings: Mapping[int, Scaling],
    models: Sequence[str],
    seed: int,
) -> list[Fit]:
    """Plan one fit per model and group of materialised cells, longest tasks first. `group_cols` must start with k."""
    unknown = set(models) - set(MODELS)
    if unknown:
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {', '.join(MODELS)}"
        )
    summaries = summarize_cells(cells, group_cols)
    return [
        Fit(name, cells, group_cols, key, scalings[key[0]], summary, seed)
        for name in sorted(set(models), key=_LONGEST_FIRST.index)
        for key, summary in summaries.items()
    ]


def run_fits[T](spark: SparkSession, fits: Sequence[Callable[[], T]]) -> list[T]:
    """Run fits concurrently so that short fits use the idle time between the jobs of longer ones."""
    return run_concurrently(spark, fits, MAX_CONCURRENT_FITS)


def fit_classifiers(
    cells: DataFrame,
    group_cols: Sequence[str],
    scalings: Mapping[int, Scaling],
    models: Sequence[str] = MODELS,
    seed: int = SEED,
) -> dict[tuple[Key, str], Classifier]:
    """Run every fit from `plan_fits` and return the classifiers keyed by (group key, model name)."""
    fits = plan_fits(cells, group_cols, scalings, models, seed)
    classifiers = run_fits(cells.sparkSession, [fit.run for fit in fits])
    return {
        (fit.key, fit.name): classifier for fit, classifier in zip(fits, classifiers)
    }


def predictor_combinations(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Materialise the distinct predictor combinations in each group of cells."""
    return materialize(cells.select(*group_cols, *PREDICTORS).distinct())


def decision_schema(cells: DataFrame, group_cols: Sequence[str]) -> StructType:
    prediction_schema = build_schema(predicted=INT, probability=DOUBLE, model=STRING)
    return StructType(
        [*cells.select(*group_cols, *PREDICTORS).schema, *prediction_schema]
    )


def build_decision_table(
    classifiers: Mapping[tuple[Key, str], Classifier],
    cells: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Build a lookup table of each classifier's prediction for every predictor combination in its group.

    Joining comments to this table scores them without a tree traversal per comment. Each model is
    scored in a separate job so that no task has to load all the ensembles.
    """
    spark = cells.sparkSession
    combinations = predictor_combinations(cells, group_cols)

    def predict(key: Key, classifier: Classifier) -> DataFrame:
        return materialize(classifier.decisions(combinations, group_cols, key))

    dfs = run_concurrently(
        spark,
        [
            partial(predict, key, classifier)
            for (key, _), classifier in classifiers.items()
        ],
    )
    empty_df = create_small_dataframe(spark, [], decision_schema(cells, group_cols))
    decisions = reduce(lambda acc, df: acc.union(df), dfs, empty_df)
    return materialize(decisions.hint("rebalance"))
