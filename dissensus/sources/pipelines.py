"""Export a classifier as an ML pipeline of built-in stages, which any Spark program can load without this package."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from dissensus.operators.classifiers import Classifier
from dissensus.operators.mllib_models import (
    INPUTS,
    BoostedTreesModel,
    RandomForestModel,
    LinearModel,
)

# The tree model follows the scaling and VectorAssembler stages.
TREES_STAGE_INDEX = 2


def _build_tree_stages(
    tree_model: Transformer, input_cols: Sequence[str]
) -> tuple[list[Transformer], list[str]]:
    """Return the assembler and tree model stages, along with their output column names."""
    output_cols = [
        tree_model.getFeaturesCol(),
        tree_model.getProbabilityCol(),
        tree_model.getRawPredictionCol(),
        tree_model.getPredictionCol(),
    ]
    return [
        VectorAssembler(inputCols=list(input_cols), outputCol=output_cols[0]),
        tree_model,
    ], list(filter(None, output_cols))


def _vector_to_array_sql(vector: str) -> str:
    """Return a SQL expression that converts a dense vector to an array.

    Spark SQL can't index vectors, but a dense vector's string form is valid JSON with full precision.
    """
    return f"from_json(CAST({vector} AS STRING), 'array<double>')"


def build_scoring_pipeline(classifier: Classifier) -> PipelineModel:
    """Build a pipeline that scales and scores features, adding the same `predicted` and `probability` as the classifier."""
    model = classifier.model
    training_summary = classifier.training
    scaled_exprs = {
        f"_scaled_{name}": classifier.scaling.sql(name)
        for name in training_summary.predictors
    }
    preprocess_exprs, stages, temp_cols = (
        {**scaled_exprs, INPUTS: f"array({', '.join(scaled_exprs)})"},
        [],
        [],
    )
    match model:
        case LinearModel():
            preprocess_exprs["_margins"] = model.margins_sql()
            probabilities_sql = "transform(_margins, own -> 1 / aggregate(_margins, 0D, (sum, other) -> sum + exp(other - own)))"
        case RandomForestModel():
            stages, temp_cols = _build_tree_stages(model.trees, scaled_exprs)
            preprocess_exprs, probabilities_sql = scaled_exprs, _vector_to_array_sql(
                model.trees.getProbabilityCol()
            )
        case BoostedTreesModel():
            for class_index in model.questions:
                preprocess_exprs[f"_question{class_index}"] = f"{class_index}D"
                class_stages, output_cols = _build_tree_stages(
                    model.asking(class_index),
                    [*scaled_exprs, f"_question{class_index}"],
                )
                stages = stages + class_stages
                temp_cols = temp_cols + output_cols
            probabilities_sql = model.shares_sql(_vector_to_array_sql)
        case _:
            probabilities_sql = f"array({', '.join(f'{size}D / {sum(training_summary.sizes)}' for size in training_summary.sizes)})"

    clusters_sql = ", ".join(map(str, training_summary.clusters))
    preprocess_sql = f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in preprocess_exprs.items())} FROM __THIS__"
    predict_sql = f"""
        SELECT * EXCEPT ({", ".join([*preprocess_exprs, *temp_cols])}, _shares),
            array({clusters_sql})[array_position(_shares, array_max(_shares)) - 1] AS predicted,
            array_max(_shares) AS probability
        FROM (SELECT *, {probabilities_sql} AS _shares FROM __THIS__)"""
    return PipelineModel(
        [
            SQLTransformer(statement=preprocess_sql),
            *stages,
            SQLTransformer(statement=predict_sql),
        ]
    )
