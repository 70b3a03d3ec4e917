"""Queries that train classifiers to predict a comment's cluster from its features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dissensus.defaults import MODELS, STUDY_KS
from dissensus.operators import labelling, splits, training
from dissensus.operators.features import get_comment_communities, comment_features
from dissensus.plans import chain, classification
from dissensus.plans.study import Study
from dissensus.session import create_small_dataframe
from dissensus.sources.models import load_classifier
from dissensus.sources.output import Output
from dissensus.sources.tables import Dataset


def _build_examples(dataset: Dataset) -> DataFrame:
    return labelling.examples(
        comment_features(dataset.annotations), dataset.clusters, STUDY_KS
    )


def _load_stored_split(dataset: Dataset) -> DataFrame:
    return splits.apply_stored_split(
        comment_features(dataset.annotations),
        dataset.clusters,
        dataset.holdout,
        STUDY_KS,
    )


def _train(dataset: Dataset, model: str) -> DataFrame:
    output = Output.scratch(dataset.spark, model)
    return classification.train(
        comment_features(dataset.annotations),
        dataset.clusters,
        dataset.holdout,
        output,
        model,
    )


def find_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constant columns and write the examples without them."""
    examples = _build_examples(Dataset(spark, data_dir))
    return classification.drop_constant_columns(
        examples, Output.scratch(spark, "examples")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a 90/10 train/test split, stratified by cluster."""
    dataset = Dataset(spark, data_dir)
    examples = labelling.examples(
        get_comment_communities(dataset.annotations), dataset.clusters, STUDY_KS
    )
    return splits.assign_stratified_split(examples).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the stored split's training examples to five stratified folds."""
    train_examples = _load_stored_split(Dataset(spark, data_dir)).filter(
        F.col("split") == "train"
    )
    return splits.assign_stratified_folds(
        train_examples.select("k", *splits.EXAMPLE_KEY, "cluster")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster distribution of the stored training and test sets."""
    return splits.compute_class_distribution(
        _load_stored_split(Dataset(spark, data_dir))
    )


def scaled_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the five predictors using statistics from the stored split's training set."""
    return splits.standardize_predictors(_load_stored_split(Dataset(spark, data_dir)))


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a multinomial logistic regression for k=4, then score the holdout set."""
    return _train(Dataset(spark, data_dir), "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 100-tree random forest for k=4, then score the holdout set."""
    return _train(Dataset(spark, data_dir), "random_forest").drop("probability")


def train_boosted_trees_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees (depth 6, high learning rate) for k=4, then score the holdout set."""
    return _train(Dataset(spark, data_dir), "boosted_trees_deep").drop("probability")


def train_boosted_trees_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees (depth 5, low learning rate) for k=4, then score the holdout set."""
    return _train(Dataset(spark, data_dir), "boosted_trees_light").drop("probability")


def cross_validate(
    spark: SparkSession, data_dir: str, model: str = classification.DEFAULT_MODEL
) -> DataFrame:
    """Fit a new model for each stored fold and return its seven evaluation metrics."""
    dataset = Dataset(spark, data_dir)
    features = comment_features(dataset.annotations)
    folds = dataset.table("fold_predictions")
    return classification.cross_validate(
        features, dataset.clusters, folds, Output.scratch(spark, "folds"), model
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the logistic regression model, then predict a cluster for every comment."""
    dataset = Dataset(spark, data_dir)
    output = Output.scratch(spark, "scores")
    model_dir = classification.fit_and_save(
        comment_features(dataset.annotations), dataset.clusters, dataset.holdout, output
    )
    if model_dir is None:
        return create_small_dataframe(
            spark, [], "comment_id string, predicted int, probability double"
        )
    return classification.score(
        dataset.annotations, load_classifier(spark, model_dir), output
    )


def linear_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictors by their logistic regression coefficients."""
    classifiers = training.train(
        _load_stored_split(Dataset(spark, data_dir)), ["logistic_regression"]
    )
    return training.rank_feature_importances(spark, classifiers).drop(
        "model", "measure"
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictors by each tree model's own feature importance measure."""
    tree_models = [model for model in MODELS if model != "logistic_regression"]
    return training.rank_feature_importances(
        spark, training.train(_load_stored_split(Dataset(spark, data_dir)), tree_models)
    )


def classifier_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, refit and test all four models for k=3 and k=4."""
    return classification.experiment(
        _build_examples(Dataset(spark, data_dir)), Output.scratch(spark, "experiment")
    )


def run_full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end, including clustering, and return the results per community."""
    study = Study(
        Dataset(spark, data_dir).path("annotations"),
        Output.scratch(spark, "study").parquet,
    )
    study.run()
    return study.summary()


def run_staged_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study as separate jobs with intermediate CSV tables, and summarize each community across stages."""
    output = Output.scratch(spark, "chain")
    chain.run_pipeline(Dataset(spark, data_dir).annotations, output)
    return chain.summarize_pipeline(output)
