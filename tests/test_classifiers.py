import json
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dissensus.defaults import METRICS, MODELS, PREDICTORS
from dissensus.operators import convergence, labelling, mllib_models, training
from dissensus.operators.classifiers import fit_classifiers
from dissensus.operators.features import comment_features
from dissensus.operators.scaling import Scaling
from dissensus.plans import classification
from dissensus.queries import comments_sql, training_sql
from dissensus.queries import training as queries
from dissensus.queries.clusters_sql import EXAMPLES
from dissensus.sources.models import load_classifier, save_classifier
from dissensus.sources.scratch import materialize
from dissensus.sources.tables import Dataset
from tests import by_hand
from tests.compare import assert_rows_equal, with_read_counter, query_to_pandas
from tests.conftest import boosting_rounds

INPUT_COLUMNS = list(PREDICTORS)
FEATURE_COMBINATIONS = [
    (np.log2(n), 0.0, n, bool(n % 2), d / 27) for n in range(1, 7) for d in range(n + 1)
]


def parts(data_dir, k=4):
    rows = query_to_pandas(training_sql.SCALED_MODEL_INPUTS, data_dir).query(
        f"k == {k}"
    )
    return rows.query("split == 'train'"), rows.query("split == 'test'")


def fit_reference_parameters(train):
    return by_hand.logistic_regression(
        train[INPUT_COLUMNS].to_numpy(float), train["cluster"].to_numpy()
    )


def standardize(rows, by):
    values = rows[INPUT_COLUMNS].astype(float)
    reference = by[INPUT_COLUMNS].astype(float)
    return rows.assign(**((values - reference.mean()) / reference.std(ddof=0)))


def assert_exact_logistic_predictions(scored, train):
    probs = by_hand.class_probabilities(
        scored[INPUT_COLUMNS].to_numpy(float), fit_reference_parameters(train)
    )
    assert np.allclose(scored["probability"], probs.max(axis=1), atol=1e-4)
    predicted_indices = np.searchsorted(
        np.unique(train["cluster"]), scored["predicted"]
    )
    assert np.allclose(
        probs[np.arange(len(predicted_indices)), predicted_indices],
        probs.max(axis=1),
        atol=1e-4,
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_logistic_regression_matches_reference_predictions(spark, folder):
    train, test = parts(folder)
    scored = (
        queries.train_logistic_regression(spark, folder)
        .toPandas()
        .merge(test, how="outer")
    )
    assert len(scored) == len(test) and (scored["actual"] == scored["cluster"]).all()
    assert_exact_logistic_predictions(scored, train)


def test_linear_importances_match_reference_coefficients(spark, folder):
    for k, rows in (
        queries.linear_feature_importance(spark, folder).toPandas().groupby("k")
    ):
        weights = np.abs(fit_reference_parameters(parts(folder, k)[0])[:, :-1]).mean(
            axis=0
        )
        assert np.allclose(
            rows.set_index("feature")["importance"][INPUT_COLUMNS], weights, atol=1e-4
        )
        assert list(rows.sort_values("importance", ascending=False)["rank"]) == [
            1,
            2,
            3,
            4,
            5,
        ]


def fit_cells(spark, rows, model):
    cells = pd.DataFrame(rows, columns=["k", "cluster", *INPUT_COLUMNS, "weight"])
    df = spark.createDataFrame(cells)
    (classifier,) = fit_classifiers(
        df, ["k"], Scaling.fit_per_k(df, INPUT_COLUMNS, "weight"), [model]
    ).values()
    return cells, df, classifier


def assert_minimises_loss(classifier, rows, sample_weights):
    means = np.array(classifier.scaling.means)
    stds = np.array(classifier.scaling.stds)
    scaled = (rows[INPUT_COLUMNS].to_numpy(float) - means) / np.where(
        stds > 0, stds, np.inf
    )
    reference = by_hand.logistic_regression(
        scaled, rows["cluster"].to_numpy(), sample_weights
    )
    assert np.allclose(
        list(classifier.importances().values()),
        np.abs(reference[:, :-1]).mean(axis=0),
        atol=1e-3,
    )


def assert_exact_weights(spark, rows):
    cells, _, classifier = fit_cells(spark, rows, "logistic_regression")
    assert_minimises_loss(classifier, cells, cells["weight"].to_numpy())


def test_logistic_weights_match_reference_with_extreme_class_imbalance(spark):
    rng = np.random.default_rng(1)
    rows = [
        (4, cluster, *x, rng.integers(1, 100_000))
        for x in FEATURE_COMBINATIONS
        for cluster in (0, 1, 2)
    ]
    assert_exact_weights(spark, [*rows, (4, 3, *FEATURE_COMBINATIONS[5], 2)])


def gradient_norm(classifier, cells):
    scaled = (
        cells[INPUT_COLUMNS].to_numpy(float) - classifier.scaling.means
    ) / classifier.scaling.stds
    model = classifier.model
    probs = by_hand.class_probabilities(
        scaled, np.column_stack([model.weights, model.intercepts])
    )
    errors = (
        probs - (cells[["cluster"]].to_numpy() == classifier.training.clusters)
    ) * cells[["weight"]].to_numpy()
    return np.linalg.norm(
        np.column_stack([errors.T @ scaled + model.weights, errors.sum(axis=0)])
    )


def make_varied_cells(max_weight):
    rng = np.random.default_rng(2)
    combinations = [(x[0], rng.random(), *x[2:]) for x in FEATURE_COMBINATIONS]
    rows = [
        (4, cluster, *x, rng.integers(1, max_weight))
        for x in combinations
        for cluster in (0, 1, 2)
    ]
    return [*rows, (4, 3, *combinations[5], 2)]


@pytest.mark.parametrize("largest, first_iterations", [(10**9, 900), (100, 1)])
def test_logistic_fit_converges_to_gradient_tolerance(
    spark, monkeypatch, largest, first_iterations
):
    monkeypatch.setattr(
        mllib_models, "MAX_ITERATIONS", convergence.MAX_STEPS + first_iterations
    )
    cells, _, classifier = fit_cells(
        spark, make_varied_cells(largest), "logistic_regression"
    )
    assert gradient_norm(classifier, cells) <= 2 * convergence.get_gradient_tolerance(
        cells["weight"].sum()
    )


def test_logistic_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(convergence, "MAX_STEPS", 2)
    monkeypatch.setattr(mllib_models, "MAX_ITERATIONS", 3)
    with pytest.raises(convergence.ConvergenceError, match="gradient"):
        fit_cells(spark, make_varied_cells(100), "logistic_regression")


def test_experiment_saves_converged_logistic_model_with_class_imbalance(spark, output):
    rng = np.random.default_rng(1)
    rows = [
        (4, cluster, *x)
        for x in FEATURE_COMBINATIONS
        for cluster in (0, 1, 2)
        for _ in range(rng.integers(1, 2000))
    ]
    examples = pd.DataFrame(
        [*rows, *[(4, 3, *FEATURE_COMBINATIONS[5])] * 2],
        columns=["k", "cluster", *INPUT_COLUMNS],
    )
    examples = examples.assign(comment_id=examples.index.astype(str), subreddit="place")
    classification.experiment(
        spark.createDataFrame(examples), output, [4], ["logistic_regression"]
    )
    saved_model = load_classifier(
        spark, classification.get_model_dir(output, 4, "logistic_regression")
    )
    holdout_ids = pd.read_parquet(output.path("holdout_labels"))["comment_id"]
    cells = (
        examples[~examples["comment_id"].isin(holdout_ids)]
        .value_counts(["cluster", *INPUT_COLUMNS])
        .reset_index()
    )
    assert_minimises_loss(saved_model, cells, cells["count"].to_numpy())


def test_experiment_scans_annotations_once(spark, awkward_data, output, as_if_large):
    data = Dataset(spark, awkward_data)
    annotations, rows_read = with_read_counter(data.annotations, "id")
    examples = labelling.examples(comment_features(annotations), data.clusters, [3])
    classification.experiment(examples, output, [3], ["logistic_regression"]).collect()
    assert rows_read.value == data.annotations.count()


def test_collinear_predictors_share_weight(spark):
    simple = (0.0, 0.0, 1, False, 0.0)
    mixed = (1.0, 1.0, 2, False, 2 / 27)
    assert_exact_weights(
        spark,
        [
            (4, 0, *simple, 30),
            (4, 1, *simple, 7),
            (4, 0, *mixed, 5),
            (4, 1, *mixed, 21),
        ],
    )


def test_saved_model_scores_every_comment(spark, awkward_data):
    train = query_to_pandas(EXAMPLES, awkward_data).merge(
        parts(awkward_data)[0][["k", "comment_id", "subreddit"]]
    )
    comments = standardize(
        query_to_pandas(comments_sql.features_by_comment_sql(), awkward_data), by=train
    )
    scored = (
        queries.score_with_saved_model(spark, awkward_data)
        .toPandas()
        .merge(comments, how="outer")
    )
    assert len(scored) == len(comments)
    assert_exact_logistic_predictions(scored, standardize(train, by=train))


def test_cross_validation_refits_with_each_fold_held_out(spark, awkward_data):
    folds = query_to_pandas(
        "SELECT k, comment_id, fold FROM fold_predictions", awkward_data
    )
    expected = []
    for k, rows in query_to_pandas(EXAMPLES, awkward_data).merge(folds).groupby("k"):
        rows = standardize(rows, by=rows)
        for fold, test in rows.groupby("fold"):
            train = rows.drop(test.index)
            probs = by_hand.class_probabilities(
                test[INPUT_COLUMNS].to_numpy(), fit_reference_parameters(train)
            )
            metrics = by_hand.metrics(
                test["cluster"].to_numpy(),
                np.unique(train["cluster"])[probs.argmax(axis=1)],
            )
            expected.append((k, fold, len(train), len(test), *metrics))
    scores = queries.cross_validate(spark, awkward_data)
    assert_rows_equal(
        scores.select("k", "fold", "train_rows", "test_rows", *METRICS), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.train_random_forest,
        queries.train_boosted_trees_deep,
        queries.train_boosted_trees_light,
    ],
)
def test_tree_accuracy_is_close_to_lookup_baseline(spark, medium_data, query):
    train, test = parts(medium_data)
    scored = query(spark, medium_data).toPandas().merge(test)
    assert len(scored) == len(test)
    assert (scored.groupby(INPUT_COLUMNS)["predicted"].nunique() == 1).all()
    assert (scored["predicted"] == scored["actual"]).mean() >= by_hand.lookup_accuracy(
        train, test
    ) - 0.02


def test_experiment_cv_accuracy_is_close_to_best_in_sample_fit(spark, medium_data):
    scores = (
        queries.classifier_experiment(spark, medium_data)
        .where("metric = 'accuracy'")
        .toPandas()
    )
    for k, rows in query_to_pandas(EXAMPLES, medium_data).groupby("k"):
        rows = standardize(rows, by=rows)
        probs = by_hand.class_probabilities(
            rows[INPUT_COLUMNS].to_numpy(), fit_reference_parameters(rows)
        )
        expected = dict.fromkeys(MODELS, by_hand.lookup_accuracy(rows, rows))
        expected["logistic_regression"] = (
            np.unique(rows["cluster"])[probs.argmax(axis=1)] == rows["cluster"]
        ).mean()
        assert scores[scores["k"] == k].set_index("model")[
            "cv_mean"
        ].to_dict() == pytest.approx(expected, abs=0.03)


@pytest.fixture(scope="module")
def separable(spark):
    """Return examples where the label count determines the cluster (10, 20 or 30) for k=3; k=2 has one cluster."""
    df = spark.range(1800).selectExpr(
        "explode(array(2, 3)) AS k",
        "string(id) AS comment_id",
        "'place' AS subreddit",
        "IF(id % 10 = 0, 'test', 'train') AS split",
        "1D AS emotional_entropy",
        "pmod(hash(id), 3) / 2 AS valence_mixing",
        "int(id % 9) AS multi_label_count",
        "false AS example_very_unclear",
        "pmod(hash(id, 1), 2) / 27 AS annotator_disagreement_score",
    )
    return materialize(
        df.withColumn(
            "cluster", F.expr("int(IF(k = 2, 7, 10 + 10 * (multi_label_count DIV 3)))")
        )
    )


@pytest.fixture(scope="module")
@boosting_rounds(8)
def trained(separable):
    classifiers, predictions = training.train_and_test(separable, MODELS)
    return classifiers, predictions.collect()


def test_all_models_fit_separable_and_single_cluster_data(trained):
    _, predictions = trained
    assert len(predictions) == 2 * 180 * len(MODELS)
    assert all(row.predicted == row.actual for row in predictions)
    assert all(row.probability == 1 for row in predictions if row.k == 2)


@boosting_rounds(8)
def test_models_are_independent_of_row_order_and_test_labels(separable, trained):
    relabelled_df = separable.withColumn(
        "cluster", F.expr("IF(split = 'test', 99, cluster)")
    )
    _, rerun_df = training.train_and_test(
        relabelled_df.repartition(5, "valence_mixing"), MODELS
    )
    assert sorted(rerun_df.drop("actual").collect()) == sorted(
        row[:4] + row[5:] for row in trained[1]
    )


@pytest.mark.parametrize("k", [2, 3])
def test_loaded_models_and_native_pipelines_reproduce_predictions(
    spark, separable, trained, tmp_path, k
):
    (classifiers, predictions), test_df = trained, separable.where(
        f"k = {k} AND split = 'test'"
    )
    for model in MODELS:
        save_classifier(spark, classifiers[k, model], str(tmp_path))
        scored_df = load_classifier(spark, str(tmp_path)).predict(test_df)
        expected = [
            (row.comment_id, row.predicted, row.probability)
            for row in predictions
            if row[:2] == (k, model)
        ]
        assert_rows_equal(
            scored_df.select("comment_id", "predicted", "probability"), expected
        )

        pipeline_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(test_df)
        assert pipeline_df.dtypes == scored_df.dtypes
        assert_rows_equal(
            pipeline_df.select("comment_id", "predicted", "probability"), expected
        )
        stages = [
            json.loads(path.read_text())["class"]
            for path in tmp_path.glob("pipeline/stages/*/metadata/part-*")
        ]
        assert stages and all(
            name.startswith("org.apache.spark.ml.") for name in stages
        )


def test_importances_rank_informative_predictor_first_and_are_zero_for_constants(
    spark, trained
):
    ranked = training.rank_feature_importances(spark, trained[0]).toPandas()
    assert set(ranked["k"]) == {3}
    assert list(ranked.query("rank == 1")["feature"]) == ["multi_label_count"] * len(
        MODELS
    )
    assert (
        ranked.query("feature in ('emotional_entropy', 'example_very_unclear')")[
            "importance"
        ]
        == 0
    ).all()
    totals = (
        ranked.query("model != 'logistic_regression'")
        .groupby("model")["importance"]
        .sum()
    )
    assert np.allclose(totals, 1)


@boosting_rounds(4)
def test_tree_importances_cover_each_k_and_model(spark, awkward_data):
    ranked = (
        queries.tree_feature_importance(spark, awkward_data)
        .toPandas()
        .groupby(["k", "model"])
    )
    assert ranked.ngroups == 6
    assert all(sorted(rows["feature"]) == sorted(PREDICTORS) for _, rows in ranked)


def test_forest_predicts_narrow_majority_class_in_large_cells(spark):
    # The margin exceeds four standard deviations of a row-level bootstrap, but is well within the noise of
    # any coarser resampling.
    rows = [
        (2, cluster, *x, 2650 if cluster == index % 2 else 2350)
        for index, x in enumerate(FEATURE_COMBINATIONS)
        for cluster in (0, 1)
    ]
    _, df, forest = fit_cells(spark, rows, "random_forest")
    scored = forest.predict(df.where("weight = 2650")).toPandas()
    assert (scored["predicted"] == scored["cluster"]).all()


@pytest.mark.parametrize("heaviest", [5000, 10**7, 10**8])
def test_forest_rows_per_task_are_bounded_with_skewed_weights(spark, heaviest):
    rows = [(0, [0.0], heaviest), (1, [0.0], 7), (0, [1.0], heaviest // 3)]
    cells_df = spark.createDataFrame(
        rows, f"cluster int, {mllib_models.INPUTS} array<double>, weight long"
    )
    chunks_df = mllib_models.forest_shares(cells_df, sum(weight for *_, weight in rows))
    rows_per_task = Counter()
    rows_per_cell = Counter()
    for chunk in chunks_df.withColumn("task", F.spark_partition_id()).collect():
        rows_per_task[chunk.task] += chunk.rows
        rows_per_cell[chunk.cluster, chunk[mllib_models.INPUTS][0]] += chunk.rows
    assert rows_per_cell == {(cluster, x): weight for cluster, (x,), weight in rows}
    assert (
        len(rows_per_task) > 1
        and max(rows_per_task.values()) <= mllib_models.MAX_TASK_ROWS
    )


def test_boosting_predicts_majority_class_with_feature_interactions(spark):
    majority_classes = np.random.default_rng(0).integers(
        3, size=len(FEATURE_COMBINATIONS)
    )
    rows = [
        (3, c, *x, 300 if c == majority else 100)
        for x, majority in zip(FEATURE_COMBINATIONS, majority_classes)
        for c in range(3)
    ]
    _, df, gbt = fit_cells(spark, rows, "boosted_trees_deep")
    assert (
        gbt.predict(df.where("weight = 300")).where("predicted != cluster").count() == 0
    )
    assert (
        gbt.model.trees.getNumTrees,
        max(tree.depth for tree in gbt.model.trees.trees),
    ) == (100, 6)


@boosting_rounds(2)
def test_boosting_learns_from_exactly_balanced_clusters(spark):
    rows = [(2, cluster, 0.0, 0.0, cluster, False, 0.0, 64) for cluster in (0, 1)]
    _, df, gbt = fit_cells(spark, rows, "boosted_trees_deep")
    assert gbt.predict(df).where("predicted != cluster").count() == 0


@boosting_rounds(4)
def test_boosting_enforces_minimum_leaf_size(spark):
    sizes = {0: (1, 19), 1: (0, 100), 2: (1, 20)}
    rows = [
        (2, cluster, 0.0, 0.0, label_count, False, 0.0, size)
        for label_count, (cluster, size) in sizes.items()
    ]
    _, df, gbt = fit_cells(spark, rows, "boosted_trees_light")
    below_min, above_min, at_min = (
        gbt.predict(df).orderBy("multi_label_count").collect()
    )
    assert below_min.probability == above_min.probability != at_min.probability


def count_examples_per_leaf(gbt, cells):
    """Traverse every tree for each cell's binary subproblems and count the distinct examples in each leaf."""
    nodes = {(row.tree, row.node): row for row in gbt.model.nodes().collect()}
    leaves = {}
    moments = dict(zip(gbt.scaling.columns, zip(gbt.scaling.means, gbt.scaling.stds)))
    class_codes = dict(
        zip(gbt.training.clusters, mllib_models.build_class_codes(gbt.model.classes))
    )
    for index, cell in cells.iterrows():
        scaled = [
            (cell[name] - moments[name][0]) / moments[name][1]
            for name in gbt.training.predictors
        ]
        for tree, subproblem in product(
            {tree for tree, _ in nodes}, class_codes[cell["cluster"]]
        ):
            node = nodes[tree, 0]
            inputs = [*scaled, subproblem]
            while node.feature >= 0:
                node = nodes[
                    tree,
                    (
                        node.left_child
                        if inputs[node.feature] <= node.threshold
                        else node.right_child
                    ),
                ]
            leaves.setdefault((tree, node.node), {})[index] = cell["weight"]
    return [sum(cell_weights.values()) for cell_weights in leaves.values()]


@boosting_rounds(10)
@pytest.mark.parametrize("cells_per_cluster", [1, 6])
def test_boosting_separates_small_clusters_alongside_singletons(
    spark, cells_per_cluster
):
    rows = [
        (4, cluster, 0.0, cell_index / 8, cluster, False, 0.0, 30 // cells_per_cluster)
        for cluster in (0, 1)
        for cell_index in range(cells_per_cluster)
    ]
    singletons = [(4, cluster, 0.0, 0.0, cluster, False, 0.0, 1) for cluster in (2, 3)]
    cells, df, gbt = fit_cells(spark, rows + singletons, "boosted_trees_light")
    assert gbt.predict(df).where("cluster < 2 AND predicted != cluster").count() == 0
    leaf_sizes = count_examples_per_leaf(gbt, cells)
    assert len(leaf_sizes) >= 2 * 10 and min(leaf_sizes) >= 20


@pytest.mark.parametrize("classes", range(2, 16))
def test_class_codes_are_unique_and_equal_length(classes):
    codes = mllib_models.build_class_codes(classes)
    subproblems = mllib_models.BoostedTreesModel(None, classes).questions
    assert len({len(code) for code in codes}) == 1 and len(subproblems) == classes - 1
    assert sum(0.5 ** len(code.keys() & subproblems) for code in codes) == 1
    assert len({frozenset(code.items()) for code in codes}) == classes


@boosting_rounds(1)
def test_split_counts_match_known_tree(spark):
    # The tree splits multi_label_count on both sides of 1; valence_mixing only matters between those thresholds.
    sizes = {
        (0.0, 0): 200,
        (1.0, 0): 200,
        (0.0, 1): 20,
        (1.0, 1): 100,
        (0.0, 2): 300,
        (1.0, 2): 300,
    }
    rows = [
        (2, int(cell == (1.0, 1)), 0.0, *cell, False, 0.0, size)
        for cell, size in sizes.items()
    ]
    _, _, gbt = fit_cells(spark, rows, "boosted_trees_light")
    assert gbt.training.predictors == ("valence_mixing", "multi_label_count")
    assert gbt.model.split_counts().tolist() == [1, 2]
    assert list(gbt.importances().values()) == pytest.approx([0, 1 / 3, 2 / 3, 0, 0])


@pytest.mark.parametrize(
    "query",
    [
        queries.train_logistic_regression,
        queries.train_boosted_trees_deep,
        queries.cross_validate,
        queries.score_with_saved_model,
        queries.tree_feature_importance,
        queries.classifier_experiment,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_cross_validation_returns_no_rows_for_single_fold(spark, single_row_data):
    assert queries.cross_validate(spark, single_row_data).collect() == []


def test_train_rejects_unknown_model(separable):
    with pytest.raises(ValueError, match="unknown models"):
        training.train(separable, ["crystal_ball"])
