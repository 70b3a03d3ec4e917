"""Tests that a resumed experiment reruns only its incomplete fits."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dissensus.defaults import MODELS
from dissensus.operators import classifiers
from dissensus.operators.classifiers import Fit
from dissensus.plans import classification
from dissensus.sources.models import load_classifier, get_model_dir, save_classifier
from dissensus.sources.output import Output
from dissensus.sources.scratch import materialize
from tests.compare import assert_rows_equal, read_output_csv

pytestmark = pytest.mark.usefixtures("brief_boosting")

MODEL = "boosted_trees_light"
FOLDS = (None, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(600).selectExpr(
        "explode(array(2, 3)) AS k",
        "string(id) AS comment_id",
        "'place' AS subreddit",
        "1D AS emotional_entropy",
        "pmod(hash(id), 3) / 2 AS valence_mixing",
        "int(id % 6) AS multi_label_count",
        "false AS example_very_unclear",
        "0D AS annotator_disagreement_score",
    )
    return materialize(
        df.withColumn("cluster", F.expr("int(multi_label_count + valence_mixing) % k"))
    )


def run(examples, output, failing=(), ks=(2, 3), **options):
    """Run the experiment and return its scores (None if interrupted) and the keys of the started fits."""
    started_keys, original_run = set(), Fit.run

    def run_spy(fit):
        started_keys.add(fit.key)
        if fit.key in failing:
            raise InterruptedError
        return original_run(fit)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Fit, "run", run_spy)
        try:
            return (
                classification.experiment(
                    examples, output, ks, [MODEL], **options
                ).collect(),
                started_keys,
            )
        except InterruptedError:
            return None, started_keys


def test_resume_reruns_only_incomplete_corrupt_or_stale_fits(spark, examples, output):
    all_keys = {(k, fold) for k in (2, 3) for fold in FOLDS}
    interrupted_keys = {(2, 1), (3, None)}
    assert run(examples, output, failing=interrupted_keys) == (None, all_keys)

    Path(output.path(f"fits/k3-fold4-{MODEL}/receipt.json")).write_text('{"built_fr')
    Path(output.path(f"fits/k3-fold4-{MODEL}/.receipt.json.crc")).unlink()
    model_dir = get_model_dir(output, 2, MODEL)
    save_classifier(
        spark, load_classifier(spark, model_dir), model_dir, origin="another job"
    )
    resumed_scores, started_keys = run(examples.repartition(3), output)
    assert started_keys == interrupted_keys | {(3, 4), (2, None)}

    baseline_output = Output(spark, output.path("unbroken"))
    assert_rows_equal(resumed_scores, run(examples, baseline_output)[0])
    importances = (
        read_output_csv(run_output.folder, "feature_importance").itertuples(index=False)
        for run_output in (output, baseline_output)
    )
    assert_rows_equal(*importances)

    assert run(examples.filter("k = 2 OR comment_id != '7'"), output, all_keys)[1] == {
        (3, fold) for fold in FOLDS
    }
    assert run(examples, output, all_keys, ks=[2], seed=1)[1] == {
        (2, fold) for fold in FOLDS
    }


def test_experiment_runs_all_boosted_fits_concurrently(examples, output, monkeypatch):
    barrier = threading.Barrier(len(classifiers.BOOSTING) * 2 * len(FOLDS))

    def wait_then_interrupt(fit):
        if fit.name in classifiers.BOOSTING:
            barrier.wait(timeout=60)
        raise InterruptedError

    monkeypatch.setattr(Fit, "run", wait_then_interrupt)
    with pytest.raises(InterruptedError):
        classification.experiment(examples, output, [2, 3], MODELS)
    assert not barrier.broken
