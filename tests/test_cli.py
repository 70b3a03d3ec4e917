import logging
from pathlib import Path

import pytest

from dissensus import cli
from dissensus.queries import all_queries
from tests.compare import read_output_csv

pytestmark = pytest.mark.usefixtures("brief_boosting")

ANNOTATIONS_ARG = "--annotations {data}/annotations.parquet"
FEATURES_ARG = "--features {made}"
CLUSTERS_ARG = "--clusters {data}/community_clusters.parquet"
HOLDOUT_ARG = "--holdout {data}/holdout_labels.parquet"
PREDICTIONS_ARG = "--predictions {data}/model_predictions.parquet"
FOLDS_ARG = "--folds {data}/fold_predictions.parquet"
CATEGORIES_ARG = '--categories {{"warm":["joy","love"],"cold":["fear"]}}'
MODEL_ARG = "--saved-model {made}/models/k=3/boosted_trees_light"

# Each case is (command line, expected output table, expected log message).
CASES = [
    ("import --export {data}/annotations.parquet", "annotations.parquet", ""),
    (f"ingest {ANNOTATIONS_ARG}", "quarantine", "Accepted"),
    (f"profile {ANNOTATIONS_ARG}", "word_count_histogram", "Wrote the report"),
    (f"integrate {ANNOTATIONS_ARG} --stages {{made}}", "comment_features", "rows to"),
    (
        f"merge-delivery {ANNOTATIONS_ARG} --delivery first",
        "merged_features",
        "Merged delivery first",
    ),
    (
        f"text-lookup {ANNOTATIONS_ARG} {HOLDOUT_ARG}",
        "holdout_text_lookup",
        "wanted comments",
    ),
    (f"vectors {ANNOTATIONS_ARG} --format parquet", "community_vectors", "communities"),
    (
        f"sweep {FEATURES_ARG} --ks 2 3 99",
        "elbow",
        "Too few distinct communities for k in [99]",
    ),
    (f"stability {FEATURES_ARG} --ks 2", "cluster_stability", "Adjusted Rand index"),
    (
        f"select-labels {FEATURES_ARG} {CLUSTERS_ARG}",
        "cluster_labels/k=5",
        "Communities per cluster",
    ),
    (
        f"label-comments {FEATURES_ARG} {CLUSTERS_ARG} --ks 3 99",
        "labelled_comments/k=99",
        "rows have no cluster",
    ),
    (
        f"label-best {FEATURES_ARG} --selection {{made}}",
        "best_k_comments",
        "rows in clusters",
    ),
    (
        f"custom-taxonomy {ANNOTATIONS_ARG} {HOLDOUT_ARG} {CATEGORIES_ARG}",
        "holdout_text_lookup",
        "rows to",
    ),
    (
        f"characterize {FEATURES_ARG} {CLUSTERS_ARG}",
        "cluster_member_lists/k=4",
        "z-scores",
    ),
    (
        f"examples {FEATURES_ARG} {CLUSTERS_ARG}",
        "examples/k=3",
        "constant columns: none",
    ),
    (
        f"inference-view {ANNOTATIONS_ARG} {CLUSTERS_ARG} {HOLDOUT_ARG} {PREDICTIONS_ARG}",
        "inference_view",
        "",
    ),
    (
        f"inspect {ANNOTATIONS_ARG} {CLUSTERS_ARG} {HOLDOUT_ARG} {PREDICTIONS_ARG} --ids unknown",
        "inspected_comments",
        "",
    ),
    (
        f"experiment {FEATURES_ARG} {CLUSTERS_ARG} --ks 3 --models boosted_trees_light",
        "metrics/k=3",
        "Examples per",
    ),
    (
        f"cross-validate {FEATURES_ARG} {CLUSTERS_ARG} {FOLDS_ARG} --model boosted_trees_deep",
        "fold_scores",
        "over folds",
    ),
    (f"score {ANNOTATIONS_ARG} {MODEL_ARG}", "comment_scores", ""),
    (
        f"study {ANNOTATIONS_ARG} --stage features",
        "comment_features",
        "Finished stage features",
    ),
    (
        f"publish-predictions {PREDICTIONS_ARG} {HOLDOUT_ARG}",
        "predictions/k=3/model=random_forest",
        "",
    ),
    (f"publish-metrics {PREDICTIONS_ARG} {HOLDOUT_ARG} {FOLDS_ARG}", "metrics/k=4", ""),
    (f"publish-cluster-lists {CLUSTERS_ARG}", "cluster_lists", ""),
    (f"stream-ingest {ANNOTATIONS_ARG}", "verdicts", ""),
    (f"stream-features {ANNOTATIONS_ARG}", "live_features/version=1", ""),
    (f"stream-daily-votes {ANNOTATIONS_ARG}", "daily_label_votes/version=1", ""),
    (f"stream-communities {ANNOTATIONS_ARG}", "community_disagreement/version=1", ""),
    (f"stream-scores {ANNOTATIONS_ARG} {MODEL_ARG}", "live_scores/version=1", ""),
    (
        f"stream-accuracy {PREDICTIONS_ARG} {HOLDOUT_ARG}",
        "model_accuracy/version=1",
        "",
    ),
    ("query --name top_emotions --data {data}", "top_emotions", ""),
]
SETUP_COMMANDS = [
    *(
        f"{name} {ANNOTATIONS_ARG}"
        for name in ("label-counts", "disagreement", "entropy-valence", "features")
    ),
    f"select-labels {FEATURES_ARG} {CLUSTERS_ARG}",
    f"train {FEATURES_ARG} {CLUSTERS_ARG} {HOLDOUT_ARG} --model boosted_trees_light --k 3",
]


def run(line, output, **paths):
    return cli.main(
        [*(arg.format(**paths) for arg in line.split()), "--output", str(output)]
    )


@pytest.fixture(scope="module", autouse=True)
def restore_log_level(spark):
    yield
    logging.getLogger("dissensus").setLevel(logging.NOTSET)


@pytest.fixture(scope="module")
def made(small_data, tmp_path_factory, brief_boosting):
    """Run the setup commands and return their output directory for downstream commands to read."""
    output_dir = tmp_path_factory.mktemp("made")
    assert [
        run(line, output_dir, data=small_data, made=output_dir)
        for line in SETUP_COMMANDS
    ] == [0] * len(SETUP_COMMANDS)
    return output_dir


@pytest.mark.parametrize(
    ("line", "table", "message"), CASES, ids=[line.split()[0] for line, *_ in CASES]
)
def test_command(small_data, made, tmp_path, caplog, line, table, message):
    assert run(line, tmp_path, data=small_data, made=made) == 0
    assert any(Path(tmp_path, table).rglob("part-*"))
    assert message in caplog.text


def test_commands_accept_default_upstream_output(small_data, made, tmp_path, caplog):
    commands = [
        f"vectors {FEATURES_ARG}",
        "sweep --vectors {out}/vectors --ks 3 9 --silhouette-sample 10",
        "select-labels --vectors {out}/vectors --clusters {out}/sweep/community_clusters --ks 3 9",
        f"label-comments {FEATURES_ARG} --selection {{out}}/select-labels",
        "characterize --labelled {out}/label-comments --ks 3",
        "experiment --labelled {out}/label-comments --models boosted_trees_light",
        f"examples {FEATURES_ARG} --clusters {{out}}/select-labels/cluster_labels --ks 9",
    ]
    for line in commands:
        assert run(line, tmp_path / line.split()[0], made=made, out=tmp_path) == 0
    assert read_output_csv(tmp_path, "sweep/elbow")["is_estimate"].all()
    for table in (
        "label-comments/labelled_comments/k=3",
        "label-comments/labelled_comments/k=9",
    ):
        assert len(read_output_csv(tmp_path, table)) == len(
            read_output_csv(made, "comment_features")
        )
    assert set(read_output_csv(tmp_path, "experiment/scores")["k"]) == {3}
    assert "Skipping k=4: it has no labelled comments" in caplog.text
    assert run(f"experiment {FEATURES_ARG}", tmp_path, made=made) == 2


def test_all_commands_are_covered():
    assert {
        line.split()[0] for line in [*SETUP_COMMANDS, *(case[0] for case in CASES)]
    } == set(cli.COMMANDS)


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in all_queries().items()
    )


def test_invalid_input_logs_error_and_writes_no_output(small_data, tmp_path, caplog):
    assert (
        run(
            "features --annotations {data}/holdout_labels.parquet",
            tmp_path,
            data=small_data,
        )
        == 2
    )
    assert "column seq is missing" in caplog.text
    assert (
        run("features --annotations {data}/absent.parquet", tmp_path, data=small_data)
        == 2
    )
    assert "Path does not exist" in caplog.text
    assert not any(tmp_path.iterdir())
