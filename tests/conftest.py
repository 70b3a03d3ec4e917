import os
from contextlib import contextmanager
from dataclasses import replace

import pytest

from dissensus.operators.classifiers import BOOSTING
from dissensus.session import build_session
from dissensus.sources.output import Output
from tests import tables

# Force large-data query plans on small inputs: no broadcast joins, and multiple tasks after a shuffle.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "dissensus-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs once each, so the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # The same plans run on several datasets, so their generated code is worth caching.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    for name, value in LARGE_DATA_CONF.items():
        settings(name, value)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@contextmanager
def boosting_rounds(rounds: int):
    """Limit boosting rounds in tests that don't check model quality, since each round runs several Spark jobs."""
    with pytest.MonkeyPatch.context() as patch:
        for name, config in BOOSTING.items():
            patch.setitem(BOOSTING, name, replace(config, rounds=rounds))
        yield


@pytest.fixture(scope="module")
def brief_boosting():
    with boosting_rounds(2):
        yield


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def single_row_data(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("single"),
        annotations=tables.assign_annotation_ids([tables.verdict("only", "joy")]),
        community_clusters=[("place", 3, 2), ("place", 4, 1)],
        holdout_labels=[("only", 3, 2)],
        model_predictions=[("only", 3, "random_forest", 0)],
        fold_predictions=[("only", 4, 1, 1, 1, 0, None, 1)],
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"))
