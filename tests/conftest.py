import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from edgemate import settings
from edgemate.plans import scratch
from edgemate.session import build_session
from edgemate.sources import versioned
from edgemate.sources.tables import create_local_df

pytest.register_assert_rewrite("tests.brute", "tests.outcomes")

# The tests run thousands of tiny jobs, for which the optimizing JIT compiler is not worth its cost.
JVM_OPTIONS = "-XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,handmade",
        help="data for the job tests: handmade, empty, or subfolders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def handmade_dir(tmp_path_factory):
    from tests import handmade

    return handmade.write_tables(tmp_path_factory.mktemp("handmade"), handmade.TABLES)


@pytest.fixture(scope="session")
def data_dir(request, handmade_dir, tmp_path_factory):
    from tests import handmade

    if request.param == "handmade":
        return handmade_dir
    if request.param == "empty":
        return handmade.write_tables(tmp_path_factory.mktemp("empty"), {})
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def session():
    config = {
        "spark.master": "local[*]",
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    return build_session("edgemate-tests", config)


@pytest.fixture
def spark(session):
    with scratch.scratch_scope(session):
        yield session


@pytest.fixture
def frame(spark):
    """Return a factory that builds DataFrames from tuples, using the edge schema by default."""
    return lambda rows, schema="src BIGINT, dst BIGINT": create_local_df(
        spark, rows, schema
    )


@pytest.fixture
def configure(spark):
    """Override session settings for one test, then restore them."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cluster_sized(configure):
    """Lower the size thresholds so that small graphs exercise the large-graph code paths."""
    configure(settings.TASK_ROWS, 25)
    configure(settings.BROADCAST_ROWS, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def rows_written(monkeypatch):
    """Return a list recording the row count of each intermediate result and table version written."""
    counts, original_write = [], scratch.write_counted

    def write_and_record(*args, **kwargs):
        metrics = original_write(*args, **kwargs)
        counts.append(metrics["rows"])
        return metrics

    for module in (scratch, versioned):
        monkeypatch.setattr(module, "write_counted", write_and_record)
    return counts


@pytest.fixture
def step_folders(spark):
    """Return a function that counts the folders in the test's scratch scope."""
    scope_dir = Path(
        urlparse(scratch.create_scratch_folder(spark, "probe").path).path
    ).parent
    return lambda: len(list(scope_dir.glob("*")))
