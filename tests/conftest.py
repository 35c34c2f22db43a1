import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from millrace.operators import joins
from millrace.session import local_session, session_settings
from millrace.sources.tables import FolderTable
from millrace.streaming.runner import Schedule
from tests import made_up_tables

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001,made-up,empty",
        help="what the queries run on: folders below TEST_DATA_DIR, 'made-up' or 'empty'",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Daylight saving and a half-hour offset expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The remaining settings only speed up running many small jobs.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Allow failed tasks one retry, since they would be retried on a cluster.
    session = local_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(set_conf: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-table query plans by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    set_conf(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = tmp_path_factory.mktemp("made-up")
    made_up_tables.write(dataset_dir, made_up_tables.generate_tables())
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    made_up_tables.write(dataset_dir, {})
    return str(dataset_dir)


@pytest.fixture(scope="session")
def find_tables(
    request: pytest.FixtureRequest, made_up_dir: str, empty_dir: str
) -> Callable[[str], str]:
    """Return a function that resolves a ``--tables`` dataset name to its directory."""
    generated_dirs = {"made-up": made_up_dir, "empty": empty_dir}
    return lambda name: generated_dirs.get(name) or str(
        request.getfixturevalue("test_data") / name
    )


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, find_tables: Callable[[str], str]) -> str:
    """Return a directory containing all input tables."""
    return find_tables(request.param)


@pytest.fixture
def new_table(spark: SparkSession, tmp_path: Path) -> Callable[..., FolderTable]:
    """Return a factory that instantiates a table class at a path that does not exist yet."""
    return lambda table_cls, **options: table_cls(
        spark, str(tmp_path / uuid4().hex), **options
    )


@pytest.fixture
def schedule(tmp_path: Path) -> Schedule:
    """Return a schedule that processes all available data and stops, with a per-test checkpoint."""
    return Schedule(str(tmp_path / "checkpoint"), drain=True, state_partitions=2)
