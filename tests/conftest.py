"""Shared pytest fixtures for the Spark session and test data."""

import os
import shutil
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from snapledger import Store, Target, Workspace, sync_database
from snapledger.session import create_local_session
from tests.awkward_tables import write_edge_case_tables
from tests.builders import january_timestamp, local_path, packed


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session that retries each failed task once.

    The session time zone is far from UTC and observes DST, to expose results that depend on the time zone.
    """
    options = {
        "spark.master": "local[*, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_local_session(options=options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def store(workspace: Workspace) -> Store:
    return Store.inside(workspace)


@pytest.fixture
def target(workspace: Workspace) -> Target:
    return Target.inside(workspace)


@pytest.fixture(scope="session")
def three_runs_template(spark: SparkSession) -> str:
    store = Store.inside(Workspace(spark, "template"))
    sync_database(
        packed(spark, {"S.A": [1], "S.B": [1], "S.C": []}),
        store,
        now=january_timestamp(1),
    )
    sync_database(
        packed(spark, {"S.A": [2], "S.B": [1], "S.C": []}),
        store,
        now=january_timestamp(2),
    )
    sync_database(
        packed(spark, {"S.A": [3], "S.B": [2], "T.D": [4]}),
        store,
        now=january_timestamp(4),
    )
    return store.root


@pytest.fixture
def three_runs(three_runs_template: str, workspace: Workspace) -> Store:
    """Return an isolated store with runs A1 B1 C1, A2 B1 C1 and A3 B2 C1 D1. C is empty; D is in another schema."""
    shutil.copytree(
        local_path(three_runs_template), local_path(workspace.path("store"))
    )
    return Store.inside(workspace)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small inputs through the code paths for groups that are too large for a single task."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("snapledger.operators.ordered.LARGEST_WINDOW", 1)
    monkeypatch.setattr("snapledger.session.SMALL_BYTES", 0)
