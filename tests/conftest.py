from __future__ import annotations

import os

import pytest

from corate.operators import sweeps
from corate.plans import grouping, homes, tiling
from corate.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import settings


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so tune for low start-up overhead.
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("corate tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a sample dataset that is large enough for accuracy assertions."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_tiles(spark):
    """Lower the tile size so that small inputs exercise the hot-key code paths."""
    with settings(spark, {tiling.TILE_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the number of rows read and written by each sweep, tiled join or grouped join."""
    row_counts = []

    def spy_on_join(join_fn):
        def wrapper(left, right, on, spread, load, *args):
            row_counts.append(load.work)
            return join_fn(left, right, on, spread, load, *args)

        return wrapper

    def record_sweep(df, hot_keys, n_rows, work, *args):
        row_counts.append(work)
        return homes.at_home(df, hot_keys, n_rows, work, *args)

    monkeypatch.setattr(sweeps, "at_home", record_sweep)
    monkeypatch.setattr(tiling, "cut_tiles", spy_on_join(tiling.cut_tiles))
    monkeypatch.setattr(grouping, "join_at_home", spy_on_join(grouping.join_at_home))
    return row_counts
