"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from halocline.runtime import build_session
from tests.support.awkward import write_edge_case_tables

# Subdirectories of TEST_DATA_DIR, or "awkward" for the generated edge-case tables. By default the slowest
# tests use only the first dataset; datasets listed in TEST_TABLES are used by all tests.
SELECTED_TABLE_SETS = [
    name for name in os.environ.get("TEST_TABLES", "").split(",") if name
]
TABLE_SETS = SELECTED_TABLE_SETS or ["awkward", "sf0.001"]

LARGE_TABLE_OVERRIDES = {
    "halocline.runtime.MAX_BROADCAST_ROWS": -1,
    "halocline.operators.skew.MAX_SPLIT_KEYS": 3,
    "halocline.operators.skew.MIN_ROWS_PER_SALT": 2,
    "halocline.operators.skew.MIN_TILE_ROWS": 2,
    "halocline.plans.upsert.MAX_ROWS_IN_ONE_TASK": -1,
    "halocline.sources.warehouse.ROWS_PER_FILE": 200,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@contextmanager
def large_table_paths(spark) -> Iterator[None]:
    """Force the large-table code paths: broadcasts are disabled and tables are split into many files."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name, limit in LARGE_TABLE_OVERRIDES.items():
            monkeypatch.setattr(name, limit)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def table_set(name: str, spark, data_root: Path, awkward_dir: str) -> Iterator[str]:
    """Yield a dataset's directory. The edge-case dataset is treated as large so that both code paths are tested."""
    if name != "awkward":
        yield str(data_root / name)
        return
    with large_table_paths(spark):
        yield awkward_dir


@pytest.fixture(params=TABLE_SETS)
def data_dir(request, spark, data_root, awkward_dir) -> Iterator[str]:
    """Yield the directory of each test dataset."""
    yield from table_set(request.param, spark, data_root, awkward_dir)


@pytest.fixture(params=SELECTED_TABLE_SETS or TABLE_SETS[:1])
def load_dir(request, spark, data_root, awkward_dir) -> Iterator[str]:
    """Yield the directory of each dataset used by the slowest tests."""
    yield from table_set(request.param, spark, data_root, awkward_dir)


@pytest.fixture(
    scope="session", params=[name for name in TABLE_SETS if name != "awkward"]
)
def ocean_dir(request, data_root) -> str:
    """Return the directory of each dataset with measurements realistic enough to train a model on."""
    return str(data_root / request.param)
