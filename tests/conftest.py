from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.dirty_inputs import generate_dirty_tables
from tests.golden import build_golden_tables
from tests.support import write_inputs
from tillstar.session import build_session
from tillstar.sources.storage import CHECKPOINT_SETTING
from tillstar.sources.warehouse import Warehouse

REPO_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillstar-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to check that results are time zone independent.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(spark_dir / "tables"),
            "spark.executorEnv.PYTHONPATH": str(REPO_ROOT),
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.sql.ui.retainedExecutions": "5",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(spark_dir / "checkpoints"))
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session", params=["large", "dirty", "golden", "empty"])
def any_inputs(request, data_root, tmp_path_factory) -> str:
    """Return the input directory for each of the large, dirty, golden and empty datasets."""
    if request.param == "large":
        return str(data_root / "sf0.1")
    tables = {
        "dirty": generate_dirty_tables(seed=5),
        "golden": build_golden_tables(),
        "empty": {},
    }[request.param]
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)
