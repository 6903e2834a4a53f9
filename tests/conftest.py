import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollcall.operators.sequences import BLOCK_OFFSETS_SETTING
from rollcall.operators.skew import SPLIT_ROWS_SETTING
from rollcall.session import changed_settings
from rollcall.streaming.tuning import LOCAL_CHECKPOINT_SETTINGS
from tests.awkward import write_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks, as a cluster would, and rejects implicit cross joins."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Limit JIT optimization: most generated code runs once on a few rows, so it would only add overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config(map=LOCAL_CHECKPOINT_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_huge(settings):
    """Force the large-scale code paths on small inputs: key splitting, salting and shuffle joins."""
    settings(
        {
            SPLIT_ROWS_SETTING: 3,
            BLOCK_OFFSETS_SETTING: 4,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
