"""Shared fixtures for the local Spark session and the test input and output directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from groveworks.session import CHECKPOINT_SETTING, build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    conf = {
        CHECKPOINT_SETTING: str(work_dir / "shared"),
        "spark.local.dir": str(work_dir / "local"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # AQE would coalesce small tables into one partition and hide partition boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(work_dir)
        session = build_session("tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:

        def set_conf(name: str, value: str) -> None:
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_conf


@pytest.fixture
def plans_behind(
    spark: SparkSession, configure, capsys, monkeypatch
) -> Callable[[DataFrame], str]:
    """Capture the physical plans of a DataFrame and any checkpoints or writes since the last call.

    Automatic broadcast joins are disabled, so Spark plans as if no table were known to be small.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def print_plan(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return df

    def capture_plans(df: DataFrame) -> str:
        print_plan(df)
        return capsys.readouterr().out

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(print_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(print_plan(df))))
    return capture_plans


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"set TEST_DATA_DIR to the folder that holds {name} to run this test"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
