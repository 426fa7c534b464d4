"""Tests for shared storage and the limits on data collected into a single process."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from groveworks import session
from groveworks.errors import GroveworksError, TooManyRowsError


def test_checkpoint_writes_to_configured_dir(spark, configure, output):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(session.CHECKPOINT_SETTING, output)
    assert session.checkpoint(spark.range(5)).count() == 5
    assert list(Path(output).rglob("part-*"))
    assert session.resolve_output_dir(spark).startswith(output)


def make_unconfigured_session(master):
    spark = Mock()
    spark.conf.get.return_value = None
    context = spark.sparkContext
    context.master, context.getCheckpointDir.return_value = master, None
    context.setCheckpointDir = lambda path: setattr(
        context.getCheckpointDir, "return_value", path
    )
    return spark


def test_cluster_session_requires_shared_dir():
    with pytest.raises(GroveworksError, match=session.CHECKPOINT_SETTING):
        session.configure_shared_dir(make_unconfigured_session("yarn"))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_unconfigured_session("local[2]")
    assert session.configure_shared_dir(spark) == session.configure_shared_dir(spark)
    assert len(list(tmp_path.iterdir())) == 1


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(session.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooManyRowsError):
        session.collect_bounded(spark.range(4), 3, "rows")


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert session.repartition_if_small(
        spark.range(9, numPartitions=1)
    ).rdd.getNumPartitions() == min(cores, 8)
    large_df = spark.range(9, numPartitions=cores + 1)
    assert session.repartition_if_small(large_df) is large_df


def test_coalesces_for_sketches_only_above_max_fan_in(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_FAN_IN", 5)
    input_dfs = (spark.range(99, numPartitions=count) for count in (3, 50))
    assert [
        session.coalesce_for_sketches(df).rdd.getNumPartitions() for df in input_dfs
    ] == [3, 5]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(spark, spark.range(2).count, lambda: "b") == [
        2,
        "b",
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
