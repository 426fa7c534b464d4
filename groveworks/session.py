"""Spark session setup, shared working storage and helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from groveworks.errors import GroveworksError, TooManyRowsError
from groveworks.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of upstream tasks whose sketches or histograms a single task has to merge.
MAX_FAN_IN = 20_000

_MAX_SPREAD = 8

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32768",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "groveworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; `settings` take precedence over them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to unset session config keys for the duration of a `with` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def configure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and set it as Spark's checkpoint directory.

    On a cluster, it must be configured in `spark.checkpoint.dir`. Only a local session falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            f"{files.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise GroveworksError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            f"file:{Path(tempfile.mkdtemp(prefix='groveworks-')).as_posix()}"
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a unique path in the shared directory."""
    return output or f"{configure_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    configure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A small Parquet file is read by one task even if cores are idle. Large inputs already have
    enough partitions and are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    splits = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(cores, splits * _MAX_SPREAD))
        if 0 < splits <= cores
        else rows
    )


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_FAN_IN` partitions to limit the number of sketches to merge.

    Every task emits a sketch per group, and a single task merges all sketches of a group.
    """
    return rows.coalesce(MAX_FAN_IN)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to `limit` rows to the driver. Raises instead of truncating if there are more."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooManyRowsError(f"more than {limit:,} {description}")
    return collected


class JobPool(ThreadPoolExecutor):
    """Thread pool for concurrent Spark jobs that inherit the caller's job group and tags."""

    def __init__(self, spark: SparkSession, threads: int) -> None:
        super().__init__(max_workers=max(1, threads))
        self._spark = spark

    def submit(self, fn: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(fn), *args, **kwargs
        )

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.shutdown(wait=True, cancel_futures=exc_value is not None)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark steps concurrently and return their results in input order."""
    with JobPool(spark, len(steps)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]
