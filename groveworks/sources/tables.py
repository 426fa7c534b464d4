"""Batch and streaming readers for Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groveworks.sources import files, schemas
from groveworks.sources.sinks import UpsertTable, latest_snapshot_path

BATCH_BYTES = 256 << 30


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, a directory, or the latest snapshot of a job's output table."""
    snapshot_path = latest_snapshot_path(spark, files.required(spark, location))
    return spark.read.schema(schema).parquet(snapshot_path).select(*schema.names)


def read_output(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of a snapshot, append-only or upsert output table."""
    if upsert_table := UpsertTable.found_at(spark, location):
        return upsert_table.read()
    return spark.read.parquet(
        latest_snapshot_path(spark, files.required(spark, location))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` using its schema from `schemas.TABLES`."""
    return read_parquet(spark, table_location(data_dir, name), schemas.TABLES[name])


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or files arriving in a directory or its partitions.

    A backlog is processed in micro-batches of about `batch_bytes`, which limits reprocessing after
    a failure. With None, each micro-batch includes all available files.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source only accepts directories and globs, so match a single file with a glob.
    pattern = (
        f"{location[:-1]}[{location[-1]}]"
        if files.is_file(spark, location)
        else location
    )
    return reader.parquet(files.required(spark, pattern)).select(*schema.names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream `<data_dir>/<name>.parquet` using its schema from `schemas.TABLES`."""
    return stream_parquet(
        spark, table_location(data_dir, name), schemas.TABLES[name], batch_bytes
    )
