"""Read text files as rows with line numbers.

Large files are split across tasks like any other input. Row order is derived from the file path,
the split's start offset and the row's position within the task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.operators.ordered import with_rank
from groveworks.sources import files, schemas
from groveworks.sources.tables import BATCH_BYTES

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_IDS_PER_BATCH = 10**12


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files recursively as `file_name` (relative to `input_dir`), `line_no` and `line`."""
    raw_df = spark.read.text(files.required(spark, input_dir), **_TEXT_OPTIONS)
    return number_lines(_select_lines_with_file_name(raw_df, input_dir))


def stream_lines(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving under `input_dir`. Each micro-batch contains whole files.

    Streaming DataFrames do not support row numbering, so apply `number_lines` to each micro-batch.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return _select_lines_with_file_name(
        reader.text(files.required(spark, input_dir), **_TEXT_OPTIONS), input_dir
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` within each file."""
    return number_in_file_order(lines_df, "line_no", ["file_name"]).select(
        *schemas.CSV_LINES.names
    )


def read_json_requests(spark: SparkSession, location: str) -> DataFrame:
    """Read files with one request body per line, including invalid bodies.

    Request IDs follow file order, and `received_at` is the file's modification time.
    """
    raw_df = spark.read.text(files.required(spark, location), **_TEXT_OPTIONS)
    return number_requests(_select_request_bodies(raw_df))


def stream_json_requests(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream request bodies from files arriving under `input_dir`; see `number_requests`."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return _select_request_bodies(
        reader.text(files.required(spark, input_dir), **_TEXT_OPTIONS)
    )


def number_requests(requests_df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Assign request IDs in file order, from a range unique to this batch."""
    numbered_df = number_in_file_order(requests_df, "request_id")
    request_id = F.col("request_id") + batch_id * _IDS_PER_BATCH
    return numbered_df.withColumn("request_id", request_id).select(
        *schemas.IRIS_REQUESTS.names
    )


def file_position_columns() -> list[Column]:
    """Return the metadata columns to select from a file scan for `number_in_file_order`."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
    ]


def number_in_file_order(
    df: DataFrame, output_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in file order.

    `df` must include `file_position_columns` and must not have been shuffled since the scan.
    """
    indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
    return with_rank(
        indexed_df, partition_by, ["_file", "_split", "_row"], output_column
    )


def _select_request_bodies(raw_df: DataFrame) -> DataFrame:
    received_at = F.col("_metadata.file_modification_time").alias("received_at")
    return raw_df.select(
        F.col("value").alias("body"), received_at, *file_position_columns()
    )


def _select_lines_with_file_name(raw_df: DataFrame, input_dir: str) -> DataFrame:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        path, F.lit(len(files.qualify_path(raw_df.sparkSession, input_dir)) + 2)
    )
    file_name = F.when(relative_path == "", F.col("_metadata.file_name")).otherwise(
        relative_path
    )
    return raw_df.select(
        file_name.alias("file_name"),
        F.col("value").alias("line"),
        *file_position_columns(),
    )
