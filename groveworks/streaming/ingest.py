"""Ingest incoming CSV files and route streaming labelled rows to train and test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groveworks.datasets import Dataset
from groveworks.operators import csv_lines
from groveworks.operators.joins import join_lookup
from groveworks.operators.splitting import (
    TEST,
    TRAIN,
    is_test,
    is_train,
    split_by_key_hash,
)
from groveworks.session import checkpoint
from groveworks.sources import schemas
from groveworks.sources.sinks import AppendOnlyTable, append_routed, batch_part_name
from groveworks.sources.text_files import number_lines
from groveworks.streaming.runner import RunningStream, start_query

ALREADY_LOADED = "already_loaded"

_FILE_STATS_SCHEMA = (
    "file_name string, accepted_rows bigint, rejected_rows bigint, positive_rows bigint"
)


def ingest_csv_files(
    lines_df: DataFrame,
    dataset: Dataset,
    output_dir: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Append the lines of whole files to `accepted` or `quarantine`, with counts in `files`.

    `lines_df` is a stream of numbered lines or the output of `stream_lines`. The result table,
    `files`, has one row per file and is written last. A redelivered file already listed there is
    not reloaded: its lines are quarantined as `ALREADY_LOADED`.
    """
    spark = lines_df.sparkSession
    parsed_schema = StructType([*schemas.VALIDATED_LINES, *dataset.csv_schema])
    accepted = AppendOnlyTable(spark, f"{output_dir}/accepted", parsed_schema)
    quarantine = AppendOnlyTable(spark, f"{output_dir}/quarantine", parsed_schema)
    file_stats = AppendOnlyTable(spark, f"{output_dir}/files", _FILE_STATS_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> bool:
        partition = batch_part_name(batch_id)
        if file_stats.has(partition):
            return False
        if "line_no" not in batch_df.columns:
            batch_df = number_lines(batch_df)
        loaded_files_df = file_stats.read().select(
            "file_name", F.lit(ALREADY_LOADED).alias("refusal")
        )
        files_df = checkpoint(
            batch_df.select("file_name")
            .distinct()
            .join(loaded_files_df, "file_name", "left")
        )
        parsed_df = join_lookup(
            csv_lines.parse_lines(batch_df, dataset),
            files_df.dropna(),
            "file_name",
            "left",
            "line_no",
        ).withColumn("status", F.coalesce("refusal", "status"))
        targets = {accepted: csv_lines.is_ok(), quarantine: ~csv_lines.is_ok()}
        append_routed(csv_lines.clear_accepted_text(parsed_df), partition, targets)

        new_files_df = files_df.filter(F.col("refusal").isNull())
        counts_df = _count_lines(
            new_files_df,
            accepted.read([partition]),
            quarantine.read([partition]),
            dataset,
        )
        return file_stats.append(counts_df, partition)

    return RunningStream(
        start_query(lines_df, ingest_batch, output_dir, trigger_interval),
        file_stats.read,
    )


def _count_lines(
    files_df: DataFrame,
    accepted_df: DataFrame,
    rejected_df: DataFrame,
    dataset: Dataset,
) -> DataFrame:
    accepted_counts_df = accepted_df.groupBy("file_name").agg(
        F.count("*").alias("accepted_rows"),
        F.count_if(F.col(dataset.label) == 1).alias("positive_rows"),
    )
    rejected_counts_df = rejected_df.groupBy("file_name").agg(
        F.count("*").alias("rejected_rows")
    )
    return (
        files_df.join(accepted_counts_df, "file_name", "left")
        .join(rejected_counts_df, "file_name", "left")
        .fillna(0)
    )


def route_to_splits(
    df: DataFrame,
    dataset: Dataset,
    output_dir: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Append labelled rows to `train` or `test` by key hash, preserving all columns."""
    split_df = split_by_key_hash(dataset.labelled(df), dataset.key)
    train = AppendOnlyTable(df.sparkSession, f"{output_dir}/{TRAIN}", split_df.schema)
    test = AppendOnlyTable(df.sparkSession, f"{output_dir}/{TEST}", split_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return append_routed(
            batch_df, batch_part_name(batch_id), {train: is_train(), test: is_test()}
        )

    query = start_query(split_df, route_batch, output_dir, trigger_interval)
    return RunningStream(query, lambda: train.read().union(test.read()))
