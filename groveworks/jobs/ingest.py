"""Load raw exports and requests into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import Dataset
from groveworks.operators import csv_lines
from groveworks.operators.selection import deduplicate
from groveworks.operators.serving import validate_requests
from groveworks.session import repartition_if_small
from groveworks.sources.sinks import write_tables


def load_csv_lines(lines_df: DataFrame, dataset: Dataset, output: str) -> DataFrame:
    """Write typed rows to `accepted` and invalid lines, with their raw text, to `quarantine`.

    Returns the status of every data line, with parsed values for accepted lines.
    """
    parsed_df = csv_lines.clear_accepted_text(csv_lines.parse_lines(lines_df, dataset))
    return _write_accepted_and_quarantined(parsed_df, csv_lines.is_ok(), output).drop(
        "line"
    )


def load_requests(requests_df: DataFrame, dataset: Dataset, output: str) -> DataFrame:
    """Write deduplicated requests to `accepted` (as features) or `quarantine` (with the raw body).

    Returns every request's status and features. Bodies are parsed before deduplication, so only
    the bodies of rejected requests are shuffled.
    """
    validated_df = validate_requests(repartition_if_small(requests_df), dataset)
    request_cols = ["received_at", "status", "accepted", "body"]
    deduped_df = deduplicate(
        validated_df, ["request_id"], [*request_cols, *dataset.numeric]
    )
    features = F.when(F.col("accepted"), F.array(*dataset.numeric)).alias("features")
    output_df = deduped_df.select("request_id", *request_cols, features)
    written_df = _write_accepted_and_quarantined(output_df, F.col("accepted"), output)
    return written_df.select("request_id", "status", "features")


def _write_accepted_and_quarantined(
    df: DataFrame, is_accepted: Column, output: str
) -> DataFrame:
    table_filters = {"accepted": is_accepted, "quarantine": ~is_accepted}
    accepted_df, quarantined_df = write_tables(df, output, table_filters)
    return accepted_df.union(quarantined_df)
