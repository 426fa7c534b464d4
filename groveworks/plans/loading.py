"""Plans for parsing, validating and profiling raw exports and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groveworks.datasets import FRAUD, IRIS
from groveworks.jobs.ingest import load_csv_lines, load_requests
from groveworks.operators.csv_lines import filter_dataset_lines, infer_schemas
from groveworks.operators.profiling import dataset_profile, group_profile
from groveworks.operators.selection import (
    select_complete_numeric_rows,
    assemble_features,
)
from groveworks.session import resolve_output_dir
from groveworks.sources.tables import read_table

_FRAUD_NAMES = {
    "positive_rows": "fraud_rows",
    "positive_rate": "fraud_rate",
    "positive_rate_text": "fraud_rate_text",
    "missing_values": "missing_amounts",
    "median": "median_amount",
}


def fraud_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse transaction CSV exports into typed rows using their headers; quarantine invalid lines.

    Returns one row per non-empty data line. `status` identifies a bad header, a malformed line or
    an invalid value; only `ok` rows have values. Writes `accepted` and `quarantine`.
    """
    lines = filter_dataset_lines(read_table(spark, data_dir, "csv_lines"), FRAUD)
    return load_csv_lines(lines, FRAUD, resolve_output_dir(spark, output))


def iris_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse iris CSV exports into typed rows with the request field names; quarantine invalid lines.

    Works like `fraud_csv_load`, with headers such as `sepal length (cm)` renamed so that training
    data and requests share their column names.
    """
    lines = filter_dataset_lines(read_table(spark, data_dir, "csv_lines"), IRIS)
    return load_csv_lines(lines, IRIS, resolve_output_dir(spark, output))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column (bigint, double or string) from all of its values.

    Returns one row per file and header field. A single non-numeric value makes a column a string,
    so a numeric-only selection would silently drop it.
    """
    return infer_schemas(read_table(spark, data_dir, "csv_lines"))


def request_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each distinct scoring request, returning its status and, if valid, its four features.

    A valid request is exactly one JSON object with the features as unquoted, finite numbers.
    Writes `accepted` and `quarantine`.
    """
    requests = read_table(spark, data_dir, "iris_requests")
    return load_requests(requests, IRIS, resolve_output_dir(spark, output))


def iris_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features and labels from the iris table's numeric columns, dropping incomplete rows.

    String columns are removed first, so a missing note never drops a row. Outliers are kept.
    """
    complete_df = select_complete_numeric_rows(
        read_table(spark, data_dir, "iris_samples")
    )
    return assemble_features(complete_df, IRIS.key, IRIS.label)


def fraud_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, complete, labelled and fraudulent rows in the transaction table.

    Returns one summary row to review before training. The fraud rate covers labelled rows only.
    """
    profile = dataset_profile(read_table(spark, data_dir, "card_txns"), FRAUD)
    return profile.withColumnsRenamed(_FRAUD_NAMES)


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's row count, fraud rate, missing amount count and exact median amount.

    Shows where the training data comes from. Rows with a null merchant form a separate group.
    """
    transactions = read_table(spark, data_dir, "card_txns")
    profile = group_profile(transactions, FRAUD, "merchant_id", "amount")
    return profile.withColumnsRenamed(_FRAUD_NAMES)
