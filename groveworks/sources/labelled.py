"""Read labelled input data for training jobs."""

from __future__ import annotations

import logging
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from groveworks.datasets import Dataset
from groveworks.errors import InvalidInputError, MissingInputError
from groveworks.operators.csv_lines import with_surrogate_key
from groveworks.operators.selection import select_numeric_columns
from groveworks.sources.csv_files import infer_numeric_columns, read_csv
from groveworks.sources.synthetic import generate_synthetic_rows
from groveworks.sources.tables import read_output, read_parquet

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")
_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


def read_labelled(
    spark: SparkSession,
    location: str,
    dataset: Dataset,
    file_format: str | None = None,
    synthetic_if_missing: bool = False,
) -> DataFrame:
    """Read CSV with a header, or a Parquet table, using the dataset's declared schema.

    The table may be the `accepted` output of a CSV load. The format is inferred from the file
    extension unless `file_format` is given. A missing input fails the job, or falls back to
    synthetic data if `synthetic_if_missing` is set.
    """
    reader = read_csv if is_csv(location, file_format) else _read_validated_parquet
    try:
        return reader(spark, location, dataset)
    except MissingInputError:
        if not synthetic_if_missing:
            raise
        log.warning(
            "no input at %s; going on with made-up rows and random labels", location
        )
        return generate_synthetic_rows(spark, dataset)


def is_csv(location: str, file_format: str | None = None) -> bool:
    """Return whether the input is CSV, using `file_format` if given, else the file extension."""
    if file_format not in (None, *FORMATS):
        raise ValueError(f"file_format must be one of {FORMATS}")
    inferred_csv = file_format is None and location.rstrip("/").lower().endswith(
        _CSV_EXTENSIONS
    )
    return file_format == "csv" or inferred_csv


def with_inferred_numeric_features(
    spark: SparkSession, location: str, dataset: Dataset, file_format: str | None = None
) -> Dataset:
    """Return a copy of `dataset` that uses the input's numeric columns as features.

    The key, label and string columns are excluded, and rows with missing features are not used.
    Unknown CSV headers are sanitized to letters, digits and underscores.
    """
    headers = dict(dataset.csv_headers)
    if is_csv(location, file_format):
        by_header = {header: name for name, header in headers.items()}
        numeric_headers = infer_numeric_columns(spark, location)
        names = [
            by_header.get(header) or re.sub(r"\W+", "_", header)
            for header in numeric_headers
        ]
        if len(set(names)) < len(names):
            raise InvalidInputError(
                f"the columns {numeric_headers} cannot be told apart by plain names"
            )
        headers |= zip(names, numeric_headers)
        fields = [StructField(name, DoubleType()) for name in names]
    else:
        fields = select_numeric_columns(
            read_output(spark, location).drop("line_no")
        ).schema.fields
    key_and_label = [dataset.schema[dataset.key], dataset.schema[dataset.label]]
    features = [
        field for field in fields if field.name not in (dataset.key, dataset.label)
    ]
    if not features:
        raise InvalidInputError(f"{location} has no numeric columns to learn from")
    return replace(
        dataset,
        schema=StructType([*key_and_label, *features]),
        numeric=tuple(field.name for field in features),
        categorical=(),
        fills_gaps=False,
        csv_headers=headers,
    )


def _read_validated_parquet(
    spark: SparkSession, location: str, dataset: Dataset
) -> DataFrame:
    """Read Parquet, raising on missing required columns that would silently be read as null."""
    df = read_output(spark, location)
    required_cols = (dataset.key, *dataset.csv_schema.names)
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols == [dataset.key] and "line_no" in df.columns:
        return with_surrogate_key(df, dataset)
    if missing_cols:
        raise InvalidInputError(f"{location} lacks the columns {missing_cols}")
    return read_parquet(spark, location, dataset.schema)
