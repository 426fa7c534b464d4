"""Read CSV files directly from storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StructField

from groveworks.datasets import Dataset
from groveworks.errors import InvalidInputError
from groveworks.sources import files
from groveworks.sources.text_files import file_position_columns, number_in_file_order

_CSV_OPTIONS = {"header": True, "escape": '"'}
# Placeholders that CSV exports use for missing numeric values.
_NULL_MARKERS = ("NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def read_csv(
    spark: SparkSession, location: str, dataset: Dataset, labelled: bool = True
) -> DataFrame:
    """Read the dataset's key, features and, if `labelled`, label from CSVs with the same header.

    Columns are matched by CSV header or schema name, and empty fields are null. A malformed line
    or value fails the job; `groveworks.jobs.ingest` quarantines those instead. Without a key
    column, rows are numbered in file order.
    """
    strict_reader = spark.read.options(
        enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    raw_df = strict_reader.csv(files.required(spark, location))
    col_names = dataset.csv_schema.names if labelled else dataset.features
    cols = [_cast_column(raw_df, dataset, dataset.schema[name]) for name in col_names]
    if dataset.key in raw_df.columns:
        return raw_df.select(
            _cast_column(raw_df, dataset, dataset.schema[dataset.key]), *cols
        )
    numbered_df = number_in_file_order(
        raw_df.select(*cols, *file_position_columns()), dataset.key
    )
    return numbered_df.select(dataset.key, *col_names)


def read_csv_inferred(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files with schema inference, which requires an extra scan."""
    return spark.read.csv(
        files.required(spark, location), inferSchema=True, **_CSV_OPTIONS
    )


def infer_numeric_columns(spark: SparkSession, location: str) -> list[str]:
    """Return the columns with at least one number and otherwise only nulls or null markers.

    Spark's schema inference would treat a column containing `NA` as a string column.
    """
    raw_df = spark.read.csv(files.required(spark, location), **_CSV_OPTIONS)
    cols = (_replace_null_markers(F.col(f"`{header}`")) for header in raw_df.columns)
    numeric_checks = (
        F.when(col.isNotNull(), col.try_cast("double").isNotNull()) for col in cols
    )
    numeric_flags = raw_df.agg(*map(F.bool_and, numeric_checks)).first()
    return [
        header
        for header, is_numeric in zip(raw_df.columns, numeric_flags)
        if is_numeric
    ]


def _replace_null_markers(col: Column) -> Column:
    return F.when(~col.isin(*_NULL_MARKERS), col)


def _cast_column(raw_df: DataFrame, dataset: Dataset, field: StructField) -> Column:
    header = dataset.csv_header(field.name)
    matching_names = [name for name in (header, field.name) if name in raw_df.columns]
    if not matching_names:
        raise InvalidInputError(f"the CSV header lacks {header!r}")
    col = F.col(f"`{matching_names[0]}`")
    if isinstance(field.dataType, NumericType):
        col = _replace_null_markers(col)
    if isinstance(field.dataType, IntegerType):
        # Exports write integers as floats (e.g. 3.0) when a column has missing values.
        col = F.regexp_replace(col, r"\.0*\s*$", "")
    cast_error = F.raise_error(
        F.concat(F.lit(f"malformed {header} in the CSV input: "), col)
    )
    typed_col = F.when(
        col.isNotNull(), F.coalesce(col.try_cast(field.dataType), cast_error)
    )
    return typed_col.alias(field.name)
