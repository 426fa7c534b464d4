"""Parse typed rows and infer schemas from CSV exports stored as one row per line.

The input has `file_name`, `line_no` and `line`; line 1 of a file is its header. Lines are processed
without grouping them by file, so one huge file is no slower than many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from groveworks.datasets import Dataset
from groveworks.functions import csv_text
from groveworks.functions.numbers import any_of, finite_or_null
from groveworks.operators.joins import join_lookup
from groveworks.session import checkpoint, repartition_if_small
from groveworks.sources import schemas

OK = "ok"
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def filter_dataset_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the lines from files in the directory named after the dataset."""
    return lines.filter(F.col("file_name").startswith(f"{dataset.name}/"))


def parse_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each non-empty data line into a `status` and, if that is `OK`, its typed values.

    Columns are matched by header name, so each file may order them differently. The status is the
    first that applies: `BAD_HEADER` (missing, badly quoted or lacking a column), `BAD_SHAPE`
    (malformed quoting or the wrong number of fields), `BAD_VALUE` (a numeric field is not a finite
    number of its type). Empty fields are null.
    """
    schema = dataset.csv_schema
    positions = F.array(
        *(F.array_position("names", dataset.csv_header(c.name)) for c in schema)
    )
    field_count = F.array_size("names").alias("width")
    layouts = _parse_headers(lines).select(
        "file_name", field_count, positions.alias("places")
    )
    layouts = checkpoint(layouts.hint("rebalance"))
    joined = join_lookup(
        _filter_data_lines(lines), layouts, "file_name", "left", spread_by="line_no"
    )

    format_error = F.when(
        F.coalesce(F.array_min("places"), F.lit(0)) == 0, BAD_HEADER
    ).when(~F.array_size("fields").eqNullSafe(F.col("width")), BAD_SHAPE)
    raw_fields = {
        f"_{name}": F.nullif(F.get("fields", F.col("places")[i] - 1), F.lit(""))
        for i, name in enumerate(schema.names)
    }
    has_bad_value = any_of(
        F.col(f"_{name}").isNotNull() & F.col(name).isNull() for name in schema.names
    )
    validated = (
        joined.withColumn("fields", csv_text.split_fields("text"))
        .withColumns({"fault": format_error, **raw_fields})
        .withColumns(
            {c.name: _parse_field(F.col(f"_{c.name}"), c.dataType) for c in schema}
        )
        .withColumns(
            {c.name: _safe_downcast(F.col(c.name), c.dataType) for c in schema}
        )
        .withColumn(
            "status",
            F.coalesce("fault", F.when(has_bad_value, BAD_VALUE).otherwise(OK)),
        )
    )
    return validated.select(
        *schemas.VALIDATED_LINES.names,
        *(F.when(is_ok(), F.col(name)).alias(name) for name in schema.names),
    )


def is_ok() -> Column:
    return F.col("status") == OK


def clear_accepted_text(parsed: DataFrame) -> DataFrame:
    """Set `line` to null on successfully parsed rows to avoid storing their data twice."""
    return parsed.withColumn("line", F.when(~is_ok(), F.col("line")))


def with_surrogate_key(accepted: DataFrame, dataset: Dataset) -> DataFrame:
    """Return labelled rows keyed by a hash of file name and line number, as exports have no key."""
    key = F.xxhash64("file_name", "line_no").alias(dataset.key)
    return accepted.select(key, *dataset.csv_schema.names)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its well-formed lines.

    A column is `bigint` if it has only short integers and no missing values, else `double` if every
    value is a decimal number, else `string`. Lines are aggregated by field count before being
    joined to their header, so both sides of the join are small.
    """
    split_lines = _filter_data_lines(lines).select(
        "file_name", csv_text.split_fields("text").alias("fields")
    )
    cells = split_lines.select(
        "file_name",
        F.array_size("fields").alias("width"),
        F.posexplode_outer("fields").alias("place", "value"),
    )
    type_rank = (
        F.when(F.col("value") == "", 1)
        .when(csv_text.is_bigint("value"), 0)
        .when(csv_text.is_decimal("value"), 1)
        .otherwise(2)
    )
    column_stats = cells.groupBy("file_name", "width", "place").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("value") == "").alias("null_count"),
        F.max(type_rank).alias("breadth"),
    )
    header_cells = _parse_headers(lines).select(
        "file_name",
        F.size("names").alias("width"),
        # Plain `posexplode` adds a filter that Spark evaluates on all lines, not just the headers.
        F.posexplode_outer("names").alias("place", "column_name"),
    )
    type_name = F.lit(["bigint", "double", "string"])[F.coalesce("breadth", F.lit(1))]
    joined = header_cells.dropna().join(
        column_stats, ["file_name", "width", "place"], "left"
    )
    return joined.select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        type_name.alias("inferred_type"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
    )


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    text = csv_text.strip_carriage_return("line")
    return lines.filter(~F.col("line").isin("", "\r")).withColumn("text", text)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return _drop_empty_lines(repartition_if_small(lines.filter(F.col("line_no") != 1)))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's unquoted column `names`, or null if its header is badly quoted."""
    names = F.transform(csv_text.split_fields("text"), csv_text.field_text)
    return _drop_empty_lines(lines.filter(F.col("line_no") == 1)).select(
        "file_name", names.alias("names")
    )


def _parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as text or, for numeric types, as a double (null if not a decimal number)."""
    if not isinstance(data_type, NumericType):
        return csv_text.field_text(field)
    return F.when(csv_text.is_decimal(field), field.try_cast("double"))


def _safe_downcast(value: Column, data_type: DataType) -> Column:
    """Return the value if `data_type` can represent it, otherwise null.

    Kept separate from `_parse_field` to avoid parsing each number three times.
    """
    if isinstance(data_type, IntegralType):
        return F.when(value.try_cast(data_type) == value, value.try_cast(data_type))
    return finite_or_null(value) if isinstance(data_type, NumericType) else value
