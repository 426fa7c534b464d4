"""Profile the size, completeness and class balance of labelled data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import Dataset
from groveworks.functions.numbers import (
    all_finite,
    all_of,
    finite_or_null,
    format_percent,
    ratio,
)
from groveworks.operators.medians import grouped_median


def dataset_profile(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row of summary counts and the positive (class 1) rate among labelled rows."""
    is_complete = all_finite(dataset.numeric) & all_of(
        F.col(name).isNotNull() for name in dataset.categorical
    )
    counts_df = df.agg(
        *_label_counts(dataset), F.count_if(is_complete).alias("complete_rows")
    )
    return counts_df.select(
        "row_count",
        F.lit(len(dataset.features)).alias("feature_count"),
        "complete_rows",
        "labelled_rows",
        "positive_rows",
        ratio("positive_rows", "labelled_rows").alias("positive_rate"),
        format_percent("positive_rows", "labelled_rows").alias("positive_rate_text"),
    )


def group_profile(df: DataFrame, dataset: Dataset, key: str, column: str) -> DataFrame:
    """Return each group's size and positive rate, and the missing count and median of `column`.

    The median is exact. Rows with a null `key` form their own group.
    """
    counts_df = df.groupBy(key).agg(
        *_label_counts(dataset),
        F.count_if(finite_or_null(column).isNull()).alias("missing_values"),
    )
    medians_df = grouped_median(
        df.select(F.col(key).alias("_group"), column), ["_group"], column
    )
    return counts_df.join(
        medians_df, F.col(key).eqNullSafe(F.col("_group")), "left"
    ).select(
        key,
        "row_count",
        "labelled_rows",
        ratio("positive_rows", "labelled_rows").alias("positive_rate"),
        "missing_values",
        "median",
    )


def _label_counts(dataset: Dataset) -> list[Column]:
    label = F.col(dataset.label)
    return [
        F.count("*").alias("row_count"),
        F.count_if(label.between(0, dataset.class_count - 1)).alias("labelled_rows"),
        F.count_if(label == 1).alias("positive_rows"),
    ]
