"""Balanced class weights: every observed class gets the same total weight."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from groveworks.datasets import Dataset


def class_weights(labelled_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return `row_count` and `weight` = rows / (classes * row_count) for each observed `label`."""
    counts = [
        F.struct(
            F.lit(label).alias("label"),
            F.count_if(F.col(dataset.label) == label).alias("row_count"),
        )
        for label in range(dataset.class_count)
    ]
    summary = labelled_df.agg(
        F.filter(F.array(*counts), lambda entry: entry["row_count"] > 0).alias(
            "classes"
        ),
        F.count("*").alias("total"),
    )
    classes = summary.select(
        "total", F.size("classes").alias("class_count"), F.inline("classes")
    )
    weight = F.col("total") / (F.col("class_count") * F.col("row_count"))
    return classes.select("label", "row_count", weight.alias("weight"))


def row_weight(label_col: str, weights: Iterable[Row]) -> Column:
    """Look up each row's weight in the collected `class_weights`; null if its class is absent."""
    cases = [F.when(F.col(label_col) == entry.label, entry.weight) for entry in weights]
    return F.coalesce(*cases, F.lit(None).cast("double"))
