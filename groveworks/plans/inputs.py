"""Shared helpers for reading plan inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groveworks.datasets import Dataset
from groveworks.registry import Registry
from groveworks.sources.labelled import read_labelled
from groveworks.sources.tables import read_table, table_location


def labelled_rows(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the dataset's rows that are valid for training or evaluation."""
    return dataset.labelled(read_table(spark, data_dir, dataset.table))


def read_training_table(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read the dataset's full table and validate that it has the columns required for training."""
    return read_labelled(spark, table_location(data_dir, dataset.table), dataset)


def copy_registry(spark: SparkSession, data_dir: str, output: str) -> Registry:
    """Copy the data directory's registry so that a plan can safely modify it."""
    return Registry(spark, data_dir).copy_to(f"{output}/registry")
