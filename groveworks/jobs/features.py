"""Write train/test splits, feature vectors and model-ready training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import Dataset
from groveworks.operators.preparation import Preparation
from groveworks.operators.selection import deduplicate
from groveworks.operators.splitting import (
    TEST,
    TRAIN,
    is_test,
    is_train,
    split_by_quota,
)
from groveworks.operators.weights import class_weights, row_weight
from groveworks.session import run_concurrently
from groveworks.sources.sinks import next_snapshot_path, write_table, write_tables


def write_split(split_df: DataFrame, output: str) -> DataFrame:
    """Write the `train` and `test` tables with all columns and return their union."""
    train_df, test_df = write_tables(
        split_df, output, {TRAIN: is_train(), TEST: is_test()}
    )
    return train_df.union(test_df)


def write_feature_vectors(
    history_df: DataFrame, new_df: DataFrame, dataset: Dataset, output: str
) -> DataFrame:
    """Fit and save a preprocessor on labelled history, then write `vectors` for the new rows."""
    preprocessor = _fit_and_save_preprocessor(
        dataset.labelled(history_df), dataset, output
    )
    deduped_df = deduplicate(new_df, [dataset.key], dataset.features)
    vectors_df = deduped_df.select(dataset.key, preprocessor.vector().alias("features"))
    return write_table(vectors_df, f"{output}/vectors")


def write_training_set(df: DataFrame, dataset: Dataset, output: str) -> DataFrame:
    """Write `train` and `test` feature vectors, with balanced sample weights for `train`.

    The split is stratified. The saved preprocessor and the weights are fitted on `train` only.
    """
    split_df = split_by_quota(dataset.labelled(df), dataset.key, dataset.label)
    train_df = split_df.filter(is_train())
    preprocessor, weights = run_concurrently(
        df.sparkSession,
        lambda: _fit_and_save_preprocessor(train_df, dataset, output),
        class_weights(train_df, dataset).collect,
    )
    features_df = split_df.select(
        dataset.key,
        dataset.label,
        "split",
        preprocessor.vector().alias("features"),
        F.when(is_train(), row_weight(dataset.label, weights)).alias("weight"),
    )
    return write_split(features_df, output)


def _fit_and_save_preprocessor(
    train_df: DataFrame, dataset: Dataset, output: str
) -> Preparation:
    """Fit, save and reload the preprocessor, so callers apply exactly what was saved."""
    spark = train_df.sparkSession
    snapshot_path = next_snapshot_path(spark, f"{output}/preparation")
    Preparation.fit(train_df, dataset).save(spark, snapshot_path)
    return Preparation.load(spark, snapshot_path)
