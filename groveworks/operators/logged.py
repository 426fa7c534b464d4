"""Select metric inputs from the prediction log.

A run may log the same row more than once. Filters are applied first so that they are pushed down
to the scan, and only the required columns are shuffled for deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.functions.numbers import is_finite
from groveworks.operators.metrics import is_correct
from groveworks.operators.ordered import top_n_per_group
from groveworks.operators.selection import deduplicate
from groveworks.operators.splitting import is_test, is_train

_ROW_KEY = ["run_id", "row_id"]
_LABEL_AND_PREDICTION = ["label", "prediction"]


def filter_labelled_predictions(log_df: DataFrame) -> DataFrame:
    """Return rows that have both a label and a prediction, without deduplicating."""
    return log_df.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def get_distinct_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated, labelled predictions for the training and test splits."""
    return deduplicate(
        filter_labelled_predictions(log_df).filter(is_train() | is_test()),
        _ROW_KEY,
        ["split", *_LABEL_AND_PREDICTION],
    )


def get_test_predictions(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated, labelled test predictions with `extra_cols`. Supports streaming."""
    return deduplicate(
        filter_labelled_predictions(log_df).filter(is_test()),
        _ROW_KEY,
        [*_LABEL_AND_PREDICTION, *extra_cols],
    )


def get_binary_test_scores(log_df: DataFrame) -> DataFrame:
    """Return deduplicated binary test rows with a finite `score`, the probability of class 1."""
    binary_df = log_df.filter(
        is_test() & F.col("label").isin(0, 1) & (F.array_size("probability") == 2)
    )
    scored_df = binary_df.withColumn("score", F.get("probability", 1)).filter(
        is_finite("score")
    )
    return deduplicate(scored_df, _ROW_KEY, ["label", "score"])


def preview_predictions(log_df: DataFrame, n: int) -> DataFrame:
    """Return the prediction and label for each run's first `n` test rows by `row_id`."""
    test_df = deduplicate(log_df.filter(is_test()), _ROW_KEY, _LABEL_AND_PREDICTION)
    return top_n_per_group(test_df, ["run_id"], ["row_id"], n, "place").select(
        "run_id",
        "place",
        "row_id",
        "prediction",
        "label",
        is_correct().alias("is_correct"),
    )
