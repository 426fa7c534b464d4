"""Accuracy and per-class reports from rows with a `label` and a `prediction`.

`group_cols` lists the columns to group by, such as a run id; if empty, metrics cover the whole
table. All metrics derive from counts that Spark aggregates map-side, so group size does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveworks.functions.numbers import ratio, ratio_or_zero
from groveworks.operators.splitting import is_test, is_train

# The (label, prediction) pairs for TP, FN, FP and TN, with 1 as the positive class.
OUTCOMES = {
    "caught": (1, 1),
    "missed": (1, 0),
    "false_alarms": (0, 1),
    "cleared": (0, 0),
}

_REPORT_METRICS = ("precision", "recall", "f1")


def is_correct(label: str = "label") -> Column:
    return F.col("prediction") == F.col(label)


def accuracy(
    predictions_df: DataFrame, group_cols: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Compute `row_count`, `correct_rows` and `accuracy`, which is null if there are no rows."""
    counts_df = predictions_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_correct(label)).alias("correct_rows"),
    )
    return counts_df.withColumn("accuracy", ratio("correct_rows", "row_count"))


def accuracy_by_split(
    predictions_df: DataFrame, group_cols: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Compute test accuracy, training accuracy and the overfitting gap between them in one pass."""
    test_count = F.count_if(is_test())
    train_count = F.count_if(is_train())
    metrics_df = predictions_df.groupBy(*group_cols).agg(
        test_count.alias("test_rows"),
        train_count.alias("train_rows"),
        ratio(F.count_if(is_test() & is_correct(label)), test_count).alias("accuracy"),
        ratio(F.count_if(is_train() & is_correct(label)), train_count).alias(
            "train_acc"
        ),
    )
    return metrics_df.withColumn("overfit_gap", F.col("train_acc") - F.col("accuracy"))


def outcome_conditions(label: str = "label") -> dict[str, Column]:
    """Return a row predicate for each of the `OUTCOMES`."""
    return {
        outcome: (F.col(label) == actual) & (F.col("prediction") == predicted)
        for outcome, (actual, predicted) in OUTCOMES.items()
    }


def accuracy_from_outcomes() -> Column:
    """Compute accuracy from the `OUTCOMES` count columns, or null if all counts are 0."""
    correct_count = F.col("caught") + F.col("cleared")
    return ratio(correct_count, correct_count + F.col("missed") + F.col("false_alarms"))


def count_binary_outcomes(
    predictions_df: DataFrame, group_cols: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Count each of the `OUTCOMES` and compute `accuracy`."""
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in outcome_conditions(label).items()
    ]
    return (
        predictions_df.groupBy(*group_cols)
        .agg(*count_exprs)
        .withColumn("accuracy", accuracy_from_outcomes())
    )


def confusion_matrix(
    predictions_df: DataFrame, group_cols: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Return the `row_count` of each observed (`label`, `prediction`) pair."""
    grouped = predictions_df.groupBy(
        *group_cols, F.col(label).alias("label"), "prediction"
    )
    return grouped.agg(F.count("*").alias("row_count"))


def with_label_share(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `label_share`, the count normalized by label. Each window has at most one row per class."""
    label_total = F.sum("row_count").over(Window.partitionBy(*group_cols, "label"))
    return confusion_df.withColumn("label_share", F.col("row_count") / label_total)


def class_report(confusion_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute metrics from a `confusion_matrix` for each `class_id` seen as a label or prediction.

    Each row has the counts `support`, `predicted_rows` and `correct_rows`, plus `precision`,
    `recall` and `f1`, which are 0 when their denominator is zero.
    """
    exploded_df = confusion_df.withColumn(
        "class_id", F.explode(F.array_distinct(F.array("label", "prediction")))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    counts_df = exploded_df.groupBy(*group_cols, "class_id").agg(
        count_rows_where(F.col("label") == F.col("class_id")).alias("support"),
        count_rows_where(F.col("prediction") == F.col("class_id")).alias(
            "predicted_rows"
        ),
        count_rows_where(is_correct()).alias("correct_rows"),
    )
    f1_denominator = F.col("predicted_rows") + F.col("support")
    return counts_df.withColumns(
        {
            "precision": ratio_or_zero("correct_rows", "predicted_rows"),
            "recall": ratio_or_zero("correct_rows", "support"),
            "f1": ratio_or_zero(F.col("correct_rows") * 2, f1_denominator),
        }
    )


def report_averages(report_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate a `class_report` into `macro` and support-`weighted` rows with overall accuracy."""
    support = F.sum("support")
    macro_avgs = [F.avg(name).alias(name) for name in _REPORT_METRICS]
    weighted_avgs = [
        ratio(F.sum(F.col(name) * F.col("support")), support).alias(name)
        for name in _REPORT_METRICS
    ]
    summary_df = report_df.groupBy(*group_cols).agg(
        F.array(
            F.struct(F.lit("macro").alias("average"), *macro_avgs),
            F.struct(F.lit("weighted").alias("average"), *weighted_avgs),
        ).alias("averages"),
        support.alias("all_rows"),
        ratio(F.sum("correct_rows"), support).alias("accuracy"),
    )
    return summary_df.select(
        *group_cols,
        F.inline("averages"),
        F.col("all_rows").alias("support"),
        "accuracy",
    )
