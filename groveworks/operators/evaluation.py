"""Evaluate fitted models on labelled rows. Each row is scored only once for all metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import Dataset
from groveworks.functions.names import class_name
from groveworks.operators import metrics
from groveworks.operators.model import ForestModel
from groveworks.operators.roc import roc_auc
from groveworks.operators.scoring import score_with_each
from groveworks.session import checkpoint, repartition_if_small
from groveworks.sources.literal import create_literal_df


def binary_summary(
    scored: DataFrame, dataset: Dataset, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the `metrics.OUTCOMES` counts and `roc_auc` of rows scored by a binary classifier."""
    predictions = scored.select(
        *group_cols,
        F.col(dataset.label).alias("label"),
        "prediction",
        F.col("probability")[1].alias("score"),
    )
    return roc_auc(predictions, group_cols, also_count=metrics.outcome_conditions())


def binary_report(scored: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the `class_report` rows for both classes with the overall `accuracy` and `roc_auc`."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(outcome).alias("row_count"),
        )
        for outcome, (label, prediction) in metrics.OUTCOMES.items()
    ]
    confusion = binary_summary(scored, dataset).select(
        metrics.accuracy_from_outcomes().alias("accuracy"),
        "roc_auc",
        F.inline(F.array(*cells)),
    )
    return metrics.class_report(confusion, ["accuracy", "roc_auc"])


def model_report(scored: DataFrame, dataset: Dataset) -> DataFrame:
    """Build a classification report with a `line` per class name, plus macro and weighted averages.

    Every row includes the overall `accuracy` and, for binary classifiers, `roc_auc`.
    """
    if dataset.class_count == 2:
        report = checkpoint(binary_report(scored, dataset))
        constant_cols = ["roc_auc"]
    else:
        confusion = checkpoint(metrics.confusion_matrix(scored, label=dataset.label))
        n_correct = F.sum(metrics.is_correct().cast("int") * F.col("row_count"))
        accuracy = confusion.agg(n_correct / F.sum("row_count")).scalar()
        report = metrics.class_report(confusion).withColumn("accuracy", accuracy)
        constant_cols = []
    metric_cols = ["precision", "recall", "f1", "support", "accuracy", *constant_cols]
    classes = report.select(
        class_name("class_id", dataset.class_names).alias("line"), *metric_cols
    )
    averages = metrics.report_averages(report, constant_cols).dropna(subset="support")
    return classes.union(
        averages.select(F.concat("average", F.lit(" avg")), *metric_cols)
    )


def model_accuracies(
    labelled: DataFrame, dataset: Dataset, models: Mapping[str, ForestModel]
) -> DataFrame:
    """Return `row_count`, `correct_rows` and `accuracy` for each `run_id` in `models`.

    Every model gets a row, even if `labelled` is empty.
    """
    scored = score_with_each(repartition_if_small(labelled), models, "run_id")
    accuracies = metrics.accuracy(scored, ["run_id"], dataset.label)
    run_ids = create_literal_df(labelled.sparkSession, zip(models), "run_id string")
    return run_ids.join(accuracies, "run_id", "left").fillna(
        0, ["row_count", "correct_rows"]
    )
