"""Evaluation metrics for past runs, computed from their deduplicated logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groveworks.jobs.sweeps import PREVIEW_ROWS
from groveworks.operators import logged, metrics, roc, runs
from groveworks.operators.splitting import is_test
from groveworks.sources.tables import read_table

AUC_MAX_ERROR = 0.005

_BY_RUN = ["run_id"]


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test accuracy, training accuracy and overfitting gap.

    Only rows with both a label and a prediction count. Accuracy is null for a split with none.
    """
    return metrics.accuracy_by_split(
        logged.get_distinct_predictions(_read_predictions(spark, data_dir)), _BY_RUN
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix on the test split.

    `label_share` is the cell count normalized by true class. Empty cells are omitted.
    """
    return metrics.with_label_share(_confusion_matrix_by_run(spark, data_dir), _BY_RUN)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each run on the test split.

    Includes every class seen as a label or prediction. Metrics with a zero denominator are 0.
    """
    report = metrics.class_report(_confusion_matrix_by_run(spark, data_dir), _BY_RUN)
    return report.select("run_id", "class_id", "precision", "recall", "f1", "support")


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the macro and support-weighted averages of each run's classification report."""
    report = metrics.class_report(_confusion_matrix_by_run(spark, data_dir), _BY_RUN)
    return metrics.report_averages(report, _BY_RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each binary classification run.

    This is the probability that a positive test row scores higher than a negative one, with ties
    counted as half. It is null for a run with only one class.
    """
    return roc.roc_auc(
        logged.get_binary_test_scores(_read_predictions(spark, data_dir)), _BY_RUN
    )


def roc_auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary classification run's ROC-AUC to within 0.005 without sorting scores."""
    scores = logged.get_binary_test_scores(_read_predictions(spark, data_dir))
    return roc.approx_roc_auc(scores, _BY_RUN, AUC_MAX_ERROR)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary classification run's ROC curve, with one point per distinct score.

    Each point counts the test rows of each class that score at or above its `threshold`.
    """
    return roc.roc_curve(
        logged.get_binary_test_scores(_read_predictions(spark, data_dir)), _BY_RUN
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first five test predictions with their labels."""
    return logged.preview_predictions(_read_predictions(spark, data_dir), PREVIEW_ROWS)


def rank_runs_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by accuracy recomputed from their logged test predictions.

    Also returns the recorded accuracy to expose discrepancies.
    """
    predictions = logged.get_test_predictions(_read_predictions(spark, data_dir))
    return runs.rank_by_predictions(read_table(spark, data_dir, "runs"), predictions)


def best_vs_runner_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect predictions of each experiment's top two runs on shared test rows.

    Shows the impact of replacing one run with the other. Only runs with logged test predictions
    are considered.
    """
    predictions = logged.filter_labelled_predictions(
        _read_predictions(spark, data_dir)
    ).filter(is_test())
    return runs.compare_top_two_runs(read_table(spark, data_dir, "runs"), predictions)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def _confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(
        logged.get_test_predictions(_read_predictions(spark, data_dir)), _BY_RUN
    )
