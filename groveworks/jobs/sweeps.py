"""Hyperparameter sweeps: train one forest per parameter set, log each run and report on the best.

A job is identified by its output location. Rerunning with the same location reuses existing models
and run records and completes the remaining work.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import (
    NORMAL_EXAMPLE,
    FRAUD,
    SUSPICIOUS_EXAMPLE,
    Dataset,
    ForestParams,
)
from groveworks.operators import evaluation, metrics
from groveworks.operators.forest import train_forests
from groveworks.operators.model import ForestModel
from groveworks.operators.profiling import dataset_profile
from groveworks.operators.scoring import Scorer, score, score_with_each
from groveworks.operators.serving import fraud_verdict
from groveworks.operators.splitting import (
    train_test_split,
    is_test,
    is_train,
    kept_at_hand,
)
from groveworks.registry import Registry, Run
from groveworks.session import run_concurrently
from groveworks.sources import files, schemas
from groveworks.sources.literal import create_literal_df
from groveworks.sources.sinks import write_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_SUMMARY_SCHEMA = (
    "setting_no int, run_name string, run_id string, train_rows bigint, test_rows bigint,"
    " accuracy double, train_acc double, is_best boolean, model_location string"
)


@dataclass(frozen=True)
class SweepResult:
    """The completed runs of a sweep, in parameter grid order."""

    registry: Registry
    runs: Sequence[Run]
    train_rows: int
    test_rows: int

    @property
    def best(self) -> Run:
        """The most accurate run, with ties broken by parameter grid order."""
        return max(self.runs, key=lambda run: run.accuracy)

    def load_best(self) -> ForestModel:
        """Load the best run's saved model."""
        return self.registry.load_run(self.best.run_id)

    def summary(self) -> DataFrame:
        """Return one row per run, with a 1-based `setting_no`."""
        rows = [
            (
                setting_no,
                run.setting.name,
                run.run_id,
                self.train_rows,
                self.test_rows,
                run.accuracy,
                run.train_acc,
                run == self.best,
                self.registry.model_location(run.run_id),
            )
            for setting_no, run in enumerate(self.runs, 1)
        ]
        return create_literal_df(self.registry.spark, rows, _SUMMARY_SCHEMA).coalesce(1)


def run_sweep(
    split_df: DataFrame,
    dataset: Dataset,
    param_grid: Sequence[ForestParams],
    registry: Registry,
    operation_id: str,
) -> SweepResult:
    """Train, save, evaluate and log one forest per parameter set.

    The training and test sets must both be non-empty. The forests share preprocessing and are
    evaluated in a single scan. Run ids are derived from `operation_id`, so a rerun reuses completed
    work. `split_df` is read several times, so wrap it in `kept_at_hand`.
    """
    started_at = datetime.now(timezone.utc)
    params_by_run = _plan_runs(operation_id, param_grid)
    models, split_counts, logged_runs, _ = run_concurrently(
        split_df.sparkSession,
        lambda: train_forests(
            split_df.filter(is_train()), dataset, params_by_run, registry.models_folder
        ),
        split_df.agg(F.count_if(is_train()), F.count_if(is_test())).first,
        lambda: registry.find_runs(list(params_by_run)),
        lambda: registry.ensure_experiment(
            dataset.experiment, dataset.model_name, operation_id
        ),
    )

    if pending_models := {
        run_id: model for run_id, model in models.items() if run_id not in logged_runs
    }:
        scored_df = score_with_each(split_df, pending_models, "run_id")
        metrics_rows = metrics.accuracy_by_split(
            scored_df, ["run_id"], dataset.label
        ).collect()
        for row in metrics_rows:
            logged_runs[row.run_id] = Run(
                row.run_id, params_by_run[row.run_id], row.accuracy, row.train_acc
            )
        registry.log_runs(
            [logged_runs[run_id] for run_id in pending_models],
            dataset.experiment,
            started_at,
        )

    runs = [logged_runs[run_id] for run_id in params_by_run]
    for run in runs:
        log.info(
            "%s: test %.4f, training %.4f",
            run.setting.name,
            run.accuracy,
            run.train_acc,
        )
    return SweepResult(registry, runs, *split_counts)


def run_standalone_sweep(
    split_df: DataFrame, dataset: Dataset, output_path: str
) -> SweepResult:
    """Run the dataset's sweep with a dedicated `registry` under `output_path`."""
    spark = split_df.sparkSession
    registry = Registry(spark, f"{output_path}/registry")
    return run_sweep(
        split_df,
        dataset,
        dataset.settings,
        registry,
        files.get_or_create_job_id(spark, output_path),
    )


class FraudSweepResult(NamedTuple):
    """The two main tables written by `run_fraud_sweep`."""

    summary: DataFrame
    test_report: DataFrame


def run_fraud_sweep(
    transactions_df: DataFrame, output_path: str, dataset: Dataset = FRAUD
) -> FraudSweepResult:
    """Profile the data, run a sweep, then reload the best model from storage and evaluate it.

    Writes `profile`, `registry`, the best model's per-class `test_report` and its
    `example_predictions`, and a `summary` of the runs with `roc_auc` set for the best one.
    """
    spark = transactions_df.sparkSession
    split_df, _ = run_concurrently(
        spark,
        lambda: train_test_split(transactions_df, dataset),
        lambda: _write_profile(transactions_df, dataset, output_path),
    )
    with kept_at_hand(split_df) as split_df:
        sweep = run_standalone_sweep(split_df, dataset, output_path)
        best_scorer = Scorer(sweep.load_best())
        examples_df = score_examples(
            spark, best_scorer, [SUSPICIOUS_EXAMPLE, NORMAL_EXAMPLE]
        )
        test_report_df, _ = run_concurrently(
            spark,
            lambda: _write_test_report(
                split_df, dataset, best_scorer, sweep.best.setting, output_path
            ),
            lambda: write_table(examples_df, f"{output_path}/example_predictions"),
        )

    roc_auc = F.when(
        F.col("is_best"), F.lit(test_report_df.first().roc_auc).cast("double")
    )
    summary_df = write_table(
        sweep.summary().withColumn("roc_auc", roc_auc), f"{output_path}/summary"
    )
    return FraudSweepResult(summary_df, test_report_df)


def report_best_forest(df: DataFrame, dataset: Dataset, output_path: str) -> DataFrame:
    """Train and save the forests of a sweep, and write the `test_report` for the most accurate.

    Unlike a full sweep, this does not score the training set or log runs. Both save models to the
    same location, so whichever runs second with the same `output_path` skips training.
    """
    spark = df.sparkSession
    params_by_run = _plan_runs(
        files.get_or_create_job_id(spark, output_path), dataset.settings
    )
    models_path = Registry(spark, f"{output_path}/registry").models_folder
    with kept_at_hand(train_test_split(df, dataset)) as split_df:
        models = train_forests(
            split_df.filter(is_train()), dataset, params_by_run, models_path
        )
        scored_df = score_with_each(split_df.filter(is_test()), models, "run_id")
        metrics_df = metrics.accuracy(scored_df, ["run_id"], dataset.label)
        best_run_id = max(
            params_by_run, key=dict(metrics_df["run_id", "correct_rows"].collect()).get
        )
        return _write_test_report(
            split_df,
            dataset,
            Scorer(models[best_run_id]),
            params_by_run[best_run_id],
            output_path,
        )


def run_sweep_with_preview(
    df: DataFrame, dataset: Dataset, output_path: str
) -> DataFrame:
    """Run a sweep and write a `preview` of the best model's predictions on the first test rows.

    The model is reloaded from storage. Also writes and returns the `summary` of the runs.
    """
    with kept_at_hand(train_test_split(df, dataset)) as split_df:
        sweep = run_standalone_sweep(split_df, dataset, output_path)
        test_df = split_df.filter(is_test()).drop("split").orderBy(dataset.key)
        head_df = create_literal_df(
            df.sparkSession, test_df.take(PREVIEW_ROWS), test_df.schema
        )
    preview_df = write_table(
        score(head_df, sweep.load_best()), f"{output_path}/preview"
    )
    for key, prediction, label in preview_df[
        dataset.key, "prediction", dataset.label
    ].collect():
        log.info("row %s: predicted %d, labelled %d", key, prediction, label)
    return write_table(sweep.summary(), f"{output_path}/summary")


def score_examples(
    spark: SparkSession, scorer: Scorer, examples: Sequence[Sequence]
) -> DataFrame:
    """Return fraud predictions for hand-written transactions, with a 1-based `example_no`."""
    feature_types = {name: FRAUD.schema[name].dataType for name in FRAUD.features}
    rows = [(example_no, *example) for example_no, example in enumerate(examples, 1)]
    examples_df = create_literal_df(
        spark, rows, schemas.struct(example_no=schemas.INT, **feature_types)
    )
    return scorer.score(examples_df.coalesce(1)).select("example_no", *fraud_verdict())


def _write_profile(
    transactions_df: DataFrame, dataset: Dataset, output_path: str
) -> None:
    profile_df = write_table(
        dataset_profile(transactions_df, dataset), f"{output_path}/profile"
    )
    stats = profile_df.select(
        "row_count", "feature_count", "positive_rate_text"
    ).first()
    log.info("%d rows, %d features, %s fraud", *stats)


def _write_test_report(
    split_df: DataFrame,
    dataset: Dataset,
    scorer: Scorer,
    params: ForestParams,
    output_path: str,
) -> DataFrame:
    report_df = evaluation.model_report(
        scorer.score(split_df.filter(is_test())), dataset
    )
    run_report_df = report_df.select(
        "line", F.lit(params.name).alias("run_name"), *report_df.drop("line").columns
    )
    return write_table(run_report_df, f"{output_path}/test_report")


def _plan_runs(
    operation_id: str, param_grid: Sequence[ForestParams]
) -> dict[str, ForestParams]:
    """Return the parameter sets keyed by their deterministic run ids for this operation."""
    return {
        hashlib.sha256(f"{operation_id}|{index}|{params}".encode()).hexdigest()[
            :32
        ]: params
        for index, params in enumerate(param_grid)
    }
