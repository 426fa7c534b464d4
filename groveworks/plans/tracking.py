"""Rank tracked runs and manage model versions and aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import IRIS
from groveworks.functions.names import run_uri
from groveworks.jobs import promotion
from groveworks.jobs.lifecycle import run_rollback_drill
from groveworks.operators import aliases, runs
from groveworks.plans.inputs import copy_registry
from groveworks.registry import Registry
from groveworks.session import checkpoint, resolve_output_dir
from groveworks.sources.sinks import write_table
from groveworks.sources.tables import read_table, table_location


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs of each experiment in `experiments` by accuracy, including their model URIs.

    Runs without a finite accuracy are excluded. On a tie, the earlier run ranks first.
    """
    return runs.build_leaderboard(
        *_read_registry_tables(spark, data_dir, "runs", "experiments")
    )


def experiment_top_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's run counts and top two runs.

    Every experiment in `experiments` has a row, with nulls if it has too few ranked runs.
    """
    return runs.summarize_top_two_runs(
        *_read_registry_tables(spark, data_dir, "experiments", "runs")
    )


def setting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run count, accuracy and win count per hyperparameter combination.

    Groups by number of trees and maximum depth. A win is a run ranked first in its experiment.
    """
    return runs.compare_hyperparameters(*_read_registry_tables(spark, data_dir, "runs"))


def run_log_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one typed record per run from its logged parameters and metrics.

    Uses the latest log entry for each field, even if its value is invalid. Writes `run_records`.
    """
    records = runs.aggregate_run_logs(read_table(spark, data_dir, "run_logs"))
    return write_table(records, f"{resolve_output_dir(spark, output)}/run_records")


def run_accuracy_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly logged accuracies into a copy of the runs table and return each run's action.

    The action is `updated`, `kept` or `inserted`. The copy is written as `runs.parquet`, and the
    merge is idempotent.
    """
    merged = checkpoint(
        runs.merge_accuracies(
            *_read_registry_tables(spark, data_dir, "runs", "run_logs")
        )
    )
    write_table(
        merged.drop("action"), table_location(resolve_output_dir(spark, output), "runs")
    )
    return merged.select("run_id", "experiment", "accuracy", "action")


def register_best_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register each experiment's best run as a new version and promote it to production.

    Returns one row per experiment that has a ranked run, with the previous production version.
    """
    output = resolve_output_dir(spark, output)
    decisions = promotion.promote_ranked_runs(
        copy_registry(spark, data_dir, output), 1, output
    )
    return decisions.dropna(subset="run_id").select(
        "model_name",
        "run_id",
        "version",
        run_uri("run_id").alias("model_uri"),
        "previous_version",
    )


def promote_runners_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register each experiment's second-best run, if any, and promote it to production.

    Returns one row per experiment; those with fewer than two ranked runs are `skipped`.
    """
    output = resolve_output_dir(spark, output)
    decisions = promotion.promote_ranked_runs(
        copy_registry(spark, data_dir, output), 2, output
    )
    status = (
        F.when(F.col("run_id").isNull(), "skipped")
        .otherwise("promoted")
        .alias("status")
    )
    return decisions.select(
        "model_name", status, "run_id", "previous_version", _production_version()
    )


def roll_back_to_best(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Point each production alias to the registered version of its experiment's best run, if any.

    No new versions are registered. The status is `moved`, `unchanged` or `not_registered`.
    """
    output = resolve_output_dir(spark, output)
    decisions = promotion.roll_back_to_best(
        copy_registry(spark, data_dir, output), output
    )
    best_run_id = F.col("run_id").alias("best_run_id")
    return decisions.select(
        "model_name", best_run_id, "status", "previous_version", _production_version()
    )


def promote_runner_up_and_roll_back(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the production iris model, promote the runner-up, and roll back to the best run.

    Simulates recovery from a bad release. Returns one row per successive production alias state.
    """
    samples = read_table(spark, data_dir, IRIS.table)
    output = resolve_output_dir(spark, output)
    registry = copy_registry(spark, data_dir, output)
    return run_rollback_drill(
        samples, IRIS, IRIS.experiment, IRIS.model_name, registry, output
    )


def model_version_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model version with its run and the aliases that point at it."""
    tables = _read_registry_tables(
        spark, data_dir, "model_versions", "runs", "model_aliases"
    )
    return aliases.list_versions(*tables)


def alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its version and run, and report whether its model can be loaded.

    The status is `ok`, `no_version` if the version was deleted, or `no_model` if it has no saved
    model.
    """
    alias_updates, versions = _read_registry_tables(
        spark, data_dir, "model_aliases", "model_versions"
    )
    return aliases.resolve_aliases(
        alias_updates, versions, Registry(spark, data_dir).saved_runs()
    )


def alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each alias's version history, with validity intervals and rollback flags.

    Returns one row per distinct update. A rollback restores a version the alias pointed to before.
    """
    return aliases.build_alias_history(
        *_read_registry_tables(spark, data_dir, "model_aliases")
    )


def _read_registry_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    registry = Registry.existing(spark, data_dir)
    return [registry.table(name) for name in names]


def _production_version() -> Column:
    return F.coalesce("version", "previous_version").alias("production_version")
