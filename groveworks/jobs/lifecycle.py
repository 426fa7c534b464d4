"""Model lifecycle jobs: training, promotion and rollback.

Each job modifies the given registry; pass `Registry.copy_to(...)` to leave the original unchanged.
Jobs are idempotent when rerun with the same output location.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import Dataset, ForestParams
from groveworks.errors import RegistryError
from groveworks.functions.names import run_uri
from groveworks.jobs.sweeps import SweepResult, run_sweep
from groveworks.operators import metrics
from groveworks.operators.aliases import PRODUCTION
from groveworks.operators.scoring import score
from groveworks.operators.selection import select_complete_numeric_rows
from groveworks.operators.splitting import train_test_split, is_test, kept_at_hand
from groveworks.registry import Registry
from groveworks.session import run_concurrently, repartition_if_small
from groveworks.sources import files
from groveworks.sources.sinks import write_once, write_records, write_table

log = logging.getLogger(__name__)

_CHALLENGE_SCHEMA = (
    "test_rows bigint, old_version bigint, new_version bigint, old_accuracy double,"
    " new_accuracy double, promoted boolean, production_version bigint"
)
_STATE_SCHEMA = (
    "step_no int, state string, version bigint, run_id string, accuracy double"
)


class PromotionResult(NamedTuple):
    """A sweep result and the model version registered for its best run."""

    sweep: SweepResult
    version: int

    def summary(self) -> DataFrame:
        """Return the sweep summary with each run's `model_uri` and the new `production_version`."""
        version = F.lit(self.version).cast("bigint")
        return self.sweep.summary().withColumns(
            {"model_uri": run_uri("run_id"), "production_version": version}
        )


class ProductionVersion(NamedTuple):
    """The model version assigned to the production alias at a point in time."""

    version: int
    run_id: str
    accuracy: float | None


def promote_best(
    split_df: DataFrame, dataset: Dataset, registry: Registry, operation_id: str
) -> PromotionResult:
    """Run the dataset's sweep, register the best run and promote it to production.

    Only runs from this sweep are considered.
    """
    with kept_at_hand(split_df) as split_df:
        sweep = run_sweep(split_df, dataset, dataset.settings, registry, operation_id)
    version = registry.register(dataset.model_name, sweep.best.run_id, operation_id)
    registry.set_alias(dataset.model_name, PRODUCTION, version, operation_id)
    return PromotionResult(sweep, version)


def train_and_promote(
    df: DataFrame, dataset: Dataset, registry: Registry, output_path: str
) -> PromotionResult:
    """Run `promote_best` on an unstratified split and write a `summary` to `output_path`.

    Datasets that need no categorical encoding or imputation are first filtered to complete
    numeric rows.
    """
    if not (dataset.categorical or dataset.fills_gaps):
        df = select_complete_numeric_rows(df)
    split_df = train_test_split(df, dataset, stratified=False)
    promotion = promote_best(
        split_df,
        dataset,
        registry,
        files.get_or_create_job_id(registry.spark, output_path),
    )
    write_table(promotion.summary(), f"{output_path}/summary")
    return promotion


def challenge_production(
    df: DataFrame,
    dataset: Dataset,
    params: ForestParams,
    registry: Registry,
    output_path: str,
) -> DataFrame:
    """Train and register a forest; promote it only if it beats production on the same test set."""
    spark = registry.spark
    operation_id = files.get_or_create_job_id(spark, output_path)
    with kept_at_hand(train_test_split(df, dataset)) as split_df:
        champion = snapshot_production_version(
            split_df.filter(is_test()),
            dataset,
            dataset.model_name,
            registry,
            output_path,
        )
        sweep = run_sweep(split_df, dataset, [params], registry, operation_id)

    new_version = registry.register(dataset.model_name, sweep.best.run_id, operation_id)
    promoted = sweep.best.accuracy > champion.accuracy
    if promoted:
        registry.set_alias(dataset.model_name, PRODUCTION, new_version, operation_id)

    versions = (champion.version, new_version)
    accuracies = (champion.accuracy, sweep.best.accuracy)
    production_version = registry.alias_version(dataset.model_name)
    outcome = (sweep.test_rows, *versions, *accuracies, promoted, production_version)
    return write_records(spark, [outcome], _CHALLENGE_SCHEMA, f"{output_path}/outcome")


def run_rollback_drill(
    df: DataFrame,
    dataset: Dataset,
    experiment: str,
    model_name: str,
    registry: Registry,
    output_path: str,
    must_roll_back: bool = False,
) -> DataFrame:
    """Evaluate production, promote the experiment's second-best run, then roll back to its best.

    Writes the experiment's `ranking` and the alias history as `states`, and returns the latter.
    With fewer than two valid runs the alias is unchanged. If the best run was never registered, the
    runner-up stays in production and an error is logged, or raised if `must_roll_back` is set.
    """
    spark = registry.spark
    operation_id = files.get_or_create_job_id(spark, output_path)
    ranking_df, initial_state = run_concurrently(
        spark,
        lambda: _snapshot_leaderboard(registry, experiment, f"{output_path}/ranking"),
        lambda: snapshot_production_version(
            repartition_if_small(dataset.labelled(df)),
            dataset,
            model_name,
            registry,
            output_path,
        ),
    )
    log.info(
        "%s has %d valid runs, listed in %s/ranking",
        experiment,
        ranking_df.count(),
        output_path,
    )

    states = {"before": initial_state}
    top_runs = ranking_df.filter(F.col("rank_no") <= 2).orderBy("rank_no").take(2)
    if len(top_runs) == 2:
        best_run, runner_up = top_runs
        rollback_version = registry.first_version_of(model_name, best_run.run_id)
        version = registry.register(model_name, runner_up.run_id, operation_id)
        registry.set_alias(model_name, PRODUCTION, version, f"{operation_id}-promote")
        states["promoted"] = ProductionVersion(
            version, runner_up.run_id, runner_up.accuracy
        )
        if rollback_version is not None:
            registry.set_alias(
                model_name, PRODUCTION, rollback_version, f"{operation_id}-roll-back"
            )
            states["rolled_back"] = ProductionVersion(
                rollback_version, best_run.run_id, best_run.accuracy
            )

    steps = [
        (step_no, state, *production)
        for step_no, (state, production) in enumerate(states.items(), 1)
    ]
    states_df = write_records(spark, steps, _STATE_SCHEMA, f"{output_path}/states")
    if "promoted" in states and "rolled_back" not in states:
        message = f"cannot roll back: the best run of {experiment} is no version of {model_name}"
        if must_roll_back:
            raise RegistryError(message)
        log.error(message)
    return states_df


def snapshot_production_version(
    labelled_df: DataFrame,
    dataset: Dataset,
    model_name: str,
    registry: Registry,
    output_path: str,
) -> ProductionVersion:
    """Evaluate the production model and save the result, as the alias may change before a rerun."""
    snapshot_path = f"{output_path}/incumbent.json"
    if not files.exists(registry.spark, snapshot_path):
        deployed = registry.load_alias(model_name)
        scored_df = score(labelled_df, deployed.model)
        metrics_row = metrics.accuracy(scored_df, label=dataset.label).first()
        snapshot = ProductionVersion(
            deployed.version, deployed.run_id, metrics_row.accuracy
        )
        files.write_json(registry.spark, snapshot_path, snapshot._asdict())
    return ProductionVersion(**files.read_json(registry.spark, snapshot_path))


def _snapshot_leaderboard(registry: Registry, experiment: str, path: str) -> DataFrame:
    """Return the experiment's leaderboard as of the job's first attempt."""
    if not files.exists(registry.spark, path):
        write_once(registry.ranked_runs(experiment), path)
    return registry.spark.read.parquet(path)
