"""Select the run to register or roll back to, for all experiments at once.

These functions only compute the decisions. `groveworks.jobs.promotion` applies them to a registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groveworks.operators.aliases import get_current_aliases, get_latest_versions
from groveworks.operators.runs import get_top_runs

MOVED = "moved"
UNCHANGED = "unchanged"
NOT_REGISTERED = "not_registered"


def candidates(
    experiments_df: DataFrame,
    runs_df: DataFrame,
    alias_log_df: DataFrame,
    alias: str,
    rank: int,
) -> DataFrame:
    """Return each experiment's `run_id` at `rank` and the alias's `previous_version`, or nulls."""
    ranked_df = get_top_runs(runs_df, rank).filter(F.col("rank_no") == rank)
    current_df = get_current_aliases(alias_log_df.filter(F.col("alias") == alias))
    return experiments_df.join(
        ranked_df.select("experiment", "run_id"), "experiment", "left"
    ).join(
        current_df.select("model_name", F.col("version").alias("previous_version")),
        "model_name",
        "left",
    )


def with_new_version(candidates_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Assign the model's next `version` to each candidate that has a run.

    A model normally belongs to one experiment. If several share it, they get consecutive versions.
    """
    latest_df = get_latest_versions(versions_df).withColumnRenamed("version", "highest")
    offset = F.count("run_id").over(
        Window.partitionBy("model_name").orderBy("experiment")
    )
    version = F.when(
        F.col("run_id").isNotNull(), F.coalesce("highest", F.lit(0)) + offset
    )
    return (
        candidates_df.join(latest_df, "model_name", "left")
        .withColumn("version", version)
        .drop("highest")
    )


def with_rollback_target(candidates_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return candidates that have a run, with its lowest registered `version` and a `status`."""
    earliest_df = versions_df.groupBy("model_name", "run_id").agg(
        F.min("version").alias("version")
    )
    status = (
        F.when(F.col("version").isNull(), NOT_REGISTERED)
        .when(F.col("version") == F.col("previous_version"), UNCHANGED)
        .otherwise(MOVED)
    )
    targets_df = candidates_df.dropna(subset="run_id").join(
        earliest_df, ["model_name", "run_id"], "left"
    )
    return targets_df.withColumn("status", status)
