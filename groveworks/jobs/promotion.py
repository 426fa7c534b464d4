"""Register, promote and roll back models in bulk across all experiments.

Decisions are written to the output location first, then read back and applied to the registry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.operators import promotion
from groveworks.operators.aliases import PRODUCTION
from groveworks.operators.ordered import with_rank
from groveworks.registry import Registry
from groveworks.sources import files
from groveworks.sources.sinks import write_once, write_table


def promote_ranked_runs(
    registry: Registry, rank: int, output_path: str, alias: str = PRODUCTION
) -> DataFrame:
    """Register each experiment's run at `rank` as a new version and point the alias at it.

    Returns the `decisions` table, with one row per experiment; `run_id` and `version` are null for
    experiments with too few valid runs. A rerun applies the stored decisions instead of assigning
    new version numbers.
    """
    spark = registry.spark
    decisions_path = f"{output_path}/decisions"
    if not files.exists(spark, decisions_path):
        candidates_df = _candidates(registry, alias, rank)
        versioned_df = promotion.with_new_version(
            candidates_df, registry.table("model_versions")
        )
        write_once(_with_promotion_order(versioned_df), decisions_path)
    decisions_df = spark.read.parquet(decisions_path)

    operation_id = files.get_or_create_job_id(spark, output_path)
    new_versions_df = decisions_df.dropna(subset="version")
    registry.register_all(new_versions_df, operation_id)
    registry.set_all_aliases(new_versions_df, alias, operation_id)
    return decisions_df


def roll_back_to_best(
    registry: Registry, output_path: str, alias: str = PRODUCTION
) -> DataFrame:
    """Point each model's alias at the earliest version registered for its experiment's best run.

    Returns the `decisions` table. It is recomputed on every call, so a second call changes no
    aliases.
    """
    candidates_df = _candidates(registry, alias, rank=1)
    targets_df = promotion.with_rollback_target(
        candidates_df, registry.table("model_versions")
    )
    decisions_df = write_table(
        _with_promotion_order(targets_df), f"{output_path}/decisions"
    )

    alias_updates_df = decisions_df.filter(F.col("status") == promotion.MOVED)
    if not alias_updates_df.isEmpty():
        registry.set_all_aliases(alias_updates_df, alias, uuid.uuid4().hex)
    return decisions_df


def _candidates(registry: Registry, alias: str, rank: int) -> DataFrame:
    tables = (registry.table(name) for name in ("experiments", "runs", "model_aliases"))
    return promotion.candidates(*tables, alias, rank)


def _with_promotion_order(decisions_df: DataFrame) -> DataFrame:
    return with_rank(decisions_df, [], ["model_name", "experiment"], "turn")
