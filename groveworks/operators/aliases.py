"""Views of the alias log and the model versions it references.

The log is append-only: an alias points to the version in its update with the highest `seq`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.functions.numbers import finite_or_null
from groveworks.operators.joins import join_lookup
from groveworks.operators.ordered import with_lag_and_lead

PRODUCTION = "production"
STAGING = "staging"

ALIAS_KEY = ["model_name", "alias"]
_VERSION_KEY = ["model_name", "version"]


def get_current_aliases(updates: DataFrame) -> DataFrame:
    """Return the `version`, `seq` and `set_at` of each alias's latest update. Works on streams."""
    return updates.groupBy(*ALIAS_KEY).agg(
        F.max_by("version", "seq").alias("version"),
        F.max("seq").alias("seq"),
        F.max_by("set_at", "seq").alias("set_at"),
    )


def filter_alias_updates(updates: DataFrame, model_name: str, alias: str) -> DataFrame:
    """Return the updates that exactly match `model_name` and `alias`."""
    return updates.filter(
        (F.col("model_name") == model_name) & (F.col("alias") == alias)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest `version` for each `model_name`."""
    return versions.groupBy("model_name").agg(F.max("version").alias("version"))


def get_version_sources(versions: DataFrame) -> DataFrame:
    """Return each version's `run_id` and `model_uri`, keeping the latest entry among duplicates."""
    latest = versions.groupBy(*_VERSION_KEY).agg(
        F.max_by(F.struct("run_id", "model_uri"), "seq").alias("source")
    )
    return latest.select(*_VERSION_KEY, "source.*")


def resolve_aliases(
    updates: DataFrame, versions: DataFrame, saved_runs: DataFrame
) -> DataFrame:
    """Resolve each alias to its run and report whether its model is in `saved_runs`."""
    status = (
        F.when(F.col("model_uri").isNull(), "no_version")
        .when(F.col("is_saved").isNull(), "no_model")
        .otherwise("ok")
    )
    current = get_current_aliases(updates).join(
        get_version_sources(versions), _VERSION_KEY, "left"
    )
    saved = saved_runs.select("run_id", F.lit(True).alias("is_saved"))
    resolved = join_lookup(current, saved, "run_id", "left", spread_by="seq")
    return resolved.select(
        *ALIAS_KEY, "version", "run_id", "model_uri", status.alias("status")
    )


def list_versions(
    versions: DataFrame, runs: DataFrame, updates: DataFrame
) -> DataFrame:
    """List every version with its run name, accuracy and current aliases."""
    registered = runs.join(versions.select("run_id").distinct(), "run_id", "left_semi")
    details = registered.select(
        "run_id", "run_name", finite_or_null("accuracy").alias("accuracy")
    )
    latest = get_latest_versions(versions).withColumn("is_latest", F.lit(True))
    by_version = get_current_aliases(updates).groupBy(*_VERSION_KEY)
    return (
        join_lookup(versions, details, "run_id", "left", spread_by="seq")
        .join(latest, _VERSION_KEY, "left")
        .join(
            by_version.agg(F.collect_list("alias").alias("aliases")),
            _VERSION_KEY,
            "left",
        )
        .select(
            *_VERSION_KEY,
            *details.columns,
            F.col("is_latest").isNotNull().alias("is_latest"),
            F.coalesce(F.sort_array("aliases"), F.array()).alias("aliases"),
        )
    )


def build_alias_history(updates: DataFrame) -> DataFrame:
    """Return every alias update with its `previous_version`, `replaced_at` time and `kind`.

    The kind is `first`, `same`, `rollback` (to a version the alias pointed to earlier) or `new`.
    """
    first_assignments = updates.groupBy(*ALIAS_KEY, "version").agg(
        F.min("seq").alias("seq")
    )
    flagged = updates.distinct().join(
        first_assignments.select("seq", F.lit(True).alias("is_debut")), "seq", "left"
    )
    history = with_lag_and_lead(
        flagged, ALIAS_KEY, ["seq"], previous=["version"], following=["set_at"]
    )
    kind = (
        F.when(F.col("previous_version").isNull(), "first")
        .when(F.col("previous_version") == F.col("version"), "same")
        .when(F.col("is_debut"), "new")
        .otherwise("rollback")
    )
    return history.select(
        "seq",
        *ALIAS_KEY,
        "version",
        "set_at",
        "previous_version",
        F.col("following_set_at").alias("replaced_at"),
        kind.alias("kind"),
    )


def build_alias_timeline(
    updates: DataFrame, versions: DataFrame, model_name: str, alias: str
) -> DataFrame:
    """Return the `version` and `run_id` that one alias points to as of each `set_at`."""
    by_timestamp = filter_alias_updates(updates, model_name, alias).groupBy("set_at")
    timeline = by_timestamp.agg(F.max_by("version", "seq").alias("version"))
    sources = get_version_sources(versions.filter(F.col("model_name") == model_name))
    runs = sources.select("version", "run_id")
    return join_lookup(timeline, runs, "version", "left", spread_by="set_at")
