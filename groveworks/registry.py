"""File-based registry of experiments, runs, model versions, aliases and model artifacts.

    <table>.parquet      an imported table; never modified
    <table>/part=*/      the append-only table, seeded with a copy of the import on first write
    models/<run_id>/     models trained in this registry
    origin.json          copies only: the source registry to fall back to for data not written here

Writes are idempotent: each has an `operation` ID and is skipped if that operation was already
applied, so a restarted job adds no duplicates. A registry supports one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import ForestParams
from groveworks.errors import MissingInputError, RegistryError
from groveworks.functions.names import RUN_URI_FORMAT, run_uri
from groveworks.operators.aliases import (
    ALIAS_KEY,
    PRODUCTION,
    get_current_aliases,
    filter_alias_updates,
)
from groveworks.operators.model import MAX_OPEN_MODELS, ForestModel, open_saved_models
from groveworks.operators.runs import build_leaderboard
from groveworks.session import collect_bounded
from groveworks.sources import files, schemas
from groveworks.sources.literal import create_literal_df
from groveworks.sources.sinks import AppendOnlyTable
from groveworks.sources.tables import read_table, table_location

log = logging.getLogger(__name__)

_COPIED_PART = "copied"
_ALIAS_URI = re.compile(r"models:/(.+)@([^@/]+)")
_VERSION_URI = re.compile(r"models:/(.+)/([0-9]+)")
_RUN_URI = re.compile(RUN_URI_FORMAT % "(.+)")
_FOLDER_NAME = re.compile(r"[0-9A-Za-z][0-9A-Za-z_-]*")


class Run(NamedTuple):
    """A completed training run, with test set `accuracy` and training set `train_acc`."""

    run_id: str
    setting: ForestParams
    accuracy: float
    train_acc: float


class ModelVersion(NamedTuple):
    """A registered model version and the model loaded from its run."""

    version: int
    run_id: str
    model: ForestModel


class Registry:
    """Reads and writes the registry at `location`. A new location is an empty registry."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.models_folder = f"{location}/models"
        self._origin = None
        if files.exists(spark, f"{location}/origin.json"):
            origin = files.read_json(spark, f"{location}/origin.json")
            self._origin = Registry(spark, origin["location"])

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Registry:
        """Open a registry that must exist, so a mistyped path is not read as an empty registry."""
        if not files.exists(spark, location):
            raise MissingInputError(f"no registry at {location}")
        return cls(spark, location)

    def copy_to(self, location: str) -> Registry:
        """Create a copy-on-write clone of this registry. Each table is copied on first write."""
        origin = files.qualify_path(self.spark, self.location)
        if origin != files.qualify_path(self.spark, location):
            files.get_or_create_json(
                self.spark, f"{location}/origin.json", {"location": origin}
            )
        return Registry(self.spark, location)

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of a table. Later writes are not visible in the DataFrame."""
        df = self._stored(name)
        return (
            create_literal_df(self.spark, [], schemas.TABLES[name])
            if df is None
            else df
        )

    def has_applied(self, name: str, operation: str) -> bool:
        """Return whether `operation` has already been applied to the table `name`."""
        return self._journal(name).has(operation)

    # Experiments and runs

    def has_experiment(self, experiment: str) -> bool:
        return (
            not self.table("experiments")
            .filter(F.col("experiment") == experiment)
            .isEmpty()
        )

    def ensure_experiment(
        self, experiment: str, model_name: str, operation: str
    ) -> None:
        """Create an experiment if it does not exist."""
        if not self.has_experiment(experiment):
            self._append_row(
                "experiments", operation, experiment=experiment, model_name=model_name
            )

    def ranked_runs(self, experiment: str) -> DataFrame:
        """Return an experiment's leaderboard. Raises if the experiment does not exist."""
        if not self.has_experiment(experiment):
            raise RegistryError(f"there is no experiment {experiment!r}")
        in_experiment = F.col("experiment") == experiment
        return build_leaderboard(self.table("runs").filter(in_experiment))

    def find_runs(self, run_ids: Sequence[str]) -> dict[str, Run]:
        """Look up runs recorded by `log_runs`, keyed by run ID. Unknown IDs are omitted."""
        runs_by_id = {}
        for row in (
            self.table("runs").filter(F.col("run_id").isin(list(run_ids))).collect()
        ):
            params = ForestParams(*(row[field.name] for field in fields(ForestParams)))
            runs_by_id[row.run_id] = Run(
                row.run_id, params, row.accuracy, row.train_acc
            )
        return runs_by_id

    def log_runs(
        self, runs: Sequence[Run], experiment: str, started_at: datetime
    ) -> None:
        """Atomically record completed runs with their parameters and metrics."""
        records = [
            {
                **run._asdict(),
                **vars(run.setting),
                "seq": seq,
                "experiment": experiment,
                "run_name": run.setting.name,
                "started_at": started_at,
            }
            for seq, run in enumerate(runs, self._last_seq("runs") + 1)
        ]
        self._append_records("runs", records, f"run-{runs[0].run_id}")

    def log_values(
        self,
        run_id: str,
        experiment: str,
        operation: str,
        params: Mapping[str, object] | None = None,
        metrics: Mapping[str, float] | None = None,
    ) -> None:
        """Append arbitrary parameters and metrics to `run_logs` (last write wins per field)."""
        values = [(field, str(value), None) for field, value in (params or {}).items()]
        values += [
            (field, None, float(value)) for field, value in (metrics or {}).items()
        ]
        metadata = (run_id, experiment, datetime.now(timezone.utc))
        records = [
            dict(zip(schemas.RUN_LOGS.names, (seq, *metadata, *value)))
            for seq, value in enumerate(values, self._last_seq("run_logs") + 1)
        ]
        self._append_records("run_logs", records, operation)

    # Versions and aliases

    def register(self, model_name: str, run_id: str, operation: str) -> int:
        """Register a run as the model's next version and return the version number."""
        if self.has_applied("model_versions", operation):
            return self._journal("model_versions").read([operation]).first().version
        version_col = F.when(F.col("model_name") == model_name, F.col("version"))
        seq, latest = (
            self.table("model_versions").agg(F.max("seq"), F.max(version_col)).first()
        )
        version = (latest or 0) + 1
        self._append_row(
            "model_versions",
            operation,
            seq=(seq or 0) + 1,
            model_name=model_name,
            version=version,
            run_id=run_id,
            model_uri=RUN_URI_FORMAT % run_id,
        )
        log.info("registered run %s as version %d of %s", run_id, version, model_name)
        return version

    def first_version_of(self, model_name: str, run_id: str) -> int | None:
        """Return the model's lowest version for the run, or None if it was never registered."""
        matches_run = (F.col("model_name") == model_name) & (F.col("run_id") == run_id)
        return (
            self.table("model_versions")
            .filter(matches_run)
            .agg(F.min("version"))
            .first()[0]
        )

    def set_alias(
        self, model_name: str, alias: str, version: int, operation: str
    ) -> None:
        """Point an alias at a version, then read it back to detect a concurrent write."""
        if self.has_applied("model_aliases", operation):
            return
        self._append_row(
            "model_aliases",
            operation,
            seq=self._last_seq("model_aliases") + 1,
            model_name=model_name,
            alias=alias,
            version=version,
            set_at=datetime.now(timezone.utc),
        )
        if self.alias_version(model_name, alias) != version:
            raise RegistryError(f"{model_name}@{alias} was moved by another writer")
        log.info("%s@%s is version %d", model_name, alias, version)

    def alias_version(self, model_name: str, alias: str = PRODUCTION) -> int:
        """Resolve an alias to its current version. Raises if the alias was never set."""
        updates_df = filter_alias_updates(
            self.table("model_aliases"), model_name, alias
        )
        version = _latest(updates_df, "version")
        if version is None:
            raise RegistryError(f"{model_name} has no alias {alias!r}")
        return version

    def register_all(self, versions_df: DataFrame, operation: str) -> None:
        """Bulk-register (`model_name`, `version`, `run_id`) rows, ordered by a positive `turn`."""
        sequenced_df = versions_df.withColumns(
            {"seq": self._next_seq("model_versions"), "model_uri": run_uri("run_id")}
        )
        self._append("model_versions", sequenced_df, operation)

    def set_all_aliases(
        self, versions_df: DataFrame, alias: str, operation: str
    ) -> None:
        """Set an alias for each (`model_name`, `version`) in `turn` order and verify the write."""
        updates_df = versions_df.select(
            self._next_seq("model_aliases").alias("seq"),
            "model_name",
            F.lit(alias).alias("alias"),
            "version",
            F.current_timestamp().alias("set_at"),
        )
        if self._append("model_aliases", updates_df, operation):
            stored_df = get_current_aliases(
                self.table("model_aliases").filter(F.col("alias") == alias)
            )
            conflicts_df = get_current_aliases(updates_df).join(
                stored_df, [*ALIAS_KEY, "version"], "left_anti"
            )
            if not conflicts_df.isEmpty():
                raise RegistryError(
                    f"some {alias!r} aliases were moved by another writer"
                )

    # Models

    def model_location(self, run_id: str) -> str:
        """Return the model path for a run trained in this registry."""
        return f"{self.models_folder}/{run_id}"

    def run_models(self, run_ids: Sequence[str]) -> dict[str, ForestModel]:
        """Load trained or imported (`saved_models`) models by run ID, skipping runs without one."""
        paths = {run_id: self._model_folder(run_id) for run_id in run_ids}
        models = {
            run: ForestModel.load(self.spark, path)
            for run, path in paths.items()
            if path
        }
        if remaining_ids := [run_id for run_id in run_ids if run_id not in models]:
            saved_df = self.table("saved_models").filter(
                F.col("run_id").isin(remaining_ids)
            )
            models |= open_saved_models(saved_df)
        return models

    def saved_runs(self) -> DataFrame:
        """Return the `run_id` of every run whose model can be loaded."""
        trained_df = create_literal_df(
            self.spark, zip(self._trained_runs()), "run_id string"
        )
        return self.table("saved_models").select("run_id").union(trained_df)

    def models_among(self, runs_df: DataFrame) -> dict[str, ForestModel]:
        """Load models like `run_models`, from a DataFrame of `run_id` values of any size."""
        saved_df = self.saved_runs().join(runs_df.distinct(), "run_id", "left_semi")
        rows = collect_bounded(saved_df, MAX_OPEN_MODELS, "models to open at once")
        return self.run_models(sorted(row.run_id for row in rows))

    def load_run(self, run_id: str) -> ForestModel:
        """Load a run's model. Raises if none was saved."""
        model = self.run_models([run_id]).get(run_id)
        if model is None:
            raise RegistryError(f"run {run_id} has no saved model")
        return model

    def load_version(self, model_name: str, version: int) -> ModelVersion:
        """Load a model version. Raises if it was deleted or has no saved model."""
        matches_version = (F.col("model_name") == model_name) & (
            F.col("version") == version
        )
        run_id = _latest(self.table("model_versions").filter(matches_version), "run_id")
        if run_id is None:
            raise RegistryError(
                f"version {version} of {model_name} is deleted or has no run"
            )
        return ModelVersion(version, run_id, self.load_run(run_id))

    def load_alias(self, model_name: str, alias: str = PRODUCTION) -> ModelVersion:
        """Load a model version by alias. Raises if the alias does not resolve to a saved model."""
        return self.load_version(model_name, self.alias_version(model_name, alias))

    def load_uri(self, uri: str) -> ForestModel:
        """Load `models:/<name>@<alias>`, `models:/<name>/<version>`, a run URI or a path."""
        if match := _ALIAS_URI.fullmatch(uri):
            return self.load_alias(match[1], match[2]).model
        if match := _VERSION_URI.fullmatch(uri):
            return self.load_version(match[1], int(match[2])).model
        if match := _RUN_URI.fullmatch(uri):
            return self.load_run(match[1])
        return ForestModel.load(self.spark, uri)

    def _model_folder(self, run_id: str) -> str | None:
        if _FOLDER_NAME.fullmatch(run_id) and files.exists(
            self.spark, self.model_location(run_id)
        ):
            return self.model_location(run_id)
        return self._origin._model_folder(run_id) if self._origin else None

    def _trained_runs(self) -> list[str]:
        inherited_ids = self._origin._trained_runs() if self._origin else []
        return inherited_ids + files.children(self.spark, self.models_folder)

    def _journal(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.location}/{name}", schemas.TABLES[name]
        )

    def _stored(self, name: str) -> DataFrame | None:
        if self._journal(name).parts():
            return self._journal(name).read()
        if files.exists(self.spark, table_location(self.location, name)):
            return read_table(self.spark, self.location, name)
        return self._origin._stored(name) if self._origin else None

    def _append(self, name: str, df: DataFrame, operation: str) -> bool:
        journal = self._journal(name)
        if not journal.parts() and (inherited_df := self._stored(name)) is not None:
            journal.append(inherited_df, _COPIED_PART)
        return journal.append(df, operation)

    def _append_records(
        self, name: str, records: Sequence[Mapping], operation: str
    ) -> None:
        schema = schemas.TABLES[name]
        rows = [[record[column] for column in schema.names] for record in records]
        self._append(
            name, create_literal_df(self.spark, rows, schema).coalesce(1), operation
        )

    def _append_row(self, name: str, operation: str, /, **values: object) -> None:
        self._append_records(name, [values], operation)

    def _last_seq(self, name: str) -> int:
        return _latest(self.table(name), "seq") or 0

    def _next_seq(self, name: str) -> Column:
        return F.col("turn").cast("bigint") + self._last_seq(name)


def _latest(df: DataFrame, column: str) -> object:
    """Return `column` from the row with the highest `seq`, or None if `df` is empty."""
    row = df.orderBy(F.desc("seq")).select(column).first()
    return None if row is None else row[0]
