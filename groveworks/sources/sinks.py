"""Idempotent Parquet sinks that stay consistent across reruns and partial failures.

Data is never overwritten. Rows are written to a hidden staging directory and renamed into place,
so any visible directory is complete. Three layouts build on this:

* versioned snapshots (`edition=000001`, ...) for batch results, where the latest one is current;
* `AppendOnlyTable` for appends, where each named partition is written at most once;
* `UpsertTable` for keyed rows, where the latest batch takes precedence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from groveworks.sources import files
from groveworks.sources.literal import create_literal_df
from groveworks.sources.schemas import as_struct

_CURRENT, _RETIRED = "edition=", "_retired-"
_SNAPSHOT_PATTERN = re.compile(rf"({_CURRENT}|{_RETIRED}|v)(?P<number>\d{{6}})")
_ROUTE_COLUMN = "route_no"
_BATCH_COLUMN = "upsert_batch"
_KEYS_FILE = "_keys.json"


def write_once(df: DataFrame, location: str) -> bool:
    """Write `df` unless `location` already exists. Return whether a write occurred."""
    spark = df.sparkSession
    if files.exists(spark, location):
        return False
    with files.staging(spark, location) as staging_path:
        df.write.parquet(staging_path)
        files.move(spark, staging_path, location)
    return True


def write_routed_once(df: DataFrame, routes: Mapping[str, Column]) -> bool:
    """Write each location's matching rows in a single pass, with `write_once` semantics."""
    spark = df.sparkSession
    pending = [location for location in routes if not files.exists(spark, location)]
    if not pending:
        return False
    route_ids = [
        F.when(routes[location], route_id) for route_id, location in enumerate(pending)
    ]
    routed_df = df.withColumn(_ROUTE_COLUMN, F.explode(F.array(*route_ids))).dropna(
        subset=_ROUTE_COLUMN
    )
    with files.staging(spark, pending[0]) as staging_path:
        routed_df.write.partitionBy(_ROUTE_COLUMN).parquet(staging_path)
        for route_id, location in enumerate(pending):
            partition_path = f"{staging_path}/{_ROUTE_COLUMN}={route_id}"
            if files.exists(spark, partition_path):
                files.move(spark, partition_path, location)
            else:
                write_once(create_literal_df(spark, [], df.schema), location)
    return True


def _list_snapshots(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Map a table's snapshot versions to their directory names, in ascending order."""
    names = files.children(spark, table_path, "*[0-9]", hidden=True)
    matches = filter(None, map(_SNAPSHOT_PATTERN.fullmatch, names))
    return dict(sorted((int(match["number"]), match[0]) for match in matches))


def latest_snapshot_path(spark: SparkSession, table_path: str) -> str:
    """Return the path of a table's latest snapshot, or `table_path` if it has none."""
    snapshots = _list_snapshots(spark, table_path)
    return f"{table_path}/{snapshots[max(snapshots)]}" if snapshots else table_path


def next_snapshot_path(spark: SparkSession, table_path: str) -> str:
    """Return the path for a table's next snapshot."""
    return f"{table_path}/{_CURRENT}{max(_list_snapshots(spark, table_path), default=0) + 1:06d}"


def write_table(df: DataFrame, table_path: str) -> DataFrame:
    """Write `df` as the table's current snapshot and return the stored rows.

    If the content is unchanged, no snapshot is added. Otherwise a new snapshot is committed and
    earlier ones are renamed to hidden directories. Any Parquet reader pointed at `table_path`
    therefore sees only the current rows, with an `edition` partition column.
    """
    with files.scratch(df.sparkSession, table_path, ".staging") as staging_dir:
        df.write.parquet(f"{staging_dir}/rows")
        return _commit_snapshot(
            df.sparkSession, f"{staging_dir}/rows", table_path, df.schema
        )


def _commit_snapshot(
    spark: SparkSession, staging_path: str, table_path: str, schema: StructType
) -> DataFrame:
    location = latest_snapshot_path(spark, table_path)
    if not (
        location.startswith(f"{table_path}/{_CURRENT}")
        and _have_same_content(spark, staging_path, location)
    ):
        for version, name in _list_snapshots(spark, table_path).items():
            if not name.startswith(_RETIRED):
                files.move(
                    spark,
                    f"{table_path}/{name}",
                    f"{table_path}/{_RETIRED}{version:06d}",
                )
        location = next_snapshot_path(spark, table_path)
        files.move(spark, staging_path, location)
    return spark.read.schema(schema).parquet(location)


def _have_same_content(spark: SparkSession, *locations: str) -> bool:
    """Return whether two tables have the same schema, row count and sum of row hashes."""
    left_df, right_df = (spark.read.parquet(location) for location in locations)
    # Hash both: the JSON captures which fields are null, and the raw values keep full precision.
    hashable_columns = [
        f"`{name}`" for name, dtype in left_df.dtypes if "map<" not in dtype
    ]
    row_hash = F.xxhash64(F.to_json(F.struct("*")), *hashable_columns).cast(
        "decimal(20)"
    )
    digest = (F.count("*"), F.sum(row_hash))
    return (
        left_df.schema == right_df.schema
        and left_df.agg(*digest).first() == right_df.agg(*digest).first()
    )


def write_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str, table_path: str
) -> DataFrame:
    """Write a small collection of tuples as a single file using `write_table`."""
    return write_table(
        create_literal_df(spark, records, schema).coalesce(1), table_path
    )


def write_tables(
    df: DataFrame, output_dir: str, routes: Mapping[str, Column]
) -> list[DataFrame]:
    """Route rows by condition to named tables in `output_dir`, with `write_table` semantics."""
    spark = df.sparkSession
    with files.scratch(spark, output_dir, ".staging") as staging_dir:
        write_routed_once(
            df,
            {f"{staging_dir}/{name}": condition for name, condition in routes.items()},
        )
        return [
            _commit_snapshot(
                spark, f"{staging_dir}/{name}", f"{output_dir}/{name}", df.schema
            )
            for name in routes
        ]


def batch_part_name(batch_id: int) -> str:
    """Return the partition name for a micro-batch. Names sort in batch order."""
    return f"batch-{batch_id:012d}"


class AppendOnlyTable:
    """An append-only table of named partitions. Appending an existing partition is a no-op.

    The directory is a standard Parquet table partitioned by `part`.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = as_struct(schema)

    def part_location(self, partition: str) -> str:
        return f"{self.location}/part={partition}"

    def parts(self) -> list[str]:
        """Return the sorted names of the existing partitions."""
        names = files.children(self.spark, self.location, "part=*")
        return [name.removeprefix("part=") for name in names]

    def has(self, partition: str) -> bool:
        return files.exists(self.spark, self.part_location(partition))

    def append(self, df: DataFrame, partition: str) -> bool:
        """Write `df` to `partition` unless it exists. Return whether a write occurred."""
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        return write_once(typed_df, self.part_location(partition))

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or all existing partitions by default."""
        if partitions is None:
            locations = (
                [self.location] if files.exists(self.spark, self.location) else []
            )
        else:
            locations = [self.part_location(partition) for partition in partitions]
        if not locations:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *locations, recursiveFileLookup=True
        )


def append_routed(
    df: DataFrame, partition: str, targets: Mapping[AppendOnlyTable, Column]
) -> bool:
    """Append the rows matching each target table's condition, in a single pass over `df`."""
    routes = {
        table.part_location(partition): condition
        for table, condition in targets.items()
    }
    return write_routed_once(df, routes)


class UpsertTable:
    """A merge-on-read table with one row per key, updated by numbered batches of changes.

    Write cost is proportional to batch size: changes are appended, and `read` returns the latest
    row per key. To keep reads fast under frequent updates, every `fold_every`-th batch compacts
    the table into a full snapshot. Pass None to disable compaction when updates are rare.
    """

    _WHOLE = "-whole"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        fold_every: int | None = 32,
    ) -> None:
        self.schema = as_struct(schema)
        self._keys = list(keys)
        self._fold_every = fold_every
        changelog_schema = StructType(
            [*self.schema, StructField(_BATCH_COLUMN, LongType())]
        )
        self._journal = AppendOnlyTable(spark, location, changelog_schema)

    @classmethod
    def found_at(cls, spark: SparkSession, location: str) -> UpsertTable | None:
        """Open an upsert table from its stored schema and keys, or return None if not found."""
        if not files.exists(spark, f"{location}/{_KEYS_FILE}"):
            return None
        stored_df = spark.read.parquet(location, recursiveFileLookup=True).drop(
            _BATCH_COLUMN
        )
        return cls(
            spark,
            location,
            stored_df.schema,
            files.read_json(spark, f"{location}/{_KEYS_FILE}"),
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> bool:
        """Upsert `changes_df` (one row per key) unless this batch was already applied."""
        partition = batch_part_name(batch_id)
        if self._journal.has(partition) or self._journal.has(partition + self._WHOLE):
            return False
        files.get_or_create_json(
            self._journal.spark, f"{self._journal.location}/{_KEYS_FILE}", self._keys
        )
        changes_df = changes_df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias(_BATCH_COLUMN)
        )
        if (
            self._fold_every
            and len(active_partitions := self._live_parts()) >= self._fold_every
        ):
            compacted_df = self._latest(
                changes_df.unionByName(self._journal.read(active_partitions))
            )
            return self._journal.append(compacted_df, partition + self._WHOLE)
        return self._journal.append(changes_df, partition)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        partitions = self._live_parts()
        df = self._journal.read(partitions)
        return (self._latest(df) if len(partitions) > 1 else df).select(
            *self.schema.names
        )

    def _live_parts(self) -> list[str]:
        partitions = self._journal.parts()
        snapshot_indices = [
            i
            for i, partition in enumerate(partitions)
            if partition.endswith(self._WHOLE)
        ]
        return partitions[max(snapshot_indices, default=0) :]

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in self._keys))
        latest_df = df.groupBy(*self._keys).agg(
            F.max_by(values, _BATCH_COLUMN).alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*")
