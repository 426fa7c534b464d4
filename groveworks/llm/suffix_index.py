"""An incremental suffix array, built in batches and stored in O(log n) LSM-style levels.

Each level is a sparse suffix array in a Parquet table that is bucketed and sorted by prefix. All
levels use the same bucketing, so joining or compacting them requires no shuffle. Each suffix is
shuffled once, when its batch is added, and rewritten O(log n) times.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groveworks.llm.frames import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    get_shuffle_partitions,
)
from groveworks.llm.suffixes import AnchorConfig, build_sparse_suffix_array
from groveworks.session import default_settings
from groveworks.sources import files

# A level is compacted with the newer ones if it is at most this many times their combined size.
GROWTH_FACTOR = 1.5

_CONTEXT_SCHEMA = f"digest long, doc {DOC_KEY_TYPE}, start long, length int, offset int"
_LEVEL_SCHEMA = f"prefix binary, {_CONTEXT_SCHEMA}, copies long"
_MATCH_SCHEMA = f"family long, {_CONTEXT_SCHEMA}"
# Without this, a batch's shuffle files would stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SuffixIndex:
    """A suffix index stored in `index_dir`, created if missing. Supports one writer at a time.

    `anchor_config` and `buckets` are fixed at creation; the default is one bucket per shuffle
    partition. Each batch is committed atomically at the end of `add`, so an interrupted call is
    safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        anchor_config: AnchorConfig = AnchorConfig(),
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = files.qualify_path(spark, index_dir)
        self._own = files.TempFolders(spark, self._folder)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        layout = {
            **asdict(anchor_config),
            "buckets": buckets or min(get_shuffle_partitions(spark), max_buckets),
        }
        layout = files.get_or_create_json(spark, f"{index_dir}/layout.json", layout)
        self._buckets = layout.pop("buckets")
        self.anchoring = AnchorConfig(**layout)

        self._state = {"batches": {}, "levels": []}
        for latest_file in files.children(spark, index_dir, "state-*.json")[-1:]:
            self._state = files.read_json(spark, f"{index_dir}/{latest_file}")

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes in each level, oldest first."""
        return [level["size"] for level in self._state["levels"]]

    def add(self, batch_id: str, docs: DataFrame) -> None:
        """Index a batch and record its matches. This is a no-op if `batch_id` was already added."""
        if batch_id in self._state["batches"]:
            return
        previous_levels = self._state["levels"]
        levels = self._merged(previous_levels)
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            new_level = self._write_level(self._sorted_suffixes(docs))
        matches_dir = self._own.new("matches")
        self._merge_scan(new_level, levels).write.parquet(
            f"{self._folder}/{matches_dir}", compression="zstd"
        )

        batches = {**self._state["batches"], batch_id: matches_dir}
        state = {"batches": batches, "levels": [*levels, new_level]}
        files.write_json(
            self._spark, f"{self._folder}/state-{len(batches):09}.json", state
        )
        self._state = state
        for level in previous_levels:
            if level not in levels:
                self._own.discard(level["name"])

    def matches(self) -> DataFrame:
        """Return one row per anchor with a duplicate prefix. Equal prefixes share a `family`."""
        locations = [
            f"{self._folder}/{name}" for name in self._state["batches"].values()
        ]
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(*locations)

    def _sorted_suffixes(self, docs: DataFrame) -> DataFrame:
        anchor_config = self.anchoring

        def sample_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from build_sparse_suffix_array(batch, anchor_config)

        # Per-task counts depend on row order, so sort to make task retries deterministic.
        suffixes = (
            select_keyed_texts(docs)
            .sortWithinPartitions("doc")
            .mapInArrow(sample_suffixes, _LEVEL_SCHEMA)
        )
        # Suffixes already counted map-side under another row do not need to sort with their prefix.
        # Salt their prefixes so that a very common passage does not skew one bucket.
        salted_prefix = F.concat("prefix", F.unhex(F.hex(F.hash("doc", "start"))))
        suffixes = suffixes.withColumn(
            "prefix",
            F.when(F.col("copies") == 0, salted_prefix).otherwise(F.col("prefix")),
        )
        return _aggregate_prefix_counts(suffixes.repartition(self._buckets, "prefix"))

    def _merge_scan(self, new_level: dict, levels: list[dict]) -> DataFrame:
        """Return the new suffixes that have a match, plus older ones matched for the first time."""
        joined = self._read_level(new_level).select(
            "prefix", F.struct("*").alias("new")
        )
        old_cols = []
        for level in levels:
            old_cols.append(f"old_{len(old_cols)}")
            existing = self._read_level(level).filter("copies > 0")
            existing = existing.select(
                F.col("prefix").alias("old_prefix"), F.struct("*").alias(old_cols[-1])
            )
            join_condition = F.expr("prefix = old_prefix AND new.copies > 0")
            joined = joined.join(existing.hint("merge"), join_condition, "left").drop(
                "old_prefix"
            )

        old_copies = sum(
            (F.zeroifnull(f"{column}.copies") for column in old_cols), F.lit(0)
        )
        candidates = F.array(
            F.when(F.col("new.copies") + old_copies != 1, F.col("new")),
            F.when(old_copies == 1, F.coalesce(*old_cols, "new")),
        )
        matched = joined.select(F.inline(candidates)).filter("copies IS NOT NULL")
        prefix_hash = F.xxhash64(F.substring("prefix", 1, self.anchoring.prefix_bytes))
        return matched.select(prefix_hash.alias("family"), *matched.columns[1:-1])

    def _merged(self, levels: list[dict]) -> list[dict]:
        """Compact the newest level with similarly sized predecessors and return all levels."""
        retained, size = list(levels), 0
        while retained and (
            len(retained) == len(levels) or retained[-1]["size"] <= GROWTH_FACTOR * size
        ):
            size += retained.pop()["size"]
        if len(levels) - len(retained) < 2:
            return levels
        rows = reduce(DataFrame.union, map(self._read_level, levels[len(retained) :]))
        # Suffixes with zero `copies` are already recorded as matches, so they can be dropped.
        return [
            *retained,
            self._write_level(
                _aggregate_prefix_counts(rows.filter("copies > 0")).filter("copies > 0")
            ),
        ]

    def _write_level(self, suffixes: DataFrame) -> dict:
        name = self._own.new("level")
        location = f"{self._folder}/{name}"
        writer = suffixes.write.bucketBy(self._buckets, "prefix").sortBy("prefix")
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=location, compression="zstd"
            )
        return {
            "name": name,
            "size": self._spark.read.schema(_LEVEL_SCHEMA).parquet(location).count(),
        }

    def _read_level(self, level: dict) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY (prefix) "
                f"SORTED BY (prefix) INTO {self._buckets:d} BUCKETS LOCATION :location",
                args={"location": f"{self._folder}/{level['name']}"},
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table; Spark bucketing requires a catalog entry."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _aggregate_prefix_counts(suffixes: DataFrame) -> DataFrame:
    """Assign each prefix's total `copies` to one representative row, and zero to the other rows."""
    window = Window.partitionBy("prefix").orderBy("copies")
    running_total = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_last = F.lead("copies").over(window).isNull()
    return suffixes.withColumn("copies", F.when(is_last, running_total).otherwise(0))
