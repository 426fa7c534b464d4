"""Run streaming queries with exactly-once micro-batch semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groveworks.session import default_settings

# Unbounded state requires a disk-backed state store and changelog checkpointing.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningStream:
    """A started query and a reader for its output table. Exiting a `with` block stops the query.

    `finish` is a callback that `result` invokes after the query terminates normally.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    finish: Callable[[], None] = lambda: None

    def __enter__(self) -> RunningStream:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.query.stop()

    def catch_up(self) -> None:
        """Block until a long-running query has processed all currently available input."""
        # The first call can return early because of a file listing that was already in progress.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def result(self) -> DataFrame:
        """Await query termination, propagating any failure, and read the output table."""
        with self:
            self.query.awaitTermination()
        self.finish()
        return self.read()


def start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    output_dir: str,
    trigger_interval: str | None = None,
    mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`, checkpointing in `output_dir`.

    Args:
        write_batch: writes a micro-batch at most once and returns whether a write occurred.
        trigger_interval: a processing-time interval such as `"1 minute"` for a long-running query;
            by default the query stops after processing all currently available input.
        mode: the output mode: `append`, or `update` for aggregations.
        large_state: use the RocksDB state store, unless the session configures its own provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id) and mode == "update":
            # State is committed as a batch is consumed, so a replayed batch must be consumed too.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(
        stream_df.sparkSession, _LARGE_STATE_SETTINGS if large_state else {}
    ):
        return writer.start()
