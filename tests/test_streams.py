"""Streaming results match batch results regardless of batch boundaries, restarts and crashes."""

from dataclasses import replace
from pathlib import Path

import pytest

from groveworks.datasets import IRIS, ForestParams
from groveworks.errors import RegistryError
from groveworks.operators.aliases import ALIAS_KEY, get_current_aliases
from groveworks.operators.scoring import Scorer
from groveworks.plans import streams, streams_sql
from groveworks.plans.catalog import PLANS
from groveworks.registry import Registry
from groveworks.sources.schemas import TABLES
from groveworks.sources.sinks import UpsertTable
from groveworks.sources.tables import read_output, read_table, stream_table
from groveworks.streaming import playback, serving, summaries
from groveworks.streaming.runner import start_query
from tests import awkward_tables
from tests.awkward_tables import FRAUD_HEADER, at, body
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.crashing import crash_before_publishing

# Plan name -> (source table, last table written in each micro-batch).
STREAMS = {
    "serve_requests_stream": ("iris_requests", "quarantine"),
    "request_outcomes_daily_stream": ("iris_requests", "daily_outcomes"),
    "score_incoming_stream": ("incoming_txns", "scores"),
    "fraud_flags_hourly_stream": ("incoming_txns", "hourly_flags"),
    "fraud_csv_ingest_stream": ("csv_lines", "files"),
    "split_stable_stream": ("card_txns", "test"),
    "alias_upsert_stream": ("model_aliases", "aliases"),
    "top_two_runs_stream": ("runs", "leaders"),
    "running_accuracy_stream": ("run_predictions", "run_accuracy"),
    "scaler_statistics_stream": ("iris_samples", "scaler"),
}


class IncrementalDataDir:
    """A data directory where one table starts empty and each `deliver` call adds a file to it."""

    def __init__(self, data_dir: Path, table: str) -> None:
        self.location = str(data_dir)
        self._table = table
        self._files = data_dir / f"{table}.parquet"
        self._files.mkdir(parents=True)
        for name, rows in awkward_tables.build_tables().items():
            if name != table:
                awkward_tables.write_rows(
                    data_dir / f"{name}.parquet", TABLES[name], rows
                )

    def deliver(self, rows) -> None:
        temp_file = self._files / ".draft"
        awkward_tables.write_rows(temp_file, TABLES[self._table], rows)
        temp_file.rename(self._files / f"{len(list(self._files.iterdir()))}.parquet")


def split_into_three_batches(table):
    rows = awkward_tables.build_tables()[table]
    if table != "csv_lines":
        return [rows[start::3] for start in range(3)]
    file_names = sorted({row[0] for row in rows})
    return [
        [row for row in rows if row[0] in file_names[start::3]] for start in range(3)
    ]


def delete_checkpoint_commit(output, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(output, "checkpoint", "commits", name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_crashes(spark, tmp_path, output, name):
    table, last_sink = STREAMS[name]
    data, (first, second, third) = IncrementalDataDir(
        tmp_path / "data", table
    ), split_into_three_batches(table)

    data.deliver(first)
    PLANS[name](spark, data.location, output)
    delete_checkpoint_commit(output, 0)
    data.deliver(second)
    with crash_before_publishing(f"/{last_sink}/part=batch-0*1$"):
        PLANS[name](spark, data.location, output)
    data.deliver(third)
    result = PLANS[name](spark, data.location, output)

    assert Path(output, "checkpoint", "commits", "2").exists()
    assert_matches_sql(result, getattr(streams_sql, name.upper()), data.location)


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, output):
    data = IncrementalDataDir(tmp_path / "data", "model_aliases")
    for rows in split_into_three_batches("model_aliases"):
        data.deliver(rows)
    alias_updates = stream_table(spark, data.location, "model_aliases", batch_bytes=1)
    stream = summaries.track_aliases(alias_updates, output)
    assert_matches_sql(stream.result(), streams_sql.ALIAS_UPSERT_STREAM, data.location)
    assert stream.query.lastProgress.batchId >= 2


def test_upsert_table_is_compacted_while_streaming(spark, tmp_path, output):
    data = IncrementalDataDir(tmp_path / "data", "model_aliases")
    for rows in split_into_three_batches("model_aliases"):
        data.deliver(rows)
    aliases = get_current_aliases(
        stream_table(spark, data.location, "model_aliases", batch_bytes=1)
    )
    table = UpsertTable(
        spark, f"{output}/aliases", aliases.schema, ALIAS_KEY, fold_every=1
    )
    start_query(aliases, table.upsert, output, mode="update").awaitTermination()
    assert all("-whole/" in path for path in table.read().inputFiles())
    assert_matches_sql(table.read(), streams_sql.ALIAS_UPSERT_STREAM, data.location)


def test_stream_can_be_scored_without_broadcasting_the_model(
    spark, awkward_data, output
):
    scorer = Scorer(
        Registry(spark, awkward_data).load_run("fraud-a"), broadcast_bytes=0
    )

    def group_scores(load_table):
        return scorer.score(load_table(spark, awkward_data, "incoming_txns")).groupBy(
            "probability"
        )

    stream = summaries.upsert_aggregates(
        group_scores(stream_table).count(), ["probability"], output, "tally"
    )
    assert_rows_equal(stream.result(), group_scores(read_table).count())


def test_transaction_is_written_once_despite_duplicates_and_crashes(
    spark, tmp_path, output
):
    data = IncrementalDataDir(tmp_path / "data", "incoming_txns")
    first, second, _ = split_into_three_batches("incoming_txns")
    null_key_rows = [(None, *first[0][1:])]
    data.deliver(first + null_key_rows)
    streams.score_incoming_stream(spark, data.location, output)
    data.deliver(second + null_key_rows + first)
    with crash_before_publishing("/scores/part=batch-0*1$"):
        streams.score_incoming_stream(spark, data.location, output)
    streams.score_incoming_stream(spark, data.location, output)
    expected_keys = {row[:1] for row in first + second + null_key_rows}
    assert_rows_equal(spark.read.parquet(f"{output}/scores")[["txn_id"]], expected_keys)


def test_most_duplicates_are_dropped_before_the_shuffle(spark, tmp_path, output):
    data = IncrementalDataDir(tmp_path / "data", "run_predictions")
    correct, incorrect = (
        ("run", row_id, "test", 0, row_id, None, at(0)) for row_id in (0, 1)
    )
    data.deliver([correct] * 50_000 + [incorrect])
    stream = summaries.track_accuracy(
        stream_table(spark, data.location, "run_predictions"), output
    )
    assert_rows_equal(stream.result(), [("run", 2, 1, 0.5, at(0))])
    operators = stream.query.recentProgress[0].stateOperators
    assert (
        0
        < sum(op.customMetrics.get("numDroppedDuplicateRows", 0) for op in operators)
        < 9
    )
    assert all("rocksdbPutCount" in op.customMetrics for op in operators)


def test_partitioned_table_keeps_its_partition_column(
    spark, awkward_data, tmp_path, output
):
    alias_updates = read_table(spark, awkward_data, "model_aliases")
    alias_updates.write.partitionBy("model_name").parquet(
        f"{tmp_path}/model_aliases.parquet"
    )
    aliases = streams.alias_upsert_stream(spark, str(tmp_path), output)
    assert_matches_sql(aliases, streams_sql.ALIAS_UPSERT_STREAM, awkward_data)


def test_redelivered_csv_file_is_not_loaded_twice(spark, tmp_path, output):
    data = IncrementalDataDir(tmp_path / "data", "csv_lines")
    for _ in range(2):
        data.deliver(
            [("fraud/a.csv", 1, FRAUD_HEADER), ("fraud/a.csv", 2, "9,,,,,,,,1")]
        )
        files = streams.fraud_csv_ingest_stream(spark, data.location, output)
    assert_rows_equal(files, [("fraud/a.csv", 1, 0, 1)])
    assert_rows_equal(
        read_output(spark, f"{output}/accepted")["line_no", "amount"], [(2, 9.0)]
    )
    quarantine = read_output(spark, f"{output}/quarantine")
    assert_rows_equal(quarantine["status", "line"], [("already_loaded", "9,,,,,,,,1")])


@pytest.mark.parametrize(("follow", "later_version"), [(False, 3), (True, 4)])
def test_running_stream_picks_up_alias_updates_only_when_follow_is_enabled(
    spark, tmp_path, output, follow, later_version
):
    data = IncrementalDataDir(tmp_path / "data", "iris_requests")
    registry = Registry(spark, data.location)
    requests = stream_table(spark, data.location, "iris_requests")
    interval = "200 milliseconds"
    with serving.serve_requests(
        requests, IRIS, registry, output, interval, follow=follow
    ) as stream:
        data.deliver([(1, at(0), body(5, 3, 1, 1))])
        stream.catch_up()
        registry.set_alias(IRIS.model_name, "production", 4, "move")
        data.deliver([(2, at(1), body(5, 3, 1, 1))])
        stream.catch_up()
    assert_rows_equal(
        stream.read()["request_id", "version"], [(1, 3), (2, later_version)]
    )


def test_promotion_replay_resumes_after_alias_update(spark, awkward_data, output):
    with crash_before_publishing("/responses/part=batch-0*1$"):
        streams.serve_stream_across_promotion(spark, awkward_data, output)
    responses = streams.serve_stream_across_promotion(spark, awkward_data, output)
    assert_matches_sql(
        responses, streams_sql.SERVE_STREAM_ACROSS_PROMOTION, awkward_data
    )


def test_promotion_replay_fails_fast_without_staging_alias(spark, tmp_path, output):
    alias_updates = [
        row
        for row in awkward_tables.build_tables()["model_aliases"]
        if "staging" not in row
    ]
    data_dir = awkward_tables.write(tmp_path / "data", model_aliases=alias_updates)
    with pytest.raises(RegistryError):
        streams.serve_stream_across_promotion(spark, data_dir, output)
    assert not Path(output, "serving").exists()


def test_continuous_retraining_serves_non_decreasing_versions(
    spark, small_data, output
):
    responses = streams.continuous_retrain_and_serve(spark, small_data, output)
    requests = read_table(spark, small_data, "iris_requests")
    assert_rows_equal(responses[["request_id"]], requests[["request_id"]])
    timeline = sorted(
        collect_rows(responses.join(requests, "request_id")["received_at", "version"])
    )
    versions = [version for _, version in timeline]
    assert versions == sorted(versions)

    sweeps = sorted(read_output(spark, f"{output}/training/sweeps").collect())
    production_versions = [Registry(spark, small_data).alias_version(IRIS.model_name)]
    for sweep in sweeps:
        assert sweep.promoted == (sweep.accuracy >= sweep.production_accuracy)
        production_versions.append(
            sweep.version if sweep.promoted else production_versions[-1]
        )
    assert set(versions) == set(production_versions[1:])
    first_count, second_count, third_count = (
        sweep.train_rows + sweep.test_rows for sweep in sweeps
    )
    assert first_count < second_count < third_count
    assert (
        third_count == IRIS.labelled(read_table(spark, small_data, IRIS.table)).count()
    )
    assert sweeps[-1].accuracy >= 0.85
    assert not spark.streams.active


def make_iris_samples(keys):
    """Build synthetic samples in which every feature uniquely identifies the class."""
    return [(key, *[key % 3 + 0.5] * 4, key % 3, None, None) for key in keys]


def test_continuous_retraining_resumes_from_an_empty_registry(
    spark, awkward_data, output
):
    dataset = replace(IRIS, settings=(ForestParams(3, 2),))
    samples, requests = (
        read_table(spark, awkward_data, n) for n in (IRIS.table, "iris_requests")
    )
    registry = Registry(spark, f"{output}/registry")
    for crash_point in ("/model_aliases/.*batch-0+$", "/sweeps/part=batch-0*1$"):
        with crash_before_publishing(crash_point):
            playback.replay_with_retraining(
                samples, requests, dataset, registry, output, stages=2
            )
    responses = playback.replay_with_retraining(
        samples, requests, dataset, registry, output, stages=2
    )
    assert_rows_equal(responses[["request_id"]], requests[["request_id"]])
    promoted = read_output(spark, f"{output}/training/sweeps").filter("promoted")
    assert_rows_equal(responses[["version"]].distinct(), promoted[["version"]])
    assert_rows_equal(registry.table("model_versions")[["version"]], [(1,), (2,)])
