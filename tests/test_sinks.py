"""Tests that repeated or interrupted writes leave no partial or duplicate output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from groveworks.sources import files
from groveworks.sources.literal import create_literal_df
from groveworks.sources.sinks import (
    AppendOnlyTable,
    UpsertTable,
    append_routed,
    write_table,
    write_tables,
)
from groveworks.sources.tables import read_output, read_parquet
from tests.comparing import assert_rows_equal
from tests.crashing import crash_before_publishing

SCHEMA = "key int, value string"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


def test_rerun_replaces_visible_rows_without_deleting_files(spark, frame, output):
    initial_df = write_table(frame((1, "old")), output)
    Path(output, "_notes.txt").write_text("not written by the library")
    write_table(frame((2, "new")), output)
    assert_rows_equal(read_parquet(spark, output, initial_df.schema), [(2, "new")])
    assert_rows_equal(spark.read.parquet(output), [(2, "new", 2)])
    assert pq.read_table(f"{output}/_retired-000001").to_pylist() == [
        {"key": 1, "value": "old"}
    ]
    assert Path(output, "_notes.txt").exists()


def test_rerun_with_same_rows_is_idempotent(frame, output):
    write_table(frame((1, "a"), (2, None)), output)
    initial_paths = sorted(Path(output).rglob("*"))
    assert_rows_equal(
        write_table(frame((2, None), (1, "a")), output), [(1, "a"), (2, None)]
    )
    assert sorted(Path(output).rglob("*")) == initial_paths


def test_crash_before_publish_preserves_previous_version(spark, frame, output):
    write_table(frame((1, "old")), output)
    with crash_before_publishing("edition=000002"):
        write_table(frame((2, "new")), output)
    assert_rows_equal(read_output(spark, output), [(1, "old")])
    write_table(frame((1, "old")), output)
    assert_rows_equal(spark.read.parquet(output), [(1, "old", 2)])


def test_failed_write_leaves_no_partial_output(frame, output):
    write_table(frame((1, "old")), output)
    failing_df = (
        frame((2, "new"))
        .repartition(2)
        .withColumn("key", F.raise_error("bad").cast("int"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_table(failing_df, output)
    assert [path.name for path in Path(output).iterdir()] == ["edition=000001"]


def test_json_writes_do_not_overwrite_existing_file(spark, output):
    files.write_json(spark, f"{output}/note.json", "first")
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{output}/note.json", "second")
    assert files.get_or_create_json(spark, f"{output}/note.json", "third") == "first"


def test_routes_can_overlap_or_be_empty(frame, output):
    routes = {
        "all": F.lit(True),
        "named": F.col("value") > "",
        "none": F.col("key") < 0,
    }
    all_df, named_df, empty_df = write_tables(
        frame((1, "a"), (2, None)), output, routes
    )
    assert_rows_equal(all_df, [(1, "a"), (2, None)])
    assert_rows_equal(named_df, [(1, "a")])
    assert_rows_equal(empty_df, [])


def test_append_is_idempotent_per_partition(spark, frame, output):
    table = AppendOnlyTable(spark, output, SCHEMA)
    assert_rows_equal(table.read(), [])
    assert table.append(frame((1, "a")), "first")
    assert not table.append(frame((9, "again")), "first")
    assert table.append(frame((1, "a")), "second")
    assert_rows_equal(table.read(), [(1, "a"), (1, "a")])
    assert_rows_equal(
        spark.read.parquet(output), [(1, "a", "first"), (1, "a", "second")]
    )


def test_retry_completes_interrupted_routed_append(spark, frame, output):
    odd_table, even_table = (
        AppendOnlyTable(spark, f"{output}/{name}", SCHEMA) for name in ("odd", "even")
    )
    targets = {odd_table: F.col("key") % 2 == 1, even_table: F.col("key") % 2 == 0}
    with crash_before_publishing("/even/"):
        append_routed(frame((1, "a"), (2, "b")), "part", targets)
    assert append_routed(frame((1, "a"), (2, "b")), "part", targets)
    assert_rows_equal(odd_table.read(), [(1, "a")])
    assert_rows_equal(even_table.read(), [(2, "b")])


@pytest.mark.parametrize("fold_every", [None, 2])
def test_upsert_keeps_latest_value_per_key_and_skips_replayed_batches(
    spark, frame, output, fold_every
):
    table = UpsertTable(spark, output, SCHEMA, ["key"], fold_every)
    expected = {}
    batches = {
        0: {1: "a", 2: "b"},
        1: {2: None},
        9: {},
        10: {None: "c", 1: "d"},
        11: {None: "e"},
    }
    for batch_id, changes in batches.items():
        assert table.upsert(frame(*changes.items()), batch_id)
        assert not table.upsert(frame((1, "replayed")), batch_id)
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(read_output(spark, output), expected.items())
