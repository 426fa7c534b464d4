"""Tests that ranks, running sums and lag/lead match window functions without a single-task bottleneck."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from groveworks.operators.ordered import (
    top_n_per_group,
    with_lag_and_lead,
    with_rank,
    with_running_sums,
)
from groveworks.sources.literal import create_literal_df
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two thirds of the rows in one group, plus a large null group."""
    rng = random.Random(1)
    groups = ["hot"] * 800 + [None] * 350 + [f"small-{n % 20}" for n in range(50)]
    sort_keys = rng.sample(range(10_000), len(groups))
    values = [
        (*pair, rng.randrange(5), rng.choice([None, 1, 2]))
        for pair in zip(groups, sort_keys)
    ]
    return create_literal_df(
        spark, values, "grp string, place int, amount int, note int"
    )


def make_ordered_window():
    return Window.partitionBy("grp").orderBy("place")


def test_rank_within_groups(rows):
    expected_df = rows.withColumn("rank_no", F.row_number().over(make_ordered_window()))
    assert_rows_equal(with_rank(rows, ["grp"], ["place"]), expected_df)


def test_global_rank_descending(rows):
    expected_df = rows.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(F.desc("place")))
    )
    assert_rows_equal(with_rank(rows, [], [F.desc("place")]), expected_df)


def test_rank_handles_empty_input(rows):
    assert_rows_equal(with_rank(rows.filter("place < 0"), ["grp"], ["place"]), [])


def test_running_sums_and_totals(rows):
    total = F.sum("amount").over(Window.partitionBy("grp"))
    expected_df = rows.select("*", F.sum("amount").over(make_ordered_window()), total)
    assert_rows_equal(
        with_running_sums(rows, ["grp"], ["place"], ["amount"]), expected_df
    )


@pytest.mark.parametrize("notes_from", [0, 9_900])
def test_lag_and_lead_skip_partitions_with_only_nulls(rows, notes_from):
    rows = rows.withColumn(
        "note", F.when(F.abs(2 * rows.place - 10_000) >= notes_from, rows.note)
    )
    lag_col = F.last("note", True).over(
        make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    lead_col = F.first("note", True).over(
        make_ordered_window().rowsBetween(1, Window.unboundedFollowing)
    )
    result_df = with_lag_and_lead(
        rows, ["grp"], ["place"], previous=["note"], following=["note"]
    )
    assert_rows_equal(result_df, rows.select("*", lag_col, lead_col))


@pytest.mark.parametrize("count", [3, 1001])
def test_top_n_below_and_above_window_group_limit_threshold(rows, count):
    single_group_df = rows.withColumn("grp", F.lit("all"))
    ranked_df = single_group_df.withColumn(
        "rank_no", F.row_number().over(make_ordered_window())
    )
    expected_df = ranked_df.filter(F.col("rank_no") <= count)
    assert_rows_equal(
        top_n_per_group(single_group_df, ["grp"], ["place"], count), expected_df
    )


def test_skewed_group_is_ranked_across_multiple_partitions(rows):
    ranked_rows = (
        with_rank(rows, ["grp"], ["place"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in ranked_rows if row.grp == "hot"}) > 1


def test_prefix_scans_keep_state_across_arrow_batches_and_run_before_filters(
    rows, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lag_col = F.last("note", True).over(
        make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged_df = with_lag_and_lead(rows, ["grp"], ["place"], previous=["note"])
    result_df = with_running_sums(
        lagged_df, ["grp"], ["place"], ["amount"], totals=False
    )
    expected_df = rows.select("*", lag_col, F.sum("amount").over(make_ordered_window()))
    assert_rows_equal(result_df.filter("amount > 2"), expected_df.filter("amount > 2"))


def test_only_aggregates_are_shuffled_after_range_partitioning(rows, capsys):
    with_running_sums(rows, ["grp"], ["place"], ["amount"]).explain()
    with_lag_and_lead(
        rows, ["grp"], ["place"], previous=["note"], following=["note"]
    ).explain()
    lines = capsys.readouterr().out.splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "- Exchange" in line
    ]
    assert shuffle_inputs and all(
        re.search("Aggregate", line) for line in shuffle_inputs
    )
