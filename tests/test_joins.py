"""Tests for broadcast and salted lookup joins, and for as-of joins."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from groveworks.operators import joins
from groveworks.operators.joins import BROADCAST_BYTES, join_as_of, join_lookup
from groveworks.sources.literal import create_literal_df
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def sides(spark):
    keys = ["hot"] * 900 + [None] * 20 + [f"key-{n % 40}" for n in range(80)]
    lookup_rows = [
        ("hot", -1),
        (None, -2),
        ("unused", -3),
        *((f"key-{n}", n) for n in range(30)),
    ]
    return (
        create_literal_df(
            spark, [(key, n) for n, key in enumerate(keys)], "key string, row_no int"
        ),
        create_literal_df(spark, lookup_rows, "key string, value int"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_lookup_join_matches_standard_join(sides, monkeypatch, how, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df, lookup_df = sides
    joined_df = join_lookup(df, lookup_df, "key", how, "row_no")
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))


def test_salts_hot_key_when_lookup_exceeds_broadcast_threshold(
    sides, configure, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = join_lookup(*sides, "key", "inner", "row_no")
    rows_per_task = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 900


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(2)
    changes = {
        time: rng.choice([None, "a", "b"]) for time in rng.sample(range(10, 90), 12)
    }
    rows = [(key, rng.choice([50, rng.randrange(100)])) for key in range(400)]
    joined_df = join_as_of(
        create_literal_df(spark, rows, "key int, seen int"),
        create_literal_df(spark, changes.items(), "changed int, value string"),
        "key",
        "seen",
        "changed",
    )
    latest_change_ts = {
        ts: max((t for t in changes if t <= ts), default=None) for _, ts in rows
    }
    assert_rows_equal(
        joined_df, [(key, ts, changes.get(latest_change_ts[ts])) for key, ts in rows]
    )
