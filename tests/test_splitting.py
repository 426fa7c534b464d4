"""Tests that train/test splits meet their quotas and depend only on the keys and seed."""

import hashlib
import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groveworks.operators import splitting
from groveworks.operators.splitting import (
    TEST_SHARE,
    is_test,
    split_by_quota,
    training_quotas,
)
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return imbalanced data with a majority class, a minority class and a single-row class."""
    label = F.when(F.col("id") == 0, 2).when(F.col("id") % 97 == 0, 1).otherwise(0)
    return spark.range(60_001).withColumn("label", label)


def held_out(split_df):
    return {key for (key,) in collect_rows(split_df.filter(is_test()).select("id"))}


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 165, 1: 135}, {0: 132, 1: 108}),
        ({0: 100, 1: 100, 2: 101}, {0: 80, 1: 80, 2: 80}),
        ({1: 2, 0: 2}, {0: 2, 1: 1}),
        ({0: 1}, {0: 0}),
        ({}, {}),
    ],
)
def test_quotas_use_largest_remainder_method(sizes, quotas):
    assert training_quotas(sizes, TEST_SHARE) == quotas


@settings(database=None)
@given(st.dictionaries(st.integers(0, 9), st.integers(1, 10**15), min_size=1))
def test_quotas_sum_to_training_size_and_are_proportional(sizes):
    quotas = training_quotas(sizes, TEST_SHARE)
    total = sum(sizes.values())
    assert sum(quotas.values()) == total * 4 // 5
    assert all(
        abs(quotas[c] - Fraction(total * 4 // 5 * sizes[c], total)) < 1 for c in sizes
    )


@pytest.mark.parametrize("digits_per_pass", [1, 3])
def test_exact_split_matches_sorting_by_hash(rows, monkeypatch, digits_per_pass):
    monkeypatch.setattr(splitting, "_DIGITS_PER_PASS", digits_per_pass)
    monkeypatch.setattr(splitting, "_BUCKETS_PER_PASS", 16**digits_per_pass)
    sorted_rows = sorted(
        collect_rows(rows), key=lambda row: hashlib.md5(b"42|%d" % row[0]).digest()
    )
    keys_by_label = {
        label: [key for key, row_label in sorted_rows if row_label == label]
        for label in range(3)
    }
    quotas = training_quotas(
        {label: len(keys) for label, keys in keys_by_label.items()}, TEST_SHARE
    )
    expected = {
        key for label, keys in keys_by_label.items() for key in keys[quotas[label] :]
    }
    assert held_out(split_by_quota(rows, "id", "label")) == expected


def test_slack_bounds_per_class_error(rows):
    split_df = split_by_quota(rows, "id", "label", slack=0.001)
    for _, size, test_count in collect_rows(
        split_df.groupBy("label").agg(F.count("*"), F.count_if(is_test()))
    ):
        assert abs(test_count - size / 5) <= 0.002 * size + 1


@pytest.mark.parametrize("slack", [0.0, 0.001])
def test_split_depends_on_seed_but_not_partitioning(rows, slack):
    baseline_keys = held_out(split_by_quota(rows, "id", "label", slack=slack))
    assert (
        held_out(split_by_quota(rows.repartition(7), "id", "label", slack=slack))
        == baseline_keys
    )
    assert (
        held_out(split_by_quota(rows, "id", "label", seed=1, slack=slack))
        != baseline_keys
    )


def test_hash_split_preserves_assignments_when_rows_are_added(rows):
    initial_test_keys = held_out(
        splitting.split_by_key_hash(rows.filter("id < 1000"), "id")
    )
    all_test_keys = held_out(splitting.split_by_key_hash(rows, "id"))
    assert initial_test_keys == {key for key in all_test_keys if key < 1000}
    assert len(all_test_keys) == pytest.approx(12_000, rel=0.03)


def test_random_samples_have_exact_size_and_differ(rows):
    first, second = (
        set(collect_rows(splitting.random_sample(rows, "id"))) for _ in range(2)
    )
    assert len(first) == len(second) == math.ceil(60_001 / 5)
    assert len(first & second) == pytest.approx(len(first) / 5, rel=0.15)
