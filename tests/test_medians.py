"""Tests that medians are exact, or within their rank error bound, on edge case distributions."""

import math
import random
import statistics

import pytest
from pyspark.sql import Row

from groveworks.operators import medians
from groveworks.sources.literal import create_literal_df
from tests.comparing import assert_rows_equal

SIZE = 30_000


@pytest.fixture(scope="module")
def columns():
    rng = random.Random(3)
    return {
        "skewed": [rng.lognormvariate(0, 4) for _ in range(SIZE)],
        "odd_count": [None, *(rng.gauss(0, 1) for _ in range(SIZE - 1))],
        "two_halves": [-1e9, 5.0] * (SIZE // 2),
        "tied": [rng.choice([1.0, 2.0, 2.0, rng.random()]) for _ in range(SIZE)],
        "mostly_gaps": [math.nan, math.inf, None] * (SIZE // 3 - 1)
        + [1.0, 4.0, -math.inf],
        "all_gaps": [math.nan, None] * (SIZE // 2),
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_literal_df(spark, zip(*columns.values()), schema).checkpoint()


def filter_finite(values):
    return [value for value in values if value is not None and math.isfinite(value)]


@pytest.mark.parametrize("max_band_values", [0, medians.MAX_BAND_VALUES])
def test_medians_are_exact_for_any_band_size(
    table, columns, monkeypatch, max_band_values
):
    monkeypatch.setattr(medians, "MAX_BAND_VALUES", max_band_values)
    expected = {
        name: (
            statistics.median(filter_finite(values)) if filter_finite(values) else None
        )
        for name, values in columns.items()
    }
    assert medians.exact_medians(table, list(columns)) == expected


def test_median_is_exact_when_outside_estimated_bounds(table, columns):
    bounds = {
        "skewed": Row(value_count=SIZE, ends=sorted(columns["skewed"])[:2]),
        "two_halves": Row(value_count=SIZE, ends=[5.0, 5.0]),
    }
    expected = {name: statistics.median(columns[name]) for name in bounds}
    assert medians.exact_medians_from_bounds(table, bounds) == expected


def test_approx_medians_are_within_rank_error(table, columns):
    estimates = medians.approx_medians(table, list(columns), rank_error=0.001).collect()
    assert [row.feature for row in estimates] == list(columns)
    for feature, value_count, median in estimates:
        values = filter_finite(columns[feature])
        assert value_count == len(values)
        assert (median is None) == (not values)
        assert sum(value < median for value in values) <= 0.501 * len(values) + 1
        assert sum(value > median for value in values) <= 0.501 * len(values) + 1


def test_grouped_median_does_not_overflow(spark):
    rows = [("huge", 1.5e308), ("huge", 1.7e308), (None, 3.0), ("gap", math.nan)]
    result_df = medians.grouped_median(
        create_literal_df(spark, rows, "grp string, x double"), ["grp"], "x"
    )
    assert_rows_equal(result_df, [("huge", 1.6e308), (None, 3.0)])
