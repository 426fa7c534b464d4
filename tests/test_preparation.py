"""Tests for imputation, scaling and encoding against hand-calculated values."""

import math
from dataclasses import replace

import pytest

from groveworks.datasets import FRAUD
from groveworks.errors import TooManyRowsError
from groveworks.operators import preparation
from groveworks.operators.preparation import Preparation, FeatureSlot
from groveworks.operators.selection import select_complete_numeric_rows
from groveworks.sources.literal import create_literal_df
from tests.comparing import assert_rows_equal

SCHEMA = "x double, flat double, void double, kind string"
DATASET = replace(FRAUD, numeric=("x", "flat", "void"), categorical=("kind",))

# The median of `x` is 2, so imputation gives 1, 2, 2, 7: mean 3, population variance 5.5.
TRAINING_ROWS = [
    (1.0, 0.1, None, "b"),
    (2.0, 0.1, math.nan, "B"),
    (math.inf, None, None, None),
    (7.0, 0.1, None, "b"),
]
EXPECTED_STDDEV = math.sqrt(5.5)


@pytest.fixture(scope="module")
def fitted(spark):
    return Preparation.fit(create_literal_df(spark, TRAINING_ROWS, SCHEMA), DATASET)


def test_statistics_are_computed_after_imputation(fitted):
    assert fitted.slots == (
        FeatureSlot("x", None, 2.0, pytest.approx(3.0), pytest.approx(EXPECTED_STDDEV)),
        FeatureSlot("flat", None, 0.1, 0.1, 1.0),
        FeatureSlot("void"),
        FeatureSlot("kind", "B"),
        FeatureSlot("kind", "b"),
        FeatureSlot("kind", "missing"),
    )


def test_new_rows_use_training_statistics_and_unseen_levels_encode_as_zeros(
    spark, fitted
):
    new_rows = [
        (None, 2.1, 9.0, None),
        (14.0, math.nan, None, "unseen"),
        (3.0, 0.1, 1.0, "B"),
    ]
    assert_rows_equal(
        create_literal_df(spark, new_rows, SCHEMA).select(fitted.vector()),
        [
            ([-1 / EXPECTED_STDDEV, 2, 0, 0, 0, 1],),
            ([11 / EXPECTED_STDDEV, 0, 0, 0, 0, 0],),
            ([0, 0, 0, 1, 0, 0],),
        ],
    )


def test_save_and_load_round_trip(spark, fitted, output):
    original = Preparation(
        (
            *fitted.slots,
            FeatureSlot("kind", 'a "\\ \n \U0001f600'),
            FeatureSlot("kind", ""),
        )
    )
    original.save(spark, output)
    assert Preparation.load(spark, output) == original


def test_imported_slots_allow_any_order_and_duplicates(spark):
    slots = (
        FeatureSlot("kind", "b"),
        FeatureSlot("kind", "b"),
        FeatureSlot("x", None, 0.0, 1.0, 2.0),
        FeatureSlot("kind", ""),
    )
    df = create_literal_df(spark, [(5.0, "b"), (None, "")], "x double, kind string")
    assert_rows_equal(
        df.select(Preparation(slots).vector()), [([1, 1, 2, 0],), ([0, 0, -0.5, 1],)]
    )


def test_high_cardinality_column_retains_all_levels(spark):
    df = spark.range(5000).selectExpr("format_string('level-%04d', id) AS kind")
    levels = preparation.fit_levels(df, ["kind"])["kind"]
    encoded_df = df.filter("kind = 'level-4321'").select(
        preparation.one_hot_encode("kind", levels)
    )
    assert_rows_equal(encoded_df, [([float(index == 4321) for index in range(5000)],)])


def test_exceeding_max_levels_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_LEVELS", 2)
    with pytest.raises(TooManyRowsError):
        preparation.fit_levels(
            create_literal_df(spark, TRAINING_ROWS, SCHEMA), ["kind"]
        )


def test_completeness_filter_ignores_null_strings(spark):
    rows = [(1, 2.0, None), (None, 2.0, "a"), (3, math.nan, "a"), (4, math.inf, "a")]
    complete_df = select_complete_numeric_rows(
        create_literal_df(spark, rows, "n int, x double, note string")
    )
    assert_rows_equal(complete_df, [(1, 2.0), (4, math.inf)])
