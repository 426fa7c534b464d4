"""Edge case tests for column expression helpers."""

from datetime import date, datetime, timezone

from groveworks.functions.names import class_name, run_uri, setting_name
from groveworks.functions.numbers import argmax_class, format_percent
from groveworks.functions.times import utc_date, utc_hour_start
from groveworks.sources.literal import create_literal_df
from tests.comparing import assert_rows_equal


def assert_expression_cases(spark, schema, expression, cases):
    """Check the expression against cases of the form `(*inputs, expected)`."""
    input_df = create_literal_df(spark, [case[:-1] for case in cases], schema)
    assert_rows_equal(input_df.select("*", expression), cases)


def test_format_percent_rounds_half_up(spark):
    cases = [
        (9, 50, "18.0%"),
        (1, 16, "6.3%"),
        (23, 2000, "1.2%"),
        (5, 5, "100.0%"),
        (0, 0, None),
    ]
    assert_expression_cases(
        spark, "part bigint, whole bigint", format_percent("part", "whole"), cases
    )


def test_argmax_class_breaks_ties_by_lowest_index(spark):
    cases = [([0.5, 0.5], 0), ([0.2, 0.4, 0.4], 1), ([0.1, 0.2, 0.7], 2), (None, None)]
    assert_expression_cases(
        spark, "shares array<double>", argmax_class("shares"), cases
    )


def test_class_name_is_null_for_unknown_labels(spark):
    cases = [(0, "no"), (1, "yes"), (2, None), (-1, None), (None, None)]
    assert_expression_cases(
        spark, "label int", class_name("label", ["no", "yes"]), cases
    )


def test_setting_name_format(spark):
    cases = [(200, 10, "n200_d10"), (100, None, "n100_dNone")]
    assert_expression_cases(
        spark, "trees int, depth int", setting_name("trees", "depth"), cases
    )


def test_run_uri_format(spark):
    assert_expression_cases(
        spark, "run string", run_uri("run"), [("a%s", "runs:/a%s/model")]
    )


def test_date_and_hour_buckets_use_utc_before_epoch(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    hour = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    assert_expression_cases(
        spark, "moment timestamp", utc_date("moment"), [(timestamp, date(1969, 12, 31))]
    )
    assert_expression_cases(
        spark, "moment timestamp", utc_hour_start("moment"), [(timestamp, hour)]
    )
