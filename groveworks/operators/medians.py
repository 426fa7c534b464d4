"""Exact and approximate medians of numeric columns, ignoring non-finite values.

Spark's exact `percentile` collects every distinct value of a group in one task. These functions
either avoid it or apply it only to a narrow range of values.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from groveworks.functions.numbers import finite_or_null, is_finite
from groveworks.operators.ordered import with_running_sums
from groveworks.session import coalesce_for_sketches

# The quantile sketch has a relative rank error of at most 1/accuracy.
_SKETCH_ACCURACY = 2_000
# Quantiles that bound the median despite that error, and the maximum fraction of rows between them.
_BAND = (0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY)
_BAND_SHARE = 8 / _SKETCH_ACCURACY

# Above this many values between the bounds, use a distributed sort instead of a single task.
MAX_BAND_VALUES = 500_000


def grouped_median(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Compute the exact `median` of each group with a finite value. Scales to any group size."""
    value_counts_df = _count_values(rows, group_cols, value)
    cumulative_df = with_running_sums(value_counts_df, group_cols, [value], ["copies"])
    twice_running_count = F.col("running_copies") * 2
    total_count = F.col("total_copies")
    lower = F.min(F.when(twice_running_count >= total_count, F.col(value)))
    upper = F.min(F.when(twice_running_count > total_count, F.col(value)))
    return cumulative_df.groupBy(*group_cols).agg(
        (lower / 2 + upper / 2).alias("median")
    )


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact median in two scans, or None if it has no finite values."""
    bands = coalesce_for_sketches(rows).agg(*map(middle_band, columns)).first()
    return exact_medians_from_bounds(rows, dict(zip(columns, bands)))


def middle_band(column: str) -> Column:
    """Build an aggregate for the count of finite values and tight bounds on their median."""
    value = finite_or_null(column)
    bounds = F.percentile_approx(value, _BAND, _SKETCH_ACCURACY)
    return F.struct(F.count(value).alias("value_count"), bounds.alias("ends"))


def exact_medians_from_bounds(
    rows: DataFrame, bands: Mapping[str, Row]
) -> dict[str, float | None]:
    """Compute each column's exact median from its precomputed `middle_band` bounds.

    Values below or above the bounds are replaced with a low or high sentinel. This preserves the
    median and leaves few distinct values to sort. If the bounds miss the median, the result lies
    outside them and that column falls back to a full sort.
    """
    bounds = {name: band.ends for name, band in bands.items() if band.value_count}
    if not bounds:
        return dict.fromkeys(bands)
    values_df = unpivot_features(
        rows, {name: _replace_out_of_bounds(name, *bounds[name]) for name in bounds}
    )
    if (
        max(band.value_count for band in bands.values()) * _BAND_SHARE
        <= MAX_BAND_VALUES
    ):
        by_feature = _count_values(values_df, ["feature"], "value").groupBy("feature")
        medians = dict(
            by_feature.agg(F.percentile("value", 0.5, F.col("copies"))).collect()
        )
    else:
        medians = dict(grouped_median(values_df, ["feature"], "value").collect())
    for name, (low, high) in bounds.items():
        if not low <= medians[name] <= high:
            medians[name] = grouped_median(rows, [], name).first().median
    return dict.fromkeys(bands) | medians


def approx_medians(
    rows: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return the exact `value_count` and approximate `median` per `feature`, via a mergeable sketch."""
    accuracy = round(2 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(finite_or_null(name), 0.5, accuracy).alias("median"),
        )
        for name in columns
    ]
    summary_df = coalesce_for_sketches(rows).agg(F.array(*summaries).alias("summaries"))
    return summary_df.select(F.inline("summaries"))


def unpivot_features(rows: DataFrame, feature_exprs: Mapping[str, Column]) -> DataFrame:
    """Unpivot named expressions of the same type into (`feature`, `value`) rows."""
    wide_df = rows.select(*(expr.alias(name) for name, expr in feature_exprs.items()))
    return wide_df.unpivot([], list(feature_exprs), "feature", "value")


def _count_values(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    return (
        rows.filter(is_finite(value))
        .groupBy(*group_cols, value)
        .agg(F.count("*").alias("copies"))
    )


def _replace_out_of_bounds(column: str, low: float, high: float) -> Column:
    value = finite_or_null(column)
    sentinel = sys.float_info.max
    return F.when(value < low, -sentinel).when(value > high, sentinel).otherwise(value)
