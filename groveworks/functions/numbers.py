"""Finite-value checks, safe division and number formatting."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null.

    Uses a range check so the predicate can be pushed down to Parquet scans.
    """
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def all_finite(values: Iterable[Column | str]) -> Column:
    return all_of(is_finite(value) for value in values)


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return F.when(is_finite(number), number)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for a zero denominator."""
    return F.try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for a zero denominator, as is conventional in classification reports."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def format_percent(count: Column | str, total: Column | str) -> Column:
    """Format `count / total` as a percentage like `18.0%`, rounding half up; null if `total` is 0.

    Uses integer arithmetic because floating-point error can make an exact half round down.
    """
    count, total = as_column(count), as_column(total)
    tenths = F.call_function("div", count * 2000 + total, F.nullif(total * 2, F.lit(0)))
    return F.concat(F.floor(tenths / 10), F.lit("."), tenths % 10, F.lit("%"))


def argmax_class(probability: Column | str) -> Column:
    """Return the zero-based index of the highest probability, breaking ties by lowest index."""
    probability = as_column(probability)
    return (F.array_position(probability, F.array_max(probability)) - 1).cast("int")
