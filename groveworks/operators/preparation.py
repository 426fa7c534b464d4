"""Imputation, standardization and one-hot encoding, fitted once and applied as column expressions.

The equivalent Spark ML stages give different results: its imputer approximates the median, and its
scaler uses the sample standard deviation and zeroes constant columns. A fitted `Preparation` holds
only literals, so applying it needs no join or shuffle and works on streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import Dataset
from groveworks.functions.json_text import json_literal
from groveworks.functions.numbers import finite_or_null
from groveworks.operators.medians import (
    exact_medians_from_bounds,
    middle_band,
    unpivot_features,
)
from groveworks.operators.ordered import with_rank
from groveworks.session import collect_bounded, coalesce_for_sketches, run_concurrently
from groveworks.sources import files
from groveworks.sources.sinks import latest_snapshot_path

MISSING_LEVEL = "missing"

# Each level adds one double to every feature vector, so this limit corresponds to 8 MB per row.
MAX_LEVELS = 1_000_000


class NumericStats(NamedTuple):
    """Fitted statistics for a numeric feature. Float fields are None if it has no finite values."""

    feature: str
    missing_rows: int
    median: float | None
    mean: float | None
    std: float | None
    scale: float | None


NUMERIC_FIT_SCHEMA = "feature string, missing_rows bigint, median double, mean double, std double, scale double"


class FeatureSlot(NamedTuple):
    """One element of the feature vector: a standardized value or a one-hot indicator."""

    feature: str
    level: str | None = None
    fill: float | None = None
    mean: float | None = None
    scale: float | None = None


def impute_numeric(feature: str, fill: float | None) -> Column:
    """Return the feature as a double, replacing null, NaN and infinities with `fill`."""
    return F.coalesce(finite_or_null(feature), F.lit(fill))


def impute_categorical(feature: str) -> Column:
    """Return the feature as a string, replacing null with `MISSING_LEVEL`."""
    return F.coalesce(F.col(feature).cast("string"), F.lit(MISSING_LEVEL))


def standardized(slot: FeatureSlot) -> Column:
    """Impute and standardize a numeric slot, or return 0 if it had no values in training."""
    if slot.mean is None:
        return F.lit(0.0)
    return (impute_numeric(slot.feature, slot.fill) - slot.mean) / slot.scale


def one_hot_encode(feature: str, levels: Sequence[str], kind: str = "double") -> Column:
    """One-hot encode the feature over distinct `levels`. Unseen values encode as all zeros."""
    levels_array = json_literal(levels, "array<string>")
    zeros = F.array_repeat(F.lit(0).cast(kind), len(levels))
    # Every encoding is a slice of one constant array. Unseen values (position 0) start after the 1.
    template = F.concat(zeros, F.array(F.lit(1).cast(kind)), zeros)
    start = (
        len(levels) + 2 - F.array_position(levels_array, impute_categorical(feature))
    )
    return F.slice(template, start.cast("int"), len(levels))


def moments(value: Column) -> Column:
    """Aggregate a struct of `row_count`, `mean`, population `std` and `scale`, skipping nulls.

    Constant columns are detected by min == max, so rounding error cannot give them a nonzero `std`.
    """
    is_constant = F.min(value) == F.max(value)
    std = F.when(is_constant, 0.0).otherwise(F.stddev_pop(value))
    return F.struct(
        F.count(value).alias("row_count"),
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
        std.alias("std"),
        F.when(std == 0, 1.0).otherwise(std).alias("scale"),
    )


def fit_numeric(
    rows: DataFrame, features: Sequence[str], fill: bool = True
) -> list[NumericStats]:
    """Compute each feature's exact median (if `fill`), then its mean and std after imputation."""
    if not features:
        return []
    summary_df = coalesce_for_sketches(rows).agg(
        F.count("*"),
        F.array(*(moments(finite_or_null(name)) for name in features)),
        F.array(*(middle_band(name) for name in features if fill)),
    )
    total, observed_moments, median_bounds = summary_df.first()
    medians = exact_medians_from_bounds(rows, dict(zip(features, median_bounds)))

    stats = []
    for feature, (count, mean, std, scale) in zip(features, observed_moments):
        median = medians.get(feature)
        if median is not None and std:
            # Pool the imputed rows in as a second, zero-variance sample to avoid another scan.
            weight, delta = 1 - count / total, median - mean
            mean += weight * delta
            std = scale = math.sqrt(1 - weight) * math.hypot(
                std, math.sqrt(weight) * delta
            )
        stats.append(NumericStats(feature, total - count, median, mean, std, scale))
    return stats


def level_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the `row_count` per `feature` and `level`, counting null as `MISSING_LEVEL`."""
    levels_df = unpivot_features(
        rows, {name: impute_categorical(name) for name in features}
    )
    return levels_df.groupBy("feature", F.col("value").alias("level")).agg(
        F.count("*").alias("row_count")
    )


def fit_levels(rows: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Collect each feature's levels in code point order, without dropping rare levels."""
    levels = {feature: [] for feature in features}
    if features:
        levels_df = level_counts(rows, features).drop("row_count")
        for feature, level in sorted(
            collect_bounded(levels_df, MAX_LEVELS, "levels to encode")
        ):
            levels[feature].append(level)
    return levels


def assign_level_slots(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return `level_counts` with each level's feature vector `slot`, at any cardinality."""
    feature_position = F.array_position(
        F.lit(list(dataset.categorical)), F.col("feature")
    )
    counts_df = level_counts(rows, dataset.categorical)
    ranked_df = with_rank(
        counts_df.withColumn("block", feature_position), [], ["block", "level"]
    )
    slot = (F.col("rank_no") + len(dataset.numeric) - 1).cast("int")
    return ranked_df.select(*counts_df.columns, slot.alias("slot"))


def find_unseen_levels(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the levels in `new_df` but not in `train_df`, with `row_count` and `row_share`."""
    counts_df = level_counts(new_df, features)
    total = counts_df.agg(F.sum("row_count") / len(features)).scalar()
    unseen_df = counts_df.join(
        level_counts(train_df, features), ["feature", "level"], "left_anti"
    )
    return unseen_df.withColumn("row_share", F.col("row_count") / total)


def impute(
    rows: DataFrame, dataset: Dataset, medians: Mapping[str, float | None]
) -> DataFrame:
    """Impute all features and add `filled_count`, the number of missing values in the row."""
    missing_flags = [finite_or_null(name).isNull() for name in dataset.numeric]
    missing_flags += [F.col(name).isNull() for name in dataset.categorical]
    return rows.withColumns(
        {
            **{name: impute_numeric(name, medians[name]) for name in dataset.numeric},
            **{name: impute_categorical(name) for name in dataset.categorical},
            "filled_count": sum(flag.cast("int") for flag in missing_flags),
        }
    )


def standardize_vectors(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Standardize each position of an array column; non-finite elements become null.

    The statistics have one entry per position, so their size is bounded by the longest array.
    """
    exploded_df = rows.select(F.posexplode(input_col).alias("position", "value"))
    stats_df = exploded_df.groupBy("position").agg(
        moments(finite_or_null("value")).alias("fit")
    )
    stats_struct = F.struct("position", "fit.mean", "fit.scale")
    stats_array = stats_df.agg(F.sort_array(F.collect_list(stats_struct))).scalar()

    def standardize(value: Column, position: Column) -> Column:
        stats = F.col("_fits")[position]
        return (finite_or_null(value) - stats["mean"]) / stats["scale"]

    with_stats_df = rows.withColumn("_fits", stats_array)
    return with_stats_df.withColumn(
        output_col, F.transform(input_col, standardize)
    ).drop("_fits")


@dataclass(frozen=True)
class Preparation:
    """A fitted transformation from feature columns to a forest's input vector."""

    slots: tuple[FeatureSlot, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, dataset: Dataset) -> Preparation:
        """Fit the slots: numeric features first, then each feature's levels in code point order."""
        stats, levels = run_concurrently(
            train_df.sparkSession,
            lambda: fit_numeric(train_df, dataset.numeric, dataset.fills_gaps),
            lambda: fit_levels(train_df, dataset.categorical),
        )
        numeric = [
            FeatureSlot(s.feature, None, s.median, s.mean, s.scale) for s in stats
        ]
        one_hot = [
            FeatureSlot(name, level)
            for name, values in levels.items()
            for level in values
        ]
        return cls((*numeric, *one_hot))

    @classmethod
    def from_records(cls, records: Iterable[Mapping]) -> Preparation:
        return cls(tuple(FeatureSlot(**record) for record in records))

    def to_records(self) -> list[dict]:
        return [slot._asdict() for slot in self.slots]

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Preparation:
        """Load a `Preparation` from a directory or its latest snapshot."""
        snapshot_path = latest_snapshot_path(spark, location)
        return cls.from_records(files.read_json(spark, f"{snapshot_path}/slots.json"))

    def save(self, spark: SparkSession, location: str) -> None:
        """Atomically write a new directory containing `slots.json`."""
        with files.staging(spark, location) as staging_dir:
            files.write_json(spark, f"{staging_dir}/slots.json", self.to_records())
            files.move(spark, staging_dir, location)

    def vector(self) -> Column:
        """Build the `array<double>` feature vector from a row's feature columns."""
        return F.concat(
            *(
                (
                    F.array(*map(standardized, block))
                    if block[0].level is None
                    else one_hot_encode(
                        block[0].feature, [slot.level for slot in block]
                    )
                )
                for block in self._blocks()
            )
        )

    def _blocks(self) -> Iterator[list[FeatureSlot]]:
        """Yield blocks of adjacent slots that are all numeric or distinct levels of one feature."""
        block, block_feature, seen = [], None, set()
        for slot in self.slots:
            feature = None if slot.level is None else slot.feature
            if block and (
                feature != block_feature or (feature is not None and slot.level in seen)
            ):
                yield block
                block, seen = [], set()
            block.append(slot)
            seen.add(slot.level)
            block_feature = feature
        yield block
