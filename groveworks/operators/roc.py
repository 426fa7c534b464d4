"""Compute ROC curves and AUC from rows with a binary (0/1) `label` and a finite `score`.

AUC is the fraction of (positive, negative) pairs that the score ranks correctly, with ties counting
as half. It is computed from cumulative counts per distinct score, without materializing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveworks.functions.json_text import json_literal
from groveworks.functions.numbers import ratio
from groveworks.operators.ordered import (
    PARTITION_ID,
    preceding_partitions_window,
    with_running_sums,
    range_partition,
    with_partition_running_sums,
)
from groveworks.session import coalesce_for_sketches

_CLASSES = {"positives": 1, "negatives": 0}


def roc_curve(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as a threshold."""
    counts_df = _count_by_score(df, keys)
    return with_running_sums(counts_df, keys, [F.desc("score")], list(_CLASSES)).select(
        *keys,
        F.col("score").alias("threshold"),
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        ratio("running_positives", "total_positives").alias("true_positive_rate"),
        ratio("running_negatives", "total_negatives").alias("false_positive_rate"),
    )


def roc_auc(
    df: DataFrame,
    keys: Sequence[str] = (),
    also_count: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `positives`, `negatives` and the exact `roc_auc`, which is null if a class is absent.

    `also_count` maps output column names to extra conditions to count in the same pass.
    """
    also_count = also_count or {}
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*_CLASSES, *also_count)
    ]
    partitioned_df = range_partition(
        _count_by_score(df, keys, **also_count), keys, [F.desc("score")]
    )
    grouped = with_partition_running_sums(partitioned_df, keys, ["positives"]).groupBy(
        *keys, PARTITION_ID
    )
    partials_df = grouped.agg(*totals, _concordant_pairs().alias("pairs_within"))

    # A partition's negatives also rank below all positives in the preceding partitions.
    offset = F.coalesce(
        F.sum("positives").over(preceding_partitions_window(keys)), F.lit(0.0)
    )
    pairs_df = partials_df.withColumn(
        "pairs", F.col("pairs_within") + offset * F.col("negatives")
    )
    return pairs_df.groupBy(*keys).agg(
        *totals, _normalize_pair_count(F.sum("pairs")).alias("roc_auc")
    )


def approx_roc_auc(df: DataFrame, keys: Sequence[str], max_error: float) -> DataFrame:
    """Approximate `roc_auc` to within `max_error` in one aggregation, without sorting the input.

    Each class is summarized by `m` evenly spaced quantiles from a mergeable sketch. The error in
    its CDF is at most 1/(2m) plus the sketch's rank error, regardless of the score distribution.
    The AUC error is at most the sum of these errors over both classes.
    """
    num_quantiles = math.ceil(1.25 / max_error)
    accuracy = math.ceil(20 / max_error)
    percentiles = json_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    agg_exprs = []
    for name, label in _CLASSES.items():
        score = F.when(F.col("label") == label, F.col("score"))
        agg_exprs.append(F.count(score).alias(f"all_{name}"))
        agg_exprs.append(
            F.percentile_approx(score, percentiles, accuracy).alias(f"sketched_{name}")
        )
    sketches_df = coalesce_for_sketches(df).groupBy(*keys).agg(*agg_exprs)

    group_cols = [*keys, "all_positives", "all_negatives"]
    quantiles = F.concat("sketched_negatives", "sketched_positives")
    quantiles_df = sketches_df.select(
        *group_cols, F.posexplode_outer(quantiles).alias("place", "score")
    )
    counts_df = _count_by_score(
        quantiles_df.withColumn("label", F.floor(F.col("place") / num_quantiles)),
        group_cols,
    )
    # Each group now has at most 2 * `num_quantiles` rows, so a regular window is safe.
    running_sum = F.sum("positives").over(
        Window.partitionBy(*group_cols).orderBy(F.desc("score"))
    )
    grouped = counts_df.withColumn("running_positives", running_sum).groupBy(
        *group_cols
    )
    return grouped.agg(_normalize_pair_count(_concordant_pairs())).toDF(
        *keys, *_CLASSES, "roc_auc"
    )


def _count_by_score(
    df: DataFrame, keys: Sequence[str], **also_count: Column
) -> DataFrame:
    conditions = {
        name: F.col("label") == label for name, label in _CLASSES.items()
    } | also_count
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.groupBy(*keys, "score").agg(*counts)


def _concordant_pairs() -> Column:
    """Count pairs where the positive scores higher than the negative; ties count as half."""
    return F.sum(
        F.col("negatives") * (F.col("running_positives") - F.col("positives") / 2)
    )


def _normalize_pair_count(pair_count: Column) -> Column:
    """Divide by the total number of pairs, using doubles to avoid bigint overflow."""
    return ratio(pair_count, F.sum("positives").cast("double") * F.sum("negatives"))
