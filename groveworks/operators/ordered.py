"""Skew-tolerant ranks, running sums and lag/lead within groups of any size.

A standard window processes each group in one task, which becomes a straggler when one experiment,
run or merchant accounts for a third of a table. Here, rows are range-partitioned by group and sort
key into partitions of similar size, so a large group spans many of them. Each partition is sorted
and scanned locally, so rows are shuffled only once, then combined with carry-over values from the
group's other partitions. Only a partition's first and last groups can cross a boundary, so the
carry-over table has at most two rows per partition and is broadcast.

Partitions that are read twice are checkpointed, because their boundaries come from sampling and
must not change between passes. `order_by` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groveworks.operators import scans
from groveworks.session import checkpoint

PARTITION_ID = "_slice"
_POSITION = "_place"
_SCANNED = "_scanned"


def range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows, adding a `PARTITION_ID` that is stable for one pass only."""
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return partitioned_df.withColumn(PARTITION_ID, F.spark_partition_id())


def with_partition_running_sums(
    partitioned_df: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add `running_<name>` for each count column, summed per group within each partition."""
    count_exprs = {f"running_{name}": F.col(name).cast("bigint") for name in count_cols}
    return _scanned(partitioned_df, group_cols, count_exprs, scans.running_sums)


def preceding_partitions_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over a group's earlier partitions, given one row per group and partition."""
    return _preceding_rows(
        Window.partitionBy(_group_partition_columns(group_cols)).orderBy(PARTITION_ID)
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    totals: bool = True,
) -> DataFrame:
    """Add an inclusive `running_<name>` and, optionally, `total_<name>` for each count column."""
    partitioned_df = checkpoint(range_partition(df, group_cols, order_by))
    subtotals_df = partitioned_df.groupBy(*group_cols, PARTITION_ID).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    group_window = Window.partitionBy(_group_partition_columns(group_cols)).orderBy(
        PARTITION_ID
    )

    carry_exprs, output_exprs = {}, {}
    for name in count_cols:
        offset_col = f"_before_{name}"
        running_col = f"running_{name}"
        carry_exprs[offset_col] = F.sum(name).over(
            preceding_partitions_window(group_cols)
        )
        output_exprs[running_col] = F.coalesce(offset_col, F.lit(0)) + F.col(
            running_col
        )
    local_sums_df = with_partition_running_sums(partitioned_df, group_cols, count_cols)
    if totals:
        # A running sum in reverse order gives the group's sum from the current row onwards.
        suffix_exprs = {
            f"_rest_{name}": F.col(name).cast("bigint") for name in count_cols
        }
        local_sums_df = _scanned(
            _reverse_within_partitions(local_sums_df),
            group_cols,
            suffix_exprs,
            scans.running_sums,
        )
        for name in count_cols:
            carry_exprs[f"_total_{name}"] = F.sum(name).over(_whole(group_window))
            local_total = (
                F.col(f"running_{name}") + F.col(f"_rest_{name}") - F.zeroifnull(name)
            )
            output_exprs[f"total_{name}"] = F.coalesce(f"_total_{name}", local_total)
    joined_df = _join_carry_over(local_sums_df, subtotals_df, group_cols, carry_exprs)
    return joined_df.withColumns(output_exprs).select(*df.columns, *output_exprs)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "rank_no",
) -> DataFrame:
    """Add a 1-based bigint row number per group, or over the whole table if there are no groups."""
    numbered_df = with_running_sums(
        df.withColumn("one", F.lit(1)), group_cols, order_by, ["one"], False
    )
    return numbered_df.select(*df.columns, F.col("running_one").alias(rank_col))


def with_lag_and_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add `previous_<name>` (lag) and `following_<name>` (lead) columns, ignoring nulls."""
    partitioned_df = checkpoint(range_partition(df, group_cols, order_by))
    directions = [
        ("previous", previous, F.max_by, F.asc),
        ("following", following, F.min_by, F.desc),
    ]

    scanned_df = partitioned_df
    boundary_exprs = []
    carry_exprs = {}
    output_exprs = {}
    for prefix, names, boundary_agg, sort_order in directions:
        value_exprs = {f"{prefix}_{name}": F.col(name) for name in names}
        if value_exprs:
            scanned_df = (
                _reverse_within_partitions(scanned_df)
                if sort_order is F.desc
                else scanned_df
            )
            scanned_df = _scanned(
                scanned_df, group_cols, value_exprs, scans.previous_values
            )
        group_window = Window.partitionBy(_group_partition_columns(group_cols)).orderBy(
            sort_order(PARTITION_ID)
        )
        for output_col, expr in value_exprs.items():
            boundary_col = f"_{output_col}"
            boundary_exprs.append(
                boundary_agg(expr, F.when(expr.isNotNull(), F.struct(*order_by))).alias(
                    boundary_col
                )
            )
            carry_exprs[boundary_col] = F.last(boundary_col, ignorenulls=True).over(
                _preceding_rows(group_window)
            )
            output_exprs[output_col] = F.coalesce(output_col, boundary_col)
    joined_df = _join_carry_over(
        scanned_df,
        partitioned_df.groupBy(*group_cols, PARTITION_ID).agg(*boundary_exprs),
        group_cols,
        carry_exprs,
    )
    return joined_df.withColumns(output_exprs).select(*df.columns, *output_exprs)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `n` rows of each group with a 1-based int rank.

    Up to the window group limit threshold, Spark trims each group to `n` rows per map task, so
    large groups shrink before the shuffle. For larger `n`, all rows are ranked and then filtered.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        ranked_df = df.withColumn(rank_col, row_number)
    else:
        ranked_df = with_rank(df, group_cols, order_by, rank_col)
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def _scanned(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    scan_fn: Callable,
) -> DataFrame:
    """Apply a `scans` function to `value_exprs` within each partition and add the result columns.

    This avoids the extra shuffle of a window. Only the group keys and values are sent to Python.
    """
    aliased_exprs = [expr.alias(name) for name, expr in value_exprs.items()]

    @F.arrow_udf(partitioned_df.select(*aliased_exprs).schema.toNullable())
    def scan_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in scan_fn(map(pa.RecordBatch.from_struct_array, batches)):
            yield result.to_struct_array()

    # Results depend on preceding rows, so mark the UDF nondeterministic to block filter pushdown.
    scan_expr = scan_partition.asNondeterministic()(
        F.struct(F.struct(*_group_partition_columns(group_cols)), *aliased_exprs)
    )
    return partitioned_df.withColumn(_SCANNED, scan_expr).select(
        *partitioned_df.columns, f"{_SCANNED}.*"
    )


def _reverse_within_partitions(partitioned_df: DataFrame) -> DataFrame:
    numbered_df = partitioned_df.withColumn(_POSITION, F.monotonically_increasing_id())
    return numbered_df.sortWithinPartitions(F.desc(_POSITION)).drop(_POSITION)


def _join_carry_over(
    partitioned_df: DataFrame,
    summary_df: DataFrame,
    group_cols: Sequence[str],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Join the carry-over columns onto the rows of groups that span multiple partitions."""
    # Wrap the keys in a struct for a null-safe join: null struct fields compare as equal.
    join_key = F.struct(*group_cols, PARTITION_ID).alias(_POSITION)
    partition_count = F.count("*").over(
        Window.partitionBy(_group_partition_columns(group_cols))
    )
    carry_df = summary_df.select(
        join_key,
        partition_count.alias("_slice_count"),
        *(expr.alias(name) for name, expr in carry_exprs.items()),
    ).filter(F.col("_slice_count") > 1)
    return partitioned_df.select("*", join_key).join(
        F.broadcast(carry_df), _POSITION, "left"
    )


def _group_partition_columns(group_cols: Sequence[str]) -> list[Column]:
    """Return the window keys for the summaries, which have at most one row per group and partition."""
    return [F.col(name) for name in group_cols] or [F.col(PARTITION_ID) >= 0]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
