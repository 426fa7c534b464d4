"""Joins that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.operators.ordered import with_lag_and_lead
from groveworks.session import checkpoint

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, spread_by: str
) -> DataFrame:
    """Join a table that may be skewed on `key` to a lookup table with one row per key.

    The lookup's size is estimated first. A small lookup is broadcast to avoid shuffling `rows`.
    Otherwise, skewed keys are salted using `spread_by`, a column that varies within a key. `how`
    must be an inner or left-sided join type.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)

    skewed_keys_df = F.broadcast(_find_skewed_keys(rows, key))
    num_salts = F.coalesce("_ways", F.lit(1))
    is_skewed_key = F.col(key).eqNullSafe(F.col("_hot_key"))
    salted_df = rows.join(skewed_keys_df, is_skewed_key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(spread_by), num_salts).alias("_salt")
    )
    replicated_lookup_df = lookup_df.join(skewed_keys_df, is_skewed_key, "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return salted_df.join(replicated_lookup_df, [key, "_salt"], how).drop("_salt")


def exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Anti-join `rows`, which must be unique on `key`, against a much larger existing table.

    Only existing keys within the key range of `rows` are read, so most files can be skipped if they
    are sorted by key. When `rows` is small, the existing keys are not shuffled either.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    in_range_df = existing_df.filter(
        F.col(key).between(min_key, max_key) | F.col(key).isNull()
    )
    # Wrap the key in a struct for a null-safe join: null struct fields compare as equal.
    join_key = F.struct(key).alias("_key")
    matched_keys_df = join_lookup(
        in_range_df.select(join_key), rows.select(join_key), "_key", "left_semi", "_key"
    )
    return (
        rows.select("*", join_key)
        .join(matched_keys_df, "_key", "left_anti")
        .drop("_key")
    )


def _find_skewed_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys that exceed the average shuffle partition size and how many partitions each needs.

    There are always fewer skewed keys than partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = rows.groupBy(F.col(key).alias("_hot_key")).count()
    rows_per_partition = key_counts_df.agg(
        F.greatest(F.sum("count") / num_partitions, F.lit(1))
    ).scalar()
    salt_counts_df = key_counts_df.select(
        "_hot_key", F.ceil(F.col("count") / rows_per_partition).alias("_ways")
    )
    return checkpoint(salt_counts_df.filter(F.col("_ways") > 1))


def join_as_of(
    rows: DataFrame,
    changes_df: DataFrame,
    key: str,
    row_time_col: str,
    change_time_col: str,
) -> DataFrame:
    """Add the value columns of the latest change at or before each row's time, or nulls if none.

    `key` must be unique in `rows`, and `change_time_col` in `changes_df`. The inputs are unioned
    into one range-partitioned timeline, which avoids a range join, so both may be large.
    """
    value_cols = [name for name in changes_df.columns if name != change_time_col]
    change_events_df = changes_df.select(
        F.col(change_time_col).alias(row_time_col),
        F.lit(False).alias("_is_row"),
        F.struct(*value_cols).alias("change"),
    )
    timeline_df = rows.withColumn("_is_row", F.lit(True)).unionByName(
        change_events_df, allowMissingColumns=True
    )
    filled_df = with_lag_and_lead(
        timeline_df, [], [row_time_col, "_is_row", key], previous=["change"]
    )
    return filled_df.filter("_is_row").select(*rows.columns, "previous_change.*")
