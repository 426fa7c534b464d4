"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOC_KEY_TYPE = "struct<doc_id:long,variant:long>"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, which executors may not have.

    Each Python worker deserializes it once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


@dataclass
class _PickledValue:
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return the key column `doc`, which identifies a document even with a null or duplicate id.

    Keys sort by id. This ordering defines "earlier" and "first" for documents.
    """
    # Any other nullability would make joins cast the key and ignore its existing partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOC_KEY_TYPE).alias("doc")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(document_key(), text_or_empty().alias("text"))


def join_on_document_key(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `results_df` on `doc`, nesting the document columns in a `row` struct."""
    return docs_df.select(document_key(), F.struct("*").alias("row")).join(
        results_df, "doc", how
    )


def unpack_row(joined_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct from `join_on_document_key`, adding or replacing `columns`."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return joined_df.select(row.alias("row")).select("row.*")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-group aggregates to each row, grouping by non-null `keys`. Groups can be any size.

    Each entry in `totals` pairs an aggregate function, such as `F.sum` or `F.min`, with its input
    column. Groups are salted by `spread_by` to avoid skew, so a task combines at most one partial
    aggregate per shuffle partition for each group.
    """
    salt = F.pmod(
        F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted_df = rows.withColumn("_salt", salt)
    partial_totals_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partial_totals_df.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted_df.join(totals_df, [*keys, "_salt"]).drop("_salt")
