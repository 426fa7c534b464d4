"""Select columns and filter rows before training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def select_numeric_columns(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns."""
    return df.drop(
        *(f.name for f in df.schema if not isinstance(f.dataType, NumericType))
    )


def select_complete_numeric_rows(df: DataFrame) -> DataFrame:
    """Keep numeric columns, then drop rows with null or NaN. Nulls in other columns are ignored."""
    return select_numeric_columns(df).dropna()


def assemble_features(df: DataFrame, key: str, label: str) -> DataFrame:
    """Assemble all columns except the key and label into a `features` array, in schema order."""
    features = [
        df[name].cast("double") for name in df.columns if name not in (key, label)
    ]
    return df.select(
        key, F.array(*features).alias("features"), F.col(label).alias("label")
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select `keys` and `columns` and deduplicate, assuming rows with equal keys are identical.

    Duplicates are combined map-side, however many there are. Streaming state holds only the keys
    and has no watermark, because a duplicate may arrive arbitrarily late.
    """
    projected_df = df.select(*keys, *columns)
    if not df.isStreaming:
        return projected_df.distinct()

    # Unlike `distinct`, streaming `dropDuplicates` would shuffle all duplicates to one task.
    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return projected_df.mapInArrow(dedupe_batches, projected_df.schema).dropDuplicates(
        list(keys)
    )
