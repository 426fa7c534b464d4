"""Single-pass scans over a sorted partition that reset at each group boundary.

Each scan takes batches whose first column is a struct of group keys, and carries one row of state
between batches. Like `trees`, this module runs on executors and is shipped with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def running_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield inclusive running sums of the non-key columns, which must be integers."""
    carry = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carry, batch])
        starts, sums = _group_starts(rows[0]), []
        for column in rows.columns[1:]:
            values = column.fill_null(0).to_numpy()
            totals = values.cumsum()
            sums.append(totals - (totals - values)[starts])
        result = pa.record_batch([rows[0], *sums], schema=rows.schema)
        yield result[len(carry) :].remove_column(0)
        carry = [result[-1:]]


def previous_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the last non-null value before each row, for every non-key column."""
    carry = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carry, batch])
        starts = _group_starts(rows[0])
        previous = []
        last = []
        for column in rows.columns[1:]:
            last_idx = np.maximum.accumulate(
                np.where(column.is_valid(), np.arange(len(rows)), -1)
            )
            prev_idx = np.append(-1, last_idx[:-1])
            previous.append(column.take(pa.array(prev_idx, mask=prev_idx < starts)))
            last.append(
                column.take(pa.array(last_idx[-1:], mask=last_idx[-1:] < starts[-1:]))
            )
        yield pa.record_batch(previous, rows.schema.names[1:])[len(carry) :]
        carry = [pa.record_batch([rows[0][-1:], *last], schema=rows.schema)]


def _group_starts(keys: pa.StructArray) -> np.ndarray:
    """Return the start index of each row's group, using null-safe key comparison."""
    is_first = np.zeros(len(keys), bool)
    for key in keys.flatten():
        is_first[1:] |= (
            np.diff(pc.dictionary_encode(key, "encode").indices.to_numpy()) != 0
        )
    return np.maximum.accumulate(np.where(is_first, np.arange(len(keys)), 0))
