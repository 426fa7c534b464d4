"""Aggregate forest votes for the rows of a task with bounded memory usage.

Like `trees`, this module runs on executors and is shipped with the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from groveworks.operators import trees

# Buffer rows into blocks of this size to amortize the cost of reading trees from storage.
BLOCK_BYTES = 32 << 20
# In-memory trees only need enough rows per block to amortize the overhead of each traversal step.
_SMALL_BLOCK_BYTES = 2 << 20
# Process each block in chunks that fit in the CPU cache.
_WALK_ROWS = 32_768
_READ_NODES = 1 << 18


class ForestPredictor:
    """Score rows with one forest in a task, using pre-packed trees or reading `shard_uris`.

    `slots` are the model's slot records. `input_indices` maps (feature, is_string) to a column
    index in a block. Each categorical feature uses one column of codes, regardless of cardinality.
    """

    def __init__(
        self,
        slots: Sequence[Mapping],
        input_indices: Mapping[tuple[str, bool], int],
        shard_uris: list[str],
    ) -> None:
        self._shards = shard_uris
        self._numbers = []
        self._levels = {}
        slot_mappings = []
        numeric_count = sum(slot["level"] is None for slot in slots)
        for slot in slots:
            input_idx = input_indices[slot["feature"], slot["level"] is not None]
            if slot["level"] is None:
                slot_mappings.append((len(self._numbers), -1))
                self._numbers.append(
                    (input_idx, slot["fill"], slot["mean"], slot["scale"])
                )
            else:
                codes = self._levels.setdefault(input_idx, {})
                code = codes.setdefault(slot["level"], len(codes))
                slot_mappings.append(
                    (numeric_count + list(self._levels).index(input_idx), code)
                )
        self._slot_columns, self._slot_codes = np.array(slot_mappings, np.intp).T

    def pack(self, nodes: pa.Table) -> list[tuple]:
        return trees.pack(nodes, self._slot_columns, self._slot_codes)

    def votes(
        self, block: pa.RecordBatch, packed_trees: list[tuple], class_count: int
    ) -> np.ndarray:
        """Sum leaf class probabilities per row, in tree order so batching never affects results."""
        vote_sums = np.zeros((len(block), class_count))
        chunks = [
            (
                self._columns(block.slice(start, _WALK_ROWS)),
                vote_sums[start : start + _WALK_ROWS],
            )
            for start in range(0, len(block), _WALK_ROWS)
        ]
        for tree in map(trees.Tree._make, packed_trees or self._stored_trees()):
            for columns, chunk_sums in chunks:
                chunk_sums += tree.shares.take(tree.leaves(columns), axis=0)
        return vote_sums

    def _columns(self, block: pa.RecordBatch) -> np.ndarray:
        """Return numeric features standardized as in `Preparation`, followed by category codes."""
        columns = np.zeros((len(self._numbers) + len(self._levels), len(block)))
        for column, (input_idx, fill_value, mean, scale) in zip(columns, self._numbers):
            if mean is not None:
                imputed = block[input_idx].fill_null(
                    np.nan if fill_value is None else fill_value
                )
                column[:] = (imputed.to_numpy() - mean) / scale
        for column, (input_idx, codes) in zip(
            columns[len(self._numbers) :], self._levels.items()
        ):
            column[:] = (
                pc.index_in(block[input_idx], pa.array(list(codes)))
                .fill_null(-1)
                .to_numpy()
            )
        return columns

    def _stored_trees(self) -> Iterator[tuple]:
        for shard_uri in self._shards:
            # Hadoop and Arrow use different URI schemes for S3.
            filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", shard_uri))
            with filesystem.open_input_file(path) as stream:
                parquet_file = pq.ParquetFile(stream)
                nodes = parquet_file.schema_arrow.empty_table()
                for batch in parquet_file.iter_batches(_READ_NODES, use_threads=False):
                    nodes = pa.concat_tables([nodes, pa.table(batch)])
                    if last_root := np.flatnonzero(nodes["node"].to_numpy() == 0)[-1]:
                        yield from self.pack(nodes[:last_root])
                    nodes = nodes[last_root:]
            if len(nodes):
                yield from self.pack(nodes)


def count_votes(
    batches: Iterable[pa.RecordBatch],
    predictors: Sequence[ForestPredictor],
    packed_forests: Mapping[int, list[tuple]],
    class_count: int,
    by_all: bool,
) -> Iterator[pa.Array]:
    """Yield per-row vote sums for all forests if `by_all`, else the one the last column indexes."""
    forests_per_row = len(predictors) if by_all else 1
    block_bytes = (
        BLOCK_BYTES if len(packed_forests) < len(predictors) else _SMALL_BLOCK_BYTES
    )
    for block in _blocks(batches, 8 * forests_per_row * class_count, block_bytes):
        vote_sums = np.zeros((len(block), forests_per_row, class_count))
        forest_ids = block.columns[-1].fill_null(-1).to_numpy()
        for forest_id in (
            range(len(predictors)) if by_all else np.unique(forest_ids[forest_ids >= 0])
        ):
            row_indices = np.flatnonzero(by_all | (forest_ids == forest_id))
            votes = predictors[forest_id].votes(
                block.take(row_indices), packed_forests.get(forest_id, []), class_count
            )
            vote_sums[row_indices, forest_id if by_all else 0] = votes
        yield trees.ndarray_to_lists(vote_sums)


def _blocks(
    batches: Iterable[pa.RecordBatch], result_bytes_per_row: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches into blocks, flushing when input plus result size reaches `block_bytes`.

    A batch is split only if its results alone exceed `BLOCK_BYTES`.
    """
    buffer = []
    buffered_bytes = 0
    max_rows = max(BLOCK_BYTES // result_bytes_per_row, 1)
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            buffer.append(batch.slice(start, max_rows))
            buffered_bytes += buffer[-1].nbytes + result_bytes_per_row * len(buffer[-1])
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
