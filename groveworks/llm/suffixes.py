"""Build a sparse suffix array over texts and find exact repeats around the sampled suffixes.

The *anchor* of a window of `min_bytes` bytes is its minimizer: the suffix whose first
`prefix_bytes` have the smallest hash. Identical windows have their anchors at the same offset, so
indexing only the anchors finds every repeated window. An anchor's *context* is the span covered by
the consecutive windows that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from groveworks.llm import buffers

_BLOCK_BITS = 16
_POSITION_MASK = np.uint64((1 << _BLOCK_BITS + 1) - 1)


@dataclass(frozen=True)
class AnchorConfig:
    """The minimum repeat length and the prefix length used to sort suffixes.

    About one byte in (min_bytes - prefix_bytes) / 2 is an anchor. The prefix length never affects
    results.
    """

    min_bytes: int = 200
    prefix_bytes: int = 32

    def __post_init__(self) -> None:
        if (
            self.prefix_bytes % 8
            or not 0 < self.prefix_bytes <= self.min_bytes < 1 << _BLOCK_BITS
        ):
            raise ValueError(
                "prefix_bytes must be a multiple of 8 and at most min_bytes"
            )

    @property
    def reach(self) -> int:
        """The maximum byte offset of an anchor within its window."""
        return self.min_bytes - self.prefix_bytes


def build_sparse_suffix_array(
    docs: pa.RecordBatch, config: AnchorConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors, if any, of a batch of `doc` and `text`, sorted by `prefix`.

    Each anchor is `offset` bytes into its context, which has a `start` in the text, a `length` and
    a `digest`. `copies` holds the count on the first row of each prefix and 0 on the others.
    """
    parts = [
        part
        for batch in buffers.rebatch_by_bytes([docs])
        for part in _find_anchors(batch, config)
    ]
    if parts:
        suffix_array = pa.concat_batches(parts).sort_by("prefix")
        run_ends = pc.run_end_encode(suffix_array["prefix"]).run_ends.to_numpy()
        run_lengths = np.diff(run_ends, prepend=0)
        copies = np.zeros(len(suffix_array), np.int64)
        copies[run_ends - run_lengths] = run_lengths
        yield suffix_array.append_column("copies", pa.array(copies))


def find_repeated_spans(
    contexts: pa.Array, offsets: np.ndarray, config: AnchorConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the begin and end of each context's span of windows that occur in another context.

    Sorts both the suffixes after the anchors and the reversed prefixes before them. Two windows
    are equal if their anchors share a deep enough longest common prefix (LCP) interval in both
    arrays. A context with no repeated window gets `end < begin`.
    """
    width = config.min_bytes
    max_offset = config.reach
    n = len(contexts)
    data, bounds = buffers.flatten(contexts)
    padded = np.pad(data, width)
    anchors = bounds[:-1] + offsets + width
    bytes_after = np.diff(bounds) - offsets
    forward = _SortedRows(sliding_window_view(padded, width)[anchors])
    backward = _SortedRows(sliding_window_view(padded, width)[anchors - width, ::-1])

    begin = np.diff(bounds)
    end = np.zeros(n, np.int64)
    for shift in range(max_offset + 1):
        rows = np.flatnonzero((offsets >= shift) & (bytes_after >= width - shift))
        group_ids = backward.intervals(rows, shift) * n + forward.intervals(
            rows, width - shift
        )
        group_ids, rows = np.divmod(np.sort(group_ids * n + rows), n)
        group_sizes = np.diff(buffers.run_offsets(group_ids))
        rows = rows[np.repeat(group_sizes > 1, group_sizes)]
        begin[rows] = offsets[rows] - shift
        end[rows] = np.maximum(end[rows], begin[rows] + width)
    return begin, end


class _SortedRows:
    """The lexicographic ranks and LCP array of the rows of a byte matrix."""

    def __init__(self, rows: np.ndarray) -> None:
        order = pc.sort_indices(buffers.rows_to_binary(rows)).to_numpy()
        self._ranks = np.empty(len(rows), np.int64)
        self._ranks[order] = np.arange(len(rows))
        mismatches = rows[order[1:]] != rows[order[:-1]]
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
        )

    def intervals(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Return LCP interval ids, equal exactly when rows share their first `depth` bytes."""
        return buffers.lengths_to_offsets(self._common < depth)[self._ranks[rows]]


def _find_anchors(
    docs: pa.RecordBatch, config: AnchorConfig
) -> Iterator[pa.RecordBatch]:
    """Yield anchors in text order, processing windows in blocks to bound memory on long texts."""
    data, bounds = buffers.flatten(docs["text"])
    width = config.min_bytes
    block_size = 1 << _BLOCK_BITS
    for block_start in range(0, len(data) - width + 1, block_size):
        block = data[block_start : block_start + block_size + width - 1]
        minimizers = _find_minimizers(block, config)
        # Find runs of windows that share an anchor and clip them to the anchor's document.
        runs = buffers.run_offsets(minimizers)
        anchor = minimizers[runs[:-1]]
        row = buffers.segment_ids_at(bounds, block_start + anchor)
        start = np.maximum(runs[:-1], bounds[row] - block_start)
        length = np.minimum(runs[1:] + width - 1, bounds[row + 1] - block_start) - start
        valid = length >= width
        if valid.any():
            anchor = anchor[valid]
            row = row[valid]
            start = start[valid]
            length = length[valid]
            prefixes = sliding_window_view(block, config.prefix_bytes)[anchor]
            yield pa.record_batch(
                {
                    "prefix": buffers.rows_to_binary(prefixes),
                    "digest": buffers.span_hashes(block, start, length).view(np.int64),
                    "doc": docs["doc"].take(row),
                    "start": block_start + start - bounds[row],
                    "length": length.astype(np.int32),
                    "offset": (anchor - start).astype(np.int32),
                }
            )


def _find_minimizers(data: np.ndarray, config: AnchorConfig) -> np.ndarray:
    """Return the position of each window's minimizer, choosing the leftmost on ties."""
    words = buffers.uint64_windows(data).copy()
    count = len(data) - config.prefix_bytes + 1
    keys = np.zeros(count, np.uint64)
    for offset in range(0, config.prefix_bytes, 8):
        keys += words[offset : offset + count]
        keys *= buffers.GOLDEN_GAMMA
    keys &= ~_POSITION_MASK
    keys |= np.arange(count, dtype=np.uint64)
    window_size = 1
    while window_size <= config.reach:
        step = min(window_size, config.reach + 1 - window_size)
        keys = np.minimum(keys[:-step], keys[step:])
        window_size += step
    return (keys & _POSITION_MASK).view(np.int64)
