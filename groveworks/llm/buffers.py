"""Vectorized access to the bytes, words and n-grams of an Arrow text column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a batch to fit in the CPU cache.
BATCH_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for `in_byte_class` that matches the given byte values."""
    accepted = set(byte_values)
    return bytes(value in accepted for value in range(256))


NON_WHITESPACE = byte_class(set(range(256)) - set(WHITESPACE))


def in_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Return the raw bytes of each matrix row as a binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return to_binary_array(matrix.ravel().view(np.uint8), offsets).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start .. start + length - 1` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, np.bool_)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`, or holding one oversized element."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(segment_ids_at(offsets, offsets[start] + max_size)))
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets that delimit runs of rows with equal keys, using null-safe equality."""
    codes = (
        pc.dictionary_encode(batch[key], "encode").indices.to_numpy() for key in keys
    )
    return np.unique(np.concatenate([run_offsets(code) for code in codes]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans two batches. Each group must fit in memory."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(combined, [key])[-2]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def word_spans(
    data: np.ndarray, offsets: np.ndarray, word_class: bytes = NON_WHITESPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of `word_class` bytes, and per-text run offsets."""
    in_word = in_byte_class(data, word_class)
    continues_word = np.zeros(len(data) + 1, np.bool_)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, deterministic across tasks."""
    blocks = uint64_windows(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
        return mix64((blocks[positions] << excess_bits) + remaining * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * span_indices(np.ones_like(extra_blocks), extra_blocks)
    span_ids = np.repeat(long_spans, extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
    )
    return hashes


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of every word n-gram that does not cross a text boundary."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for shift in range(1, n):
        hashes = extend_hashes(hashes, word_hashes[shift : shift + count])
    starts = span_indices(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))
    return starts, hashes[starts]


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def partial_counts(
    arrays: Iterable[np.ndarray], value_col: str, max_values: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Yield per-task counts as `value_col` and `n`, flushing at `max_values` distinct values."""
    values = counts = np.empty(0, np.int64)
    for array in arrays:
        batch_counts = np.unique(array, return_counts=True)
        values, counts = sum_by_value(
            *map(np.concatenate, zip((values, counts), batch_counts))
        )
        if len(values) >= max_values:
            yield pa.record_batch({value_col: values, "n": counts})
            values = counts = np.empty(0, np.int64)
    yield pa.record_batch({value_col: values, "n": counts})


def sum_by_value(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and their total weights. Fastest on a few presorted runs."""
    order = np.argsort(values, kind="stable")
    run_starts = run_offsets(values[order])[:-1]
    return values[order[run_starts]], np.add.reduceat(weights[order], run_starts)
