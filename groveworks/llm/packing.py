"""Pack documents into training sequences in order, using minimum-cost split points.

Documents are concatenated in id order. Dynamic programming chooses the sequence boundaries that
minimize padding plus split penalties. Splitting at a document boundary has no penalty, splitting at
a sentence boundary has a small one, and truncating a sentence has a larger one.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from groveworks.llm import buffers
from groveworks.llm.encoding import BATCH_BYTES, Encoder, broadcast_encoder
from groveworks.llm.frames import select_keyed_texts

CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, with penalties measured in padding tokens.

    A sentence can be split every `truncation_step` tokens, so sentences longer than a sequence can
    still be packed.
    """

    size: int = 1024
    sentence_penalty: int = 8
    truncation_penalty: int = 32
    truncation_step: int = 16

    def __post_init__(self) -> None:
        if min(self.size, self.truncation_step) < 1:
            raise ValueError("size and truncation_step must be positive")


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    config: PackingConfig = PackingConfig(),
    eos_id: int = 0,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one `CHUNK_SCHEMA` row per document chunk.

    Each document is encoded as its token ids followed by `eos_id`, `doc_tokens` in total, so a null
    or empty text is one token. Every token belongs to exactly one chunk, and duplicate rows are
    packed separately. A chunk holds `length` token `ids`, beginning at index `start` in its document
    and at `offset` in its sequence. `ids_crc32` is the checksum of the ids as little-endian int32s.

    Sequence ids increase with document ids but are not consecutive. Splits are optimal within each
    batch of up to `batch_bytes` of text, and batching adds less than one sequence of padding per
    batch. Batch boundaries depend on how Spark partitions the ids.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in buffers.rebatch_by_bytes(batches, batch_bytes):
            chunks = _pack_group(batch, encoder.value, config, eos_id, next_sequence_id)
            next_sequence_id = chunks["sequence_id"][-1].as_py() + 1
            yield chunks

    sort_keys = ["doc_id", "variant"]
    partitioned = (
        select_keyed_texts(docs).select("doc.*", "text").repartitionByRange(*sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        pack_partition, CHUNK_SCHEMA
    )


def find_min_cost_splits(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Select minimum-cost splits from ascending `positions`, at most `max_length` apart.

    The first and last positions are always included. Total padding is `max_length` per sequence
    minus a fixed token count, so a split costs its penalty plus `max_length` plus the cost of the
    cheapest reachable predecessor. A monotonic queue keeps that predecessor at the front, so the
    algorithm runs in linear time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0] + max_length, 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position:
            queue.popleft()
        cost, _, predecessors[i] = queue[0]
        cost += max_length + penalties[i]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position + max_length, i))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[i] for i in reversed(split_indices)]


def _find_candidate_splits(
    sentence_ends: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return all positions at which a sequence may end, and the penalty for each."""
    boundaries = np.sort(np.concatenate([sentence_ends, doc_offsets]))
    step = min(config.truncation_step, config.size)
    splits_per_sentence = np.append((np.diff(boundaries) - 1) // step + 1, 1)
    relative_offsets = step * buffers.span_indices(
        np.zeros_like(boundaries), splits_per_sentence
    )
    positions = np.repeat(boundaries, splits_per_sentence) + relative_offsets
    penalties = np.where(
        relative_offsets > 0, config.truncation_penalty, config.sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_group(
    batch: pa.RecordBatch,
    encoder: Encoder,
    config: PackingConfig,
    eos_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ends_sentence = np.insert(encoder.ends_sentence[ids], offsets[1:], False)
    ids = np.insert(ids, offsets[1:], eos_id)
    offsets = offsets + np.arange(len(offsets))
    # Treat the EOS token as part of the document's last sentence.
    ends_sentence[np.maximum(offsets[1:] - 2, 0)] = False

    candidates = _find_candidate_splits(
        np.flatnonzero(ends_sentence) + 1, offsets, config
    )
    splits = np.array(find_min_cost_splits(*candidates, config.size))

    boundaries = np.union1d(splits, offsets)
    starts = boundaries[:-1]
    doc_indices = buffers.segment_ids_at(offsets, starts)
    sequence_indices = buffers.segment_ids_at(splits, starts)
    little_endian_ids = ids.astype("<i4", copy=False)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids_crc32": [
                zlib.crc32(little_endian_ids[start:end])
                for start, end in zip(starts, boundaries[1:])
            ],
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": buffers.to_list_array(ids, boundaries),
        }
    )
