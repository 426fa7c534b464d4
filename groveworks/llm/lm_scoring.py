"""Score texts with a context-mixing model trained on the corpus with Spark.

Counts cover the full training set: tasks count byte events locally, Spark aggregates the counts,
and the totals are partitioned into slices of the model's table. The mixing weights are also trained
on all events, by parameter averaging: each learner makes one online pass over a shard, and Spark
averages the results. Weights are frozen for scoring, so scores depend on neither row order nor
held-out text.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.llm import buffers
from groveworks.llm.context_mixing import (
    CONTEXT_BYTES,
    ORDERS,
    ContextMixer,
    MixerNetwork,
    compute_bit_slots,
    extract_byte_events,
    build_logit_table,
)
from groveworks.llm.frames import broadcast_with_code
from groveworks.llm.word_model import MAX_BROADCAST_WORDS, UnigramModel
from groveworks.session import checkpoint

log = logging.getLogger(__name__)

_SLICE_BITS = 8
_LEAST_SIZED_BITS, _MOST_BITS = 23, 28
_SLOTS_PER_CONTEXT = 3
_SLOT_BATCH_SIZE = 1 << 22
_EVENT_BATCH_SIZE = 1 << 14
# Larger batches have fewer distinct events per byte.
_SCORING_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the context-mixing model.

    The table is sized to at least three slots per distinct bit context in the training data. A
    broadcast uses at most four bytes per slot, so `max_table_bits` caps its size (1 GB by default).
    A warning is logged if the cap leaves the table undersized. Set `table_bits` for a fixed size.

    One learner is used per `learner_events` distinct events, which bounds task memory without
    dropping any events. `broadcast_words` caps the broadcast vocabulary of the unigram baseline.
    """

    table_bits: int | None = None
    learner_events: int = 1 << 18
    broadcast_words: int = MAX_BROADCAST_WORDS
    max_table_bits: int = _MOST_BITS

    def __post_init__(self) -> None:
        if not _SLICE_BITS <= self.max_table_bits <= _MOST_BITS:
            raise ValueError(
                f"max_table_bits must be between {_SLICE_BITS} and {_MOST_BITS}"
            )
        if self.table_bits not in (None, *range(_SLICE_BITS, self.max_table_bits + 1)):
            raise ValueError(
                f"table_bits must be between {_SLICE_BITS} and {self.max_table_bits}"
            )
        if self.learner_events < 1:
            raise ValueError("learner_events must be positive")

    def bits_for(self, n_contexts: int) -> int:
        """Return log2 of the table size for `n_contexts` distinct bit contexts."""
        required_bits = (_SLOTS_PER_CONTEXT * n_contexts).bit_length()
        bits = min(max(required_bits, _LEAST_SIZED_BITS), self.max_table_bits)
        level = logging.WARNING if required_bits > bits else logging.INFO
        log.log(
            level,
            "%d contexts need 2**%d slots and get 2**%d",
            n_contexts,
            required_bits,
            bits,
        )
        return bits


def is_holdout_id() -> Column:
    """Return whether the CRC-32 of `doc_id`, cast to a string, is divisible by ten."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row.

    A text is modelled as its words, with A-Z lowercased, followed by an end marker; a null or empty
    text is just the marker. `score` is the log10 probability under the context-mixing model, and
    `bits_per_byte` is the corresponding code length per byte. `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` and `base_score` come from the unigram baseline.

    Rows where `held_out` is null are used for training, and duplicate rows are each counted. With
    no training data, every byte costs eight bits.
    """
    df = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    train_docs = df.filter(~F.col("held_out"))
    unigram_model = UnigramModel(train_docs, config.broadcast_words)
    mixer = broadcast_with_code(docs.sparkSession, fit_mixer(train_docs, config))

    @F.arrow_udf("score double, bits_per_byte double")
    def score_texts(texts: pa.Array) -> pa.Array:
        results = [
            mixer.value.bits(texts[s])
            for s in buffers.slice_by_bytes(texts, _SCORING_BATCH_BYTES)
        ]
        bits, n_bytes = map(np.concatenate, zip(*results))
        columns = [-math.log10(2) * bits, bits / n_bytes]
        return pa.StructArray.from_arrays(columns, ["score", "bits_per_byte"])

    scored_docs = df.withColumns(
        {"mixed": score_texts("text"), "part": unigram_model.common_part("text")}
    )
    return unigram_model.complete(scored_docs.drop("text"), "part").select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "mixed.*"),
    )


def fit_mixer(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ContextMixer:
    """Count bit frequencies per context across all texts, then train the mixing weights."""
    events = checkpoint(count_events(docs))
    table_bits = config.table_bits or config.bits_for(count_contexts(events))
    logits = np.zeros(1 << table_bits, np.int16)
    leave_one_out_logits = np.zeros((2, 1 << table_bits), np.int16)
    for slots, counts in _collect_slice_counts(events, table_bits):
        logits[slots] = build_logit_table(counts)
        leave_one_out_logits[:, slots] = [
            build_logit_table(counts, excluded) for excluded in ((1, 0), (0, 1))
        ]
    return ContextMixer(
        logits, _train_network(events, leave_one_out_logits, config.learner_events)
    )


def count_events(docs: DataFrame) -> DataFrame:
    """Return each distinct byte `event` in the texts with its occurrence count `n`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = buffers.rebatch_by_bytes(batches, _SCORING_BATCH_BYTES)
        return buffers.partial_counts(
            (extract_byte_events(batch["text"])[0] for batch in rebatched), "event"
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "event long, n long"
    )
    return partial_counts.groupBy("event").agg(F.sum("n").alias("n"))


def count_contexts(events: DataFrame) -> int:
    """Estimate the number of distinct bit contexts across all orders, with 2% standard error."""
    context_hashes = (
        F.xxhash64(F.shiftright("event", 8 * (CONTEXT_BYTES + 1 - n)), F.lit(n))
        for n in ORDERS
    )
    bit_prefixes = (
        F.shiftright(F.col("event") % 256 + 256, 8 - bit) for bit in range(8)
    )
    contexts = events.select(
        "event", F.explode(F.array(*context_hashes)).alias("context")
    )
    bit_contexts = contexts.select(
        "context", F.explode(F.array(*bit_prefixes)).alias("above")
    )
    return bit_contexts.agg(
        F.approx_count_distinct(F.xxhash64("context", "above"), 0.02)
    ).first()[0]


def count_bits(events: DataFrame, table_bits: int) -> np.ndarray:
    """Return the counts of zero and one bits for each of the 2**`table_bits` slots."""
    table = np.zeros((1 << table_bits, 2), np.float32)
    for slots, counts in _collect_slice_counts(events, table_bits):
        table[slots] = counts
    return table


def _collect_slice_counts(
    events: DataFrame, table_bits: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each non-empty table slice and its bit counts, collected to the driver in batches."""
    slice_width = 2 << table_bits - _SLICE_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _EVENT_BATCH_SIZE):
                yield _count_by_slice(
                    batch[start : start + _EVENT_BATCH_SIZE], table_bits, slice_width
                )

    def sum_slice_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(slice_width)
        for batch in batches:
            totals += np.bincount(
                batch["cells"].flatten(), batch["counts"].flatten(), slice_width
            )
        packed = buffers.rows_to_binary(totals.astype(np.float32)[None])
        yield pa.record_batch({"slice": pa.array(key), "totals": packed})

    # Co-locate events with the same context, since they mostly map to the same slots.
    sorted_events = events.repartitionByRange("event").sortWithinPartitions("event")
    partial_counts = sorted_events.mapInArrow(
        count_partition, "slice long, cells array<int>, counts array<long>"
    )
    slices = partial_counts.groupBy("slice").applyInArrow(
        sum_slice_counts, "slice long, totals binary"
    )

    checkpointed = checkpoint(slices)
    n_batches = math.ceil((1 << table_bits) / _SLOT_BATCH_SIZE)
    for batch_id in range(n_batches):
        for slice_id, totals in zip(
            *checkpointed.filter(F.col("slice") % n_batches == batch_id)
            .toArrow()
            .columns
        ):
            counts = np.frombuffer(totals.as_buffer(), np.float32).reshape(-1, 2)
            start = slice_id.as_py() * len(counts)
            yield slice(start, start + len(counts)), counts


def _count_by_slice(
    events: pa.RecordBatch, table_bits: int, slice_width: int
) -> pa.RecordBatch:
    """Aggregate event counts by table cell (slot and bit), returning one row per slice."""
    slots, bits = compute_bit_slots(events["event"].to_numpy(), table_bits)
    weights = np.broadcast_to(events["n"].to_numpy(), slots.shape)
    cells, counts = buffers.sum_by_value((2 * slots + bits).ravel(), weights.ravel())
    slice_ids, cells = np.divmod(cells, slice_width)
    slice_offsets = buffers.run_offsets(slice_ids)
    return pa.record_batch(
        {
            "slice": slice_ids[slice_offsets[:-1]],
            "cells": buffers.to_list_array(cells.astype(np.int32), slice_offsets),
            "counts": buffers.to_list_array(counts, slice_offsets),
        }
    )


def _train_network(
    events: DataFrame, leave_one_out_logits: np.ndarray, events_per_shard: int
) -> MixerNetwork:
    """Train one network per shard and average their parameters. Shard and order events by hash."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_network = MixerNetwork()
        local_network.learn(
            shard["event"].to_numpy(), shard["n"].to_numpy(), broadcast_logits.value
        )
        return pa.table(
            {
                "place": np.arange(len(local_network.parameters)),
                "value": local_network.parameters,
            }
        )

    shard_id = F.pmod("turn", F.lit(events.count() // events_per_shard + 1))
    sharded_events = events.withColumn("turn", F.xxhash64("event")).withColumn(
        "learner", shard_id
    )
    broadcast_logits = events.sparkSession.sparkContext.broadcast(leave_one_out_logits)
    try:
        shard_params = sharded_events.groupBy("learner").applyInArrow(
            train_shard, "place long, value float"
        )
        mean_params = (
            shard_params.groupBy("place").agg(F.avg("value").alias("value")).toArrow()
        )
    finally:
        broadcast_logits.destroy()
    network = MixerNetwork()
    network.parameters[mean_params["place"].to_numpy()] = mean_params[
        "value"
    ].to_numpy()
    return network
