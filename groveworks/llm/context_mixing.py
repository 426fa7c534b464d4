"""A bitwise context-mixing model for bytes, based on the PAQ compressors (Mahoney, 2005).

An *event* is a byte plus the five preceding bytes. Each bit is predicted from the byte's
higher-order bits and the previous one to five bytes, using counts stored in a single hash table.
The predictions are mixed in the logistic domain with weights selected by a gate, and a final
adaptive stage corrects the mixed logit. The result depends only on the event, so duplicate events
are evaluated once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groveworks.llm import buffers

ORDERS = (1, 2, 3, 4, 5)
CONTEXT_BYTES = max(ORDERS)
END, SPACE = b"\n "

_PRIOR_COUNT = 0.25
# A predictor's confidence is the number of these thresholds that its context count has reached.
_CONFIDENCE_THRESHOLDS = (1, 4, 32)
_CONFIDENCE_BITS = 2
_NUM_GATES = len(ORDERS) * len(_CONFIDENCE_THRESHOLDS) + 1
_MAX_LOGIT, _LOGIT_UNIT = 12, 256
_LEARNING_RATE, _STEP_EVENTS = 0.05, 256
_EVENT_BATCH_SIZE = 2048
_SLOT_BATCH_SIZE = 1 << 15

_BIT_POSITIONS = np.arange(8, dtype=np.int32)[:, None]
_NORMALIZATION_TABLE = bytes.maketrans(
    buffers.WHITESPACE, b" " * len(buffers.WHITESPACE)
).lower()


def extract_byte_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and the per-text offsets.

    Each text is normalized by lowercasing A-Z, joining its words with single spaces and appending
    `END`. An event stores the most recent context byte as its most significant byte and the
    predicted byte as its least significant, so sorting events groups them by context.
    """
    data, offsets = buffers.flatten(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    # Pad each terminator with extra END bytes to provide the initial context for the next text.
    stream = np.insert(normalized, np.repeat(offsets, CONTEXT_BYTES + 1), END)
    is_separator = (stream == SPACE) | (stream == END)
    stream = stream[1:][(stream[1:] != SPACE) | ~is_separator[:-1]]
    stream = stream[:-1][(stream[:-1] != SPACE) | (stream[1:] != END)]

    ends = np.flatnonzero(stream == END)[CONTEXT_BYTES :: CONTEXT_BYTES + 1]
    is_event = stream != END
    is_event[ends] = True
    is_event = is_event[CONTEXT_BYTES:]
    events = buffers.uint64_windows(stream)[: len(is_event)][is_event]
    events &= np.uint64((1 << 8 * CONTEXT_BYTES) - 1)
    events <<= np.uint64(8)
    events |= stream[CONTEXT_BYTES:][is_event]
    return events.view(np.int64), np.append(0, ends + 1) - CONTEXT_BYTES * np.arange(
        len(offsets)
    )


def compute_bit_slots(
    events: np.ndarray, table_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash table slot per (order, bit, event) and the bit value per (bit, event)."""
    prefixes, bits = _split_bits(events)
    contexts = np.stack(
        [events >> 8 * (CONTEXT_BYTES + 1 - n) << 3 | n for n in ORDERS]
    )
    base_slots = (buffers.mix64(contexts) >> np.uint64(64 - table_bits)).view(np.int64)
    # Keep each context's slots close together for CPU cache locality.
    return base_slots[:, None] ^ prefixes, bits


def build_logit_table(
    counts: np.ndarray, excluded_counts: tuple[int, int] = (0, 0)
) -> np.ndarray:
    """Encode each slot's counts in 16 bits: a fixed-point logit (high) and a confidence (low).

    `excluded_counts` is the number of zeros and ones to subtract from every slot first.
    """
    batches = np.array_split(counts, len(counts) // _SLOT_BATCH_SIZE + 1)
    return np.concatenate(
        [
            _encode_logits(np.maximum(batch - np.float32(excluded_counts), 0))
            for batch in batches
        ]
    )


class MixerNetwork:
    """Gated mixing weights and final logit corrections, stored as views of `parameters`."""

    def __init__(self) -> None:
        n_weights = len(ORDERS) * 8 * _NUM_GATES
        self.parameters = np.zeros(n_weights + 256 * (2 * _MAX_LOGIT + 1), np.float32)
        self.parameters[:n_weights] = 1 / len(ORDERS)
        self._n_weights = n_weights

    def learn(
        self,
        events: np.ndarray,
        event_counts: np.ndarray,
        leave_one_out_tables: np.ndarray,
    ) -> None:
        """Train online with AdaGrad, weighting each event by its count in `event_counts`.

        `leave_one_out_tables` holds two logit tables, with the count of zeros and of ones
        decremented respectively. This excludes each bit from its own prediction, avoiding target
        leakage that would make the model overconfident in rare contexts.
        """
        table_bits = leave_one_out_tables.shape[1].bit_length() - 1
        optimizers = [
            _AdaGrad(params) for params in (*self._weights, self._corrections)
        ]
        for start in range(0, len(events), _STEP_EVENTS):
            batch = slice(start, start + _STEP_EVENTS)
            slots, bits = compute_bit_slots(events[batch], table_bits)
            inputs, gate, mixed = self._mix(
                leave_one_out_tables.take(bits << table_bits | slots)
            )
            correction_indices, refined = self._refine(mixed, events[batch])
            error = (bits - _probability(mixed)) * event_counts[batch]
            for optimizer, logits in zip(optimizers, inputs):
                optimizer.step(gate, error * logits)
            optimizers[-1].step(
                correction_indices, (bits - _probability(refined)) * event_counts[batch]
            )

    def logits(self, predictions: np.ndarray, events: np.ndarray) -> np.ndarray:
        """Return the final log-odds that each bit of each event is 1."""
        return self._refine(self._mix(predictions)[2], events)[1]

    @property
    def _weights(self) -> np.ndarray:
        return self.parameters[: self._n_weights].reshape(len(ORDERS), -1)

    @property
    def _corrections(self) -> np.ndarray:
        return self.parameters[self._n_weights :]

    def _mix(
        self, predictions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input logits, the gate (from confidence and bit position) and mixed logits."""
        inputs = (predictions >> _CONFIDENCE_BITS) * np.float32(1 / _LOGIT_UNIT)
        confidence = (predictions & (1 << _CONFIDENCE_BITS) - 1).sum(
            axis=0, dtype=np.int16
        )
        gate = (8 * confidence + _BIT_POSITIONS).astype(np.int64)
        mixed = sum(
            weights.take(gate) * logits
            for weights, logits in zip(self._weights, inputs)
        )
        return inputs, gate, mixed.clip(-_MAX_LOGIT, _MAX_LOGIT)

    def _refine(
        self, mixed: np.ndarray, events: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the correction indices (from rounded logit and bit prefix) and final logits."""
        correction_indices = (mixed + np.float32(_MAX_LOGIT + 0.5)).astype(
            np.int32
        ) << 8 | _split_bits(events)[0]
        return correction_indices, mixed + self._corrections.take(correction_indices)


class ContextMixer:
    """Scores text by using `network` to mix the predictions from `build_logit_table`."""

    def __init__(self, table: np.ndarray, network: MixerNetwork) -> None:
        self._table = table
        self._table_bits = len(table).bit_length() - 1
        self._network = network

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalized length in bytes."""
        events, offsets = extract_byte_events(texts)
        dict_encoded = pc.dictionary_encode(pa.array(events))
        unique_events = dict_encoded.dictionary.to_numpy()
        batches = np.array_split(
            unique_events, len(unique_events) // _EVENT_BATCH_SIZE + 1
        )
        code_lengths = np.concatenate([self.event_bits(batch) for batch in batches])
        total_bits = np.add.reduceat(
            code_lengths[dict_encoded.indices.to_numpy()],
            offsets[:-1],
            dtype=np.float64,
        )
        return total_bits, np.diff(offsets)

    def event_bits(self, events: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each event's predicted byte."""
        slots, bits = compute_bit_slots(events, self._table_bits)
        refined = self._network.logits(self._table.take(slots), events)
        error_logits = refined * (1 - 2 * bits).astype(np.float32)
        return np.log2(1 + np.exp(error_logits)).sum(axis=0)


class _AdaGrad:
    """In-place gradient ascent with per-parameter step sizes that decay as gradients accumulate."""

    def __init__(self, params: np.ndarray) -> None:
        self._values = params
        self._squares = np.ones(len(params))

    def step(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        gradient_sum = np.bincount(
            indices.ravel(), gradients.ravel(), len(self._values)
        )
        self._squares += gradient_sum * gradient_sum
        self._values += _LEARNING_RATE * gradient_sum / np.sqrt(self._squares)


def _split_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's prefix (a sentinel 1, then the higher-order bits) and value, MSB first."""
    with_sentinel = (events & 255).astype(np.int32) | 256
    return with_sentinel >> 8 - _BIT_POSITIONS, with_sentinel >> 7 - _BIT_POSITIONS & 1


def _encode_logits(counts: np.ndarray) -> np.ndarray:
    zeros, ones = counts[..., 0], counts[..., 1]
    logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)).clip(
        -_MAX_LOGIT, _MAX_LOGIT
    )
    confidence = sum(
        (zeros + ones >= threshold).astype(np.int16)
        for threshold in _CONFIDENCE_THRESHOLDS
    )
    return (
        np.rint(logits * _LOGIT_UNIT).astype(np.int16) << _CONFIDENCE_BITS | confidence
    )


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
