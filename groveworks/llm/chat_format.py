"""Format conversations as training text with a loss mask, and parse them back into turns.

Each batch of turns is rendered without intermediate strings: segment lengths determine the offsets
into a single preallocated Arrow buffer, and markers and content are scattered to those offsets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from groveworks.llm import buffers

RECORD_SCHEMA = (
    "conv_id long, part long, piece long, n_turns long, text string, "
    "loss_spans array<struct<start:long,end:long>>"
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as `start`, role, `separator`, text, `end`.

    Loss is computed on the text of `trained_roles`. Roles and texts are escaped by doubling
    backslashes and inserting one after the first character of each marker and `reserved` string.
    The escaping is reversible and prevents content from being parsed as a control token.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or not control[0].isascii() or _ESCAPE in control:
                raise ValueError(f"{control!r} cannot be escaped")
            if first_chars & set(control[1:]):
                raise ValueError(f"a control string could begin inside {control!r}")
        if any(
            token.startswith(prefix) for token, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("one control string begins with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Return the original role and text of each turn."""
        turns = (
            turn.removeprefix(self.start) for turn in formatted.split(self.end)[:-1]
        )
        return [tuple(map(unescape, turn.split(self.separator))) for turn in turns]


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"\1", content)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
    piece_bytes: int = 4 << 20,
) -> DataFrame:
    """Format `conv_id`, `turn`, `role`, `text` rows as one `RECORD_SCHEMA` record per conversation.

    `loss_spans` holds the byte ranges of `text` that contribute to the loss. Very large
    conversations span multiple records, ordered by `part` and `piece`. A part covers
    `turns_per_part` turn numbers and is the unit of partitioning. Each part is split at turn
    boundaries into chunks of at most `piece_bytes`, numbered by `piece`.

    Rows are not deduplicated. Null roles and texts are treated as empty, null turn numbers sort
    last, ties are broken by role and text, and rows with null ids form a single conversation.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.expr(f"CAST(turn AS long) DIV {turns_per_part:d}").alias("part"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_df = normalized_df.repartition("conv_id", "part").sortWithinPartitions(
        *normalized_df.columns
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk_starts, chunk_ids in _split_into_chunks(
            batches, template, piece_bytes
        ):
            yield _render(batch, chunk_starts, chunk_ids, template)

    return sorted_df.mapInArrow(render_partition, RECORD_SCHEMA)


def compute_conversation_digests(
    records_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted records into one `DIGEST_SCHEMA` row per conversation, for auditing.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. Hashing is sequential, so a
    conversation's records are streamed through one task without loading them all into memory.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in buffers.rebatch_by_bytes(batches)
            for row in batch.to_pylist()
        )
        digests = (
            _digest_conversation(*group, template)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, DIGEST_SCHEMA)

    sorted_df = records_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "piece"
    )
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(DIGEST_SCHEMA))


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, piece_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[int], list[int]]]:
    """Yield batches of complete chunks, with each chunk's start row and index within its part."""
    marker_bytes = len((template.start + template.separator + template.end).encode())
    pending, pending_chunk_id = [], 0
    for batch in buffers.rebatch_by_bytes(batches):
        rows = pa.concat_batches([*pending, batch])
        sizes = marker_bytes + sum(
            pc.binary_length(rows[c]).to_numpy() for c in ("role", "text")
        )
        chunk_starts, chunk_ids = [], []
        for start, stop in pairwise(
            buffers.group_offsets(rows, ["conv_id", "part"]).tolist()
        ):
            chunks = buffers.slice_by_size(sizes[start:stop], piece_bytes)
            for chunk_id, chunk in enumerate(chunks, 0 if start else pending_chunk_id):
                chunk_starts.append(start + chunk.start)
                chunk_ids.append(chunk_id)
        # Buffer the last chunk because it may continue in the next batch.
        last_start = chunk_starts.pop()
        pending_chunk_id = chunk_ids.pop()
        pending = [rows[last_start:]]
        if chunk_starts:
            yield rows[:last_start], chunk_starts, chunk_ids
    if pending:
        yield pending[0], [0], [pending_chunk_id]


def _render(
    turns: pa.RecordBatch,
    chunk_starts: list[int],
    chunk_ids: list[int],
    template: ChatTemplate,
) -> pa.RecordBatch:
    role = _ColumnSegment(turns["role"], template)
    text = _ColumnSegment(turns["text"], template)
    start, separator, end = map(
        _ConstantSegment, (template.start, template.separator, template.end)
    )
    segments = (start, role, separator, text, end)

    lengths = np.column_stack(
        np.broadcast_arrays(*(segment.lengths for segment in segments))
    )
    offsets = buffers.lengths_to_offsets(lengths.ravel())
    segment_starts = offsets[:-1].reshape(lengths.shape).T
    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    # Prefill with the escape character, since segments leave gaps where escapes belong.
    output.fill(ord(_ESCAPE))
    for segment, write_offsets in zip(segments, segment_starts):
        segment.scatter(output, write_offsets)

    turn_offsets = np.array([*chunk_starts, len(turns)])
    byte_offsets = offsets[turn_offsets * len(segments)]
    loss_turns = np.flatnonzero(
        pc.is_in(turns["role"], pa.array(template.trained_roles, pa.string()))
    )
    record_starts = byte_offsets[buffers.segment_ids_at(turn_offsets, loss_turns)]
    starts = segment_starts[segments.index(text), loss_turns] - record_starts
    spans = pa.StructArray.from_arrays(
        [starts, starts + text.lengths[loss_turns]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(chunk_starts),
            "part": turns["part"].take(chunk_starts),
            "piece": chunk_ids,
            "n_turns": np.diff(turn_offsets),
            "text": buffers.to_binary_array(output, byte_offsets).cast(pa.string()),
            "loss_spans": buffers.to_list_array(
                spans, np.searchsorted(loss_turns, turn_offsets)
            ),
        }
    )


class _ConstantSegment:
    """A segment that is the same in every turn."""

    def __init__(self, marker: str) -> None:
        self._data = np.frombuffer(marker.encode(), np.uint8)
        self.lengths = len(self._data)

    def scatter(self, output: np.ndarray, write_offsets: np.ndarray) -> None:
        output[write_offsets[:, None] + np.arange(self.lengths)] = self._data


class _ColumnSegment:
    """A segment read from a column, with gaps left for escape characters."""

    def __init__(self, values: pa.Array, template: ChatTemplate) -> None:
        self._data, self._offsets = buffers.flatten(values)
        needs_escape = self._data == ord(_ESCAPE)
        for control in template.controls:
            needs_escape[self._find(control.encode()) + 1] = True
        self._escapes_before = buffers.lengths_to_offsets(needs_escape)
        self._escaped_offsets = self._offsets + self._escapes_before[self._offsets]
        self.lengths = np.diff(self._escaped_offsets)

    def scatter(self, output: np.ndarray, write_offsets: np.ndarray) -> None:
        shifts = np.repeat(
            write_offsets - self._escaped_offsets[:-1], np.diff(self._offsets)
        )
        output[np.arange(len(self._data)) + self._escapes_before[1:] + shifts] = (
            self._data
        )

    def _find(self, control: bytes) -> np.ndarray:
        """Return the start offsets of `control`, excluding matches that cross a value boundary."""
        starts = np.flatnonzero(self._data == control[0])
        starts = starts[
            starts + len(control)
            <= self._offsets[buffers.segment_ids_at(self._offsets, starts) + 1]
        ]
        for i, byte in enumerate(control):
            starts = starts[self._data[starts + i] == byte]
        return starts


def _digest_conversation(
    conv_id: int | None, records: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for record in records:
        formatted_chars += len(record["text"])
        for role, text in template.parse(record["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        data = record["text"].encode()
        for span in record["loss_spans"]:
            loss_text = unescape(data[span["start"] : span["end"]].decode())
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_SCHEMA.names, values))
