"""Exact substring deduplication: remove every long substring that occurs more than once.

The suffix index returns the anchors that share a prefix. If an anchor's entire context is also
duplicated, based on its 64-bit digest within the prefix group, the whole context is removed. The
remaining contexts lie at the boundaries of duplicates, and are fetched and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.llm import buffers
from groveworks.llm.frames import DOC_KEY_TYPE, select_keyed_texts, with_group_totals
from groveworks.llm.suffix_index import SuffixIndex
from groveworks.llm.suffixes import AnchorConfig, find_repeated_spans
from groveworks.session import checkpoint, configure_shared_dir
from groveworks.sources import files

# Maximum number of distinct contexts per prefix to sort in a single task (about 100 MB).
MAX_PREFIX_GROUP_SIZE = 1 << 16

_SPAN_SCHEMA = f"doc {DOC_KEY_TYPE}, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start:long,end:long>>, kept binary"
)


def deduplicate_substrings(
    docs: DataFrame,
    anchor_config: AnchorConfig = AnchorConfig(),
    batches: int = 4,
    max_group_size: int = MAX_PREFIX_GROUP_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes per row.

    Texts are treated as UTF-8 bytes, and nulls as empty. A byte is removed if it is part of a
    substring of length `anchor_config.min_bytes` that also occurs elsewhere, in the same row or
    another. All occurrences are removed, including the first, and duplicate rows match each other.
    Spans are maximal byte ranges; they may split a multi-byte character, so `kept` is binary.

    Rows are added to a temporary index in the given number of `batches`. For a persistent index
    with incremental updates, use `SuffixIndex` with `deduplicate_indexed_substrings`.
    """
    spark = docs.sparkSession
    batch_col = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(batches))
    with files.scratch(spark, configure_shared_dir(spark), "suffix-index") as index_dir:
        index = SuffixIndex(spark, index_dir, anchor_config)
        for batch_id in range(batches):
            index.add(str(batch_id), docs.filter(batch_col == batch_id))
        return deduplicate_indexed_substrings(docs, index, max_group_size)


def deduplicate_indexed_substrings(
    docs: DataFrame, index: SuffixIndex, max_group_size: int = MAX_PREFIX_GROUP_SIZE
) -> DataFrame:
    """Like `deduplicate_substrings`, using an existing `index`. `docs` must be all indexed rows.

    A prefix with more than `max_group_size` distinct contexts is a hot key, too large for one task.
    Its sliding windows are counted in a distributed aggregation instead, with the same result.
    """
    texts = select_keyed_texts(docs)
    matches = index.matches()
    position = F.struct("doc", "start", "length", "offset")
    contexts = matches.groupBy("family", "digest").agg(
        (F.count("*") == 1).alias("is_single"), F.min(position).alias("place")
    )
    contexts = checkpoint(contexts.select("family", "is_single", "place.*"))
    aggs = {"size": (F.sum, F.lit(1)), "is_open": (F.max, F.col("is_single"))}
    boundaries = with_group_totals(
        contexts, ["family"], ["doc", "start"], **aggs
    ).filter("is_open")
    boundaries = checkpoint(boundaries)

    is_hot = F.col("size") > max_group_size
    cold_spans = _find_spans_by_sorting(
        _with_context_bytes(boundaries.filter(~is_hot), texts), index.anchoring
    )
    hot_spans = _find_spans_by_counting(
        _with_context_bytes(boundaries.filter(is_hot), texts), index.anchoring
    )
    full_context_spans = checkpoint(
        _drop_singleton_contexts(matches, contexts.filter("is_single"))
    )
    spans = F.collect_set(F.struct("start", "end")).alias("spans")
    spans_by_doc = (
        full_context_spans.union(cold_spans).union(hot_spans).groupBy("doc").agg(spans)
    )
    return texts.join(spans_by_doc, "doc", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _drop_singleton_contexts(matches: DataFrame, singletons: DataFrame) -> DataFrame:
    """Return the spans of contexts that occur more than once. Joining on position avoids skew."""
    duplicates = matches.join(singletons, ["doc", "start"], "left_anti")
    return duplicates.selectExpr("doc", "start", "start + length AS end")


def _with_context_bytes(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.rebatch_by_bytes(batches):
            data, text_offsets = buffers.flatten(batch["text"])
            row_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()
            prefix_hash, start, length, offset = batch["wanted"].flatten().flatten()
            values = data[
                buffers.span_indices(
                    text_offsets[row_idx] + start.to_numpy(), length.to_numpy()
                )
            ]
            context = buffers.to_binary_array(
                values, buffers.lengths_to_offsets(length.to_numpy())
            )
            yield pa.record_batch(
                [
                    prefix_hash,
                    batch["doc"].take(row_idx),
                    start,
                    offset,
                    context.cast(pa.binary()),
                ],
                ["family", "doc", "start", "offset", "context"],
            )

    positions = F.collect_list(F.struct("family", "start", "length", "offset")).alias(
        "wanted"
    )
    schema = f"family long, doc {DOC_KEY_TYPE}, start long, offset int, context binary"
    source_docs = texts.join(
        contexts.groupBy("doc").agg(positions), "doc"
    ).dropDuplicates(["doc"])
    return source_docs.mapInArrow(extract_contexts, schema)


def _find_spans_by_sorting(
    contexts: DataFrame, anchor_config: AnchorConfig
) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.rebatch_by_group(batches, "family"):
            begin, end = find_repeated_spans(
                batch["context"], batch["offset"].to_numpy(), anchor_config
            )
            context_start = batch["start"].to_numpy()
            spans = {
                "doc": batch["doc"],
                "start": context_start + begin,
                "end": context_start + end,
            }
            yield pa.record_batch(spans).filter(begin < end)

    return (
        contexts.repartition("family")
        .sortWithinPartitions("family")
        .mapInArrow(find_spans, _SPAN_SCHEMA)
    )


def _find_spans_by_counting(
    contexts: DataFrame, anchor_config: AnchorConfig
) -> DataFrame:
    window_size = anchor_config.min_bytes
    window_offsets = F.explode(F.sequence(F.lit(0), F.length("context") - window_size))
    windows = contexts.withColumn("skip", window_offsets).select(
        "doc",
        (F.col("start") + F.col("skip")).alias("start"),
        F.unhex(F.md5(F.substring("context", F.col("skip") + 1, window_size))).alias(
            "window"
        ),
    )
    window_counts = with_group_totals(
        windows, ["window"], ["doc", "start"], places=(F.sum, F.lit(1))
    )
    return window_counts.filter("places > 1").selectExpr(
        "doc", "start", f"start + {window_size:d} AS end"
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in buffers.rebatch_by_bytes(batches):
        data, offsets = buffers.flatten(batch["text"])
        row_idx, start, end = _merge_spans(batch["spans"], offsets)
        # Kept and removed segments alternate, starting and ending with a kept segment.
        boundaries = np.concatenate(
            [[0], np.column_stack([start, end]).ravel(), [len(data)]]
        )
        is_kept = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        removed_cumsum = buffers.lengths_to_offsets(end - start)[span_offsets]
        relative_bounds = [start - offsets[row_idx], end - offsets[row_idx]]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": pc.struct_field(batch["doc"], "doc_id"),
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed_cumsum),
                "spans": buffers.to_list_array(spans, span_offsets),
                "kept": buffers.to_binary_array(
                    data[is_kept], offsets - removed_cumsum
                ).cast(pa.binary()),
            }
        )


def _merge_spans(spans: pa.ListArray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per text; return row indices and batch byte ranges."""
    row_idx = pc.list_parent_indices(spans).to_numpy()
    # Adding the row index inserts a gap between texts, so spans never merge across rows.
    start, end = (
        field.to_numpy() + offsets[row_idx] + row_idx
        for field in spans.flatten().flatten()
    )
    start, end = np.sort(start), np.sort(end)
    is_new_span = np.ones(len(row_idx) + 1, np.bool_)
    is_new_span[1:-1] = start[1:] > end[:-1]
    row_idx = row_idx[is_new_span[:-1]]
    return row_idx, start[is_new_span[:-1]] - row_idx, end[is_new_span[1:]] - row_idx
