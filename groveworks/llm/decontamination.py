"""Find documents that contain an exact or approximate match of a benchmark item."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.llm import buffers
from groveworks.llm.cgk import ItemIndex, MatchTolerance
from groveworks.llm.frames import (
    DOC_KEY_TYPE,
    broadcast_with_code,
    join_on_document_key,
    select_keyed_texts,
    unpack_row,
    text_or_empty,
)
from groveworks.session import checkpoint

# The index for this much benchmark text uses about 50 MB.
BLOCK_BYTES = 4 << 20

_MATCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, item_id long, item_words long, distance long, end_word long"
)
_LETTERS = buffers.byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
# Non-ASCII whitespace and punctuation: the Latin-1, general, CJK and full-width ranges.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Split these unspaced scripts by character, or an item would merge with adjacent text as one word.
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}"
    r"\p{Myanmar}\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Javanese}\p{Balinese}]"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each pair of input row and matching benchmark item (`item_id`, `text`).

    Words are case-insensitive runs of letters and digits, and `item_words` is the item's word
    count. `distance` is the exact word-level edit distance between the item and the closest passage
    found, which ends at word `end_word` (exclusive) of the document. Null or empty texts and items
    never match, and benchmark rows are deduplicated.

    In scripts without spaces, such as Chinese or Thai, each character is a word. Items with fewer
    than `tolerance.min_words` words require an exact match, and are reported even if very common.

    Document texts are never shuffled. The benchmark is split by size into blocks of about
    `block_bytes`, which are indexed and broadcast one at a time. Each block requires one scan of
    the documents.
    """
    matches_df = _find_matches(docs_df, benchmark_df, tolerance, block_bytes)
    return matches_df.select("doc.doc_id", *matches_df.columns[1:])


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows matched by `find_contamination` and return the rest unchanged."""
    matches_df = _find_matches(docs_df, benchmark_df, tolerance, block_bytes)
    return unpack_row(
        join_on_document_key(docs_df, matches_df.select("doc"), "left_anti")
    )


def _find_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance,
    block_bytes: int,
) -> DataFrame:
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = (
        items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (items_df.filter(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (_scan_for_items(docs_df, block, tolerance) for block in blocks),
    )


def _scan_for_items(
    docs_df: DataFrame, items: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    word_hashes, offsets = _words(items["text"].combine_chunks())
    item_metadata = pa.record_batch(
        {"id": items["item_id"].combine_chunks(), "words": np.diff(offsets)}
    )
    index_broadcast = broadcast_with_code(
        docs_df.sparkSession,
        (ItemIndex(word_hashes, offsets, tolerance), item_metadata),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, metadata = index_broadcast.value
        for batch in buffers.rebatch_by_bytes(batches):
            if matches := list(index.search(*_words(batch["text"]))):
                row_indices, item_indices, distances, end_words = map(
                    pa.array, zip(*matches)
                )
                yield pa.record_batch(
                    [
                        batch["doc"].take(row_indices),
                        *metadata.take(item_indices).columns,
                        distances,
                        end_words,
                    ],
                    ["doc", "item_id", "item_words", "distance", "end_word"],
                )

    try:
        return checkpoint(
            select_keyed_texts(docs_df).mapInArrow(search_partition, _MATCH_SCHEMA)
        )
    finally:
        index_broadcast.destroy()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all normalized words and the per-text offsets."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    normalized = pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION, " ")
    data, offsets = buffers.flatten(
        pc.replace_substring_regex(normalized, _UNSPACED_LETTER, r" \0 ")
    )
    starts, lengths, word_offsets = buffers.word_spans(data, offsets, _LETTERS)
    return buffers.span_hashes(data, starts, lengths), word_offsets
