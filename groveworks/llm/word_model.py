"""A smoothed unigram model over the full vocabulary, as a baseline for language-model scores.

The most frequent words are broadcast, up to a fixed limit. The rest are looked up with a join, and
are too rare to cause skew. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.llm import buffers
from groveworks.session import checkpoint

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 1 << 20

_END_TOKEN = 0


class UnigramModel:
    """Token counts from `train_df`: ASCII-lowercased words plus one end token per text."""

    def __init__(
        self, train_df: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> None:
        partial_counts = train_df.select("text").mapInArrow(
            _count_tokens, "token long, n long"
        )
        counts = checkpoint(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
        bit_length = F.length(F.bin("n"))
        buckets = counts.groupBy(bit_length).agg(F.count("*"), F.sum("n")).collect()
        self.n_distinct = 0
        self.n_tokens = 0
        min_bits = 64
        for bits, distinct, total in sorted(buckets, reverse=True):
            self.n_distinct, self.n_tokens = (
                self.n_distinct + distinct,
                self.n_tokens + total,
            )
            min_bits = bits if self.n_distinct <= broadcast_words else min_bits

        common = counts.where(bit_length >= min_bits).toArrow()
        log_counts = pd.Series(
            np.log10(common["n"].to_numpy() + SMOOTHING), common["token"].to_numpy()
        )
        self._common = train_df.sparkSession.sparkContext.broadcast(log_counts)
        self._rare = counts.where(bit_length < min_bits)

    def common_part(self, text: Column | str) -> Column:
        """Return a partial score from the broadcast words, plus the tokens left for `complete`."""
        common = self._common

        @F.arrow_udf("n_tokens long, log_counts double, others array<long>")
        def look_up(texts: pa.Array) -> pa.Array:
            parts = [
                _look_up(texts[rows], common.value)
                for rows in buffers.slice_by_bytes(texts)
            ]
            return pa.concat_arrays(parts)

        return look_up(text)

    def complete(self, df: DataFrame, partial_col: str) -> DataFrame:
        """Replace a `common_part` column with `n_tokens`, `n_known` and the log10 `base_score`."""
        with_row_id = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        other_tokens = with_row_id.select(
            "_row", F.explode(f"{partial_col}.others").alias("token")
        )
        rare_stats = (
            other_tokens.join(self._rare, "token")
            .groupBy("_row")
            .agg(
                F.count("*").alias("_n"),
                F.sum(F.log10(F.col("n") + SMOOTHING)).alias("_logs"),
            )
        )
        n_tokens = F.col(f"{partial_col}.n_tokens")
        n_unknown = F.size(f"{partial_col}.others") - F.coalesce("_n", F.lit(0))
        log_counts = F.col(f"{partial_col}.log_counts") + F.coalesce(
            "_logs", F.lit(0.0)
        )
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        score = log_counts + n_unknown * math.log10(SMOOTHING) - n_tokens * log_total
        return with_row_id.join(rare_stats, "_row", "left").select(
            *(name for name in df.columns if name != partial_col),
            n_tokens,
            (n_tokens - n_unknown).alias("n_known"),
            score.alias("base_score"),
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = buffers.flatten(texts)
    starts, lengths, word_offsets = buffers.word_spans(data, offsets)
    hashes = buffers.span_hashes(buffers.ascii_lower(data), starts, lengths).view(
        np.int64
    )
    return np.insert(hashes, word_offsets[1:], _END_TOKEN), word_offsets + np.arange(
        len(offsets)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (
        _tokenize(batch["text"])[0] for batch in buffers.rebatch_by_bytes(batches)
    )
    return buffers.partial_counts(tokens, "token")


def _look_up(texts: pa.Array, common_log_counts: pd.Series) -> pa.StructArray:
    tokens, offsets = _tokenize(texts)
    indices = common_log_counts.index.get_indexer(tokens)
    is_common = indices >= 0
    log_counts = np.zeros(len(tokens))
    log_counts[is_common] = common_log_counts.to_numpy()[indices[is_common]]
    other_tokens = buffers.to_list_array(
        tokens[~is_common], buffers.lengths_to_offsets(~is_common)[offsets]
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), np.add.reduceat(log_counts, offsets[:-1]), other_tokens],
        ["n_tokens", "log_counts", "others"],
    )
