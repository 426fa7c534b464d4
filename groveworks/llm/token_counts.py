"""Count the tokens in each text without materializing token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.llm.buffers import slice_by_bytes
from groveworks.llm.encoding import BATCH_BYTES, broadcast_encoder
from groveworks.llm.frames import text_or_empty


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to every row; both are 0 for a null or empty text.

    `vocabulary` is a file path; see `broadcast_encoder`. Special tokens in a text follow the
    tokenizer library's default handling. Rows are encoded in batches of about `batch_bytes`
    regardless of text length, and only the counts are returned to Spark. No shuffle is required.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            encoder.value.count(texts[rows])
            for rows in slice_by_bytes(texts, batch_bytes)
        ]
        return pa.array(np.concatenate(counts))

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": n_tokens("text"),
        }
    )
