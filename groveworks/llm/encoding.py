"""Convert Arrow text columns to token ids or token counts using a public tokenizer."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from groveworks.errors import InvalidInputError
from groveworks.llm import buffers
from groveworks.llm.frames import broadcast_with_code

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 << 20

BATCH_BYTES = 4 << 20
# The tokenizer libraries use about 100 bytes of memory per input byte in each call.
_CALL_BYTES = 128 << 10
_MEMORY_BYTES = 48 << 20

_SPACES = buffers.byte_class(buffers.WHITESPACE)


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an `Encoder` for a `tokenizers` (.json) or `sentencepiece` (.model) file.

    The file only needs to exist on the driver. It defaults to `byte_bpe_50k.json` in the directory
    set by the `TOKENIZER_DIR` environment variable.
    """
    if vocabulary is None and FOLDER_VARIABLE not in os.environ:
        raise InvalidInputError(
            f"name a vocabulary file, or its folder in {FOLDER_VARIABLE}"
        )
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ[FOLDER_VARIABLE], DEFAULT_FILE)
    )
    if (
        path.suffix not in (".json", ".model")
        or path.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise InvalidInputError(
            f"{path} is not a .json or .model file of at most 64 MB"
        )
    return broadcast_with_code(
        spark, Encoder(path.read_bytes(), path.suffix == ".json")
    )


class Encoder:
    """Tokenizes exactly as the library does, without added special tokens, truncation or padding.

    A byte-level tokenizer never merges whitespace with a preceding non-whitespace character, so
    texts can safely be split at those boundaries. This bounds the work on long texts and lets each
    Python worker cache token ids by word. Texts are not split for other tokenizers.
    """

    def __init__(self, model: bytes, is_json: bool) -> None:
        self._model, self._is_json = model, is_json
        self._cuts_are_safe = is_json and _is_plain_byte_level(json.loads(model))
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, chunk_offsets = self._split(texts)
        lengths = [
            pc.list_value_length(ids).to_numpy()[indices]
            for ids, indices in self._encode(chunks)
        ]
        return np.diff(
            buffers.lengths_to_offsets(_concat_token_ids(lengths))[chunk_offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        chunks, chunk_offsets = self._split(texts)
        batches = [ids.take(indices) for ids, indices in self._encode(chunks)]
        lengths = _concat_token_ids(
            [pc.list_value_length(batch).to_numpy() for batch in batches]
        )
        ids = _concat_token_ids([batch.flatten().to_numpy() for batch in batches])
        return ids, buffers.lengths_to_offsets(lengths)[chunk_offsets]

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that end a sentence or line."""
        vocab_size = (
            self._library.get_vocab_size()
            if self._is_json
            else self._library.vocab_size()
        )
        tokens = (
            self._library.decode([token_id]).rstrip("\"')”")
            for token_id in range(vocab_size)
        )
        return np.array(
            [token.endswith((".", "!", "?", "。", "\n")) for token in tokens]
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at all safe boundaries and return the chunks and the per-text offsets."""
        data, offsets = buffers.flatten(texts)
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[offsets] = True
        if self._cuts_are_safe:
            spaces = np.flatnonzero(buffers.in_byte_class(data[2:], _SPACES)) + 2
            is_boundary[
                spaces[~self._may_end_space[data[spaces - 2], data[spaces - 1]]]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        return buffers.to_binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _encode(self, chunks: pa.Array) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        """For each batch, yield a lookup table of token id lists and each chunk's index into it."""
        for batch in buffers.slice_by_bytes(chunks, BATCH_BYTES):
            while self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
                # Evict the newest cache entries, since frequent words tend to be cached early.
                n_retained = len(self._words) * 3 // 4
                self._words, self._word_ids = (
                    self._words[:n_retained],
                    self._word_ids[:n_retained],
                )
            dict_encoded = pc.dictionary_encode(chunks[batch])
            yield self._look_up(
                dict_encoded.dictionary
            ), dict_encoded.indices.to_numpy()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, calling the tokenizer only for cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        strings = uncached_words.cast(pa.large_string())
        encoded = [
            pa.array(
                self._encode_batch(strings[batch].to_pylist()), self._word_ids.type
            )
            for batch in buffers.slice_by_bytes(uncached_words, _CALL_BYTES)
        ]
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays([self._word_ids, *encoded]),
        )
        return self._word_ids.take(cache_indices)

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        if not self._is_json:
            return self._library.encode(texts, num_threads=1)
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _library(self):
        return (_load_tokenizers if self._is_json else _load_sentencepiece)(self._model)

    @cached_property
    def _may_end_space(self) -> np.ndarray:
        """Boolean lookup table of the byte pairs that can end a whitespace character."""
        table = np.zeros((256, 256), np.bool_)
        for space in filter(str.isspace, map(chr, range(0x3001))):
            *prefix, last_byte = space.encode()
            table[prefix[-1] if prefix else slice(None), last_byte] = True
        return table


def _load_tokenizers(model: bytes):
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_sentencepiece(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer config makes it safe to split before a run of whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", ())
        )
    )


def _concat_token_ids(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *parts])
