"""Test token counts and sequence packing against the tokenizer libraries and exhaustive search."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from groveworks.llm import encoding
from groveworks.llm.packing import PackingConfig, find_min_cost_splits, pack_documents
from groveworks.llm.token_counts import count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    requires_vocabularies,
    make_edge_case_rows,
    generate_text,
)

pytestmark = requires_vocabularies

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZé7.'s🙂à",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def get_vocabulary_path(name=encoding.DEFAULT_FILE):
    return os.path.join(os.environ[encoding.FOLDER_VARIABLE], name)


@cache
def library(name=encoding.DEFAULT_FILE):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_vocabulary_path(name)).encode
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder():
    return encoding.Encoder(Path(get_vocabulary_path()).read_bytes(), is_json=True)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
)
def test_splitting_on_whitespace_preserves_token_ids(texts):
    ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [library()(text or "") for text in texts]


def test_small_batch_and_cache_sizes_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "BATCH_BYTES", 500)
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 2000)
    text = generate_text(1, 3000)
    assert encoder().encode(pa.array([text]))[0].tolist() == library()(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = [*make_edge_case_rows(), (1, "n" * 5000)]
    counts_df = count_tokens(
        documents(spark, rows), get_vocabulary_path(name), batch_bytes=1000
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_monotonic_queue_finds_min_cost_splits(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))
    min_costs = {0: 0}
    for end in positions[1:]:
        candidate_costs = (
            cost + 8 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 8
        )
        min_costs[end] = penalties[end] + min(candidate_costs)
    splits = find_min_cost_splits(positions, list(penalties.values()), 8)
    assert max(np.diff(splits)) <= 8 and (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(8 - (b - a) + penalties[b] for a, b in zip(splits, splits[1:]))
        == min_costs[positions[-1]]
    )


@pytest.mark.parametrize(
    ("size", "stretch", "fill"), [(1024, 4 << 20, 0.96), (100, 900, 0.8)]
)
def test_packed_sequences_contain_every_token_once_in_order(spark, size, stretch, fill):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 7 * n)) for n in range(60)),
        (70, "no stop " * 2000),
    ]
    packed_df = pack_documents(
        documents(spark, rows), None, PackingConfig(size), 0, stretch
    )
    sequence_lengths = defaultdict(int)
    rebuilt_docs = []
    for segment in sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length == len(segment.ids) > 0
        )
        assert segment.ids_crc32 == zlib.crc32(np.array(segment.ids, "<u4"))
        sequence_lengths[segment.sequence_id] += segment.length
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(segment.ids)

    expected = [(doc_id, (*library()(text or ""), 0)) for doc_id, text in rows]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in rebuilt_docs) == Counter(
        expected
    )
    assert all(n_tokens == len(ids) for _, n_tokens, ids in rebuilt_docs)
    doc_ids = [doc_id for doc_id, _, _ in rebuilt_docs if doc_id is not None]
    assert doc_ids == sorted(doc_ids)
    assert (
        max(sequence_lengths.values()) <= size
        and np.mean(list(sequence_lengths.values())) > fill * size
    )


def test_packing_prefers_sentence_boundaries_when_cost_is_low(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "One more short sentence here. " * 2000)])
    )
    assert {segment.ids[-1] for segment in packed_df.collect()} == {*library()("."), 0}


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, [])).collect() == []
    assert pack_documents(documents(spark, [])).collect() == []
