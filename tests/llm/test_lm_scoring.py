"""Test the unigram baseline against a Python reference and context mixing on holdout text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groveworks.llm import lm_scoring
from groveworks.llm.context_mixing import (
    ContextMixer,
    MixerNetwork,
    compute_bit_slots,
    extract_byte_events,
    build_logit_table,
)
from groveworks.llm.lm_scoring import (
    TrainingConfig,
    is_holdout_id,
    fit_mixer,
    score_documents,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words

SMALL_TRAINING_CONFIG = TrainingConfig(
    table_bits=18, learner_events=10_000, broadcast_words=100
)
ROWS = [(n, generate_text(n, 120).capitalize()) for n in range(200)]


def tokenize(text):
    return [word.encode().lower() for word in split_words(text)]


@given(st.lists(st.none() | st.text(" \n\tAbé", max_size=9), min_size=1))
def test_events_encode_each_normalized_byte_with_five_byte_context(texts):
    events, offsets = extract_byte_events(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        data = b"\n" * 5 + b" ".join(tokenize(text)) + b"\n"
        contexts = [
            int.from_bytes(data[pos : pos + 5], "little")
            for pos in range(len(data) - 5)
        ]
        assert events[start:stop].tolist() == [
            c << 8 | byte for c, byte in zip(contexts, data[5:])
        ]


def test_unigram_baseline_matches_reference_for_broadcast_and_joined_words(spark):
    rows = [*ROWS, *make_edge_case_rows()]
    holdout_flags = [
        i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows
    ]
    doc_tokens = [[*tokenize(text), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_holdout in zip(doc_tokens, holdout_flags)
        if not is_holdout
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            *(
                doc_id,
                is_holdout,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for (doc_id, _), is_holdout, tokens in zip(rows, holdout_flags, doc_tokens)
    ]
    scored_df = score_documents(
        documents(spark, rows), is_holdout_id(), SMALL_TRAINING_CONFIG
    )
    assert_rows_equal(scored_df.drop("score", "bits_per_byte"), expected)
    assert scored_df.filter("score < 0 AND bits_per_byte < 100").count() == len(rows)


def test_bit_counts_include_every_bit_of_every_text(spark):
    texts = [text for _, text in [*ROWS, *make_edge_case_rows()[:-1]]]
    slots, bits = compute_bit_slots(extract_byte_events(pa.array(texts))[0], 12)
    expected = np.bincount((2 * slots + bits).ravel(), minlength=2 << 12)
    actual = lm_scoring.count_bits(
        lm_scoring.count_events(documents(spark, enumerate(texts))), 12
    )
    assert np.array_equal(actual.ravel(), expected)


def test_hash_table_grows_to_keep_load_factor_low(spark):
    # Synthetic noise, so nearly every higher-order context is unique.
    noise = bytes(random.Random(0).choices(range(33, 127), k=200_000)).decode()
    docs_df = documents(spark, [(1, noise)])
    slots = np.sort(
        compute_bit_slots(extract_byte_events(pa.array([noise]))[0], 62)[0], axis=None
    )
    context_count = lm_scoring.count_contexts(lm_scoring.count_events(docs_df))
    assert context_count == pytest.approx(
        np.count_nonzero(np.diff(slots)) + 1, rel=0.06
    )
    table = fit_mixer(docs_df)._table
    assert (
        len(table) >= 3 * context_count
        and 0.8 * context_count < np.count_nonzero(table) < len(table) / 3
    )


def test_warns_when_table_size_is_capped(caplog):
    assert [TrainingConfig().bits_for(n) for n in (0, 3_000_000, 80_000_000)] == [
        23,
        24,
        28,
    ]
    assert "WARNING" not in caplog.text
    assert TrainingConfig(max_table_bits=24).bits_for(80_000_000) == 24
    assert "WARNING" in caplog.text


def test_scores_separate_prose_from_noise_without_holdout_leakage(spark):
    # Generate noise by shuffling the characters of a clean text.
    clean_text = generate_text(500, 300)
    shuffled_text = "".join(random.Random(0).sample(clean_text, len(clean_text)))

    def compute_scores(holdout_rows, num_partitions):
        docs_df = documents(spark, [*ROWS, *holdout_rows]).repartition(num_partitions)
        scored_df = score_documents(
            docs_df, F.col("doc_id") >= 500, SMALL_TRAINING_CONFIG
        )
        return dict(scored_df.select("doc_id", "bits_per_byte").collect())

    scores = compute_scores([(500, clean_text), (501, shuffled_text)], 2)
    # The text generator has an entropy of about 1.63 bits per byte.
    assert 1.55 < scores[500] < 1.9 and scores[501] > 6
    assert compute_scores([(500, clean_text)] * 9, 3)[500] == pytest.approx(
        scores[500], rel=1e-6
    )


@pytest.mark.parametrize("learner_events", [3_000, 1_000_000])
def test_single_and_multiple_learners_beat_uniform_weights_on_unseen_text(
    spark, learner_events
):
    docs_df = documents(spark, ROWS)
    unseen_texts = pa.array([generate_text(500, 3_000)])
    table = build_logit_table(
        lm_scoring.count_bits(lm_scoring.count_events(docs_df), 18)
    )
    mixer = fit_mixer(
        docs_df, TrainingConfig(table_bits=18, learner_events=learner_events)
    )
    # On text this simple, even 40 epochs would improve the score by only about 3%.
    assert (
        mixer.bits(unseen_texts)[0]
        < 0.985 * ContextMixer(table, MixerNetwork()).bits(unseen_texts)[0]
    )


def test_next_byte_probabilities_sum_to_one_in_any_context(spark):
    mixer = fit_mixer(documents(spark, ROWS), SMALL_TRAINING_CONFIG)
    for context in (b" kato", b"\n" * 5, b"?!#\xff\x00"):
        events = int.from_bytes(context, "little") << 8 | np.arange(256)
        assert np.exp2(-mixer.event_bits(events)).sum() == pytest.approx(1, abs=1e-4)


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        documents(spark, [(1, "two words"), (2, None)]),
        F.lit(True),
        SMALL_TRAINING_CONFIG,
    )
    assert_rows_equal(
        scored_df.select("train_tokens", "base_score", "bits_per_byte"),
        [(0, 0.0, 8.0)] * 2,
    )
    assert (
        score_documents(
            documents(spark, []), is_holdout_id(), SMALL_TRAINING_CONFIG
        ).collect()
        == []
    )
