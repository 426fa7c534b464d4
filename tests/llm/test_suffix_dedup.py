"""Test substring deduplication against a brute-force reference, and the suffix index lifecycle."""

import random
from collections import Counter

import numpy as np
import pytest

from groveworks.llm.suffix_dedup import (
    deduplicate_indexed_substrings,
    deduplicate_substrings,
)
from groveworks.llm.suffix_index import GROWTH_FACTOR, SuffixIndex
from groveworks.llm.suffixes import AnchorConfig
from groveworks.sources import files
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def brute_force_substring_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[pos : pos + window_size])
        for t in texts
        for pos in range(len(t) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            if counts[hash(text[pos : pos + window_size])] > 1:
                is_duplicate[pos : pos + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, len(text), int(is_duplicate.sum()), boundaries[::2], boundaries[
            1::2
        ], retained_bytes


def flat(result_df):
    return result_df.select(
        "doc_id", "n_bytes", "n_removed", "spans.start", "spans.end", "kept"
    )


def make_overlapping_texts(seed, count, window_size):
    """Build synthetic texts from excerpts of one source, both shorter and longer than `window_size`."""
    rng = random.Random(seed)
    source = generate_text(seed, 8 * window_size)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(window_size // 2, 2 * window_size)]

    return [
        (n, "".join(sample_excerpt() for _ in range(rng.randint(0, 4))))
        for n in range(count)
    ]


def test_removes_exactly_the_duplicate_bytes(spark):
    passage = generate_text(5, 100).encode("ascii", "ignore").decode()
    rows = [*make_overlapping_texts(1, 60, 200), *make_edge_case_rows()]
    rows += [(100, "a" * 200), (101, "b" * 201), (102, "xy" * 999)]
    rows += [(103, f"({passage[:199]})"), (104, f"[{passage[:199]}]")]
    rows += [(105, f"({passage[300:500]})"), (106, passage[300:500])]
    rows += [(107, make_edge_case_rows()[-1][1][55_000:140_000])]
    assert_rows_equal(
        flat(deduplicate_substrings(documents(spark, rows))),
        brute_force_substring_dedup(rows, 200),
    )


@pytest.mark.parametrize("max_family", [1 << 16, 2])
def test_deduplicates_short_substrings_over_binary_alphabet(spark, max_family):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("a\x00", k=rng.randint(0, 90)))) for n in range(150)
    ]
    result_df = deduplicate_substrings(
        documents(spark, rows), AnchorConfig(17, 8), 1, max_family
    )
    assert_rows_equal(flat(result_df), brute_force_substring_dedup(rows, 17))


def test_reopened_index_accepts_new_batches_and_compacts_levels(spark, output):
    rows = [
        (n, text + generate_text(1000 + n, 30))
        for n, text in make_overlapping_texts(3, 100, 40)
    ]
    index = SuffixIndex(spark, output, AnchorConfig(40, 16), buckets=2)
    for batch_id in range(3):
        index.add(f"day {batch_id}", documents(spark, rows[batch_id::5]))
    assert len(files.children(spark, output, "level-*")) == len(index.level_sizes) == 2

    index = SuffixIndex(spark, output)
    for batch_id in range(2, 5):
        index.add(f"day {batch_id}", documents(spark, rows[batch_id::5]))
    oldest_level_size, newest_level_size = index.level_sizes
    assert oldest_level_size > 2 * GROWTH_FACTOR * newest_level_size
    assert_rows_equal(
        flat(deduplicate_indexed_substrings(documents(spark, rows), index)),
        brute_force_substring_dedup(rows, 40),
    )
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, []), batches=3).collect() == []
