"""Test near-duplicate clusters and neighbor counts against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from groveworks.llm import jaccard_join
from groveworks.llm.components import connected_components
from groveworks.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from groveworks.llm.minhash import LshBanding, jaccard_matrix, hash_word_ngrams
from groveworks.operators import joins
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words


def make_near_duplicate(text, seed, n_edits):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def corpus():
    texts = [generate_text(n, 150) for n in range(20)]
    texts += [make_near_duplicate(texts[0], n, n % 6) for n in range(60)]
    chain = [texts[1]]
    for step in range(12):
        chain.append(make_near_duplicate(chain[-1], 100 + step, 2))
    texts += [*chain, *[texts[2]] * 40, texts[3].replace(" ", "\n ").replace("a", "A")]
    texts += ["a b", "A  b", "a b c", "a b a b a b a", "a b a b a b a b a"]
    # This pair is exactly at the Jaccard threshold: four of five n-grams are shared.
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9"]
    random.Random(0).shuffle(texts)
    texts.insert(0, generate_text(0, 150))
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (911, make_near_duplicate(make_edge_case_rows()[-1][1], 0, 300)),
    ]


def brute_force_clusters(rows):
    ngram_sets = []
    for _, text in rows:
        words = split_words((text or "").lower())
        starts = range(max(len(words) - 4, bool(words)))
        ngram_sets.append({" ".join(words[pos : pos + 5]) for pos in starts})

    def is_similar(left, right):
        n_shared = len(left & right)
        return bool(n_shared) and 5 * n_shared >= 4 * (
            len(left) + len(right) - n_shared
        )

    neighbors = [
        [n for n, b in enumerate(ngram_sets) if a is not b and is_similar(a, b)]
        for a in ngram_sets
    ]
    for start, (doc_id, _) in enumerate(rows):
        component = [start]
        for node in component:
            component.extend(set(neighbors[node]) - set(component))
        yield doc_id, min(rows[node][0] for node in component), len(neighbors[start])


def test_clusters_and_neighbor_counts_match_brute_force(spark):
    clusters_df = cluster_near_duplicates(documents(spark, corpus()))
    assert_rows_equal(clusters_df.drop("n_copies"), brute_force_clusters(corpus()))


def test_clusters_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    small_block_config = SimilarityConfig(block_docs=4, crowd_blocks=2)
    clusters_df = cluster_near_duplicates(
        documents(spark, corpus()), small_block_config
    )
    assert_rows_equal(clusters_df.drop("n_copies"), brute_force_clusters(corpus()))


def test_comparison_count_is_linear_for_large_cluster(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    def counting_jaccard_matrix(grams, offsets, left, right):
        comparison_count.add(len(left) * len(right))
        return jaccard_matrix(grams, offsets, left, right)

    monkeypatch.setattr(jaccard_join, "jaccard_matrix", counting_jaccard_matrix)
    text = generate_text(1, 400)
    rows = [
        (n, make_near_duplicate(text, n, 7 if n >= 2995 else 1)) for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_docs=64)
    )
    assert_rows_equal(
        clusters_df, [(n, 0, 2999 - 4 * (n >= 2995), 1) for n in range(3000)]
    )
    assert comparison_count.value < 7 * 3000


def test_loosely_similar_docs_keep_all_neighbors_with_bounded_replication(
    spark, monkeypatch
):
    replica_count = spark.sparkContext.accumulator(0)

    def counting_jaccard_matrix(grams, offsets, left, right):
        replica_count.add(len(offsets) - 1)
        return jaccard_matrix(grams, offsets, left, right)

    monkeypatch.setattr(jaccard_join, "jaccard_matrix", counting_jaccard_matrix)
    rows = [
        (n, make_near_duplicate(generate_text(1, 150), n, 1 + n % 12))
        for n in range(800)
    ]
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)).drop("n_copies"),
        brute_force_clusters(rows),
    )
    assert replica_count.value < 5 * len(rows)


def test_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (2, make_near_duplicate(text, 1, 1)),
        (2, make_near_duplicate(text, 1, 1)),
        (7, None),
        (8, "alone"),
    ]
    docs_df = documents(spark, rows)
    assert_rows_equal(
        drop_near_duplicates(docs_df), docs_df.filter("doc_id <> 5").distinct()
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_lsh_band_collision_rate_matches_expected_probability():
    banding = LshBanding.for_recall(0.8, 0.999, 160)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.3) < 0.02
    # Each side has 90 n-grams, 80 of them shared, for a Jaccard similarity of 0.8.
    texts = [generate_text(seed, 104).split() for seed in range(2000)]
    sides = (
        [" ".join(words[window]) for words in texts]
        for window in (np.s_[:94], np.s_[10:])
    )
    left, right = (
        banding.hashes(*hash_word_ngrams(pa.array(side), 5)) for side in sides
    )
    assert (left == right).mean() == pytest.approx(0.8**banding.rows, abs=0.01)
    assert (left == right).any(axis=1).mean() >= 0.997


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 700)), (7, 7)]
    expected = [
        *((n, 100) for n in range(101, 140)),
        *((n, 500) for n in [*range(501, 700), 900]),
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
