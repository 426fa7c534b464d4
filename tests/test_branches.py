"""Test training deep trees on datasets that exceed the per-branch row limit."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD
from groveworks.operators import branches, histograms, trees
from groveworks.operators.preparation import Preparation
from groveworks.operators.scoring import score_with_each
from groveworks.sources.synthetic import generate_synthetic_rows
from tests.comparing import assert_rows_equal

WEIGHTS = np.array([0.5, 3.0])


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with random labels, one partially null and one all-null numeric column."""
    amount = F.when(F.col("txn_id") % 7 > 0, F.col("amount"))
    age = F.lit(None).cast("double")
    return generate_synthetic_rows(spark, FRAUD, 2000).withColumns(
        {"amount": amount, "age": age}
    )


@pytest.fixture(scope="module")
def preparation(rows):
    return Preparation.fit(rows, FRAUD)


@pytest.fixture(scope="module")
def coded(rows, preparation):
    return branches.BinnedRows.of(rows.repartition(3), FRAUD, preparation)


@pytest.fixture(scope="module")
def grown(coded, tmp_path_factory):
    return coded.grow(WEIGHTS, 3, None, 7, True, str(tmp_path_factory.mktemp("grown")))


def test_trees_are_independent_of_partitioning_and_branch_size(
    coded, grown, output, monkeypatch
):
    monkeypatch.setattr(branches, "BRANCH_ROWS", 1500)
    single_partition_rows = replace(coded, blocks=coded.blocks.coalesce(1))
    assert_rows_equal(
        single_partition_rows.grow(WEIGHTS, 3, None, 7, True, output), grown
    )


def test_leaf_weighted_counts_match_routed_bootstrap_rows(
    rows, preparation, coded, grown
):
    prepared_df = rows.select(F.xxhash64("txn_id"), preparation.vector(), "is_fraud")
    keys, vectors, labels = prepared_df.toArrow().columns
    sample_counts = histograms.bootstrap_counts(keys.to_numpy(), 7)
    labels = labels.to_numpy()
    assert coded.class_totals(7) == np.bincount(labels, sample_counts).tolist()
    for tree_id in range(3):
        nodes = grown.filter(F.col("tree") == tree_id).toArrow().sort_by("node")
        weighted_counts = np.zeros((len(nodes), 2))
        is_leaf = nodes["low"].to_numpy() < 0
        leaf_indices = trees.find_leaf_indices(
            nodes, np.ascontiguousarray(trees.lists_to_matrix(vectors).T)
        )
        np.add.at(
            weighted_counts, (leaf_indices, labels), sample_counts * WEIGHTS[labels]
        )
        assert (
            is_leaf.sum() > 50
            and (weighted_counts == trees.lists_to_matrix(nodes["mass"]))[is_leaf].all()
        )


@pytest.mark.parametrize("seed", range(10))
def test_split_minimizes_gini_impurity_among_candidates(seed):
    bin_counts = np.array([9, 300, 4, 3])
    is_categorical = np.array([False, False, True, True])
    split_config = histograms.SplitConfig(bin_counts, is_categorical, WEIGHTS, 1, True)
    pending_node = histograms.PendingNode(0, (), seed, 0)
    sample = np.random.default_rng(seed).integers([*bin_counts, 2, 4], size=(200, 6)).T
    sample = histograms.unpack(histograms.pack(sample))

    def compute_impurity(feature, bin_id):
        goes_right = (
            sample[feature] == bin_id
            if is_categorical[feature]
            else sample[feature] > bin_id
        )
        weighted_counts = [
            np.bincount(sample[-2], sample[-1] * mask) * WEIGHTS
            for mask in (goes_right, ~goes_right)
        ]
        return sum(
            counts.sum() - counts @ counts / counts.sum()
            for counts in weighted_counts
            if counts.any()
        )

    candidate_masks = split_config.candidates(pending_node.ids, 0)
    assert sum(mask.sum() for mask in candidate_masks) == 3
    candidate_bins = [
        np.flatnonzero(mask * np.ones(n_bins))
        for mask, n_bins in zip(candidate_masks, bin_counts)
    ]
    min_impurity = min(
        compute_impurity(feature, bin_id)
        for feature in range(4)
        for bin_id in candidate_bins[feature]
    )
    root, left, right = split_config.branch(sample, pending_node)
    assert compute_impurity(root["feature"], root["code"]) == pytest.approx(
        min_impurity
    )
    assert root["draws_below"].tolist() == [left["rows"], right["rows"]]


def test_bootstrap_samples_are_independent_poisson_counts():
    keys = histograms.hashes(np.array([0]), 200_000)[0]
    sample_counts = np.array(
        [histograms.bootstrap_counts(keys, seed) for seed in range(5)]
    )
    assert sample_counts.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert np.cov(sample_counts) == pytest.approx(np.eye(5), abs=0.02)
