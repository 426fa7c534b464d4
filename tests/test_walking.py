"""Tests for the tree traversal behaviour that determines scoring time and memory use at scale."""

import gc
import weakref

import numpy as np
import pyarrow as pa

from groveworks.operators import trees, voting
from groveworks.operators.preparation import FeatureSlot


def make_right_skewed_tree(depth):
    """Build a tree in which internal node `2 * n` routes values <= `n` to leaf `2 * n + 1`."""
    ids = np.arange(2 * depth + 1)
    is_internal = (ids % 2 == 0) & (ids < 2 * depth)
    children = np.column_stack([ids + 2 * is_internal, ids + is_internal])
    return trees.Tree(
        ids * 0, ids / 2, ids < 0, children, np.column_stack([ids, -ids]) * 1.0
    )


def test_per_row_traversal_is_used_only_for_nodes_with_few_rows():
    values = np.append(np.arange(100), np.full(5000, 100))
    tree = make_right_skewed_tree(100)
    expected_leaves = np.minimum(2 * values + 1, 200)
    assert (tree._pass_crowded_nodes(values[None]) == expected_leaves).all()
    assert not tree._pass_crowded_nodes(values[None, :200]).any()
    for num_rows in (200, 1050, 5100):
        assert (
            tree.leaves(values[None, :num_rows]) == expected_leaves[:num_rows]
        ).all()


def test_preloaded_trees_yield_votes_in_bounded_batches():
    predictor = voting.ForestPredictor(
        [FeatureSlot("x", None, 0.0, 0.0, 1.0)._asdict()], {("x", False): 0}, []
    )
    batch = pa.record_batch(
        {"x": np.ones(10_000), "forest": np.zeros(10_000, np.int32)}
    )
    vote_batches = list(
        voting.count_votes(
            [batch] * 200, [predictor], {0: [make_right_skewed_tree(3)]}, 2, False
        )
    )
    assert max(map(len, vote_batches)) <= 100_000
    votes = trees.lists_to_matrix(pa.concat_arrays(vote_batches).flatten())
    assert len(votes) == 2_000_000 and (votes == [3, -3]).all()


def test_small_tree_releases_its_input_without_garbage_collection():
    columns = np.ones((1, 10))
    columns_ref = weakref.ref(columns)
    gc.disable()
    try:
        assert make_right_skewed_tree(3).leaves(columns).tolist() == [3] * 10
        del columns
        assert columns_ref() is None
    finally:
        gc.enable()
