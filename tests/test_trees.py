"""Tests for tree pruning and traversal that run without Spark."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from groveworks.operators import trees, voting
from groveworks.operators.preparation import FeatureSlot
from groveworks.sources.schemas import FOREST_NODES

# node, slot, threshold, low, high, rows, mass
UNPRUNED_NODES = [
    (4, 1, 2.5, 5, 6, 7, [6.0, 1.0]),
    (0, 0, 0.5, 1, 4, 10, [8.0, 2.0]),
    (1, 1, 1.5, 2, 3, 3, [2.0, 1.0]),
    (2, -1, None, -1, -1, 2, [2.0, 0.0]),
    (3, -1, None, -1, -1, 1, [-1e-16, 1.0]),
    (5, -1, None, -1, -1, 6, [6.0, 0.0]),
    (6, -1, None, -1, -1, 1, [0.0, 1.0]),
]


def make_node_table(grown):
    columns = ["node", "slot", "threshold", "low", "high", "rows", "mass"]
    return pa.Table.from_pylist([dict(zip(columns, node), tree=0) for node in grown])


def prune_and_summarize(max_depth=None, min_rows=2, grown=UNPRUNED_NODES):
    """Prune the tree and list, in node order, leaf probabilities or (threshold, low, high)."""
    nodes = trees.prune_tree(make_node_table(grown), max_depth, min_rows).to_pylist()
    assert [node["node"] for node in nodes] == list(range(len(nodes)))
    return [
        node["shares"] or (node["threshold"], node["low"], node["high"])
        for node in nodes
    ]


def test_loose_limits_keep_the_whole_tree():
    assert prune_and_summarize() == [
        (0.5, 1, 4),
        (1.5, 2, 3),
        [1, 0],
        [0, 1],
        (2.5, 5, 6),
        [1, 0],
        [0, 1],
    ]


def test_leaves_at_max_depth_are_merged_only_if_they_predict_the_same_class():
    assert prune_and_summarize(max_depth=1) == [[0.8, 0.2]]
    disagreeing = [
        (*node[:-1], [1.0, 2.0]) if node[0] == 1 else node for node in UNPRUNED_NODES
    ]
    assert prune_and_summarize(max_depth=1, grown=disagreeing) == [
        (0.5, 1, 2),
        [1 / 3, 2 / 3],
        [6 / 7, 1 / 7],
    ]


def test_node_split_requires_min_rows():
    assert prune_and_summarize(min_rows=3) == prune_and_summarize()
    assert prune_and_summarize(min_rows=4) == [
        (0.5, 1, 2),
        [2 / 3, 1 / 3],
        (2.5, 3, 4),
        [1, 0],
        [0, 1],
    ]
    assert prune_and_summarize(min_rows=11) == [[0.8, 0.2]]


def test_tree_with_empty_sample_predicts_uniform_probabilities():
    assert prune_and_summarize(grown=[(0, -1, 0.0, -1, -1, 0, [0.0, 0.0])]) == [
        [0.5, 0.5]
    ]


def test_extend_leaves_uses_only_splits_that_separate_the_leaf_rows():
    extension_tree = make_node_table(UNPRUNED_NODES).sort_by("node")
    rows = {
        "node": [8, 8, 8, 5, 5],
        "vector": [[1.0, 2.0], [1.0, 3.0], [1.0, 3.0], [0.0, 0.0], [1.0, 9.0]],
        "label": [0, 0, 1, 1, 1],
        "weight": [1.0, 1.0, 4.0, 4.0, 4.0],
    }
    nodes = trees.extend_leaves(
        extension_tree, np.arange(7) == 6, pa.table(rows), size=10
    )
    actual = [
        (n["node"], n["threshold"], n["low"], list(n["mass"]), n["is_open"])
        for n in nodes
    ]
    assert actual == [
        (5, 0.0, -1, [0, 8], False),
        (8, 2.5, 10, [2, 4], False),
        (10, 0.0, -1, [1, 0], False),
        (11, 0.0, -1, [1, 4], True),
    ]


def make_random_tree(rng, num_splits):
    """Return random nodes indexed by ID. Thresholds often equal feature values, to test ties."""
    nodes, leaves = [{}], [0]
    for _ in range(num_splits):
        parent = leaves.pop(rng.randrange(len(leaves)))
        low = len(nodes)
        high = len(nodes) + 1
        split = {
            "slot": rng.randrange(6),
            "threshold": rng.choice([-1, 0, 0, 0.5, 1, 2, 3]),
        }
        nodes[parent] = {**split, "low": low, "high": high}
        nodes += [{}, {}]
        leaves += [low, high]
    for leaf in leaves:
        nodes[leaf] = {"shares": [rng.random() for _ in range(3)]}
    return nodes


def reference_predict(tree, vector):
    node = tree[0]
    while "shares" not in node:
        node = tree[
            node["low" if vector[node["slot"]] <= node["threshold"] else "high"]
        ]
    return np.array(node["shares"])


@pytest.mark.parametrize("splits", [0, 1, 63, 64, 900])
def test_votes_match_row_by_row_traversal(splits):
    rng = random.Random(splits)
    forest = [make_random_tree(rng, splits) for _ in range(4)]
    records = [
        {"tree": tree_id, "node": node_id, **node}
        for tree_id, tree in enumerate(forest)
        for node_id, node in enumerate(tree)
    ]
    rng.shuffle(records)
    slots = [
        FeatureSlot("x", None, 5.0, 1.0, 2.0),
        *(FeatureSlot("kind", level) for level in "abca"),
    ]
    slots.append(FeatureSlot("x", None, 0.0, 4.0, 1.0))
    predictor = voting.ForestPredictor(
        [s._asdict() for s in slots], {("x", False): 0, ("kind", True): 1}, []
    )
    packed = predictor.pack(
        pa.Table.from_pylist(records, to_arrow_schema(FOREST_NODES))
    )
    rows = [
        (
            rng.choice([None, *map(float, range(9))]),
            rng.choice("abcz"),
            rng.choice([0, 0, None]),
        )
        for _ in range(500)
    ]

    def build_vector(x, kind):
        first, last = (
            (s.fill if x is None else x) - s.mean for s in (slots[0], slots[-1])
        )
        return [first / 2, *(kind == level for level in "abca"), last]

    batch = pa.record_batch(list(map(pa.array, zip(*rows))), ["x", "kind", "forest"])
    [votes] = voting.count_votes(
        [batch[:99], batch[99:]], [predictor], {0: packed}, 3, by_all=False
    )

    assert votes.to_pylist() == [
        [
            list(
                sum(
                    (
                        reference_predict(tree, build_vector(x, kind))
                        for tree in forest
                        if forest_id == 0
                    ),
                    np.zeros(3),
                )
            )
        ]
        for x, kind, forest_id in rows
    ]
    packed_bytes = sum(array.nbytes for tree in packed for array in tree)
    assert packed_bytes == len(records) * trees.node_bytes(3)
