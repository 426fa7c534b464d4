"""Tree operations that Spark has no built-in operator for: traversal, pruning and leaf extension.

These functions run on executors, on one tree or one Arrow batch at a time. The module is shipped
with the tasks and needs only numpy and pyarrow, so executors do not need the package installed.

A *grown* (unpruned) tree is a table of `tree`, `node`, `slot`, `threshold`, the child indices `low`
and `high` (-1 for a leaf), and each node's row count (`rows`) and weighted class counts (`mass`).
Node 0 is the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Up to this size, evaluating every node on all rows is faster than per-row traversal.
_SMALL_TREE_NODES = 128
# In larger trees, the same holds for nodes reached by at least this fraction and number of rows.
_CROWDED_SHARE = 1 / 20
_CROWDED_ROWS = 1000
# Filtering out rows that have reached a leaf has its own cost, so only do it every few steps.
_STEPS_PER_CHECK = 4


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node.

    A row goes to the low child if its value in `column` is at most `threshold`. For categorical
    splits (`is_level`), the value is a category code and the row goes low unless it equals the
    threshold. A leaf is its own child, so traversal steps past a leaf are no-ops.
    """

    column: np.ndarray
    threshold: np.ndarray
    is_level: np.ndarray
    high_and_low: np.ndarray
    shares: np.ndarray | None = None

    def leaves(self, columns: np.ndarray) -> np.ndarray | np.uint8:
        """Return each row's leaf index, given a matrix of shape (features, rows)."""
        is_small = len(self.column) <= _SMALL_TREE_NODES
        return (
            self._test_all_nodes(columns) if is_small else self._follow_paths(columns)
        )

    def _test_all_nodes(self, columns: np.ndarray) -> np.ndarray | np.uint8:
        return _traverse_subtree(
            0, list(zip(*(array.tolist() for array in self[:4]))), columns
        )

    def _follow_paths(self, columns: np.ndarray) -> np.ndarray:
        values = columns.ravel()
        row_count = columns.shape[1]
        children = self.high_and_low.ravel()
        column_offsets = self.column * row_count
        is_internal = self.high_and_low[:, 0] != np.arange(len(self.column))
        row_nodes = self._pass_crowded_nodes(columns)
        active_rows = np.flatnonzero(pick(is_internal, row_nodes))
        while len(active_rows):
            nodes = pick(row_nodes, active_rows)
            for _ in range(_STEPS_PER_CHECK):
                value = pick(values, pick(column_offsets, nodes) + active_rows)
                threshold = pick(self.threshold, nodes)
                is_level = self.is_level[nodes]
                goes_low = (value <= threshold) ^ (is_level & (value >= threshold))
                nodes = pick(children, nodes + nodes + goes_low)
            row_nodes[active_rows] = nodes
            active_rows = pick(active_rows, np.flatnonzero(is_internal[nodes]))
        return row_nodes

    def _pass_crowded_nodes(self, columns: np.ndarray) -> np.ndarray:
        """Return the first node on each row's path that is a leaf or is reached by few rows."""
        row_nodes = np.zeros(columns.shape[1], np.intp)
        min_rows = max(len(row_nodes) * _CROWDED_SHARE, _CROWDED_ROWS)
        stack = [(0, np.ones(len(row_nodes), bool))]
        while stack:
            node, row_mask = stack.pop()
            high, low = self.high_and_low[node].tolist()
            if high == node or np.count_nonzero(row_mask) < min_rows:
                row_nodes[row_mask.nonzero()] = node
            else:
                compare = np.not_equal if self.is_level[node] else np.less_equal
                goes_low = row_mask & compare(
                    columns[self.column[node]], self.threshold[node]
                )
                stack += [(high, row_mask ^ goes_low), (low, goes_low)]
        return row_nodes


def node_bytes(class_count: int) -> int:
    """Return the size in bytes of one node in a packed tree."""
    return 33 + 8 * class_count


def pack(
    nodes: pa.Table, slot_columns: np.ndarray, slot_codes: np.ndarray
) -> list[tuple]:
    """Pack the model nodes of complete trees into one tuple of `Tree` fields each, in tree order.

    `slot_columns` maps each slot to its input column. `slot_codes` holds the category code for
    one-hot slots and -1 otherwise. Returns plain tuples because a broadcast cannot ship the class.
    """
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    is_leaf = nodes["low"].is_null().to_numpy()
    leaf_probs = lists_to_matrix(nodes["shares"].filter(is_leaf))
    probs = np.zeros((len(nodes), leaf_probs.shape[1]))
    probs[is_leaf] = leaf_probs
    slot = pc.if_else(is_leaf, 0, nodes["slot"]).to_numpy()
    threshold = nodes["threshold"].fill_null(0.0).to_numpy()
    is_level = slot_codes[slot] >= 0
    high, low = (
        pc.if_else(is_leaf, nodes["node"], nodes[s]).to_numpy() for s in ("high", "low")
    )
    # A one-hot slot is 0 or 1, so a threshold outside [0, 1) sends all rows to the same child.
    children = [
        np.where(is_level & (threshold >= 1), low, high),
        np.where(is_level & (threshold < 0), high, low),
    ]
    arrays = (
        slot_columns[slot],
        np.where(is_level, slot_codes[slot], threshold),
        is_level,
        np.column_stack(children).astype(np.intp),
        probs,
    )
    tree_boundaries = np.flatnonzero(nodes["node"].to_numpy() == 0)[1:]
    return list(zip(*(np.split(array, tree_boundaries) for array in arrays)))


def prune_tree(grown: pa.Table, max_depth: int | None, min_rows: int) -> pa.Table:
    """Prune a grown tree to the model nodes that training with stricter limits would produce.

    Nodes at `max_depth` or with fewer than `min_rows` rows become leaves. As in Spark ML, sibling
    leaves that predict the same class are merged. A leaf's `shares` are its normalized `mass`.
    """
    grown = grown.sort_by("node")
    low, high, rows = (grown[name].to_numpy() for name in ("low", "high", "rows"))
    mass = lists_to_matrix(grown["mass"]).clip(min=0)
    mass[mass.sum(axis=1) == 0] = 1
    majority = mass.argmax(axis=1)
    is_leaf = np.ones(len(grown), bool)
    keep_mask = np.arange(len(grown)) == 0
    for parents in reversed(
        list(_iter_split_levels(low, high, rows >= min_rows))[:max_depth]
    ):
        left, right = low[parents], high[parents]
        parents = parents[
            ~(is_leaf[left] & is_leaf[right] & (majority[left] == majority[right]))
        ]
        is_leaf[parents], keep_mask[low[parents]], keep_mask[high[parents]] = (
            False,
            True,
            True,
        )

    new_index = np.cumsum(keep_mask, dtype=np.int32) - 1
    nodes = {
        "tree": grown["tree"],
        "node": new_index,
        "slot": pa.array(grown["slot"].to_numpy(), mask=is_leaf),
        "threshold": pa.array(grown["threshold"].to_numpy(), mask=is_leaf),
        "low": pa.array(new_index[low], mask=is_leaf),
        "high": pa.array(new_index[high], mask=is_leaf),
        "shares": pc.if_else(
            is_leaf, ndarray_to_lists(mass / mass.sum(axis=1, keepdims=True)), None
        ),
    }
    return pa.table(nodes).filter(keep_mask)


def impure_leaf_mask(grown: pa.Table, min_depth: int) -> np.ndarray:
    """Return a boolean mask of a grown tree's impure leaves at `min_depth` or deeper."""
    low, high = (grown[name].to_numpy() for name in ("low", "high"))
    is_deep = np.zeros(len(grown), bool)
    for parents in list(_iter_split_levels(low, high, low >= 0))[min_depth - 1 :]:
        is_deep[low[parents]] = is_deep[high[parents]] = True
    return (
        is_deep
        & (low < 0)
        & (np.count_nonzero(lists_to_matrix(grown["mass"]) > 0, axis=1) > 1)
    )


def find_leaf_indices(grown: pa.Table, features: np.ndarray) -> np.ndarray:
    """Return each feature vector's leaf index in `grown`, which must be sorted by node."""
    slot, low, high = (
        grown[name].to_numpy().astype(np.intp) for name in ("slot", "low", "high")
    )
    children = np.where(low < 0, np.arange(len(low)), [high, low]).T
    tree = Tree(
        slot.clip(min=0),
        grown["threshold"].to_numpy(),
        np.zeros(len(low), bool),
        children,
    )
    return np.broadcast_to(tree.leaves(features), features.shape[1])


def extend_leaves(
    subtree: pa.Table, is_truncated: np.ndarray, rows: pa.Table, size: int
) -> list[dict]:
    """Extend the leaves of a tree of `size` nodes using a `subtree` trained on their `rows`.

    Each `node` in `rows` applies the subtree splits that partition its rows, until they are pure.
    Returns the updated and new nodes. `is_open` marks impure nodes where the subtree was truncated.
    """
    slot, threshold, low, high = (
        subtree[n].to_numpy() for n in ("slot", "threshold", "low", "high")
    )
    row_leaves, label, weight = (
        rows[name].to_numpy() for name in ("node", "label", "weight")
    )
    vectors = lists_to_matrix(rows["vector"])
    class_count = len(subtree["mass"][0])
    order = np.argsort(row_leaves, kind="stable")
    leaf_ids, offsets = np.unique(row_leaves[order], return_index=True)
    queue = [
        (node, 0, row_ids)
        for node, row_ids in zip(leaf_ids, np.split(order, offsets[1:]))
    ]
    nodes = []
    for node, pos, row_ids in queue:
        mass = np.bincount(label[row_ids], weight[row_ids], class_count)
        is_impure, split = np.count_nonzero(mass) > 1, {}
        while is_impure and low[pos] >= 0 and not split:
            goes_low = vectors[row_ids, slot[pos]] <= threshold[pos]
            if goes_low.all() or not goes_low.any():
                pos = low[pos] if goes_low[0] else high[pos]
            else:
                split = dict(
                    slot=slot[pos], threshold=threshold[pos], low=size, high=size + 1
                )
                queue += [
                    (size, low[pos], row_ids[goes_low]),
                    (size + 1, high[pos], row_ids[~goes_low]),
                ]
                size += 2
        leaf = {"node": node, "slot": -1, "threshold": 0.0, "low": -1, "high": -1}
        is_open = is_impure and not split and is_truncated[pos]
        nodes.append(
            {
                **leaf,
                **split,
                "rows": len(row_ids),
                "mass": mass,
                "is_open": bool(is_open),
            }
        )
    return nodes


def pick(values: np.ndarray, places: np.ndarray, axis: int = 0) -> np.ndarray:
    """Take values at indices known to be valid. NumPy's bounds check would double the cost."""
    return values.take(places, axis, mode="clip")


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def ndarray_to_lists(values: np.ndarray) -> pa.Array:
    """Convert an array of two or more dimensions to nested Arrow lists."""
    lists = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        lists = pa.ListArray.from_arrays(
            np.arange(0, len(lists) + 1, width, np.int32), lists
        )
    return lists


def _traverse_subtree(
    node: int, nodes: list[tuple], columns: np.ndarray
) -> np.ndarray | np.uint8:
    # A recursive closure would keep `columns` alive until the next garbage collection.
    column, threshold, is_level, children = nodes[node]
    if node in children:
        return np.uint8(node)
    high, low = (_traverse_subtree(child, nodes, columns) for child in children)
    compare = np.not_equal if is_level else np.less_equal
    goes_low = compare(columns[column], threshold).view(np.uint8)
    # Branchless per-row selection of `low` or `high`, which is much faster than `np.where`.
    return high ^ ((low ^ high) * goes_low)


def _iter_split_levels(
    low: np.ndarray, high: np.ndarray, can_split: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of the split nodes at each depth, starting from the root."""
    level = np.array([0])
    while len(parents := level[(low[level] >= 0) & can_split[level]]):
        yield parents
        level = np.concatenate([low[parents], high[parents]])
