"""Build per-node histograms from encoded rows and use them to find the best splits.

As in Spark ML, each split maximizes Gini gain over a random subset of sqrt(n) of the n feature
slots. All randomness is derived from row keys and node ids, so the result does not depend on where
a node's histogram is computed.

A *sample* is a matrix with one column per record. Its rows hold the codes of each feature, then the
labels, then the bootstrap counts. Like `trees`, this module runs on executors and is shipped with
the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from groveworks.operators import trees

# Maximum number of histogram cells per batch of nodes.
_BATCH_CELLS = 1 << 20
_JOINED_ROWS = 1 << 19
# Lookup table of evenly spaced quantiles of the Poisson(1) distribution.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class PendingNode(NamedTuple):
    """A node waiting to be grown. `way` is its path from the root as (feature, code, side) steps."""

    tree: int
    way: tuple[tuple[int, int, bool], ...]
    id: int
    sample_seed: int

    @property
    def ids(self) -> np.ndarray:
        return np.array([self.id])

    @property
    def depth(self) -> int:
        return len(self.way)

    def children(self, node: np.void) -> Iterator[tuple[PendingNode, int]]:
        """Yield each pending child and its bootstrap count, given this node's fitted record."""
        if node["feature"] >= 0:
            for side, child_id in enumerate(child_ids(self.ids)[0].tolist()):
                step = (int(node["feature"]), int(node["code"]), bool(side))
                yield self._replace(way=(*self.way, step), id=child_id), node[
                    "draws_below"
                ][side]


class SplitConfig(NamedTuple):
    """Settings and logic for splitting the nodes of a forest.

    For each feature, `widths` is the number of codes and `is_category` says whether they are
    categories or ordered bins. If `counts_draws` is set, node row counts include bootstrap
    duplicates.
    """

    widths: np.ndarray
    is_category: np.ndarray
    class_weights: np.ndarray
    max_depth: int | None
    counts_draws: bool

    @property
    def first_slots(self) -> np.ndarray:
        """The starting slot offset of each feature, followed by the total number of slots."""
        return np.append(0, np.where(self.is_category, self.widths, 1).cumsum())

    @property
    def node_type(self) -> np.dtype:
        """The dtype of a node record. A node splits `feature` at `code`; leaves have feature -1."""
        split_fields = [
            ("id", "i8"),
            ("depth", "i4"),
            ("code", "i4"),
            ("feature", "i8"),
        ]
        stat_fields = [
            ("rows", "i8"),
            ("mass", "f8", self.class_weights.shape),
            ("draws_below", "i8", 2),
        ]
        return np.dtype(split_fields + stat_fields)

    def goes_high(
        self, feature: np.ndarray, code: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return a mask for the high child: bins above `code`, or categories equal to it."""
        return (values >= code) & ((values == code) == self.is_category[feature])

    def candidates(self, ids: np.ndarray, depth: int) -> list[np.ndarray]:
        """Return one mask per feature, marking the slots that each node may split on."""
        slot_offsets = self.first_slots
        slot_hashes = hashes(~ids, slot_offsets[-1])
        subset_size = math.ceil(math.sqrt(slot_offsets[-1]))
        mask = (slot_hashes <= np.sort(slot_hashes)[:, [subset_size - 1]]) & (
            depth != self.max_depth
        )
        return np.split(mask, slot_offsets[1:-1], axis=1)

    def count(
        self, sample: np.ndarray, node: np.ndarray, slot_masks: list[np.ndarray]
    ) -> np.ndarray:
        """Compute the per-node counts and histograms for `split` as one additive vector."""
        num_nodes = len(slot_masks[0])
        num_classes = len(self.class_weights)
        weights = sample[-1].astype(float)
        node_class_idx = node * num_classes + sample[-2]
        counts = [
            np.bincount(node, weights if self.counts_draws else None, num_nodes),
            np.bincount(node_class_idx, weights, num_nodes * num_classes),
        ]
        for codes, num_bins, slot_mask in zip(sample, self.widths, slot_masks):
            if slot_mask.any():
                histogram = np.bincount(
                    node_class_idx * num_bins + codes,
                    weights,
                    num_nodes * num_classes * num_bins,
                )
                counts.append(
                    histogram.reshape(num_nodes, -1)[slot_mask.any(axis=1)].ravel()
                )
        return np.concatenate(counts, dtype=float)

    def split(
        self,
        ids: np.ndarray,
        depth: int,
        counts: np.ndarray,
        slot_masks: list[np.ndarray],
    ) -> np.ndarray:
        """Find each node's best split. A node becomes a leaf if no candidate reduces impurity."""
        nodes = np.zeros(len(ids), self.node_type)
        num_classes = len(self.class_weights)
        row_counts, totals, counts = np.split(
            counts, [len(ids), len(ids) * (1 + num_classes)]
        )
        totals = totals.reshape(-1, num_classes, 1)
        nodes["id"], nodes["depth"], nodes["feature"], nodes["rows"] = (
            ids,
            depth,
            -1,
            row_counts,
        )
        nodes["mass"] = totals[:, :, 0] * self.class_weights
        # The tolerance prevents floating-point error from being treated as a gain.
        best_purity = self._purity(totals)[:, 0] * (1 + 1e-12)
        for feature, (num_bins, slot_mask) in enumerate(zip(self.widths, slot_masks)):
            if len(node_idx := np.flatnonzero(slot_mask.any(axis=1))):
                histogram = counts[: len(node_idx) * num_classes * num_bins].reshape(
                    -1, num_classes, num_bins
                )
                counts = counts[histogram.size :]
                low_counts = (
                    totals[node_idx] - histogram
                    if self.is_category[feature]
                    else histogram.cumsum(axis=2)
                )
                child_counts = np.array([low_counts, totals[node_idx] - low_counts])
                purity = self._purity(child_counts).sum(axis=0) * slot_mask[node_idx]
                improved = np.flatnonzero(purity.max(axis=1) > best_purity[node_idx])
                node_idx = node_idx[improved]
                code = purity.argmax(axis=1)[improved]
                best_purity[node_idx] = purity[improved, code]
                nodes["feature"][node_idx], nodes["code"][node_idx] = feature, code
                nodes["draws_below"][node_idx] = child_counts[:, improved, :, code].sum(
                    axis=2
                )
        return nodes

    def branch(self, sample: np.ndarray, bud: PendingNode) -> np.ndarray:
        """Grow the subtree rooted at `bud` from all of `sample` and return its nodes."""
        batch_size = max(
            _BATCH_CELLS // (self.widths.sum() * len(self.class_weights)), 1
        )
        node_batches = []
        stack = [(bud.ids, bud.depth, sample, np.zeros(sample.shape[1], np.intp))]
        while stack:
            ids, depth, sample, node_idx = stack.pop()
            slot_masks = self.candidates(ids, depth)
            node_batches.append(
                nodes := self.split(
                    ids, depth, self.count(sample, node_idx, slot_masks), slot_masks
                )
            )
            is_split = nodes["feature"] >= 0
            feature, code = (
                trees.pick(nodes[name], node_idx) for name in ("feature", "code")
            )
            values = trees.pick(
                sample.ravel(), feature * len(node_idx) + np.arange(len(node_idx))
            )
            low_child = np.where(is_split, 2 * is_split.cumsum(), 0) - 2
            node_idx = trees.pick(low_child, node_idx) + self.goes_high(
                feature, code, values
            )
            ids = child_ids(ids[is_split]).ravel()
            for start in range(0, len(ids), batch_size):
                in_batch = (node_idx >= start) & (node_idx < start + batch_size)
                batch_data = (
                    _filter_sample(sample, in_batch),
                    _filter_sample(node_idx, in_batch) - start,
                )
                stack.append((ids[start : start + batch_size], depth + 1, *batch_data))
        return np.concatenate(node_batches)

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return total weight * (1 - Gini impurity). Axis -2 of `counts` is the class axis."""
        weighted = counts * self.class_weights[:, None]
        return (weighted * weighted).sum(axis=-2) / np.maximum(
            weighted.sum(axis=-2), 1e-300
        )


def hashes(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first `count` values of the SplitMix64 sequence for each seed."""
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.astype(np.uint64)[:, None] + increments
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return state.view(np.int64)


def child_ids(ids: np.ndarray) -> np.ndarray:
    """Return the ids of each node's low and high children."""
    return hashes(ids, 2)


def bootstrap_counts(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return how many times each row appears in the bootstrap sample, given its hashed key."""
    multiplier = hashes(np.array([seed]), 1)[0] | 1
    return trees.pick(_POISSON, (keys * multiplier) >> 48 & 0xFFFF)


def pack(codes: np.ndarray) -> bytes:
    """Serialize a matrix of codes using the smallest dtype that fits them."""
    codes = codes.astype(np.min_scalar_type(codes.max(initial=0)), copy=False)
    return np.int32([len(codes), codes.itemsize]).tobytes() + codes.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    num_rows, itemsize = np.frombuffer(packed, np.int32, 2)
    return np.frombuffer(packed, f"u{itemsize}", offset=8).reshape(num_rows, -1)


def rebatch_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack blocks and yield their keys and codes in batches of about `_JOINED_ROWS` rows."""
    keys, codes = [], []
    for block in (block for batch in batches for block in batch.to_pylist()):
        keys.append(np.frombuffer(block["keys"], np.int64))
        codes.append(unpack(block["codes"]))
        if sum(map(len, keys)) >= _JOINED_ROWS:
            yield np.hstack(keys), np.hstack(codes)
            keys, codes = [], []
    if keys:
        yield np.hstack(keys), np.hstack(codes)


def iter_node_samples(
    batches: Iterable[pa.RecordBatch],
    rule: SplitConfig,
    pending_nodes: Sequence[PendingNode],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each pending node's index and the sampled rows that reach it, in one or more chunks."""
    for keys, codes in rebatch_blocks(batches):
        tree = None
        # Sort by tree and path so that consecutive nodes share the longest possible path prefix.
        for node_idx, node in sorted(
            enumerate(pending_nodes), key=lambda item: item[1]
        ):
            if node.tree != tree:
                tree = node.tree
                weights = bootstrap_counts(keys, node.sample_seed)
                prefix_cache = [((), np.vstack([codes, weights]), weights > 0)]
            prefix_cache = [
                entry for entry in prefix_cache if entry[0] == node.way[: len(entry[0])]
            ]
            prefix, sample, mask = prefix_cache[-1]
            for feature, code, is_high in node.way[len(prefix) :]:
                # Masking rows is cheaper than copying them until only a few remain.
                if 16 * np.count_nonzero(mask) < len(mask):
                    sample = _filter_sample(sample, mask)
                    mask = mask[mask]
                mask = mask & (
                    rule.goes_high(feature, code, sample[feature]) == is_high
                )
                prefix_cache.append((node.way[: len(prefix_cache)], sample, mask))
            yield node_idx, _filter_sample(sample, mask)


def _filter_sample(sample: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return trees.pick(sample, np.flatnonzero(mask), axis=-1)
