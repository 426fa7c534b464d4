"""Train deep trees at scale, using table scans for large nodes and one shuffle for small ones.

Spark ML scans all rows for every tree level and aggregates statistics for every node from every
partition, which makes the thousands of small nodes in a deep tree expensive. Here only nodes with
more than `BRANCH_ROWS` rows are split that way. The rows of smaller nodes are packed into a few
bytes each and shuffled to one group per node, where the whole subtree is grown locally. The cutoff
between the two strategies does not affect the resulting tree.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from groveworks.datasets import Dataset
from groveworks.functions.json_text import json_literal
from groveworks.operators import histograms, trees
from groveworks.operators.histograms import PendingNode, SplitConfig
from groveworks.operators.medians import unpivot_features
from groveworks.operators.ordered import with_running_sums
from groveworks.operators.preparation import (
    Preparation,
    impute_categorical,
    standardized,
)
from groveworks.session import checkpoint
from groveworks.sources.literal import create_literal_df
from groveworks.sources.schemas import as_struct

BRANCH_ROWS = 1 << 17
_BRANCHES_PER_TASK = 128

_PACKED = "tree int, nodes binary"
_GROWN = (
    "tree int, node int, slot int, threshold double, low int, high int, rows bigint,"
    " mass array<double>"
)


@dataclass(frozen=True)
class BinnedRows:
    """Training rows stored as `blocks` of hashed `keys` and `codes` (features, then the label).

    Numeric features are encoded as bin indices based on their `thresholds`, and categorical
    features as level indices.
    """

    blocks: DataFrame
    thresholds: Sequence[Sequence[float]]
    level_counts: Sequence[int]
    class_count: int

    @classmethod
    def of(
        cls, df: DataFrame, dataset: Dataset, preparation: Preparation
    ) -> BinnedRows:
        """Encode the rows that `preparation` was fitted on, preserving their partitioning."""
        numeric = {
            s.feature: standardized(s) for s in preparation.slots if s.level is None
        }
        levels = {
            feature: [
                slot.level for slot in preparation.slots if slot.feature == feature
            ]
            for feature in dataset.categorical
        }
        bin_edges = (
            _compute_bin_thresholds(
                unpivot_features(df, numeric), dataset.learner.max_bins
            )
            if numeric
            else {}
        )
        thresholds = [bin_edges[feature] for feature in numeric]
        level_codes = [
            F.array_position(
                json_literal(categories, "array<string>"), impute_categorical(feature)
            )
            - 1
            for feature, categories in levels.items()
        ]

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                keys, *values = (column.to_numpy() for column in batch.columns)
                bins = list(map(np.searchsorted, thresholds, values))
                codes = histograms.pack(np.array([*bins, *values[len(bins) :]]))
                yield pa.record_batch({"keys": [keys.tobytes()], "codes": [codes]})

        columns = [F.xxhash64(dataset.key), *numeric.values(), *level_codes]
        columns.append(F.col(dataset.label).cast("int"))
        projected = df.select(
            *(column.alias(f"c{i}") for i, column in enumerate(columns))
        )
        blocks = checkpoint(
            projected.mapInArrow(encode_batches, "keys binary, codes binary")
        )
        return cls(
            blocks, thresholds, list(map(len, levels.values())), dataset.class_count
        )

    def class_totals(self, seed: int | None = None) -> list[float]:
        """Count the rows per class, using the shared bootstrap sample if `seed` is given."""
        class_count = self.class_count

        def count_classes(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, codes in histograms.rebatch_blocks(blocks):
                weights = (
                    np.ones(len(keys))
                    if seed is None
                    else histograms.bootstrap_counts(keys, seed)
                )
                totals = np.bincount(codes[-1], weights, class_count)
                yield pa.record_batch({"label": range(class_count), "total": totals})

        totals = self.blocks.mapInArrow(
            count_classes, "label long, total double"
        ).groupBy("label")
        return [total for _, total in sorted(totals.sum("total").collect())]

    def grow(
        self,
        class_weights: Sequence[float],
        tree_count: int,
        max_depth: int | None,
        seed: int,
        share_sample: bool,
        output_dir: str,
    ) -> DataFrame:
        """Grow trees to `max_depth` (unlimited if None) on per-tree or shared bootstrap samples.

        The trees use the format described in `trees`, are numbered from 0 and are written under
        `output_dir`.
        """
        widths = np.array(
            [*(len(edges) + 1 for edges in self.thresholds), *self.level_counts]
        )
        is_category = np.arange(len(widths)) >= len(self.thresholds)
        rule = SplitConfig(
            widths, is_category, np.array(class_weights), max_depth, not share_sample
        )
        roots = histograms.hashes(np.array([seed]), tree_count)[0].tolist()
        large_nodes = [
            PendingNode(n, (), root, seed if share_sample else root)
            for n, root in enumerate(roots)
        ]
        top_nodes, small_nodes = [], []
        while large_nodes:
            splits = _split_in_one_pass(self.blocks, rule, large_nodes)
            large_nodes = []
            for pending, node in splits:
                top_nodes.append((pending.tree, node.tobytes()))
                for child, n_samples in pending.children(node):
                    (large_nodes if n_samples > BRANCH_ROWS else small_nodes).append(
                        child
                    )

        spark = self.blocks.sparkSession
        location = f"{output_dir}/{uuid.uuid4().hex}"
        packed = create_literal_df(spark, top_nodes, _PACKED).union(
            _grow_subtrees(self.blocks, rule, small_nodes)
        )
        self._assembled(packed, rule).write.parquet(location)
        return spark.read.schema(_GROWN).parquet(location)

    def _assembled(self, packed: DataFrame, rule: SplitConfig) -> DataFrame:
        """Index the nodes of each tree and decode their splits into slots and thresholds."""
        schema = to_arrow_schema(as_struct(_GROWN))
        code_offsets = rule.widths.cumsum() - rule.widths
        by_code = [[*edges, math.inf] for edges in self.thresholds] + [
            [0.5] * sum(self.level_counts)
        ]
        thresholds = np.concatenate(by_code)

        def assemble_tree(group: pa.Table) -> pa.Table:
            nodes = np.frombuffer(b"".join(group["nodes"].to_pylist()), rule.node_type)
            nodes = nodes[np.lexsort([nodes["id"], nodes["depth"]])]
            feature = nodes["feature"]
            code = nodes["code"]
            id_order = nodes["id"].argsort()
            is_split = feature >= 0
            children = np.full((len(nodes), 2), -1)
            child_ids = histograms.child_ids(nodes["id"][is_split])
            children[is_split] = id_order[
                np.searchsorted(nodes["id"][id_order], child_ids)
            ]
            slot = rule.first_slots[feature] + code * rule.is_category[feature]
            columns = [
                np.full(len(nodes), group["tree"][0].as_py()),
                np.arange(len(nodes)),
                np.where(is_split, slot, -1),
                np.where(is_split, thresholds[code_offsets[feature] + code], 0.0),
                *children.T,
                nodes["rows"].copy(),
                trees.ndarray_to_lists(nodes["mass"]),
            ]
            return pa.table(columns, schema=schema)

        return packed.groupBy("tree").applyInArrow(assemble_tree, _GROWN)


def _compute_bin_thresholds(values: DataFrame, max_bins: int) -> dict[str, list[float]]:
    """Return the midpoints between the exact quantile bins of each `feature`.

    A feature with at most `max_bins` distinct values gets one bin per value.
    """
    counts = values.groupBy("feature", "value").agg(
        F.count("*").alias("n"), F.lit(1).alias("one")
    )
    ranked = with_running_sums(counts, ["feature"], ["value"], ["n", "one"])
    quantile = f"floor((running_n - n / 2) * {max_bins} / total_n)"
    bin_index = F.expr(f"IF(total_one > {max_bins}, {quantile}, running_one)")
    ranges = ranked.groupBy("feature", bin_index).agg(F.min("value"), F.max("value"))
    bins = {}
    for feature, _, min_value, max_value in sorted(ranges.collect()):
        bins.setdefault(feature, []).append((min_value, max_value))
    return {
        feature: [lower / 2 + upper / 2 for (_, lower), (upper, _) in pairwise(bounds)]
        for feature, bounds in bins.items()
    }


def _split_in_one_pass(
    blocks: DataFrame, rule: SplitConfig, frontier: list[PendingNode]
) -> list[tuple[PendingNode, np.void]]:
    """Pair each pending node with its split, using histograms merged across all partitions."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, sample in histograms.iter_node_samples(batches, rule, frontier):
            feature_mask = rule.candidates(frontier[i].ids, frontier[i].depth)
            counts = rule.count(
                sample, np.zeros(sample.shape[1], np.intp), feature_mask
            )
            yield pa.record_batch({"bud": [i], "counts": [counts.tobytes()]})

    def split_node(group: pa.Table) -> pa.Table:
        pending = frontier[group["bud"][0].as_py()]
        counts = sum(map(np.frombuffer, group["counts"].to_pylist()))
        node = rule.split(
            pending.ids,
            pending.depth,
            counts,
            rule.candidates(pending.ids, pending.depth),
        )
        return pa.table({"bud": group["bud"][:1], "node": [node.tobytes()]})

    partials = blocks.mapInArrow(build_histograms, "bud long, counts binary")
    splits = (
        partials.groupBy("bud")
        .applyInArrow(split_node, "bud long, node binary")
        .collect()
    )
    return [(frontier[i], np.frombuffer(node, rule.node_type)[0]) for i, node in splits]


def _grow_subtrees(
    blocks: DataFrame, rule: SplitConfig, frontier: list[PendingNode]
) -> DataFrame:
    """Grow the full subtree rooted at each pending node and return its packed `nodes`."""

    def pack_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, sample in histograms.iter_node_samples(batches, rule, frontier):
            packed = histograms.pack(sample)
            # Use zstd: the codes have low cardinality, but too few repeated sequences for
            # Spark's default shuffle codec.
            compressed = pa.compress(packed, "zstd", asbytes=True)
            yield pa.record_batch(
                {"bud": [i], "piece": [compressed], "size": [len(packed)]}
            )

    def grow_subtree(group: pa.Table) -> pa.Table:
        pending = frontier[group["bud"][0].as_py()]
        chunks = (
            pa.decompress(row["piece"], row["size"], "zstd")
            for row in group.to_pylist()
        )
        nodes = rule.branch(np.hstack(list(map(histograms.unpack, chunks))), pending)
        return pa.table({"tree": np.int32([pending.tree]), "nodes": [nodes.tobytes()]})

    samples = blocks.mapInArrow(pack_samples, "bud long, piece binary, size long")
    n_tasks = len(frontier) // _BRANCHES_PER_TASK + 1
    return (
        samples.repartition(n_tasks, "bud")
        .groupBy("bud")
        .applyInArrow(grow_subtree, _PACKED)
    )
