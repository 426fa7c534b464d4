"""Cluster near-duplicate documents by the Jaccard similarity of their word n-gram sets.

1. Compute MinHash band hashes for each text. Texts with identical n-grams are deduplicated to a
   single representative, the first document.
2. Shuffle by band hash and filter out representatives with no band collisions.
3. Assign the remaining candidates to size-bounded blocks, co-locating similar texts and merging
   small neighbouring buckets. Two blocks that share a band hash form a block pair, so every
   candidate pair belongs to exactly one block pair.
4. Compare the full n-gram sets within each block pair. Tasks emit one row per matched document
   rather than one per match, and connected components merges the local groups into clusters.

In a skewed bucket of near-duplicates, the number of block pairs grows quadratically. However,
Jaccard distance is a metric, so by the triangle inequality all texts within half the maximum
distance of a pivot match each other. This *core* is found in one pass, and its links are counted
without pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groveworks.llm import buffers
from groveworks.llm.components import connected_components
from groveworks.llm.frames import (
    DOC_KEY_TYPE,
    join_on_document_key,
    select_keyed_texts,
    unpack_row,
    with_group_totals,
)
from groveworks.llm.minhash import LshBanding, jaccard_matrix, hash_word_ngrams
from groveworks.operators.joins import join_lookup
from groveworks.session import checkpoint

# Buckets that fill at most this fraction of a block are merged into shared blocks.
_SMALL_HOME = 1 / 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their sets of `gram_words`-word n-grams have a Jaccard similarity of at
    least `threshold`. A pair exactly at the threshold is found with probability `recall`, using at
    most `max_hashes` hashes; recall is higher for more similar pairs.

    A block holds about `block_docs` texts or `block_grams` n-grams. A bucket that fills more than
    `crowd_blocks` blocks is treated as skewed and gets an extra pass to find its core.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 160
    block_docs: int = 1024
    block_grams: int = 1 << 19
    crowd_blocks: int = 32


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other similar rows) for each row.

    A cluster is a connected component of the similarity graph, and `class_id` is its minimum id.
    Texts are lowercased and split on ASCII whitespace. A text shorter than one n-gram matches only
    texts with the same words, and null or empty texts match nothing. Duplicate rows count as copies
    of each other. `n_copies` is the number of rows with identical n-grams, including this one.
    """
    return _build_clusters(docs, config).selectExpr(
        "doc.doc_id", "root.doc_id AS class_id", "n_links", "copies AS n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each `cluster_near_duplicates` cluster."""
    representatives = _build_clusters(docs, config).where("doc = root").select("doc")
    return unpack_row(
        join_on_document_key(docs, representatives, "left_semi").dropDuplicates(["doc"])
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    signatures = checkpoint(_compute_signatures(texts, config))
    aggregations = {"first": (F.min, F.col("doc")), "copies": (F.sum, F.lit(1))}
    nonempty_docs = with_group_totals(
        signatures.where("n_grams > 0"), ["content"], ["doc"], **aggregations
    )
    nonempty_docs = checkpoint(nonempty_docs)
    # Node ids are only used for blocking, so hash collisions do not affect correctness.
    representatives = nonempty_docs.where("doc = first").withColumn(
        "node", F.xxhash64("content")
    )

    shared_bands = _find_shared_bands(representatives)
    members = _assign_blocks(_candidates(representatives, shared_bands, config))
    skewed_members = members.where(F.col("parts") > config.crowd_blocks)
    if has_skew := skewed_members.count() > 0:
        cores = _find_core_members(skewed_members, texts, config).withColumn(
            "is_core", F.lit(True)
        )
        members = _assign_blocks(
            members.drop("is_core").join(cores, "doc", "left").fillna(False)
        )

    members = _merge_small_buckets(members, shared_bands)
    block_pair_docs = _with_text(members, texts).join(
        _build_block_pairs(members, shared_bands), "block"
    )
    matches = _verify_candidates(block_pair_docs, config)
    matches = checkpoint(
        matches.union(_link_core_members(members)) if has_skew else matches
    )

    roots = connected_components(matches.select("doc", "root")).withColumnRenamed(
        "node", "doc"
    )
    degrees = matches.groupBy("doc").agg(F.sum("links").alias("links"))
    cluster_lookup = checkpoint(
        degrees.join(roots, "doc", "left").withColumnRenamed("doc", "first")
    )
    clusters = join_lookup(
        nonempty_docs.select("doc", "first", "copies"),
        cluster_lookup,
        "first",
        "left",
        "doc",
    )
    empty_docs = signatures.where("n_grams = 0").selectExpr(
        "doc", "doc AS root", "0L", "1L"
    )
    return clusters.selectExpr(
        "doc",
        "nvl(root, first) AS root",
        "nvl(links, 0) + copies - 1 AS n_links",
        "copies",
    ).union(empty_docs)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's n-gram count, 128-bit n-gram digest (`content`) and LSH `bands`."""
    banding = LshBanding.for_recall(config.threshold, config.recall, config.max_hashes)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.rebatch_by_bytes(batches):
            ngrams, offsets = hash_word_ngrams(batch["text"], config.gram_words)
            bands = banding.hashes(ngrams, np.unique(offsets)).view(np.int64).ravel()
            prefix_sums = [
                buffers.lengths_to_offsets(h.view(np.int64))
                for h in (ngrams, buffers.mix64(ngrams))
            ]
            digests = np.column_stack(
                [np.diff(prefix_sum[offsets]) for prefix_sum in prefix_sums]
            )
            ngram_counts = np.diff(offsets)
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_grams": ngram_counts,
                    "content": buffers.rows_to_binary(digests),
                    "bands": buffers.to_list_array(
                        bands,
                        banding.bands * buffers.lengths_to_offsets(ngram_counts > 0),
                    ),
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, n_grams long, content binary, bands array<long>"
    return texts.mapInArrow(hash_batches, schema)


def _find_shared_bands(representatives: DataFrame) -> DataFrame:
    """Return the `band` hashes each `node` shares with others, and their minimum node (`least`)."""
    node_bands = representatives.select("node", F.explode("bands").alias("band"))
    aggregations = {"least": (F.min, F.col("node")), "greatest": (F.max, F.col("node"))}
    shared_bands = with_group_totals(
        node_bands, ["band"], ["node"], **aggregations
    ).where("least < greatest")
    return checkpoint(shared_bands.drop("greatest"))


def _candidates(
    representatives: DataFrame, shared_bands: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each `doc` that shares a band, with its bucket (`home`) and block fraction (`share`)."""
    # Near-duplicates almost always share a band with their minimum node, so they land in one bucket.
    buckets = shared_bands.groupBy("node").agg(F.min("least").alias("home"))
    # A minimum weight for short texts bounds a block's document count as well as its n-gram count.
    block_fraction = F.greatest(
        F.col("n_grams") / config.block_grams, F.lit(1 / config.block_docs)
    )
    weighted_docs = representatives.select(
        "doc", "node", "copies", block_fraction.alias("share")
    )
    return (
        weighted_docs.join(buckets, "node")
        .distinct()
        .withColumn("is_core", F.lit(False))
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each bucket's core and non-core rows separately into ceil(`parts`) blocks."""
    keys = ["home", "is_core"]
    size_agg = (F.sum, F.col("share"))
    sized_candidates = with_group_totals(
        candidates.drop("parts"), keys, ["node"], parts=size_agg
    )
    block_id = F.xxhash64(*keys, F.pmod("node", F.ceil("parts")))
    return checkpoint(sized_candidates.withColumn("block", block_id))


def _merge_small_buckets(members: DataFrame, shared_bands: DataFrame) -> DataFrame:
    """Merge small buckets with the same largest neighbour (`anchor`) into shared blocks.

    Loosely similar texts spread over many small buckets that all share bands. A text is replicated
    once per neighbouring block, so one block per bucket would mean one copy for each such bucket.
    """
    band_buckets = shared_bands.join(members, "node").selectExpr(
        "least", "home", "struct(parts, home) AS anchor"
    )
    largest_buckets = band_buckets.groupBy("least").agg(F.max("anchor").alias("anchor"))
    small_buckets = band_buckets.selectExpr("least", "home", "anchor.parts").where(
        F.col("parts") <= _SMALL_HOME
    )
    by_bucket = small_buckets.join(largest_buckets, "least").groupBy("home")
    anchors = by_bucket.agg(
        F.max("anchor")["home"].alias("anchor"), F.max("parts").alias("share")
    )
    anchors = checkpoint(anchors)
    block_counts = anchors.groupBy("anchor").agg(F.ceil(F.sum("share")).alias("blocks"))
    merged_block_id = F.xxhash64(
        F.lit("pooled"), "anchor", F.pmod("home", "blocks")
    ).alias("pooled")
    joined = members.join(
        anchors.join(block_counts, "anchor").select("home", merged_block_id),
        "home",
        "left",
    )
    can_merge = ~F.col("is_core") & (F.col("parts") <= _SMALL_HOME)
    block_id = F.coalesce(F.when(can_merge, F.col("pooled")), "block")
    return checkpoint(joined.withColumn("block", block_id).drop("pooled"))


def _with_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    assignments = members.select("doc", "copies", "home", "block")
    return texts.join(assignments, "doc").dropDuplicates(["doc"])


def _find_core_members(
    skewed_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each `doc` within half the maximum Jaccard distance of its bucket's first document."""

    def filter_near_pivot(block: pa.Table, pivot: pa.Table) -> pa.Table:
        combined_texts = pa.concat_arrays(
            [*pivot["text"].chunks, *block["text"].chunks]
        )
        ngrams = hash_word_ngrams(combined_texts, config.gram_words)
        indices = np.arange(len(combined_texts))
        is_near = (
            jaccard_matrix(*ngrams, indices[:1], indices[1:])
            >= (1 + config.threshold) / 2
        )
        return block.select(["doc"]).cast(to_arrow_schema(schema)).filter(is_near[0])

    schema = StructType.fromDDL(f"doc {DOC_KEY_TYPE}")
    skewed_docs = checkpoint(_with_text(skewed_members, texts))
    first_docs = (
        skewed_members.groupBy("home")
        .agg(F.min("doc").alias("doc"))
        .join(skewed_docs["doc", "text"], "doc")
    )
    pivots = skewed_members.select("home", "block").distinct().join(first_docs, "home")
    pivots = pivots.selectExpr("block AS pivot_block", "text AS text").groupBy(
        "pivot_block"
    )
    return (
        skewed_docs.groupBy("block")
        .cogroup(pivots)
        .applyInArrow(filter_near_pivot, schema)
    )


def _link_core_members(members: DataFrame) -> DataFrame:
    """Count the links within each core, in the output format of `_verify_candidates`."""
    aggregations = {"root": (F.min, F.col("doc")), "size": (F.sum, F.col("copies"))}
    cores = with_group_totals(
        members.where("is_core"), ["home"], ["node"], **aggregations
    )
    return cores.selectExpr("doc", "root", "size - copies AS links")


def _build_block_pairs(members: DataFrame, shared_bands: DataFrame) -> DataFrame:
    """Map each `block` to its (`low`, `high`) block pairs, excluding pairs within a single core."""
    # Pair each core as a single unit before expanding it into its blocks.
    units = members.withColumn("unit", F.expr("IF(is_core, home, block)"))
    band_units = (
        shared_bands.join(units, "node").select("band", "unit", "is_core").distinct()
    )
    other_units = band_units.selectExpr("band", "unit AS other")
    unit_pairs = band_units.join(other_units, "band").where(
        "unit < other OR (unit = other AND NOT is_core)"
    )
    blocks = units.select("unit", "block").distinct()
    block_pairs = (
        unit_pairs.select("unit", "other")
        .distinct()
        .join(blocks.toDF("unit", "low"), "unit")
        .join(blocks.toDF("other", "high"), "other")
    )
    return block_pairs.selectExpr(
        "low", "high", "explode(array_distinct(array(low, high))) AS block"
    )


def _verify_candidates(
    block_pair_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each matched `doc` per block pair, with its `links` count and component's `root`."""
    schema = StructType.fromDDL(f"doc {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}, links long")

    def verify_block_pair(group: pa.Table) -> pa.Table:
        group = (
            group.combine_chunks()
            .to_batches()[0]
            .sort_by("doc", null_placement="at_start")
        )
        low, high = (
            np.flatnonzero(pc.equal(group["block"], group[side]))
            for side in ("low", "high")
        )
        ngrams = hash_word_ngrams(group["text"], config.gram_words)
        adjacency = np.zeros((len(group), len(group)), np.bool_)
        adjacency[np.ix_(low, high)] = (
            jaccard_matrix(*ngrams, low, high) >= config.threshold
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ group["copies"].to_numpy()
        columns = [
            group["doc"],
            group["doc"].take(_find_component_roots(adjacency)),
            link_counts,
        ]
        return pa.table(columns, schema=to_arrow_schema(schema)).filter(link_counts > 0)

    return block_pair_docs.groupBy("low", "high").applyInArrow(
        verify_block_pair, schema
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in the connected component of each row of an adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
