"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.llm.frames import with_group_totals
from groveworks.session import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the length of the
    longest path, and high-degree nodes are salted to avoid skew.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = checkpoint(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.union(edges_df.select("root", "node"))
    min_node_agg = (F.min, F.least("node", "root"))
    with_min_df = with_group_totals(
        bidirectional_df, ["node"], ["root"], least=min_node_agg
    )
    return with_min_df.filter("root > node").selectExpr("root AS node", "least AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_df = with_group_totals(
        edges_df, ["node"], ["root"], least=(F.min, F.col("root"))
    )
    return with_min_df.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, upward)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("upward").alias("upward"), F.count("*").alias("n")
    )
    return degrees_df.filter("upward = 1 AND n > 1").count() == 0
