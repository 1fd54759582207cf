"""Assign documents to connected components of a similarity graph without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.skew import join_lookup
from larder.scratch import materialize


def spanning_edges(
    node_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges, given as ``left`` and ``right`` indices into ``node_ids``, to a forest with the same components.

    Each node is linked to the smallest id in its component, so tasks that see the same nodes emit the same edges.
    """
    nodes, codes = np.unique(node_ids, return_inverse=True)
    left = codes[left]
    right = codes[right]
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[parent[non_roots]], nodes[non_roots]


def with_component_ids(
    df: DataFrame, key_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``doc_id`` among rows whose keys are equal or in the same component.

    ``components`` maps each linked key (``node``) to its ``component``. Rows with a null key get their own
    ``doc_id``. ``df`` is scanned more than once, so pass a stored table or a materialized DataFrame.
    """
    packed = df.select(
        F.struct("*").alias("row"), "doc_id", F.col(key_col).alias("node")
    )
    by_key = packed.filter(F.col("node").isNotNull()).groupBy("node")
    key_stats = by_key.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    ).join(components, "node", "left")
    matched_keys = key_stats.filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    matched_keys = materialize(
        matched_keys.select(
            "node", "doc_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_ids = materialize(
        matched_keys.groupBy("component").agg(F.min("doc_id").alias("first"))
    )
    min_id_by_key = materialize(
        join_lookup(matched_keys, min_ids, ["component"], spread_by=["node"]).select(
            "node", "first"
        )
    )
    joined = join_lookup(packed, min_id_by_key, ["node"], spread_by=["doc_id"])
    return joined.select(
        F.col("row").withField(output_col, F.coalesce("first", "doc_id")).alias("row")
    ).select("row.*")
