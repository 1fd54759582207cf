"""Graph reachability over ``source``/``target`` edge lists, in a logarithmic number of iterations."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.rows import union_all
from larder.operators.skew import join_lookup, pair_join
from larder.scratch import materialize

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every edge endpoint. A component's ID is an arbitrary node in it.

    Each iteration finds the components within each partition, assigns every node to its lowest-ranked
    local root, and contracts nodes that share a root. Ranks are rehashed with a new seed in every
    iteration, so even a single long chain shrinks by a roughly constant factor.
    """
    edges = materialize(edges.select("source", "target"))
    root_mappings: list[DataFrame] = []
    while (edge_count := edges.count()) > edges_per_task:
        partitioned = edges.repartition(
            math.ceil(edge_count / edges_per_task), "source", "target"
        )
        local_roots = _local_components(partitioned, seed=len(root_mappings))
        roots = materialize(
            local_roots.groupBy("node").agg(
                F.min_by("component", "rank").alias("component")
            )
        )
        root_mappings.append(roots)
        edges = materialize(_contract_edges(edges, roots))

    # The remaining edges fit in a single task.
    components = _local_components(edges.coalesce(1), seed=len(root_mappings)).drop(
        "rank"
    )
    for roots in reversed(root_mappings):
        component_lookup = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        joined = join_lookup(roots, component_lookup, ["component"], spread_by=["node"])
        components = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return materialize(components)


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in [("source", "target"), ("target", "source")]:
        root_lookup = roots.select(
            F.col("node").alias(endpoint),
            F.col("component").alias(f"{endpoint}_leader"),
        )
        edges = join_lookup(edges, root_lookup, [endpoint], spread_by=[other_endpoint])
    root_cols = ["source_leader", "target_leader"]
    contracted = edges.select(
        F.least(*root_cols).alias("source"), F.greatest(*root_cols).alias("target")
    )
    return contracted.where(F.col("source") != F.col("target")).distinct()


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node it is connected to within each partition."""

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        if not pdfs:
            return
        edges_pdf = pd.concat(pdfs)
        codes, nodes = pd.factorize(
            np.concatenate([edges_pdf.source, edges_pdf.target])
        )
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([edges_pdf.source_rank, edges_pdf.target_rank])
        rank_order = np.argsort(ranks)
        endpoints = np.argsort(rank_order)[codes].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        root_indices = rank_order[parent]
        yield pd.DataFrame(
            {
                "node": nodes[rank_order],
                "component": nodes[root_indices],
                "rank": ranks[root_indices],
            }
        )

    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ["source", "target"]
        }
    )
    node_type = edges.schema["source"].dataType.simpleString()
    return ranked.mapInPandas(
        label_partition, f"node {node_type}, component {node_type}, rank long"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Edges are directed and must be distinct. Once all distances up to a given depth are known, any longer
    shortest path up to twice that depth is a path of exactly that depth followed by a known one. Each
    iteration therefore doubles the depth, and the search terminates even on cyclic graphs.
    """
    direct_paths = edges.where(F.col("source") != F.col("target")).select(
        "source", "target", F.lit(1).alias("distance")
    )
    path_dfs, depth = [materialize(direct_paths)], 1
    while not (frontier := path_dfs[-1].where(F.col("distance") == depth)).isEmpty():
        known_paths = union_all(path_dfs)
        prefixes = frontier.select("source", F.col("target").alias("via"))
        suffixes = known_paths.select(
            F.col("source").alias("via"),
            "target",
            (F.col("distance") + depth).alias("distance"),
        )
        paths = pair_join(prefixes, suffixes, ["via"]).where(
            F.col("source") != F.col("target")
        )
        shortest = paths.groupBy("source", "target").agg(
            F.min("distance").alias("distance")
        )
        path_dfs.append(
            materialize(shortest.join(known_paths, ["source", "target"], "left_anti"))
        )
        depth *= 2
    return union_all(path_dfs)
