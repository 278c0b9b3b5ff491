"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is contracted into its minimum-hash neighbour, which shrinks the graph by a constant factor regardless of
its diameter. Once few enough edges remain, they are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
)

from tidemill.functions.hashing import seeded_hash
from tidemill.operators.joins import lookup_join
from tidemill.workspace import (
    release_tables,
    materialize,
    materialize_result,
    replace_materialized_table,
)

# Maximum number of edges processed in a single task (4 MB).
EDGES_PER_TASK = 250_000


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the minimum node reachable over the undirected edges ``(src[i], dst[i])``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, (src, dst) = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {"node": nodes, "component": nodes[label_components(src, dst, len(nodes))]}
        )


def relabel_nodes(
    df: DataFrame, column: str, components: DataFrame, *, row_id: str
) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes are left unchanged."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_name")
    )
    joined = lookup_join(df, lookup, column, "left", row_id=row_id)
    return joined.withColumn(column, coalesce("_name", column)).select(df.columns)


def cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge with their component ids and drop self-loops."""
    partly_relabelled = materialize(
        relabel_nodes(edges, "a", components, row_id="b").distinct()
    )
    return relabel_nodes(partly_relabelled, "b", components, row_id="a").where(
        col("a") != col("b")
    )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the minimum hash among itself and its neighbours."""
    min_hash_endpoint = when(
        seeded_hash(seed, "a") < seeded_hash(seed, "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", seeded_hash(seed, "offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    cross_edges = cross_component_edges(edges, leaders)
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the edges ``(a, b)``. A component's id is its minimum node."""
    edges = materialize(edges.select("a", "b"))
    contractions = []
    while edges.count() > EDGES_PER_TASK:
        contractions.append(materialize(_find_leaders(edges, seed=len(contractions))))
        previous_edges = edges
        edges = materialize_result(
            edges.sparkSession, partial(_contract_edges, edges, contractions[-1])
        )
        release_tables(previous_edges)

    components = replace_materialized_table(
        edges, edges.coalesce(1).mapInArrow(_finish, "node bigint, component bigint")
    )
    if not contractions:
        return components
    for leaders in reversed(contractions):
        components = replace_materialized_table(
            components, relabel_nodes(leaders, "component", components, row_id="node")
        )
    min_node_ids = materialize(
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    components = replace_materialized_table(
        components, relabel_nodes(components, "component", min_node_ids, row_id="node")
    )
    release_tables(min_node_ids, *contractions)
    return components
