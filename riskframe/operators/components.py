"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration reseeds the hash, labels every vertex with the ID of its lowest-hash neighbour, and merges
vertices that share a label. This removes a constant fraction of the vertices, so even a long chain takes
a logarithmic number of iterations, each cheaper than the last. Once the edge count is small enough,
the remaining graph is processed in a single task.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    xxhash64,
)

from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.workspace import stage_as_parquet

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Under 2 MB at 16 bytes per edge.
SINGLE_TASK_EDGE_LIMIT = 100_000


def connected_components(
    edges: DataFrame, single_task_limit: int = SINGLE_TASK_EDGE_LIMIT
) -> DataFrame:
    """Return ``(vertex, component)`` for each vertex connected to another by a bigint edge ``(a, b)``.

    ``component`` is the ID of a representative vertex, shared by all vertices in the component.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while edges.count() > single_task_limit:
        contraction_df = stage_as_parquet(
            _find_min_neighbours(edges, step=len(contractions)), "merges"
        )
        contractions.append(contraction_df.drop("count"))
        for endpoint in ("a", "b"):
            mapping_df = contraction_df.withColumnRenamed("vertex", endpoint)
            joined_df = lookup(
                edges,
                mapping_df.drop("count"),
                endpoint,
                "inner",
                find_hot_keys(mapping_df, endpoint),
            )
            edges = joined_df.withColumn(endpoint, col("component")).drop("component")
        edges = _normalize_edges(edges)

    labels_df = edges.groupBy().applyInArrow(
        _label_small_graph, "vertex bigint, component bigint"
    )
    for contraction_df in reversed(contractions):
        resolved_df = lookup(
            contraction_df, labels_df.toDF("component", "final"), "component"
        )
        labels_df = stage_as_parquet(
            resolved_df.select(
                "vertex", coalesce("final", "component").alias("component")
            ),
            "labels",
        )
    return labels_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return stage_as_parquet(
        canonical_df.filter(col("a") < col("b")).distinct(), "edges"
    )


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Return each vertex's new label and degree (``count``), using an aggregation that avoids skew from hub vertices.

    After the first iteration a vertex counts as its own neighbour; otherwise two adjacent vertices would just swap
    labels. In the first iteration it does not, so all the leaves of a hub are merged at once.
    """
    adjacency_df = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("vertex", "neighbour")
    )
    candidate_cols = ("neighbour", "vertex") if step else ("neighbour",)
    candidates = (
        struct(xxhash64(lit(step), name).alias("hash"), col(name).alias("name"))
        for name in candidate_cols
    )
    candidates_df = adjacency_df.select(
        "vertex", array_min(array(*candidates)).alias("offer")
    )
    return candidates_df.groupBy("vertex").agg(
        min_by("offer.name", "offer.hash").alias("component"), count("*").alias("count")
    )


def _label_small_graph(edges: pa.Table) -> pa.Table:
    """Label components with union-find: link each root to its smallest adjacent root, compress paths, and repeat."""
    vertices, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"vertex": vertices, "component": vertices[parent]})
