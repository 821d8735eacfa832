"""Connected components of a graph given as an edge list of ids.

Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The small-star step merges all nodes connected within a
chunk of edges, which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from patchscout.llm.cluster import (
    intermediate_tables,
    materialize,
    releasing_shuffles,
    prepare_for_skew_join,
)
from patchscout.llm.tasks import Columns, map_groups, map_partitions

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_CHUNK = 500_000


def local_components(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each node ``0 .. size - 1`` of a chunk with the smallest node in its connected component."""
    labels = np.arange(size)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (grandparents := labels[labels])).any():
            labels = grandparents
        src, dst = labels[src], labels[dst]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (the smallest id in its component) for a two-column edge list.

    The smallest node of each component is omitted. No step needs all of a node's edges in one task: the
    first contraction leaves each node one edge per chunk, and the join on ``parent`` can be split.
    """
    with intermediate_tables(links.sparkSession):
        edges = materialize(
            map_partitions(links.toDF("node", "parent"), _contract_chunks, EDGE_SCHEMA),
            "edges",
        )
        while not _is_star_forest(edges):
            relinked = _jump_pointers(edges).repartition("node")
            edges = materialize(
                map_groups(
                    relinked, "node", _contract, EDGE_SCHEMA, limit=16 * EDGES_PER_CHUNK
                ),
                "edges",
            )
    return edges.toDF("node", "component_id")


def with_components(df: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add ``component_id`` by joining on the ``node`` column. An isolated node is its own component."""
    joined = df.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component_id", coalesce("component_id", node))


def _contract(
    edges: pa.RecordBatch, _groups: np.ndarray | None = None
) -> Iterator[Columns]:
    ids, endpoints = np.unique(
        np.stack([edges["node"], edges["parent"]]), return_inverse=True
    )
    roots = ids[local_components(*endpoints.reshape(2, -1), len(ids))]
    yield {"node": ids[roots < ids], "parent": roots[roots < ids]}


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= EDGES_PER_CHUNK:
            yield from _contract(pa.concat_batches(buffer))
            buffer = []
        buffer.append(batch)
    if buffer:
        yield from _contract(pa.concat_batches(buffer))


def _jump_pointers(edges: DataFrame) -> DataFrame:
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = edges.join(prepare_for_skew_join(min_parents), "parent", "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr("stack(2, node, 1, 0, parent, 0, 1) AS (id, child, hub)")
    violations = (
        roles.groupBy("id")
        .agg((F.sum("child") + F.max("hub")).alias("roles"))
        .where("roles > 1")
    )
    with releasing_shuffles(edges.sparkSession):
        return violations.count() == 0
