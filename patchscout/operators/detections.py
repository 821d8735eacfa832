"""Group adjacent match anchors into detections using connected components on the pixel grid.

Anchors are first labelled within grid cells, whose area bounds the work per task. Cells overlap
by one pixel, and the few labels that share an anchor in an overlap are then merged with joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    count,
    expr,
    struct,
)

from patchscout.batches import OutputChunk, map_batches
from patchscout.functions.scores import is_accepted
from patchscout.operators.placements import PAIR_KEYS
from patchscout.sources.storage import checkpoint

CELL_SIDE = 256


def group_adjacent(reports: DataFrame, cell_side: int = CELL_SIDE) -> DataFrame:
    """Return one row per connected component of accepted anchors, for each image and template.

    Anchors are adjacent if they differ by at most 1 on both axes. Each row has the inclusive bounding box,
    ``first_y`` (the smallest y at ``x_min``), ``anchor_count`` and ``best_coefficient``.
    """
    anchors = (
        reports.where(is_accepted())
        .groupBy(*PAIR_KEYS, "x", "y")
        .agg(F.max("coefficient").alias("coefficient"))
    )
    labelled = checkpoint(_label_within_cells(anchors, cell_side))
    overlap_edges = (
        labelled.where("shared")
        .groupBy(*PAIR_KEYS, "x", "y")
        .agg(collect_set("label").alias("labels"))
        .selectExpr(*PAIR_KEYS, "explode(labels) AS label", "array_min(labels) AS root")
        .where("label > root")
    )
    merged = labelled.where("home").join(
        _resolve_roots(overlap_edges), [*PAIR_KEYS, "label"], "left"
    )
    return (
        merged.groupBy(*PAIR_KEYS, coalesce("root", "label").alias("detection"))
        .agg(
            F.min("x").alias("x_min"),
            expr("min(struct(x, y)).y AS first_y"),
            F.max("x").alias("x_max"),
            F.min("y").alias("y_min"),
            F.max("y").alias("y_max"),
            count("*").alias("anchor_count"),
            F.max("coefficient").alias("best_coefficient"),
        )
        .drop("detection")
    )


def _label_within_cells(anchors: DataFrame, side: int) -> DataFrame:
    """Return one row per anchor and containing cell, with a ``label`` for its component in that cell.

    ``home`` marks an anchor's primary copy; ``shared`` marks every copy of an anchor that is in several cells.
    """
    shift = side // 16
    for axis in "xy":
        cell_expr = f"explode(sequence(floor(({axis} + {shift}L - 1) / {side}), floor(({axis} + {shift}L) / {side})))"
        anchors = anchors.withColumn(f"cell_{axis}", expr(cell_expr))
        anchors = anchors.withColumn(
            f"local_{axis}", expr(f"{axis} + {shift}L - cell_{axis} * {side}")
        )
    members = collect_list(struct("x", "y", "coefficient", "local_x", "local_y")).alias(
        "members"
    )

    def label_batch(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        row = batch["members"].value_parent_indices().to_numpy()
        x, y, coefficient, local_x, local_y = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        roots = _label_adjacent_positions(
            (row * (side + 2) + local_x) * (side + 2) + local_y, side + 2
        )
        yield {
            "row": row,
            "x": x,
            "y": y,
            "coefficient": coefficient,
            "label": (x[roots].astype(np.int64) << 32) | y[roots].astype(np.uint32),
            "home": (local_x < side) & (local_y < side),
            "shared": (local_x % side == 0) | (local_y % side == 0),
        }

    schema = (
        "x int, y int, coefficient double, label bigint, home boolean, shared boolean"
    )
    return map_batches(
        anchors.groupBy(*PAIR_KEYS, "cell_x", "cell_y").agg(members),
        label_batch,
        schema,
        PAIR_KEYS,
    )


def _label_adjacent_positions(positions: np.ndarray, stride: int) -> np.ndarray:
    """Return the index of the component root for each flattened grid position, using union-find."""
    order = np.argsort(positions)
    neighbours = positions[:, None] + (1, stride - 1, stride, stride + 1)
    candidates = order[
        np.searchsorted(positions[order], neighbours).clip(max=len(order) - 1)
    ]
    is_adjacent = positions[candidates] == neighbours
    left = is_adjacent.nonzero()[0]
    right = candidates[is_adjacent]
    parent = np.arange(len(positions))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Collapse edges from a ``label`` to a smaller ``root`` into one edge per label, to its component's minimum.

    Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so a chain of any length takes a logarithmic number of iterations in practice.
    """
    node_keys = [*PAIR_KEYS, "label"]
    while True:
        edges = checkpoint(edges.distinct())
        reversed_edges = edges.selectExpr(*PAIR_KEYS, "root AS label", "label AS root")
        undirected_edges = edges.unionByName(reversed_edges)
        neighbours = undirected_edges.groupBy(*node_keys).agg(
            F.min("root").alias("least"), count("*").alias("degree")
        )
        if not neighbours.where("least < label AND degree > 1").count():
            return edges
        large_star = reversed_edges.join(neighbours, node_keys).selectExpr(
            *PAIR_KEYS, "root AS label", "least(least, label) AS root"
        )
        min_roots = large_star.groupBy(*node_keys).agg(F.min("root").alias("least"))
        small_star = large_star.join(min_roots, node_keys).selectExpr(
            *PAIR_KEYS, "explode(array(label, root)) AS label", "least AS root"
        )
        edges = small_star.where("label > root")
