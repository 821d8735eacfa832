"""Near-duplicate embedding detection with NN-descent.

A neighbour of a neighbour is likely a neighbour (Dong, Charikar and Li, "Efficient K-Nearest
Neighbor Graph Construction for Generic Similarity Measures", 2011). A link is a pair of vectors
whose cosine similarity meets the threshold.

1. Random-projection trees seed a short neighbour list for each distinct vector.
2. Each iteration buckets a vector by a few of its neighbours, compares it with their neighbours and
   the other vectors in those buckets, and keeps the best matches. Neighbours are chosen by hash, so a
   dense cluster lands in the same few buckets, and vectors are shuffled per bucket instead of per pair.
3. A list whose entries are all links is saturated and doubles in size. If a vector saturates the
   maximum size, its links are counted instead of listed. Vectors within half the threshold angle of
   their component's centroid are all linked, so a tight cluster needs no pairwise comparison. Only
   the remaining vectors are compared with their component, in blocks.
4. Probe vectors are compared with all others to estimate recall. The search stops once the link count
   plateaus and recall is high enough. If the lists stop improving before that, new trees reseed it.
5. A full list can miss links to other components. So before links are counted, vectors with full
   lists are compared with every vector of another component that lies within their angular bound.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    pi,
    pmod,
    row_number,
    size,
    xxhash64,
)

from patchscout.batches import repartition_by_keys, get_num_partitions
from patchscout.llm.arrays import RaggedArray, mix64, concat_ranges, run_offsets
from patchscout.llm.cluster import (
    collect_as_arrow,
    hash_sample,
    intermediate_tables,
    materialize,
    broadcast_model,
    prepare_for_skew_join,
)
from patchscout.llm.components import (
    connected_components,
    local_components,
    with_components,
)
from patchscout.llm.corpus import deduplicate_by_id
from patchscout.llm.meetings import block_meetings, assign_block_pairs
from patchscout.llm.tasks import (
    ROW_BYTES,
    Columns,
    with_kernel_columns,
    map_chunks,
    map_groups,
)

# A row with a null cosine only records that the two nodes are in the same connected component.
CANDIDATE_SCHEMA = "node long, neighbor long, cosine double"
PARTIAL_CENTROID_SCHEMA = "component_id long, place long, value double"
VALID_EMBEDDING_FILTER = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
SEED_MISS_RATE = 0.001
MIN_GROWTH = 0.001
ROUNDING_MARGIN = 1e-9
CENTRES_PER_PASS = 4096


@dataclass(frozen=True)
class NNDescentSettings:
    """Similarity threshold, neighbour list sizes, and parameters for the search and recall audit."""

    threshold: float = 0.98
    neighbors: int = 8
    max_neighbors: int = 128
    visits: int = 2
    leaf_size: int = 64
    max_trees: int = 32
    block_size: int = 512
    max_iterations: int = 20
    probes: int = 2000
    min_recall: float = 0.99


class NearDuplicates(NamedTuple):
    """Per-vector group assignments and the mean link recall over the probe vectors."""

    groups: DataFrame
    recall: float


def near_duplicate_vectors(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> NearDuplicates:
    """Return ``n_links``, ``component_id`` (the component's smallest id) and a ``kept`` flag for each ``vec_id``.

    Two vectors are linked if they have the same ``label`` and dimension and their double-precision
    cosine similarity meets the threshold. Identical vectors are linked without a search. A vector that
    is null, empty or zero, has a null or non-finite element, or has no label, gets no links.
    Ties in a neighbour list go to the smaller id. Rows with a null id are dropped, rows are deduplicated
    by id, other columns are ignored, and empty input returns no rows. There are no false positives;
    a warning is issued if the audited recall stays below ``min_recall``.
    """
    vectors = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    points = (
        vectors.where(VALID_EMBEDDING_FILTER)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id"), count("*"))
    )
    points = points.toDF("label", "embedding", "node", "copies")
    points = points.withColumn("space", xxhash64("label", size("embedding")))
    with intermediate_tables(embeddings.sparkSession):
        points = materialize(points, "points")
        ground_truth = broadcast(
            materialize(_compute_probe_ground_truth(points, settings), "probes")
        )
        graph, component_edges = _run_nn_descent(points, ground_truth, settings)
        clustered = with_components(
            points, connected_components(component_edges), "node"
        )
        clustered = _merge_linked_components(
            materialize(_flag_full_lists(clustered, graph, settings), "points"),
            settings,
        )
        link_counts = materialize(
            _with_link_counts(clustered, graph, settings), "links"
        )
        recall = (
            link_counts.join(ground_truth, "node")
            .selectExpr("ifnull(avg(links / true_links), 1)")
            .first()[0]
        )
    if recall < settings.min_recall:
        warnings.warn(
            f"the audited recall is {recall:.3f} after {settings.max_iterations} iterations",
            stacklevel=2,
        )

    groups = vectors.join(link_counts, ["label", "embedding"], "left").selectExpr(
        "vec_id",
        "ifnull(links + copies - 1, 0) AS n_links",
        "ifnull(component_id, vec_id) AS component_id",
    )
    return NearDuplicates(
        groups.withColumn("kept", expr("vec_id = component_id")), recall
    )


def _run_nn_descent(
    points: DataFrame, ground_truth: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the final neighbour lists and edges that preserve the connectivity of all links found in any iteration."""
    is_link = f"cosine >= {settings.threshold}"
    recall_weight = f"1 / least(true_neighbors, {settings.max_neighbors})"
    metric_exprs = (
        f"count_if({is_link})",
        "ifnull(sum(1 + cosine), 0)",
        f"ifnull(sum({recall_weight}) FILTER (WHERE {is_link} AND true_links > 0), 0)",
    )
    num_probes = ground_truth.count()
    candidates = _seed_candidates(points, 0, settings)
    candidate_dfs = []
    graph, num_links, total_similarity = None, -1, 0.0
    for iteration in range(1, settings.max_iterations + 2):
        candidate_dfs.append(materialize(candidates, "proposals"))
        graph = materialize(
            _merge_neighbor_lists(graph, candidate_dfs[-1], settings), "neighbor-lists"
        )
        target_links = num_links * (1 + MIN_GROWTH)
        target_similarity = total_similarity * (1 + MIN_GROWTH)
        num_links, total_similarity, recall_sum = (
            graph.join(ground_truth, "node", "left").selectExpr(*metric_exprs).first()
        )
        if num_links <= target_links and recall_sum >= settings.min_recall * num_probes:
            break
        if num_links <= target_links and total_similarity <= target_similarity:
            candidates = _seed_candidates(points, iteration, settings)
        else:
            candidates = _neighbors_of_neighbors(points, graph, iteration, settings)
    return graph, reduce(DataFrame.union, candidate_dfs).where("cosine IS NULL").select(
        "node", "neighbor"
    )


def _unit_vectors(embeddings: pa.Array) -> RaggedArray:
    vectors = RaggedArray.of_lists(embeddings)
    values = vectors.values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), vectors.offsets[:-1]).repeat(
        vectors.lengths
    )
    return vectors.holding(
        values / np.sqrt(vectors.holding(values**2).sums()).repeat(vectors.lengths)
    )


def _iter_group_matrices(
    rows: pa.RecordBatch, group_offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and unit vector matrix of each group."""
    units = _unit_vectors(rows["embedding"])
    for start, stop in pairwise(group_offsets.tolist()):
        yield slice(start, stop), units.between(start, stop).values.reshape(
            stop - start, -1
        )


def _group_by_space(
    points: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield each ``space`` (a hash of label and dimension) with its rows and their unit vectors."""
    points = points.sort_by("space")
    for group_slice, units in _iter_group_matrices(
        points, run_offsets(points["space"].to_numpy())
    ):
        yield points["space"][group_slice.start].as_py(), points[group_slice], units


def _generate_candidates(
    nodes: np.ndarray,
    units: np.ndarray,
    query_indices: np.ndarray,
    extra_neighbors: int,
    settings: NNDescentSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query node's links and next ``extra_neighbors`` matches, then edges to local component roots."""
    cosines = units[query_indices] @ units.T
    cosines[np.arange(len(query_indices)), query_indices] = -np.inf
    linked = cosines >= settings.threshold
    top_k = np.minimum(
        linked.sum(axis=1) + extra_neighbors,
        min(settings.max_neighbors, len(nodes) - 1),
    )
    rows, ranks = np.nonzero(np.arange(len(nodes)) < top_k[:, None])
    nearest = np.argsort(-cosines, axis=1, kind="stable")[rows, ranks]
    yield nodes[query_indices[rows]], nodes[nearest], cosines[rows, nearest]
    if linked.any():
        rows, cols = np.nonzero(linked)
        roots = nodes[local_components(query_indices[rows], cols, len(nodes))]
        non_root = roots != nodes
        yield nodes[non_root], roots[non_root], np.full(non_root.sum(), np.nan)


def _candidates_to_columns(
    candidates: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Columns:
    nodes, neighbors, cosines = map(np.concatenate, zip(*candidates))
    return {
        "node": nodes,
        "neighbor": neighbors,
        "cosine": pa.array(cosines, from_pandas=True),
    }


def _seed_candidates(
    points: DataFrame, seed: int, settings: NNDescentSettings
) -> DataFrame:
    """Generate candidates from random-projection trees, which sort vectors by their signs against 63 hyperplanes.

    A leaf is a contiguous range of that order plus an overlap, so its size is bounded for any data distribution.
    """
    max_space_size = points.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    depth = 1 + max(math.log2(max_space_size / settings.leaf_size), 0)
    miss_probability = max(
        1 - (1 - math.acos(settings.threshold) / math.pi) ** depth, 0.25
    )
    num_trees = min(
        math.ceil(math.log(SEED_MISS_RATE, min(miss_probability, 0.999))),
        settings.max_trees,
    )

    def assign_tree_paths(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for _, rows, units in _group_by_space(chunk):
            for tree in range(num_trees):
                planes = np.random.default_rng([seed, tree]).standard_normal(
                    (units.shape[1], 64)
                )
                path = np.packbits(units @ planes > 0, axis=1).view(">u8").ravel() >> 1
                tree_ids = mix64(rows["space"].to_numpy() + tree)
                yield {
                    "tree": tree_ids,
                    "path": path,
                    "node": rows["node"],
                    "embedding": rows["embedding"],
                }

    def search_leaves(
        chunk: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        leaf_size = settings.leaf_size
        extra_neighbors = math.ceil(2 * settings.neighbors / num_trees)
        for group_slice, units in _iter_group_matrices(
            chunk, run_offsets(chunk["tree"].to_numpy())
        ):
            nodes = chunk["node"][group_slice].to_numpy()
            for start in range(0, len(nodes), leaf_size):
                window = slice(
                    max(start - leaf_size // 2, 0), start + leaf_size + leaf_size // 2
                )
                query_indices = (
                    np.arange(start, min(start + leaf_size, len(nodes))) - window.start
                )
                yield from _generate_candidates(
                    nodes[window],
                    units[window],
                    query_indices,
                    extra_neighbors,
                    settings,
                )

    schema = f"tree long, path long, node long, embedding {points.schema['embedding'].dataType.simpleString()}"
    tree_paths = map_chunks(
        points.select("space", "node", "embedding"), assign_tree_paths, schema
    )
    sort_keys = ("tree", "path", "node")
    sorted_paths = tree_paths.repartitionByRange(
        get_num_partitions(points.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_chunks(
        sorted_paths,
        lambda chunk: [_candidates_to_columns(search_leaves(chunk))],
        CANDIDATE_SCHEMA,
    )


def _neighbors_of_neighbors(
    points: DataFrame, graph: DataFrame, seed: int, settings: NNDescentSettings
) -> DataFrame:
    """Generate candidates from one local join. Frequently sampled neighbours are salted across several buckets."""
    links_first = (col("cosine") < settings.threshold, xxhash64("neighbor", lit(seed)))
    sample_window = Window.partitionBy("node").orderBy(*links_first)
    sampled_edges = graph.withColumn("choice", row_number().over(sample_window)).where(
        col("choice") <= settings.visits
    )
    reverse_edges = sampled_edges.select(col("neighbor").alias("host"), "node")
    bucket_counts = reverse_edges.groupBy("host").agg(
        ceil(count("*") / settings.block_size).alias("sittings")
    )
    query_nodes = reverse_edges.join(
        prepare_for_skew_join(bucket_counts), "host"
    ).selectExpr(
        "xxhash64(host, pmod(xxhash64(node), sittings)) AS meeting",
        "node",
        "false AS listed",
    )
    pivot_edges = graph.withColumnRenamed("node", "host").join(bucket_counts, "host")
    neighbor_nodes = pivot_edges.withColumn(
        "sitting", expr("explode(sequence(0, sittings - 1))")
    ).selectExpr(
        "xxhash64(host, sitting) AS meeting", "neighbor AS node", "true AS listed"
    )

    def search_buckets(
        rows: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        unique_indices = run_offsets(
            rows["meeting"].to_numpy(), rows["node"].to_numpy()
        )[:-1]
        rows = rows.take(unique_indices)
        nodes = rows["node"].to_numpy()
        is_query = ~rows["listed"].to_numpy(zero_copy_only=False)
        for group_slice, units in _iter_group_matrices(
            rows, np.searchsorted(unique_indices, group_offsets)
        ):
            yield from _generate_candidates(
                nodes[group_slice],
                units,
                np.flatnonzero(is_query[group_slice]),
                settings.neighbors,
                settings,
            )

    bucketed = repartition_by_keys(
        query_nodes.union(neighbor_nodes).join(
            points.select("node", "embedding"), "node"
        ),
        "meeting",
    )
    return map_groups(
        bucketed,
        "meeting",
        lambda *args: [_candidates_to_columns(search_buckets(*args))],
        CANDIDATE_SCHEMA,
        ["node", "listed"],
    )


def _merge_neighbor_lists(
    graph: DataFrame | None, candidates: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Merge candidates into the neighbour lists. A list doubles until it exceeds its link count, up to ``max_neighbors``."""
    is_link = col("cosine") >= settings.threshold
    edges = candidates.where("cosine IS NOT NULL").union(
        candidates.where(is_link).select("neighbor", "node", "cosine")
    )
    if graph is not None:
        edges = edges.union(graph)
    unique_edges = edges.groupBy("node", "neighbor").agg(
        F.max("cosine").alias("cosine")
    )
    node_window = Window.partitionBy("node")
    ranked = unique_edges.withColumn(
        "rank", row_number().over(node_window.orderBy(desc("cosine"), "neighbor"))
    )
    with_counts = ranked.where(col("rank") <= settings.max_neighbors).withColumn(
        "links", count_if(is_link).over(node_window)
    )
    doublings = greatest(ceil(log2((col("links") + 1) / settings.neighbors)), lit(0))
    return with_counts.where(
        col("rank") <= settings.neighbors * F.pow(2, doublings)
    ).select("node", "neighbor", "cosine")


def _flag_full_lists(
    points: DataFrame, graph: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Add a ``full`` column that flags points whose neighbour list holds ``max_neighbors`` links."""
    with_counts = points.join(
        graph.where(col("cosine") >= settings.threshold).groupBy("node").count(),
        "node",
        "left",
    )
    return with_counts.withColumn(
        "full", expr(f"ifnull(count, 0) >= {settings.max_neighbors}")
    ).drop("count")


def _merge_linked_components(
    points: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return the points with components merged so that no ``full`` point links to another component."""

    def find_cross_edges(
        rows: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        component_ids = rows["component_id"].to_numpy()
        target_ids = rows["host"].to_numpy()
        for group_slice, units in _iter_group_matrices(rows, group_offsets):
            is_external = component_ids[group_slice] != target_ids[group_slice]
            linked = (
                units[is_external] @ units[~is_external].T >= settings.threshold
            ).any(axis=1)
            linked_ids = np.unique(component_ids[group_slice][is_external][linked])
            yield {
                "component_id": linked_ids,
                "host": np.full(len(linked_ids), target_ids[group_slice.start]),
            }

    saturated = points.where("full")
    if saturated.isEmpty():
        return points
    targets = saturated.selectExpr(
        "component_id AS host", "component_id", "node", "embedding"
    )
    candidates = _find_candidate_components(
        points, materialize(_component_bounds(saturated, settings.threshold), "reaches")
    )
    if candidates.isEmpty():
        return points
    members = targets.union(candidates.join(points, "node").select(*targets.columns))
    block_pairs = assign_block_pairs(
        members, "host", "node", expr("component_id != host"), settings.block_size
    )
    cross_edges = map_groups(
        repartition_by_keys(block_pairs, "meeting"),
        "meeting",
        find_cross_edges,
        "component_id long, host long",
    )
    merged = points.join(
        connected_components(cross_edges).toDF("component_id", "merged"),
        "component_id",
        "left",
    )
    return materialize(
        merged.withColumn("component_id", coalesce("merged", "component_id")).drop(
            "merged"
        ),
        "points",
    )


def _component_bounds(points: DataFrame, threshold: float) -> DataFrame:
    """Return each component's centroid (``embedding``) and a lower bound (``least``) on a linked vector's cosine to it.

    By the triangle inequality, a vector linked to any of the points lies within their radius plus the threshold angle.
    """

    def compute_angles(embeddings: pa.Array, centroids: pa.Array) -> Columns:
        units = _unit_vectors(embeddings)
        cosines = units.holding(units.values * _unit_vectors(centroids).values).sums()
        return {"angle": np.arccos(np.clip(cosines - ROUNDING_MARGIN, -1, 1))}

    centroids = materialize(_compute_centroids(points), "centres")
    with_centroids = points.join(centroids, "component_id")
    with_angles = with_kernel_columns(
        with_centroids, compute_angles, "angle double", col("embedding"), col("centre")
    )
    search_radius = least(F.max("angle") + math.acos(threshold), pi())
    bounds = with_angles.groupBy("space", "component_id").agg(
        (cos(search_radius) - ROUNDING_MARGIN).alias("least")
    )
    return bounds.join(
        centroids.withColumnRenamed("centre", "embedding"), "component_id"
    )


def _find_candidate_components(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Pair each ``node`` with every other component (``host``) in range, broadcasting a bounded subset per pass."""

    def scan_points(bounds_subset: DataFrame) -> DataFrame:
        by_space = {
            space: (rows["component_id"].to_numpy(), rows["least"].to_numpy(), units)
            for batch in collect_as_arrow(bounds_subset).combine_chunks().to_batches()
            for space, rows, units in _group_by_space(batch)
        }
        broadcast_bounds = broadcast_model(points.sparkSession, by_space)

        def match_components(chunk: pa.RecordBatch) -> Iterator[Columns]:
            for space, rows, units in _group_by_space(chunk):
                if space in broadcast_bounds.value:
                    target_ids, min_cosines, centroids = broadcast_bounds.value[space]
                    out_of_range = units @ centroids.T < min_cosines
                    node_indices, target_indices = np.nonzero(
                        ~out_of_range
                        & (rows["component_id"].to_numpy()[:, None] != target_ids)
                    )
                    yield {
                        "node": rows["node"].to_numpy()[node_indices],
                        "host": target_ids[target_indices],
                    }

        query_points = points.select("space", "component_id", "node", "embedding")
        return materialize(
            map_chunks(
                query_points,
                match_components,
                "node long, host long",
                limit=1024 * ROW_BYTES,
            ),
            "visits",
        )

    num_passes = math.ceil(bounds.count() / CENTRES_PER_PASS)
    pass_id = pmod(xxhash64("component_id"), lit(num_passes))
    return reduce(
        DataFrame.union,
        (scan_points(bounds.where(pass_id == index)) for index in range(num_passes)),
    )


def _with_link_counts(
    points: DataFrame, graph: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Add ``links``: the number of vectors linked to each point, counting their exact duplicates but not its own."""

    def count_block_links(
        rows: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        copies, block, paired_block = (
            rows[name].to_numpy() for name in ("copies", "block", "partner")
        )
        for group_slice, units in _iter_group_matrices(rows, group_offsets):
            linked = (units @ units.T >= settings.threshold) & (
                paired_block[group_slice, None] == block[group_slice]
            )
            np.fill_diagonal(linked, False)
            yield {
                "node": rows["node"][group_slice],
                "links": linked @ copies[group_slice],
            }

    links = graph.where(col("cosine") >= settings.threshold)
    points = materialize(
        points.join(_flag_core_nodes(points, settings.threshold), "node", "left"),
        "points",
    )

    unsaturated = points.where("in_core IS NULL AND NOT full").select("node", "copies")
    list_counts = links.join(unsaturated.toDF("neighbor", "links"), "neighbor").join(
        unsaturated, "node", "left_semi"
    )
    core_points = points.where("in_core")
    core_sizes = core_points.groupBy("component_id").agg(F.sum("copies").alias("size"))
    core_counts = core_points.join(
        prepare_for_skew_join(core_sizes), "component_id"
    ).selectExpr("node", "size - copies")
    needs_comparison = coalesce(~col("in_core"), "full")
    block_pairs = block_meetings(
        points, "component_id", "node", needs_comparison, lit(1 / settings.block_size)
    )
    block_pairs = block_pairs.select(
        "meeting", "block", "partner", "node", "copies", "embedding"
    )
    block_counts = map_groups(
        repartition_by_keys(block_pairs, "meeting"),
        "meeting",
        count_block_links,
        "node long, links long",
    )
    counts = list_counts.select("node", "links").union(core_counts).union(block_counts)
    return points.join(
        counts.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).fillna({"links": 0})


def _flag_core_nodes(points: DataFrame, threshold: float) -> DataFrame:
    """Flag each ``node`` as ``in_core`` if it lies within half the threshold angle of its component's centroid.

    By the triangle inequality, any two core nodes are linked. A component is returned only if its core
    saves comparisons, that is, if fewer nodes lie outside the core than have a ``full`` list.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN

    def check_in_core(embeddings: pa.Array, centroids: pa.Array) -> Columns:
        units = _unit_vectors(embeddings)
        return {
            "in_core": units.holding(
                units.values * _unit_vectors(centroids).values
            ).sums()
            >= half_angle_cosine
        }

    with_centroids = points.join(
        prepare_for_skew_join(_compute_centroids(points.where("full"))), "component_id"
    )
    flagged = with_kernel_columns(
        with_centroids,
        check_in_core,
        "in_core boolean",
        col("embedding"),
        col("centre"),
    )
    flagged = materialize(
        flagged.select("component_id", "node", "full", "in_core"), "cores"
    )
    savings = flagged.groupBy("component_id").agg(
        expr("count_if(full) - count_if(NOT in_core) AS saved")
    )
    return flagged.join(
        prepare_for_skew_join(savings.where("saved > 0")), "component_id"
    ).select("node", "in_core")


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Compute each component's ``centre`` as the sum of its unit vectors, pre-aggregating before the shuffle."""

    def compute_partial_sums(chunk: pa.RecordBatch) -> Iterator[Columns]:
        chunk = chunk.sort_by("component_id")
        component_ids = chunk["component_id"].to_numpy()
        group_offsets = run_offsets(component_ids)
        sums = RaggedArray.of_rows(
            [
                units.sum(axis=0)
                for _, units in _iter_group_matrices(chunk, group_offsets)
            ],
            np.float64,
        )
        repeated_ids = component_ids[group_offsets[:-1]].repeat(sums.lengths)
        yield {
            "component_id": repeated_ids,
            "place": concat_ranges(0, sums.lengths),
            "value": sums.values,
        }

    partial_sums = map_chunks(
        points.select("component_id", "embedding"),
        compute_partial_sums,
        PARTIAL_CENTROID_SCHEMA,
    )
    totals = partial_sums.groupBy("component_id", "place").agg(
        F.sum("value").alias("value")
    )
    return totals.groupBy("component_id").agg(
        expr("sort_array(collect_list(struct(place, value))).value AS centre")
    )


def _compute_probe_ground_truth(
    points: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Compute exact ``true_neighbors`` and ``true_links`` (with duplicates) for the linked points in a bounded sample."""
    points = points.select("space", "node", "copies", "embedding")
    sample = (
        collect_as_arrow(hash_sample(points, settings.probes, "node"))
        .combine_chunks()
        .to_batches()
    )
    by_space = {
        space: (rows["node"].to_numpy(), units)
        for batch in sample
        for space, rows, units in _group_by_space(batch)
    }
    broadcast_probes = broadcast_model(points.sparkSession, by_space)

    def count_probe_links(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for space, rows, units in _group_by_space(chunk):
            if space in broadcast_probes.value:
                probe_nodes, probe_units = broadcast_probes.value[space]
                linked = (probe_units @ units.T >= settings.threshold) & (
                    probe_nodes[:, None] != rows["node"].to_numpy()
                )
                yield {
                    "node": probe_nodes,
                    "neighbors": linked.sum(axis=1),
                    "links": linked @ rows["copies"].to_numpy(),
                }

    partial_counts = map_chunks(
        points,
        count_probe_links,
        "node long, neighbors long, links long",
        limit=2048 * ROW_BYTES,
    )
    totals = (F.sum(name).alias(f"true_{name}") for name in ("neighbors", "links"))
    return partial_counts.where("links > 0").groupBy("node").agg(*totals)
