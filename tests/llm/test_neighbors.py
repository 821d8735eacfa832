"""Test NN-descent and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from patchscout.llm import components, neighbors, queries
from patchscout.llm.components import connected_components
from patchscout.llm.corpus import load
from patchscout.llm.meetings import block_meetings
from patchscout.llm.neighbors import NNDescentSettings, near_duplicate_vectors
from tests.llm.samples import find_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_duplicate_groups(rows):
    unit_vectors = {}
    for vec_id, vector, label in rows:
        vector = np.array(vector or [0], np.float32).astype(float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            unit_vectors.setdefault((label, len(vector)), {})[vec_id] = (
                vector / np.linalg.norm(vector)
            )
    degrees, edges = {row[0]: 0 for row in rows}, []
    for vectors_by_id in unit_vectors.values():
        ids = np.array(list(vectors_by_id))
        matrix = np.array(list(vectors_by_id.values()))
        adjacency = matrix @ matrix.T >= 0.98
        degrees.update(zip(vectors_by_id, (adjacency.sum(axis=1) - 1).tolist()))
        edges += ids[np.argwhere(adjacency)].tolist()
    component_ids = find_connected_components(degrees, edges)
    return sorted(
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in degrees
    )


@pytest.fixture(scope="module")
def clustered():
    """Return embedding rows with noise, pairs, clusters of several sizes, a chain along an arc and exact duplicates."""
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((900, 24)))
    for size, noise in [(2, 0.1)] * 60 + [(5, 0.12)] * 8 + [(25, 0.1), (150, 0.11)]:
        vectors += list(
            rng.standard_normal(24) + noise * rng.standard_normal((size, 24))
        )
    vectors += [
        np.cos(angle) * vectors[0] + np.sin(angle) * vectors[1]
        for angle in np.arange(0.1, 4, 0.08)
    ]
    vectors += [vectors[905]] * 40
    rows = [
        (int(vec_id), vector.tolist(), 0)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    return rows + [(10_000 + vec_id, vector, 1) for vec_id, vector, _ in rows[890:960]]


@pytest.mark.parametrize("edges_per_chunk", [500_000, 40])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", edges_per_chunk)
    ids = random.Random(0).sample(range(-500, 500), 300)
    edges = [(ids[i], ids[i + 1]) for i in range(200) if i % 70] + [
        (ids[-1], node_id) for node_id in ids[220:]
    ]
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "one long, other long")
    )
    assert sorted(components_df.collect()) == sorted(
        pair
        for pair in find_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    )


def test_degrees_and_groups_match_brute_force(spark, clustered):
    settings = NNDescentSettings(max_neighbors=32, block_size=40)
    groups_df, recall = near_duplicate_vectors(
        spark.createDataFrame(clustered, EMBEDDINGS_SCHEMA), settings
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        clustered
    )
    assert recall == 1


@pytest.mark.parametrize(("borderline", "seats_per_vector"), [(0, 0), (15, 2)])
def test_counts_near_duplicates_without_pairwise_comparison(
    spark, monkeypatch, borderline, seats_per_vector
):
    rng = np.random.default_rng(1)
    assignment_counts = []

    def spy_block_meetings(*args):
        assignments_df = block_meetings(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(neighbors, "block_meetings", spy_block_meetings)
    noise = np.repeat([0.04, 0.18], [600, borderline])[:, None]
    clusters = [
        np.ones(dim) + noise * rng.standard_normal((len(noise), dim))
        for dim in (24, 32)
    ]
    vectors = [
        *clusters[0],
        *clusters[1],
        *clusters[0][-30:],
        *rng.standard_normal((200, 24)),
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    settings = NNDescentSettings(max_neighbors=16, block_size=40)
    groups_df = near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), settings
    ).groups
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(rows)
    assert sum(assignment_counts) <= seats_per_vector * len(rows)


def make_bridged_clusters(rng, sizes, radius=0.03):
    """Build two tight clusters linked only by the first and last vectors, which are offset in the same direction."""
    angles = np.repeat(
        [0, np.arccos((0.98 - 0.95 * radius**2) / (1 - radius**2))], sizes
    )
    offsets = rng.standard_normal((len(angles), 22))
    offsets[-1] = offsets[0]
    offsets *= radius / np.linalg.norm(offsets, axis=1, keepdims=True)
    centres = np.sqrt(1 - radius**2) * np.column_stack([np.cos(angles), np.sin(angles)])
    return (
        np.hstack([centres, offsets]) @ np.linalg.qr(rng.standard_normal((24, 24)))[0]
    )


def test_finds_bridge_edge_when_neighbor_lists_are_full(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CENTRES_PER_PASS", 8)
    rng, rows = np.random.default_rng(2), []
    for label, sizes in enumerate([(300, 300)] * 4 + [(300, 14), (300, 1)]):
        rows += [
            (1000 * label + i, vector.tolist(), label)
            for i, vector in enumerate(make_bridged_clusters(rng, sizes))
        ]
    settings = NNDescentSettings(max_neighbors=16, block_size=100)
    actual = near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), settings
    ).groups.collect()
    assert sum(row.kept for row in actual) == 6
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(rows)


def test_nn_descent_improves_audited_recall_after_poor_initialization(spark, clustered):
    weak_init_kwargs = {"max_trees": 1, "leaf_size": 4, "visits": 4}
    vectors_df = spark.createDataFrame(clustered, EMBEDDINGS_SCHEMA)
    with pytest.warns(UserWarning, match="audited recall"):
        initial = near_duplicate_vectors(
            vectors_df, NNDescentSettings(max_iterations=0, **weak_init_kwargs)
        )
    refined = near_duplicate_vectors(vectors_df, NNDescentSettings(**weak_init_kwargs))
    assert initial.recall < 0.5 and refined.recall > 0.9
    true_degrees = {row[0]: row[1] for row in brute_force_duplicate_groups(clustered)}
    assert all(
        row.n_links <= true_degrees[row.vec_id] for row in refined.groups.collect()
    )


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
        [1e38, 2e38],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(edge_cases * 2)] + [
        (50, [1.0, 2.0], None),
        (51, [1.0, 2.0], None),
    ]
    rows += [
        (52, [1e-40, 2e-40], 0),
        (53, [1.0, 2.0], 1),
        (54, [-1.0, -2.0], 0),
        (55, [1.0, 2.0, -0.0], 0),
    ]
    input_df = spark.createDataFrame(
        [*rows, rows[6], (None, [1.0, 2.0], 0)], EMBEDDINGS_SCHEMA
    )
    input_df = input_df.withColumns(
        {name: lit("extra") for name in ("node", "copies", "kept", "n_links", "space")}
    )
    assert sorted(
        map(tuple, near_duplicate_vectors(input_df).groups.collect())
    ) == brute_force_duplicate_groups(rows)


def test_empty_input_returns_no_groups(spark):
    groups_df, recall = near_duplicate_vectors(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    )
    assert groups_df.collect() == [] and recall == 1


def test_query_matches_brute_force(spark, small):
    rows = (
        load(spark, small.folder, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    actual = queries.near_duplicate_embeddings(spark, small.folder).collect()
    assert sorted(row[:4] for row in actual) == brute_force_duplicate_groups(rows)
