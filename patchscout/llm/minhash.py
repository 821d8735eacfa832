"""Near-duplicate document detection using one-permutation MinHash and LSH.

1. Hash each document's word shingles once, split the hashes into bins and keep the minimum per bin.
   Fill each empty bin from the first non-empty bin in its random probe sequence (Shrivastava,
   "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Documents with identical
   shingle sets are collapsed to one representative.
2. Hash each band of bins to an LSH bucket. Each bucket yields a star graph, with an edge from its
   minimum id to every other member, so there are fewer candidate edges than bucket entries.
3. Co-locate each centre with its leaves in one task and verify the edges on the full shingle sets.
   A leaf not yet connected to later leaves becomes the next centre, so no match in a bucket is missed.
4. Verify stars that are too large for one task in blocks. A second pass covers only documents that
   remain outside the star's largest component and share enough shingles to reach the threshold. They
   are compared with the members containing one of their rarest shingles (prefix filtering), or with
   all members if the filter would not reduce the number of candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    when,
)

from patchscout.batches import repartition_by_keys
from patchscout.llm.arrays import (
    GOLDEN,
    RaggedArray,
    factorize,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from patchscout.llm.cluster import (
    intermediate_tables,
    materialize,
    broadcast_if_small,
    prepare_for_skew_join,
)
from patchscout.llm.components import connected_components, with_components
from patchscout.llm.corpus import select_unique_documents, deduplicate_by_id
from patchscout.llm.meetings import block_meetings
from patchscout.llm.tasks import Columns, map_chunks, map_groups
from patchscout.llm.words import hash_words


@dataclass(frozen=True)
class MinHashSettings:
    """Shingle size, Jaccard threshold, LSH banding and block size limits for verification.

    With the default bands, LSH misses a pair at 80 percent similarity with probability about 3e-6.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    bins_per_band: int = 6
    block_documents: int = 256
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")


def build_shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    A text with at least one word but fewer than ``size`` produces a single shingle.
    """
    words = hash_words(texts)
    padded = words.ending_with(0, size - 1)
    hashes = np.zeros(max(len(padded.values) - size + 1, 0), np.uint64)
    for offset in range(size):
        hashes *= GOLDEN
        hashes += padded.values[offset : offset + len(hashes)]
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(padded.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    ).sorted_sets()


def compute_signatures(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Compute the densified one-permutation MinHash signature of each sorted set. Empty sets get all zeros."""

    def get_bin_indices(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)

    flat_bins = sets.owners() * num_bins + get_bin_indices(sets.values)
    min_indices = run_offsets(flat_bins)[:-1]
    signatures = np.zeros(len(sets) * num_bins, np.uint64)
    is_filled = np.zeros(len(sets) * num_bins, bool)
    signatures[flat_bins[min_indices]], is_filled[flat_bins[min_indices]] = (
        sets.values[min_indices],
        True,
    )
    empty_bins = np.flatnonzero(~is_filled & (sets.lengths > 0).repeat(num_bins))
    bin_indices = empty_bins % num_bins
    probe_seeds = np.arange(num_bins)
    while empty_bins.size:
        source_bins = (
            empty_bins
            + (get_bin_indices(mix64(probe_seeds)) - np.arange(num_bins))[bin_indices]
        )
        found = is_filled[source_bins]
        signatures[empty_bins[found]] = signatures[source_bins[found]]
        empty_bins = empty_bins[~found]
        bin_indices = bin_indices[~found]
        probe_seeds = probe_seeds + num_bins
    return signatures.reshape(len(sets), num_bins)


def verify_stars(
    sets: RaggedArray, components: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(centre, leaves)`` for each set that matches later sets in other components.

    The resulting stars have the same connectivity as the full set of matching pairs. ``components``
    holds the component labels known so far, so pairs that are already connected are skipped.
    """
    unique_shingles, codes = factorize(sets.values)
    shared_sets = sets.holding(codes).where(np.bincount(codes)[codes] > 1)
    sizes = sets.lengths
    shared_sizes = shared_sets.lengths
    components = components.copy()
    in_centre = np.zeros(len(unique_shingles), bool)
    for centre, centre_set in enumerate(shared_sets.between(0, len(sets) - 1)):
        leaves = (
            centre + 1 + np.flatnonzero(components[centre + 1 :] != components[centre])
        )
        leaves = leaves[
            _meets_jaccard_threshold(
                np.minimum(shared_sizes[leaves], len(centre_set)),
                sizes[leaves],
                sizes[centre],
                percent,
            )
        ]
        if not leaves.size:
            continue
        in_centre[centre_set] = True
        leaf_sets = shared_sets.take(leaves)
        overlaps = leaf_sets.holding(in_centre[leaf_sets.values]).sums(np.int64)
        in_centre[centre_set] = False
        leaves = leaves[
            _meets_jaccard_threshold(overlaps, sizes[leaves], sizes[centre], percent)
        ]
        if leaves.size:
            matched_components, first_indices = np.unique(
                components[leaves], return_index=True
            )
            components[(components[:, None] == matched_components).any(axis=1)] = (
                components[centre]
            )
            yield centre, leaves[first_indices]


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Group near duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags that document.
    A null text or one without words has an empty set and never matches, even another empty set. Long
    texts are not truncated. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input returns no rows.
    """
    with intermediate_tables(docs.sparkSession):
        return materialize(
            _find_duplicate_groups(select_unique_documents(docs), settings), "groups"
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    with intermediate_tables(docs.sparkSession):
        groups = _find_duplicate_groups(
            docs.select(col("doc_id").cast("long"), col("text").cast("string")),
            settings,
        )
        duplicate_ids = materialize(
            groups.where("NOT kept").select("doc_id"), "near-duplicates"
        )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _find_duplicate_groups(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    stars = materialize(
        _build_candidate_stars(sketches.where("n_shingles > 0"), settings), "stars"
    )
    components = connected_components(
        _verify_candidates(texts, _assign_star_blocks(stars), settings)
    )
    oversized_stars = stars.where("blocks > 1")
    if oversized_stars.count():
        assignments = _assign_cross_component_blocks(
            texts, with_components(oversized_stars, components, "doc_id"), settings
        )
        components = connected_components(
            components.union(_verify_candidates(texts, assignments, settings))
        )
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = sketches.select("doc_id", "n_shingles", "digest").join(
        prepare_for_skew_join(representatives), "digest"
    )
    members = members.withColumn("first", expr("if(n_shingles > 0, first, doc_id)"))
    grouped = with_components(members, components, "first")
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    return 100 * overlap >= percent * (size + other_size - overlap)


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    num_bins = settings.bands * settings.bins_per_band

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        bin_hashes = mix64(
            compute_signatures(sets, num_bins) + mix64(np.arange(num_bins))
        )
        buckets = bin_hashes.reshape(-1, settings.bins_per_band).sum(axis=1)
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "buckets": RaggedArray(
                buckets, settings.bands * np.arange(len(sets) + 1)
            ).to_lists(),
        }

    return map_chunks(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _block_fraction(settings: MinHashSettings) -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    shingle_fraction = least(col("n_shingles") / settings.block_shingles, lit(1.0))
    return greatest(shingle_fraction, lit(1 / settings.block_documents))


def _build_candidate_stars(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build candidate edges from ``centre`` to ``doc_id``, including self-edges, with each star's size in ``blocks``."""
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )
    entries = repartition_by_keys(unique_sketches, "doc_id").select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("members")
    )
    edges = entries.join(prepare_for_skew_join(buckets.where("members > 1")), "bucket")
    edges = materialize(
        edges.select("centre", "doc_id", "n_shingles").distinct(), "star-edges"
    )
    block_counts = edges.groupBy("centre").agg(
        ceil(F.sum(_block_fraction(settings))).alias("blocks")
    )
    return edges.join(prepare_for_skew_join(block_counts), "centre")


def _assign_star_blocks(stars: DataFrame) -> DataFrame:
    """Hash each leaf to one block of its star and replicate the centre to every block."""
    blocks = expr(
        "if(doc_id = centre, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    )
    assignments = stars.withColumn("block", explode(blocks))
    return assignments.selectExpr(
        "xxhash64(centre, block) AS meeting", "doc_id", "doc_id AS component_id"
    )


def _assign_cross_component_blocks(
    texts: DataFrame, oversized_stars: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign blocks so that documents outside the largest component are compared with all remaining candidates.

    The ``crowd`` column groups all multi-block stars that have the same largest component.
    """
    component_sizes = oversized_stars.groupBy("centre", "component_id").count()
    largest_components = component_sizes.groupBy("centre").agg(
        expr("max_by(component_id, (count, component_id)) AS crowd")
    )
    members = oversized_stars.join(
        prepare_for_skew_join(largest_components), "centre"
    ).select("crowd", "doc_id", "component_id", "n_shingles")
    members = materialize(members.distinct(), "crowds")
    shingles = materialize(
        _explode_shingles(texts, members, settings), "crowd-shingles"
    )
    candidates = materialize(
        _prefix_filter_candidates(members, shingles, settings.percent), "outsiders"
    )

    doc_cols = ["doc_id", "component_id", "n_shingles"]
    probes = candidates.select(
        explode(coalesce("keys", array("crowd"))).alias("circle"), *doc_cols
    )
    postings = shingles.join(
        probes.select(col("circle").alias("shingle")), "shingle", "left_semi"
    )
    targets = postings.join(members, "doc_id").select("shingle", *doc_cols)
    targets = targets.union(
        members.where("component_id = crowd").select("crowd", *doc_cols)
    )
    combined = probes.withColumn("asking", lit(True)).union(
        targets.withColumn("asking", lit(False))
    )
    candidate_groups = materialize(
        combined.groupBy("circle", *doc_cols).agg(F.max("asking").alias("asking")),
        "circles",
    )
    assignments = block_meetings(
        candidate_groups, "circle", "doc_id", col("asking"), _block_fraction(settings)
    )
    return assignments.select("meeting", "doc_id", "component_id")


def _explode_shingles(
    texts: DataFrame, members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def list_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        yield {
            "doc_id": batch["doc_id"].to_numpy().repeat(sets.lengths),
            "shingle": sets.values,
        }

    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    return map_chunks(member_texts, list_shingles, "doc_id long, shingle long")


def _prefix_filter_candidates(
    members: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Return documents outside the largest component that could still match, with their prefix ``keys``.

    If a match can lack at most k of a document's shared shingles, it must contain one of the k + 1
    rarest. These form ``keys``, which is null if their total document frequency is at least the group size.
    """
    outside_largest = members.where("component_id != crowd")
    in_largest = members.where("component_id = crowd")
    doc_freqs = (
        shingles.groupBy("shingle").agg(count("*").alias("owners")).where("owners > 1")
    )
    probe_shingles = shingles.join(
        broadcast_if_small(outside_largest.select("doc_id")), "doc_id", "left_semi"
    )
    rarest_first = expr("sort_array(collect_list(struct(owners, shingle))) AS shared")
    with_shared = outside_largest.join(
        probe_shingles.join(prepare_for_skew_join(doc_freqs), "shingle")
        .groupBy("doc_id")
        .agg(rarest_first),
        "doc_id",
    )
    candidates = materialize(
        with_shared.where(f"100L * size(shared) >= {percent} * n_shingles"), "hopeful"
    )
    eligible_members = candidates.drop("shared").unionByName(in_largest)
    group_stats = eligible_members.groupBy("crowd").agg(
        F.min("n_shingles").alias("smallest"), count("*").alias("members")
    )
    bounds = (
        f"({percent} * (n_shingles + smallest) - 1) div {100 + percent}",
        f"({percent} * n_shingles - 1) div 100",
    )
    min_overlap = f"(greatest({', '.join(bounds)}) + 1)"
    prefixes = candidates.join(prepare_for_skew_join(group_stats), "crowd").withColumn(
        "spare", expr(f"int(size(shared) - {min_overlap})")
    )
    prefixes = prefixes.where("spare >= 0").withColumn(
        "keys", expr("slice(shared, 1, spare + 1)")
    )
    is_selective = expr(
        "aggregate(keys.owners, 0L, (total, owners) -> total + owners) < members"
    )
    return prefixes.select(
        *members.columns, when(is_selective, col("keys.shingle")).alias("keys")
    )


def _verify_candidates(
    texts: DataFrame, assignments: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return verified edges spanning the near duplicates in each comparison group (``meeting``).

    Each text is shuffled once per assignment rather than once per candidate pair.
    """

    def verify_batch(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        ids = batch["doc_id"].to_numpy()
        components = batch["component_id"].to_numpy()
        centres, leaves = [], []
        for start, stop in pairwise(group_offsets.tolist()):
            for centre, matches in verify_stars(
                sets.between(start, stop), components[start:stop], settings.percent
            ):
                centres.append(start + centre)
                leaves.append(start + matches)
        matches = RaggedArray.of_rows(leaves, np.int64)
        yield {
            "leaf": ids[matches.values],
            "centre": ids[centres].repeat(matches.lengths),
        }

    assigned_texts = texts.join(
        broadcast_if_small(materialize(assignments, "seats")), "doc_id"
    )
    edges = map_groups(
        repartition_by_keys(assigned_texts, "meeting"),
        "meeting",
        verify_batch,
        "leaf long, centre long",
        order=["doc_id"],
    )
    # Materialize to end the stage: two Python operators in one stage would each hold a worker process.
    return materialize(edges, "links")
