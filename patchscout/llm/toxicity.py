"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Toxic training examples often mention an identity group, so a naive classifier learns to flag the mention
itself. Here each labelled text containing identity terms is paired with a copy in which they are swapped,
and the loss penalises the squared difference of the two logits (Garg et al., "Counterfactual Fairness
in Text Classification through Robustness", 2019).

The model is a logistic regression on words and word prefixes. Its weights are sparse and
non-negative, so benign words cannot cancel out toxic ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, sqrt

from patchscout.llm.arrays import HashIndex, RaggedArray
from patchscout.llm.cluster import (
    collect_as_arrow,
    hash_sample,
    materialize,
    broadcast_model,
)
from patchscout.llm.corpus import sanitize_text
from patchscout.llm.tasks import Columns, with_kernel_columns, count_values, map_chunks
from patchscout.llm.words import find_runs, hash_spans

# Groups of terms that are interchangeable without changing whether a sentence is toxic.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "spanish",
        "nigerian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

PREFIX_LENGTHS = (4, 5, 6)
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
TYPOGRAPHIC_MARKS = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
PASSAGE_WORDS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters: size limits for the training set and model, and regularisation strengths."""

    max_labels: int = 50_000
    max_features: int = 4096
    sparsity: float = 0.01
    ridge: float = 0.001
    counterfactual_weight: float = 1.0
    iterations: int = 600
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> CooMatrix:
        """Return the transpose of the matrix."""
        return CooMatrix(self.columns, self.rows, self.values, self.shape[::-1])


class ToxicityModel(NamedTuple):
    """A trained model: the selected features, their weights and the bias."""

    features: HashIndex
    weights: np.ndarray
    bias: float


def swap_identities(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> pa.Array:
    """Replace each identity term with another from the same group, chosen by a hash of the text."""
    group_by_term = {term: group for group in identity_terms for term in group}
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, group_by_term))})\b"

    def swap_terms(text: str) -> str:
        text_hash = zlib.crc32(text.encode())

        def pick_replacement(match: re.Match) -> str:
            candidates = [
                term
                for term in group_by_term.get(match[0].lower(), ())
                if term != match[0].lower()
            ]
            return candidates[text_hash % len(candidates)] if candidates else match[0]

        return re.sub(pattern, pick_replacement, text)

    has_term = pc.match_substring_regex(texts, pattern)
    return pc.replace_with_mask(
        texts,
        has_term,
        pa.array(map(swap_terms, texts.filter(has_term).to_pylist()), texts.type),
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the model on at most ``max_labels`` document ids from ``labels``, sampled by a hash of the id.

    Labels with a null id or ``toxic`` are dropped, and an id is toxic if any of its labels is positive.
    Documents are not deduplicated. Without labels, every text gets the same low score.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize(
        hash_sample(sample, settings.max_labels, "doc_id"), "toxicity-labels"
    )
    train_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    vocab = _select_features(train_docs, settings.max_features)
    features = broadcast_model(docs.sparkSession, HashIndex(vocab))

    def extract_features(chunk: pa.RecordBatch) -> Iterator[Columns]:
        columns = {"doc_id": chunk["doc_id"], "toxic": chunk["toxic"]}
        original = _build_feature_matrix(chunk["text"], features.value, len(vocab))
        swapped = _build_feature_matrix(
            swap_identities(chunk["text"], settings.identity_terms),
            features.value,
            len(vocab),
        )
        for name, matrix in (
            ("given", original),
            ("changed", _subtract_sparse(original, swapped)),
        ):
            offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1))
            columns[f"{name}_columns"] = RaggedArray(matrix.columns, offsets).to_lists()
            columns[f"{name}_values"] = RaggedArray(
                matrix.values.astype(np.float32), offsets
            ).to_lists()
        yield columns

    schema = ", ".join(
        f"{name}_columns array<int>, {name}_values array<float>"
        for name in ("given", "changed")
    )
    rows = collect_as_arrow(
        map_chunks(
            train_docs, extract_features, f"doc_id long, toxic boolean, {schema}"
        )
    ).sort_by("doc_id")

    def to_coo_matrix(name: str) -> CooMatrix:
        columns, values = (
            RaggedArray.of_lists(rows[f"{name}_{suffix}"].combine_chunks())
            for suffix in ("columns", "values")
        )
        return CooMatrix(
            columns.owners(),
            columns.values.astype(np.intp),
            values.values,
            (len(rows), len(vocab)),
        )

    weights, bias = _fit(
        to_coo_matrix("given"),
        to_coo_matrix("changed"),
        rows["toxic"].to_numpy(),
        settings,
    )
    return ToxicityModel(HashIndex(vocab), weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic.

    Null or empty text gets the model's minimum score. Rows are scored independently, so identical
    texts and duplicate rows get equal scores. Other columns are preserved, except an existing ``score``.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        features, weights, bias = model_broadcast.value
        return {
            "score": _sigmoid(
                _build_feature_matrix(texts, features, len(weights)) @ weights + bias
            )
        }

    return with_kernel_columns(docs, score_batch, "score double", sanitize_text())


def _hashed_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word and prefix hashes, with the lowest bit cleared, and its word count."""
    lowered = RaggedArray.of_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, TYPOGRAPHIC_MARKS, " "))
    )
    starts, lengths = find_runs(lowered, IS_WORD_BYTE[lowered.values])
    sizes = np.column_stack(
        [lengths, *(np.where(lengths > size, size, 0) for size in PREFIX_LENGTHS)]
    )
    spans = RaggedArray(sizes.ravel(), starts.offsets * sizes.shape[1]).where(
        sizes.ravel() > 0
    )
    hashes = hash_spans(
        lowered.values,
        starts.values.repeat(np.count_nonzero(sizes, axis=1)),
        spans.values,
    )
    return spans.holding(hashes & ~np.uint64(1)), starts.lengths


def _build_feature_matrix(
    texts: pa.Array, features: HashIndex, num_features: int
) -> CooMatrix:
    """Build a sparse document-term matrix of log-scaled, length-normalised feature counts."""
    hashes, word_counts = _hashed_features(texts)
    columns = features.find(hashes.values)
    matched = hashes.holding(columns).where(columns >= 0)
    coords, counts = np.unique(
        matched.owners() << 32 | matched.values, return_counts=True
    )
    values = np.log1p(counts / (1 + word_counts[coords >> 32] / PASSAGE_WORDS))
    return CooMatrix(
        coords >> 32, coords & 0xFFFFFFFF, values, (len(texts), num_features)
    )


def _subtract_sparse(left: CooMatrix, right: CooMatrix) -> CooMatrix:
    all_coords = np.append(
        left.rows << 32 | left.columns, right.rows << 32 | right.columns
    )
    coords, inverse = np.unique(all_coords, return_inverse=True)
    values = np.bincount(inverse, np.append(left.values, -right.values), len(coords))
    coords = coords[values != 0]
    values = values[values != 0]
    return CooMatrix(coords >> 32, coords & 0xFFFFFFFF, values, left.shape)


def _select_features(train_docs: DataFrame, limit: int) -> np.ndarray:
    """Select the most statistically significant features among those that more than triple the odds of toxicity."""

    def pack_features_with_label(chunk: pa.RecordBatch) -> np.ndarray:
        features = _hashed_features(chunk["text"])[0].sorted_sets()
        return features.values | chunk["toxic"].to_numpy(zero_copy_only=False).repeat(
            features.lengths
        )

    base_rate = train_docs.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    counts = count_values(train_docs, pack_features_with_label, "long").groupBy(
        expr("value & -2 AS feature")
    )
    counts = counts.agg(
        expr("sum(count * (value & 1)) AS toxic"), expr("sum(count) AS texts")
    )
    significance = (col("toxic") - base_rate * col("texts")) / sqrt("texts")
    triples_odds = col("toxic") * (1 - base_rate) > 3 * base_rate * (
        col("texts") - col("toxic")
    )
    top_features = (
        counts.where((col("toxic") > 1) & triples_odds)
        .orderBy(significance.desc(), "feature")
        .limit(limit)
    )
    return collect_as_arrow(top_features)["feature"].to_numpy().view(np.uint64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit(
    features: CooMatrix,
    deltas: CooMatrix,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit by accelerated projected gradient descent, with per-weight step sizes from a curvature bound.

    ``deltas`` holds the original minus the counterfactual features. A weak non-toxic prior keeps the bias finite.
    """
    pair_weight = 2 * settings.counterfactual_weight
    ones = np.ones(features.shape[1])
    abs_deltas = deltas._replace(values=np.abs(deltas.values))
    curvature = features.transposed() @ (features @ ones + 1) / 4 + pair_weight * (
        abs_deltas.transposed() @ (abs_deltas @ ones)
    )
    curvature = np.append(
        curvature + settings.ridge, ((features @ ones + 1).sum() + 1) / 4
    )
    lower_bounds = np.append(0 * ones, -np.inf)
    current = lookahead = np.zeros(len(curvature))
    for iteration in range(settings.iterations):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(features @ weights + bias) - labels
        pair_gradient = pair_weight * (deltas.transposed() @ (deltas @ weights))
        penalty_gradient = settings.sparsity + settings.ridge * weights + pair_gradient
        gradient = np.append(
            features.transposed() @ errors + penalty_gradient,
            errors.sum() + _sigmoid(bias) - 0.05,
        )
        current, previous = (
            np.maximum(lookahead - gradient / curvature, lower_bounds),
            current,
        )
        lookahead = current + iteration / (iteration + 3) * (current - previous)
    return current[:-1], float(current[-1])
