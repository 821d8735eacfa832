"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest
known context; if it was never seen there, an escape backs off to the next shorter context. Escapes
follow method C, and bytes ruled out by a longer context are excluded (Moffat, "Implementing the PPM
Data Compression Scheme", 1990). The model is static, so a text's code length is exactly the sum over
its byte n-grams. The language with the shortest code length is the prediction.

Each n-gram is packed into a 64-bit integer with its last byte most significant, so a right shift
shortens the context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from patchscout.llm.arrays import RaggedArray, factorize
from patchscout.llm.cluster import (
    collect_as_arrow,
    intermediate_tables,
    materialize,
    broadcast_model,
)
from patchscout.llm.corpus import sanitize_text
from patchscout.llm.tasks import CHUNK_BYTES, Columns, with_kernel_columns, map_chunks
from patchscout.llm.words import LOW_BYTE_MASKS, sliding_integers

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
TRAINING_CHUNK_BYTES = 32 << 20


def byte_grams(texts: RaggedArray, order: int) -> Iterator[RaggedArray]:
    """Yield n-grams of each byte and the ``order`` bytes before it, in bounded chunks with one row per text.

    Texts are left-padded with the byte 0xFF, which never occurs in UTF-8.
    """
    byte_windows = sliding_integers(np.append(np.zeros(7, np.uint8), texts.values))
    for start in range(0, len(texts.values), 2 * CHUNK_BYTES):
        stop = min(start + 2 * CHUNK_BYTES, len(texts.values))
        grams = byte_windows[start:stop].copy()
        for position in range(order):
            pad_indices = texts.offsets[:-1] + position
            grams[
                pad_indices[(pad_indices >= start) & (pad_indices < stop)] - start
            ] |= LOW_BYTE_MASKS[7 - position]
        grams >>= 8 * (7 - order)
        yield RaggedArray(grams, texts.offsets.clip(start, stop) - start)


class _ContextLevel(NamedTuple):
    """Statistics for all contexts of one length.

    ``excluded`` sums the counts that each context's next bytes have in the context one byte shorter.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from n-grams and their counts for each context length.

    For every n-gram, its lower-order suffixes must also be provided.
    """

    def __init__(self, counts_by_depth: Sequence[tuple[np.ndarray, np.ndarray]]):
        self.order = len(counts_by_depth) - 1
        self._depths: list[_ContextLevel] = []
        for depth, (grams, counts) in enumerate(counts_by_depth):
            sort_indices = np.argsort(grams)
            sorted_grams, sorted_counts = grams[sort_indices], counts[sort_indices]
            contexts, context_indices = np.unique(
                sorted_grams & LOW_BYTE_MASKS[depth], return_inverse=True
            )
            backoff_counts = np.zeros(len(sorted_grams))
            if depth:
                backoff_counts = self._depths[-1].counts[
                    np.searchsorted(self._depths[-1].grams, sorted_grams >> 8)
                ]
            sums = (
                np.bincount(context_indices, weights, len(contexts))
                for weights in (sorted_counts, None, backoff_counts)
            )
            self._depths.append(
                _ContextLevel(sorted_grams, sorted_counts, contexts, *sums)
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        probability = np.ones(len(grams))
        excluded_counts = np.zeros(len(grams))
        num_excluded = np.zeros(len(grams))
        uncoded = np.ones(len(grams), bool)
        for depth, level in reversed(list(enumerate(self._depths))):
            rows = np.flatnonzero(uncoded)
            suffixes = grams[rows] >> 8 * (self.order - depth)
            context_indices, context_found = _lookup_sorted(
                level.contexts, suffixes & LOW_BYTE_MASKS[depth]
            )
            rows = rows[context_found]
            context_indices = context_indices[context_found]
            gram_indices, gram_found = _lookup_sorted(
                level.grams, suffixes[context_found]
            )
            weight = level.distinct[context_indices].astype(float)
            weight[gram_found] = level.counts[gram_indices[gram_found]]
            probability[rows] *= weight / (
                level.totals[context_indices]
                - excluded_counts[rows]
                + level.distinct[context_indices]
            )
            excluded_counts[rows], num_excluded[rows] = (
                level.excluded[context_indices],
                level.distinct[context_indices],
            )
            uncoded[rows[gram_found]] = False
        probability[uncoded] /= 256 - num_excluded[uncoded]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each trained language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's code length in bits per language. Each distinct n-gram is looked up once per chunk."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams in byte_grams(texts, self.order):
            unique_grams, codes = factorize(grams.values)
            sort_indices = np.argsort(unique_grams)
            codes = codes.astype(np.intp)
            bits = np.empty(len(unique_grams))
            for language_index, tree in enumerate(self.trees.values()):
                bits[sort_indices] = tree.bits(unique_grams[sort_indices])
                lengths[:, language_index] += grams.holding(bits[codes]).sums()
        return lengths


def train_language_models(
    labelled_docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModels:
    """Train PPM models on the byte n-grams of all rows with a ``lang`` and a non-empty ``text``.

    Every byte is counted at every context length. For each length, ``max_grams`` is split equally
    among the languages. An n-gram whose relative frequency in its language is below one over that
    budget is pruned and encoded by escaping to a shorter context, where it is still counted. This
    bounds the model size regardless of corpus size. Duplicate rows are counted each time. If no
    rows qualify, the result contains no languages.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must lie between 0 and 7")

    def count_grams(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for language in chunk["lang"].unique():
            for grams in byte_grams(
                RaggedArray.of_bytes(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                ),
                order,
            ):
                unique_grams, codes = factorize(grams.values)
                yield {
                    "lang": pa.repeat(language, len(unique_grams)),
                    "gram": unique_grams,
                    "count": np.bincount(codes),
                }

    training_rows = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).where("lang IS NOT NULL")
    partial_counts = map_chunks(
        training_rows,
        count_grams,
        "lang string, gram long, count long",
        TRAINING_CHUNK_BYTES,
    )
    with intermediate_tables(labelled_docs.sparkSession, keep_last=False):
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
            "byte-grams",
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = sorted(
            collect_as_arrow(totals.limit(MAX_LANGUAGES + 1))["lang"].to_pylist()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        is_frequent = col("count") >= col("total") * (len(languages) / max_grams)
        frequent_grams = collect_as_arrow(
            _roll_up_ngram_counts(counts, order)
            .join(broadcast(totals), "lang")
            .where(is_frequent)
            .drop("total")
        )
    trees = {}
    for language in languages:
        language_grams = frequent_grams.filter(
            pc.equal(frequent_grams["lang"], language)
        )
        levels = (
            language_grams.filter(pc.equal(language_grams["depth"], depth))
            for depth in range(order + 1)
        )
        counts_by_depth = [
            (level["gram"].to_numpy().view(np.uint64), level["count"].to_numpy())
            for level in levels
        ]
        trees[language] = ContextTree(counts_by_depth)
    return LanguageModels(trees, order)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1 and the ``bits_per_byte`` of each full ``text`` in that language.

    The score is the language's posterior after dividing the code lengths by the square root of the
    text length, which avoids overconfidence on long bilingual texts. Ties are broken alphabetically.
    A text that is null or has no letters is labelled ``und`` with score 0 and null ``bits_per_byte``,
    as is every text if no language was trained. Rows are processed independently, including
    duplicates. Existing columns are preserved unless they share a name with an output column.
    """
    broadcast_language_models = broadcast_model(docs.sparkSession, models)
    labels = np.array([*models.trees, UNDETERMINED])

    def predict_languages(texts: pa.Array) -> Columns:
        text_bytes = RaggedArray.of_bytes(texts)
        byte_lengths = np.maximum(text_bytes.lengths, 1)
        is_classifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & (len(labels) > 1)
        bits = (
            broadcast_language_models.value.code_lengths(text_bytes)
            if is_classifiable.any()
            else np.zeros((len(texts), 1))
        )
        min_bits = bits.min(axis=1)
        odds = np.exp2((min_bits[:, None] - bits) / np.sqrt(byte_lengths)[:, None])
        return {
            "lang_pred": labels[np.where(is_classifiable, bits.argmin(axis=1), -1)],
            "score": is_classifiable / odds.sum(axis=1),
            "bits_per_byte": pa.array(min_bits / byte_lengths, mask=~is_classifiable),
        }

    return with_kernel_columns(
        docs,
        predict_languages,
        "lang_pred string, score double, bits_per_byte double",
        sanitize_text(),
    )


def _roll_up_ngram_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return the highest-order n-gram counts and their sums at each lower order. ``depth`` is the context length."""
    with_depths = counts.withColumn(
        "depth", explode(lit(list(range(order))).cast("array<int>"))
    )
    suffixes = with_depths.withColumn(
        "gram", expr(f"shiftrightunsigned(gram, 8 * ({order} - depth))")
    )
    lower_order_counts = suffixes.groupBy("lang", "depth", "gram").agg(
        F.sum("count").alias("count")
    )
    return counts.withColumn("depth", lit(order)).unionByName(lower_order_counts)


def _lookup_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in a sorted table and a mask of the keys that were found."""
    indices = np.searchsorted(table, keys)
    if not len(table):
        return indices, np.zeros(len(keys), bool)
    return indices, table.take(indices, mode="clip") == keys
