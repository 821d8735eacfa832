"""I-Match fingerprints with randomised lexicons.

The lexicon holds terms with mid-range inverse document frequency (IDF). A text's signature is a hash
of its sorted, distinct lexicon terms, so it is unaffected by changes to common words, rare words and
word order (Chowdhury et al., 2002). Changing one lexicon term changes the signature, so random subsets
of the lexicon provide additional signatures, some of which exclude that term (Kolcz et al., "Improved
Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization", 2004). Large subsets
detect near-duplicates, and small ones also match texts that only partially overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    greatest,
    ln,
    sha1,
    size,
    transform,
    unhex,
)

from patchscout.llm.arrays import (
    HashIndex,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from patchscout.llm.cluster import collect_as_arrow, materialize, broadcast_model
from patchscout.llm.corpus import sanitize_text
from patchscout.llm.tasks import Columns, with_kernel_columns, count_values, map_chunks
from patchscout.llm.words import hash_words

MAX_BROADCAST_TERMS = 2_000_000

# Fraction of the lexicon sampled into each random subset.
KEEP_RATES = (
    2 / 3,
    1 / 4,
    1 / 8,
    1 / 16,
    1 / 32,
    1 / 64,
    1 / 128,
    1 / 256,
    1 / 512,
) * 7


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    min_documents: int = 2,
) -> DataFrame:
    """Return the hashed ``term``s whose IDF, ``ln(rows / rows with the term)``, is within the given range.

    Terms are words with A-Z lowercased and must occur in at least ``min_documents`` rows. All rows
    are counted, including duplicates, and null texts are treated as empty.
    """

    def extract_distinct_terms(chunk: pa.RecordBatch) -> np.ndarray:
        return hash_words(chunk["text"]).sorted_sets().values

    doc_frequencies = count_values(
        docs.select(sanitize_text().alias("text")), extract_distinct_terms, "long"
    )
    is_lexicon_term = ln(docs.count() / col("count")).between(min_idf, max_idf) & (
        col("count") >= min_documents
    )
    return materialize(
        doc_frequencies.where(is_lexicon_term).select(col("value").alias("term")),
        "lexicon",
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    keep_rates: Sequence[float] = KEEP_RATES,
) -> DataFrame:
    """Add a fingerprint of each full text: an array of signatures, with the full-lexicon signature first.

    A subset containing none of the text's terms produces no signature. A text with no lexicon terms
    gets a single signature, a hash of all its words, so such texts are not mistaken for duplicates
    of each other. Null and empty texts have the same fingerprint. Rows are processed independently,
    so identical texts and duplicate rows get identical fingerprints. Existing columns are preserved,
    except that one with the output name is replaced.

    Triggers a count of the lexicon. A small lexicon is broadcast; a large one is joined to the texts' terms.
    """
    if lexicon.count() > MAX_BROADCAST_TERMS:
        return _add_fingerprints_by_join(docs, lexicon, text, output, keep_rates)
    broadcast_index = broadcast_model(
        docs.sparkSession,
        HashIndex(collect_as_arrow(lexicon)["term"].to_numpy().view(np.uint64)),
    )

    def compute_fingerprints(texts: pa.Array) -> Columns:
        words = hash_words(texts)
        return {
            output: _compute_signatures(
                words,
                words.where(broadcast_index.value.find(words.values) >= 0),
                keep_rates,
            )
        }

    return with_kernel_columns(
        docs, compute_fingerprints, f"{output} array<long>", sanitize_text(text)
    )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of signatures that two fingerprints have in common, from 0 to 1."""
    return size(array_intersect(fingerprint, other)) / greatest(
        size(fingerprint), size(other)
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as colon-separated hexadecimal signatures."""
    return array_join(transform(fingerprint, F.hex), ":")


def _compute_signatures(
    words: RaggedArray, terms: RaggedArray, keep_rates: Sequence[float]
) -> pa.Array:
    terms = terms.sorted_sets()
    sampling_hashes = terms.values.astype(np.uint32)
    salts = mix64(np.arange(len(keep_rates) + 1))
    signatures = np.empty((len(terms), len(salts)), np.uint64)
    has_signature = np.ones((len(terms), len(salts)), bool)
    signatures[:, 0] = _hash_in_order(terms)
    rows_without_terms = np.flatnonzero(terms.lengths == 0)
    signatures[rows_without_terms, 0] = _hash_in_order(words.take(rows_without_terms))
    for subset, rate in enumerate(keep_rates, 1):
        sampled_terms = terms.where(
            sampling_hashes * (salts[subset].astype(np.uint32) | 1)
            <= int(rate * 0xFFFFFFFF)
        )
        signatures[:, subset], has_signature[:, subset] = (
            _hash_in_order(sampled_terms),
            sampled_terms.lengths > 0,
        )
    return RaggedArray(
        mix64(signatures + salts)[has_signature],
        lengths_to_offsets(has_signature.sum(axis=1)),
    ).to_lists()


def _hash_in_order(rows: RaggedArray) -> np.ndarray:
    return rows.holding(
        mix64(rows.values + concat_ranges(0, rows.lengths).view(np.uint64))
    ).sums()


def _add_fingerprints_by_join(
    docs: DataFrame,
    lexicon: DataFrame,
    text: str,
    output: str,
    keep_rates: Sequence[float],
) -> DataFrame:
    def explode_terms(chunk: pa.RecordBatch) -> Iterator[Columns]:
        terms = hash_words(chunk["text"]).sorted_sets()
        yield {"digest": chunk["digest"].take(terms.owners()), "term": terms.values}

    def compute_fingerprints(texts: pa.Array, term_lists: pa.Array) -> Columns:
        terms = RaggedArray.of_lists(term_lists)
        return {
            output: _compute_signatures(
                hash_words(texts),
                terms.holding(terms.values.view(np.uint64)),
                keep_rates,
            )
        }

    digest = unhex(sha1(sanitize_text(text)))
    texts = docs.select(digest, sanitize_text(text)).toDF("digest", "text")
    terms = map_chunks(texts, explode_terms, "digest binary, term long")
    terms_by_digest = (
        terms.join(lexicon, "term", "left_semi")
        .groupBy("digest")
        .agg(collect_set("term").alias("terms"))
    )
    terms_by_digest = materialize(terms_by_digest, "lexicon-terms")
    joined = docs.join(terms_by_digest, digest == terms_by_digest["digest"], "left")
    with_terms = joined.select(
        *(docs[name] for name in docs.columns if name != output),
        terms_by_digest["terms"].alias(output),
    )
    return with_kernel_columns(
        with_terms,
        compute_fingerprints,
        f"{output} array<long>",
        sanitize_text(text),
        col(output),
    )
