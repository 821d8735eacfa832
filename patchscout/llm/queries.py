"""Corpus jobs over a directory of tables. Each applies one operator to a whole table and returns results for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size, when

from patchscout.llm.cluster import broadcast_if_small
from patchscout.llm.corpus import in_fold, load
from patchscout.llm.language import identify_languages, train_language_models
from patchscout.llm.language_model import score_documents
from patchscout.llm.minhash import MinHashSettings, near_duplicate_groups
from patchscout.llm.mixing import (
    fit_rates,
    predict_domains,
    target_tokens,
    tempered_weights,
    train_domain_classifier,
)
from patchscout.llm.neighbors import near_duplicate_vectors
from patchscout.llm.packing import pack
from patchscout.llm.repeats import remove_repeats
from patchscout.llm.secrets import scan_secrets
from patchscout.llm.starter_findings import train_starter_filter
from patchscout.llm.tokenization import tokenizer_file
from patchscout.llm.toxicity import score_toxicity, train_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
LOW_QUALITY = "low_quality"
LOW_QUALITY_WEIGHT = 0.25
TOXICITY_THRESHOLD = 0.3


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each segment's position and token id checksum."""
    segments = pack(
        load(spark, data_dir, "documents"),
        tokenizer_file(VOCABULARY_FILE),
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds. The remaining fold is flagged ``held_out``."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", in_fold(5, 0))
    models = train_language_models(docs.where("NOT held_out"))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.8 over four-word shingles."""
    return near_duplicate_groups(
        load(spark, data_dir, "documents"), MinHashSettings(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100 or more bytes and return per-document removal counts and a hash of the remaining text."""
    return remove_repeats(load(spark, data_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixing_rates(docs: DataFrame, labels: DataFrame, max_rate: float) -> DataFrame:
    """Fit sampling rates for one high-quality domain per language and one low-quality domain, based on ``labels``.

    Small domains are upweighted, and low-quality text gets a quarter of its size-based weight.
    """
    quality_labels = broadcast_if_small(
        labels.select("doc_id", "quality").where("quality IS NOT NULL")
    )
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    labelled = (
        docs.select("doc_id", "text", "lang")
        .join(quality_labels, "doc_id")
        .withColumn("domain", domain)
    )
    memberships = predict_domains(docs, train_domain_classifier(labelled))
    weights = tempered_weights(memberships.tokens)
    if LOW_QUALITY in weights:
        weights[LOW_QUALITY] *= LOW_QUALITY_WEIGHT
    return fit_rates(
        memberships, target_tokens(memberships.tokens, weights, max_rate), max_rate
    )


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and its sampling rate, capped at 4, for a corpus-sized mixture."""
    return mixing_rates(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels"),
        max_rate=4.0,
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group (same label, cosine of at least 0.98), plus the audited recall."""
    groups, recall = near_duplicate_vectors(load(spark, data_dir, "embeddings"))
    return groups.withColumn("audited_recall", lit(recall))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 probability of each document under a model trained on six of seven folds."""
    return score_documents(load(spark, data_dir, "documents"), training=~in_fold(7, 2))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, findings and redacted text."""
    docs = load(spark, data_dir, "documents")
    return scan_secrets(docs, train_starter_filter(docs)).select(
        "doc_id", "n_candidates", "n_secrets", "findings", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on three of four folds. The remaining fold is flagged ``held_out``."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    scored = score_toxicity(
        docs, train_toxicity(docs, load(spark, data_dir, "labels").where(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
