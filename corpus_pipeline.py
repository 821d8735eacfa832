"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
Stage output is materialized as Parquet, so losing an executor recomputes at most part of one stage.
Every stage except the last returns the ``documents`` schema and drops extra columns. Empty input
produces empty output at every stage, and long texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from patchscout.llm.cluster import materialize
from patchscout.llm.corpus import DOCUMENT_COLUMNS, load
from patchscout.llm.language import identify_languages, train_language_models
from patchscout.llm.minhash import drop_near_duplicates
from patchscout.llm.mixing import resample
from patchscout.llm.packing import pack
from patchscout.llm.queries import EOS_TOKEN_ID, VOCABULARY_FILE, mixing_rates
from patchscout.llm.secrets import scan_secrets
from patchscout.llm.starter_findings import train_starter_filter
from patchscout.llm.tokenization import tokenizer_file

MIN_LANGUAGE_SCORE = 0.65

# If no language model compresses a text below its raw size, treat its language as unknown.
MAX_BITS_PER_BYTE = 8


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a confidently identified language and set ``lang`` to the prediction.

    Ties and texts without letters are dropped. Models are trained on rows that have a ``lang``; if there
    are none, every text containing a letter is returned unchanged. Duplicate rows and null ids are allowed.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    models = train_language_models(docs)
    if not models.trees:
        return docs.where(col("text").rlike(r"\p{L}"))
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    confident_df = identify_languages(docs, models).where(is_confident)
    return confident_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (five-word shingles, 80% similarity), keeping the lowest id in each group.

    Rows with a null id are dropped, rows are deduplicated by id, and all texts without words are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Other rows are unchanged, and none are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return (
        scan_secrets(docs, train_starter_filter(docs))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the target mixture weights.

    Texts without words and rows with a null id are dropped, and rows are deduplicated by id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return resample(
        docs, mixing_rates(docs, load(spark, sf_dir, "labels"), max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return their segments with token ids. Null text yields only EOS."""
    return pack(docs, tokenizer_file(VOCABULARY_FILE), EOS_TOKEN_ID)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the session's shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write the packed segments to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
