"""Corpus table loading, plus the id deduplication and fold assignment shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
)

from patchscout.llm.cluster import materialize, releasing_shuffles, broadcast_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, where ``table`` is ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, preferring the smallest non-null content value.

    Only the id column is shuffled to detect duplicates, so a table without any avoids a full shuffle.
    """
    valid_df = df.where(col(id_col).isNotNull())
    duplicate_ids = valid_df.groupBy(id_col).count().where("count > 1").select(id_col)
    with releasing_shuffles(df.sparkSession):
        if duplicate_ids.count() == 0:
            return valid_df
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    sort_key = struct(isnull(content_col), col(content_col), to_json(struct("*")))
    duplicates_df = valid_df.join(duplicate_ids, id_col, "left_semi").select(
        struct("*").alias("row"), sort_key.alias("preference")
    )
    deduped_df = (
        duplicates_df.groupBy(col("row")[id_col])
        .agg(min_by("row", "preference").alias("row"))
        .select("row.*")
    )
    return valid_df.join(duplicate_ids, id_col, "left_anti").unionByName(deduped_df)


def select_unique_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"), *extra_cols)
    )
