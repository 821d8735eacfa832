"""Split large groups into pairs of bounded blocks to compare query rows with all other group members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from patchscout.llm.cluster import prepare_for_skew_join


def block_meetings(
    members: DataFrame,
    group_col: str,
    key_col: str,
    is_query: Column,
    row_weight: Column,
) -> DataFrame:
    """Return one row per member and block pair (``meeting``), with its own ``block`` and the ``partner`` block.

    Within each group, query rows and other rows are hash-partitioned into separate blocks.
    ``row_weight`` is the fraction of a block that a row occupies. Each query block is paired once
    with itself and with every other block.
    """
    block_counts = members.groupBy(group_col).agg(
        ceil(F.sum(when(is_query, row_weight).otherwise(0))).alias("asking_blocks"),
        ceil(F.sum(when(is_query, 0).otherwise(row_weight))).alias("other_blocks"),
    )
    other_block = expr(
        f"asking_blocks + pmod(hash({key_col}), greatest(other_blocks, 1))"
    )
    block = when(is_query, expr(f"pmod(hash({key_col}), asking_blocks)")).otherwise(
        other_block
    )
    num_partners = col("asking_blocks") + when(is_query, col("other_blocks")).otherwise(
        0
    )
    assignments = members.join(
        prepare_for_skew_join(block_counts.where("asking_blocks > 0")), group_col
    ).withColumn("block", block)
    assignments = assignments.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    block_pair_id = xxhash64(
        group_col, least("block", "partner"), greatest("block", "partner")
    )
    return assignments.withColumn("meeting", block_pair_id).drop(
        "asking_blocks", "other_blocks"
    )


def assign_block_pairs(
    members: DataFrame, group_col: str, key_col: str, is_query: Column, block_size: int
) -> DataFrame:
    """Return one row per member and block pair (``meeting``).

    Within each group, every block of query rows is paired with every block of non-query rows.
    """
    block_counts = members.groupBy(group_col).agg(
        ceil(count_if(is_query) / block_size).alias("visiting_blocks"),
        ceil(count_if(~is_query) / block_size).alias("other_blocks"),
    )
    assignments = members.join(
        prepare_for_skew_join(
            block_counts.where("visiting_blocks > 0 AND other_blocks > 0")
        ),
        group_col,
    )
    block = pmod(
        F.hash(key_col),
        when(is_query, col("visiting_blocks")).otherwise(col("other_blocks")),
    )
    num_partners = when(is_query, col("other_blocks")).otherwise(col("visiting_blocks"))
    assignments = assignments.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    block_pair_id = when(is_query, xxhash64(group_col, block, "partner")).otherwise(
        xxhash64(group_col, "partner", block)
    )
    return assignments.withColumn("meeting", block_pair_id).drop(
        "visiting_blocks", "other_blocks", "partner"
    )
