"""Skew-resistant joins: salted joins for hot keys and cross joins with lookup tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
)

from patchscout.batches import repartition_by_keys, get_num_partitions

MAX_HOT_KEYS = 10_000
ROWS_PER_SLICE = 20_000
LOOKUP_ROWS_PER_BLOCK = 100_000
MAX_BROADCAST_IDS = 2_000_000
ID_RANGE_BITS = 5


class HotKeySalter:
    """Salts the keys of ``facts`` that have more than ``rows_per_slice`` rows.

    Adaptive query execution cannot split a skewed partition that also feeds a window or an aggregate, so
    the keys are counted up front; if none is hot, no salt is added. Only the ``MAX_HOT_KEYS`` most
    frequent keys are collected and broadcast. Any other key has at most ``1 / MAX_HOT_KEYS`` of the rows.
    """

    def __init__(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
        salt_col: str = "salt",
    ):
        self.keys, self.salt = list(keys), salt_col
        slices_sql = f"int(least(ceil(count / {rows_per_slice}), {4 * get_num_partitions(facts.sparkSession)})) AS slices"
        hot_key_counts = (
            facts.groupBy(*keys).count().where(f"count > {rows_per_slice}").dropna()
        )
        top_keys = (
            hot_key_counts.orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .selectExpr(*keys, slices_sql)
            .toArrow()
        )
        self.found = top_keys.num_rows > 0
        self.salted_keys = [*keys, salt_col] if self.found else self.keys
        self._leading_values = top_keys[keys[0]].unique().to_pylist()
        self._slices = (
            broadcast(facts.sparkSession.createDataFrame(top_keys))
            if self.found
            else None
        )

    def split(self, facts: DataFrame, *hash_cols: str) -> DataFrame:
        """Distribute each hot key's rows across its salt values by hashing ``hash_cols``."""
        if not self.found:
            return facts
        salt = expr(f"int(pmod(xxhash64({', '.join(hash_cols)}), coalesce(slices, 1)))")
        return (
            facts.join(self._slices, self.keys, "left")
            .withColumn(self.salt, salt)
            .drop("slices")
        )

    def replicate(self, df: DataFrame, *dedup_cols: str) -> DataFrame:
        """Replicate the hot-key rows of ``df`` once per salt value, deduplicating them first."""
        if not self.found:
            return df
        cold_rows = df.join(self._slices, self.keys, "left_anti").withColumn(
            self.salt, lit(0)
        )
        # The filter lets this second scan skip the row groups without a hot key.
        candidates = df.where(col(self.keys[0]).isin(self._leading_values))
        hot_rows = candidates.join(self._slices, self.keys).dropDuplicates(
            [*self.keys, *dedup_cols]
        )
        return cold_rows.unionByName(
            hot_rows.withColumn(
                self.salt, expr("explode(sequence(0, slices - 1))")
            ).drop("slices")
        )

    def fact_side(self, facts: DataFrame) -> DataFrame:
        """Partition distinct facts by key and salt. Duplicates may be the cause of skew, so drop them before salting."""
        if self.found:
            return repartition_by_keys(
                self.split(facts.distinct(), *facts.columns), *self.salted_keys
            )
        return repartition_by_keys(facts, *self.keys).distinct()

    def lookup_side(self, dimension: DataFrame) -> DataFrame:
        """Return one dimension row per key and salt, assuming rows with the same key are identical."""
        return self.replicate(dimension).dropDuplicates(self.salted_keys).hint("merge")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Join each distinct fact to its single matching ``dimension`` row, salting hot keys to spread them across tasks."""
    non_null_facts = facts.where(f"{key} IS NOT NULL")
    salter = HotKeySalter(non_null_facts, [key], rows_per_slice)
    joined = (
        salter.fact_side(non_null_facts)
        .join(salter.lookup_side(dimension), salter.salted_keys, how)
        .drop(salter.salt)
    )
    if how == "left":
        return joined.unionByName(
            facts.where(f"{key} IS NULL").distinct(), allowMissingColumns=True
        )
    return joined


def covering_ranges(values: DataFrame) -> tuple[int, list[tuple[int, int]]]:
    """Return a single integer column's non-null count and at most a few dozen tight, inclusive ranges covering it."""
    (col_name,) = values.columns
    count, min_value, max_value = values.agg(
        F.count(col_name), F.min(col_name), F.max(col_name)
    ).first()
    if not count:
        return 0, []
    shift_bits = (
        max((max_value - min_value).bit_length() - ID_RANGE_BITS, 0)
        if count >> ID_RANGE_BITS
        else 0
    )
    buckets = values.dropna().groupBy(
        shiftright(col(col_name).cast("bigint"), shift_bits)
    )
    return count, [
        (lower, upper)
        for _, lower, upper in buckets.agg(F.min(col_name), F.max(col_name)).collect()
    ]


def filter_by_ids(
    df: DataFrame, ids_df: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the rows whose integer id occurs in ``ids_df``, preserving duplicates.

    The ids are covered by a few tight range predicates, so files outside them are skipped. An
    outlier id adds only its own file to the scan, not every file in between. The ids are also
    counted: a small set is broadcast, and a large one is joined with hot keys salted.
    """
    ids = ids_df.select(key).dropna()
    count, ranges = covering_ranges(ids)
    predicates = (
        (
            f"{key} = {lower}"
            if lower == upper
            else f"{key} >= {lower} AND {key} <= {upper}"
        )
        for lower, upper in ranges
    )
    in_range = df.where(" OR ".join(predicates) or "false")
    if count <= max_broadcast:
        return in_range.join(broadcast(ids), key, "left_semi").select(*df.columns)
    salter = HotKeySalter(in_range, [key])
    salted = salter.split(in_range, *df.columns)
    return salted.join(salter.lookup_side(ids), salter.salted_keys, "left_semi").select(
        *df.columns
    )


def _assign_blocks_and_salts(
    df: DataFrame, lookup: DataFrame, num_blocks: int, hash_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows, salted by ``lane`` and replicated per ``block``, and each block's lookup ``members`` per salt."""
    num_salts = math.ceil(4 * get_num_partitions(df.sparkSession) / num_blocks)
    lookup_blocks = (
        lookup.groupBy(pmod(F.hash(*lookup.columns), lit(num_blocks)).alias("block"))
        .agg(collect_list(struct(*lookup.columns)).alias("members"))
        .withColumn("lane", expr(f"explode(sequence(0, {num_salts - 1}))"))
    )
    salted = df.withColumn("lane", pmod(F.hash(*hash_cols), lit(num_salts)))
    return (
        salted.withColumn("block", expr(f"explode(sequence(0, {num_blocks - 1}))")),
        lookup_blocks,
    )


def copartition_with_blocks(
    df: DataFrame, lookup: DataFrame, num_blocks: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Replicate each row per lookup ``block`` and co-partition it with the block's ``members``, which sort first.

    Use this when the lookup table is too large to broadcast. A task holds one block at a time, and each
    block is shuffled once per salt value instead of once per row.
    """
    replicated, lookup_blocks = _assign_blocks_and_salts(
        df, lookup, num_blocks, hash_cols
    )
    partitioned = repartition_by_keys(
        replicated.unionByName(lookup_blocks, allowMissingColumns=True), "block", "lane"
    )
    return partitioned.sortWithinPartitions("block", isnull("members")).drop("lane")


def cross_join_lookup(
    df: DataFrame, lookup: DataFrame, rows_per_block: int = LOOKUP_ROWS_PER_BLOCK
) -> DataFrame:
    """Cross join ``df`` with a lookup table of fixed-width columns, such as template sizes.

    The lookup is counted first. A small one is sent to tasks as a single array, and a large one is joined in blocks.
    """
    num_blocks = math.ceil(lookup.count() / rows_per_block)
    if num_blocks > 1:
        replicated, lookup_blocks = _assign_blocks_and_salts(
            df, lookup, num_blocks, df.columns
        )
        return replicated.join(lookup_blocks.hint("merge"), ["block", "lane"]).select(
            *df.columns, inline("members")
        )
    lookup_blocks = lookup.agg(collect_list(struct(*lookup.columns))).scalar()
    return df.withColumn("members", lookup_blocks).select(
        *df.columns, inline("members")
    )
