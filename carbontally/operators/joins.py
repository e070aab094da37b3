"""Joins and set operations that choose their strategy based on input size."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Applies to compressed file size, so a table at the limit may take a few hundred megabytes in memory.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_WORDS = 1 << 21


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the larger of the total source file size and the optimizer's size estimate.

    Filters and column pruning do not reduce the result, and an unknown size is treated as very large.
    Does not trigger a Spark job.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    plan_size, *source_sizes = (
        int(node.stats().sizeInBytes())
        for node in (plan, *map(leaves.apply, range(leaves.size())))
    )
    return max(plan_size, sum(source_sizes))


def is_broadcastable(df: DataFrame) -> bool:
    return estimate_size_in_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is within the broadcast limit.

    Larger inputs are shuffled, and adaptive query execution splits any skewed join partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"{key} <=> {right_key}" for key, right_key in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _bloom_filter_bits(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask in a blocked Bloom filter."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {shift}) % 64))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({hash_sql}, {BLOOM_WORDS})"), F.expr(mask_sql)


def bloom_prefilter(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key may be in the batch, without shuffling the stored rows.

    The batch keys are broadcast as a Bloom filter of bounded size. The false positive rate is about 1 in 60
    at ten million keys and rises with more keys. Key columns must have the same types on both sides.
    """
    word_index, bit_mask = _bloom_filter_bits(keys)
    bloom_filter = batch_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return stored_df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word"))
        & (bit_mask.bitwiseAND(F.col("_bits")) == bit_mask),
        "semi",
    )


def semi_join_batch(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in the batch. Shuffle size scales with the batch, not the stored table."""
    batch_keys = broadcast_if_small(batch_df.select(*keys).distinct())
    return null_safe_join(
        bloom_prefilter(stored_df, batch_df, keys), batch_keys, keys, "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, using null-safe equality."""
    return null_safe_join(
        left, broadcast_if_small(right.select(*keys).distinct()), keys, "left_anti"
    )


def unseen(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, treating nulls as equal.

    Equivalent to ``EXCEPT``, but uses one shuffle instead of three and deduplicates map-side.
    """
    combined_df = df.withColumn("_seen", F.lit(False)).unionByName(
        existing_df.withColumn("_seen", F.lit(True))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(F.bool_or("_seen").alias("_seen"))
        .filter("NOT _seen")
        .drop("_seen")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT fields.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS fields) LIMIT 0"
    )


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame of literal values."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
