"""Salted joins for skewed keys, such as a source, line or fingerprint shared by much of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.llm.frames import checkpoint_with_cleanup, get_shuffle_partitions

# Salt buckets are hash-partitioned, so several small buckets per task balance the load better than one large one.
SALT_BUCKETS_PER_TASK = 8


def _find_hot_keys(sizes: DataFrame, total_rows: int) -> DataFrame:
    """Return each hot key's ``_hash`` and salt bucket count ``_parts``: 12 bytes each, for at most 8 keys per task."""
    max_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(sizes.sparkSession)
    num_buckets = F.least(
        F.ceil(F.col("size") / max(total_rows / max_buckets, 1)), F.lit(max_buckets)
    ).cast("int")
    hot_key_sizes = sizes.toDF("key", "size").filter(num_buckets > 1)
    hot_keys = hot_key_sizes.groupBy(F.xxhash64("key").alias("_hash")).agg(
        F.max(num_buckets).alias("_parts")
    )
    return checkpoint_with_cleanup(
        hot_keys.orderBy(F.desc("_parts"), "_hash").limit(max_buckets)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join two checkpointed DataFrames on ``key``, salting keys that are skewed in ``left``.

    Each hot key is split into salt buckets in proportion to its row count. Left rows are salted by row hash, so
    task retries are deterministic, and right rows are replicated to every bucket. Other keys use one bucket.

    ``sizes`` has two columns, a key and its approximate row count in ``left``, and avoids recounting. It may
    omit rare keys. It affects only partitioning, so the result always equals that of an unsalted join.
    """
    hot_keys = F.broadcast(
        _find_hot_keys(
            left.groupBy(key).count() if sizes is None else sizes, left.count()
        )
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    row_salt = F.pmod(F.hash(*left.columns), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted_left, replicated_right = (
        df.withColumn("_hash", F.xxhash64(key))
        .join(hot_keys, "_hash", "left")
        .select(*df.columns, salt.alias("_salt"))
        for df, salt in ((left, row_salt), (right, all_salts))
    )
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")
