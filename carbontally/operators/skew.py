"""Detect hot keys in skewed data, shuffling only row counts per hash bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_HOT_KEY = 64


def build_hot_key_predicate(df: DataFrame, keys: list[str], min_share: float) -> Column:
    """Build a predicate matching every key with at least ``min_share`` of the rows, with few false positives.

    Rows are counted in a fixed number of hash buckets, so a hot key always lands in a hot bucket (Fang et
    al., "Computing Iceberg Queries Efficiently", 1998). At most about ``1 / min_share`` bucket ids are
    collected to the driver.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(round(_BUCKETS_PER_HOT_KEY / min_share)))
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    hot_buckets = bucket_counts.filter(
        F.col("count")
        >= F.floor(bucket_counts.agg(F.sum("count")).scalar() * min_share)
    )
    return bucket.isin([row.bucket for row in hot_buckets.collect()])
