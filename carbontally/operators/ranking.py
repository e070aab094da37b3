"""Deduplication, top-N and ranking operators that avoid sorting a whole group in a single task."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbontally.functions.packing import encode_sort_key, decode_sort_key
from carbontally.operators.joins import broadcast_if_small, null_safe_join
from carbontally.sources.scratch import stage

# Round totals to the milligram before comparing, so that floating-point summation order cannot break a tie.
_TIE_DECIMALS = 9


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by`` (ascending, nulls last).

    Rows are aggregated map-side, and consecutive string columns in ``order_by`` are shuffled as one packed sort key.
    """
    dtypes = dict(df.dtypes)
    sort_fields = []
    restored_columns = {}
    string_runs = [
        list(run)
        for is_string, run in groupby(order_by, lambda name: dtypes[name] == "string")
        if is_string
    ]
    packed_runs = {run[0]: run for run in string_runs if len(run) > 1}
    for name in order_by:
        if name in packed_runs:
            sort_fields.append(
                encode_sort_key(map(F.col, packed_runs[name])).alias(f"_from_{name}")
            )
            restored_columns |= {
                column: F.col(f"_from_{name}")[index]
                for index, column in enumerate(packed_runs[name])
            }
        elif name not in restored_columns:
            sort_fields += [F.isnull(name).alias(f"_no_{name}"), name]
    payload_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*sort_fields, *payload_columns)).alias("_first"))
        .select(*keys, "_first.*")
    )
    decoded_keys = {
        f"_from_{name}": decode_sort_key(F.col(f"_from_{name}"), len(run))
        for name, run in packed_runs.items()
    }
    return (
        deduplicated_df.withColumns(decoded_keys)
        .withColumns(restored_columns)
        .select(*df.columns)
    )


def build_ranking_order(
    measure: str, *tiebreakers: str, decimals: int = _TIE_DECIMALS
) -> list[Column]:
    """Return sort expressions for the rounded ``measure`` descending, then ``tiebreakers`` ascending with nulls last."""
    return [F.round(measure, decimals).desc(), *map(F.asc_nulls_last, tiebreakers)]


def get_top_emitters(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the ``limit`` groups with the highest total ``ges``, ranked from 1 in ``place``.

    Each task keeps only its local top groups, so the final unpartitioned window holds at most ``limit`` rows.
    """
    order_by = build_ranking_order("ges", *keys)
    top_df = (
        df.groupBy(*keys).agg(F.sum("ges").alias("ges")).orderBy(*order_by).limit(limit)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), *keys, "ges"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based row number (``rank``) within its ``keys`` group, and the ``group_size``.

    A window function would sort each group in a single task. Instead, rows are range-partitioned, sorted and
    numbered within each partition, then offset by a running total of the group's per-partition row counts.
    """
    position_columns = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Stage the input so that a retried task sees exactly the values that the range boundaries were sampled from.
    numbered_df = stage(
        stage(df).orderBy(*keys, *order_by).withColumns(position_columns)
    )
    group_window = Window.partitionBy(*keys)
    partition_offsets = (
        numbered_df.groupBy(*keys, "_partition")
        .agg(F.count("*").alias("_length"), F.max("_serial").alias("_last"))
        .select(
            *keys,
            "_partition",
            (
                F.sum("_length").over(group_window.orderBy("_partition"))
                - F.col("_last")
            ).alias("_shift"),
            F.sum("_length").over(group_window).alias("group_size"),
        )
    )
    joined_df = null_safe_join(
        numbered_df, broadcast_if_small(partition_offsets), [*keys, "_partition"]
    )
    return joined_df.selectExpr(*df.columns, "_serial + _shift AS rank", "group_size")
