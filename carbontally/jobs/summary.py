"""Maintain a materialised monthly summary of the warehouse, refreshed incrementally by month partition.

A checkpoint records which files of each source table have been processed. A refresh therefore picks up
every change since the last one, including loads whose own refresh never ran.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.feeds import FEEDS
from carbontally.functions.calendar import year_month_columns
from carbontally.jobs.inbox import merge_delivery
from carbontally.operators.joins import null_safe_join, semi_join_batch, union_all
from carbontally.sources.inbox import Delivery
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import stage
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse
from carbontally.star import StoredStar

_GROUP_COLUMNS = ["feed", "annee", "mois", "ville"]


def summary_table(warehouse: Warehouse) -> Table:
    """Return the table of priced fact counts and emissions in tonnes per feed, month and employee site.

    Unknown employees have a null site.
    """
    schema = "feed string, annee int, mois int, ville string, facts bigint, ges double"
    return warehouse.monthly_table("monthly_summary", schema)


def _aggregate_totals(
    warehouse: Warehouse, period_filter: Column | None = None
) -> DataFrame:
    star = StoredStar(warehouse)
    employee_totals = star.staff_totals(
        star.activity(period_filter), "feed", "keymonth", how="left"
    )
    activity = employee_totals.withColumns(year_month_columns(F.col("keymonth")))
    return activity.groupBy(*_GROUP_COLUMNS, "keymonth").agg(
        F.sum("facts").alias("facts"), F.sum("ges").alias("ges")
    )


def _find_affected_months(
    warehouse: Warehouse, new_files: Mapping[str, set[str]]
) -> list[int]:
    """Return the months that contain new facts, or facts whose id was newly priced or repriced."""
    affected_dfs = []
    for feed in FEEDS:
        fact_table = warehouse.facts[feed]
        dimension_table = warehouse.dimension[feed]
        affected_dfs.append(fact_table.read_files(new_files[fact_table.name]))
        affected_dfs.append(
            semi_join_batch(
                fact_table.read(),
                dimension_table.read_files(new_files[dimension_table.name]),
                [feed.id],
            )
        )
    months = union_all(df.select("keymonth") for df in affected_dfs).distinct()
    return [row.keymonth for row in months.collect()]


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the summary.

    If fact and dimension files were only appended and staff data is unchanged, only affected months are recomputed.
    """
    summary = summary_table(warehouse)
    source_tables = [
        warehouse.personnel,
        *warehouse.dimension.values(),
        *warehouse.facts.values(),
    ]
    checkpoint_table = warehouse.table(
        "monthly_summary_sources", "name string, files array<string>"
    )
    current_files = {table.name: set(table.files()) for table in source_tables}
    processed_files = {
        name: set(files) for name, files in checkpoint_table.read().collect()
    }

    if processed_files != current_files:
        staff_unchanged = (
            processed_files.get(warehouse.personnel.name)
            == current_files[warehouse.personnel.name]
        )
        if staff_unchanged and all(
            processed_files[name] <= files for name, files in current_files.items()
        ):
            months = _find_affected_months(
                warehouse,
                {
                    name: files - processed_files[name]
                    for name, files in current_files.items()
                },
            )
            summary.replace_partitions(
                _aggregate_totals(warehouse, F.col("keymonth").isin(months)), months
            )
        else:
            summary.replace(_aggregate_totals(warehouse))
        checkpoint_data = {
            "name": list(current_files),
            "files": pa.array(
                map(sorted, current_files.values()), pa.list_(pa.string())
            ),
        }
        checkpoint_table.replace(
            warehouse.spark.createDataFrame(pa.table(checkpoint_data))
        )
    return summary.read().drop("keymonth")


def merge_and_refresh(
    delivery: Delivery, warehouse: Warehouse, lookups: Lookups | None = None
) -> DataFrame:
    """Merge a delivery, refreshing the summary before and after.

    Returns the updated summary with each group's pre-merge fact count in ``facts_before``.
    """
    before_df = stage(
        refresh_summary(warehouse).selectExpr(*_GROUP_COLUMNS, "facts AS facts_before")
    )
    merge_delivery(delivery, warehouse, lookups).checked()
    comparison_df = null_safe_join(
        refresh_summary(warehouse), before_df, _GROUP_COLUMNS, "left"
    )
    return comparison_df.selectExpr(
        *_GROUP_COLUMNS, "nvl(facts_before, 0) AS facts_before", "facts", "ges"
    )
