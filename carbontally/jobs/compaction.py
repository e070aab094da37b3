"""Compact the small files created by daily loads and streaming micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from carbontally.concurrency import map_concurrently
from carbontally.feeds import FEEDS
from carbontally.jobs.restate import restatement_log
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse
from carbontally.streaming.loads import get_stream_quarantine_table
from carbontally.streaming.monitors import get_employee_days_table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_warehouse(
    spark: SparkSession, warehouse_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact every table that receives appends, and return per-table file counts before and after.

    Rows are unchanged. Only fragmented month partitions are rewritten, so compaction is idempotent and its
    cost scales with the data loaded since the last run. Not safe with concurrent writes to the warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [
        *warehouse.star_tables().values(),
        *warehouse.lookup_tables.values(),
        *warehouse.rejects.values(),
        warehouse.load_log,
        warehouse.quarantine,
        restatement_log(warehouse),
        get_employee_days_table(warehouse),
        *(get_stream_quarantine_table(warehouse, feed) for feed in FEEDS),
    ]

    def compact_table(table: Table) -> tuple[str, int, int, int]:
        file_sizes_before = table.files()
        table.compact(target_bytes)
        return (
            table.name,
            len(file_sizes_before),
            sum(file_sizes_before.values()),
            len(table.files()),
        )

    table_stats = map_concurrently(spark, compact_table, filter(Table.exists, tables))
    return spark.createDataFrame(
        table_stats,
        "table_name string, files_before bigint, bytes_before bigint, files_after bigint",
    )
