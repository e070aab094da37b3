"""Streaming jobs that load the warehouse.

The queries are stateless and deduplicate against the stored tables. Late data is therefore never dropped,
and results do not depend on micro-batch boundaries or restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbontally.concurrency import run_concurrently
from carbontally.feeds import Feed
from carbontally.jobs.inbox import merge_delivery
from carbontally.jobs.load import Loader
from carbontally.operators.batch import lossless_batch
from carbontally.operators.dimensions import build_dimension_rows
from carbontally.operators.joins import semi_join_batch, create_single_row_df
from carbontally.operators.ranking import first_per_key
from carbontally.sources.delimited import with_line_positions
from carbontally.sources.inbox import Delivery
from carbontally.sources.lookups import Lookups
from carbontally.sources.office_files import FEED_FILE_OPTIONS, OfficeTree
from carbontally.sources.scratch import stage
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse
from carbontally.streaming.records import MAX_FILE_AGE, start_batches


def watch_inbox(
    inbox: str | OfficeTree,
    warehouse: Warehouse,
    progress_dir: str,
    lookups: Lookups | None = None,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and merge each file in a landing directory once, in arrival order. Files must appear atomically."""
    tree = OfficeTree.at(inbox)
    options = {
        **FEED_FILE_OPTIONS,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": MAX_FILE_AGE,
    }
    lines_df = warehouse.spark.readStream.options(**options).text(
        f"{tree.root}/{tree.folder_pattern()}"
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        merge_delivery(
            Delivery.of_lines(with_line_positions(batch_df), tree), warehouse, lookups
        ).checked()

    return start_batches(
        lines_df.select("value", "_metadata"), write_batch, progress_dir, every
    )


def get_stream_quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of invalid streamed records, with their reason, batch and count in that batch (``copies``)."""
    return warehouse.table(
        f"{feed.name}_quarantine",
        f"{feed.raw_schema}, reason string, batch string, copies bigint",
    )


def stream_facts(
    records: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the date and fact rows of valid records exactly once, and quarantine invalid records."""
    quarantine_table = get_stream_quarantine_table(warehouse, feed)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch = lossless_batch(batch_df, feed)
        loader = Loader(warehouse)
        invalid_groups = batch.unusable.withColumn("batch", F.lit(batch_name)).groupBy(
            *quarantine_table.columns[:-1]
        )
        batch_filter_df = create_single_row_df(warehouse.spark, {"batch": batch_name})
        run_concurrently(
            warehouse.spark,
            lambda: loader.add_dates(batch),
            lambda: loader.add_facts(batch),
            lambda: quarantine_table.append_new(
                invalid_groups.agg(F.count("*").alias("copies")), around=batch_filter_df
            ),
        )

    return start_batches(records, write_batch, progress_dir, every)


def stream_dimension(
    records: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    progress_dir: str,
    lookups: Lookups | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each ID's earliest version with known emissions into the feed's dimension, regardless of arrival order.

    An existing row with a null ``file_date``, such as one from a text import, is treated as the earliest.
    """
    lookups = lookups or warehouse.lookups()
    dimension_table = warehouse.dimension[feed]

    def write_batch(batch_df: DataFrame, _: str) -> None:
        incoming_df = stage(
            build_dimension_rows(lossless_batch(batch_df, feed, lookups).priced, feed)
        )
        existing_df = stage(
            semi_join_batch(dimension_table.read(), incoming_df, [feed.id])
        )
        candidates_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        candidates_df = candidates_df.withColumn(
            "is_dated", F.col("file_date").isNotNull()
        )
        earliest_df = first_per_key(
            candidates_df, [feed.id], ["is_dated", "file_date", *feed.details, "is_new"]
        ).filter("is_new")
        changes_df = stage(
            earliest_df.join(
                existing_df.selectExpr(feed.id, "keymonth AS home"), feed.id, "left"
            )
        )
        # Only partitions with updates are rewritten. An updated row stays in the partition where its ID was first stored.
        dimension_table.upsert(
            changes_df.filter("home IS NOT NULL").withColumn("keymonth", F.col("home")),
            [feed.id],
        )
        dimension_table.append(changes_df.filter("home IS NULL"))

    return start_batches(records, write_batch, progress_dir, every)
