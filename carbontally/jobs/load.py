"""Load feed records into the warehouse.

Loads are insert-only and idempotent: each table receives only the rows it does not already contain.
Repeating a load adds nothing, and an interrupted load can be completed by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently
from carbontally.feeds import FEEDS, TRIPS, Feed
from carbontally.functions.calendar import date_key_columns, month_key
from carbontally.jobs.load_report import LoadReport
from carbontally.jobs.lookups import cache_routes, with_stored_caches
from carbontally.operators.batch import Batch, lossless_batch, strict_batch
from carbontally.operators.dimensions import (
    date_rows,
    build_dimension_rows,
    build_fact_rows,
)
from carbontally.operators.joins import bloom_prefilter
from carbontally.session import SMALL_SPLIT_CONF, with_default_conf
from carbontally.sources.lookups import Lookups
from carbontally.sources.office_files import OfficeTree, read_feed
from carbontally.sources.scratch import scratch_scope
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Loader:
    """Performs the write steps of a load. Each step can run independently and is recorded in ``report``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.report = LoadReport(warehouse)

    def insert(self, batch: Batch) -> None:
        """Write all tables. Facts are written last so readers never see a fact before its dimension rows."""
        self.add_dimensions(batch)
        self.add_facts(batch)

    def add_dimensions(self, batch: Batch) -> None:
        """Write the dimension rows, dates, rejects and load log concurrently."""
        writers = (
            self.add_dimension_rows,
            self.add_dates,
            self.add_rejects,
            self.log_files,
        )
        map_concurrently(self.warehouse.spark, lambda write: write(batch), writers)

    def add_dates(self, batch: Batch) -> None:
        date_table = self.warehouse.dates
        self._record(date_table, date_table.append_new(date_rows(batch.days)))

    def add_dimension_rows(self, batch: Batch) -> None:
        """Insert dimension rows for ids that are not yet stored."""
        dimension_table = self.warehouse.dimension[batch.feed]
        new_rows = self._of_new_ids(
            build_dimension_rows(batch.priced, batch.feed), batch
        )
        self._record(dimension_table, dimension_table.append(new_rows, rebalance=False))

    def add_places(self, batch: Batch, lookups: Lookups) -> None:
        """Update both geography caches with the entries needed to price the batch's new trips.

        Must run before those trips are inserted.
        """
        new_trips = self._of_new_ids(batch.records.dropna(subset=TRIPS.id), batch)
        for cache_table, added_rows in cache_routes(new_trips, self.warehouse, lookups):
            self._record(cache_table, added_rows)

    def add_facts(self, batch: Batch) -> None:
        """Insert facts that are not yet stored, reading existing facts only for the batch's dates."""
        fact_table = self.warehouse.facts[batch.feed]
        date_keys = batch.days.withColumns(
            date_key_columns(F.col("date_paris"))
        ).select("keymonth", "keydate")
        self._record(
            fact_table,
            fact_table.append_new(
                build_fact_rows(batch.records, batch.feed), around=date_keys
            ),
        )

    def add_rejects(self, batch: Batch) -> None:
        """Write unpriced and invalid records to the rejects table, with the rejection reason."""
        rejects_table = self.warehouse.rejects[batch.feed]
        file_dates = batch.delivered.select(
            month_key(F.col("file_date")).alias("keymonth"), "file_date"
        )
        self._record(
            rejects_table, rejects_table.append_new(batch.rejects(), around=file_dates)
        )

    def log_files(self, batch: Batch) -> None:
        """Store each file's validation result and report discarded files, if the batch uses file-level validation."""
        if batch.verdicts is not None:
            load_log = self.warehouse.load_log
            self._record(load_log, load_log.append_new(batch.verdicts))
            self.report.note_discarded(batch.verdicts)

    def _of_new_ids(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Return the rows whose id is not yet in the dimension table.

        Only the id column is read, and a Bloom filter limits the shuffle to stored ids that may be in the batch.
        """
        join_key = batch.feed.id
        existing_ids = self.warehouse.dimension[batch.feed].read().select(join_key)
        return df.join(
            bloom_prefilter(existing_ids, batch.delivered, [join_key]),
            join_key,
            "left_anti",
        )

    def _record(self, table: Table, added_rows: DataFrame) -> None:
        self.report.additions.append((table.name, added_rows))


def load_records(
    warehouse: Warehouse,
    read_records: Callable[[Feed], DataFrame],
    lookups: Lookups | None = None,
    lossless: bool = False,
    remember_places: bool = False,
    feeds: Sequence[Feed] = FEEDS,
) -> LoadReport:
    """Load ``read_records(feed)`` for each feed. A failed feed is reported and does not stop the others.

    ``lookups`` defaults to the warehouse's stored lookups, in which case the load also updates their geography caches.
    With external lookups, set ``remember_places`` to maintain copies of those caches in the warehouse.
    """
    remember_places = remember_places or lookups is None
    lookups = lookups or warehouse.lookups()
    loader = Loader(warehouse)
    build_batch = lossless_batch if lossless else strict_batch

    def load_feed(feed: Feed) -> None:
        try:
            with scratch_scope():
                should_update_caches = remember_places and feed is TRIPS
                effective_lookups = (
                    with_stored_caches(warehouse, lookups)
                    if should_update_caches
                    else lookups
                )
                batch = build_batch(read_records(feed), feed, effective_lookups)
                if should_update_caches:
                    loader.add_places(batch, effective_lookups)
                loader.insert(batch)
        except Exception as error:
            log.exception("The %s feed could not be loaded.", feed.name)
            loader.report.failures[feed.name] = error

    with with_default_conf(warehouse.spark, SMALL_SPLIT_CONF):
        map_concurrently(warehouse.spark, load_feed, feeds)
    loader.report.log_totals()
    return loader.report


def backfill(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    source: str | OfficeTree,
    warehouse_dir: str,
    lookups: Lookups | None = None,
    lossless: bool = False,
) -> LoadReport:
    """Load all office files in an inclusive date range, in a single pass rather than day by day."""
    tree = OfficeTree.existing(spark, source)
    warehouse = Warehouse(spark, warehouse_dir)
    return load_records(
        warehouse,
        lambda feed: read_feed(spark, tree, feed, first_day, last_day),
        lookups,
        lossless,
    )


def load_day(
    spark: SparkSession,
    day: date,
    source: str | OfficeTree,
    warehouse_dir: str,
    lookups: Lookups | None = None,
    lossless: bool = False,
) -> LoadReport:
    """Load one day's trip and purchase files from all offices."""
    return backfill(spark, day, day, source, warehouse_dir, lookups, lossless)
