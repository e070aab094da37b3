"""Queries that load individual warehouse tables from the raw tables.

Each query returns its table as stored. Without a ``warehouse_dir``, it does a dry run into a scratch
directory. Queries with a ``cutoff`` load in two batches, the files before the cutoff and then the rest,
like a backfill followed by an incremental load. The result is the same for any cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently, run_concurrently
from carbontally.feeds import FEEDS, PURCHASES, TRIPS, Feed
from carbontally.jobs.load import Loader, load_records
from carbontally.jobs.restate import reprice_equipment, restate_trip_types
from carbontally.operators.batch import strict_batch
from carbontally.operators.joins import union_all
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.scratch import scratch_scope
from carbontally.sources.warehouse import Warehouse

DEFAULT_CUTOFF = date(2024, 7, 1)


def load_dimension(
    tables: RawTables, warehouse: Warehouse, feed: Feed, cutoff: date | None = None
) -> DataFrame:
    """Load a feed's dimension table, storing rows whose emissions cannot be computed as rejects."""
    loader = Loader(warehouse)
    with scratch_scope():
        batch = strict_batch(tables.records(feed), feed, tables.lookups)
        is_before_cutoff = F.col("file_date") < cutoff

        def load_batches_in_order() -> None:
            for sub_batch in (
                (batch.of_files(is_before_cutoff), batch.of_files(~is_before_cutoff))
                if cutoff
                else (batch,)
            ):
                loader.add_dimension_rows(sub_batch)

        run_concurrently(
            tables.spark, load_batches_in_order, lambda: loader.add_rejects(batch)
        )
    return warehouse.view(feed.dimension_table)


def _load_facts(
    tables: RawTables, warehouse: Warehouse, feed: Feed, cutoff: date
) -> DataFrame:
    loader = Loader(warehouse)
    with scratch_scope():
        batch = strict_batch(tables.records(feed), feed)
        loader.add_facts(batch.of_files(F.col("file_date") < cutoff))
        loader.add_facts(batch)
    return warehouse.view(feed.fact_table)


def _open(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None
) -> tuple[RawTables, Warehouse]:
    return RawTables(spark, tables_dir), Warehouse.at_or_scratch(spark, warehouse_dir)


def trip_dimension_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Insert new trips with their emissions. Existing rows are never updated."""
    return load_dimension(*_open(spark, tables_dir, warehouse_dir), TRIPS, cutoff)


def equipment_dimension_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Insert newly purchased items with their emissions. Existing rows are never updated."""
    return load_dimension(*_open(spark, tables_dir, warehouse_dir), PURCHASES, cutoff)


def trip_fact_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append facts with a new (trip, employee, date) key. The second batch replays the first."""
    return _load_facts(*_open(spark, tables_dir, warehouse_dir), TRIPS, cutoff)


def equipment_fact_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append facts with a new (item, employee, date) key. The second batch replays the first."""
    return _load_facts(*_open(spark, tables_dir, warehouse_dir), PURCHASES, cutoff)


def date_dimension_load(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the distinct dates, in Paris time, on which either feed had activity."""
    tables, warehouse = _open(spark, tables_dir, warehouse_dir)
    with scratch_scope():
        for batch in map_concurrently(
            spark, lambda feed: strict_batch(tables.records(feed), feed), FEEDS
        ):
            Loader(warehouse).add_dates(batch)
    return warehouse.dates.read()


def geocoding_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the trips in two runs, updating both geography caches, and return the entries added by each run."""
    tables, warehouse = _open(spark, tables_dir, warehouse_dir)
    cache_projections = {
        "coordinates_cache": (
            "'coordinates'",
            "city",
            "string(NULL)",
            "latitude",
            "longitude",
        ),
        "distances_cache": (
            "'distance'",
            "departure",
            "destination",
            "distance_km",
            "double(NULL)",
        ),
    }
    new_entries = []
    for run_no, file_filter in enumerate(
        (F.col("file_date") < cutoff, F.col("file_date") >= cutoff), 1
    ):
        records_by_feed = {TRIPS: tables.records(TRIPS).filter(file_filter)}
        result = load_records(
            warehouse,
            records_by_feed.get,
            tables.lookups,
            remember_places=True,
            feeds=[TRIPS],
        ).checked()
        new_entries += [
            result.added(warehouse.lookup_tables[name]).selectExpr(
                *cache_projections[name], str(run_no)
            )
            for name in cache_projections
        ]
    return union_all(
        df.toDF("lookup", "key_1", "key_2", "value_1", "value_2", "run_no")
        for df in new_entries
    )


def trip_type_restatement(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the trip dimension, then rewrite it with trip types normalised to their French labels."""
    tables, warehouse = _open(spark, tables_dir, warehouse_dir)
    load_dimension(tables, warehouse, TRIPS)
    return restate_trip_types(warehouse)


def catalogue_repricing(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the equipment dimension, recompute its emissions from the latest catalogue, and return the changes."""
    tables, warehouse = _open(spark, tables_dir, warehouse_dir)
    load_dimension(tables, warehouse, PURCHASES)
    return reprice_equipment(warehouse, tables.lookups.catalogue)
