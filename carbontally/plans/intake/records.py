"""Time zone conversion, extraction and emissions queries over the raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.feeds import FEEDS, FILE_KEY, PURCHASES, TRIPS, Feed
from carbontally.functions.calendar import date_key
from carbontally.functions.clock import paris_time, to_utc_seconds, to_local_seconds
from carbontally.jobs.load import Loader
from carbontally.operators.batch import strict_batch
from carbontally.operators.extract import with_paris_time
from carbontally.operators.joins import union_all
from carbontally.operators.pricing import (
    compute_purchase_emissions,
    compute_trip_emissions,
)
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.warehouse import Warehouse


def paris_time_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each record's local timestamp to Paris time, with a status explaining any failure."""
    tables = RawTables(spark, tables_dir)

    def convert_feed(feed: Feed) -> DataFrame:
        source_columns = (
            f"'{feed.name}' AS feed",
            f"{feed.id} AS record_id",
            "site",
            f"{feed.time} AS local_text",
        )
        return with_paris_time(tables.records(feed), F.col(feed.time)).selectExpr(
            *source_columns, "status", "paris_time"
        )

    return union_all(map(convert_feed, FEEDS)).withColumn(
        "keydate", date_key(F.col("paris_time"))
    )


def _extract_feed(
    spark: SparkSession, tables_dir: str, feed: Feed, warehouse_dir: str | None
) -> DataFrame:
    batch = strict_batch(RawTables(spark, tables_dir).records(feed), feed)
    Loader(Warehouse.at_or_scratch(spark, warehouse_dir)).log_files(batch)
    paris_timestamp = paris_time(
        to_utc_seconds(
            to_local_seconds(F.col(feed.time).try_cast("timestamp_ntz")), F.col("site")
        )
    )
    return batch.records.select(
        feed.id,
        "id_personnel",
        *feed.details,
        *FILE_KEY,
        paris_timestamp.alias("paris_time"),
    )


def trip_extract(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the trips that a strict load accepts, recording discarded files and reasons in the load log."""
    return _extract_feed(spark, tables_dir, TRIPS, warehouse_dir)


def purchase_extract(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the purchases that a strict load accepts, recording discarded files and reasons in the load log."""
    return _extract_feed(spark, tables_dir, PURCHASES, warehouse_dir)


def trip_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distance and emissions in tonnes of every raw trip, including those a load would reject."""
    tables = RawTables(spark, tables_dir)
    trips = tables.records(TRIPS).select(
        "id_mission", "ville_depart", "ville_destination", "transport", "aller_retour"
    )
    return compute_trip_emissions(trips, tables.lookups)


def equipment_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the emissions in tonnes of every raw purchase, and report which catalogue value was used."""
    tables = RawTables(spark, tables_dir)
    return compute_purchase_emissions(
        tables.records(PURCHASES).select(PURCHASES.id, *PURCHASES.details),
        tables.lookups.catalogue,
    )
