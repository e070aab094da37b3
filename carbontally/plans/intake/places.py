"""Queries for the city coordinates and route distances of trips, and their caches."""

from pyspark.sql import DataFrame, SparkSession

from carbontally.feeds import TRIPS
from carbontally.jobs.lookups import cache_city_coordinates, cache_distances
from carbontally.operators.geography import ROUTE_COLUMNS, compute_route_distances
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.warehouse import Warehouse


def city_coordinates(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the coordinates of every city in the trips, adding newly geocoded cities to the warehouse cache."""
    tables = RawTables(spark, tables_dir)
    return cache_city_coordinates(
        tables.records(TRIPS),
        Warehouse.at_or_scratch(spark, warehouse_dir),
        tables.lookups,
    )


def route_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cached distance of every travelled route, falling back to the geodesic distance."""
    tables = RawTables(spark, tables_dir)
    return compute_route_distances(
        tables.records(TRIPS).select(*ROUTE_COLUMNS).dropna().distinct(), tables.lookups
    )


def distance_cache_update(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the uncached distances needed to compute emissions to the warehouse cache, and return them."""
    tables = RawTables(spark, tables_dir)
    return cache_distances(
        tables.records(TRIPS),
        Warehouse.at_or_scratch(spark, warehouse_dir),
        tables.lookups,
    )
