"""Audits of missing or incorrect cities and distances in the lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.feeds import TRIPS
from carbontally.operators.geodesic import with_geodesic_km
from carbontally.operators.geography import (
    CITY_PAIR_COLUMNS,
    ROUTE_COLUMNS,
    city_pair_key,
    get_preferred_coordinates,
    geocode_cities,
    get_cached_distances,
    explode_trip_endpoints,
    with_geodesic_distance,
)
from carbontally.operators.joins import broadcast_if_small
from carbontally.operators.spelling import suggest_city_spellings
from carbontally.sources.raw_tables import RawTables


def distance_cache_audit(
    spark: SparkSession, tables_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Each stored distance beside the one that today's coordinates give, and the trips that name its cities.

    A row is ``effective`` if no earlier row holds the same pair, and 'stale' if it is off by more
    than the ``tolerance``, as a share of the geodesic.
    """
    tables = RawTables(spark, tables_dir)
    lookups = tables.lookups
    cached_distances = lookups.distances.withColumns(
        city_pair_key(F.col("departure"), F.col("destination"))
    )
    effective_rows = get_cached_distances(lookups).selectExpr(
        *CITY_PAIR_COLUMNS, "row_no AS row_in_force"
    )
    trip_counts = (
        tables.records(TRIPS)
        .withColumns(city_pair_key(*map(F.col, ROUTE_COLUMNS)))
        .groupBy(*CITY_PAIR_COLUMNS)
        .count()
    )
    geodesic = F.col("geodesic_km")
    is_stale = F.abs(F.col("distance_km") - geodesic) > tolerance * geodesic
    return (
        with_geodesic_distance(cached_distances, lookups)
        .join(broadcast_if_small(effective_rows), list(CITY_PAIR_COLUMNS))
        .join(trip_counts, list(CITY_PAIR_COLUMNS), "left")
        .select(
            "row_no",
            F.expr("distance_km AS stored_km"),
            geodesic,
            F.expr("row_no = row_in_force AS effective"),
            F.when(geodesic.isNull(), "unresolved")
            .when(is_stale, "stale")
            .otherwise("ok")
            .alias("verdict"),
            F.expr("nvl(count, 0) AS trips"),
        )
    )


def unresolved_city_suggestions(
    spark: SparkSession, tables_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a gazetteer match for each city that fails geocoding, leaving its trips with zero or null emissions."""
    tables = RawTables(spark, tables_dir)
    cities = (
        explode_trip_endpoints(tables.records(TRIPS))
        .groupBy("city")
        .agg(F.count("*").alias("mentions"))
    )
    unresolved = (
        geocode_cities(cities, tables.lookups)
        .filter("source = 'unresolved'")
        .select("city", "mentions")
    )
    return suggest_city_spellings(unresolved, tables.lookups.gazetteer, max_edits)


def homonym_city_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find trip endpoints that a name-only lookup geocodes to the wrong country, with the error in kilometres."""
    tables = RawTables(spark, tables_dir)

    def build_coordinate_lookup(prefix: str, *keys: str) -> DataFrame:
        coordinates = get_preferred_coordinates(tables.lookups.gazetteer, *keys)
        point_expr = f"struct(latitude, longitude) AS {prefix}_point"
        return broadcast_if_small(
            coordinates.selectExpr(*keys, f"row_no AS {prefix}_row", point_expr)
        )

    mismatches = (
        explode_trip_endpoints(tables.records(TRIPS))
        .groupBy("city", "country")
        .agg(F.count("*").alias("mentions"))
        .join(
            build_coordinate_lookup("country", "city", "country"), ["city", "country"]
        )
        .join(build_coordinate_lookup("name", "city"), "city")
        .filter("name_row != country_row")
    )
    offsets = with_geodesic_km(
        mismatches, "offset_km", F.col("name_point"), F.col("country_point")
    )
    return offsets.select(
        "city", "country", "name_row", "country_row", "mentions", "offset_km"
    )
