"""Geocode cities and compute route distances. City names are matched exactly, and countries are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.operators.geodesic import with_geodesic_km
from carbontally.operators.joins import broadcast_if_small
from carbontally.sources.lookups import Lookups

# Routes are directed; city pairs are undirected.
ROUTE_COLUMNS = ("ville_depart", "ville_destination")
CITY_PAIR_COLUMNS = ("city_a", "city_b")


def city_pair_key(origin: Column, destination: Column) -> dict[str, Column]:
    """Build a direction-independent join key by sorting two city names. Both columns are null if either city is."""
    both_not_null = origin.isNotNull() & destination.isNotNull()
    return {
        "city_a": F.when(both_not_null, F.least(origin, destination)),
        "city_b": F.when(both_not_null, F.greatest(origin, destination)),
    }


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into one ``city`` and ``country`` row per endpoint, dropping null cities."""
    endpoints_expr = "stack(2, ville_depart, pays_depart, ville_destination, pays_destination) AS (city, country)"
    return trips.selectExpr(endpoints_expr).filter("city IS NOT NULL")


def get_preferred_coordinates(places: DataFrame, *keys: str) -> DataFrame:
    """Return each key's lowest ``row_no``, that row's coordinates and the key's row count (``entries``)."""
    return places.groupBy(*keys).agg(
        F.min("row_no").alias("row_no"),
        F.min_by("latitude", "row_no").alias("latitude"),
        F.min_by("longitude", "row_no").alias("longitude"),
        F.count("*").alias("entries"),
    )


def get_city_coordinates(lookups: Lookups) -> DataFrame:
    """Return the coordinates and ``source`` of each known city, preferring the cache over the gazetteer."""
    columns = ("city", "latitude", "longitude", "row_no")
    candidates = lookups.coordinates.selectExpr(
        *columns, "1 AS priority", "'cache' AS source"
    ).unionByName(
        lookups.gazetteer.selectExpr(*columns, "2 AS priority", "'gazetteer' AS source")
    )
    preferred_df = candidates.groupBy("city").agg(
        F.expr("min(struct(priority, row_no, latitude, longitude, source)) AS best")
    )
    return preferred_df.select("city", "best.latitude", "best.longitude", "best.source")


def geocode_cities(cities: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``source`` ('unresolved' if unknown) to rows with a ``city``."""
    return cities.join(
        broadcast_if_small(get_city_coordinates(lookups)), "city", "left"
    ).fillna({"source": "unresolved"})


def get_cached_distances(lookups: Lookups) -> DataFrame:
    """Return each city pair's lowest ``row_no``, that row's ``distance_km`` and the pair's row count (``entries``)."""
    return (
        lookups.distances.selectExpr(
            "*",
            "least(departure, destination) AS city_a",
            "greatest(departure, destination) AS city_b",
        )
        .dropna(subset=["departure", "destination"])
        .groupBy(*CITY_PAIR_COLUMNS)
        .agg(
            F.min("row_no").alias("row_no"),
            F.min_by("distance_km", "row_no").alias("distance_km"),
            F.count("*").alias("entries"),
        )
    )


def with_geodesic_distance(
    df: DataFrame, lookups: Lookups, where: Column | None = None
) -> DataFrame:
    """Add ``geodesic_km`` between ``city_a`` and ``city_b``. If ``where`` is given, non-matching rows get null."""
    coordinates = broadcast_if_small(
        get_city_coordinates(lookups).selectExpr("city", "struct(latitude, longitude)")
    )
    geocoded_df = df.join(coordinates.toDF("city_a", "_start"), "city_a", "left").join(
        coordinates.toDF("city_b", "_end"), "city_b", "left"
    )
    start = F.col("_start") if where is None else F.when(where, F.col("_start"))
    return with_geodesic_km(geocoded_df, "geodesic_km", start, F.col("_end")).drop(
        "_start", "_end"
    )


def with_route_distance(
    df: DataFrame, lookups: Lookups, origin: Column, destination: Column
) -> DataFrame:
    """Add ``distance_km`` and its ``source``: 'cache' on a cache hit, else 'computed', else 'unknown'."""
    cached_distances = get_cached_distances(lookups).selectExpr(
        *CITY_PAIR_COLUMNS, "distance_km AS _stored_km"
    )
    joined_df = df.withColumns(city_pair_key(origin, destination)).join(
        broadcast_if_small(cached_distances), list(CITY_PAIR_COLUMNS), "left"
    )
    return with_geodesic_distance(
        joined_df, lookups, where=F.expr("_stored_km IS NULL")
    ).selectExpr(
        *df.columns,
        "coalesce(_stored_km, geodesic_km) AS distance_km",
        "nvl2(_stored_km, 'cache', nvl2(geodesic_km, 'computed', 'unknown')) AS source",
    )


def compute_route_distances(routes: DataFrame, lookups: Lookups) -> DataFrame:
    """Apply :func:`with_route_distance` from ``ville_depart`` to ``ville_destination``."""
    return with_route_distance(
        routes, lookups, F.col("ville_depart"), F.col("ville_destination")
    )
