"""Import lookup tables into the warehouse and update its two geography caches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently, run_concurrently
from carbontally.functions.emissions import measured_destination
from carbontally.operators.geography import (
    city_pair_key,
    get_preferred_coordinates,
    geocode_cities,
    get_cached_distances,
    explode_trip_endpoints,
    with_route_distance,
)
from carbontally.operators.joins import union_all
from carbontally.operators.pricing import get_default_impacts, get_model_impacts
from carbontally.operators.ranking import with_rank
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import stage
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse

CACHES = ("coordinates_cache", "distances_cache")


def import_lookups(lookups: Lookups, warehouse: Warehouse) -> Lookups:
    """Overwrite the warehouse's lookup tables, preserving every row and its priority, and return the stored lookups."""
    map_concurrently(
        warehouse.spark,
        lambda table: table.replace(lookups.read(table.name)),
        warehouse.lookup_tables.values(),
    )
    return warehouse.lookups()


def get_effective_entries(lookups: Lookups) -> DataFrame:
    """Return the value used for pricing and the number of candidate entries for each catalogue and cache key."""

    def select_entries(
        lookup_name: str, df: DataFrame, keys: tuple[str, str], values: tuple[str, str]
    ) -> DataFrame:
        return df.selectExpr(
            f"'{lookup_name}' AS lookup",
            *(f"string({key}) AS key_{index}" for index, key in enumerate(keys, 1)),
            *(
                f"double({value}) AS value_{index}"
                for index, value in enumerate(values, 1)
            ),
            "entries",
        )

    cities = get_preferred_coordinates(
        lookups.coordinates.filter("city IS NOT NULL"), "city"
    )
    return union_all(
        [
            select_entries(
                "model",
                get_model_impacts(lookups.catalogue),
                ("modele", "NULL"),
                ("impact", "NULL"),
            ),
            select_entries(
                "type_default",
                get_default_impacts(lookups.catalogue),
                ("type_materiel", "NULL"),
                ("impact", "NULL"),
            ),
            select_entries(
                "coordinates", cities, ("city", "NULL"), ("latitude", "longitude")
            ),
            select_entries(
                "distance",
                get_cached_distances(lookups),
                ("city_a", "city_b"),
                ("distance_km", "NULL"),
            ),
        ]
    )


def with_stored_caches(
    warehouse: Warehouse,
    lookups: Lookups | None = None,
    cache_names: Sequence[str] = CACHES,
) -> Lookups:
    """Return the lookups backed by the warehouse's geography caches, seeding any missing cache from ``lookups``."""
    lookups = lookups or warehouse.lookups()
    for name in cache_names:
        cache_table = warehouse.lookup_tables[name]
        if not cache_table.exists():
            cache_table.append(lookups.read(name))
        lookups = lookups.replacing(name, cache_table.read())
    return lookups


def _append_with_lowest_priority(
    cache_table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append rows with ``row_no`` values above the current maximum, so existing rows keep their priority."""
    max_row_no = cache_table.read().agg(F.expr("coalesce(max(row_no), 0)")).scalar()
    return cache_table.append(
        with_rank(df, [], order_by).withColumn("row_no", max_row_no + F.col("rank"))
    )


def _find_uncached_routes(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Each ``origin`` and ``target`` that pricing measures without a stored distance, and its computed one."""
    origin = F.col("ville_depart")
    target = measured_destination(
        F.col("transport"), origin, F.col("ville_destination")
    )
    required_routes = (
        trips.select(origin.alias("origin"), target.alias("target")).dropna().distinct()
    )
    return stage(
        with_route_distance(
            required_routes, lookups, F.col("origin"), F.col("target")
        ).filter("source != 'cache'")
    )


def _append_distances(cache_table: Table, routes: DataFrame) -> DataFrame:
    key_columns = dict(
        zip(
            ("departure", "destination"),
            city_pair_key(F.col("origin"), F.col("target")).values(),
        )
    )
    city_pairs = (
        routes.filter("source = 'computed'")
        .withColumns(key_columns)
        .select(*key_columns, "distance_km")
        .distinct()
    )
    return _append_with_lowest_priority(cache_table, city_pairs, list(key_columns))


def cache_city_coordinates(
    trips: DataFrame, warehouse: Warehouse, lookups: Lookups | None = None
) -> DataFrame:
    """Geocode every city in the trips, and add those found only in the gazetteer to the stored cache.

    Returns all cities with their coordinates and the source of those coordinates.
    """
    cache_table = warehouse.lookup_tables["coordinates_cache"]
    lookups = with_stored_caches(warehouse, lookups, [cache_table.name])
    cities = stage(
        geocode_cities(explode_trip_endpoints(trips).select("city").distinct(), lookups)
    )
    _append_with_lowest_priority(
        cache_table, cities.filter("source = 'gazetteer'"), ["city"]
    )
    return cities


def cache_distances(
    trips: DataFrame, warehouse: Warehouse, lookups: Lookups | None = None
) -> DataFrame:
    """Compute the missing distances needed to price these trips, add them to the stored cache, and return them.

    Once cached, a distance is unaffected by later changes to the gazetteer.
    """
    cache_table = warehouse.lookup_tables["distances_cache"]
    routes = _find_uncached_routes(
        trips, with_stored_caches(warehouse, lookups, [cache_table.name])
    )
    return _append_distances(cache_table, routes).drop("row_no")


def cache_routes(
    trips: DataFrame, warehouse: Warehouse, lookups: Lookups
) -> list[tuple[Table, DataFrame]]:
    """Cache only the coordinates and distances needed to price these trips, and return each cache with its new rows.

    ``lookups`` must come from :func:`with_stored_caches`. Routes with a cached distance need no geocoding,
    and a destination is geocoded only if its origin resolves.
    """
    coordinates_table, distances_table = (
        warehouse.lookup_tables[name] for name in CACHES
    )
    routes = _find_uncached_routes(trips, lookups)
    resolved_origins = geocode_cities(
        routes.selectExpr("origin AS city", "target"), lookups
    ).filter("source != 'unresolved'")
    cities = geocode_cities(
        resolved_origins.selectExpr("explode(array(city, target)) AS city").distinct(),
        lookups,
    )
    return run_concurrently(
        warehouse.spark,
        lambda: (
            coordinates_table,
            _append_with_lowest_priority(
                coordinates_table, cities.filter("source = 'gazetteer'"), ["city"]
            ),
        ),
        lambda: (distances_table, _append_distances(distances_table, routes)),
    )
