"""Compute trip and purchase emissions in tonnes of greenhouse gas (``ges``). Rows are never dropped or shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.domain import DEFAULT_MODEL, KG_PER_TONNE, PLANE, SAME_CITY_KM
from carbontally.feeds import TRIPS, Feed
from carbontally.functions.emissions import (
    is_local_trip,
    legs,
    measured_destination,
    one_way_emissions_tonnes,
)
from carbontally.functions.text import is_named_model
from carbontally.operators.geography import ROUTE_COLUMNS, with_route_distance
from carbontally.operators.joins import broadcast_if_small
from carbontally.sources.lookups import Lookups


def compute_leg_emissions(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the effective one-way ``distance_km`` for each route and transport mode, and its emissions (``leg_ges``)."""
    mode, origin, destination, distance = map(
        F.col, ("transport", *ROUTE_COLUMNS, "distance_km")
    )
    effective_distance = F.when(
        is_local_trip(mode, origin, destination), SAME_CITY_KM
    ).otherwise(distance)
    return (
        with_route_distance(
            trips, lookups, origin, measured_destination(mode, origin, destination)
        )
        .select(*trips.columns, effective_distance.alias("distance_km"))
        .withColumn("leg_ges", one_way_emissions_tonnes(mode, distance))
    )


def compute_trip_emissions(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``distance_km`` and ``ges``. ``ges`` is null for unknown modes and ground trips of unknown distance."""
    leg_emissions_df = compute_leg_emissions(trips, lookups)
    return leg_emissions_df.withColumn(
        "ges", F.col("leg_ges") * legs(F.col("aller_retour"))
    ).drop("leg_ges")


def _get_first_impact_per_key(catalogue: DataFrame, key: str) -> DataFrame:
    return (
        catalogue.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.expr("min(row_no) AS row_no"),
            F.expr("min_by(impact, row_no) AS impact"),
            F.expr("count(*) AS entries"),
        )
    )


def get_model_impacts(catalogue: DataFrame) -> DataFrame:
    """Return the first listed ``impact`` and the row count (``entries``) per ``modele``, regardless of type."""
    return _get_first_impact_per_key(
        catalogue.filter(F.col("modele") != DEFAULT_MODEL), "modele"
    )


def get_default_impacts(catalogue: DataFrame) -> DataFrame:
    """Return the first listed default ``impact`` and the number of defaults (``entries``) per ``type_materiel``."""
    return _get_first_impact_per_key(
        catalogue.filter(F.col("modele") == DEFAULT_MODEL), "type_materiel"
    )


def prioritize_latest_revisions(catalogue: DataFrame) -> DataFrame:
    """Reverse the catalogue's ``row_no`` order so that each key's last non-null ``impact`` takes precedence."""
    return catalogue.filter("impact IS NOT NULL").withColumn(
        "row_no", F.bitwise_not("row_no")
    )


def compute_purchase_emissions(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``ges`` and ``basis``, which records how it was derived.

    A named model uses its catalogue impact ('model'), or gets null if it is not listed ('unknown'). Other
    purchases use their type's default ('type_default'), falling back to the catalogue-wide mean ('mean').
    """
    model_impacts = get_model_impacts(catalogue).selectExpr(
        "modele", "struct('model' AS basis, impact) AS _by_model"
    )
    default_impacts = get_default_impacts(catalogue).selectExpr(
        "type_materiel", "struct('type_default' AS basis, impact) AS _by_type"
    )
    mean_impact = F.struct(
        F.lit("mean").alias("basis"),
        catalogue.agg(F.avg("impact")).scalar().alias("impact"),
    )
    unknown_impact = F.expr("struct('unknown' AS basis, double(NULL) AS impact)")
    resolved_impact = F.when(
        is_named_model(F.col("modele")), F.coalesce("_by_model", unknown_impact)
    ).otherwise(F.coalesce("_by_type", mean_impact))
    return (
        purchases.join(broadcast_if_small(model_impacts), "modele", "left")
        .join(broadcast_if_small(default_impacts), "type_materiel", "left")
        .withColumn("_price", resolved_impact)
        .selectExpr(
            *purchases.columns,
            "_price.basis",
            f"_price.impact / {KG_PER_TONNE}D AS ges",
        )
    )


def compute_emissions(records: DataFrame, feed: Feed, lookups: Lookups) -> DataFrame:
    """Add ``ges`` to trip or purchase records, depending on the feed."""
    if feed is TRIPS:
        return compute_trip_emissions(records, lookups).drop("distance_km")
    return compute_purchase_emissions(records, lookups.catalogue).drop("basis")


def is_unpriced(feed: Feed) -> Column:
    """Return a predicate for null ``ges``. Flights always have a value, so they skip the distance calculation."""
    ges_is_null = F.col("ges").isNull()
    return (
        ~F.col("transport").eqNullSafe(PLANE) & ges_is_null
        if feed is TRIPS
        else ges_is_null
    )
