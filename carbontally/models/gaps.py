"""Impute emissions for records that cannot be priced, and quantify the uncertainty.

Unpriced records are imputed with the mean of their closest priced peer group. The sum of ``m`` values imputed
from ``n`` peers with variance ``v`` has variance ``m v + m^2 v / n``: the variance of the values themselves,
plus the sampling error of the peer mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.feeds import FILE_KEY, Feed
from carbontally.functions.emissions import legs
from carbontally.functions.labels import known_mode
from carbontally.functions.text import is_blank, is_named_model, lower_case
from carbontally.operators.extract import from_office, validate_records
from carbontally.operators.geography import (
    ROUTE_COLUMNS,
    geocode_cities,
    with_route_distance,
)
from carbontally.operators.joins import broadcast_if_small
from carbontally.operators.pricing import (
    compute_purchase_emissions,
    compute_trip_emissions,
)
from carbontally.operators.ranking import first_per_key
from carbontally.operators.spelling import suggest_city_spellings
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import stage

MEASURED = "measured"
GAP_TYPES = ("unknown_mode", "unresolved_city", "unknown_model")

# Grouping columns for peer groups, ordered from the most specific to a global fallback.
TRIP_PEER_GROUPS = (
    ("transport", "distance_band", "legs"),
    ("distance_band", "legs"),
    ("transport", "site", "pays_destination", "legs"),
    ("transport", "legs"),
    (),
)
PURCHASE_PEER_GROUPS = (("name",), ("range_name",), ("stated_type",), ())

_MIN_PEERS = 5


def get_records_for_year(records: DataFrame, feed: Feed, year: int) -> DataFrame:
    """Return the deduplicated trips or purchases that offices reported for a year.

    Invalid records are retained: those without a valid timestamp fall back to the file date, and those
    without an id are identified by a hash of all their fields.
    """
    record_key = F.coalesce(
        feed.id, F.sha2(F.to_json(F.array(*feed.fields)), 256)
    ).alias("identity")
    dated = validate_records(records.filter(from_office()), feed).withColumn(
        "day", F.coalesce("date_paris", "file_date")
    )
    versions = dated.filter(F.year("day") == year).select(
        record_key, "id_personnel", "day", *FILE_KEY, *feed.details
    )
    deduplicated = first_per_key(
        versions, ["identity", "id_personnel", "day"], ["file_date", *feed.details]
    )
    return deduplicated.select(*FILE_KEY, *feed.details)


def trip_kinds(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Group equivalent trips, with their count (``records``) and per-trip ``ges`` or why it is missing (``gap``)."""
    trip_counts = stage(
        trips.withColumn("transport", known_mode(F.col("transport")))
        .groupBy(
            "site", *ROUTE_COLUMNS, "pays_destination", "transport", "aller_retour"
        )
        .agg(F.count("*").alias("records"))
    )
    # A misspelt city usually has an obvious correction, which lets us estimate the trip distance.
    cities = geocode_cities(
        trip_counts.select(F.explode(F.array(*ROUTE_COLUMNS)).alias("city"))
        .dropna()
        .distinct(),
        lookups,
    )
    corrections = suggest_city_spellings(
        cities.filter("source = 'unresolved'").select("city"), lookups.gazetteer
    )
    corrections = broadcast_if_small(stage(corrections.select("city", "suggestion")))
    priced = stage(compute_trip_emissions(trip_counts, lookups)).selectExpr(
        *trip_counts.columns, "nvl2(distance_km, ges, NULL) AS ges"
    )
    for city_column in ROUTE_COLUMNS:
        priced = priced.join(
            corrections.toDF(city_column, f"likely_{city_column}"), city_column, "left"
        )
    with_distance = with_route_distance(
        priced,
        lookups,
        *(
            F.coalesce(f"likely_{city_column}", city_column)
            for city_column in ROUTE_COLUMNS
        ),
    )
    return with_distance.withColumn("legs", legs(F.col("aller_retour"))).selectExpr(
        *trip_counts.columns,
        "ges",
        f"nvl2(ges, '{MEASURED}', nvl2(transport, 'unresolved_city', 'unknown_mode')) AS gap",
        "legs",
        "floor(4 * log2(1 + distance_km)) AS distance_band",
    )


def purchase_kinds(purchases: DataFrame, lookups: Lookups) -> DataFrame:
    """Group equivalent purchases, with their count (``records``) and per-item ``ges`` or why it is missing (``gap``)."""
    purchase_counts = purchases.groupBy("site", "type_materiel", "modele").agg(
        F.count("*").alias("records")
    )
    model = F.col("modele")
    equipment_type = F.col("type_materiel")
    normalized_name = F.when(is_named_model(model), lower_case(F.trim(model)))
    return compute_purchase_emissions(purchase_counts, lookups.catalogue).withColumns(
        {
            "gap": F.expr(f"nvl2(ges, '{MEASURED}', 'unknown_model')"),
            "name": normalized_name,
            "range_name": F.substring_index(normalized_name, " ", 1),
            "stated_type": F.when(~is_blank(equipment_type), equipment_type),
        }
    )


def _peer_group_key(columns: Sequence[str]) -> Column:
    """Build a composite string key from ``columns``, or null if any of their values is null."""
    values = F.array(*(F.col(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    return F.when(F.size(F.array_compact(values)) == len(columns), F.to_json(values))


def impute_from_peers(
    record_groups: DataFrame, peer_columns: Sequence[Sequence[str]]
) -> DataFrame:
    """Impute missing ``ges``, then sum ``records``, ``ges`` and the imputation ``variance`` per site and gap."""
    peer_keys = F.array(*map(_peer_group_key, peer_columns))
    members = record_groups.select(
        "*", F.posexplode(peer_keys).alias("remoteness", "peer_class")
    ).filter("peer_class IS NOT NULL")
    peer_stats = (
        members.filter("ges IS NOT NULL")
        .groupBy("remoteness", "peer_class")
        .agg(
            F.expr("sum(records) AS peers"),
            F.expr("sum(records * ges) / sum(records) AS mean"),
            F.expr("sum(records * ges * ges) / sum(records) AS mean_square"),
        )
        .filter(f"peers >= {_MIN_PEERS} OR remoteness = {len(peer_columns) - 1}")
    )
    candidates = members.filter("ges IS NULL").join(
        peer_stats, ["remoteness", "peer_class"]
    )
    imputed = (
        first_per_key(candidates, record_groups.columns, ["remoteness"])
        .groupBy("site", "gap", "peer_class", "peers", "mean", "mean_square")
        .agg(F.sum("records").alias("records"))
        .selectExpr(
            "site",
            "gap",
            "records",
            "records * mean AS ges",
            "greatest(mean_square - mean * mean, 0) * records * (1 + records / peers) AS variance",
        )
    )
    measured = record_groups.filter("ges IS NOT NULL").selectExpr(
        "site", "gap", "records", "records * ges AS ges", "0D AS variance"
    )
    totals = (F.sum(name).alias(name) for name in ("records", "ges", "variance"))
    return measured.unionByName(imputed).groupBy("site", "gap").agg(*totals)
