"""What-if analysis of travel emissions savings and rail network connectivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.domain import OFFICE_CITIES, PLANE, REPORT_YEAR, TRAIN
from carbontally.feeds import TRIPS
from carbontally.functions.calendar import is_in_period
from carbontally.functions.emissions import one_way_emissions_tonnes, rate_band
from carbontally.operators.geography import (
    ROUTE_COLUMNS,
    city_pair_key,
    with_route_distance,
)
from carbontally.operators.graph import connected_components, shortest_paths
from carbontally.operators.joins import broadcast_if_small
from carbontally.operators.pricing import compute_leg_emissions
from carbontally.operators.totals import aggregate_by_route
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.scratch import stage
from carbontally.star import StarSource, open_star


def rail_substitution_savings(
    spark: SparkSession, source: StarSource, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the emissions each site would have saved by replacing short-haul flights with train trips."""
    star = open_star(spark, source)
    mode = F.col("transport")
    distance = F.col("distance_km")
    flights = aggregate_by_route(
        star.with_staff(star.trips(is_in_period(year)).filter(mode == PLANE)),
        "ville",
        "transport",
    )
    short_haul = compute_leg_emissions(flights, star.lookups).filter(
        rate_band(mode, distance) == "short"
    )
    return (
        compute_leg_emissions(
            short_haul.select(*flights.columns).withColumn("transport", F.lit(TRAIN)),
            star.lookups,
        )
        .filter(distance.isNotNull())
        .groupBy("ville")
        .agg(
            F.sum("trips").alias("flights"),
            F.sum("ges").alias("flight_ges"),
            F.sum(F.col("leg_ges") * F.col("legs")).alias("rail_ges"),
        )
        .selectExpr("*", "flight_ges - rail_ges AS saved_ges")
    )


def best_meeting_site(spark: SparkSession, source: StarSource) -> DataFrame:
    """Find the office city that would have minimized attendees' flight emissions for each team meeting.

    A meeting is a group of meeting trips with the same destination and date and at least two origin cities.
    An office is excluded if any attendee's distance to it is unknown. Emissions are compared to the nearest gram.
    """
    star = open_star(spark, source)
    meeting_keys = ["date_paris", "ville_destination"]
    meeting_routes = aggregate_by_route(
        star.trips().filter("type_mission = 'Réunion'").dropna(subset=ROUTE_COLUMNS),
        "date_paris",
    )
    origin = F.col("ville_depart")
    venue = F.col("venue")
    distance = F.col("distance_km")
    candidate_routes = meeting_routes.withColumn(
        "venue", F.explode(F.lit(list(OFFICE_CITIES)))
    )
    flight_emissions = one_way_emissions_tonnes(F.lit(PLANE), distance) * F.col("legs")
    venue_totals = (
        with_route_distance(candidate_routes, star.lookups, origin, venue)
        .withColumn(
            "cost",
            F.when(origin == venue, 0.0).when(distance.isNotNull(), flight_emissions),
        )
        .groupBy(*meeting_keys, "venue")
        .agg(
            F.count("*").alias("origins"),
            F.count("cost").alias("priced_origins"),
            *(F.sum(name).alias(name) for name in ("trips", "ges", "cost")),
        )
    )
    return (
        venue_totals.filter("origins >= 2")
        .groupBy(*meeting_keys)
        .agg(
            F.max("trips").alias("trips"),
            F.max("ges").alias("ges"),
            F.expr(
                "min(struct(round(cost, 6), venue, cost)) FILTER (WHERE priced_origins = origins) AS best"
            ),
        )
        .selectExpr(
            *meeting_keys,
            "trips",
            "ges",
            "best.venue AS best_city",
            "best.cost AS best_ges",
        )
    )


def _get_rail_edges(tables: RawTables) -> DataFrame:
    """Return the distinct city pairs linked by a train trip as graph edges with a known ``length``."""
    train_trips = (
        tables.records(TRIPS)
        .filter(F.col("transport") == TRAIN)
        .filter("ville_depart != ville_destination")
    )
    city_pairs = (
        train_trips.select(*city_pair_key(*map(F.col, ROUTE_COLUMNS)).values())
        .toDF("node", "neighbour")
        .distinct()
    )
    edges = with_route_distance(
        city_pairs, tables.lookups, F.col("node"), F.col("neighbour")
    )
    return edges.selectExpr("node", "neighbour", "distance_km AS length").filter(
        "length IS NOT NULL"
    )


def rail_network_groups(
    spark: SparkSession, tables_dir: str, threshold_km: float = 200
) -> DataFrame:
    """Group cities into connected components of short train routes, each labelled by its alphabetically first city."""
    node_components = stage(
        connected_components(
            _get_rail_edges(RawTables(spark, tables_dir)).filter(
                F.col("length") < threshold_km
            )
        )
    )
    groups = node_components.groupBy("component").agg(
        F.min("node").alias("group_city"), F.count("*").alias("group_size")
    )
    labelled_nodes = node_components.join(
        broadcast_if_small(stage(groups)), "component"
    )
    return labelled_nodes.selectExpr("node AS city", "group_city", "group_size")


def rail_route_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the shortest distance over observed train routes and the flight count from each office to each city."""
    tables = RawTables(spark, tables_dir)
    rail_distances = shortest_paths(_get_rail_edges(tables), OFFICE_CITIES).toDF(
        *ROUTE_COLUMNS, "rail_km"
    )
    is_flight_from_office = (F.col("transport") == PLANE) & F.col("ville_depart").isin(
        *OFFICE_CITIES
    )
    flight_counts = (
        tables.records(TRIPS)
        .filter(is_flight_from_office)
        .groupBy(*ROUTE_COLUMNS)
        .count()
    )
    comparison = rail_distances.join(flight_counts, list(ROUTE_COLUMNS), "left").fillna(
        {"count": 0}
    )
    return comparison.toDF("office_city", "city", "rail_km", "flights")
