"""Audits of current and historical double counting of emissions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.domain import PLANE
from carbontally.functions.calendar import period_label
from carbontally.operators.geography import ROUTE_COLUMNS
from carbontally.operators.joins import broadcast_if_small
from carbontally.operators.totals import sum_emissions
from carbontally.sources.scratch import stage
from carbontally.star import StarSource, open_star


def repeated_date_totals(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare correct monthly tonnes with totals inflated by duplicate keys in the date dimension.

    A date dimension with one row per feed and day causes join fan-out: each fact is counted once per feed with
    facts on that day. This reconciles current reports with figures published from a warehouse without key constraints.
    """
    feeds_per_day = F.count("*").over(Window.partitionBy("keydate"))
    return (
        sum_emissions(
            open_star(spark, source).all_facts(), "feed", "annee", "mois", "keydate"
        )
        .withColumn("date_rows", feeds_per_day)
        .groupBy("feed", period_label().alias("periode"))
        .agg(
            F.expr("count_if(date_rows > 1) AS repeated_days"),
            F.expr("nvl(sum(ges * date_rows), 0) AS inflated_ges"),
            F.expr("nvl(sum(ges), 0) AS ges"),
        )
    )


def double_booked_flights(
    spark: SparkSession, source: StarSource, max_origins: int = 3
) -> DataFrame:
    """Find duplicate flights with the same employee, date and route but different ids, as caused by rebooking.

    ``excess_ges`` is the overcount assuming only the highest-emitting booking was flown. That assumption does not
    hold for a ``shared_account``, which books for many people. An account is flagged as shared if it has trips
    from more than ``max_origins`` cities on any one day.
    """
    flight = F.when(F.col("transport") == PLANE, F.struct("id_mission", "ges"))
    daily_routes = stage(
        open_star(spark, source)
        .trips()
        .dropna(subset=["id_personnel", *ROUTE_COLUMNS])
        .groupBy("id_personnel", "date_paris", *ROUTE_COLUMNS)
        .agg(
            F.count(flight).alias("bookings"),
            F.min(flight["id_mission"]).alias("first_id"),
            F.sum(flight["ges"]).alias("ges"),
            (F.sum(flight["ges"]) - F.max(flight["ges"])).alias("excess_ges"),
        )
    )
    accounts = (
        daily_routes.groupBy("id_personnel", "date_paris")
        .agg(F.count_distinct("ville_depart").alias("origins"))
        .groupBy("id_personnel")
        .agg((F.max("origins") > max_origins).alias("shared_account"))
    )
    return daily_routes.filter("bookings > 1").join(
        broadcast_if_small(stage(accounts)), "id_personnel"
    )
