"""Emissions aggregations shared by most reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.functions.calendar import period_label
from carbontally.functions.emissions import legs
from carbontally.operators.geography import ROUTE_COLUMNS


def sum_emissions(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``ges`` by ``keys``. Without keys, return a single row whose total is null if there are no values."""
    return df.groupBy(*keys).agg(F.sum("ges").alias("ges"))


def aggregate_by_month(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``ges`` by month and ``keys``, add the ``periode`` label and sort by the grouping columns."""
    group_columns = ("annee", "mois", *keys)
    return (
        sum_emissions(df, *group_columns)
        .select(*group_columns, period_label().alias("periode"), "ges")
        .orderBy(*group_columns)
    )


def aggregate_by_route(trips: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``trips``, ``legs`` and ``ges`` by route and ``keys``, so distances are computed once per group."""
    return trips.groupBy(*keys, *ROUTE_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.sum(legs(F.col("aller_retour"))).alias("legs"),
        F.sum("ges").alias("ges"),
    )
