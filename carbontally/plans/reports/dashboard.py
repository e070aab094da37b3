"""Queries for the travel dashboard.

Unlike the reports, the panels use the departure city and are case-insensitive. A filter of None matches all
non-null values, and an empty filter matches nothing. Filter values are normalised the same way as their columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.domain import MODES, OTHER_TRIP_TYPE, REPORT_YEAR, TRIP_TYPES
from carbontally.feeds import TRIPS
from carbontally.functions.calendar import MAY_TO_OCTOBER, is_in_period
from carbontally.functions.labels import recode, trip_type
from carbontally.functions.text import title_case, upper_case
from carbontally.operators.ranking import get_top_emitters, with_rank
from carbontally.operators.totals import sum_emissions
from carbontally.star import StarSource, open_star


def _title_case_label(label: Column) -> Column:
    """Title-case a label, using precomputed values for common labels because :func:`title_case` is slow."""
    title_by_label = {
        known_label: known_label.title()
        for known_label in (*MODES, *TRIP_TYPES, OTHER_TRIP_TYPE)
    }
    return F.coalesce(recode(label, title_by_label), title_case(label))


_CASE_NORMALIZERS = {
    "ville_depart": upper_case,
    "ville_destination": upper_case,
    "transport": _title_case_label,
    "type_mission": _title_case_label,
}
_FILTER_COLUMNS = ["ville_depart", "transport", "type_mission"]


def _build_selection_filter(column: str, values: Iterable[str] | None) -> Column:
    if values is None:
        return F.col(column).isNotNull()
    return F.col(column).isin(
        [_CASE_NORMALIZERS[column](F.lit(value)) for value in values]
    )


def dashboard_trip_table(
    spark: SparkSession, source: StarSource, period: Column | None = None
) -> DataFrame:
    """Return all trip facts, with or without emissions, with cities in upper case and labels in title case."""
    facts = open_star(spark, source).facts(TRIPS, period)
    facts = facts.select(*TRIPS.fact_key, "annee", "mois", *TRIPS.details, "ges")
    translated_facts = facts.withColumn(
        "type_mission",
        F.when(F.col("ges").isNotNull(), trip_type(F.col("type_mission"))),
    )
    return translated_facts.withColumns(
        {name: normalise(F.col(name)) for name, normalise in _CASE_NORMALIZERS.items()}
    )


def dashboard_filter_options(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the distinct departure cities, modes and trip types, numbered in sort order within each field."""
    values = dashboard_trip_table(spark, source).unpivot(
        [], _FILTER_COLUMNS, "field", "choice"
    )
    options = with_rank(values.dropna().distinct(), ["field"], ["choice"])
    return options.selectExpr("field", "choice", "int(rank) AS place")


def dashboard_origin_mode(
    spark: SparkSession,
    source: StarSource,
    months: Iterable[int] | None = None,
    cities: Iterable[str] | None = None,
    modes: Iterable[str] | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Sum emissions by departure city, month and mode."""
    trips = dashboard_trip_table(spark, source, is_in_period(year, months))
    predicate = _build_selection_filter(
        "ville_depart", cities
    ) & _build_selection_filter("transport", modes)
    return sum_emissions(trips.filter(predicate), "ville_depart", "mois", "transport")


def dashboard_monthly_series(
    spark: SparkSession, source: StarSource, year: int = REPORT_YEAR
) -> DataFrame:
    """Sum trip emissions for each month of a year, filling months without trips with 0."""
    totals = sum_emissions(
        dashboard_trip_table(spark, source, is_in_period(year)), "mois"
    )
    months = spark.range(1, 13, numPartitions=1).selectExpr("int(id) AS mois")
    return months.join(totals, "mois", "left").fillna({"ges": 0.0}).orderBy("mois")


def dashboard_origin_type_total(
    spark: SparkSession,
    source: StarSource,
    city: str = "LOS ANGELES",
    purpose: str = "Conférence",
    months: Iterable[int] | None = (7,),
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Sum emissions for one trip type and departure city. The result is empty if no trips match."""
    trips = dashboard_trip_table(spark, source, is_in_period(year, months))
    predicate = _build_selection_filter(
        "ville_depart", [city]
    ) & _build_selection_filter("type_mission", [purpose])
    return sum_emissions(trips.filter(predicate), "ville_depart", "type_mission")


def dashboard_top_destination(
    spark: SparkSession,
    source: StarSource,
    months: Iterable[int] | None = MAY_TO_OCTOBER,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the destination with the highest emissions."""
    trips = dashboard_trip_table(spark, source, is_in_period(year, months)).filter(
        _build_selection_filter("ville_destination", None)
    )
    return get_top_emitters(trips, ["ville_destination"], 1).drop("place")
