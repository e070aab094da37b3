"""Annual inventory queries: travel emissions change decomposition and equipment amortisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.domain import REPORT_YEAR
from carbontally.functions.calendar import is_in_period, period_label
from carbontally.operators.totals import sum_emissions
from carbontally.star import StarSource, open_star


def travel_change_effects(
    spark: SparkSession, source: StarSource, year: int = REPORT_YEAR
) -> DataFrame:
    """Decompose the change in each site's travel emissions between the first and second half of a year.

    Three effects are applied sequentially and sum to the total change: trip count (``volume_ges``),
    transport mode mix (``mode_ges``), and tonnes per trip for each mode (``intensity_ges``).
    A mode that first appears in the second half is attributed entirely to the mode effect.
    """
    star = open_star(spark, source)
    site_window = Window.partitionBy("ville")
    volume_ratio = F.try_divide(
        F.sum("trips_after").over(site_window), F.sum("trips_before").over(site_window)
    )
    return (
        star.staff_totals(star.trips(is_in_period(year)), "mois", "transport")
        .groupBy("ville", "transport")
        .agg(
            F.expr("sum(if(mois <= 6, facts, 0)) AS trips_before"),
            F.expr("sum(if(mois > 6, facts, 0)) AS trips_after"),
            F.expr("sum(if(mois <= 6, ges, 0)) AS before"),
            F.expr("sum(if(mois > 6, ges, 0)) AS after"),
        )
        .withColumn(
            "at_new_volume", F.coalesce(F.col("before") * volume_ratio, "after")
        )
        .withColumn(
            "at_new_modes",
            F.expr("coalesce(before * try_divide(trips_after, trips_before), after)"),
        )
        .groupBy("ville")
        .agg(
            F.expr("sum(before) AS first_half_ges"),
            F.expr("sum(after) AS second_half_ges"),
            F.expr("sum(at_new_volume - before) AS volume_ges"),
            F.expr("sum(at_new_modes - at_new_volume) AS mode_ges"),
            F.expr("sum(after - at_new_modes) AS intensity_ges"),
        )
    )


def amortised_equipment_impact(
    spark: SparkSession, source: StarSource, service_months: int = 48
) -> DataFrame:
    """Return monthly equipment emissions per site, amortised on a straight-line basis over the service life.

    The result has a row for every month in which an item is in service, including future months. Purchases
    are aggregated by month before the explode, so the exploded row count does not grow with purchase volume.
    """
    star = open_star(spark, source)
    service_month = F.expr("add_months(make_date(annee, mois, 1), age)")
    return (
        sum_emissions(
            star.staff_totals(star.purchases(), "annee", "mois"),
            "ville",
            "annee",
            "mois",
        )
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(service_months - 1), F.lit(1)))
        )
        .groupBy(
            "ville",
            period_label(F.year(service_month), F.month(service_month)).alias(
                "periode"
            ),
        )
        .agg(
            F.expr("sum(if(age = 0, ges, 0)) AS purchased_ges"),
            (F.sum("ges") / service_months).alias("ges"),
        )
    )
