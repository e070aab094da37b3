"""Daily emissions trends per site. Windows run over daily totals, so each partition holds at most a year of rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.domain import REPORT_YEAR
from carbontally.functions.calendar import explode_date_range
from carbontally.operators.totals import sum_emissions
from carbontally.star import Star, StarSource, open_star

# Upper quartile of the standard normal distribution; converts a median absolute deviation to a standard deviation.
_NORMAL_Q3_Z_SCORE = 0.6745


def compute_daily_site_totals(
    star: Star, start_date: date, end_date: date
) -> DataFrame:
    """Return tonnes per site and day over an inclusive date range, filling days without activity with 0."""
    date_spine = (
        star.personnel()
        .select("ville")
        .distinct()
        .withColumn("date_paris", explode_date_range(start_date, end_date))
    )
    activity = star.staff_totals(
        star.activity().filter(F.col("date_paris").between(start_date, end_date)),
        "date_paris",
    )
    return date_spine.join(
        sum_emissions(activity, *date_spine.columns), date_spine.columns, "left"
    ).fillna({"ges": 0.0})


def _get_daily_totals_for_year(
    spark: SparkSession, source: StarSource, year: int
) -> DataFrame:
    return compute_daily_site_totals(
        open_star(spark, source), date(year, 1, 1), date(year, 12, 31)
    )


def site_running_footprint(
    spark: SparkSession, source: StarSource, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each site's daily, rolling 28-day and year-to-date emissions."""
    site_window = Window.partitionBy("ville").orderBy("date_paris")
    return _get_daily_totals_for_year(spark, source, year).withColumns(
        {
            "ges_28_days": F.sum("ges").over(
                site_window.rowsBetween(-27, Window.currentRow)
            ),
            "ges_year_to_date": F.sum("ges").over(
                site_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )


def unusual_emission_days(
    spark: SparkSession,
    source: StarSource,
    year: int = REPORT_YEAR,
    threshold: float = 3.5,
) -> DataFrame:
    """Detect days on which a site's emissions are high outliers for that weekday, using a robust z-score."""
    weekday_window = Window.partitionBy("ville", "weekday")
    deviation = F.col("ges") - F.col("median_ges")
    return (
        _get_daily_totals_for_year(spark, source, year)
        .withColumn("weekday", F.weekday("date_paris"))
        .withColumn("median_ges", F.median("ges").over(weekday_window))
        .withColumn(
            "score",
            F.try_divide(
                _NORMAL_Q3_Z_SCORE * deviation,
                F.median(F.abs(deviation)).over(weekday_window),
            ),
        )
        .filter(F.col("score") > threshold)
        .drop("weekday")
    )
