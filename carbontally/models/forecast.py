"""Forecast each site's daily totals using a linear trend with weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_trend_forecast(daily_totals: DataFrame, fit_through: date) -> DataFrame:
    """Add ``forecast_ges`` for each site and day, fitting only on days up to and including ``fit_through``.

    The model is least squares with one intercept per weekday and a shared slope. Centring dates and
    emissions on their weekday means removes the intercepts and gives the slope in closed form.
    """
    site_window = Window.partitionBy("ville")
    weekday_window = Window.partitionBy("ville", F.weekday("date_paris"))
    is_training = F.col("date_paris") <= fit_through
    day = F.unix_date("date_paris")
    ges = F.col("ges")
    centred_day = F.col("_elapsed")
    weekday_mean = F.col("_level")
    centred = daily_totals.withColumns(
        {
            "_elapsed": day - F.avg(F.when(is_training, day)).over(weekday_window),
            "_level": F.avg(F.when(is_training, ges)).over(weekday_window),
        }
    )
    slope = F.regr_slope(F.when(is_training, ges - weekday_mean), centred_day).over(
        site_window
    )
    return centred.select(
        *daily_totals.columns,
        F.greatest(weekday_mean + slope * centred_day, F.lit(0.0)).alias("forecast_ges")
    )
