"""Date keys, period labels and calendar attributes."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MAY_TO_SEPTEMBER = (5, 6, 7, 8, 9)
MAY_TO_OCTOBER = (*MAY_TO_SEPTEMBER, 10)


def date_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def month_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key_columns(date_col: Column) -> dict[str, Column]:
    """Return the fact table's ``keydate`` and ``keymonth`` columns for a date."""
    return {"keydate": date_key(date_col), "keymonth": month_key(date_col)}


def date_key_to_month_key(keydate: Column) -> Column:
    """Convert a yyyyMMdd key to a yyyyMM key."""
    return F.floor(keydate / 100).cast("int")


def date_key_to_date(keydate: Column) -> Column:
    """Convert a yyyyMMdd key to a date."""
    return F.make_date(
        *year_month_columns(date_key_to_month_key(keydate)).values(), keydate % 100
    )


def year_month_columns(keymonth: Column) -> dict[str, Column]:
    """Split a yyyyMM key into ``annee`` (year) and ``mois`` (month) columns."""
    return {"annee": F.floor(keymonth / 100).cast("int"), "mois": keymonth % 100}


def period_label(year: Column | str = "annee", month: Column | str = "mois") -> Column:
    """Format a year and month as yyyy-MM."""
    return F.format_string("%04d-%02d", year, month)


def is_in_period(year: int, months: Iterable[int] | None = None) -> Column:
    """Return true where ``annee`` and ``mois`` are in the period, which is the whole year if ``months`` is None."""
    in_year = F.col("annee") == year
    return in_year if months is None else in_year & F.col("mois").isin(list(months))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day in an inclusive date range."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def calendar_columns(date_col: Column) -> list[Column]:
    """Return the date dimension columns. Weekdays are numbered from Monday = 0."""
    return [
        date_key(date_col).alias("keydate"),
        date_col.alias("date_paris"),
        F.year(date_col).alias("annee"),
        F.month(date_col).alias("mois"),
        F.dayofmonth(date_col).alias("jour"),
        F.weekday(date_col).alias("jour_semaine"),
        F.date_format(date_col, "EEEE").alias("nom_jour"),
        F.quarter(date_col).alias("trimestre"),
    ]
