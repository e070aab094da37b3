"""Build the dimension and fact rows of the star schema from accepted records.

Input records have the feed's columns, plus ``file_date`` (the date of the source file) and ``date_paris``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.feeds import PERSON_COLUMNS, Feed
from carbontally.functions.calendar import calendar_columns, date_key_columns, month_key
from carbontally.functions.labels import job_title, trip_type
from carbontally.operators.ranking import first_per_key


def date_rows(records: DataFrame) -> DataFrame:
    """Return one date dimension row per distinct ``date_paris``."""
    return (
        records.select("date_paris")
        .distinct()
        .select(*calendar_columns(F.col("date_paris")))
    )


def build_staff_dimension(staff: DataFrame) -> DataFrame:
    """Build the staff dimension with French job titles, ``site`` as ``ville`` and any ``further`` struct flattened."""
    job_title_col = job_title(F.col("fonction_personnel")).alias("fonction_personnel")
    extra_columns = ["further.*"] if "further" in staff.columns else []
    return staff.select(
        *PERSON_COLUMNS,
        job_title_col,
        "dt_naiss",
        F.col("site").alias("ville"),
        *extra_columns,
    )


def build_dimension_rows(
    priced_df: DataFrame, feed: Feed, latest: bool = False
) -> DataFrame:
    """Deduplicate priced records by id, keeping the version from the earliest file (the latest if ``latest``).

    Ties are broken by the detail columns in ascending order. Because an id is inserted with its first priced
    version, loading a date range at once is equivalent to loading it day by day. ``keymonth`` is the file's month.
    """
    versions = priced_df.dropna(subset=[feed.id, "ges"]).selectExpr(
        feed.id,
        *feed.details,
        "ges",
        "file_date",
        f"{'-' if latest else ''}unix_date(file_date) AS _turn",
    )
    deduplicated_df = first_per_key(versions, [feed.id], ["_turn", *feed.details])
    return deduplicated_df.drop("_turn").withColumn(
        "keymonth", month_key(F.col("file_date"))
    )


def build_fact_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the fact key and ``keymonth`` of each record with an id, priced or not. Duplicates are kept."""
    keyed_df = records.filter(f"{feed.id} IS NOT NULL").withColumns(
        date_key_columns(F.col("date_paris"))
    )
    return keyed_df.select(*feed.fact_key, "keymonth")


def with_french_trip_types(trips: DataFrame) -> DataFrame:
    """Normalize ``type_mission`` to its French labels."""
    return trips.withColumn("type_mission", trip_type(F.col("type_mission")))
