"""Test the label mapping, case conversion and calendar column functions."""

from datetime import date

from pyspark.sql import functions as F

from carbontally.functions.calendar import calendar_columns, date_key, date_key_to_date
from carbontally.functions.labels import job_title, trip_type
from carbontally.functions.text import title_case, upper_case
from tests.builders import make_df
from tests.comparison import assert_same_rows


def assert_label_mapping(spark, column_fn, cases):
    labels_df = make_df(spark, "label string", [(label,) for label in cases])
    assert dict(labels_df.select("label", column_fn(F.col("label"))).collect()) == cases


def test_job_titles_match_exactly_or_default_to_null(spark):
    cases = {"Ökonom": "Economiste", "HRD": "DRH", "Cadre": "Cadre"}
    assert_label_mapping(
        spark,
        job_title,
        cases | dict.fromkeys(["O\u0308konom", "cadre", "Cadre ", "", None]),
    )


def test_trip_types_match_exactly_or_default_to_other(spark):
    cases = {
        "Meeting": "Réunion",
        "Business Meeting": "Rencontre entreprises",
        "Formation": "Formation",
    }
    assert_label_mapping(
        spark,
        trip_type,
        cases | dict.fromkeys(["Reunion", "meeting", "Autre", "", None], "Autre"),
    )


def test_case_conversion_handles_accents_and_preserves_whitespace(spark):
    assert_label_mapping(
        spark, upper_case, {" compiègne ": " COMPIÈGNE ", "Lima": "LIMA", None: None}
    )
    assert_label_mapping(
        spark,
        title_case,
        {"TRANSPORTS en commun": "Transports En Commun", "école": "École", None: None},
    )


def test_case_conversion_ignores_jvm_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert_label_mapping(spark, upper_case, {"Compiègne": "COMPIÈGNE"})
    finally:
        locale.setDefault(original_locale)


def test_calendar_weekday_index_starts_on_monday(spark):
    leap_day = date(2024, 2, 29)
    monday = date(2024, 12, 30)
    sunday = date(2023, 12, 31)
    days_df = make_df(spark, "day date", [(leap_day,), (monday,), (sunday,)])
    assert_same_rows(
        days_df.select(*calendar_columns(F.col("day"))),
        [
            (20240229, leap_day, 2024, 2, 29, 3, "Thursday", 1),
            (20241230, monday, 2024, 12, 30, 0, "Monday", 4),
            (20231231, sunday, 2023, 12, 31, 6, "Sunday", 4),
        ],
    )
    assert_same_rows(days_df.select(date_key_to_date(date_key(F.col("day")))), days_df)
