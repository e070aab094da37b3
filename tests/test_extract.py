"""Test the strict and lossless validation policies."""

from datetime import date, timedelta

from carbontally.feeds import TRIPS
from carbontally.operators.batch import lossless_batch, strict_batch
from tests.builders import DAY, make_df, trip
from tests.comparison import assert_same_rows


def test_strict_policy_rejects_only_files_with_invalid_lines(spark):
    dst_end_date = date(2024, 10, 27)
    records = [
        trip("fine", dst_end_date),
        trip("twice on the clock", dst_end_date, date_mission="2024-10-27 02:30:00"),
        trip("other office", dst_end_date, "BERLIN"),
        trip("late", site="LONDON", date_mission="2024-07-01 12:00:00"),
        trip("no time", date_mission=None),
        trip("never on the clock", date_mission="2024-03-31 02:30:00"),
        trip("no office", site="ANNEXE"),
    ]
    batch = strict_batch(make_df(spark, TRIPS.raw_schema, records), TRIPS)

    assert_same_rows(
        batch.records.select("id_mission", "date_paris"),
        [("other office", dst_end_date)],
    )
    assert_same_rows(
        batch.verdicts.select(
            "site",
            "file_date",
            "verdict",
            "reason",
            "data_lines",
            "bad_lines",
            "kept_lines",
        ),
        [
            ("PARIS", dst_end_date, "rejected", "ambiguous", 2, 1, 0),
            ("BERLIN", dst_end_date, "accepted", None, 1, 0, 1),
            ("LONDON", DAY, "other_day", None, 1, 0, 0),
            ("PARIS", DAY, "rejected", "malformed", 2, 2, 0),
        ],
    )


def test_strict_policy_keeps_only_rows_whose_paris_date_matches_file_date(spark):
    in_range_times = {
        ("LOSANGELES", DAY): ("2024-07-09 15:00:00", "2024-07-10 14:59:59"),
        ("SHANGHAI", DAY): ("2024-07-10 06:00:00", "2024-07-11 05:59:59"),
        ("NEWYORK", date(2024, 10, 29)): ("2024-10-28 19:00:00", "2024-10-29 18:59:59"),
        # In 1905, Paris was 9 minutes and 21 seconds ahead of London.
        ("LONDON", date(1905, 6, 2)): ("1905-06-01 23:50:39", "1905-06-02 23:50:38"),
    }
    out_of_range_times = {
        ("LOSANGELES", DAY): ("2024-07-09 14:59:59", "2024-07-10 15:00:00"),
        ("SHANGHAI", DAY): ("2024-07-10 05:59:59", "2024-07-11 06:00:00"),
        ("NEWYORK", date(2024, 10, 29)): ("2024-10-28 18:59:59", "2024-10-29 19:00:00"),
        ("LONDON", date(1905, 6, 2)): ("1905-06-01 23:50:38", "1905-06-02 23:50:39"),
    }
    records = [
        trip("T", day, site, date_mission=time)
        for (site, day), times in (*in_range_times.items(), *out_of_range_times.items())
        for time in times
    ]
    batch = strict_batch(make_df(spark, TRIPS.raw_schema, records), TRIPS)

    assert_same_rows(
        batch.records.select("date_mission"),
        [(time,) for times in in_range_times.values() for time in times],
    )


def test_lossless_policy_validates_each_row_independently(spark, lookups):
    records = [
        trip("evening", site="LOSANGELES", date_mission="2024-07-10 22:00:00"),
        trip("by bicycle", transport="Vélo"),
        trip("no time", date_mission="soon"),
        trip("no time", date_mission="soon"),
        trip("no office", site="ANNEXE"),
        trip(None),
    ]
    batch = lossless_batch(make_df(spark, TRIPS.raw_schema, records), TRIPS, lookups)

    assert_same_rows(
        batch.records.select("id_mission", "date_paris"),
        [("evening", DAY + timedelta(1)), ("by bicycle", DAY)],
    )
    assert_same_rows(
        batch.rejects().select("id_mission", "reason", "copies"),
        [
            ("by bicycle", "unpriced", 1),
            ("no time", "malformed", 2),
            ("no office", "unknown_site", 1),
            (None, "no_id", 1),
        ],
    )
