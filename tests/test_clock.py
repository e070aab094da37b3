"""Test the conversion of office local times to Paris time against Python's ``zoneinfo``."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from carbontally.domain import OFFICES
from carbontally.functions.clock import WHOLE_HOUR_OFFSETS_SINCE_YEAR
from carbontally.operators.extract import with_paris_time
from tests.builders import make_df
from tests.comparison import assert_same_rows


def convert_to_paris_time(spark, rows):
    return with_paris_time(
        make_df(spark, "site string, time string", rows), F.col("time")
    )


def reference_paris_time(local_time, zone):
    earlier, later = (
        local_time.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1)
    )
    if earlier.utcoffset() != later.utcoffset():
        return (
            "skipped" if earlier.utcoffset() < later.utcoffset() else "ambiguous"
        ), None
    return "ok", earlier.astimezone(ZoneInfo("Europe/Paris")).replace(tzinfo=None)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Europe/Paris"])
def test_hour_boundaries_around_dst_transitions_match_zoneinfo(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    days = (
        "1988-04-17",
        "1988-09-11",
        "2024-03-10",
        "2024-03-31",
        "2024-10-27",
        "2024-11-03",
        "2051-03-26",
    )
    local_times = [
        datetime.fromisoformat(day) + timedelta(hours=hour, seconds=seconds)
        for day in days
        for hour in range(-6, 24)
        for seconds in (0, 3599)
    ]
    zones = {
        **{office.site: office.zone for office in OFFICES},
        "ANNEXE": "UTC",
        "paris": "UTC",
    }
    expected = [
        (site, str(local_time), *reference_paris_time(local_time, zone))
        for site, zone in zones.items()
        for local_time in local_times
    ]

    assert {row[2] for row in expected} == {"ok", "skipped", "ambiguous"}
    assert_same_rows(
        convert_to_paris_time(spark, [row[:2] for row in expected]), expected
    )


def test_misformatted_or_invalid_timestamps_are_malformed(spark):
    texts = [
        *(
            None,
            "",
            "2024-05-01",
            "2024-05-01 10:00",
            "2024-5-1 10:00:00",
            "01/05/2024 10:00:00",
        ),
        *(
            "2024-05-01T10:00:00",
            "2024-05-01 10:00:00Z",
            "2024-05-01 10:00:00.0",
            "202\uff14-05-01 10:00:00",
        ),
        *(" 2024-05-01 10:00:00", "2024-05-01 10:00:00 ", "2024-05-01 10:00:00\n"),
        *("2023-02-29 10:00:00", "2024-13-01 10:00:00", "0000-01-01 10:00:00"),
        *("2024-05-01 24:00:00", "2024-05-01 10:60:00", "2024-05-01 23:59:60"),
    ]
    assert_same_rows(
        convert_to_paris_time(spark, [("PARIS", text) for text in texts]),
        [("PARIS", text, "malformed", None) for text in texts],
    )


@pytest.mark.parametrize("office", OFFICES, ids=lambda office: office.site)
def test_office_utc_offsets_and_transitions_align_to_whole_hours(office):
    """Files are validated in hourly buckets. An office that fails this test needs smaller buckets in ``time_slot``."""
    hour = timedelta(hours=1)
    zone = ZoneInfo(office.zone)

    def get_utc_offset(instant):
        return instant.astimezone(zone).utcoffset()

    for day in (
        datetime(WHOLE_HOUR_OFFSETS_SINCE_YEAR, 1, 1, tzinfo=UTC) + timedelta(days)
        for days in range(70 * 365)
    ):
        assert not get_utc_offset(day) % hour
        if get_utc_offset(day) != get_utc_offset(day + 24 * hour):
            hour_starts = [day + hours * hour for hours in range(24)]
            assert all(
                get_utc_offset(start) == get_utc_offset(start + timedelta(seconds=3599))
                for start in hour_starts
            )
