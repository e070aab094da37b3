"""Tests for validating and merging inbox files and applying corrections."""

from datetime import date

import pytest

from carbontally.feeds import PURCHASES, TRIPS
from carbontally.jobs.inbox import (
    apply_corrections,
    merge_delivery,
    quarantine_bad_lines,
    validate_files,
)
from carbontally.sources.inbox import read_inbox
from tests.builders import (
    FLIGHT_TONNES,
    write_feed_files,
    feed_path,
    store_trips,
    trip,
    write_lines,
)
from tests.comparison import assert_same_rows

MAY, JUNE, JULY = (date(2024, month, 10) for month in (5, 6, 7))

FILES = {
    feed_path(TRIPS): [
        "DATE_MISSION;ID_MISSION",
        "2024-07-10 09:00:00",
        "2024-07-09 09:00:00;late",
    ],
    feed_path(TRIPS, office="BERLIN"): [
        "DATE_MISSION",
        "2024-07-10 09:00:00",
        "a;b",
        "a;b",
        "2024-03-31 02:30:00",
    ],
    feed_path(TRIPS, office="LONDON"): [
        "ID_MISSION,DATE_MISSION",
        "T1,2024-07-10 09:00:00",
    ],
    feed_path(TRIPS, office="NEWYORK"): [
        "ID_MISSION;DATE_MISSION",
        "T1",
        "T2;2024-11-03 01:30:00",
    ],
    feed_path(PURCHASES, office="NEWYORK"): ["DATE_ACHAT", "2024-07-10 23:00:00"],
    feed_path(PURCHASES): ["MODELE", ""],
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("inbox")
    for path, lines in FILES.items():
        write_lines(root / path, *lines)
    return read_inbox(spark, root)


def test_validation_records_verdict_per_file_in_load_log(delivery, warehouse):
    verdicts = [
        ("accepted", 2, 0, 1),
        ("rejected", 4, 3, 0),
        ("rejected", 1, 1, 0),
        ("rejected", 2, 2, 0),
        ("other_day", 1, 0, 0),
        ("empty", 0, 0, 0),
    ]
    expected = [(path, *verdict) for path, verdict in zip(FILES, verdicts, strict=True)]

    assert_same_rows(validate_files(delivery, warehouse), expected)
    assert_same_rows(
        warehouse.load_log.read().select(
            "verdict", "data_lines", "bad_lines", "kept_lines"
        ),
        verdicts,
    )


def test_quarantine_is_idempotent_and_keeps_duplicate_lines(delivery, warehouse):
    quarantine_bad_lines(delivery, warehouse)
    assert_same_rows(
        quarantine_bad_lines(delivery, warehouse).select("line_text", "reason"),
        [
            ("a;b", "too_many_fields"),
            ("a;b", "too_many_fields"),
            ("2024-03-31 02:30:00", "skipped"),
            ("T1,2024-07-10 09:00:00", "no_time_column"),
            ("T1", "malformed"),
            ("T2;2024-11-03 01:30:00", "ambiguous"),
        ],
    )


def test_merge_inserts_facts_without_updating_existing_trips(
    spark, tmp_path, warehouse, lookups
):
    store_trips(warehouse, lookups, trip("stored"))
    resent = [
        trip("stored"),
        trip("stored", employee="E2", aller_retour="oui"),
        trip("new", aller_retour="oui"),
    ]
    delivery = read_inbox(spark, write_feed_files(tmp_path / "inbox", TRIPS, *resent))

    assert_same_rows(
        merge_delivery(delivery, warehouse, lookups)
        .checked()
        .added_facts()
        .select("record_id", "id_personnel", "ges"),
        [("stored", "E2", FLIGHT_TONNES), ("new", "E1", 2 * FLIGHT_TONNES)],
    )
    assert set(
        merge_delivery(delivery, warehouse, lookups).checked().rows_added().values()
    ) == {0}


def test_corrections_upsert_latest_version_with_emissions(
    spark, tmp_path, warehouse, lookups
):
    store_trips(
        warehouse,
        lookups,
        trip("corrected", MAY),
        trip("resent", MAY),
        trip("spoilt", JUNE),
    )
    corrections = [
        trip("corrected", JUNE, type_mission="Meeting"),
        trip("corrected", JULY, type_mission=None, aller_retour="oui"),
        trip("resent", JULY),
        trip("spoilt", JULY, transport="Vélo"),
        trip("new", JULY),
    ]
    delivery = read_inbox(
        spark, write_feed_files(tmp_path / "inbox", TRIPS, *corrections)
    )
    expected = [
        ("corrected", None, 2 * FLIGHT_TONNES, "updated"),
        ("resent", "Conference", FLIGHT_TONNES, "unchanged"),
        ("spoilt", "Conference", FLIGHT_TONNES, "unchanged"),
        ("new", "Conference", FLIGHT_TONNES, "inserted"),
    ]

    def run_corrections():
        return apply_corrections(delivery, warehouse, lookups).select(
            "id_mission", "type_mission", "ges", "outcome"
        )

    assert_same_rows(run_corrections(), expected)
    assert_same_rows(run_corrections(), [(*row[:-1], "unchanged") for row in expected])
