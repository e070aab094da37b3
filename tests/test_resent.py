"""Tests for replacing previously loaded files with their re-sent versions."""

from datetime import date

from carbontally.feeds import PURCHASES, TRIPS
from carbontally.jobs.resent import replace_resent_files
from carbontally.sources.inbox import read_inbox
from carbontally.sources.warehouse import Warehouse
from tests.builders import FLIGHT_TONNES, write_feed_files, make_df, store_trips, trip
from tests.comparison import assert_same_rows, assert_same_star

MAY, JUNE, JULY = (date(2024, month, 10) for month in (5, 6, 7))


def test_replacing_resent_files_matches_full_reload(
    spark, tmp_path, warehouse, lookups
):
    unchanged = [trip("moved", JUNE, aller_retour="oui"), trip("sound", JUNE, "BERLIN")]
    archive = {
        TRIPS: [
            trip("moved", MAY),
            trip("edited", MAY, employee=None),
            trip("same", MAY),
            *unchanged,
        ],
        PURCHASES: [],
    }
    resent = [
        trip("edited", MAY, employee=None, transport="Vélo"),
        trip("same", MAY),
        trip("new", MAY),
    ]
    ignored = [
        trip("bad", JUNE, "BERLIN", date_mission="noon"),
        trip("never loaded", JULY),
    ]
    store_trips(warehouse, lookups, *archive[TRIPS])
    delivery = read_inbox(
        spark, write_feed_files(tmp_path / "inbox", TRIPS, *resent, *ignored)
    )

    def replace_files():
        return replace_resent_files(
            delivery,
            warehouse,
            lambda feed: make_df(spark, feed.raw_schema, archive[feed]),
            lookups,
        )

    assert_same_rows(
        replace_files().drop("feed"),
        [
            ("moved", "E1", 20240510, "removed", FLIGHT_TONNES, None),
            ("moved", "E1", 20240610, "revised", FLIGHT_TONNES, 2 * FLIGHT_TONNES),
            ("edited", None, 20240510, "revised", FLIGHT_TONNES, None),
            ("new", "E1", 20240510, "added", None, FLIGHT_TONNES),
        ],
    )
    files_before = [table.files() for table in warehouse.star_tables().values()]
    assert (
        replace_files().isEmpty()
        and [table.files() for table in warehouse.star_tables().values()]
        == files_before
    )

    expected_warehouse = Warehouse(spark, tmp_path / "fresh")
    store_trips(expected_warehouse, lookups, *resent, *unchanged)
    assert_same_star(warehouse, expected_warehouse)
    assert_same_rows(
        warehouse.load_log.read().filter("verdict = 'rejected'").select("site"),
        [("BERLIN",)],
    )
