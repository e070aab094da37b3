"""Tests for the streaming jobs, restarted between deliveries to replay a micro-batch after a simulated crash."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from carbontally.feeds import PURCHASES, TRIPS
from carbontally.star import StoredStar
from carbontally.streaming import loads, monitors
from carbontally.streaming.records import read_record_stream
from tests.builders import (
    FLIGHT_TONNES,
    make_arrow_table,
    write_feed_files,
    purchase,
    trip,
)
from tests.comparison import assert_same_rows

MAY, JUNE, JULY = (date(2024, month, 10) for month in (5, 6, 7))


@pytest.fixture
def run_with_a_crash(tmp_path, monkeypatch):
    """Return a function that runs a stream after each of two deliveries.

    The first run fails after writing its micro-batch but before committing it to the checkpoint.
    """

    def inject_failure(start_batches):
        def start_failing_stream(stream_df, write_batch, *options):
            def write_batch_then_fail(batch_df, batch_name):
                write_batch(batch_df, batch_name)
                raise ConnectionError("The cluster went away.")

            return start_batches(stream_df, write_batch_then_fail, *options)

        return start_failing_stream

    def run(start_stream, write_first_delivery, write_second_delivery):
        write_first_delivery()
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="went away"
        ):
            for module in (loads, monitors):
                patch.setattr(
                    module, "start_batches", inject_failure(module.start_batches)
                )
            start_stream(str(tmp_path / "progress")).awaitTermination()
        write_second_delivery()
        start_stream(str(tmp_path / "progress")).awaitTermination()

    return run


@pytest.fixture
def replay(spark, tmp_path, run_with_a_crash):
    """Return a function that streams two batches of feed records through ``start_stream(df, checkpoint_dir)``."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def run(feed, start_stream, first_batch, second_batch):
        run_with_a_crash(
            lambda checkpoint_dir: start_stream(
                read_record_stream(spark, feed, str(source_dir)), checkpoint_dir
            ),
            lambda: pq.write_table(
                make_arrow_table(feed.raw_schema, first_batch),
                source_dir / "first.parquet",
            ),
            lambda: pq.write_table(
                make_arrow_table(feed.raw_schema, second_batch),
                source_dir / "second.parquet",
            ),
        )

    return run


def test_facts_and_quarantined_records_are_written_exactly_once(replay, warehouse):
    replay(
        TRIPS,
        lambda df, checkpoint_dir: loads.stream_facts(
            df, TRIPS, warehouse, checkpoint_dir
        ),
        [trip("T1", JULY, employee=None), trip(None, JULY)],
        [
            trip("T1", JULY, employee=None),
            trip(None, JULY),
            trip("years late", date(2019, 1, 1)),
        ],
    )
    assert_same_rows(
        warehouse.view("faits_mission"),
        [("T1", None, 20240710), ("years late", "E1", 20190101)],
    )
    assert_same_rows(
        loads.get_stream_quarantine_table(warehouse, TRIPS).read().select("reason"),
        [("no_id",)] * 2,
    )


def test_dimension_keeps_earliest_version_when_records_arrive_out_of_order(
    replay, warehouse, lookups
):
    replay(
        PURCHASES,
        lambda df, checkpoint_dir: loads.stream_dimension(
            df, PURCHASES, warehouse, checkpoint_dir, lookups
        ),
        [purchase("overtaken", JUNE), purchase("stays", JUNE)],
        [
            purchase("overtaken", MAY, modele=None),
            purchase("stays", MAY, modele="Omega"),
            purchase("stays", JULY),
        ],
    )
    assert_same_rows(
        warehouse.dimension[PURCHASES].read().select(PURCHASES.id, "file_date", "ges"),
        [("overtaken", MAY, 0.1), ("stays", JUNE, 0.2)],
    )


def test_site_totals_use_event_date_and_deduplicate_resent_trips(
    replay, warehouse, lookups
):
    near_duplicates = [
        trip("T2", MAY, nom_personnel=None, prenom_personnel="Doe"),
        trip("T2", MAY, prenom_personnel=None),
    ]
    replay(
        TRIPS,
        lambda df, checkpoint_dir: monitors.stream_site_totals(
            df, warehouse, checkpoint_dir, lookups
        ),
        [trip("T1", MAY), trip("T3", JULY)],
        [
            trip("T1", MAY, file_date=JULY),
            *near_duplicates,
            trip("T4", MAY, transport="Vélo"),
        ],
    )
    assert_same_rows(
        monitors.get_site_totals_table(warehouse).read().drop("keymonth"),
        [
            ("PARIS", MAY, "Avion", 3, 3 * FLIGHT_TONNES),
            ("PARIS", JULY, "Avion", 1, FLIGHT_TONNES),
        ],
    )


def test_late_arriving_trip_backdates_budget_alert(
    replay, tmp_path, warehouse, lookups
):
    replay(
        TRIPS,
        lambda df, checkpoint_dir: monitors.stream_budget_alerts(
            df, warehouse, checkpoint_dir, lookups, 0.3, None, 3
        ),
        [trip("T1", JUNE), trip("T2", JULY), trip("T3", JULY, employee="E2")],
        [
            trip("T4", MAY),
            trip("T5", date(2025, 1, 1), employee="E2"),
            trip("T6", employee=None, aller_retour="oui"),
        ],
    )
    assert_same_rows(
        monitors.budget_alerts(warehouse).read(),
        [("E1", 2024, 3, 3 * FLIGHT_TONNES, JUNE)],
    )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 3


def test_watch_inbox_loads_each_file_exactly_once(
    run_with_a_crash, tmp_path, warehouse, lookups
):
    inbox_dir = tmp_path / "inbox"
    second_batch = [
        trip("T1", JULY),
        trip("T2", JUNE, date_mission="noon"),
        trip("T3", site="ANNEXE"),
    ]
    run_with_a_crash(
        lambda checkpoint_dir: loads.watch_inbox(
            inbox_dir, warehouse, checkpoint_dir, lookups
        ),
        lambda: write_feed_files(inbox_dir, TRIPS, trip("T1", MAY, transport="Vélo")),
        lambda: write_feed_files(inbox_dir, TRIPS, *second_batch),
    )
    assert_same_rows(
        StoredStar(warehouse).all_facts().select("record_id", "date_paris", "ges"),
        [("T1", MAY, FLIGHT_TONNES), ("T1", JULY, FLIGHT_TONNES)],
    )
    assert_same_rows(
        warehouse.load_log.read().select("file_date", "verdict"),
        [(MAY, "accepted"), (JUNE, "rejected"), (JULY, "accepted")],
    )


def test_watch_inbox_handles_empty_directory(tmp_path, warehouse, lookups):
    loads.watch_inbox(
        tmp_path, warehouse, str(tmp_path / "progress"), lookups
    ).awaitTermination()
    assert not warehouse.load_log.exists()
