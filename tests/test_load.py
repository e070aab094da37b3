"""Tests for loading office files into the warehouse."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from carbontally.feeds import PURCHASES, TRIPS
from carbontally.jobs.inventory import compute_daily_totals_between, count_table_keys
from carbontally.jobs.load import Loader, backfill, load_day, load_records
from carbontally.jobs.load_report import LoadError
from carbontally.sources.lookups import Lookups
from carbontally.sources.office_files import OfficeTree, read_feed
from carbontally.sources.scratch import stage
from tests.builders import FLIGHT_TONNES, write_feed_files, purchase, trip
from tests.comparison import assert_same_rows, assert_same_star

FIRST = date(2024, 6, 30)
SECOND = date(2024, 7, 1)
THIRD = date(2024, 7, 2)


@pytest.fixture(scope="module")
def offices(tmp_path_factory):
    root = tmp_path_factory.mktemp("offices")
    write_feed_files(
        root,
        PURCHASES,
        purchase("laptop", FIRST),
        purchase("mystery", SECOND, modele="Omega"),
    )
    return write_feed_files(
        root,
        TRIPS,
        trip("edited", FIRST, employee=None),
        trip("edited", FIRST, employee=None),
        trip("edited", SECOND, aller_retour="oui"),
        trip("priced later", FIRST, transport="Vélo"),
        trip("priced later", SECOND),
        trip(None, SECOND),
        trip("in a bad file", SECOND, "BERLIN"),
        trip("bad line", SECOND, "BERLIN", date_mission="noon"),
        trip("out of range", THIRD),
    )


@pytest.fixture(scope="module")
def loaded(spark, offices, lookups, tmp_path_factory):
    """Backfill the first two days without interruption and return the load report."""
    return backfill(
        spark, FIRST, SECOND, offices, tmp_path_factory.mktemp("loaded"), lookups
    ).checked()


def test_each_id_uses_first_version_with_emissions(loaded):
    assert_same_rows(
        loaded.added_facts(),
        [
            ("trip", "edited", None, 20240630, FLIGHT_TONNES),
            ("trip", "edited", "E1", 20240701, FLIGHT_TONNES),
            ("trip", "priced later", "E1", 20240630, FLIGHT_TONNES),
            ("trip", "priced later", "E1", 20240701, FLIGHT_TONNES),
            ("purchase", "laptop", "E1", 20240630, 0.2),
            ("purchase", "mystery", "E1", 20240701, None),
        ],
    )


def test_report_includes_row_counts_days_and_discarded_files(loaded):
    row_counts = {
        "dates": 2,
        "mission": 2,
        "materiel": 1,
        "faits_mission": 4,
        "faits_materiel": 2,
    }

    assert loaded.rows_added() == row_counts | {
        "load_log": 5,
        "trip_rejects": 1,
        "purchase_rejects": 1,
    }
    assert loaded.days_loaded() == 2
    assert loaded.discarded_files == [("trip", "BERLIN", SECOND, "malformed")]
    assert_same_rows(
        count_table_keys(loaded.warehouse).drop("ges"),
        [(name, count, count) for name, count in row_counts.items()],
    )


def test_daily_totals_are_zero_for_days_without_facts(loaded):
    assert_same_rows(
        compute_daily_totals_between(loaded.warehouse, SECOND, THIRD),
        [
            ("trip", 20240701, 2, 2, 2 * FLIGHT_TONNES),
            ("trip", 20240702, 0, 0, 0.0),
            ("purchase", 20240701, 1, 0, 0.0),
            ("purchase", 20240702, 0, 0, 0.0),
        ],
    )


def test_rerun_is_idempotent_and_still_logs_discarded_files(
    spark, offices, lookups, loaded, caplog
):
    files_before = set(Path(loaded.warehouse.folder).rglob("*"))
    with caplog.at_level(logging.INFO, "carbontally"):
        rerun_report = backfill(
            spark, FIRST, SECOND, offices, loaded.warehouse.folder, lookups
        ).checked()

    assert (
        set(rerun_report.rows_added().values()) == {0}
        and set(Path(loaded.warehouse.folder).rglob("*")) == files_before
    )
    assert "Discarded the trip file of BERLIN for 2024-07-01: malformed" in caplog.text
    assert "Loaded 0 days" in caplog.text


def test_backfill_matches_incremental_daily_loads(
    spark, offices, lookups, loaded, warehouse
):
    for day in (FIRST, SECOND):
        load_day(spark, day, offices, warehouse.folder, lookups).checked()
    assert_same_star(warehouse, loaded.warehouse)


def test_day_without_files_adds_no_facts(spark, offices, lookups, warehouse):
    assert (
        load_day(spark, date(2024, 1, 1), offices, warehouse.folder, lookups)
        .checked()
        .added_facts()
        .isEmpty()
    )


def test_rerun_recovers_from_failure_before_fact_write(
    spark, offices, lookups, loaded, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("The cluster went away.")

    with monkeypatch.context() as patch:
        patch.setattr(Loader, "add_facts", raise_connection_error)
        assert backfill(
            spark, FIRST, SECOND, offices, warehouse.folder, lookups
        ).failures
    rerun_report = backfill(
        spark, FIRST, SECOND, offices, warehouse.folder, lookups
    ).checked()

    assert rerun_report.added(warehouse.dimension[TRIPS]).isEmpty()
    assert_same_star(warehouse, loaded.warehouse)


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, offices, lookups, loaded, warehouse
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor went away.")

    def read_flaky_feed(feed):
        records_df = stage(read_feed(spark, OfficeTree(offices), feed, FIRST, SECOND))
        return records_df.mapInArrow(fail_first_attempt, records_df.schema)

    load_records(warehouse, read_flaky_feed, lookups).checked()
    assert_same_star(warehouse, loaded.warehouse)


def test_feed_failure_does_not_block_other_feed(spark, offices, lookups, warehouse):
    def read_lookup_without_catalogue(name):
        if name == "equipment_catalogue":
            raise FileNotFoundError(name)
        return lookups.read(name)

    report = load_day(
        spark, FIRST, offices, warehouse.folder, Lookups(read_lookup_without_catalogue)
    )

    assert (
        warehouse.view("faits_mission").count() == 2
        and not warehouse.facts[PURCHASES].exists()
    )
    with pytest.raises(LoadError, match="purchase"):
        report.checked()


def test_lossless_load_keeps_valid_lines_of_malformed_file(
    spark, offices, lookups, warehouse
):
    for _ in range(2):
        report = load_day(
            spark, SECOND, offices, warehouse.folder, lookups, lossless=True
        ).checked()

    assert set(report.rows_added().values()) == {0}
    assert (
        warehouse.view("faits_mission").filter("id_mission = 'in a bad file'").count()
        == 1
    )
    assert_same_rows(
        warehouse.rejects[TRIPS].read().select("id_mission", "reason"),
        [("bad line", "malformed"), (None, "no_id")],
    )


def test_load_without_lookups_raises(spark, offices, warehouse):
    with pytest.raises(FileNotFoundError, match="no lookups"):
        load_day(spark, FIRST, offices, warehouse.folder)


def test_file_with_multiline_value_is_not_discarded(
    spark, tmp_path, lookups, warehouse
):
    root = write_feed_files(
        tmp_path / "offices",
        TRIPS,
        trip("T1", FIRST),
        trip("T2", FIRST, type_mission='"two;\nlines"'),
    )
    assert (
        not load_day(spark, FIRST, root, warehouse.folder, lookups)
        .checked()
        .discarded_files
    )
    assert_same_rows(
        warehouse.view("mission").select("type_mission"),
        [("Conference",), ("two;\nlines",)],
    )
