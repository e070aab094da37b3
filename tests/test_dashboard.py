"""Test the dashboard panel queries and their filters."""

from datetime import date

import pytest

from carbontally.plans.reports import dashboard
from carbontally.sources.warehouse import Warehouse
from tests.builders import FLIGHT_TONNES, store_trips, trip
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def source(spark, lookups, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("dashboard"))
    return_route = {"ville_depart": "Berlin", "ville_destination": "Paris"}
    store_trips(
        warehouse,
        lookups,
        trip("T1", date(2024, 7, 1), type_mission="Business Meeting"),
        trip("T2", date(2024, 8, 1), **return_route),
        trip("T3", date(2025, 8, 1), **return_route),
        trip("unpriced", date(2024, 9, 1), transport="Vélo"),
    )
    return warehouse.folder


def test_filters_restrict_rows_and_empty_filter_returns_none(spark, source):
    filtered_df = dashboard.dashboard_origin_mode(
        spark, source, months=[7, 8], cities=["Berlin"], modes=["AVION"]
    )
    assert_same_rows(filtered_df, [("BERLIN", 8, "Avion", FLIGHT_TONNES)])
    for filter_name in ("months", "cities", "modes"):
        assert dashboard.dashboard_origin_mode(
            spark, source, **{filter_name: []}
        ).isEmpty()


def test_trip_type_filter_is_case_insensitive(spark, source):
    total_df = dashboard.dashboard_origin_type_total(
        spark, source, "paris", "rencontre ENTREPRISES"
    )
    assert_same_rows(total_df, [("PARIS", "Rencontre Entreprises", FLIGHT_TONNES)])


def test_top_destination_breaks_ties_by_name(spark, source):
    assert_same_rows(
        dashboard.dashboard_top_destination(spark, source), [("BERLIN", FLIGHT_TONNES)]
    )
    assert dashboard.dashboard_top_destination(spark, source, months=[9]).isEmpty()


def test_series_has_twelve_months_in_order(spark, source):
    series = dashboard.dashboard_monthly_series(spark, source).collect()
    assert series == [
        (month, FLIGHT_TONNES if month in (7, 8) else 0.0) for month in range(1, 13)
    ]
