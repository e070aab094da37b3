"""Hand-calculated test cases for reports, analyses and audits: month boundaries, ties, null groups and empty input."""

from datetime import date, timedelta

import pytest

from carbontally.plans.listing import discover_queries
from carbontally.plans.loads.warehouse import build_warehouse
from tests.builders import person, purchase, trip, write_tables
from tests.comparison import assert_same_rows

# Emissions in tonnes for a Paris-Berlin flight, a Paris-Berlin train ride and a local taxi ride.
AIR, RAIL, TAXI = 0.1875, 0.0035838, 0.0025872
# Total emissions of the two most active employees.
E1, E2 = 2 * AIR + RAIL + 0.6, 3 * AIR + 1.0
DATA = "Ingénieur Data"
IT = "Ingénieur Informaticien"
DESKTOP = "PC fixe sans ecran"
BERLIN_TO_PARIS = {
    "ville_depart": "Berlin",
    "pays_depart": "Allemagne",
    "ville_destination": "Paris",
    "pays_destination": "France",
}


def date_in_2024(month, day):
    return date(2024, month, day)


SMALL_COMPANY_TABLES = {
    "staff": [
        person("E1", born=date(1990, 12, 31)),
        person("E2", "Führungskraft", "LOSANGELES", date(1980, 1, 1)),
        person("E3", "Intern", "LONDON"),
        person("E4", "Computer Engineer"),
        person("E5", "Dateningenieur", "LONDON"),
    ],
    "trip_feed": [
        trip("A", date_in_2024(4, 30)),
        trip("B", date_in_2024(5, 1)),
        trip(
            "C",
            date_in_2024(7, 1),
            employee="E2",
            type_mission="Konferenz",
            **BERLIN_TO_PARIS,
        ),
        trip(
            "D",
            date_in_2024(7, 31),
            employee="E2",
            type_mission="Schulung",
            aller_retour="oui",
        ),
        trip("E", date_in_2024(9, 30), type_mission="Formation", transport="Train"),
        trip(
            "F",
            date_in_2024(8, 1),
            employee="E3",
            type_mission="Formation",
            transport="Taxi",
            ville_destination="Paris",
        ),
        trip(
            "G",
            date_in_2024(10, 31),
            employee="unknown",
            type_mission="Meeting",
            aller_retour="oui",
            **BERLIN_TO_PARIS,
        ),
        trip("H", date_in_2024(11, 1), employee="E3", ville_destination=None),
        trip("I", date_in_2024(7, 15), transport="Vélo"),
    ],
    "purchase_feed": [
        purchase("P1", date_in_2024(5, 1)),
        purchase("P1", date_in_2024(10, 31), employee="E2"),
        purchase("P2", date_in_2024(4, 30), modele=None),
        purchase("P3", date_in_2024(9, 30), type_materiel=DESKTOP, modele=None),
        purchase("P4", date_in_2024(6, 5), employee="E2", type_materiel="Ecran"),
        purchase(
            "P5", date_in_2024(10, 1), employee="E2", type_materiel="Ecran", modele=None
        ),
        purchase(
            "P6", date_in_2024(6, 5), employee="E2", type_materiel=DESKTOP, modele=None
        ),
        purchase("P7", date_in_2024(6, 5), modele="Omega"),
    ],
}

# Emissions in tonnes for a short-haul Paris-Lille flight, based on the cached distance of 105 km.
SHORT_TRIP_TONNES = 0.05172
DIRTY_WEEK_TABLES = {
    "staff": [person("E1")],
    "distances_cache": [
        (1, "Berlin", "Paris", 905.0),
        (2, "Paris", "Lille", 105.0),
        (3, "Lille", "Gent", 70.0),
    ],
    "trip_feed": [
        trip(
            "T1",
            type_mission="Meeting",
            ville_depart="Lille",
            ville_destination="Paris",
            pays_destination="USA",
        ),
        trip("T2", ville_depart="Lille", ville_destination="Paris", aller_retour="oui"),
        trip("T3", employee="desk", type_mission="Meeting", **BERLIN_TO_PARIS),
        trip("T4", employee="desk", **BERLIN_TO_PARIS),
        trip("T5", employee="desk", transport="Train", ville_destination="Lille"),
        trip(
            "T6",
            employee="desk",
            transport="Train",
            ville_depart="Gent",
            ville_destination="Lille",
        ),
        trip("T7", employee="desk", ville_depart="Pariss"),
        trip("T7", date_in_2024(7, 12), date_mission="noon"),
        trip("T8", date_in_2024(7, 12)),
    ],
}

# Query name -> (columns to select, filter condition, expected rows).
AUDIT_CASES = {
    "double_booked_flights": (
        "id_personnel, bookings, first_id, excess_ges, shared_account",
        "TRUE",
        [("E1", 2, "T1", SHORT_TRIP_TONNES, False), ("desk", 2, "T3", AIR, True)],
    ),
    "rail_substitution_savings": (
        "*",
        "TRUE",
        [
            (
                "PARIS",
                2,
                3 * SHORT_TRIP_TONNES,
                0.006804,
                3 * SHORT_TRIP_TONNES - 0.006804,
            )
        ],
    ),
    "best_meeting_site": (
        "ville_destination, trips, ges, best_city",
        "TRUE",
        [("Paris", 2, AIR + SHORT_TRIP_TONNES, "Berlin")],
    ),
    "rail_network_groups": (
        "*",
        "TRUE",
        [("Gent", "Gent", 3), ("Lille", "Gent", 3), ("Paris", "Gent", 3)],
    ),
    "rail_route_alternatives": (
        "*",
        "TRUE",
        [("Paris", "Lille", 105.0, 0), ("Paris", "Gent", 175.0, 0)],
    ),
    "discarded_files": (
        "*",
        "TRUE",
        [("trip", "PARIS", date_in_2024(7, 12), "malformed", 2, 1)],
    ),
    "load_reconciliation": (
        "outcome, row_count",
        "TRUE",
        [("kept", 7), ("bad_time", 1), ("file_discarded", 1)],
    ),
    "conflicting_ids": (
        "*",
        "TRUE",
        [("trip", "T7", 2, 2, date_in_2024(7, 10), date_in_2024(7, 12))],
    ),
    "feed_delivery_gaps": (
        "*",
        "site IN ('PARIS', 'LONDON')",
        [
            ("trip", "PARIS", date_in_2024(7, 11), date_in_2024(7, 11), 1),
            ("trip", "LONDON", date_in_2024(7, 10), date_in_2024(7, 12), 3),
        ],
    ),
    "label_coverage": (
        "raw_label, canonical, row_count",
        "field != 'mode'",
        [
            ("Data Engineer", DATA, 1),
            ("Meeting", "Réunion", 2),
            ("Conference", "Conférence", 7),
        ],
    ),
    "distance_cache_audit": (
        "row_no, verdict, trips",
        "effective",
        [(1, "stale", 4), (2, "stale", 3), (3, "unresolved", 1)],
    ),
    "unresolved_city_suggestions": (
        "city, mentions, suggestion",
        "TRUE",
        [("Pariss", 1, "Paris"), ("Gent", 1, None)],
    ),
    "homonym_city_audit": (
        "city, country, name_row, country_row, mentions",
        "TRUE",
        [("Paris", "USA", 1, 5, 1)],
    ),
}


def test_forecasts_linear_trend_and_detects_outlier(spark, tmp_path):
    """Purchases at both sites emit n kg on day n of the year; London has an extra five-tonne spike on 10 July."""
    days = {
        day_of_year: date_in_2024(1, 1) + timedelta(day_of_year - 1)
        for day_of_year in range(1, 367)
    }
    purchases = [
        purchase(f"{employee} {n}", day, employee=employee, modele=f"M{n}")
        for employee in ("E1", "E2")
        for n, day in days.items()
    ]
    input_dir = write_tables(
        tmp_path,
        staff=[person("E1"), person("E2", site="LONDON")],
        equipment_catalogue=[(n, "Ecran", f"M{n}", float(n)) for n in (*days, 5000)],
        purchase_feed=[*purchases, purchase("spike", employee="E2", modele="M5000")],
    )
    queries = discover_queries()
    warehouse_dir = build_warehouse(spark, input_dir).folder

    assert_same_rows(
        queries["unusual_emission_days"](spark, warehouse_dir).select(
            "ville", "date_paris"
        ),
        [("LONDON", date_in_2024(7, 10))],
    )
    assert_same_rows(
        queries["site_running_footprint"](spark, warehouse_dir).filter(
            "ville = 'PARIS' AND date_paris = '2024-01-30'"
        ),
        [("PARIS", date_in_2024(1, 30), 0.03, 0.462, 0.465)],
    )
    assert_same_rows(
        queries["site_emission_forecast"](spark, warehouse_dir, days_ahead=2).filter(
            "ville = 'PARIS'"
        ),
        [
            ("PARIS", date(2025, 1, 1), 0.367, 0.0),
            ("PARIS", date(2025, 1, 2), 0.368, 0.0),
        ],
    )
