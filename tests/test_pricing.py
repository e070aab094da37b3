"""Tests for the trip and purchase emission models against hand-calculated values."""

import pytest

from carbontally.feeds import TRIPS
from carbontally.operators.geography import compute_route_distances, geocode_cities
from carbontally.operators.pricing import (
    prioritize_latest_revisions,
    compute_purchase_emissions,
    compute_trip_emissions,
)
from carbontally.sources.lookups import LOOKUP_SCHEMAS
from tests.builders import make_df, trip
from tests.comparison import assert_same_rows


@pytest.fixture(params=["few journeys", "too many to broadcast"])
def kilograms(request, spark):
    """Return a function that computes emissions in kg by trip ID, for both the broadcast and non-broadcast plans."""
    if request.param != "few journeys":
        request.getfixturevalue("nothing_is_small")

    def compute_emissions_kg(trips, lookups):
        emissions_df = compute_trip_emissions(
            make_df(spark, TRIPS.raw_schema, trips), lookups
        )
        return dict(emissions_df.selectExpr("id_mission", "ges * 1000").collect())

    return compute_emissions_kg


def test_emission_factors_at_distance_band_boundaries(spark, lookups, kilograms):
    cases = {
        ("Avion", 0): 24.567,
        ("Avion", 904): 258.3414,
        ("Avion", 905): 187.5,
        ("Avion", 3404): 656.0625,
        ("Avion", 3405): 532.0,
        ("Train", 199): 4.2984,
        ("Train", 200): 0.792,
        ("Taxi", 10): 5.1744,
        ("Transports en commun", 30): 2.068,
    }
    distances_df = make_df(
        spark,
        LOOKUP_SCHEMAS["distances_cache"],
        [(km, "Paris", f"km {km}", km) for _, km in cases],
    )
    trips = [
        trip(f"{mode} {km}", transport=mode, ville_destination=f"km {km}")
        for mode, km in cases
    ]

    expected = {f"{mode} {km}": kg for (mode, km), kg in cases.items()}
    assert kilograms(
        trips, lookups.replacing("distances_cache", distances_df)
    ) == pytest.approx(expected)


def test_trip_emissions_edge_cases(lookups, kilograms):
    unknown_city = {"ville_depart": "Atlantis", "ville_destination": "Atlantis"}
    cases = [
        (trip("return", aller_retour="oui"), 375.0),
        (trip("capital is no return", aller_retour="Oui"), 187.5),
        (trip("null is no return", aller_retour=None), 187.5),
        (
            trip(
                "lands in Paris", ville_depart="Berlin", ville_destination="Compiègne"
            ),
            187.5,
        ),
        (trip("Paris to its own airport", ville_destination="Compiègne"), 24.567),
        (trip("flight of unknown length", ville_destination="Atlantis"), 0.0),
        (trip("flight from nowhere", ville_depart=None), 0.0),
        (trip("flights are never local", **unknown_city), 0.0),
        (trip("local train", transport="Train", **unknown_city), 0.108),
        (trip("local taxi", transport="Taxi", **unknown_city), 2.5872),
        (
            trip(
                "train of unknown length",
                transport="Train",
                ville_destination="Atlantis",
            ),
            None,
        ),
        (
            trip(
                "nulls are not one city",
                transport="Taxi",
                ville_depart=None,
                ville_destination=None,
            ),
            None,
        ),
        (trip("misspelt mode", transport="avion"), None),
        (trip("no mode", transport=None), None),
    ]
    expected = {record["id_mission"]: kg for record, kg in cases}
    assert kilograms([record for record, _ in cases], lookups) == pytest.approx(
        expected
    )


def test_geocoding_prefers_first_cache_entry_over_gazetteer(spark, lookups):
    cities_df = make_df(spark, "city string", [("Lille",), ("Paris",), ("paris",)])
    assert_same_rows(
        geocode_cities(cities_df, lookups),
        [
            ("Lille", 50.63, 3.06, "cache"),
            ("Paris", 48.86, 2.35, "gazetteer"),
            ("paris", None, None, "unresolved"),
        ],
    )


def test_route_distances_are_symmetric(spark, lookups):
    routes = [
        ("Paris", "Berlin"),
        ("Berlin", "Paris"),
        ("Paris", "Lille"),
        ("Lille", "Paris"),
        ("Paris", "Atlantis"),
    ]
    distances_df = compute_route_distances(
        make_df(spark, "ville_depart string, ville_destination string", routes), lookups
    )
    distances = {row[:2]: row[2:] for row in distances_df.collect()}

    assert (
        distances["Paris", "Berlin"] == distances["Berlin", "Paris"] == (905.0, "cache")
    )
    assert (
        distances["Paris", "Lille"]
        == distances["Lille", "Paris"]
        == (pytest.approx(203.4, abs=0.1), "computed")
    )
    assert distances["Paris", "Atlantis"] == (None, "unknown")


def test_catalogue_lookup_and_fallbacks(spark, lookups):
    cases = [
        ("Ecran", "Alpha 1", "model", 0.2),
        (None, "Alpha 1", "model", 0.2),
        ("Ecran", "Beta 2", "model", None),
        ("PC portable", "Alpha 1 ", "unknown", None),
        ("PC portable", "Modèle par défaut", "unknown", None),
        *(
            ("PC portable", model, "type_default", 0.1)
            for model in (None, "", " \t\u00a0\u3000", "modèle par défaut")
        ),
        ("Ecran", "modèle par défaut", "mean", 0.3),
        (None, None, "mean", 0.3),
    ]
    purchases_df = make_df(
        spark, "type_materiel string, modele string", [case[:2] for case in cases]
    )
    assert_same_rows(compute_purchase_emissions(purchases_df, lookups.catalogue), cases)


def test_latest_catalogue_revision_is_used_when_prioritized(spark, lookups):
    purchases_df = make_df(
        spark,
        "type_materiel string, modele string",
        [("Ecran", "Alpha 1"), ("Ecran", " ")],
    )
    assert_same_rows(
        compute_purchase_emissions(
            purchases_df, prioritize_latest_revisions(lookups.catalogue)
        ).select("ges"),
        [(0.6,), (0.3,)],
    )
