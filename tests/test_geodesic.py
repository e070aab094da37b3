"""Test geodesic distances on the ellipsoid."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from carbontally.operators.geodesic import with_geodesic_km
from carbontally.plans.definitions import SqlDefinitions
from tests.builders import make_arrow_table, make_df

POINTS_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"
MILLIMETRE_IN_KM = 1e-6


def distances(spark, pairs):
    endpoints = (
        F.expr(f"struct(lat{i} AS latitude, lon{i} AS longitude)") for i in (1, 2)
    )
    return {
        row[:4]: row.km
        for row in with_geodesic_km(
            make_df(spark, POINTS_SCHEMA, pairs), "km", *endpoints
        ).collect()
    }


def test_matches_published_distances(spark):
    expected = {
        # One degree along the equator, a quarter meridian, and half a meridian.
        (0, 0, 0, 1): 111.319490793,
        (0, 0, 90, 0): 10001.965729313,
        (0, 0, 0, 180): 20003.931458625,
        # The two inverse-problem examples from Karney (2013).
        (-30.12345, 0, -30.12344, 0.00005): 0.004944208,
        (-30, 0, 29.9, 179.8): 19989.832827610,
    }
    assert distances(spark, expected) == pytest.approx(expected, abs=MILLIMETRE_IN_KM)


def test_equivalent_coordinates_have_exactly_zero_distance(spark):
    coincident_pairs = [
        (48.86, 2.35, 48.86, 2.35),
        (10, 180, 10, -180),
        (90, 0, 90, 77),
        (0, 0, 0, 0),
    ]
    assert set(distances(spark, coincident_pairs).values()) == {0.0}


def test_null_coordinates_return_null_distance(spark):
    assert set(distances(spark, [(None, None, 1, 1), (1, 1, None, None)]).values()) == {
        None
    }


def test_matches_bisection_reference_including_near_antipodal_points(spark):
    uniform = random.Random(1).uniform
    pairs = [(0, 0, 0, 179 + step / 50) for step in range(50)]
    for jitter in (90, 20, 1, 0.3, 0.01, 1e-6):
        for _ in range(150):
            lat1, lon1 = uniform(-90, 90), uniform(-180, 180)
            for base_lat, lon_offset in ((lat1, 180), (-lat1, 0)):
                lat2 = max(-90, min(90, base_lat + uniform(-jitter, jitter)))
                pairs.append(
                    (
                        lat1,
                        lon1,
                        lat2,
                        (lon1 + lon_offset + uniform(-jitter, jitter)) % 360 - 180,
                    )
                )
    with duckdb.connect() as connection:
        connection.register("point_pairs", make_arrow_table(POINTS_SCHEMA, pairs))
        expected = {
            row[:4]: row[4]
            for row in connection.sql(
                SqlDefinitions().statement("geodesics")
            ).fetchall()
        }

    assert distances(spark, pairs) == pytest.approx(expected, abs=MILLIMETRE_IN_KM)
