"""Tests for warehouse maintenance jobs: compaction, query publishing, lookup caching and text export."""

from datetime import date

import pytest

from carbontally.feeds import PURCHASES, TRIPS
from carbontally.jobs.compaction import compact_warehouse
from carbontally.jobs.exchange import (
    export_warehouse,
    read_exported_table,
    import_text_warehouse,
)
from carbontally.jobs.load import load_records
from carbontally.jobs.lookups import (
    get_effective_entries,
    import_lookups,
    cache_city_coordinates,
    cache_distances,
)
from carbontally.jobs.publish import publish_query_results
from carbontally.jobs.summary import refresh_summary
from carbontally.operators.pricing import compute_trip_emissions
from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import make_df, purchase, store_trips, trip
from tests.comparison import assert_same_rows

MAY, JUNE, JULY = (date(2024, month, 10) for month in (5, 6, 7))


def test_compaction_preserves_rows_and_reload_is_idempotent(spark, warehouse, lookups):
    for name in ("T1", "T2"):
        store_trips(warehouse, lookups, trip(name))
    rows_before = {
        name: warehouse.view(name).collect() for name in warehouse.star_tables()
    }
    file_counts = {
        row.table_name: (row.files_before, row.files_after)
        for row in compact_warehouse(spark, warehouse.folder).collect()
    }
    store_trips(warehouse, lookups, trip("T1"))

    assert (
        file_counts["mission"],
        file_counts["faits_mission"],
        file_counts["dates"],
    ) == ((2, 1), (2, 1), (1, 1))
    for name, table in warehouse.star_tables().items():
        assert_same_rows(warehouse.view(name), rows_before[name])
        assert len(table.files()) <= 1


def test_publish_runs_analyst_sql_unchanged_and_saves_each_result(
    spark, tmp_path, warehouse, lookups
):
    records = {
        TRIPS: [trip("T1", type_mission="Konferenz")],
        PURCHASES: [purchase("P1")],
    }
    load_records(
        warehouse, lambda feed: make_df(spark, feed.raw_schema, records[feed]), lookups
    ).checked()
    queries = {
        "laptops": "SELECT m.TYPE, SUM(m.GES) FROM materiel m WHERE m.TYPE LIKE '%portable%' GROUP BY 1",
        "purposes": "SELECT TYPE_MISSION FROM mission",
    }
    for _ in range(2):
        publish_query_results(spark, warehouse.folder, queries, tmp_path / "answers")

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answers/laptops")), [("PC portable", 0.2)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answers/purposes")), [("Conférence",)]
    )
    assert "type" not in warehouse.dimension[PURCHASES].stored_columns()
    with pytest.raises(ValueError, match="cannot name a table"):
        publish_query_results(
            spark, warehouse.folder, {"../mission": "SELECT 1"}, tmp_path / "answers"
        )


def test_load_caches_only_the_locations_it_looks_up(spark, warehouse, lookups):
    trips = [
        trip("stored distance"),
        trip("computed", transport="Train", ville_destination="Lille"),
        trip(
            "unknown origin",
            transport="Taxi",
            ville_depart="?",
            ville_destination="Compiègne",
        ),
        trip(None, transport="Taxi", ville_destination="Compiègne"),
    ]
    import_lookups(lookups, warehouse)
    for _ in range(2):
        load_records(
            warehouse,
            lambda feed: make_df(spark, feed.raw_schema, trips),
            feeds=[TRIPS],
        ).checked()
    updated_lookups = warehouse.lookups()

    assert_same_rows(
        updated_lookups.coordinates.exceptAll(lookups.coordinates),
        [(3, "Paris", 48.86, 2.35)],
    )
    assert_same_rows(
        updated_lookups.distances.exceptAll(lookups.distances).drop("distance_km"),
        [(3, "Lille", "Paris")],
    )


def test_first_row_per_lookup_key_takes_precedence(warehouse, lookups):
    assert_same_rows(
        get_effective_entries(import_lookups(lookups, warehouse)),
        [
            ("model", "Alpha 1", None, 200.0, None, 2),
            ("model", "Beta 2", None, None, None, 1),
            ("type_default", "PC portable", None, 100.0, None, 1),
            ("coordinates", "Lille", None, 50.63, 3.06, 2),
            ("distance", "Berlin", "Paris", 905.0, None, 2),
        ],
    )


def test_lookup_caching_is_idempotent_and_preserves_emissions(
    spark, warehouse, lookups
):
    routes = [
        ("Avion", "Compiègne"),
        ("Train", "Lille"),
        ("Avion", "Berlin"),
        ("Vélo", "Compiègne"),
        ("Taxi", "?"),
    ]
    trips_df = make_df(
        spark,
        TRIPS.raw_schema,
        [trip("T", transport=mode, ville_destination=city) for mode, city in routes],
    )
    import_lookups(lookups, warehouse)
    for _ in range(2):
        cache_city_coordinates(trips_df, warehouse)
        cache_distances(trips_df, warehouse)
    updated_lookups = warehouse.lookups()

    new_coordinates_df = updated_lookups.coordinates.exceptAll(lookups.coordinates)
    new_distances_df = updated_lookups.distances.exceptAll(lookups.distances)
    assert_same_rows(
        new_coordinates_df.select("row_no", "city"),
        [(3, "Berlin"), (4, "Compiègne"), (5, "Paris")],
    )
    assert_same_rows(
        new_distances_df.drop("distance_km"),
        [(3, "Lille", "Paris"), (4, "Paris", "Paris")],
    )
    assert_same_rows(
        compute_trip_emissions(trips_df, updated_lookups),
        compute_trip_emissions(trips_df, lookups),
    )


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path, warehouse):
    strings = (*EDGE_CASE_STRINGS, "#note", " é ", "a\r\nb", "\r", '""', "\t")
    purchase_dim = warehouse.dimension[PURCHASES]
    personnel_dim = warehouse.personnel
    purchase_dim.append(
        make_df(
            spark,
            purchase_dim.schema,
            [(text, "x", text, 1 / 3, JULY, 202407) for text in strings],
        )
    )
    personnel_dim.append(
        make_df(
            spark,
            personnel_dim.schema,
            [(text, "x", "x", "x", date(1901, 1, 1), text) for text in strings],
        )
    )
    for _ in range(2):
        export_warehouse(warehouse, tmp_path / "export")

    for name in warehouse.star_tables():
        exported_df = read_exported_table(spark, tmp_path / "export", name).read()
        assert exported_df.dtypes == warehouse.view(name).dtypes
        assert_same_rows(exported_df, warehouse.view(name))
    raw_csv_df = spark.read.csv(
        str(tmp_path / "export/materiel"),
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
    )
    assert raw_csv_df.count() == len(strings)
