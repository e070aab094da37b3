"""Tests for reading office files, inbox files and lookup files."""

import csv
import random
from datetime import date, timedelta

import pytest

from carbontally.feeds import PURCHASES, TRIPS
from carbontally.sources.delimited import DelimitedFiles, create_line_reader
from carbontally.sources.inbox import read_inbox
from carbontally.sources.lookups import read_lookup_files
from carbontally.sources.office_files import OfficeTree, read_feed, read_staff
from tests.builders import (
    DAY,
    write_feed_files,
    feed_path,
    header,
    format_line,
    purchase,
    trip,
    write_lines,
)
from tests.comparison import assert_same_rows

NOON = f"{DAY} 12:00:00"

IGNORED_PATHS = (
    "PARIS/PARIS_MISSION/MISSION_20240710.txt.bak",
    "PARIS/PARIS_MISSION/old/MISSION_20240710.txt",
    "PARIS/PARIS_MISSION/PARIS/PARIS_MISSION/MISSION_20240710.txt",
    "PARIS/PARIS_MISSION/MISSION_20240230.txt",
    "PARIS/PARIS_MISSION/MATERIEL_INFORMATIQUE_20240710.txt",
    "PARIS/BERLIN_MISSION/MISSION_20240710.txt",
    "ANNEXE/ANNEXE_MISSION/MISSION_20240710.txt",
    "archive/PARIS/PARIS_MISSION/MISSION_20240710.txt",
)


def write_ignored_files(root):
    for path in IGNORED_PATHS:
        write_lines(
            root / path, header(TRIPS.fields), format_line(trip("stray"), TRIPS.fields)
        )


def read_all_purchases(spark, office_tree):
    return read_feed(spark, office_tree, PURCHASES, date.min, date.max)


def test_read_feed_filters_by_date_range(spark, tmp_path):
    days = [DAY + timedelta(offset) for offset in range(4)]
    root = write_feed_files(
        tmp_path / "our offices",
        TRIPS,
        *(trip(str(day), day, "LONDON") for day in days),
        prefix="HQ_",
    )

    records_df = read_feed(
        spark, OfficeTree(root, prefix="HQ_"), TRIPS, days[1], days[2]
    )
    assert_same_rows(
        records_df.select(TRIPS.id, "site", "file_date"),
        [(str(day), "LONDON", day) for day in days[1:3]],
    )


def test_read_feed_ignores_unmatched_paths_and_missing_directories(spark, tmp_path):
    write_ignored_files(tmp_path)
    for feed in (TRIPS, PURCHASES):
        assert read_feed(
            spark, OfficeTree(str(tmp_path)), feed, date.min, date.max
        ).isEmpty()


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    lines_by_office = {
        "PARIS": [
            "ID_MATERIELINFO;DATE_ACHAT;MODELE",
            f"short;{NOON}",
            f"long;{NOON};M;x",
            f'quoted;"{NOON};;"',
        ],
        "BERLIN": [
            "MODELE;NOTE;DATE_ACHAT;ID_MATERIELINFO;MODELE\r",
            f"first;x;{NOON};reordered;second\r",
        ],
        "LONDON": ["\ufeffID_MATERIELINFO;MODELE", "timeless;M"],
        "NEWYORK": [],
    }
    for office, lines in lines_by_office.items():
        write_lines(tmp_path / feed_path(PURCHASES, office=office), *lines)

    assert_same_rows(
        read_all_purchases(spark, OfficeTree(str(tmp_path))).select(
            PURCHASES.id, "date_achat", "modele", "defect"
        ),
        [
            ("short", NOON, None, None),
            ("long", NOON, "M", "too_many_fields"),
            ("quoted", f"{NOON};;", None, None),
            ("reordered", NOON, "first", None),
            ("timeless", None, "M", "no_time_column"),
        ],
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_parsing_preserves_field_values(spark, tmp_path, multi_line):
    raw_to_parsed = {
        " ": " ",
        "pad ": "pad ",
        "": None,
        '""': "",
        '"a;b"': "a;b",
        'Size 15"': 'Size 15"',
        "a\\": "a\\",
    }
    raw_to_parsed |= {
        '"say ""hi"""': 'say "hi"',
        **({'"two\nlines"': "two\nlines"} if multi_line else {}),
    }
    write_feed_files(
        tmp_path,
        PURCHASES,
        *(purchase("P", modele=raw_value) for raw_value in raw_to_parsed),
    )

    records_df = read_all_purchases(spark, OfficeTree(str(tmp_path)))
    assert_same_rows(
        records_df.select("modele"), [(value,) for value in raw_to_parsed.values()]
    )


def test_csv_round_trips_across_input_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1024"})
    rng, expected = random.Random(4), []
    for name, tokens in (
        ("plain.csv", ["a", ",", '"', " "]),
        ("broken.csv", ["a", ",", '"', "\n", "\r\n", "\r"]),
    ):
        rows = [
            (
                f"{name} {n}",
                *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in "AB"),
            )
            for n in range(300)
        ]
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([("id", "a", "b"), *rows])
        expected += rows

    parsed_df = DelimitedFiles(create_line_reader(spark).load(str(tmp_path)), ",").rows(
        {"id": "ID", "a": "A", "b": "B"}
    )
    assert_same_rows(parsed_df.select("id", "a", "b"), expected)
    assert (
        parsed_df.filter("id LIKE 'plain%'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )


def test_staff_site_is_derived_from_file_path(spark, tmp_path):
    write_lines(
        tmp_path / "PARIS/PERSONNEL_PARIS.txt",
        "ID_PERSONNEL;DT_NAISS",
        "E1;1990-02-03",
        "E2;unknown",
    )
    write_lines(
        tmp_path / "Lab [2]/PERSONNEL_Lab [2].txt",
        "DT_NAISS;BADGE;ID_PERSONNEL",
        "1901-01-01 00:00:00;7;E3",
    )
    write_lines(tmp_path / "PARIS/PERSONNEL_BERLIN.txt", "ID_PERSONNEL", "misfiled")

    assert_same_rows(
        read_staff(spark, OfficeTree(str(tmp_path))).select(
            "id_personnel", "dt_naiss", "site"
        ),
        [
            ("E1", date(1990, 2, 3), "PARIS"),
            ("E2", None, "PARIS"),
            ("E3", date(1901, 1, 1), "Lab [2]"),
        ],
    )


def test_inbox_inventory_includes_empty_feed_files(spark, tmp_path):
    write_ignored_files(tmp_path)
    paths = [feed_path(TRIPS), feed_path(PURCHASES), feed_path(TRIPS, office="BERLIN")]
    write_lines(tmp_path / paths[0], "ID_MISSION", "T1", "", "T1", " ", "ID_MISSION")
    write_lines(tmp_path / paths[1], header(PURCHASES.fields))
    write_lines(tmp_path / paths[2])

    assert_same_rows(
        read_inbox(spark, str(tmp_path)).inventory(),
        [
            (paths[0], "trip", "PARIS", DAY, 4),
            (paths[1], "purchase", "PARIS", DAY, 0),
            (paths[2], "trip", "BERLIN", DAY, 0),
        ],
    )


def test_empty_inbox_returns_no_rows(spark, tmp_path):
    delivery = read_inbox(spark, str(tmp_path))
    assert delivery.inventory().isEmpty() and delivery.scan(TRIPS).isEmpty()


def test_inbox_scan_splits_on_delimiter_ignoring_quotes(spark, tmp_path):
    write_lines(
        tmp_path / feed_path(TRIPS),
        "TRANSPORT;ID_MISSION;TRANSPORT",
        ' Taxi;"T1;x"',
        ";T2",
        "Train;T3;x;y",
    )
    scanned_df = read_inbox(spark, str(tmp_path)).scan(TRIPS)
    assert_same_rows(
        scanned_df.select(TRIPS.id, "transport", "pays_depart"),
        [('"T1', " Taxi", None), ("T2", None, None)],
    )


def test_header_is_skipped_once_when_file_spans_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    trips = [trip(f"T{i}") for i in range(200)]
    root = write_feed_files(tmp_path, TRIPS, *trips)
    expected = [(record[TRIPS.id],) for record in trips]

    assert_same_rows(read_inbox(spark, root).scan(TRIPS).select(TRIPS.id), expected)
    assert_same_rows(
        read_feed(spark, OfficeTree(root), TRIPS, DAY, DAY).select(TRIPS.id), expected
    )


def test_lookup_files_preserve_row_order_and_caches_are_optional(spark, tmp_path):
    write_lines(
        tmp_path / "equipment_catalogue.csv",
        "Type,Modèle,Impact",
        'B,"15"", wide ",2.5',
        "A,,",
    )
    lookups = read_lookup_files(spark, str(tmp_path))

    assert_same_rows(
        lookups.catalogue, [(1, "B", '15", wide ', 2.5), (2, "A", None, None)]
    )
    assert lookups.distances.isEmpty() and lookups.coordinates.isEmpty()


@pytest.mark.parametrize(
    "lines", [("Modèle,Type,Impact", "X,A,1"), ("Type,Modèle,Impact", "A,X,heavy")]
)
def test_malformed_catalogue_raises(spark, tmp_path, lines):
    write_lines(tmp_path / "equipment_catalogue.csv", *lines)
    with pytest.raises(Exception, match="equipment_catalogue.csv"):
        read_lookup_files(spark, str(tmp_path)).catalogue.collect()
