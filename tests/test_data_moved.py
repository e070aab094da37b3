"""Test the shuffle volume of the warehouse jobs."""

import random
from itertools import product

import pytest

from carbontally.feeds import TRIPS
from carbontally.functions.packing import encode_sort_key, decode_sort_key
from carbontally.jobs.exchange import (
    export_warehouse,
    import_text_warehouse,
    text_format,
)
from carbontally.jobs.load import Loader
from carbontally.jobs.summary import refresh_summary
from carbontally.operators.batch import strict_batch
from carbontally.sources.delimited import DelimitedFiles, create_line_reader
from carbontally.sources.office_files import OfficeTree, read_feed
from carbontally.sources.table import Table
from carbontally.sources.warehouse import STAR_SCHEMAS, Warehouse
from tests.builders import (
    DAY,
    FLIGHT_TONNES,
    write_feed_files,
    make_df,
    store_trips,
    trip,
)
from tests.comparison import assert_same_rows, assert_same_star, work_done

NUM_ROWS = 2_000
MANY_TRIPS = [trip(f"T{i}") for i in range(NUM_ROWS)]


@pytest.fixture
def loaded(warehouse, lookups):
    store_trips(warehouse, lookups, *MANY_TRIPS)
    return warehouse


@pytest.fixture
def batch(spark, lookups):
    return strict_batch(make_df(spark, TRIPS.raw_schema, MANY_TRIPS), TRIPS, lookups)


def test_sort_key_encoding_preserves_order_and_round_trips(spark):
    # The synthetic strings include the control characters used by the encoding itself.
    texts = sorted(
        "".join(chars)
        for length in range(3)
        for chars in product("\0\1\2\3zé", repeat=length)
    )
    pairs = list(product([*texts, None], repeat=2))
    df = make_df(spark, "one string, other string", pairs[::-1])
    encoded_df = df.select(encode_sort_key([df.one, df.other]).alias("both")).orderBy(
        "both"
    )
    assert [
        tuple(decoded)
        for (decoded,) in encoded_df.select(
            decode_sort_key(encoded_df.both, 2)
        ).collect()
    ] == pairs

    invalid_utf8_df = spark.sql("SELECT string(X'41E9') AS text")
    assert invalid_utf8_df.select(
        decode_sort_key(encode_sort_key([invalid_utf8_df.text] * 2), 2)[1]
        == invalid_utf8_df.text
    ).first()[0]


def test_load_shuffles_dimension_rows_once(spark, warehouse, batch):
    with work_done(spark) as metrics:
        Loader(warehouse).add_dimension_rows(batch)
    assert (
        warehouse.view("mission").count()
        == NUM_ROWS
        <= metrics["rows_shuffled"]
        < 1.1 * NUM_ROWS
    )


def test_import_shuffles_each_row_once(spark, tmp_path, loaded):
    paths = {name: str(tmp_path / name) for name in STAR_SCHEMAS}
    imported = Warehouse(spark, tmp_path / "imported")
    for name, path in paths.items():
        Table(spark, path, STAR_SCHEMAS[name], files=text_format(name, "gzip")).replace(
            loaded.view(name)
        )
    with work_done(spark) as metrics:
        import_text_warehouse(paths, imported)

    assert_same_star(imported, loaded)
    trip_fact_and_first_month_rows = 3 * NUM_ROWS
    assert metrics["rows_shuffled"] < 1.1 * trip_fact_and_first_month_rows


def test_multiline_value_does_not_shuffle_whole_file(spark, tmp_path):
    root = write_feed_files(
        tmp_path, TRIPS, *MANY_TRIPS, trip("noted", type_mission='"one;\ntwo\n\nthree"')
    )
    with work_done(spark) as metrics:
        records_df = read_feed(spark, OfficeTree(root), TRIPS, DAY, DAY)

    assert_same_rows(
        records_df.groupBy("type_mission").count(),
        [("Conference", NUM_ROWS), ("one;\ntwo\n\nthree", 1)],
    )
    assert metrics["rows_shuffled"] < 20


def test_large_file_parsing_matches_in_memory_parsing(spark, tmp_path, monkeypatch):
    # Synthetic corrupt input: unbalanced quotes, byte order marks and invalid UTF-8 bytes.
    rng = random.Random(1)
    headers = (b"A;B\n", b'\xef\xbb\xbf"A";B\r\n', b"\nB;A;\xe9\n")
    for i in range(30):
        body = "".join(rng.choices(["é", ";", '"', "\n", "\r\n", " "], k=60))
        (tmp_path / f"{i}.txt").write_bytes(headers[i % 3] + body.encode())
    files = DelimitedFiles(create_line_reader(spark).load(str(tmp_path)))
    in_memory_rows = files.rows({"a": "A", "b": "B"}).collect()
    monkeypatch.setattr("carbontally.sources.delimited.WHOLE_FILE_BYTES", 0)

    assert_same_rows(files.rows({"a": "A", "b": "B"}), in_memory_rows)


@pytest.mark.parametrize("partition", ["part", None])
def test_compaction_writes_evenly_sized_files_without_a_shuffle(
    spark, tmp_path, partition
):
    table = Table(
        spark, str(tmp_path / "our things"), "value bigint, part int", partition
    )
    df = spark.range(24_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS value", "int(id % 2) AS part"
    )
    table.append(df, rebalance=False)
    files_before = table.files()
    target_bytes = 4 * max(files_before.values())
    with work_done(spark) as metrics:
        table.compact(target_bytes)

    assert_same_rows(table.read(), df)
    assert metrics == {"rows_read": 24_000, "rows_shuffled": 0}
    assert (
        len(table.files()) == len(files_before) / 4
        and max(table.files().values()) <= target_bytes
    )


def test_export_does_not_shuffle(spark, tmp_path, loaded):
    with work_done(spark) as metrics:
        exported = export_warehouse(loaded, str(tmp_path / "export"))

    assert metrics["rows_shuffled"] == 0
    for name, df in exported.items():
        assert_same_rows(df, loaded.view(name))


def test_load_shuffles_facts_once(spark, warehouse, batch):
    with work_done(spark) as metrics:
        Loader(warehouse).add_facts(batch)
    assert (
        warehouse.view("faits_mission").count()
        == NUM_ROWS
        <= metrics["rows_shuffled"]
        < 1.1 * NUM_ROWS
    )


def test_summary_refresh_shuffles_only_trips_in_changed_months(
    spark, loaded, lookups, nothing_is_small
):
    refresh_summary(loaded)
    store_trips(loaded, lookups, trip("later", DAY.replace(month=8)))
    with work_done(spark) as metrics:
        summary_df = refresh_summary(loaded)

    assert_same_rows(
        summary_df.select("mois", "facts", "ges"),
        [(7, NUM_ROWS, NUM_ROWS * FLIGHT_TONNES), (8, 1, FLIGHT_TONNES)],
    )
    assert metrics["rows_shuffled"] < 100
