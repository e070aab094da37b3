"""Builders for small test inputs. All people, trips, purchases and figures are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carbontally.feeds import TRIPS, Feed, header_name
from carbontally.jobs.load import Loader
from carbontally.operators.batch import strict_batch
from carbontally.sources.lookups import Lookups
from carbontally.sources.raw_tables import RAW_SCHEMAS
from carbontally.sources.warehouse import Warehouse

Record = Mapping[str, object]

DAY = date(2024, 7, 10)

# Emissions of a Paris-Berlin flight, based on the cached distance of 905 km.
FLIGHT_TONNES = 0.1875

LOOKUPS = {
    "equipment_catalogue": [
        (1, "PC portable", "modèle par défaut", 100.0),
        (2, "PC portable", "Alpha 1", 200.0),
        (3, "Ecran", "Alpha 1", 600.0),
        (4, "Ecran", "Beta 2", None),
    ],
    "gazetteer": [
        (1, "Paris", "France", 48.86, 2.35),
        (2, "Berlin", "Allemagne", 52.52, 13.40),
        (3, "Compiègne", "France", 49.42, 2.83),
        (4, "Lille", "France", 50.0, 3.0),
        (5, "Paris", "USA", 33.66, -95.56),
    ],
    "coordinates_cache": [(1, "Lille", 50.63, 3.06), (2, "Lille", 0.0, 0.0)],
    "distances_cache": [(1, "Berlin", "Paris", 905.0), (2, "Paris", "Berlin", 1.0)],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _record(day: date, site: str, employee: str | None) -> Record:
    return {
        "id_personnel": employee,
        "nom_personnel": "Doe",
        "prenom_personnel": "Sam",
        "site": site,
        "file_date": day,
    }


def trip(
    name: str | None,
    day: date = DAY,
    site: str = "PARIS",
    employee: str | None = "E1",
    **overrides,
) -> Record:
    """Build a trip record, by default a one-way flight from Paris to Berlin at noon."""
    return {
        **_record(day, site, employee),
        "id_mission": name,
        "date_mission": f"{day} 12:00:00",
        "type_mission": "Conference",
        "ville_depart": "Paris",
        "pays_depart": "France",
        "ville_destination": "Berlin",
        "pays_destination": "Allemagne",
        "transport": "Avion",
        "aller_retour": "non",
        **overrides,
    }


def purchase(
    name: str | None,
    day: date = DAY,
    site: str = "PARIS",
    employee: str | None = "E1",
    **overrides,
) -> Record:
    """Build a purchase record, by default a laptop with a 200 kg carbon footprint bought at noon."""
    return {
        **_record(day, site, employee),
        "id_materielinfo": name,
        "date_achat": f"{day} 12:00:00",
        "type_materiel": "PC portable",
        "modele": "Alpha 1",
        **overrides,
    }


def person(
    name: str,
    job: str | None = "Data Engineer",
    site: str = "PARIS",
    born: date | None = None,
) -> tuple:
    return name, "Doe", "Sam", job, born, site


def make_arrow_table(schema: str, rows: Iterable[Record | tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Record | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: Iterable[Record | tuple]) -> str:
    """Write all raw tables as Parquet. Omitted lookup tables default to ``LOOKUPS``; other omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, {**LOOKUPS, **tables}.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def store_trips(warehouse: Warehouse, lookups: Lookups, *trips: Record) -> None:
    Loader(warehouse).insert(
        strict_batch(make_df(warehouse.spark, TRIPS.raw_schema, trips), TRIPS, lookups)
    )


def header(columns: Sequence[str]) -> str:
    return ";".join(map(header_name, columns))


def format_line(record: Record, columns: Sequence[str]) -> str:
    return ";".join(record.get(name) or "" for name in columns)


def feed_path(feed: Feed, day: date = DAY, office: str = "PARIS") -> str:
    return f"{office}/{office}_{feed.folder_suffix}/{feed.file_prefix}_{day:%Y%m%d}.txt"


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_feed_files(root: Path, feed: Feed, *records: Record, prefix: str = "") -> str:
    """Write records to feed files, one file per site and file date."""
    lines_by_path: dict[str, list[str]] = {}
    for record in records:
        path = feed_path(feed, record["file_date"], prefix + record["site"])
        lines_by_path.setdefault(path, [header(feed.fields)]).append(
            format_line(record, feed.fields)
        )
    for path, lines in lines_by_path.items():
        write_lines(root / path, *lines)
    return str(root)
