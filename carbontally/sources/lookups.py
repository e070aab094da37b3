"""Lookup tables used to compute emissions, and the reader for their source CSV files."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.operators.joins import create_empty_df
from carbontally.sources.delimited import QUOTED_CSV_OPTIONS
from carbontally.sources.filesystem import exists

# When a lookup has duplicate keys, the row with the lowest row_no takes precedence.
LOOKUP_SCHEMAS = {
    "equipment_catalogue": "row_no bigint, type_materiel string, modele string, impact double",
    "gazetteer": "row_no bigint, city string, country string, latitude double, longitude double",
    "coordinates_cache": "row_no bigint, city string, latitude double, longitude double",
    "distances_cache": "row_no bigint, departure string, destination string, distance_km double",
}

# The same schemas without row_no, using the column names from the CSV headers.
_FILE_SCHEMAS = {
    "equipment_catalogue": "Type string, `Modèle` string, Impact double",
    "gazetteer": "city string, country string, latitude double, longitude double",
    "coordinates_cache": "city string, latitude double, longitude double",
    "distances_cache": "departure string, destination string, distance_km double",
}


class Lookups:
    """The four lookup tables, each loaded lazily with ``read(name)``."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @cached_property
    def catalogue(self) -> DataFrame:
        """Kilograms of greenhouse gas per item, by equipment type and model."""
        return self.read("equipment_catalogue")

    @cached_property
    def gazetteer(self) -> DataFrame:
        """All known locations, used in place of an online geocoder."""
        return self.read("gazetteer")

    @cached_property
    def coordinates(self) -> DataFrame:
        """Cached coordinates, which take precedence over the gazetteer."""
        return self.read("coordinates_cache")

    @cached_property
    def distances(self) -> DataFrame:
        """Cached distances, which take precedence over distances computed from coordinates."""
        return self.read("distances_cache")

    def replacing(self, name: str, df: DataFrame) -> "Lookups":
        """Return a copy of these lookups with the table ``name`` replaced by ``df``."""
        return Lookups(
            lambda table_name: df if table_name == name else self.read(table_name)
        )


def read_lookup_files(spark: SparkSession, folder: str) -> Lookups:
    """Read each lookup from ``<folder>/<name>.csv``, numbering its rows as ``row_no``.

    Only the catalogue is required; a missing geography file yields an empty table. A mismatched header or a
    malformed number fails the read, since it would otherwise permanently store incorrect emissions.
    """

    def read_lookup(name: str) -> DataFrame:
        path = f"{folder}/{name}.csv"
        if name != "equipment_catalogue" and not exists(spark, path):
            return create_empty_df(spark, LOOKUP_SCHEMAS[name])
        # Files are never split in multiLine mode, so row numbers follow file order.
        reader = spark.read.options(
            **QUOTED_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        numbered_df = reader.csv(path, _FILE_SCHEMAS[name]).select(
            F.monotonically_increasing_id() + 1, "*"
        )
        return numbered_df.toDF(
            *(field.split()[0] for field in LOOKUP_SCHEMAS[name].split(","))
        )

    return Lookups(read_lookup)
