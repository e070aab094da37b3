"""Warehouse storage: a six-table star schema, plus lookup and log tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.feeds import FEEDS, PURCHASES, TRIPS, header_name
from carbontally.functions.calendar import date_key_to_month_key
from carbontally.functions.labels import trip_type
from carbontally.sources.filesystem import glob
from carbontally.sources.lookups import LOOKUP_SCHEMAS, Lookups
from carbontally.sources.scratch import create_scratch_folder
from carbontally.sources.table import MARKER_FILE, Table

# Analyst-facing schemas of the star tables, keyed by view name.
STAR_SCHEMAS = {
    "dates": (
        "keydate int, date_paris date, annee int, mois int, jour int, jour_semaine int, nom_jour string, trimestre int"
    ),
    **{feed.dimension_table: feed.dimension_schema for feed in FEEDS},
    "personnel": (
        "id_personnel string, nom_personnel string, prenom_personnel string, fonction_personnel string, "
        "dt_naiss date, ville string"
    ),
    **{feed.fact_table: feed.fact_schema for feed in FEEDS},
}

_LOAD_LOG_SCHEMA = (
    "feed string, site string, file_date date, verdict string, reason string, "
    "data_lines bigint, bad_lines bigint, kept_lines bigint"
)


class Warehouse:
    """The warehouse tables under one root directory. Each table is created on its first write.

    Tables that grow with the feeds are partitioned by ``keymonth`` (yyyyMM): facts by event date, and
    dimension rows by the date of the file they first appeared in. Loads and reports therefore read, and
    corrections rewrite, only the affected months. Dimension rows also store their version's ``file_date``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.dates = self.table("dates", STAR_SCHEMAS["dates"])
        self.personnel = Table(
            spark,
            f"{self.folder}/personnel",
            STAR_SCHEMAS["personnel"],
            further_columns=True,
        )
        self.dimension = {
            feed: self.monthly_table(
                feed.dimension_table, f"{feed.dimension_schema}, file_date date"
            )
            for feed in FEEDS
        }
        self.facts = {
            feed: self.monthly_table(feed.fact_table, feed.fact_schema)
            for feed in FEEDS
        }
        self.lookup_tables = {
            name: self.table(name, schema) for name, schema in LOOKUP_SCHEMAS.items()
        }
        self.load_log = self.table("load_log", _LOAD_LOG_SCHEMA)
        self.quarantine = self.table(
            "quarantine", "file_path string, line_text string, reason string"
        )
        self.rejects = {
            feed: self.monthly_table(
                f"{feed.name}_rejects",
                f"{feed.raw_schema}, reason string, copies bigint",
            )
            for feed in FEEDS
        }

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, folder: str | None) -> "Warehouse":
        """Open the warehouse in ``folder``, or an empty temporary one for a dry run if no folder is given."""
        return cls(spark, folder or create_scratch_folder(spark, "warehouse"))

    @staticmethod
    def is_at(spark: SparkSession, folder: str) -> bool:
        return bool(glob(spark, folder, f"{{{','.join(STAR_SCHEMAS)}}}/{MARKER_FILE}"))

    def table(self, name: str, schema: str, partition: str | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, partition)

    def monthly_table(self, name: str, schema: str) -> Table:
        return self.table(name, f"{schema}, keymonth int", "keymonth")

    def lookups(self) -> Lookups:
        """Return the stored lookup tables. Raises if they are missing, as every flight would get zero emissions."""
        if not self.lookup_tables["equipment_catalogue"].exists():
            raise FileNotFoundError(
                f"{self.folder} holds no lookups; import them first."
            )
        return Lookups(lambda name: self.lookup_tables[name].read())

    def star_tables(self) -> dict[str, Table]:
        tables = [
            self.dates,
            *self.dimension.values(),
            self.personnel,
            *self.facts.values(),
        ]
        return {table.name: table for table in tables}

    def view(self, name: str) -> DataFrame:
        """Read a star schema table with only its public columns."""
        return (
            self.star_tables()[name]
            .read()
            .drop(*(() if name == "personnel" else ("keymonth", "file_date")))
        )

    def register_views(self, *names: str) -> None:
        """Register the current state of the named tables (all six by default) as temporary views.

        Trip types are normalized to French, and ``materiel`` also exposes its type under the source files'
        column name. The fact views and ``dates`` include ``keymonth``; filter or join on it to prune partitions.
        """
        derived_columns = {
            "dates": {"keymonth": date_key_to_month_key(F.col("keydate"))},
            TRIPS.dimension_table: {"type_mission": trip_type(F.col("type_mission"))},
            PURCHASES.dimension_table: {
                header_name("type_materiel").lower(): F.col("type_materiel")
            },
        }
        fact_tables = {table.name: table for table in self.facts.values()}
        for name in names or STAR_SCHEMAS:
            df = (
                fact_tables[name].read()
                if name in fact_tables
                else self.view(name).withColumns(derived_columns.get(name, {}))
            )
            df.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the six star schema views."""
        self.register_views()
        return self.spark.sql(statement)
