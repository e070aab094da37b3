"""Raw, uncleaned Parquet input tables: both feeds, the staff register and the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from carbontally.feeds import FEEDS, Feed
from carbontally.sources.lookups import LOOKUP_SCHEMAS, Lookups

STAFF_SCHEMA = (
    "id_personnel string, nom_personnel string, prenom_personnel string, fonction_personnel string, "
    "dt_naiss date, site string"
)

RAW_SCHEMAS = {
    **{feed.raw_table: feed.raw_schema for feed in FEEDS},
    "staff": STAFF_SCHEMA,
    **LOOKUP_SCHEMAS,
}


class RawTables:
    """Reader for a directory that contains one ``<name>.parquet`` dataset per raw table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.lookups = Lookups(self._read)

    def records(self, feed: Feed) -> DataFrame:
        """Return one row per input line of a feed, with the ``site`` and ``file_date`` of its source file."""
        return self._read(feed.raw_table)

    def staff(self) -> DataFrame:
        """Return one row per employee in the offices' staff registers."""
        return self._read("staff")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
