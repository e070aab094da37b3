"""The joined star schema that all reports are built on.

It can be read from a stored warehouse or derived on the fly from the raw tables; both produce the same rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently, run_concurrently
from carbontally.feeds import FEEDS, PURCHASES, TRIPS, Feed
from carbontally.functions.calendar import date_key_to_date, year_month_columns
from carbontally.operators.batch import strict_batch
from carbontally.operators.dimensions import (
    build_dimension_rows,
    build_fact_rows,
    build_staff_dimension,
    with_french_trip_types,
)
from carbontally.operators.facts import join_dimension
from carbontally.operators.joins import broadcast_if_small, bloom_prefilter, union_all
from carbontally.operators.pricing import compute_emissions
from carbontally.sources.lookups import Lookups
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.scratch import stage
from carbontally.sources.warehouse import Warehouse


def _with_date_columns(facts_df: DataFrame, period: Column | None) -> DataFrame:
    """Add date, year and month, then filter by ``period``. Using the keys avoids a join and allows partition pruning."""
    dated_df = facts_df.withColumns(
        {
            "date_paris": date_key_to_date(F.col("keydate")),
            **year_month_columns(F.col("keymonth")),
        }
    )
    return dated_df if period is None else dated_df.filter(period)


class Star(ABC):
    """Facts enriched with trip or equipment attributes, date columns and, optionally, employee attributes.

    ``period`` is a predicate on ``annee``, ``mois``, ``keymonth`` or ``date_paris``. If omitted, all facts are included.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @property
    @abstractmethod
    def lookups(self) -> Lookups:
        """The lookup tables used to compute emissions."""

    @abstractmethod
    def personnel(self) -> DataFrame:
        """Return the staff dimension."""

    @abstractmethod
    def facts(self, feed: Feed, period: Column | None = None) -> DataFrame:
        """Return a feed's dated facts. Dimension attributes and ``ges`` are null if emissions are unknown."""

    def trips(self, period: Column | None = None) -> DataFrame:
        """Return the trip facts with known emissions, with trip types in French."""
        return with_french_trip_types(
            self.facts(TRIPS, period).filter("ges IS NOT NULL")
        )

    def purchases(self, period: Column | None = None) -> DataFrame:
        """Return the purchase facts with known emissions."""
        return self.facts(PURCHASES, period).filter("ges IS NOT NULL")

    def all_facts(self, period: Column | None = None) -> DataFrame:
        """Union both feeds' facts on their common columns, adding ``feed`` and aliasing the ID to ``record_id``."""
        common_columns = (
            "id_personnel",
            "keydate",
            "keymonth",
            "date_paris",
            "annee",
            "mois",
            "ges",
        )

        def select_feed_facts(feed: Feed) -> DataFrame:
            return self.facts(feed, period).selectExpr(
                f"'{feed.name}' AS feed", f"{feed.id} AS record_id", *common_columns
            )

        return union_all(map_concurrently(self.spark, select_feed_facts, FEEDS))

    def activity(self, period: Column | None = None) -> DataFrame:
        """Return the facts with known emissions from both feeds."""
        return self.all_facts(period).filter("ges IS NOT NULL")

    def with_staff(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the employee's site (``ville``), job and birth date. Unmatched rows are dropped by default."""
        staff_df = self.personnel().select(
            "id_personnel", "ville", "fonction_personnel", "dt_naiss"
        )
        return df.join(broadcast_if_small(staff_df), "id_personnel", how)

    def staff_totals(
        self, facts_df: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        """Count facts and sum ``ges`` by employee and ``keys``, then apply :meth:`with_staff`.

        Aggregating before the join avoids skew from shared booking accounts.
        """
        totals_df = facts_df.groupBy("id_personnel", *keys).agg(
            F.count("*").alias("facts"), F.sum("ges").alias("ges")
        )
        return self.with_staff(totals_df, how)

    def employees(self) -> DataFrame:
        """Return every employee with their totals, which are 0 if they have no activity.

        ``trips`` and ``purchases`` count facts with known emissions; ``trip_facts`` and ``purchase_facts`` count all.
        Facts are aggregated per employee before the join to avoid skew from shared booking accounts.
        """
        trip_filter, purchase_filter = (
            f"FILTER (WHERE feed = '{feed.name}')" for feed in (TRIPS, PURCHASES)
        )
        measures = {
            "trip_facts": f"count(*) {trip_filter}",
            "purchase_facts": f"count(*) {purchase_filter}",
            "trips": f"count(ges) {trip_filter}",
            "purchases": f"count(ges) {purchase_filter}",
            "trip_ges": f"sum(ges) {trip_filter}",
            "equipment_ges": f"sum(ges) {purchase_filter}",
        }
        agg_exprs = (
            F.expr(expression).alias(name) for name, expression in measures.items()
        )
        return (
            self.personnel()
            .select("id_personnel", "ville", "fonction_personnel")
            .join(
                self.all_facts().groupBy("id_personnel").agg(*agg_exprs),
                "id_personnel",
                "left",
            )
            .fillna(0)
            .withColumn("ges", F.col("trip_ges") + F.col("equipment_ges"))
        )


class StoredStar(Star):
    """A star schema read from a stored warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    @property
    def lookups(self) -> Lookups:
        return self._warehouse.lookups()

    def personnel(self) -> DataFrame:
        return self._warehouse.personnel.read()

    def facts(self, feed: Feed, period: Column | None = None) -> DataFrame:
        facts_df = _with_date_columns(self._warehouse.facts[feed].read(), period)
        dimension_df = self._warehouse.dimension[feed].read()
        if period is not None:
            dimension_df = bloom_prefilter(dimension_df, facts_df, [feed.id])
        return join_dimension(facts_df, dimension_df, feed)


class StarSnapshot(StoredStar):
    """A star schema joined once and materialized in scratch storage, so many reports can share one snapshot."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        joined_dfs = map(super().facts, FEEDS)
        self._joined = dict(
            zip(FEEDS, map_concurrently(self.spark, stage, joined_dfs), strict=True)
        )
        self._personnel = super().personnel()
        self._employees = stage(super().employees())

    def personnel(self) -> DataFrame:
        return self._personnel

    def employees(self) -> DataFrame:
        return self._employees

    def facts(self, feed: Feed, period: Column | None = None) -> DataFrame:
        return _with_date_columns(self._joined[feed], period)


class DerivedStar(Star):
    """A star schema derived from the raw tables, equivalent to a strict load of all their records."""

    def __init__(self, tables: RawTables):
        super().__init__(tables.spark)
        self._tables = tables

    @property
    def lookups(self) -> Lookups:
        return self._tables.lookups

    def personnel(self) -> DataFrame:
        return build_staff_dimension(self._tables.staff())

    def facts(self, feed: Feed, period: Column | None = None) -> DataFrame:
        """Derive the facts in three scans of the feed: file validation, dimension rows and fact rows.

        Dimension and fact rows are deduplicated concurrently, each with map-side aggregation. Both are
        staged so that adaptive query execution can split the join if an ID is heavily skewed.
        """
        valid_df = strict_batch(self._tables.records(feed), feed).records
        facts_df, dimension_df = run_concurrently(
            self.spark,
            lambda: stage(
                _with_date_columns(build_fact_rows(valid_df, feed).distinct(), period)
            ),
            lambda: stage(
                build_dimension_rows(
                    compute_emissions(valid_df, feed, self.lookups), feed
                )
            ),
        )
        return join_dimension(facts_df, dimension_df, feed)


# Report input: a Star instance, or the path to a stored warehouse or to the raw tables.
StarSource = Star | str


def open_star(spark: SparkSession, source: StarSource) -> Star:
    """Resolve ``source`` to a :class:`Star`."""
    if isinstance(source, Star):
        return source
    if Warehouse.is_at(spark, source):
        return StoredStar(Warehouse(spark, source))
    return DerivedStar(RawTables(spark, source))
