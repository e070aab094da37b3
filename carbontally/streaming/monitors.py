"""Streaming jobs that maintain provisional travel totals and budget alerts.

Spark's state store holds a compact deduplication key for each record, and the running daily totals. No
watermark is set, because records and their duplicates can arrive arbitrarily late. Each micro-batch emits
the updated totals of the affected days, so replaying a batch does not change the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbontally.feeds import TRIPS
from carbontally.functions.calendar import month_key
from carbontally.operators.extract import filter_usable_records
from carbontally.operators.geography import ROUTE_COLUMNS
from carbontally.operators.joins import semi_join_batch
from carbontally.operators.pricing import compute_trip_emissions
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import stage
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse
from carbontally.streaming.records import start_batches

_DEDUP_KEYS = (TRIPS.id, "id_personnel", TRIPS.time)


def _aggregate_daily_totals(
    records: DataFrame, lookups: Lookups, *keys: str
) -> DataFrame:
    """Aggregate trip counts and emissions (tonnes) by Paris date and ``keys``, deduplicating records across files."""
    # xxhash64 skips nulls, so hash the null flags too. Collisions only matter between rows with the same _DEDUP_KEYS.
    fingerprint = F.xxhash64("site", *TRIPS.fields, *map(F.isnull, TRIPS.fields)).alias(
        "fingerprint"
    )
    deduplicated_df = (
        filter_usable_records(records, TRIPS)
        .select(
            *_DEDUP_KEYS,
            fingerprint,
            "site",
            "date_paris",
            *ROUTE_COLUMNS,
            "transport",
            "aller_retour"
        )
        .dropDuplicates([*_DEDUP_KEYS, "fingerprint"])
    )
    return (
        compute_trip_emissions(deduplicated_df, lookups)
        .filter("ges IS NOT NULL")
        .groupBy("date_paris", *keys)
        .agg(F.count("*").alias("trips"), F.sum("ges").alias("ges"))
    )


def get_site_totals_table(warehouse: Warehouse) -> Table:
    """Return the table of provisional trip counts and emissions (tonnes) by source office, day and transport mode."""
    schema = "site string, date_paris date, transport string, trips bigint, ges double"
    return warehouse.monthly_table("daily_site_emissions", schema)


def stream_site_totals(
    records: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    lookups: Lookups | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert daily totals from a stream of trip records into the :func:`get_site_totals_table` table."""
    totals_table = get_site_totals_table(warehouse)

    def write_batch(batch_df: DataFrame, _: str) -> None:
        updates_df = stage(
            batch_df.withColumn("keymonth", month_key(F.col("date_paris")))
        )
        totals_table.upsert(updates_df, ["site", "date_paris", "transport"])

    daily_totals_df = _aggregate_daily_totals(
        records, lookups or warehouse.lookups(), "site", "transport"
    )
    return start_batches(
        daily_totals_df, write_batch, progress_dir, every, "update", state_partitions
    )


def get_employee_days_table(warehouse: Warehouse) -> Table:
    """Return the append-only table of trip totals per employee and day. The row with the most trips is the latest."""
    schema = "id_personnel string, annee int, date_paris date, trips bigint, ges double"
    return warehouse.table("daily_employee_travel", schema, partition="annee")


def budget_alerts(warehouse: Warehouse) -> Table:
    """Return the table of current alerts, with one row per employee and year whose travel exceeds the budget."""
    schema = "id_personnel string, annee int, trips bigint, ges double, crossed_on date"
    return warehouse.table("budget_alerts", schema, partition="annee")


def compute_budget_alerts(
    employee_days_df: DataFrame, budget_tonnes: float
) -> DataFrame:
    """Compute alerts from :func:`get_employee_days_table` rows. Window partitions hold at most one year of days."""
    cumulative_emissions = F.sum("ges").over(
        Window.partitionBy("id_personnel", "annee").orderBy("date_paris")
    )
    return (
        employee_days_df.groupBy("id_personnel", "annee", "date_paris")
        .agg(F.max("trips").alias("trips"), F.max_by("ges", "trips").alias("ges"))
        .withColumn(
            "over_on", F.when(cumulative_emissions > budget_tonnes, F.col("date_paris"))
        )
        .groupBy("id_personnel", "annee")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("ges").alias("ges"),
            F.min("over_on").alias("crossed_on"),
        )
        .filter("crossed_on IS NOT NULL")
    )


def stream_budget_alerts(
    records: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    lookups: Lookups | None = None,
    budget_tonnes: float = 10.0,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert alerts into the :func:`budget_alerts` table. A late-arriving trip can move ``crossed_on`` earlier."""
    alerts_table = budget_alerts(warehouse)
    employee_days_table = get_employee_days_table(warehouse)
    alert_keys = ["id_personnel", "annee"]

    def write_batch(batch_df: DataFrame, _: str) -> None:
        updates_df = employee_days_table.append(
            batch_df.withColumn("annee", F.year("date_paris"))
        )
        affected_df = semi_join_batch(
            employee_days_table.read(around=updates_df.select("annee")),
            updates_df,
            alert_keys,
        )
        alerts_table.upsert(
            stage(compute_budget_alerts(affected_df, budget_tonnes)), alert_keys
        )

    daily_totals_df = _aggregate_daily_totals(
        records.filter("id_personnel IS NOT NULL"),
        lookups or warehouse.lookups(),
        "id_personnel",
    )
    return start_batches(
        daily_totals_df, write_batch, progress_dir, every, "update", state_partitions
    )
