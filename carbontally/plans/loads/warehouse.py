"""Full warehouse builds from the raw tables, with exports and views of the result."""

from pyspark.sql import DataFrame, SparkSession

from carbontally.concurrency import run_concurrently
from carbontally.feeds import PURCHASES, TRIPS
from carbontally.jobs.exchange import compute_control_totals, export_warehouse
from carbontally.jobs.inventory import compute_daily_totals
from carbontally.jobs.load import load_records
from carbontally.jobs.lookups import import_lookups
from carbontally.jobs.restate import restate_trip_types
from carbontally.jobs.staff import replace_staff
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.scratch import create_scratch_folder
from carbontally.sources.warehouse import Warehouse
from carbontally.star import StarSource, open_star

_DATE_COLUMNS = ("date_paris", "annee", "mois")

QUARTERLY_SITE_ACTIVITY_SQL = """
    WITH activity AS (
        SELECT id_personnel, keydate, ges, TRUE AS is_trip FROM faits_mission JOIN mission USING (id_mission)
        UNION ALL
        SELECT id_personnel, keydate, ges, FALSE FROM faits_materiel JOIN materiel USING (id_materielinfo)
    ),
    per_employee AS (
        SELECT id_personnel, annee, trimestre,
               count_if(is_trip) AS trips, count_if(NOT is_trip) AS purchases, sum(ges) AS ges
        FROM activity JOIN dates USING (keydate)
        GROUP BY id_personnel, annee, trimestre
    )
    SELECT ville, annee, trimestre,
           sum(trips) AS trips, sum(purchases) AS purchases, count(*) AS employees, sum(ges) AS ges
    FROM per_employee JOIN personnel USING (id_personnel)
    GROUP BY ville, annee, trimestre
"""


def build_warehouse(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Load the lookups and all six tables, using strict mode for both feeds, then normalise trip types to French."""
    tables = RawTables(spark, tables_dir)
    warehouse = Warehouse.at_or_scratch(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: load_records(warehouse, tables.records, tables.lookups).checked(),
        lambda: replace_staff(tables.staff(), warehouse),
        lambda: import_lookups(tables.lookups, warehouse),
    )
    restate_trip_types(warehouse)
    return warehouse


def _get_or_build_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return (
        Warehouse(spark, folder)
        if Warehouse.is_at(spark, folder)
        else build_warehouse(spark, folder)
    )


def lossless_backfill(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all records without silently dropping any, and return fact totals per feed and day.

    Late-arriving and midnight-crossing rows are assigned to their event date, and invalid rows are rejected individually.
    """
    tables = RawTables(spark, tables_dir)
    warehouse = Warehouse.at_or_scratch(spark, warehouse_dir)
    load_records(warehouse, tables.records, tables.lookups, lossless=True).checked()
    return compute_daily_totals(warehouse)


def warehouse_csv_export(
    spark: SparkSession, folder: str, export_dir: str | None = None
) -> DataFrame:
    """Export the six tables as delimited text, and return control totals computed by reading the files back."""
    return compute_control_totals(
        export_warehouse(
            _get_or_build_warehouse(spark, folder),
            export_dir or create_scratch_folder(spark, "export"),
        )
    )


def warehouse_sql_views(
    spark: SparkSession, folder: str, statement: str = QUARTERLY_SITE_ACTIVITY_SQL
) -> DataFrame:
    """Run a SQL statement against the six views. The default returns quarterly activity per site."""
    return _get_or_build_warehouse(spark, folder).sql(statement)


def trip_star(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return trip facts that have emissions, joined to the trip and date dimensions and left-joined to staff."""
    star = open_star(spark, source)
    employee_columns = ("ville", "fonction_personnel", "dt_naiss")
    return star.with_staff(star.trips(), "left").select(
        *TRIPS.fact_key, *_DATE_COLUMNS, *TRIPS.details, "ges", *employee_columns
    )


def purchase_star(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return purchase facts that have emissions, joined to the equipment and date dimensions and left-joined to staff."""
    star = open_star(spark, source)
    purchases = star.with_staff(star.purchases(), "left")
    return purchases.select(
        *PURCHASES.fact_key,
        *_DATE_COLUMNS,
        *PURCHASES.details,
        "ges",
        "ville",
        "fonction_personnel"
    )
