"""Publish standard reports and ad hoc SQL results, and run the end-to-end pipeline from source files to reports."""

import re
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carbontally.concurrency import map_concurrently, run_concurrently
from carbontally.jobs.load import backfill
from carbontally.jobs.restate import restate_trip_types
from carbontally.jobs.staff import refresh_staff
from carbontally.operators.joins import union_all
from carbontally.plans.reports import equipment, people, travel
from carbontally.session import SMALL_SPLIT_CONF, with_default_conf
from carbontally.sources.lookups import Lookups
from carbontally.sources.office_files import OfficeTree
from carbontally.sources.scratch import scratch_scope
from carbontally.sources.table import save_result
from carbontally.sources.warehouse import Warehouse
from carbontally.star import Star, StarSnapshot, StarSource

Report = Callable[[SparkSession, StarSource], DataFrame]

# Maps each published report to the column that is summed in the manifest.
PUBLISHED_REPORTS: dict[Report, str] = {
    people.staff_headcounts: "headcount",
    people.top_job: "ges",
    people.top_site: "ges",
    equipment.laptop_count: "laptops",
    equipment.laptop_impact: "ges",
    equipment.desktop_impact: "ges",
    equipment.screen_impact: "ges",
    equipment.monthly_equipment_impact: "ges",
    travel.europe_trip_impact: "ges",
    travel.top_flight_days: "ges",
    travel.intersite_routes: "ges",
    travel.site_conference_impact: "ges",
    travel.top_conference_job: "ges",
    travel.training_mean_age: "mean_age",
    travel.top_destination: "ges",
    travel.top_paris_routes: "ges",
    travel.monthly_site_mode: "ges",
}


def _publish_report(report: Report, star: Star, report_dir: str) -> DataFrame:
    saved_df = save_result(report(star.spark, star), f"{report_dir}/{report.__name__}")
    return saved_df.selectExpr(
        f"'{report.__name__}' AS report",
        "count(*) AS row_count",
        f"double(sum({PUBLISHED_REPORTS[report]})) AS total",
    )


def publish_reports(
    spark: SparkSession, warehouse_dir: str, report_dir: str
) -> DataFrame:
    """Write each standard report to its own table, and return a manifest of the written row counts and totals.

    The large joins are computed once, so all reports also reflect the same warehouse snapshot.
    """
    with scratch_scope(), with_default_conf(spark, SMALL_SPLIT_CONF):
        star = StarSnapshot(Warehouse(spark, warehouse_dir))
        return union_all(
            map_concurrently(
                spark,
                lambda report: _publish_report(report, star, report_dir),
                PUBLISHED_REPORTS,
            )
        )


def publish_query_results(
    spark: SparkSession, warehouse_dir: str, queries: Mapping[str, str], output_dir: str
) -> dict[str, DataFrame]:
    """Run named SQL queries unmodified against the six views, save each result under its name, and read them back."""
    if invalid_names := [
        name for name in queries if not re.fullmatch(r"[^\W_][\w-]*", name)
    ]:
        raise ValueError(f"These names cannot name a table: {invalid_names}")
    Warehouse(spark, warehouse_dir).register_views()
    results = {name: spark.sql(query) for name, query in queries.items()}
    return dict(
        map_concurrently(
            spark,
            lambda name: (name, save_result(results[name], f"{output_dir}/{name}")),
            results,
        )
    )


def run_pipeline(
    spark: SparkSession,
    source: str | OfficeTree,
    warehouse_dir: str,
    report_dir: str,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Refresh staff data, load all files, restate trip types and publish the reports. Returns the manifest."""
    _, load_report = run_concurrently(
        spark,
        lambda: refresh_staff(spark, source, warehouse_dir),
        lambda: backfill(
            spark, date.min, date.max, source, warehouse_dir, lookups
        ).checked(),
    )
    restate_trip_types(load_report.warehouse)
    return publish_reports(spark, warehouse_dir, report_dir)
