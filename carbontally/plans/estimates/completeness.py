"""Per-office emissions with missing data imputed, and a backtest of the missing-file estimates."""

import logging
from collections import Counter, defaultdict
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently
from carbontally.domain import OFFICE_SITES, REPORT_YEAR
from carbontally.feeds import FEEDS, PURCHASES, TRIPS, Feed
from carbontally.models import gaps
from carbontally.models.outages import FileGrid, margin_of_error, get_office_headcounts
from carbontally.operators.pricing import compute_emissions
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.scratch import stage

log = logging.getLogger(__name__)

_IMPUTATION_CONFIG = {
    TRIPS: (gaps.trip_kinds, gaps.TRIP_PEER_GROUPS),
    PURCHASES: (gaps.purchase_kinds, gaps.PURCHASE_PEER_GROUPS),
}
_INVENTORY_COMPONENTS = (gaps.MEASURED, *gaps.GAP_TYPES, "missing_file")


def gap_filled_inventory(
    spark: SparkSession,
    tables_dir: str,
    year: int = REPORT_YEAR,
    confidence: float = 0.95,
    until: date | None = None,
) -> DataFrame:
    """Estimate each office's total annual emissions as measured emissions plus an imputed amount per gap type.

    Emissions are attributed to the reporting office, since files go missing per office. Every office with staff
    or files is expected to deliver both feeds from January 1 through year end, or through an earlier ``until`` date.
    ``low_ges`` and ``high_ges`` bound the confidence interval of the estimates; emission factors are treated as exact.
    """
    tables = RawTables(spark, tables_dir)

    def impute_feed(feed: Feed) -> tuple[list, FileGrid]:
        classify_records, peer_groups = _IMPUTATION_CONFIG[feed]
        records = stage(gaps.get_records_for_year(tables.records(feed), feed, year))
        totals = gaps.impute_from_peers(
            stage(classify_records(records, tables.lookups)), peer_groups
        ).collect()
        grid = FileGrid.of(
            compute_emissions(records, feed, tables.lookups),
            date(year, 1, 1),
            until or date(year, 12, 31),
        )
        imputed_tonnes = [
            sum(
                row.ges
                for row in totals
                if row.site == site and row.gap in gaps.GAP_TYPES
            )
            for site in OFFICE_SITES
        ]
        return totals, grid.topped_up(imputed_tonnes)

    headcounts = get_office_headcounts(tables.staff())
    totals_by_site = defaultdict(Counter)
    reporting_offices = set()
    for totals, grid in map_concurrently(spark, impute_feed, FEEDS):
        reporting_offices.update(
            np.flatnonzero(grid.records.any(axis=1) | (headcounts > 0)).tolist()
        )
        for row in totals:
            totals_by_site[row.site].update(
                {row.gap: row.ges, "variance": row.variance}
            )
        for office_idx, site in enumerate(OFFICE_SITES):
            missing_probs = grid.chances_of_loss(office_idx)
            tonnes, variance = grid.estimate(office_idx, missing_probs, headcounts)
            totals_by_site[site].update(
                {
                    "missing_file": tonnes,
                    "variance": variance,
                    "files": missing_probs.sum(),
                }
            )

    def build_inventory_row(office_idx: int) -> tuple:
        site_totals = totals_by_site[OFFICE_SITES[office_idx]]
        total = sum(site_totals[component] for component in _INVENTORY_COMPONENTS)
        margin = margin_of_error(site_totals["variance"], confidence)
        lower_bound = max(total - margin, min(site_totals[gaps.MEASURED], total))
        metrics = (
            site_totals["files"],
            *(site_totals[component] for component in _INVENTORY_COMPONENTS),
            total,
            lower_bound,
            total + margin,
        )
        per_capita = (
            float(total / headcounts[office_idx]) if headcounts[office_idx] else None
        )
        return OFFICE_SITES[office_idx], year, *map(float, metrics), per_capita

    metric_columns = (
        "missing_files",
        *(f"{component}_ges" for component in _INVENTORY_COMPONENTS),
        "ges",
        "low_ges",
        "high_ges",
        "ges_per_head",
    )
    schema = ", ".join(
        ["site string", "annee int", *(f"{name} double" for name in metric_columns)]
    )
    return spark.createDataFrame(
        sorted(map(build_inventory_row, reporting_offices)), schema
    )


def summarize_backtest(trials: DataFrame) -> DataFrame:
    """Return the relative error and confidence interval coverage per outage type in an :func:`outage_backtest`."""
    return trials.groupBy("outage").agg(
        F.expr("count(*) AS trials"),
        F.expr(
            "try_divide(sum(abs(estimated_ges - true_ges)), sum(true_ges)) AS error"
        ),
        F.expr("avg(int(true_ges BETWEEN low_ges AND high_ges)) AS coverage"),
    )


def outage_backtest(
    spark: SparkSession,
    tables_dir: str,
    year: int = REPORT_YEAR,
    confidence: float = 0.95,
) -> DataFrame:
    """Hold out delivered files, estimate them as :func:`gap_filled_inventory` would, and compare with the actuals.

    Three outages are simulated for each feed and office: all Mondays, December, and the whole year.
    The output of :func:`summarize_backtest` is logged.
    """
    tables = RawTables(spark, tables_dir)
    headcounts = get_office_headcounts(tables.staff())

    def run_trials(feed: Feed) -> list[tuple]:
        grid = FileGrid.of(
            compute_emissions(tables.records(feed), feed, tables.lookups),
            date(year, 1, 1),
            date(year, 12, 31),
        )
        outage_masks = {
            "mondays": grid.weekdays == 0,
            "december": grid.months == 12,
            "year": True,
        }
        trials = []
        for office_idx, site in enumerate(OFFICE_SITES):
            for outage, day_mask in outage_masks.items():
                if (holdout_mask := day_mask & (grid.records[office_idx] > 0)).any():
                    tonnes, variance = grid.withholding(
                        office_idx, holdout_mask
                    ).estimate(office_idx, holdout_mask * 1.0, headcounts)
                    margin = margin_of_error(variance, confidence)
                    actual_tonnes = float(grid.worth[office_idx, holdout_mask].sum())
                    metrics = (
                        actual_tonnes,
                        tonnes,
                        max(tonnes - margin, 0.0),
                        tonnes + margin,
                    )
                    trials.append(
                        (feed.name, site, outage, int(holdout_mask.sum()), *metrics)
                    )
        return trials

    result = spark.createDataFrame(
        [
            trial
            for trials in map_concurrently(spark, run_trials, FEEDS)
            for trial in trials
        ],
        "feed string, site string, outage string, files bigint, "
        "true_ges double, estimated_ges double, low_ges double, high_ges double",
    )
    if log.isEnabledFor(logging.INFO):
        for summary in summarize_backtest(result).collect():
            log.info("Outage backtest: %s", summary.asDict())
    return result
