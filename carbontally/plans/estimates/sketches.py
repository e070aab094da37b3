"""Approximate queries based on bounded-size sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.domain import REPORT_YEAR
from carbontally.feeds import TRIPS
from carbontally.functions.calendar import is_in_period, period_label
from carbontally.operators.geography import ROUTE_COLUMNS
from carbontally.operators.joins import broadcast_if_small
from carbontally.operators.ranking import with_rank
from carbontally.operators.skew import build_hot_key_predicate
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.scratch import stage
from carbontally.sources.warehouse import Warehouse
from carbontally.star import StarSource, open_star

# 2^15 registers: at most 32 kB per sketch, and a standard error of 0.6%.
_SKETCH_PRECISION = 15


def approx_active_travellers(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct travellers per site and month. Rows with a null site or month are subtotals.

    One HyperLogLog sketch is stored per site and month, and all estimates are derived from those sketches.
    """
    sketches = (
        RawTables(spark, tables_dir)
        .records(TRIPS)
        .filter("id_personnel IS NOT NULL")
        .groupBy(
            "site",
            F.year("file_date").alias("annee"),
            F.month("file_date").alias("mois"),
        )
        # Hash the id first, because the sketch ignores empty strings.
        .agg(
            F.hll_sketch_agg(F.xxhash64("id_personnel"), _SKETCH_PRECISION).alias(
                "sketch"
            )
        )
        .withColumn("periode", period_label())
    )
    warehouse = Warehouse.at_or_scratch(spark, warehouse_dir)
    stored_sketches = warehouse.table(
        "traveller_sketches", "site string, periode string, sketch binary"
    ).replace(sketches)
    return stored_sketches.cube("site", "periode").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers")
    )


def approx_trip_quantiles(
    spark: SparkSession, source: StarSource, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 tonnes per trip by site and mode, with a relative rank error of ``1 / accuracy``."""
    star = open_star(spark, source)
    return (
        star.with_staff(star.trips())
        .groupBy("ville", "transport")
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx("ges", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "ville", "transport", "trips", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_frequent_routes(
    spark: SparkSession, tables_dir: str, share: float = 0.005
) -> DataFrame:
    """Return the routes that account for at least ``share`` of all trips.

    A fixed-size hash histogram filters out nearly all infrequent routes before the shuffle.
    The remaining candidates are then counted exactly.
    """
    trips = RawTables(spark, tables_dir).records(TRIPS).select(*ROUTE_COLUMNS).dropna()
    candidates = trips.filter(
        build_hot_key_predicate(trips, list(ROUTE_COLUMNS), share)
    )
    counts = candidates.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("trips"))
    return counts.filter(F.col("trips") / trips.agg(F.count("*")).scalar() >= share)


def audit_sample(
    spark: SparkSession,
    source: StarSource,
    year: int = REPORT_YEAR,
    size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of ``size`` trips per site and mode, weighted to represent the year's total.

    Trips are ordered by a seeded hash of their key, so the sample is deterministic for a given seed
    regardless of row order or partitioning.
    """
    star = open_star(spark, source)
    strata_columns = ["ville", "transport"]
    trips = star.with_staff(star.trips(is_in_period(year))).select(
        *TRIPS.fact_key, *strata_columns, "ges"
    )
    sort_keys = [F.xxhash64(F.lit(seed), *TRIPS.fact_key), *TRIPS.fact_key]
    if size <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Up to this threshold, Spark applies the per-stratum limit in each task before the shuffle.
        trips = stage(trips)
        group_sizes = stage(
            trips.groupBy(*strata_columns).agg(F.count("*").alias("group_size"))
        )
        ranked = trips.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*strata_columns).orderBy(*sort_keys)
            ),
        )
        sampled = ranked.filter(F.col("rank") <= size).join(
            broadcast_if_small(group_sizes), strata_columns
        )
    else:
        sampled = with_rank(trips, strata_columns, sort_keys).filter(
            F.col("rank") <= size
        )
    return sampled.select(
        *trips.columns,
        (F.col("group_size") / F.least("group_size", F.lit(size))).alias("weight")
    )
