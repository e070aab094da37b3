"""Audits of office file deliveries: missing, rejected and duplicate data, and load reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.domain import OFFICE_SITES
from carbontally.feeds import FEEDS, FILE_KEY, TRIPS, Feed
from carbontally.functions.calendar import period_label
from carbontally.functions.labels import (
    switch_on_label,
    job_title,
    known_mode,
    trip_type,
)
from carbontally.operators.extract import (
    compute_file_verdicts,
    from_office,
    with_validation_status,
)
from carbontally.operators.joins import union_all
from carbontally.operators.pricing import compute_emissions
from carbontally.outcomes import NO_ID, OK, OTHER_DAY, REJECTED, UNKNOWN_SITE, UNPRICED
from carbontally.sources.raw_tables import RawTables
from carbontally.star import StarSource, open_star


def discarded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the office files rejected by a strict load, with the rejection reason and line counts."""
    tables = RawTables(spark, tables_dir)
    verdicts = union_all(
        compute_file_verdicts(tables.records(feed), feed) for feed in FEEDS
    )
    return verdicts.filter(F.col("verdict") == REJECTED).select(
        "feed", *FILE_KEY, "reason", "data_lines", "bad_lines"
    )


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile all delivered rows, totalling rows and tonnes by strict load outcome (kept or the drop reason)."""
    tables = RawTables(spark, tables_dir)

    def classify_rows(feed: Feed) -> DataFrame:
        outcome = (
            F.when(~from_office(), UNKNOWN_SITE)
            .when(F.col("status") != OK, "bad_time")
            .when(F.col("date_paris") != F.col("file_date"), OTHER_DAY)
            .when(F.col(feed.id).isNull(), NO_ID)
            .when(F.col("ges").isNull(), UNPRICED)
            .otherwise("kept")
        )
        records = with_validation_status(
            compute_emissions(tables.records(feed), feed, tables.lookups), feed
        )
        return records.select(
            F.lit(feed.name).alias("feed"), *FILE_KEY, outcome.alias("outcome"), "ges"
        )

    # One invalid timestamp rejects the whole file. The window runs over a few subtotals per file, not its raw rows.
    is_file_rejected = F.bool_or(F.col("outcome") == "bad_time").over(
        Window.partitionBy("feed", *FILE_KEY)
    )
    outcome = F.when(
        is_file_rejected & (F.col("outcome") != "bad_time"), "file_discarded"
    ).otherwise(F.col("outcome"))
    return (
        union_all(map(classify_rows, FEEDS))
        .groupBy("feed", *FILE_KEY, "outcome")
        .agg(F.count("*").alias("row_count"), F.sum("ges").alias("ges"))
        .withColumn("outcome", outcome)
        .groupBy("feed", "site", "outcome")
        .agg(F.sum("row_count").alias("row_count"), F.expr("nvl(sum(ges), 0) AS ges"))
    )


def warehouse_integrity_audit(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count the facts that reports silently drop or double-count, per feed and month."""
    star = open_star(spark, source)
    checks = {
        "unpriced": "ges IS NULL",
        "zero_priced": "ges = 0",
        "no_employee": "id_personnel IS NULL",
        "unknown_employee": "id_personnel IS NOT NULL AND ville IS NULL",
    }
    return (
        star.with_staff(star.all_facts(), "left")
        .groupBy("feed", "record_id", "annee", "mois")
        .agg(
            F.count("*").alias("facts"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            ),
        )
        .selectExpr(
            "*",
            "if(sum(facts) OVER (PARTITION BY feed, record_id) > 1, facts, 0) AS shared_id",
        )
        .groupBy("feed", "annee", "mois")
        .agg(*(F.sum(name).alias(name) for name in ("facts", *checks, "shared_id")))
        .select("feed", period_label().alias("periode"), "facts", *checks, "shared_id")
    )


def conflicting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ids delivered with conflicting attribute values. An insert-only load keeps only one version of each."""
    tables = RawTables(spark, tables_dir)

    def find_conflicts(feed: Feed) -> DataFrame:
        records = tables.records(feed).filter(f"{feed.id} IS NOT NULL")
        return (
            records.groupBy(feed.id, *feed.details)
            .agg(
                F.count("*").alias("copies"),
                F.min("file_date").alias("since"),
                F.max("file_date").alias("until"),
            )
            .groupBy(F.col(feed.id).alias("record_id"))
            .agg(
                F.count("*").alias("versions"),
                F.sum("copies").alias("row_count"),
                F.min("since").alias("first_file_date"),
                F.max("until").alias("last_file_date"),
            )
            .filter("versions >= 2")
            .selectExpr(f"'{feed.name}' AS feed", "*")
        )

    return union_all(map(find_conflicts, FEEDS))


def find_delivery_gaps(records: DataFrame) -> DataFrame:
    """Find each office's date ranges with no file, between the feed's earliest and latest file dates."""
    files = records.select(*FILE_KEY).distinct()
    # Add a sentinel date per office just outside each end of the range to detect leading and trailing gaps.
    sentinels = (
        records.selectExpr(
            "array(date_sub(min(file_date), 1), date_add(max(file_date), 1)) AS ends"
        )
        .withColumn("site", F.explode(F.lit(list(OFFICE_SITES))))
        .selectExpr("site", "explode(ends) AS file_date")
    )
    return (
        files.filter(from_office())
        .unionByName(sentinels)
        .selectExpr(
            "*",
            "lag(file_date) OVER (PARTITION BY site ORDER BY file_date) AS previous",
        )
        .selectExpr(
            "site",
            "date_add(previous, 1) AS first_day",
            "date_sub(file_date, 1) AS last_day",
            "datediff(file_date, previous) - 1 AS days",
        )
        .filter("days > 0")
    )


def feed_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date ranges with missing files per feed and office. Loads skip these dates silently."""
    tables = RawTables(spark, tables_dir)
    return union_all(
        find_delivery_gaps(tables.records(feed)).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed in FEEDS
    )


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each site's raw job titles, trip types and transport modes, and map them to canonical labels."""
    tables = RawTables(spark, tables_dir)
    job_labels = tables.staff().selectExpr(
        "site", "'job' AS field", "fonction_personnel AS raw_label"
    )
    trip_labels = tables.records(TRIPS).selectExpr(
        "site",
        "stack(2, 'trip_type', type_mission, 'mode', transport) AS (field, raw_label)",
    )
    label = F.col("raw_label")
    canonical = switch_on_label(
        F.col("field"),
        {
            "job": job_title(label),
            "trip_type": trip_type(label),
            "mode": known_mode(label),
        },
    )
    counts = (
        job_labels.unionByName(trip_labels)
        .groupBy("field", "site", "raw_label")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.select(
        "field", "site", "raw_label", canonical.alias("canonical"), "row_count"
    )
