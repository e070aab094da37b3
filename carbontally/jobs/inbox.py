"""Validate the files in a drop folder and insert or upsert their records into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.feeds import FEEDS, FILE_KEY, TRIPS, Feed
from carbontally.jobs.load import Loader, load_records
from carbontally.jobs.load_report import LoadReport
from carbontally.operators.batch import strict_batch
from carbontally.operators.dimensions import build_dimension_rows
from carbontally.operators.extract import compute_file_verdicts, with_paris_time
from carbontally.operators.joins import broadcast_if_small, semi_join_batch, union_all
from carbontally.outcomes import EMPTY, OK
from carbontally.sources.inbox import Delivery
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import stage
from carbontally.sources.warehouse import Warehouse


def bad_lines(delivery: Delivery) -> DataFrame:
    """Return the raw text, file path and rejection reason of every invalid line in a delivery."""
    validated_dfs = (
        with_paris_time(delivery.records(feed), F.col(feed.time)) for feed in FEEDS
    )
    lines_df = union_all(
        df.selectExpr("file_path", "line_text", "nvl(defect, status) AS reason")
        for df in validated_dfs
    )
    return lines_df.filter(F.col("reason") != OK)


def quarantine_bad_lines(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Quarantine a delivery's invalid lines for the offices to correct, and return the full quarantine table.

    Duplicate lines are preserved, but rerunning on the same files adds no rows.
    """
    quarantine = warehouse.quarantine
    bad_lines_df = bad_lines(delivery)
    if quarantine.exists():
        bad_lines_df = bad_lines_df.exceptAll(
            semi_join_batch(quarantine.read(), delivery.files, ["file_path"])
        )
    quarantine.append(bad_lines_df)
    return quarantine.read()


def validate_files(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Classify each file as 'empty', 'rejected', 'other_day' or 'accepted' and record the result in the load log."""
    validated_df = union_all(
        compute_file_verdicts(delivery.records(feed), feed) for feed in FEEDS
    )
    empty_file_defaults = {
        "verdict": EMPTY,
        "data_lines": 0,
        "bad_lines": 0,
        "kept_lines": 0,
    }
    verdicts_df = stage(
        delivery.files.join(validated_df, ["feed", *FILE_KEY], "left").fillna(
            empty_file_defaults
        )
    )
    warehouse.load_log.append_new(verdicts_df)
    return verdicts_df.select("file_path", *empty_file_defaults)


def merge_delivery(
    delivery: Delivery, warehouse: Warehouse, lookups: Lookups | None = None
) -> LoadReport:
    """Insert new records from a delivery's accepted files and log rejected files. Existing rows are never updated."""
    return load_records(warehouse, delivery.parsed, lookups)


def apply_corrections(
    delivery: Delivery,
    warehouse: Warehouse,
    lookups: Lookups | None = None,
    feed: Feed = TRIPS,
) -> DataFrame:
    """Upsert each id's latest record with non-null emissions from a delivery into the dimension table.

    Returns the full dimension after the upsert, with an ``outcome`` column of 'inserted', 'updated' or
    'unchanged'. Only month partitions with changes are rewritten.
    """
    dimension = warehouse.dimension[feed]
    batch = strict_batch(delivery.parsed(feed), feed, lookups or warehouse.lookups())
    Loader(warehouse).log_files(batch)
    latest_df = stage(build_dimension_rows(batch.priced, feed, latest=True))

    details_expr = f"array({', '.join(feed.details)})"
    existing_df = semi_join_batch(dimension.read(), latest_df, [feed.id]).selectExpr(
        feed.id, f"{details_expr} AS _stored_details", "keymonth AS _stored_month"
    )
    changes_df = stage(
        latest_df.join(existing_df, feed.id, "left")
        .filter(f"{details_expr} IS DISTINCT FROM _stored_details")
        .selectExpr(
            feed.id,
            *feed.details,
            "ges",
            "file_date",
            "coalesce(_stored_month, keymonth) AS keymonth",
            "nvl2(_stored_month, 'updated', 'inserted') AS outcome",
        )
    )
    dimension.upsert(changes_df, [feed.id])
    outcomes_df = broadcast_if_small(changes_df.select(feed.id, "outcome"))
    return (
        warehouse.view(dimension.name)
        .join(outcomes_df, feed.id, "left")
        .fillna({"outcome": "unchanged"})
    )
