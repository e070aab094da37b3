"""Replace previously loaded office files with their re-sent versions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently, run_concurrently
from carbontally.feeds import FEEDS, FILE_KEY, Feed
from carbontally.functions.calendar import month_key
from carbontally.jobs.load import Loader
from carbontally.operators.batch import strict_batch
from carbontally.operators.dimensions import (
    date_rows,
    build_dimension_rows,
    build_fact_rows,
)
from carbontally.operators.facts import join_dimension
from carbontally.operators.joins import semi_join_batch, union_all, anti_join
from carbontally.sources.inbox import Delivery
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import stage
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse


def resent_lines_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that holds the current records of each replaced file."""
    return warehouse.monthly_table(f"{feed.name}_resent", feed.raw_schema)


def _overlay_resent_files(records: DataFrame, resent_records: DataFrame) -> DataFrame:
    """Return ``records`` with each file in ``resent_records`` replacing its previous version."""
    return anti_join(records, resent_records, FILE_KEY).unionByName(
        resent_records, allowMissingColumns=True
    )


def _snapshot_stored_rows(
    warehouse: Warehouse, feed: Feed, ids: DataFrame
) -> list[DataFrame]:
    """Return staged copies of the stored fact and dimension rows for the given ids."""
    tables = (warehouse.facts[feed], warehouse.dimension[feed])
    return map_concurrently(
        warehouse.spark,
        lambda table: stage(semi_join_batch(table.read(), ids, [feed.id])),
        tables,
    )


def _diff_snapshots(feed: Feed, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    state = F.struct(
        F.col("ges").isNull().alias("unpriced"),
        F.array(*feed.details).alias("details"),
        "ges",
    )
    old_df, new_df = (
        df.select(*feed.fact_key, state.alias(name))
        for df, name in ((before_df, "old"), (after_df, "new"))
    )
    change_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
        WHEN old.unpriced != new.unpriced OR old.details != new.details THEN 'revised' END AS change"""
    key_exprs = (
        f"'{feed.name}' AS feed",
        f"{feed.id} AS record_id",
        "id_personnel",
        "keydate",
    )
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*feed.fact_key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .selectExpr(*key_exprs, change_expr, "old.ges AS old_ges", "new.ges AS new_ges")
        .filter("change IS NOT NULL")
    )


def replace_resent_files(
    delivery: Delivery,
    warehouse: Warehouse,
    read_archive: Callable[[Feed], DataFrame],
    lookups: Lookups | None = None,
) -> DataFrame:
    """Update the warehouse to match a strict load in which the re-sent files had been the originals.

    ``read_archive(feed)`` returns all records as originally delivered. A file counts as re-sent if it passes
    validation and the archive contains its site and day. A rejected file is logged and its previous version is kept.
    Only ids present in the old or new version are recomputed, using every file that contains them, so an id's
    dimension row may end up coming from a different file.

    Returns each fact that was 'added', 'removed', or 'revised' by a change to its dimension row, with its
    ``old_ges`` and ``new_ges``. Reapplying the same files is idempotent and completes an interrupted run.
    """
    lookups = lookups or warehouse.lookups()

    def replace_feed_files(feed: Feed) -> DataFrame:
        incoming_batch = strict_batch(delivery.parsed(feed), feed)
        resent_table = resent_lines_table(warehouse, feed)
        Loader(warehouse).log_files(incoming_batch)
        current_records = _overlay_resent_files(
            read_archive(feed), resent_table.read().drop("keymonth")
        )
        old_records = stage(
            semi_join_batch(current_records, incoming_batch.records, FILE_KEY).select(
                feed.id, *FILE_KEY
            )
        )
        new_records = stage(
            semi_join_batch(incoming_batch.records, old_records, FILE_KEY).select(
                *feed.fields, *FILE_KEY
            )
        )
        affected_ids = stage(
            old_records.select(feed.id)
            .union(new_records.select(feed.id))
            .dropna()
            .distinct()
        )

        # A record is used only if its whole file is valid, so validate every file that contains an affected id.
        updated_records = _overlay_resent_files(current_records, new_records)
        affected_files = stage(
            semi_join_batch(updated_records, affected_ids, [feed.id])
            .select(*FILE_KEY)
            .distinct()
        )
        batch = strict_batch(
            stage(semi_join_batch(updated_records, affected_files, FILE_KEY)),
            feed,
            lookups,
        )
        (old_facts, old_dimension_rows), new_facts, new_dimension_rows = (
            run_concurrently(
                warehouse.spark,
                lambda: _snapshot_stored_rows(warehouse, feed, affected_ids),
                lambda: stage(
                    build_fact_rows(
                        semi_join_batch(batch.records, affected_ids, [feed.id]), feed
                    ).distinct()
                ),
                lambda: stage(
                    build_dimension_rows(
                        semi_join_batch(batch.priced, affected_ids, [feed.id]), feed
                    )
                ),
            )
        )
        warehouse.dates.append_new(
            date_rows(new_records.selectExpr("file_date AS date_paris"))
        )
        if not _have_same_rows(new_dimension_rows, old_dimension_rows):
            warehouse.dimension[feed].upsert(
                new_dimension_rows, [feed.id], withdrawn=old_dimension_rows
            )
        if not _have_same_rows(new_facts, old_facts):
            warehouse.facts[feed].upsert(new_facts, [feed.id], withdrawn=old_facts)
        resent_table.upsert(
            new_records.withColumn("keymonth", month_key(F.col("file_date"))), FILE_KEY
        )
        after_df = join_dimension(
            *_snapshot_stored_rows(warehouse, feed, affected_ids), feed
        )
        return _diff_snapshots(
            feed, join_dimension(old_facts, old_dimension_rows, feed), after_df
        )

    return union_all(map_concurrently(warehouse.spark, replace_feed_files, FEEDS))


def _have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows. Neither may contain duplicates."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*left_df.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
