"""Audit queries that summarise the warehouse contents after a load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.feeds import FEEDS
from carbontally.functions.calendar import date_key, explode_date_range
from carbontally.operators.joins import create_single_row_df, union_all
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse
from carbontally.star import StoredStar


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the fact count, priced fact count and emissions in tonnes per feed, for each day that has facts."""
    return (
        StoredStar(warehouse)
        .all_facts()
        .groupBy("feed", "keydate")
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("count(ges) AS priced_facts"),
            F.expr("nvl(sum(ges), 0) AS ges"),
        )
    )


def compute_daily_totals_between(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Return :func:`compute_daily_totals` for every day in an inclusive range, zero-filling days without data."""
    days = create_single_row_df(warehouse.spark, {}).select(
        explode_date_range(first_day, last_day).alias("day")
    )
    feed_name = F.explode(F.lit([feed.name for feed in FEEDS]))
    date_spine = days.select(
        feed_name.alias("feed"), date_key(F.col("day")).alias("keydate")
    )
    return date_spine.join(
        compute_daily_totals(warehouse), ["feed", "keydate"], "left"
    ).fillna(0)


def count_table_keys(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and emissions in tonnes for each of the five loaded tables.

    More rows than distinct keys indicates double counting.
    """

    def compute_table_stats(table: Table, *key_columns: str) -> DataFrame:
        return table.read().selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT struct({', '.join(key_columns)})) AS distinct_keys",
            f"{'nvl(sum(ges), 0)' if 'ges' in table.columns else 'double(NULL)'} AS ges",
        )

    dimension_stats = [
        compute_table_stats(warehouse.dimension[feed], feed.id) for feed in FEEDS
    ]
    fact_stats = [
        compute_table_stats(warehouse.facts[feed], *feed.fact_key) for feed in FEEDS
    ]
    return union_all(
        [compute_table_stats(warehouse.dates, "keydate"), *dimension_stats, *fact_stats]
    )
