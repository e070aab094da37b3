"""Sequence analysis of each employee's trips and purchases.

Shared accounts skew the data, with far too many facts to sort in one task. Both queries pre-aggregate
each account to one row per day, so window partition size is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.functions.text import is_blank
from carbontally.sources.scratch import stage
from carbontally.star import StarSource, open_star


def travel_episodes(
    spark: SparkSession, source: StarSource, max_gap_days: int = 3
) -> DataFrame:
    """Sessionize each employee's trips into episodes of two or more that might have been combined."""
    employee_day_keys = ["id_personnel", "date_paris"]
    visits = stage(
        open_star(spark, source)
        .trips()
        .filter("id_personnel IS NOT NULL")
        .groupBy(*employee_day_keys, "ville_destination")
        .agg(F.count("*").alias("trips"), F.sum("ges").alias("ges"))
    )
    employee_window = Window.partitionBy("id_personnel").orderBy("date_paris")
    is_same_episode = (
        F.datediff("date_paris", F.lag("date_paris").over(employee_window))
        <= max_gap_days
    )
    episodes = (
        visits.select(*employee_day_keys)
        .distinct()
        .withColumn(
            "start", F.when(is_same_episode, None).otherwise(F.col("date_paris"))
        )
        .select(
            *employee_day_keys, F.max("start").over(employee_window).alias("first_day")
        )
    )
    return (
        visits.join(episodes, employee_day_keys)
        .groupBy("id_personnel", "first_day")
        .agg(
            F.max("date_paris").alias("last_day"),
            F.sum("trips").alias("trips"),
            F.count_distinct("ville_destination").alias("destinations"),
            F.sum("ges").alias("ges"),
        )
        .filter("trips >= 2")
    )


def equipment_renewals(
    spark: SparkSession, source: StarSource, within_days: int = 180
) -> DataFrame:
    """Summarize renewals per equipment type: repeat purchases by the same employee within ``within_days``.

    Same-day purchases are ordered by id. Their ids are distinct, so all but the first are renewals
    with a zero-day gap, and only the first needs to be compared with the previous purchase date.
    """
    purchases = open_star(spark, source).purchases().filter("id_personnel IS NOT NULL")
    daily_purchases = (
        purchases.filter(~is_blank(F.col("type_materiel")))
        .groupBy("id_personnel", "type_materiel", "date_paris")
        .agg(
            F.count("*").alias("bought"),
            F.sum("ges").alias("ges"),
            F.min(F.struct("id_materielinfo", "ges")).alias("opener"),
            F.max("id_materielinfo").alias("last_id"),
        )
    )
    purchase_window = Window.partitionBy("id_personnel", "type_materiel").orderBy(
        "date_paris"
    )
    gap_days = F.datediff("date_paris", F.lag("date_paris").over(purchase_window))
    first_is_renewal = (gap_days <= within_days) & (
        F.lag("last_id").over(purchase_window) != F.col("opener.id_materielinfo")
    )
    return (
        daily_purchases.withColumn("gap", F.when(first_is_renewal, gap_days))
        .groupBy("type_materiel")
        .agg(
            F.expr("sum(bought) AS purchases"),
            F.expr("sum(nvl2(gap, bought, bought - 1)) AS renewals"),
            F.expr("sum(nvl2(gap, ges, ges - opener.ges)) AS renewal_ges"),
            F.expr("nvl(sum(gap), 0) AS gaps"),
        )
        .selectExpr("* EXCEPT (gaps)", "try_divide(gaps, renewals) AS mean_gap_days")
    )
