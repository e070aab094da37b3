"""Emissions breakdowns by site, job, employee and equipment model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.domain import REPORT_YEAR
from carbontally.functions.calendar import is_in_period
from carbontally.operators.ranking import build_ranking_order, with_rank
from carbontally.star import StarSource, open_star


def footprint_cube(
    spark: SparkSession, source: StarSource, year: int = REPORT_YEAR
) -> DataFrame:
    """Build a cube of one year's fact count, distinct employees and tonnes over feed, site, job and month.

    ``rolled_up`` is a bitmask of the dimensions rolled up in each row: feed 8, site 4, job 2, month 1.

    Each employee has one site and one job, so distinct counts are additive across those dimensions. Only
    feed and month are rolled up per employee, which expands the rows by a factor of four instead of sixteen.
    """
    star = open_star(spark, source)
    sum_exprs = [F.sum(name).alias(name) for name in ("facts", "employees", "ges")]
    grouping_sets = [
        ["id_personnel", *dims] for dims in (["feed", "mois"], ["feed"], ["mois"], [])
    ]
    per_employee = (
        star.activity()
        .filter(is_in_period(year))
        .groupingSets(grouping_sets, "id_personnel", "feed", "mois")
        .agg(
            F.expr("8 * grouping(feed) + grouping(mois) AS code"),
            F.count("*").alias("facts"),
            F.lit(1).alias("employees"),
            F.sum("ges").alias("ges"),
        )
    )
    base_keys = ["code", "feed", "mois"]
    grouping_sets = [
        [*base_keys, *dims]
        for dims in (
            ["ville", "fonction_personnel"],
            ["ville"],
            ["fonction_personnel"],
            [],
        )
    ]
    return (
        star.with_staff(per_employee)
        .groupBy(*grouping_sets[0])
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(
                "code + 4 * grouping(ville) + 2 * grouping(fonction_personnel) AS rolled_up"
            ),
            *sum_exprs
        )
        .select(
            "rolled_up",
            "feed",
            "ville",
            "fonction_personnel",
            "mois",
            "facts",
            "employees",
            "ges",
        )
    )


def per_capita_footprint(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean and exact median emissions per employee for each site and job."""
    group_keys = ["ville", "fonction_personnel"]
    employees = (
        open_star(spark, source)
        .employees()
        .select(*group_keys, "ges", "id_personnel", "trips", "purchases")
    )
    # Many employees have equal totals, so add the id as a tiebreaker to avoid partition skew.
    return (
        with_rank(employees, group_keys, ["ges", "id_personnel"])
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS headcount"),
            F.expr("count_if(trips + purchases > 0) AS active"),
            F.expr("sum(ges) AS ges"),
            F.expr("avg(ges) AS ges_per_head"),
            F.expr(
                "avg(ges) FILTER (WHERE abs(2 * rank - group_size - 1) <= 1) AS median_ges"
            ),
        )
    )


def emitter_deciles(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each employee decile's share of total emissions, with the highest emitters in decile 1."""
    employees = open_star(spark, source).employees().select("id_personnel", "ges")
    deciles = (
        with_rank(employees, [], [F.desc("ges"), "id_personnel"])
        .groupBy(F.expr("int((rank - 1) * 10 DIV group_size + 1) AS decile"))
        .agg(
            F.expr("count(*) AS employees"),
            F.expr("sum(ges) AS ges"),
            F.expr("max(ges) AS highest_ges"),
        )
    )
    return deciles.selectExpr(
        "*",
        "try_divide(ges, sum(ges) OVER ()) AS share",
        "try_divide(sum(ges) OVER (ORDER BY decile), sum(ges) OVER ()) AS cumulative_share",
    )


def top_models_per_type(
    spark: SparkSession, source: StarSource, top_n: int = 3
) -> DataFrame:
    """Return the highest-emitting models per site and equipment type, comparing totals to the nearest gram."""
    star = open_star(spark, source)
    rank_window = Window.partitionBy("ville", "type_materiel").orderBy(
        *build_ranking_order("ges", "modele", decimals=6)
    )
    return (
        star.staff_totals(star.purchases(), "type_materiel", "modele")
        .groupBy("ville", "type_materiel", "modele")
        .agg(F.sum("facts").alias("purchases"), F.sum("ges").alias("ges"))
        .select(
            "ville",
            "type_materiel",
            F.row_number().over(rank_window).alias("place"),
            "modele",
            "purchases",
            "ges",
        )
        .filter(F.col("place") <= top_n)
    )
