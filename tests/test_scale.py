"""Query plan tests for large or skewed tables: same results, with no Python UDFs, cross joins or full-table work."""

import re

import pytest
from pyspark.sql import functions as F

from carbontally.feeds import TRIPS
from carbontally.jobs.load import Loader
from carbontally.operators.batch import strict_batch
from carbontally.plans.intake.records import equipment_emissions, trip_emissions
from carbontally.plans.listing import discover_queries
from carbontally.sources.warehouse import Warehouse
from carbontally.star import open_star
from tests.builders import FLIGHT_TONNES, make_df, trip, write_tables
from tests.comparison import assert_same_rows, work_done

SKEW_SENSITIVE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
}


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return get_final_plan


def test_hot_record_id_triggers_skew_join(
    spark, tmp_path, nothing_is_small, configure, final_plan
):
    configure(SKEW_SENSITIVE_CONF)
    trips = [
        trip(f"T{i}" if i % 3 else "flood", employee=f"E{i}") for i in range(30_000)
    ]
    facts_df = (
        open_star(spark, write_tables(tmp_path, trip_feed=trips))
        .trips()
        .select("id_personnel", "ges")
    )

    assert "skew=true" in final_plan(facts_df)
    assert_same_rows(facts_df, [(f"E{i}", FLIGHT_TONNES) for i in range(30_000)])


def test_shared_account_triggers_skew_join_with_staff(
    spark, awkward_dir, nothing_is_small, configure, final_plan
):
    configure(SKEW_SENSITIVE_CONF)
    skewed_id_expr = "'E' || if(id % 3 = 0, 0, id) AS id_personnel"
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        skewed_id_expr, "rand(0) AS ges"
    )
    totals_df = (
        open_star(spark, awkward_dir)
        .with_staff(facts_df)
        .groupBy("ville")
        .agg(F.sum("ges"))
    )
    assert "skew=true" in final_plan(totals_df)


@pytest.mark.parametrize("query", [trip_emissions, equipment_emissions])
def test_emission_queries_use_only_broadcast_hash_joins(
    spark, awkward_dir, final_plan, query
):
    plan = final_plan(query(spark, awkward_dir))
    assert set(re.findall(r"\w+Join\b|CartesianProduct|\w*Python\w*", plan)) == {
        "BroadcastHashJoin"
    }


@pytest.mark.parametrize(
    "name", ["paris_time_conversion", "route_distances", "dashboard_origin_type_total"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_dir, capsys, name):
    """The JVM does not JIT-compile methods over 8000 bytes, and filter pushdown can inflate generated methods."""
    result_df = discover_queries()[name](spark, awkward_dir)
    result_df.collect()
    result_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_single_month_query_uses_partition_pruning(sample_warehouse, final_plan):
    static_pruning_sql = "SELECT count(*) FROM faits_mission WHERE keymonth = 202407"
    dynamic_pruning_sql = "SELECT count(*) FROM faits_mission JOIN dates USING (keymonth, keydate) WHERE annee = 2024 AND mois = 7"

    assert re.search(
        r"PartitionFilters: \[[^]]*= 202407",
        final_plan(sample_warehouse.sql(static_pruning_sql)),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*dynamicpruningexpression\(keymonth",
        final_plan(sample_warehouse.sql(dynamic_pruning_sql)),
    )


def test_load_shuffle_size_does_not_scale_with_history(
    spark, tmp_path, lookups, nothing_is_small
):
    shuffled_row_counts = []
    for history_size in (2_000, 20_000):
        loader = Loader(Warehouse(spark, tmp_path / str(history_size)))
        existing_trips = [
            trip(f"T{i}", ges=1.0, keydate=20240710, keymonth=202407)
            for i in range(history_size)
        ]
        for table in (loader.warehouse.dimension[TRIPS], loader.warehouse.facts[TRIPS]):
            table.append(make_df(spark, table.schema, existing_trips))
        with work_done(spark) as metrics:
            loader.insert(
                strict_batch(
                    make_df(spark, TRIPS.raw_schema, [trip("T7"), trip("new")]),
                    TRIPS,
                    lookups,
                )
            )
        shuffled_row_counts.append(metrics["rows_shuffled"])
        assert_same_rows(
            loader.report.added_facts(),
            [("trip", "new", "E1", 20240710, FLIGHT_TONNES)],
        )

    assert 0 < shuffled_row_counts[1] <= shuffled_row_counts[0] + 20 < 200
