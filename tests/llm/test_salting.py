"""Test that salted joins match a plain join and spread hot keys evenly across tasks."""

import math

import pytest
from pyspark.sql import functions as F

from carbontally.llm.salting import SALT_BUCKETS_PER_TASK, salted_join
from tests.comparison import assert_same_rows, work_done

ROWS, TASKS = 30_000, 16


@pytest.fixture
def rows(spark, configure):
    """Return a skewed DataFrame with key 0 on a third of its rows, and disable AQE and automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(TASKS),
        }
    )
    return spark.range(ROWS).selectExpr("nullif(IF(id % 3 = 0, 0, id), 1) AS key", "id")


@pytest.fixture
def facts(spark):
    """Return the right side of the join, with two rows for each key below 1,000."""
    return spark.range(2000).selectExpr("id DIV 2 AS key", "id AS fact")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_plain_join_regardless_of_size_estimates(rows, facts, how):
    expected = rows.join(facts, "key", how).collect()
    for key_sizes_df in (None, facts.select("key", F.lit(ROWS)), facts.limit(0)):
        assert_same_rows(salted_join(rows, facts, "key", how, key_sizes_df), expected)


@pytest.mark.parametrize("known", ["key >= 0", "key > 0"])
def test_hot_key_is_spread_whether_matched_or_unmatched(rows, facts, known):
    facts = facts.filter(f"fact % 2 = 0 AND {known}")
    assert get_max_partition_size(rows.join(facts, "key", "left")) > ROWS / 3
    assert (
        get_max_partition_size(salted_join(rows, facts, "key", "left"))
        < 1.6 * ROWS / TASKS
    )


def test_right_side_is_replicated_only_for_hot_keys(spark, rows, facts):
    joined_df = salted_join(rows, facts, "key", "left")
    with work_done(spark) as metrics:
        joined_df.collect()
    extra_salt_buckets = math.ceil(SALT_BUCKETS_PER_TASK * TASKS / 3) - 1
    assert metrics["rows_shuffled"] == ROWS + facts.count() + 2 * extra_salt_buckets
