"""Tests that skew handling spreads hot keys across partitions and matches plain join and window results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators.sequences import BLOCK_OFFSETS_SETTING, Sequences
from rollcall.operators.skew import (
    SPLIT_ROWS_SETTING,
    KeyGroups,
    broadcast_if_small,
    collect_if_small,
    counted_join,
    sample_hot_keys,
    join_small_lookup,
    prefilter_by_keys,
    salted_join,
)
from tests.comparing import assert_rows, collect_rows

ROW_COUNT = 6000


@pytest.fixture
def facts(spark, settings):
    """Return a skewed fact table: a third of the rows share one key and timestamp, and a third have a null key."""
    settings(
        {
            SPLIT_ROWS_SETTING: 30,
            BLOCK_OFFSETS_SETTING: 100,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    return spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "timestamp_seconds(IF(id % 3 = 0, 0, hash(id) % 50)) AS instant",
        "id - 3000 AS offset",
        "nullif(hash(id) % 4, 0) AS value",
    )


def get_max_task_rows(df, required_column: str) -> int:
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(required_column)
    )
    return max(partition.rows for partition in partition_counts_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [salted_join, counted_join])
def test_salted_join_matches_plain_join(spark, facts, how, join):
    lookup_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS label")
    assert_rows(
        join(facts, lookup_df, ["key"], how),
        collect_rows(facts.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("join", [salted_join, counted_join])
def test_salted_join_spreads_hot_and_null_keys(spark, facts, join):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS label")
    assert (
        get_max_task_rows(facts.join(lookup_df, "key", "left"), "label") > ROW_COUNT / 3
    )
    assert (
        get_max_task_rows(join(facts, lookup_df, ["key"], "left"), "label")
        < ROW_COUNT / 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_grouped_join_matches_plain_join_and_spreads_hot_and_null_keys(
    spark, facts, how
):
    lookup_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS label")
    groups = KeyGroups("group", F.pmod(F.xxhash64("key"), F.lit(8)), 8)
    joined_df = counted_join(facts, lookup_df, ["key"], how, groups=groups)
    expected = collect_rows(
        facts.join(lookup_df, "key", how).select(groups.number, "*")
    )
    assert_rows(joined_df, expected)
    assert get_max_task_rows(joined_df, "value") < len(expected) / 4


@pytest.mark.parametrize("input_tasks, tasks", [(1, 9), (20, 21)])
def test_key_groups_get_dedicated_partitions_that_scale_with_input(
    spark, input_tasks, tasks
):
    df = spark.range(ROW_COUNT, numPartitions=input_tasks)
    joined_df = counted_join(
        df,
        spark.range(ROW_COUNT),
        ["id"],
        groups=KeyGroups("group", F.col("id") % 3, 3),
    )
    partition_groups_df = joined_df.select(F.spark_partition_id(), "group").distinct()
    assert_rows(
        partition_groups_df,
        [(partition_id, partition_id * 3 // tasks) for partition_id in range(tasks)],
    )


def test_key_groups_stay_colocated_with_many_frequent_keys(spark, settings):
    settings({SPLIT_ROWS_SETTING: 3})
    df = spark.range(ROW_COUNT, numPartitions=1).selectExpr("id % 100 AS id")
    joined_df = counted_join(
        df, spark.range(100), ["id"], groups=KeyGroups("group", F.col("id") % 8, 8)
    )
    assert_rows(
        joined_df.select(F.spark_partition_id(), "group").distinct(),
        [(group, group) for group in range(8)],
    )


def test_uniformly_distributed_keys_are_not_hot(facts):
    assert sample_hot_keys(facts, ["offset"]) == {}


@pytest.mark.parametrize("partitions, hot_keys", [(8, 1), (200, 2)])
def test_key_is_hot_when_it_exceeds_average_partition_size(
    spark, settings, partitions, hot_keys
):
    settings({"spark.sql.shuffle.partitions": partitions})
    df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 18 = 1 THEN -2 ELSE id END AS key"
    )
    assert len(sample_hot_keys(df, ["key"])) == hot_keys


def test_low_frequency_key_is_split_when_it_exceeds_split_size(spark, settings):
    settings({SPLIT_ROWS_SETTING: 20})
    df = spark.range(1_200_000).selectExpr("IF(id % 10000 = 0, -1, id) AS key", "id")
    (split_points,) = sample_hot_keys(df, ["key"], F.col("id")).values()
    assert 5 <= len(split_points) <= 7 and split_points == sorted(split_points)


@pytest.mark.parametrize(
    "max_rows, join", [(500, "BroadcastHashJoin"), (499, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    spark, facts, capsys, max_rows, join
):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS label")
    for joined_df in (
        join_small_lookup(facts, lookup_df, ["key"], max_rows),
        facts.join(broadcast_if_small(lookup_df, max_rows), "key"),
    ):
        joined_df.explain()
        assert join in capsys.readouterr().out
        assert_rows(joined_df, collect_rows(facts.join(lookup_df, "key")))


@pytest.mark.parametrize("max_rows, source", [(500, "LocalTableScan"), (499, "Range")])
def test_dataframe_is_collected_only_within_row_limit(spark, capsys, max_rows, source):
    df = spark.range(500).selectExpr(
        "nullif(id, 7) AS key", "timestamp_micros(id) AS instant"
    )
    result_df = collect_if_small(df, max_rows)
    result_df.explain()
    assert source in capsys.readouterr().out
    assert_rows(result_df, collect_rows(df))


@pytest.mark.parametrize(
    "max_rows, join", [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_prefilter_keys_are_broadcast_only_within_row_limit(
    spark, facts, capsys, max_rows, join
):
    filtered_df = prefilter_by_keys(
        facts, spark.range(100).selectExpr("id DIV 2 AS key"), max_rows
    )
    filtered_df.explain()
    assert join in capsys.readouterr().out
    assert_rows(filtered_df, collect_rows(facts.filter("key < 50")))


@pytest.mark.parametrize(
    "cut, order",
    [(Sequences.sampled, ["instant", "offset"]), (Sequences.in_blocks, ["offset"])],
)
def test_split_sequences_match_window_lag_and_running_aggregates(facts, cut, order):
    sequences = cut(facts, ["key"], order)
    window = Window.partitionBy("key").orderBy(*order)
    lagged_df = sequences.with_previous(facts, "before", F.col("value"))
    assert_rows(
        lagged_df, collect_rows(facts.withColumn("before", F.lag("value").over(window)))
    )
    assert get_max_task_rows(lagged_df, "before") < ROW_COUNT / 4

    for agg_func in (F.sum, F.max):
        preceding_agg = agg_func("value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_df = sequences.with_running(facts, "before", F.col("value"), agg_func)
        assert_rows(running_df, collect_rows(facts.withColumn("before", preceding_agg)))
