"""Approximate aggregations using fixed-size sketches that are built in parallel and then merged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_date
from rollcall.operators.summary import with_country_and_age

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8 percent.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# Frequent-items error is at most 2.7 / counters of all rows; a factor of six keeps it under half the threshold.
_COUNTERS_PER_SHARE = 6
_MERGE_TASKS = 256


def build_key_sketch() -> Column:
    """Build an HLL sketch of a group's non-null keys, hashed first because the sketch skips empty binary values."""
    return F.hll_sketch_agg(
        F.when(F.col("msg_key").isNotNull(), F.xxhash64("msg_key")), _REGISTER_BITS
    )


def estimate_distinct_users(messages: DataFrame) -> DataFrame:
    """Return the exact message count and approximate distinct user count per country. Supports streaming."""
    return (
        with_country_and_age(messages)
        .groupBy("country")
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_estimate(build_key_sketch()).alias("approx_users"),
        )
    )


def build_daily_user_sketches(messages: DataFrame) -> DataFrame:
    """Build one HLL sketch of distinct users per day and country."""
    return (
        with_country_and_age(messages.filter(F.col("msg_key").isNotNull()))
        .groupBy(utc_date("msg_timestamp").alias("message_date"), "country")
        .agg(build_key_sketch().alias("users"))
    )


def estimate_rolling_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling distinct users using only the output of ``build_daily_user_sketches``."""
    rolling_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("message_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.select(
        "message_date",
        "country",
        F.hll_sketch_estimate("users").alias("day_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(rolling_window)).alias(
            "week_users"
        ),
    )


def estimate_size_quantiles(messages: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum of message value sizes in bytes, per day."""
    size = F.length("msg_value")
    quantiles = F.percentile_approx(size, [0.5, 0.9, 0.99], _RANK_ACCURACY)
    return (
        messages.filter(F.col("msg_value").isNotNull())
        .groupBy(utc_date("msg_timestamp").alias("message_date"))
        .agg(
            F.count("*").alias("message_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50_bytes", "p90_bytes", "p99_bytes"])
            ],
            F.max(size).alias("max_bytes"),
        )
    )


def find_heavy_hitters(messages: DataFrame, inverse_threshold: int = 1000) -> DataFrame:
    """Return the keys that account for at least ``1 / inverse_threshold`` of keyed messages, with their counts.

    Frequent-items sketches produce a bounded candidate set that is guaranteed to include every such key.
    Only the candidates are counted, so the full key set is never shuffled and the counts are exact.
    """
    keys = messages.select("msg_key").dropna()
    num_counters = inverse_threshold * _COUNTERS_PER_SHARE
    candidates = (
        keys.groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(xxhash64(msg_key), {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Without a grouping key, a task that has no sketches to combine fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(
            "total",
            F.explode(
                F.expr(f"approx_top_k_estimate(sketch, {num_counters}).item")
            ).alias("item"),
        )
    )
    return (
        keys.join(F.broadcast(candidates), F.xxhash64("msg_key") == F.col("item"))
        .groupBy("msg_key", "total")
        .count()
        .filter(F.col("count") * inverse_threshold >= F.col("total"))
        .select(
            F.col("msg_key").cast("string").alias("user_key"),
            F.col("count").alias("approx_count"),
        )
    )
