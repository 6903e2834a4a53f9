"""Forecast hourly message volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.arrivals import HOURS_PER_DAY, hourly_counts
from rollcall.workspace import materialize

HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Hourly counts are noisy, so each hour-of-day baseline is smoothed over this many hours on either side.
_NEIGHBOUR_HOURS = 2


def forecast(history_df: DataFrame, hours_df: DataFrame) -> DataFrame:
    """Add ``forecast_count`` to rows with an ``hour``, based on the ``hourly_counts`` in ``history_df``.

    The forecast is an hour-of-day baseline multiplied by a day-of-week factor. Both are medians, so
    the forecast is robust to past outages and bursts. If the history is empty, no rows are
    returned.
    """
    seasonal_history_df = history_df.withColumns(_seasons())
    neighbour_hours = F.sequence(
        F.col("hour") - _NEIGHBOUR_HOURS, F.col("hour") + _NEIGHBOUR_HOURS
    )
    baseline_df = (
        history_df.withColumn("hour", F.explode(neighbour_hours))
        .withColumns(_seasons())
        .groupBy("time_of_day")
        .agg(F.median("message_count").alias("usual"))
    )
    weekday_factors_df = (
        seasonal_history_df.join(baseline_df, "time_of_day")
        .groupBy("weekday")
        .agg(F.median(F.try_divide("message_count", "usual")).alias("factor"))
    )
    return (
        hours_df.withColumns(
            {**_seasons(), "level": history_df.agg(F.median("message_count")).scalar()}
        )
        .filter(F.col("level").isNotNull())
        .join(baseline_df, "time_of_day", "left")
        .join(weekday_factors_df, "weekday", "left")
        .withColumn(
            "forecast_count",
            F.coalesce("usual", "level") * F.coalesce("factor", F.lit(1.0)),
        )
        .select(*hours_df.columns, "forecast_count")
    )


def backtest(messages_df: DataFrame, test_hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Return actual and forecast counts for the log's last ``test_hours``, training only on earlier hours."""
    counts_df = materialize(hourly_counts(messages_df), "hourly-counts")
    last_hour = counts_df.agg(F.max("hour")).first()[0]
    is_test = F.col("hour") > F.lit(last_hour) - test_hours
    return forecast(counts_df.filter(~is_test), counts_df.filter(is_test)).select(
        "hour_start", F.col("message_count").alias("actual_count"), "forecast_count"
    )


def _seasons() -> dict[str, Column]:
    return {
        "time_of_day": F.pmod("hour", F.lit(HOURS_PER_DAY)),
        "weekday": F.floor(F.pmod("hour", F.lit(HOURS_PER_WEEK)) / HOURS_PER_DAY),
    }
