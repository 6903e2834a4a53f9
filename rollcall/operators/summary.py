"""Country summary aggregations: message count and mean age per country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.dates import utc_date
from rollcall.operators.records import parse_records
from rollcall.schemas import DECLARED_SUMMARY_SCHEMA, prune_user_schema


def with_country_and_age(messages: DataFrame) -> DataFrame:
    """Add ``country`` and ``age`` columns, parsing only those two fields of the payload."""
    records = parse_records(
        messages,
        prune_user_schema("location.country", "dob.age"),
        keep=messages.columns,
    )
    return records.select(*messages.columns, "location.country", "dob.age")


def summarize(df: DataFrame, *keys: Column | str, age: str = "age") -> DataFrame:
    """Compute row count and mean age per group. Rows with a null age are counted but excluded from the mean."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("user_count"), F.avg(age).alias("avg_age")
    )


def country_summary(messages: DataFrame) -> DataFrame:
    """Summarize messages, not distinct users: duplicates count, and malformed messages fall under a null country."""
    return summarize(with_country_and_age(messages), "country")


def sort_by_count_desc(summary: DataFrame) -> DataFrame:
    """Sort by count descending, breaking ties by country with nulls last."""
    return summary.orderBy(F.desc("user_count"), F.asc_nulls_last("country"))


def with_rank(summary: DataFrame) -> DataFrame:
    """Rank countries in ``sort_by_count_desc`` order. The unpartitioned window holds only one row per country."""
    rank_window = Window.orderBy(F.desc("user_count"), F.asc_nulls_last("country"))
    return summary.select(F.row_number().over(rank_window).alias("country_rank"), "*")


def conform_to_schema(
    df: DataFrame, schema: StructType = DECLARED_SUMMARY_SCHEMA
) -> DataFrame:
    """Convert ``df`` to a declared schema, failing on mismatched columns or incompatible values."""
    if sorted(df.columns) != sorted(schema.names):
        raise ValueError(f"expected the columns {schema.names}, got {df.columns}")
    return df.to(schema)


def to_signed_totals(
    df: DataFrame, sign: Column | int = 1, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Convert each row of ``country`` and ``age`` to a delta on the totals. A sign of -1 retracts the row.

    Totals carry the sum and count of ages because means cannot be merged using the message count,
    which includes messages without an age.
    """
    weight = F.lit(sign).cast("long")
    return df.select(
        *keys,
        weight.alias("user_count"),
        F.when(F.col("age").isNotNull(), weight).otherwise(0).alias("age_count"),
        F.coalesce(F.col("age") * weight, F.lit(0)).alias("age_sum"),
    )


def add_up(totals: DataFrame, keys: Sequence[str] = ("country",)) -> DataFrame:
    """Merge totals into one row per key, dropping keys whose net count is zero."""
    sums = [F.sum(name).alias(name) for name in ("user_count", "age_count", "age_sum")]
    merged = totals.groupBy(*keys).agg(*sums).filter(F.col("user_count") != 0)
    return merged.withColumn("avg_age", F.try_divide("age_sum", "age_count"))


def merge_country_spellings(totals: DataFrame) -> DataFrame:
    """Merge ``add_up`` rows whose countries differ only in case, surrounding spaces or Unicode normalization.

    The most frequent spelling becomes the canonical name. Blank countries are treated as null.
    """
    spelling = F.nullif(F.trim("country"), F.lit(""))
    return (
        totals.groupBy(F.collate(spelling, "UNICODE_CI").alias("same_country"))
        .agg(
            F.min_by(spelling, F.struct(-F.col("user_count"), "country")).alias(
                "country"
            ),
            F.count("*").alias("spelling_count"),
            F.sum("user_count").alias("user_count"),
            F.try_divide(F.sum("age_sum"), F.sum("age_count")).alias("avg_age"),
        )
        .drop("same_country")
    )


def build_daily_summary_history(messages: DataFrame) -> DataFrame:
    """Compute the cumulative summary as of the end of each day in the log, by message timestamp."""
    dated_messages = messages.withColumn("day", utc_date("msg_timestamp"))
    log_days = dated_messages.select(F.col("day").alias("summary_date")).distinct()
    daily_totals = (
        with_country_and_age(dated_messages)
        .groupBy("country", "day")
        .agg(
            F.count("*").alias("added"),
            F.count("age").alias("age_count"),
            F.sum("age").alias("age_sum"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("day")
    running_totals = daily_totals.withColumns(
        {
            "user_count": F.sum("added").over(country_window),
            "avg_age": F.try_divide(
                F.sum("age_sum").over(country_window),
                F.sum("age_count").over(country_window),
            ),
            "unchanged_until": F.date_sub(F.lead("day").over(country_window), 1),
        }
    )
    last_day = F.coalesce(
        "unchanged_until", log_days.agg(F.max("summary_date")).scalar()
    )
    added_count = F.when(
        F.col("summary_date") == F.col("day"), F.col("added")
    ).otherwise(0)
    return (
        running_totals.withColumn("last_day", last_day)
        .withColumn("summary_date", F.explode(F.sequence("day", "last_day")))
        .join(log_days, "summary_date", "left_semi")
        .select(
            "summary_date",
            "country",
            added_count.alias("added_count"),
            "user_count",
            "avg_age",
        )
    )


def summarize_people(messages: DataFrame) -> DataFrame:
    """Compute count and mean age per country by message and by distinct user, using each user's maximum age."""
    per_key = (
        with_country_and_age(messages)
        .groupBy("country", "msg_key")
        .agg(
            F.count("*").alias("messages"),
            F.count("age").alias("age_count"),
            F.sum("age").alias("age_sum"),
            F.max("age").alias("age"),
        )
    )
    return per_key.groupBy("country").agg(
        F.sum("messages").alias("message_count"),
        F.try_divide(F.sum("age_sum"), F.sum("age_count")).alias("message_avg_age"),
        F.count("msg_key").alias("people_count"),
        F.avg(F.when(F.col("msg_key").isNotNull(), F.col("age"))).alias(
            "people_avg_age"
        ),
    )
