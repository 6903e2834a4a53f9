"""Skew-tolerant deduplication to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Unlike a ranking window, this pre-aggregates hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(non_key_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
