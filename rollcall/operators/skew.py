"""Skew-resistant joins for data in which one key holds a large share of the rows.

Hot keys are detected from counts the caller already has, or else from a sample. They only affect how
rows are distributed across tasks, so results do not depend on which keys are treated as hot.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import get_shuffle_partitions

# Session config for the number of rows per split of a hot key. If unset, it is derived from the input size.
SPLIT_ROWS_SETTING = "rollcall.skew.pieceRows"
_MIN_PIECE_ROWS = 10_000
_MAX_PIECE_ROWS = 1_000_000

_MIN_SPLITS_PER_HOT_KEY = 4
_SAMPLES_PER_SPLIT = 16
_MAX_SPLITS = 200_000
_COUNTED_SPLIT_ROWS = 250
_MIN_COUNTED_KEYS = 1_000
_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_NUMERIC_ROWS = 4_000_000


class KeyGroups(NamedTuple):
    """``count`` key groups of roughly equal size. Column ``name`` holds each key's zero-based group ``number``."""

    name: str
    number: Column
    count: int


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, for use where rare collisions are harmless."""
    return F.xxhash64(*keys)


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], *values: Column
) -> dict[int, list[list]]:
    """Detect hot keys by sampling, and map each key's hash to one sampled row of ``values`` per split.

    A key is hot if it would fill a task by itself. ``values`` must be integers, and a key's samples are
    evenly spaced in their sort order. The executors downsample, so only one row per split is collected.
    The number of splits is capped; beyond the cap, larger inputs produce larger splits.
    """
    total_rows = df.count()
    rows_per_split = _get_rows_per_split(df.sparkSession, total_rows)
    if total_rows < rows_per_split * _MIN_SPLITS_PER_HOT_KEY:
        return {}
    fraction = min(
        _SAMPLES_PER_SPLIT / max(rows_per_split, total_rows / _MAX_SPLITS), 1.0
    )
    sample_df = df.select(key_hash(keys), F.array(*values).cast("array<long>")).toDF(
        "key", "drawn"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("drawn"))
    sample_df = sample_df.sample(fraction, seed=0).withColumn(
        "ends_piece", row_number % _SAMPLES_PER_SPLIT == 0
    )
    boundaries = defaultdict(list)
    for key, boundary, _ in sample_df.filter("ends_piece").collect():
        boundaries[key].append(boundary)
    return {
        key: sorted(bounds)
        for key, bounds in boundaries.items()
        if len(bounds) >= _MIN_SPLITS_PER_HOT_KEY
    }


def may_be_hot(spark: SparkSession, row_count: int) -> bool:
    """Return whether a key with ``row_count`` rows is large enough to be worth splitting."""
    return row_count > int(spark.conf.get(SPLIT_ROWS_SETTING, None) or _MIN_PIECE_ROWS)


def is_hot(keys: Sequence[str], hot: Iterable[int]) -> Column:
    """Return a predicate for rows whose key hash is in ``hot``. Spark evaluates the IN list as a hash set."""
    columns = ", ".join(f"`{key}`" for key in keys)
    return F.expr(f"xxhash64({columns}) IN ({', '.join(f'{key}L' for key in hot)})")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: dict[int, list[list]] | None = None,
) -> DataFrame:
    """Join facts to a lookup that has few rows per key. ``how`` must be inner or a left join type.

    Fact rows with a hot key, including null, are salted across tasks, and only the lookup rows for
    those keys are replicated. Unless ``hot`` is given, the join keys of ``facts`` are scanned first,
    so it should be materialized or cached.
    """
    if hot is None:
        hot = sample_hot_keys(facts, keys)
    if not hot:
        return facts.join(lookup, list(keys), how)
    facts, lookup = _add_salt(
        facts, lookup, keys, {key: len(samples) for key, samples in hot.items()}
    )
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


def salt_by_counts(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counts: DataFrame,
    rows_per_split: int | None = None,
    total_pieces: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column that splits each hot key's fact rows and replicates its lookup rows per split.

    ``counts`` holds the join keys and their fact row ``count``. A split has at most about ``rows_per_split``
    rows; by default a key gets up to one split per shuffle partition. Only the most frequent keys' hashes
    are collected, enough that any other key has less than a quarter of a task's share of the rows.
    ``total_pieces`` is an approximate cap on those keys' total splits, enforced by making splits larger.
    """
    spark = facts.sparkSession
    if rows_per_split := rows_per_split or int(
        spark.conf.get(SPLIT_ROWS_SETTING, None) or 0
    ):
        splits = F.ceil(F.col("count") / rows_per_split)
    else:
        splits = F.least(
            F.ceil(F.col("count") / _COUNTED_SPLIT_ROWS),
            F.lit(get_shuffle_partitions(spark)),
        )
    max_keys = max(
        _MIN_COUNTED_KEYS, _MIN_SPLITS_PER_HOT_KEY * get_shuffle_partitions(spark)
    )
    top_keys = (
        counts.filter(splits > 1)
        .orderBy(F.desc("count"))
        .select(key_hash(keys), splits, "count")
        .take(max_keys)
    )
    if not top_keys:
        return facts.withColumn("_salt", F.lit(0)), lookup.withColumn("_salt", F.lit(0))
    min_split_rows = (
        sum(count for _, _, count in top_keys) / total_pieces if total_pieces else 1
    )
    splits_by_hash = {
        key: min(requested, math.ceil(count / min_split_rows))
        for key, requested, count in top_keys
    }
    return _add_salt(facts, lookup, keys, splits_by_hash)


def counted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    groups: KeyGroups | None = None,
) -> DataFrame:
    """Join like ``salted_join``, but detect hot keys from exact counts instead of a sample.

    Without ``counts``, they are computed from ``facts``, which should be materialized. With ``groups``,
    the materialized facts also get a group number and are returned clustered and sorted by it, so a
    write partitioned by group needs no second shuffle.
    """
    if counts is None:
        counts = facts.groupBy(*keys).count()
    if groups is not None:
        return _join_in_groups(facts, lookup, keys, how, counts, groups)
    facts, lookup = salt_by_counts(facts, lookup, keys, counts)
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


def join_small_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a narrow lookup, using a broadcast join up to ``max_rows`` rows and a salted join otherwise."""
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return salted_join(facts, lookup, keys)
    return facts.join(F.broadcast(facts.sparkSession.createDataFrame(head)), list(keys))


def collect_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect a narrow DataFrame once and return it as a single partition that can be grouped without a shuffle.

    Above ``max_rows`` rows, the data stays on the executors and is recomputed on each use.
    """
    head = df.limit(max_rows + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema).coalesce(1)
        if head.num_rows <= max_rows
        else df
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = _MAX_BROADCAST_NUMERIC_ROWS
) -> DataFrame:
    """Add a broadcast hint up to ``max_rows`` rows. ``df`` should be cached and have only a few numeric columns."""
    return F.broadcast(df) if df.count() <= max_rows else df


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    max_rows: int = _MAX_BROADCAST_NUMERIC_ROWS,
    wanted_rows: int | None = None,
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, allowing rare false positives from hash collisions.

    Up to ``max_rows`` keys are broadcast as hashes, so a large table is scanned but not shuffled.
    Unless ``wanted_rows`` gives its row count, ``keys_df`` is counted first and should be cached.
    """
    keys = keys_df.columns
    if wanted_rows is None:
        wanted_rows = keys_df.count()
    if wanted_rows > max_rows:
        return salted_join(df, keys_df.distinct(), keys, "left_semi").select(
            *df.columns
        )
    hashes = keys_df.select(key_hash(keys).alias("_hash"))
    return df.join(F.broadcast(hashes), key_hash(keys) == F.col("_hash"), "left_semi")


def _join_in_groups(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    counts: DataFrame,
    groups: KeyGroups,
) -> DataFrame:
    """Join with a range of tasks per key group. A hot key's splits use consecutive tasks, even across groups."""
    spark = facts.sparkSession
    tasks_per_group = math.ceil(
        max(get_shuffle_partitions(spark), facts.rdd.getNumPartitions()) / groups.count
    )
    num_tasks = groups.count * tasks_per_group
    first_task = groups.number * tasks_per_group + F.pmod(
        F.hash(*keys), F.lit(tasks_per_group)
    )
    partition_columns = {
        groups.name: groups.number,
        "_task": ((first_task + F.col("_salt")) % num_tasks).cast("int"),
    }

    # A plain comparison can be pushed down, so the scan of stored counts skips pages without a hot key.
    rows_per_split = int(
        spark.conf.get(SPLIT_ROWS_SETTING, None) or _COUNTED_SPLIT_ROWS
    )
    hot_counts = counts.filter(F.col("count") > rows_per_split)
    # Each split may become an output file, so allow only a few per task.
    sides = salt_by_counts(
        facts,
        lookup,
        keys,
        hot_counts,
        total_pieces=_MIN_SPLITS_PER_HOT_KEY * num_tasks,
    )
    facts, lookup = (
        side.withColumns(partition_columns).repartitionById(num_tasks, "_task")
        for side in sides
    )
    return facts.join(
        lookup.hint("merge"), [groups.name, *keys, "_salt", "_task"], how
    ).drop("_salt", "_task")


def _add_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    splits_by_hash: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides. Split counts are rounded up to powers of two, so each key needs only a few set lookups."""
    hot = defaultdict(list)
    for key, count in splits_by_hash.items():
        hot[1 << (count - 1).bit_length()].append(key)
    splits = F.coalesce(
        *[F.when(is_hot(keys, hashes), count) for count, hashes in hot.items()],
        F.lit(1),
    )
    salt = F.when(splits > 1, F.pmod(F.hash(*facts.columns), splits)).otherwise(0)
    return facts.withColumn("_salt", salt), lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), splits - 1))
    )


def _get_rows_per_split(spark: SparkSession, total_rows: int) -> int:
    if configured_rows := spark.conf.get(SPLIT_ROWS_SETTING, None):
        return int(configured_rows)
    rows_per_task = total_rows // get_shuffle_partitions(spark)
    return min(
        max(rows_per_task // _MIN_SPLITS_PER_HOT_KEY, _MIN_PIECE_ROWS), _MAX_PIECE_ROWS
    )
