"""Skew-resistant lag and running aggregates that avoid sending all of a key's rows to one task.

A long sequence is split into consecutive chunks. Each chunk is aggregated to one value, a prefix scan
over these values gives each chunk's carry-in, and the carry-in is prepended to the chunk as an extra
row. An ordinary window per chunk then gives exactly the same result as one window per key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rollcall.operators.skew import sample_hot_keys, is_hot, key_hash
from rollcall.workspace import materialize

# Session config: the number of consecutive offsets in one chunk of a topic partition.
BLOCK_OFFSETS_SETTING = "rollcall.skew.blockOffsets"
_DEFAULT_BLOCK_OFFSETS = 32_768


@dataclass(frozen=True, eq=False)
class Sequences:
    """A window partitioned by ``keys`` and sorted by ``order``. The order columns must be non-null.

    ``stretch`` is the chunk ID, non-decreasing within a key. ``split`` matches the keys with multiple chunks.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Column | None = None
    split: Column | None = None

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """Split at fixed intervals of the first order column, an offset with few duplicates per key."""
        return cls(
            keys, order, F.floor(F.col(order[0]) / get_block_offsets(df)), F.lit(True)
        )

    @classmethod
    def sampled(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """Split only hot keys, using sampled rows as boundaries so bursts and tied timestamps are split too.

        The order columns must be integers or timestamps. Only key and order columns are read from ``df``.
        """
        sort_columns = [_as_long(df, name) for name in order]
        hot_keys = sample_hot_keys(df, keys, *sort_columns)
        if not hot_keys:
            return cls(keys, order)
        boundaries = sorted(
            [key, *sample] for key, samples in hot_keys.items() for sample in samples
        )
        is_split = is_hot(keys, hot_keys)
        return cls(
            keys,
            order,
            F.when(
                is_split,
                _count_boundaries_up_to(
                    boundaries, F.array(key_hash(keys), *sort_columns)
                ),
            ),
            is_split,
        )

    def computed_once(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize an expensive DataFrame if any key is split, because each scan reads split keys twice."""
        return df if self.stretch is None else materialize(df, label)

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` as ``output_col``, or null for a key's first row."""
        last_value = F.max_by(
            output_col, F.struct(*self.order) if len(self.order) > 1 else self.order[0]
        )
        return self._scan(
            df.withColumn(output_col, value),
            output_col,
            last_value,
            F.lag(output_col).over,
        )

    def with_running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: Callable[[str], Column],
        chunk_aggs: DataFrame | None = None,
    ) -> DataFrame:
        """Add the running sum, minimum or maximum of ``value`` over all preceding rows, or null if there are none.

        Pass ``chunk_aggs``, one row per chunk with its pre-aggregated value, to avoid an extra pass over ``df``.
        """

        def aggregate_preceding(window: WindowSpec) -> Column:
            return agg_func(output_col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if chunk_aggs is not None:
            chunk_aggs = chunk_aggs.select(
                *self.keys, self.stretch.alias("_stretch"), value.alias(output_col)
            )
        return self._scan(
            df.withColumn(output_col, value),
            output_col,
            agg_func(output_col),
            aggregate_preceding,
            chunk_aggs,
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        agg_expr: Column,
        window_func: Callable[[WindowSpec], Column],
        chunk_aggs: DataFrame | None = None,
    ) -> DataFrame:
        key_window = Window.partitionBy(*self.keys)
        if self.stretch is None:
            return df.withColumn(
                output_col, window_func(key_window.orderBy(*self.order))
            )
        df = df.withColumn("_stretch", self.stretch)
        if chunk_aggs is None:
            chunk_aggs = (
                df.filter(self.split)
                .groupBy(*self.keys, "_stretch")
                .agg(agg_expr.alias(output_col))
            )
        carry_in = chunk_aggs.withColumn(
            output_col, window_func(key_window.orderBy("_stretch"))
        )
        # Carry-in rows have null order columns, so they sort first and can be filtered out afterwards.
        return (
            df.unionByName(carry_in, allowMissingColumns=True)
            .withColumn(
                output_col,
                window_func(
                    Window.partitionBy(*self.keys, "_stretch").orderBy(*self.order)
                ),
            )
            .filter(F.col(self.order[0]).isNotNull())
            .drop("_stretch")
        )


def get_block_offsets(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BLOCK_OFFSETS_SETTING, str(_DEFAULT_BLOCK_OFFSETS))
    )


def _as_long(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return F.unix_micros(name) if is_timestamp else F.col(name).cast("long")


def _count_boundaries_up_to(boundaries: list[list[int]], position: Column) -> Column:
    """Count the sorted boundaries at or before ``position`` using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, acc + stride - 1) <= position, acc + stride
        ).otherwise(acc)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
