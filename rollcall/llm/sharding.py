"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the lookup table's slots, derived from its name. Shards take turns
claiming the first free slot in their permutation. Allocations are therefore balanced to within one slot,
and adding or removing a shard leaves most slots unchanged. Assigning a row takes a single lookup.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Must be prime. Keep it fixed when the shards change, or all rows are remapped. 100 slots per shard are enough.
TABLE_SIZE = 65_537
# The table is broadcast, so its size is bounded.
MAX_TABLE_SIZE = 1 << 22

Shards = int | Mapping[int, float] | Mapping[str, float]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list:
    """Build the slot-to-shard table. ``shards`` is a shard count or a mapping of shard names to weights.

    A shard with twice the weight claims slots twice as often.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime below {MAX_TABLE_SIZE}")
    if not 0 < len(weights) <= size or min(weights.values()) <= 0:
        raise ValueError(
            f"there must be from 1 to {size} shards, with positive weights"
        )

    heap = []
    for name, weight in weights.items():
        start, stride = divmod(xxhash.xxh3_128_intdigest(str(name).encode()), 1 << 64)
        # Any stride visits every slot, because the table size is prime.
        heapq.heappush(
            heap, (1 / weight, name, 1, start % size, stride % (size - 1) + 1)
        )
    table = [None] * size
    for _ in range(size):
        _, name, slot_count, slot, stride = heap[0]
        while table[slot] is not None:
            slot = (slot + stride) % size
        table[slot] = name
        heapq.heapreplace(
            heap, ((slot_count + 1) / weights[name], name, slot_count + 1, slot, stride)
        )
    return table


def assign_shards(
    rows: DataFrame,
    shards: Shards,
    *,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
    column: str = "shard",
) -> DataFrame:
    """Add or replace ``column`` with each row's shard, without a shuffle.

    The shard depends only on ``keys``, so duplicate rows are co-located, as are rows with null keys. Add
    ``text`` to the keys if the ids are skewed. All other columns are passed through regardless of their
    names or contents, and empty input produces empty output.
    """
    lookup_table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    hashed_df = rows.select(
        F.pmod(F.xxhash64(*keys), F.lit(table_size)).alias("slot"),
        F.struct("*").alias("row"),
    )
    sharded_df = hashed_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(lookup_table)), "slot"
    )
    return sharded_df.select(
        F.col("row").withField(f"`{column}`", F.col("shard")).alias("row")
    ).select("row.*")


def write_shards(
    rows: DataFrame,
    folder: str,
    shards: Shards,
    *,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> None:
    """Write a new Parquet dataset partitioned as ``shard=<name>``. Large shards are split across tasks."""
    sharded_df = assign_shards(rows, shards, keys=keys, table_size=table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
