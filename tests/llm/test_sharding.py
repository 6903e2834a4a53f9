"""Test shard assignment and the balance and stability of the consistent hashing lookup table."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from rollcall.llm import jobs
from rollcall.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    read_stored_rows,
    with_clashing_columns,
)


def compute_expected_slot(doc_id: int | None) -> int:
    """Compute the lookup table slot by replicating Spark's xxhash64, which uses seed 42 and returns it for null."""
    digest = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return (digest - (digest >> 63 << 64)) % TABLE_SIZE


def test_job_assigns_shards_by_lookup_without_shuffle(spark, any_corpus_dir):
    lookup_table = build_lookup_table(256)
    rows = read_stored_rows(any_corpus_dir, "documents", "doc_id", "text")
    sharded_df = jobs.document_shards(spark, any_corpus_dir)
    assert "Exchange hashpartitioning" not in get_physical_plan(sharded_df)
    assert_rows(
        sharded_df,
        [
            (
                doc_id,
                lookup_table[compute_expected_slot(doc_id)],
                len((text or "").encode()),
            )
            for doc_id, text in rows
        ],
    )


def test_lookup_table_is_filled_round_robin_in_preference_order():
    preferences = []
    for shard in range(5):
        start, stride = divmod(xxhash.xxh3_128_intdigest(str(shard).encode()), 2**64)
        preferences.append(
            [(start + step * (stride % 100 + 1)) % 101 for step in range(101)]
        )
    shard_by_slot = {}
    for i in range(101):
        shard_by_slot[
            next(slot for slot in preferences[i % 5] if slot not in shard_by_slot)
        ] = (i % 5)
    assert build_lookup_table(5, 101) == [shard_by_slot[slot] for slot in range(101)]


def test_slot_counts_are_proportional_to_weights_within_one_slot():
    assert set(Counter(build_lookup_table(100)).values()) == {655, 656}
    assert Counter(build_lookup_table({"large": 3, "small": 1}, 401)) == {
        "large": 301,
        "small": 100,
    }


def test_adding_shard_reassigns_few_slots():
    assert (
        sum(
            old != new
            for old, new in zip(build_lookup_table(100), build_lookup_table(101))
        )
        < 0.025 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size", [(4, 100), (0, 101), (102, 101), ({"a": 0}, 101), (4, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs_df = with_clashing_columns(
        make_corpus_df(spark, make_edge_case_rows())
    ).withColumn("shard", F.lit("replaced"))
    options = {"shards": {"east": 1, "west": 2}, "keys": ["doc_id", "text"]}
    write_shards(docs_df, str(tmp_path / "shards"), **options)
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=east",
        "shard=west",
    }
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df, collect_rows(assign_shards(docs_df, **options)))
    assert_rows(written_df.drop("shard"), collect_rows(docs_df.drop("shard")))
