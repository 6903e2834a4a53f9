"""Entity resolution: identify stored rows that belong to the same person."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import normalize_text
from rollcall.operators.components import connected_components
from rollcall.operators.dedup import earliest_by
from rollcall.operators.records import flatten, nested_columns
from rollcall.operators.skew import counted_join, salted_join
from rollcall.schemas import (
    DETAIL_COLUMNS,
    USER_LEAVES,
    to_flat_column_name,
    prune_user_schema,
)
from rollcall.workspace import materialize

# Two records can be near duplicates only if they match on all of these columns.
_BLOCKING_KEYS = ("location_country", "location_city", "name_first", "dob_age")


def deduplicate_by_email(detail: DataFrame, email: Column, *columns: str) -> DataFrame:
    """Keep the row with the smallest id for each non-empty value of ``email``."""
    with_email = detail.select("id", email.alias("email"), *columns).filter(
        F.col("email") != ""
    )
    return earliest_by(with_email, ["email"], ["id"])


def find_linked_clusters(
    detail: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows that share an email, username or phone, directly or transitively.

    Each identifier's hub is the smallest id among the rows that share it, which avoids a pairwise self-join.
    Only rows that connect two hubs contribute graph edges; all others inherit their hub's cluster.
    """
    identifiers = F.array(
        F.concat(F.lit("email:"), normalize_text("email")),
        F.when(
            F.col("login_username") != "",
            F.concat(F.lit("username:"), "login_username"),
        ),
        F.when(F.col("phone") != 0, F.concat(F.lit("phone:"), "phone")),
    )
    row_links = detail.select("id", F.explode(identifiers).alias("link")).filter(
        F.col("link").isNotNull()
    )
    shared_links = (
        row_links.groupBy("link")
        .agg(F.min("id").alias("hub"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    shared_links = materialize(shared_links, "shared-links")
    row_hubs = counted_join(
        row_links, shared_links.drop("count"), ["link"], counts=shared_links
    )
    # Each row has three identifiers, so the collected set holds at most three hubs.
    linked_rows = materialize(
        row_hubs.groupBy("id").agg(F.collect_set("hub").alias("hubs")), "linked-rows"
    )
    linked_rows = linked_rows.withColumn("node", F.array_min("hubs"))

    components = connected_components(
        linked_rows.select(F.col("node").alias("a"), F.explode("hubs").alias("b"))
    )
    members = counted_join(linked_rows.drop("hubs"), components, ["node"], "left")
    members = materialize(
        members.select("id", F.coalesce("component", "node").alias("cluster_id")),
        "members",
    )
    members_with_size = counted_join(
        members, members.groupBy("cluster_id").count(), ["cluster_id"]
    )
    return detail.join(members_with_size, "id", "left").select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
        *extra_columns,
    )


def merge_cluster_profiles(detail: DataFrame) -> DataFrame:
    """Merge each cluster from ``find_linked_clusters`` into one flat profile, excluding the password.

    Each top-level field comes from the most complete row with any value for it, with ties broken by smallest id.
    Structs are selected as a unit, so one row's city is never combined with another row's country.
    """
    paths = [path for path in USER_LEAVES if path != "login.password"]
    completeness_rank = F.struct(
        sum(F.isnull(to_flat_column_name(path)).cast("int") for path in paths), "id"
    )

    def select_best_value(field: str, value: Column) -> Column:
        not_null_checks = [
            F.isnotnull(to_flat_column_name(path))
            for path in paths
            if path.split(".")[0] == field
        ]
        return F.min_by(
            value, F.when(reduce(operator.or_, not_null_checks), F.col("_rank"))
        ).alias(field)

    schema = prune_user_schema(*paths)
    ranked = find_linked_clusters(detail, DETAIL_COLUMNS).withColumn(
        "_rank", completeness_rank
    )
    aggregates = map(select_best_value, schema.names, nested_columns(schema))
    return flatten(ranked.groupBy("cluster_id", "cluster_size").agg(*aggregates))


def find_near_duplicates(detail: DataFrame, tile_size: int = 500) -> DataFrame:
    """Find pairs of people with the same country, city, first name and age, and surnames within edit distance 1.

    Distinct surnames are matched first, using wildcard patterns that only similar names share, and then
    joined back to people. The cost therefore grows with the number of matches, not quadratically with block size.
    Large same-name groups are hashed into tiles of about ``tile_size`` rows to spread their matches across tasks.

    All joins are sort-merge joins, so each task holds only its own partition and can spill to disk. Without
    the hints, Spark would underestimate the inputs from their small compressed files and broadcast them.
    """
    people = (
        deduplicate_by_email(
            detail, normalize_text("email"), *_BLOCKING_KEYS, "name_last"
        )
        .dropna()
        .select("id", F.struct(*_BLOCKING_KEYS).alias("block"), "name_last")
    )
    people = materialize(people, "persons")
    candidate_blocks = (
        people.groupBy("block").count().filter("count > 1").select("block")
    )
    candidates = materialize(
        salted_join(people, candidate_blocks.hint("merge"), ["block"], "left_semi"),
        "crowded-persons",
    )

    surnames = candidates.groupBy("block", "name_last").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled = salted_join(
        candidates, surnames.hint("merge"), ["block", "name_last"]
    ).select("block", "name_last", F.pmod(F.xxhash64("id"), "tiles"), "id")
    pairs = _match_similar_names(surnames).withColumn(
        "tile_a", F.explode(F.sequence(F.lit(0), F.col("tiles_a") - 1))
    )
    pairs = pairs.withColumn(
        "tile_b", F.explode(F.sequence(F.lit(0), F.col("tiles_b") - 1))
    )
    for side in "ab":
        join_keys = ["block", f"name_{side}", f"tile_{side}"]
        pairs = pairs.join(tiled.toDF(*join_keys, side).hint("merge"), join_keys)
    names_differ = F.col("name_a") != F.col("name_b")
    return pairs.filter(names_differ | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        names_differ.cast("int").alias("edit_count"),
    )


def _match_similar_names(names: DataFrame) -> DataFrame:
    """Within each block, pair every name with itself and with later-sorting names at edit distance 1.

    A pattern is a name with one wildcard, which either replaces a character or is inserted.
    Two distinct names share a pattern if and only if they are one edit apart.
    """
    name = F.col("name_last")
    position = F.col("place")
    prefix = F.substr(name, F.lit(1), position)
    pattern_hashes = F.array(
        *[
            F.xxhash64(prefix, F.substr(name, position + skipped + 1), position)
            for skipped in (0, 1)
        ]
    )
    patterns = names.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(name)))
    ).select("block", F.explode(F.array_distinct(pattern_hashes)), name, "tiles")
    left, right = (
        patterns.toDF("block", "pattern", f"name_{side}", f"tiles_{side}")
        for side in "ab"
    )
    # The pattern is the first join key because rows sort faster by a number than by a struct.
    similar_pairs = (
        left.join(right.hint("merge"), ["pattern", "block"])
        .filter(
            (F.col("name_a") < F.col("name_b"))
            & (F.levenshtein("name_a", "name_b", 1) == 1)
        )
        .drop("pattern")
        .distinct()
    )
    return similar_pairs.union(names.select("block", name, "tiles", name, "tiles"))
