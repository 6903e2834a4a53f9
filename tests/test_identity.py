"""Tests comparing connected components and near-duplicate detection with brute-force implementations."""

import random
from itertools import combinations, product

import pyarrow as pa
import pytest

from rollcall.operators.components import connected_components
from rollcall.operators.identity import find_linked_clusters, find_near_duplicates
from rollcall.operators.skew import SPLIT_ROWS_SETTING
from rollcall.sources.tables import DETAIL
from tests.building import make_df
from tests.comparing import assert_rows


def compute_reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return list(labels.items())


def levenshtein_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        levenshtein_distance(a[1:], b) + 1,
        levenshtein_distance(a, b[1:]) + 1,
        levenshtein_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("piece_rows", [50, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, piece_rows
):
    settings({SPLIT_ROWS_SETTING: piece_rows})
    rng = random.Random(3)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(10_000), 600)]
    chain_edges = list(zip(nodes[:199], nodes[1:200]))
    star_edges = [(leaf, nodes[200]) for leaf in nodes[201:400]]
    random_edges = [tuple(rng.sample(nodes[400:], 2)) for _ in range(120)]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    assert_rows(connected_components(edges_df), compute_reference_components(edges))


def test_equal_values_in_different_columns_do_not_link_records(spark):
    rows = [
        {"id": "1", "email": "7", "login_username": "", "phone": 0},
        {"id": "2", "email": " ", "login_username": "7", "phone": 0},
        {"id": "3", "email": " ", "login_username": "", "phone": 7},
    ]
    assert_rows(
        find_linked_clusters(make_df(spark, DETAIL, rows)),
        [(row["id"], row["id"], 1) for row in rows],
    )


@pytest.mark.parametrize("tile_persons", [2, 500])
def test_near_duplicates_are_all_pairs_within_one_edit(spark, as_if_huge, tile_persons):
    surnames = [
        "".join(letters)
        for length in range(4)
        for letters in product("aé😀", repeat=length)
    ] + ["aa"] * 6
    blocking_fields = {
        "location_country": "A",
        "location_city": "X",
        "name_first": "Al",
        "dob_age": 30,
    }
    people = [
        {
            "id": f"{n:03}",
            "email": f"{n}@x.example",
            "name_last": name,
            **blocking_fields,
        }
        for n, name in enumerate(surnames)
    ]
    null_field_rows = [
        people[5] | {"id": f"x{column}", "email": column, column: None}
        for column in [*blocking_fields, "name_last"]
    ]
    duplicate_email_rows = [people[5] | {"id": "999", "email": " 5@X.example"}]
    assert_rows(
        find_near_duplicates(
            make_df(spark, DETAIL, people + null_field_rows + duplicate_email_rows),
            tile_persons,
        ),
        [
            (a["id"], b["id"], distance)
            for a, b in combinations(people, 2)
            if (distance := levenshtein_distance(a["name_last"], b["name_last"])) <= 1
        ],
    )
