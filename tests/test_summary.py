"""Tests for country summary aggregation, sort order, schema conformance and stored totals."""

import pytest
from pyspark.errors import ArithmeticException

from rollcall.operators.summary import (
    to_signed_totals,
    conform_to_schema,
    country_summary,
    sort_by_count_desc,
    with_country_and_age,
    with_rank,
)
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch
from rollcall.sinks.totals import merge_totals
from tests.building import make_messages_df, message, make_user
from tests.comparing import assert_rows, collect_rows


def test_counts_duplicate_and_malformed_messages_but_averages_only_valid_ages(spark):
    values = [
        make_user("A", 30),
        make_user("A", 30),
        make_user("A", 60),
        make_user("A"),
        make_user("a", "41"),
        make_user(None, 50),
        "junk",
        None,
    ]
    summary_df = country_summary(make_messages_df(spark, *map(message, values)))
    assert_rows(summary_df, [("A", 4, 40.0), ("a", 1, None), (None, 3, 50.0)])


def test_ties_are_sorted_by_code_point_with_null_country_last(spark):
    countries = [None, "😀", "Ｚ", "b", "B", "z", "z"]
    summary_df = country_summary(
        make_messages_df(spark, *[message(make_user(country)) for country in countries])
    )
    expected_order = ["z", "B", "b", "Ｚ", "😀", None]
    assert [
        row.country for row in sort_by_count_desc(summary_df).collect()
    ] == expected_order
    assert_rows(
        with_rank(summary_df).select("country_rank", "country"),
        list(enumerate(expected_order, 1)),
    )


def test_conform_reorders_and_downcasts_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT 1.5D AS avg_age, 2147483647L AS user_count, 'A' AS country")
    )
    assert conformed_df.dtypes == [
        ("country", "string"),
        ("user_count", "int"),
        ("avg_age", "double"),
    ]
    assert collect_rows(conformed_df) == [("A", 2147483647, 1.5)]


@pytest.mark.parametrize("ansi", [True, False])
def test_conform_raises_on_count_overflow(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(ArithmeticException):
        conform_to_schema(
            spark.sql(
                "SELECT 'A' AS country, 2147483648L AS user_count, 1.5D AS avg_age"
            )
        ).collect()


def test_conform_rejects_mismatched_columns(spark):
    with pytest.raises(ValueError, match="avg_age"):
        conform_to_schema(spark.sql("SELECT 'A' AS country, 1L AS user_count"))


def test_merge_totals_weights_averages_by_age_count_and_is_idempotent(spark, tmp_path):
    increments = {
        "monday": [
            make_user("a", 10),
            make_user("a", 20),
            make_user("a"),
            make_user("b"),
        ],
        "tuesday": [make_user("a", 60), make_user(None, 5)],
    }
    for batch_name in ("monday", "tuesday", "monday", "tuesday"):
        batch_df = with_country_and_age(
            make_messages_df(spark, *map(message, increments[batch_name]))
        )
        merge_totals(
            FolderTable(spark, tmp_path), to_signed_totals(batch_df), Batch(batch_name)
        )
    totals_df = (
        FolderTable(spark, tmp_path)
        .read()
        .select("country", "user_count", "age_count", "avg_age")
    )
    assert_rows(totals_df, [("a", 4, 3, 30.0), ("b", 1, 0, None), (None, 1, 1, 5.0)])
