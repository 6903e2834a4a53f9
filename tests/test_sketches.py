"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rollcall.plans import audience, live, monitoring
from rollcall.plans.sql import with_shared_ctes
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, with_shared_ctes(sql)))


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_streaming_distinct_user_counts_are_within_tolerance(spark, data_dir):
    exact = query_exact_rows(
        data_dir,
        "SELECT location_country, count(*), count(DISTINCT msg_key) FROM parsed_messages GROUP BY 1",
    )
    estimated = collect_rows(live.approx_distinct_users_stream(spark, data_dir))
    assert len(estimated) == len(exact)
    assert {
        country: (message_count, user_count)
        for country, message_count, user_count in estimated
    } == {
        country: (message_count, approx_count(user_count))
        for country, message_count, user_count in exact
    }


def test_daily_and_weekly_user_counts_are_within_tolerance(spark, data_dir):
    user_keys = {}
    for day, country, key in query_exact_rows(
        data_dir, "SELECT message_date, location_country, msg_key FROM parsed_messages"
    ):
        if key is not None:
            user_keys.setdefault(country, {}).setdefault(day, set()).add(key)
    estimated = collect_rows(audience.rolling_distinct_users(spark, data_dir))
    assert len(estimated) == sum(map(len, user_keys.values()))
    for day, country, day_users, week_users in estimated:
        week_key_sets = [
            keys
            for other_day, keys in user_keys[country].items()
            if 0 <= (day - other_day).days < 7
        ]
        assert (day_users, week_users) == (
            approx_count(len(user_keys[country][day])),
            approx_count(len(set().union(*week_key_sets))),
        )


def test_message_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    sizes_by_day = dict(
        query_exact_rows(
            data_dir,
            "SELECT msg_timestamp::DATE, list_sort(list(octet_length(msg_value))) FROM user_messages "
            "WHERE msg_value IS NOT NULL GROUP BY 1",
        )
    )
    estimated = collect_rows(monitoring.approx_message_size_quantiles(spark, data_dir))
    assert len(estimated) == len(sizes_by_day)
    for day, count, *quantiles, max_size in estimated:
        assert (count, max_size) == (len(sizes_by_day[day]), sizes_by_day[day][-1])
        for probability, size in zip([0.5, 0.9, 0.99], quantiles):
            ranks = range(
                bisect_left(sizes_by_day[day], size) + 1,
                bisect_right(sizes_by_day[day], size) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("adaptive", [True, False])
def test_heavy_hitter_keys_match_exact_counts(spark, data_dir, settings, adaptive):
    settings({"spark.sql.adaptive.enabled": adaptive})
    counts = dict(
        query_exact_rows(
            data_dir,
            "SELECT decode(msg_key), count(msg_key) FROM user_messages GROUP BY 1",
        )
    )
    total = sum(counts.values())
    assert sorted(
        collect_rows(monitoring.heavy_hitter_keys(spark, data_dir))
    ) == sorted((key, count) for key, count in counts.items() if count * 1000 >= total)
