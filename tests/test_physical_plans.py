"""What Spark is asked to do: how often it parses, what it reads and what it shuffles."""

import re
from functools import partial
from itertools import combinations

import pytest

from rollcall.operators import identity, offsets, profiles, records, responses, summary
from rollcall.operators.skew import SPLIT_ROWS_SETTING
from rollcall.plans import audience, learning, monitoring, stores
from rollcall.sinks.folder import FolderTable
from rollcall.sources.logs import FolderLog, stream_folder
from rollcall.sources.tables import DETAIL, MESSAGES, RESPONSES
from rollcall.streaming import routing
from rollcall.streaming.memory import DailyMemory
from rollcall.streaming.runtime import AVAILABLE_NOW_TRIGGER, start
from tests.building import GrowingLog, make_df, message
from tests.comparing import assert_rows


@pytest.fixture
def plan_of(capsys):
    def explained(rows) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explained


@pytest.fixture
def messages(spark, awkward_dir):
    return MESSAGES.read(spark, awkward_dir)


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def count_full_parses(plan: str) -> int:
    """The parses of a whole value as it came. Second readings take only what the first has found doubtful."""
    return len(re.findall(r"cast\(msg_value#\d+ as string\), Some\(", plan))


def get_read_schemas(plan: str) -> set[str]:
    return set(re.findall(r"ReadSchema: struct<(.*)>", plan))


def test_the_summary_reads_values_parses_two_leaves_once_and_shuffles_only_totals(
    messages, plan_of
):
    plan = plan_of(summary.country_summary(messages))
    assert get_read_schemas(plan) == {"msg_value:binary"}
    assert count_full_parses(plan) == 1 and "email" not in plan
    assert [step for step in steps(plan) if step != "Project"][1:4] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert steps(plan).count("Exchange") == 1


@pytest.mark.parametrize("rows_from", [records.detail_rows, records.parse_records])
def test_stored_rows_take_one_parse_and_neither_a_shuffle_nor_python(
    messages, plan_of, rows_from
):
    plan = plan_of(rows_from(messages))
    assert count_full_parses(plan) == 1
    assert set(steps(plan)) == {"Scan", "ColumnarToRow", "Project"}


def test_failed_calls_are_dropped_at_the_scan_and_users_are_never_shuffled(
    spark, awkward_dir, plan_of
):
    plan = plan_of(responses.extract_fetched_users(RESPONSES.read(spark, awkward_dir)))
    assert "LessThan(status,400)" in plan
    assert steps(plan).count("Exchange") == 1
    assert steps(plan).index("Exchange") < steps(plan).index("Generate")


def test_each_task_picks_its_users_latest_events_before_the_shuffle(messages, plan_of):
    plan = plan_of(profiles.latest_events(messages, ["email"]))
    assert "partial_max_by" in plan and "Window" not in steps(plan)


@pytest.mark.parametrize(
    "plan, columns",
    [
        (
            stores.summary_conformed,
            "location:struct<country:string>,dob:struct<age:int>",
        ),
        (
            audience.registrations_monthly,
            "location:struct<country:string>,registered:struct<date:string>",
        ),
        (audience.age_distribution_by_country, "location_country:string,dob_age:int"),
        (monitoring.partition_offset_audit, "msg_partition:bigint,msg_offset:bigint"),
        (monitoring.heavy_hitter_keys, "msg_key:binary"),
    ],
)
def test_reports_read_only_the_leaves_they_use(
    spark, awkward_dir, plan_of, plan, columns
):
    assert get_read_schemas(plan_of(plan(spark, awkward_dir))) == {columns}


def test_a_stream_of_responses_is_deduplicated_once(spark, tmp_path, plan_of):
    plan = plan_of(
        responses.extract_fetched_users(
            stream_folder(spark, tmp_path, RESPONSES.schema)
        )
    )
    assert (
        steps(plan).count("StreamingDeduplicate") == steps(plan).count("Exchange") == 1
    )


def test_the_bounds_of_an_increment_reach_the_scan(messages, plan_of):
    plan = plan_of(offsets.filter_by_offsets(messages, {0: (5, 9), 7: (11, 20)}))
    assert (
        "And(GreaterThanOrEqual(msg_offset,11),LessThan(msg_offset,20))" in plan
        and "Join" not in plan
    )


def test_a_start_position_reaches_the_scan_of_a_stream(
    spark, messages, tmp_path, capsys
):
    messages.write.parquet(str(tmp_path / "log"))
    stream = FolderLog(spark, tmp_path / "log", starting_offsets={0: 5}).stream()
    query = start(
        stream.writeStream.format("noop"),
        tmp_path / "checkpoint",
        AVAILABLE_NOW_TRIGGER,
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"PushedFilters: \[Or\(Or\(LessThan\(msg_partition,0\).*GreaterThanOrEqual",
        plan,
    )


def test_profiles_are_scored_with_one_broadcast_and_no_shuffle(
    spark, awkward_dir, settings, plan_of
):
    settings({"spark.sql.adaptive.enabled": False})
    plan = plan_of(learning.unusual_profile_scores(spark, awkward_dir))
    assert count_full_parses(plan) == steps(plan).count("BroadcastExchange") == 1
    assert "Exchange" not in steps(plan)


def test_messages_cross_the_shuffle_once_to_find_their_commits(
    spark, awkward_dir, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffled = re.findall(
        r"\) Exchange\nInput .*",
        plan_of(monitoring.sink_commit_delay(spark, awkward_dir)),
    )
    (with_messages,) = [columns for columns in shuffled if "msg_timestamp" in columns]
    assert "sink_name" not in with_messages


@pytest.mark.parametrize("piece_rows", [3, 100_000])
def test_near_duplicates_broadcast_neither_name_patterns_nor_persons(
    spark, settings, plan_of, piece_rows
):
    settings({SPLIT_ROWS_SETTING: piece_rows})
    # These people are made up for the test. There are enough namesakes to be salted if pieces are small.
    surnames = {
        f"{n:03}": name for n, name in enumerate(["Berg"] * 70 + ["Borg", "Burg"])
    }
    same = {
        "location_country": "A",
        "location_city": "X",
        "name_first": "Al",
        "dob_age": 30,
    }
    people = [
        {"id": key, "email": f"{key}@x.example", "name_last": name, **same}
        for key, name in surnames.items()
    ]
    pairs = identity.find_near_duplicates(make_df(spark, DETAIL, people))
    assert_rows(
        pairs,
        [(a, b, int(surnames[a] != surnames[b])) for a, b in combinations(surnames, 2)],
    )
    assert {step for step in steps(plan_of(pairs)) if "Join" in step} == {
        "SortMergeJoin"
    }


def test_the_access_export_shuffles_and_sorts_contents_once_and_does_not_count_again(
    spark, awkward_dir, as_if_huge, plan_of, monkeypatch
):
    replace, plans = FolderTable.replace, []

    def explain_and_replace(table, rows):
        plans.append(plan_of(rows))
        return replace(table, rows)

    monkeypatch.setattr(FolderTable, "replace", explain_and_replace)
    stores.subject_access_export(spark, awkward_dir)
    (plan,) = plans
    assert re.findall(r"\) (Exchange|Sort)\nInput .*content#", plan) == [
        "Exchange",
        "Sort",
    ]
    assert "HashAggregate" not in steps(plan) and "BroadcastExchange" not in steps(plan)


def test_one_summary_of_a_batch_serves_both_its_lateness_and_its_new_marks(
    spark, tmp_path, settings, plan_of
):
    settings({"spark.sql.adaptive.enabled": False})

    class Explained(FolderTable):
        def _commit(self, rows, *arguments, **options):
            self.steps = steps(plan_of(rows))
            return super()._commit(rows, *arguments, **options)

    log = GrowingLog(spark, tmp_path)
    log.arrive(message("x", minute=100))
    log.arrive(message("x", minute=0), message("x", minute=200))
    on_time, late, marks = (
        Explained(spark, tmp_path / name) for name in ("on_time", "late", "marks")
    )
    log.catch_up(partial(routing.divert_late, on_time=on_time, late=late, marks=marks))
    assert late.steps.count("Exchange") == 1
    assert {"Scan", "InMemoryTableScan", "Exchange"}.isdisjoint(marks.steps)


def test_dropping_retries_sizes_up_a_batch_once_and_the_first_not_at_all(
    spark, tmp_path, monkeypatch
):
    frames, actions = type(spark.range(0)), []

    def noted(action):
        def run(rows):
            actions.append(action.__name__)
            return action(rows)

        return run

    for name in ("count", "collect"):
        monkeypatch.setattr(frames, name, noted(getattr(frames, name)))
    log = GrowingLog(spark, tmp_path)
    log.arrive(message("x"))
    log.arrive(message("x"), message("x", minute=1500))
    cleaned = FolderTable(spark, tmp_path / "cleaned")
    totals = FolderTable(spark, tmp_path / "totals")
    seen = DailyMemory(spark, tmp_path / "seen")
    log.catch_up(
        partial(routing.drop_retries, cleaned=cleaned, summary=totals, seen=seen)
    )
    assert actions == ["collect"]
    assert_rows(cleaned.read().select("msg_offset"), [(0,), (2,)])
