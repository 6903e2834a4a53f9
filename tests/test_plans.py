"""Compare every exact plan with its reference SQL on sample, edge-case and empty tables."""

from importlib.resources import files

import pytest

from rollcall.plans.catalog import discover_plans, get_plan_options
from rollcall.plans.sql import load_statement
from tests.comparing import assert_matches_sql

PLANS = discover_plans()

STATEMENTS = {
    name: name
    for name in PLANS
    if files("rollcall.plans.sql").joinpath(f"{name}.sql").is_file()
}
STATEMENTS |= {
    "country_summary_stream": "country_summary",
    "summary_documents_stream": "country_summary",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        PLANS[name](spark, sample_dir), sample_dir, load_statement(STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_edge_cases_with_skew_handling(
    spark, awkward_dir, as_if_huge, settings, name
):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), awkward_dir, load_statement(STATEMENTS[name])
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables_and_writes_to_target(
    spark, empty_dir, tmp_path, name
):
    options = (
        {"target": str(tmp_path)} if "target" in get_plan_options(PLANS[name]) else {}
    )
    result_df = PLANS[name](spark, empty_dir, **options)
    assert any(tmp_path.iterdir()) == bool(options)
    if name in STATEMENTS:
        assert_matches_sql(result_df, empty_dir, load_statement(STATEMENTS[name]))
    else:
        assert result_df.collect() == []
