"""Tests for every named query on edge-case data: results against reference SQL, and query plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.sessions import get_query_plan, settings_changed
from troygram.queries.catalog import named_queries

QUERIES = named_queries()

# These operators compare all row pairs, move all rows to one partition or call Python per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


def check_plan(df):
    plan = get_query_plan(df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    return df


def check_query(spark, data_dir, name):
    query = QUERIES[name]
    result_df = check_plan(query.run(spark, data_dir))
    if query.sql:
        assert_matches_sql(result_df, query.sql, data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir):
    """Check each selected query and the plan of every table it writes; return futures by name.

    The test tables are small enough for the checks to run concurrently.
    """
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            dataframe_cls, "write", property(lambda df: get_writer(check_plan(df)))
        )
        return {
            name: pool.submit(check_query, spark, odd_dir, name)
            for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_scalable_plan_and_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("standardize_history", 0),
        ("validate_downloads", 0),
        ("download_closes", 0),
        ("downloads_to_daily_prices", 0),
        ("clean_history", 1),
        ("tax_scenarios", 1),
        ("convert_quotes_per_gram", 1),
        ("monthly_karat_averages", 2),
        ("top_yoy_leaps", 2),
        ("yoy_growth", 2),
        ("rolling_trend", 2),
        ("period_to_date", 2),
        ("max_drawdown", 2),
        ("price_streaks", 2),
        ("exponential_trend", 2),
    ],
)
def test_query_has_expected_shuffle_count(spark, odd_dir, name, shuffles):
    assert (
        get_query_plan(QUERIES[name].run(spark, odd_dir), "simple").count("Exchange ")
        == shuffles
    )


@pytest.mark.parametrize(
    "name", ["monthly_karat_averages", "yoy_growth", "rolling_trend"]
)
def test_exact_mean_codegen_stays_under_jit_method_size_limit(spark, odd_dir, name):
    with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(QUERIES[name].run(spark, odd_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_quote_scans_push_down_time_filters_and_prune_columns(spark, odd_dir):
    plan = get_query_plan(QUERIES["monthly_karat_averages"].run(spark, odd_dir))
    assert "GreaterThanOrEqual(ts,2000-01-01T00:00)" in plan
    assert "LessThan(ts,2026-01-26T00:00)" in plan
    assert "struct<seq:bigint,symbol:string,ts:timestamp_ntz,close_usd:double>" in plan


def test_download_scans_prune_unused_nested_bar_fields(spark, odd_dir):
    plan = get_query_plan(QUERIES["validate_downloads"].run(spark, odd_dir))
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "close_levels" in read_schema
    assert "open_usd" not in read_schema
