"""Tests for daily closes, calendar gap filling and period averages."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    Quote,
    closes,
    day,
    make_history_df,
    quotes,
    collect_sorted_rows,
    table,
)
from troygram import schemas
from troygram.operators import calendar
from troygram.operators.closes import (
    closes_with_counts,
    first_valid_date,
    filter_valid_quotes,
)
from troygram.operators.market_days import align_to_market_days
from troygram.operators.periods import monthly_averages, yearly_averages


def test_close_uses_latest_valid_quote_and_prefers_revisions(spark):
    revision = Quote("2024-01-02 16:00:00", 2002.0, seq=2)
    ticks = [
        Quote("2024-01-02 16:00:00", 2001.0),
        revision,
        Quote("2024-01-02 09:00:00", 1990.0),
        Quote("2024-01-02 17:00:00", math.nan),
        Quote("2024-01-03 00:00:00", 2010.0),
        Quote("1999-12-31 23:59:59", 290.0),
        revision,
    ]
    result = closes_with_counts(
        filter_valid_quotes(quotes(spark, ticks), day("2024-01-02"))
    )
    assert collect_sorted_rows(result) == [
        ("AU", "2024-01-02", 2, "2024-01-02 16:00:00", 2002.0, 3)
    ]


def test_forward_fills_from_first_close_to_end_date(spark):
    filled_df = calendar.forward_fill_calendar(
        closes(spark, {"AU": [None, 1, None, 3]}), day("2024-01-05")
    )
    assert collect_sorted_rows(filled_df, "price_date", "close_usd", "close_date") == [
        ("2024-01-02", 1, "2024-01-02"),
        ("2024-01-03", 1, "2024-01-02"),
        ("2024-01-04", 3, "2024-01-04"),
        ("2024-01-05", 3, "2024-01-04"),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.sampled_from("AB"), st.lists(st.none() | st.integers(-2, 2), max_size=9)
    )
)
def test_forward_fill_calendar_matches_date_spine_join_and_fill(spark, series):
    closes_df = closes(spark, series)
    end_date = day("2024-01-10")
    spine_df = calendar.calendar_spine(
        first_valid_date(closes_df).withColumn("last_date", F.lit(end_date))
    )
    expected_df = calendar.forward_fill(
        calendar.align_to_calendar(closes_df, spine_df), ["close_usd"]
    )
    assert collect_sorted_rows(
        calendar.forward_fill_calendar(closes_df, end_date), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_calendar_spine_is_empty_when_end_precedes_start(spark):
    bounds = table(
        spark, "first_date date, last_date date", [("2024-01-03", "2024-01-01")]
    )
    assert calendar.calendar_spine(bounds).isEmpty()


def test_interpolates_gaps_linearly_and_forward_fills_trailing_days(spark):
    closes_df = closes(spark, {"AU": [10, None, None, 40]})
    result = calendar.interpolate_gaps(closes_df, day("2024-01-05"))
    assert [
        row[1:]
        for row in collect_sorted_rows(result, "price_date", "usd_ounce", "fill_kind")
    ] == [
        (10, "observed"),
        (20, "interpolated"),
        (30, "interpolated"),
        (40, "observed"),
        (40, "carried"),
    ]


def test_drops_non_trading_days_before_forward_filling(spark):
    closes_from_sunday = closes(
        spark, {"AU": [1, None, 2, 3, None, 4]}, first="2024-01-07"
    )
    instruments = table(spark, schemas.INSTRUMENTS, [("AU", "Bar", "VNA")])
    holidays = table(spark, schemas.MARKET_HOLIDAYS, [("VNA", "2024-01-10")] * 2)
    result = align_to_market_days(closes_from_sunday, instruments, holidays)
    assert collect_sorted_rows(result, "price_date", "close_usd", "is_filled") == [
        ("2024-01-08", None, True),
        ("2024-01-09", 2, False),
        ("2024-01-11", 2, True),
        ("2024-01-12", 4, False),
    ]


def test_weekend_flag_is_set_only_for_gaps_within_one_weekend(spark):
    history_df = make_history_df(
        spark, [("2024-01-05",), ("2024-01-08",), ("2024-01-12",), ("2024-01-22",)]
    )
    assert collect_sorted_rows(calendar.find_gaps(history_df)) == [
        ("AU", "2024-01-06", "2024-01-07", 2, True),
        ("AU", "2024-01-09", "2024-01-11", 3, False),
        ("AU", "2024-01-13", "2024-01-21", 9, False),
    ]


def test_merges_ranges_that_are_adjacent_or_within_gap_tolerance(spark):
    bounds = [("01", "03"), ("03", "04"), ("06", "08")]
    rows = [("AU", f"2024-01-{start}", f"2024-01-{end}") for start, end in bounds]
    ranges = table(spark, "symbol string, start_date date, end_date date", rows)
    assert collect_sorted_rows(calendar.merge_ranges(ranges, bridge_days=1)) == [
        ("AU", "2024-01-01", "2024-01-04", 3),
        ("AU", "2024-01-06", "2024-01-08", 2),
    ]
    merged_df = calendar.merge_ranges(ranges, bridge_days=2)
    assert collect_sorted_rows(merged_df) == [("AU", "2024-01-01", "2024-01-08", 5)]


def test_sort_keeps_each_series_contiguous_and_ordered_by_date(spark):
    shuffled_df = closes(spark, {"A": range(20), "B": range(20)}).repartition(7)
    rows = [
        (row.symbol, row.close_usd)
        for row in calendar.sort_by_date(shuffled_df).collect()
    ]
    assert sorted([rows[:20], rows[20:]]) == [
        [(symbol, n) for n in range(20)] for symbol in "AB"
    ]


def test_empty_month_has_null_average_and_yearly_average_is_day_weighted(spark):
    history_df = make_history_df(
        spark, [("2024-01-30", 100), ("2024-01-31", 200), ("2024-03-01", 600)]
    )
    assert collect_sorted_rows(
        monthly_averages(history_df), "price_date", "n_days", "sar_24k", "sar_18k"
    ) == [
        ("2024-01-31", 2, 150, None),
        ("2024-02-29", 0, None, None),
        ("2024-03-31", 1, 600, None),
    ]
    assert collect_sorted_rows(
        yearly_averages(history_df), "price_date", "sar_24k"
    ) == [("2024-12-31", 300)]
