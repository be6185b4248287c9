"""Tests for vendor responses and data quality audits of vendor deliveries."""

import math

import pytest

from tests.builders import Quote, closes, day, quotes, collect_sorted_rows, table
from troygram import schemas
from troygram.operators.closes import filter_valid_quotes
from troygram.plans.layers import CLEAN_PRICES
from troygram.quality.deliveries import (
    reconcile_sources,
    lateness_profile,
    find_uncovered_ranges,
)
from troygram.quality.gaps import missing_market_days, refetch_requests


def make_responses_df(spark, *responses):
    """Build flat January 2024 responses from (start day, end day, [(day, close), ...]) tuples."""

    def make_row(response_id, start, end, bars):
        bars = bars and [
            {"ts": f"2024-01-{bar_day:02}", "close_usd": close}
            for bar_day, close in bars
        ]
        return (
            response_id,
            "AU",
            f"2024-01-{start:02}",
            f"2024-01-{end:02}",
            "2024-02-01",
            False,
            bars,
        )

    return table(
        spark,
        schemas.DOWNLOADS,
        [make_row(n, *fields) for n, fields in enumerate(responses)],
    )


@pytest.fixture
def one_of_each_status(spark):
    payloads = [
        None,
        [],
        [(2, 1), (32, 1)],
        [(2, 1), (2, 1)],
        [(2, math.nan)],
        [(2, None), (2, 1)],
    ]
    return make_responses_df(spark, *((2, 3, bars) for bars in payloads))


def test_retry_covers_only_its_requested_date_range(spark):
    failed = (1, 10, None)
    rejected = (8, 15, [(32, 1)])
    retry = (3, 6, [(3, 1)])
    assert collect_sorted_rows(
        find_uncovered_ranges(
            make_responses_df(spark, failed, rejected, retry, (20, 22, []))
        )
    ) == [
        ("AU", "2024-01-01", "2024-01-03", 2),
        ("AU", "2024-01-06", "2024-01-15", 9),
    ]


def test_refetch_skips_holidays_and_merges_nearby_gaps(spark):
    closes_df = closes(spark, {"AU": [1, None, 1, None, *[1] * 11, None, None, 1]})
    instruments = table(spark, schemas.INSTRUMENTS, [("AU", "Bar", "VNA")])
    holidays = table(
        spark, schemas.MARKET_HOLIDAYS, [("VNA", "2024-01-16"), ("VNB", "2024-01-02")]
    )
    assert collect_sorted_rows(
        refetch_requests(missing_market_days(closes_df, instruments, holidays))
    ) == [
        ("AU", "2024-01-02", "2024-01-05", 2),
        ("AU", "2024-01-17", "2024-01-18", 1),
    ]


def test_higher_allowed_lateness_drops_fewer_quotes(spark):
    ticks = [
        Quote("2024-01-01", 1, landed=f"2024-01-0{arrival_day} 23:00:00")
        for arrival_day in (1, 1, 2, 9)
    ]
    valid_df = filter_valid_quotes(quotes(spark, ticks), day("2024-01-09"))
    profile = lateness_profile(
        valid_df, table(spark, schemas.INSTRUMENTS, []), [0, 1, 8]
    )
    assert collect_sorted_rows(profile, "wait_days", "lost_share") == [
        (0, 0.5),
        (1, 0.25),
        (8, 0),
    ]


def test_reconciliation_counts_matching_mismatched_and_missing_days(spark):
    secondary_sources = {"backup": closes(spark, {"AU": [100.5, 150, 100]})}
    result = reconcile_sources(
        closes(spark, {"AU": [100, 100, None, 100]}), secondary_sources
    )
    assert collect_sorted_rows(result) == [("backup", "AU", 3, 1, 1, 1, 0.5)]
