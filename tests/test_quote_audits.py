"""Tests for data quality checks on raw quotes and closes, using small hand-verifiable inputs."""

from tests.builders import Quote, closes, day, quotes, collect_sorted_rows, table
from troygram import schemas
from troygram.operators.closes import filter_valid_quotes
from troygram.quality.quotes import (
    batch_report,
    close_revisions,
    prices_as_of_fetch,
    series_coverage,
)
from troygram.quality.spikes import consensus_outliers, flag_jumps, local_median_spikes


def test_level_shift_is_flagged_as_jump_but_not_spike(spark):
    series = closes(spark, {"AU": [100, 100, 900, 101, 100, 100, 150, 151, 151, 151]})
    assert collect_sorted_rows(flag_jumps(series).where("is_jump"), "close_usd") == [
        (101,),
        (150,),
        (900,),
    ]
    spikes = local_median_spikes(series, reach=2).where("is_spike")
    assert collect_sorted_rows(spikes, "close_usd", "repaired_close") == [(900, 100)]


def test_consensus_outliers_require_enough_series(spark):
    series = {"A": [100, 200, 100], "B": [101, 201, 900], "STALE": [102, 102]}
    assert collect_sorted_rows(consensus_outliers(closes(spark, series))) == [
        ("STALE", "2024-01-02", 102, 200, 3)
    ]


def test_close_revisions_add_version_when_latest_quote_changes_price(spark):
    arrivals = [(10, 5), (11, 5), (12, 6), (11, 7), (12, 5)]
    ticks = [
        Quote(f"2024-01-02 {hour}:00:00", close, landed=f"2024-01-1{i}")
        for i, (hour, close) in enumerate(arrivals)
    ]
    versions = close_revisions(
        filter_valid_quotes(quotes(spark, ticks), day("2024-01-31"))
    )
    assert collect_sorted_rows(
        versions, "version_no", "seq", "close_usd", "valid_to"
    ) == [
        (1, 1, 5, "2024-01-12 00:00:00"),
        (2, 3, 6, "2024-01-14 00:00:00"),
        (3, 5, 5, None),
    ]


def test_prices_as_of_fetch_respect_ingestion_and_event_time(spark):
    ticks = [
        Quote("2024-01-03", 1),
        Quote("2024-01-02", 2, landed="2024-01-04"),
        Quote("2024-01-09", 3, landed="2024-01-04"),
        Quote("2024-01-03", 4, landed="2024-01-06"),
    ]
    fetches = [(day_no, "AU", f"2024-01-0{day_no}") for day_no in (2, 5, 6, 9)]
    requests = table(
        spark, "download_id int, symbol string, fetched_at timestamp_ntz", fetches
    )
    result = prices_as_of_fetch(requests, quotes(spark, ticks))
    assert collect_sorted_rows(result, "download_id", "known_close") == [
        (2, None),
        (5, 1),
        (6, 4),
        (9, 3),
    ]


def test_batch_report_counts_refetches_per_batch_and_includes_empty_batches(spark):
    refetch = Quote("2024-01-02", 5, seq=2, landed="2024-01-03 00:00:01", batch=2)
    ticks = quotes(
        spark, [Quote("2024-01-02", 5, landed="2024-01-03"), refetch, refetch]
    )
    report = batch_report(
        ticks, table(spark, schemas.LOAD_BATCHES, [(3, "2024-01-04")])
    )
    assert collect_sorted_rows(
        report, "batch_id", "n_rows", "n_replays", "n_late", "n_refetched"
    ) == [
        (1, 1, 0, 0, 0),
        (2, 2, 1, 1, 1),
        (3, 0, 0, 0, 0),
    ]


def test_coverage_counts_priced_days_and_includes_unquoted_and_unlisted_series(spark):
    ticks = [
        ("1999-12-30", 1),
        ("2000-01-03", 1),
        ("2000-01-03", 2),
        ("2000-01-04", None),
    ]
    instruments = table(spark, schemas.INSTRUMENTS, [("IDLE",)])
    assert collect_sorted_rows(
        series_coverage(quotes(spark, ticks), instruments, day("2000-01-10"))
    ) == [
        ("AU", False, "1999-12-30", "2000-01-03", "2000-01-01", 7, 4, 2),
        ("IDLE", True, None, None, None, None, 0, 0),
    ]
