"""Tests that pruning by series date range keeps all matching rows, even on bucket collisions."""

from tests.builders import closes, collect_sorted_rows
from troygram.operators import spans

EVERY_DAY = {symbol: range(1, 10) for symbol in ("AU", "AG", "PT", None)}
MARKS = {"AU": [None, 2, 3], "AG": [*[None] * 5, 6], None: [None, 2]}


def split_every_day(spark):
    split = spans.make_span_splitter(closes(spark, MARKS), ["symbol"], "price_date")
    candidate_df, pruned_df = split(closes(spark, EVERY_DAY))
    assert collect_sorted_rows(candidate_df.union(pruned_df)) == collect_sorted_rows(
        closes(spark, EVERY_DAY)
    )
    return collect_sorted_rows(candidate_df, "symbol", "close_usd")


def test_series_in_separate_buckets_are_pruned_to_own_range(spark):
    assert split_every_day(spark) == [("AG", 6), ("AU", 2), ("AU", 3)]


def test_series_in_same_bucket_are_pruned_to_combined_range(spark, monkeypatch):
    monkeypatch.setattr(spans, "N_SLOTS", 1)
    expected = [
        (symbol, close) for symbol in ("AG", "AU", "PT") for close in range(2, 7)
    ]
    assert split_every_day(spark) == expected
