"""Tests for cleaning, merging and auditing stored price history sheets."""

import pytest

from tests.builders import (
    closes,
    day,
    make_history_df,
    collect_sorted_rows,
    make_sheets_df,
)
from troygram.operators import history as histories
from troygram.quality.gaps import skipped_day_bias
from troygram.quality.history import (
    find_conflicting_days,
    find_nonpositive_rows,
    quality_report,
    reconcile,
    filter_positive_prices,
)
from troygram.quality.karats import find_karat_mismatches, suggest_karat_repairs
from troygram.settings import PRICE_COLUMNS

AS_OF = day("2024-01-10")


@pytest.fixture
def dirty(spark):
    # The invalid values are synthetic test data.
    rows = [
        ("2024-01-02", "240", "220", "210", "180"),
        ("2024-01-02", "264", "220", "210", None),
        ("2024-02-30", "240", "220", "210", "180"),
        ("2024-01-03", "n/a", None, "NaN", "x"),
        ("2024-01-03", "240.129", "n/a", None, None, "typed by hand"),
        ("2024-01-05", "-1", "0", "210", "180"),
        ("2024-01-10", "240", "220", "210", "180"),
        ("2024-01-11", "240", "220", "210", "180"),
    ]
    return make_sheets_df(spark, rows)


def test_load_history_keeps_first_row_per_day_even_without_prices(dirty):
    assert collect_sorted_rows(histories.load_history(dirty), "row_id") == [
        (1,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]


def test_clean_daily_drops_invalid_rows_before_deduplicating_and_preserves_prices(
    dirty,
):
    assert collect_sorted_rows(
        histories.clean_daily(dirty, AS_OF), "row_id", "sar_24k", "sar_22k", "note"
    ) == [
        (1, 240, 220, None),
        (5, 240.129, None, "typed by hand"),
        (6, -1, 0, None),
        (7, 240, 220, None),
    ]


def test_clean_daily_is_idempotent(dirty):
    cleaned_df = histories.clean_daily(dirty, AS_OF)
    price_exprs = [f"string({column}) AS {column}" for column in PRICE_COLUMNS]
    saved_df = cleaned_df.selectExpr(
        "row_id", "symbol", "string(price_date) AS date_text", *price_exprs, "note"
    )
    assert collect_sorted_rows(
        histories.clean_daily(saved_df, AS_OF)
    ) == collect_sorted_rows(cleaned_df)


def test_dedupe_by_date_supports_keep_last(dirty):
    deduped_df = histories.dedupe_by_date(
        histories.parse_valid_rows(dirty, AS_OF), "row_id", keep="last"
    )
    assert collect_sorted_rows(deduped_df, "row_id", "sar_18k")[0] == (2, None)


def test_quality_report_accounts_for_every_row(dirty):
    assert quality_report(dirty, AS_OF).first().asDict() == {
        "symbol": "AU",
        "n_rows": 8,
        "n_bad_date": 1,
        "n_priceless": 1,
        "n_future": 1,
        "n_duplicate": 1,
        "n_kept": 4,
        "n_nonpositive": 1,
        "n_partial": 1,
    }


def test_conflicts_include_only_valid_rows_with_different_prices(dirty):
    assert collect_sorted_rows(
        find_conflicting_days(histories.parse_valid_rows(dirty, AS_OF))
    ) == [("AU", "2024-01-02", 2, 1, 2, "sar_24k,sar_18k", 24)]


def test_positive_price_check_allows_nulls(dirty):
    cleaned_df = histories.clean_daily(dirty, AS_OF)
    assert collect_sorted_rows(filter_positive_prices(cleaned_df), "row_id") == [
        (1,),
        (5,),
        (7,),
    ]
    assert collect_sorted_rows(
        find_nonpositive_rows(cleaned_df), "row_id", "failed_columns"
    ) == [(6, "sar_24k,sar_22k")]


@pytest.mark.parametrize(("prefer", "prices"), [("stored", (None, 1)), ("new", (2, 2))])
def test_merge_increment_keeps_entire_row_from_preferred_side(spark, prefer, prices):
    stored_df = make_history_df(spark, [("2024-01-01", None, 1)])
    new_df = make_history_df(spark, [("2024-01-01", 2, 2), ("2024-01-02", 3, 3)])
    merged_df = histories.merge_increment(
        stored_df, new_df.select(new_df.columns[::-1]), prefer
    )
    assert collect_sorted_rows(
        merged_df, "price_date", "origin", "sar_24k", "sar_22k"
    ) == [
        ("2024-01-01", prefer, *prices),
        ("2024-01-02", "new", 3, 3),
    ]


def test_repair_history_forward_fills_each_price_column_independently(spark):
    history_df = make_history_df(
        spark, [("2024-01-07", 1, None), ("2024-01-09", None, 2)]
    )
    repaired_df = histories.repair_history(history_df, AS_OF)
    assert collect_sorted_rows(
        repaired_df, "price_date", "sar_24k", "sar_22k", "is_added"
    ) == [
        ("2024-01-07", 1, None, False),
        ("2024-01-08", 1, None, True),
        ("2024-01-09", 1, 2, False),
        ("2024-01-10", 1, 2, True),
    ]


def test_missing_weekend_biases_mean_away_from_friday_price(spark):
    history_df = make_history_df(spark, [("2024-01-05", 100), ("2024-01-08", 200)])
    assert collect_sorted_rows(skipped_day_bias(history_df)) == [
        ("AU", "2024-01-31", 2, 2, 150, 125, 25)
    ]


def test_karat_mismatches_exclude_rounding_differences(spark):
    history_df = make_history_df(spark, [("2024-01-01", 242.22, 222.03, 211.94, 181.7)])
    assert collect_sorted_rows(
        find_karat_mismatches(history_df), "karat", "stored_price"
    ) == [(18, 181.7)]


def test_karat_repairs_use_consensus_of_other_karats(spark):
    valid = ("2024-01-01", 240, 220, 210, 180)
    tenfold = ("2024-01-02", 2400, 220, 210, 180)
    swapped = ("2024-01-03", 180, 220, 210, 240)
    partial = ("2024-01-04", 240, 220, None, 0)
    no_consensus = ("2024-01-05", 240, 220, 420, 360)
    all_invalid = ("2024-01-06", -240, 0, None, None)
    repairs_df = suggest_karat_repairs(
        make_history_df(
            spark, [valid, tenfold, swapped, partial, no_consensus, all_invalid]
        )
    )
    assert collect_sorted_rows(repairs_df.drop("symbol")) == [
        ("2024-01-02", 24, 2400, 240, 22),
        ("2024-01-03", 18, 240, 180, 22),
        ("2024-01-03", 24, 180, 240, 22),
        ("2024-01-04", 18, 0, 180, 24),
        ("2024-01-04", 21, None, 210, 24),
    ]


def test_reconcile_covers_history_date_range(spark):
    history_df = make_history_df(
        spark, [("2024-01-01", 240), ("2024-01-02", 240), ("2024-01-04", 300)]
    )
    result_df = reconcile(
        history_df, closes(spark, {"AU": [None, 2000, None, None, 2100], "OTHER": [1]})
    )
    assert collect_sorted_rows(result_df.drop("symbol")) == [
        ("2024-01-01", 240, None, "stored_only"),
        ("2024-01-02", 240, 241.13, "agrees"),
        ("2024-01-03", None, 241.13, "rebuilt_only"),
        ("2024-01-04", 300, 241.13, "differs"),
    ]
