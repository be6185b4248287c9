"""Tests for the output and idempotency of the batch jobs that publish tables."""

from pathlib import Path

import pytest

from tests.builders import Quote, day, quotes, collect_sorted_rows, table
from troygram import schemas
from troygram.operators.closes import arrived_by
from troygram.plans import layers
from troygram.plans.corrections import (
    MONTHLY_MEANS,
    merge_closes,
    publish_monthly_means,
    restate_months,
)
from troygram.sources.store import Store

FRIDAY = day("2024-01-26")
SUNDAY = day("2024-01-28")
MONDAY = day("2024-01-29")
NEXT_SUNDAY = day("2024-02-04")

WEEK = [
    ("2024-01-26", 2000.0),
    ("2024-01-29", 2030.0),
    ("2024-01-30", None),
    ("2024-01-31", 2050.0),
    ("2024-02-02", 2040.0),
]


def list_paths(root):
    return set(Path(root).rglob("*"))


def test_extend_clean_overwrites_only_trailing_forward_filled_days(
    spark, root, either_join
):
    quotes_df = quotes(
        spark,
        [
            Quote("2024-01-24", 1980),
            Quote("2024-01-26", 2000),
            Quote("2024-01-25", 1990, landed="2024-01-30"),
            Quote("2024-01-28", 2020, landed="2024-01-30"),
        ],
    )
    layers.extend_clean(quotes_df.where(arrived_by(MONDAY)), root, MONDAY)
    clean_df = layers.extend_clean(quotes_df, root, day("2024-01-30"))
    closes = [
        close for _, close in collect_sorted_rows(clean_df, "price_date", "usd_ounce")
    ]
    assert closes == [1980, 1980, 2000, 2000, 2020, 2020, 2020]

    paths_before = list_paths(root)
    layers.extend_clean(quotes_df, root, day("2024-01-30"))
    assert list_paths(root) == paths_before


def test_incremental_runs_match_full_rebuild_without_late_quotes(spark, root, tmp_path):
    quotes_df = quotes(spark, [("2023-12-29", 1990, "EXPIRED"), *WEEK])
    for run_date in (day("2023-12-30"), SUNDAY, NEXT_SUNDAY):
        clean_df = layers.extend_clean(quotes_df, root, run_date)
    rebuilt_df = layers.rebuild_clean(quotes_df, str(tmp_path / "anew"), NEXT_SUNDAY)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(rebuilt_df)
    with pytest.raises(ValueError, match="already reach"):
        layers.extend_clean(quotes_df, root, SUNDAY)


def test_rebuild_overwrites_clean_layer_and_preserves_raw_layer(spark, root):
    quotes_df = quotes(
        spark, [("2024-01-26 10:00:00", 2000), ("2024-01-26 16:00:00", -1)]
    )
    raw_df = layers.ingest_raw(quotes_df, root)
    layers.rebuild_clean(raw_df, root, SUNDAY)
    assert collect_sorted_rows(
        layers.rebuild_clean(raw_df, root, FRIDAY), "usd_ounce"
    ) == [(2000,)]
    assert Store(spark, root).read(layers.CLEAN_PRICES).count() == 1
    assert collect_sorted_rows(
        Store(spark, root).read(layers.RAW_QUOTES)
    ) == collect_sorted_rows(quotes_df)


def test_reingested_batch_overwrites_only_its_own_partition(spark, root):
    duplicates = [Quote("2024-01-01", 1, seq=1)] * 2
    layers.ingest_raw(
        quotes(spark, [*duplicates, Quote("2024-01-02", 2, batch=2)]), root
    )
    first_batch_folders = Store(spark, root).folders(layers.RAW_QUOTES, [1])
    raw_df = layers.ingest_raw(quotes(spark, [Quote("2024-01-02", 3, batch=2)]), root)
    assert collect_sorted_rows(raw_df, "batch_id", "close_usd") == [
        (1, 1),
        (1, 1),
        (2, 3),
    ]
    assert Store(spark, root).folders(layers.RAW_QUOTES, [1]) == first_batch_folders


def test_ingest_lines_is_idempotent(spark, root):
    rows = [
        (1, "a.csv", "csv", 1, "AU,2024-01-02,5,"),
        (2, "a.csv", "csv", 2, "AU,soon,5,"),
    ]
    for _ in range(2):
        layers.ingest_lines(table(spark, schemas.FEED_LINES, rows), root)
    store = Store(spark, root)
    assert collect_sorted_rows(
        store.read(layers.FEED_QUOTES), "line_id", "close_usd"
    ) == [(1, 5)]
    assert collect_sorted_rows(store.read(layers.REJECTED_LINES)) == [
        (2, "a.csv", 2, "AU,soon,5,", "bad_time")
    ]


def test_merge_closes_updates_only_when_incoming_quote_is_newer(spark, root):
    stored_rows = [("2023-12-29 16:00:00", 1), ("2024-01-02 16:00:00", 2)]
    late_rows = [
        ("2023-12-29 09:00:00", 3),
        ("2024-01-02 16:00:00", 4),
        ("2024-01-03", 5),
    ]
    late_df = quotes(spark, stored_rows + late_rows).where("seq > 2")
    merge_closes(quotes(spark, stored_rows), root, FRIDAY)
    merged_df = merge_closes(late_df, root, FRIDAY)
    assert collect_sorted_rows(merged_df, "close_usd", "old_close_usd", "outcome") == [
        (1, 1, "kept"),
        (4, 2, "updated"),
        (5, None, "inserted"),
    ]
    rerun_df = merge_closes(late_df, root, FRIDAY)
    assert collect_sorted_rows(rerun_df, "close_usd", "outcome") == [
        (1, "kept"),
        (4, "kept"),
        (5, "kept"),
    ]


def test_restated_months_match_full_recomputation(spark, root, tmp_path, either_join):
    stored_through = day("2024-01-15")
    quotes_df = quotes(
        spark,
        [
            Quote("2023-09-05", 1900),
            Quote("2023-12-01", 2000),
            Quote("2023-08-01", 1800, "EXPIRED"),
            Quote("2024-01-20", 2100, landed="2024-01-10"),
            Quote("2023-10-20", 1950, landed="2024-01-20"),
            Quote("2024-02-01", 2200, "NEW"),
        ],
    )
    publish_monthly_means(
        quotes_df.where(arrived_by(stored_through)), root, stored_through
    )
    changes_df = restate_months(
        quotes_df, quotes_df.where(~arrived_by(stored_through)), root, NEXT_SUNDAY
    )

    recomputed_df = publish_monthly_means(
        quotes_df, str(tmp_path / "anew"), NEXT_SUNDAY
    )
    assert collect_sorted_rows(
        Store(spark, root).read(MONTHLY_MEANS)
    ) == collect_sorted_rows(recomputed_df)
    assert collect_sorted_rows(changes_df, "symbol", "month_end") == [
        *(
            ("AU", month_end)
            for month_end in ("2023-10-31", "2023-11-30", "2024-01-31", "2024-02-29")
        ),
        ("EXPIRED", "2024-02-29"),
        ("NEW", "2024-02-29"),
    ]
    with pytest.raises(ValueError, match="already reach"):
        restate_months(quotes_df, quotes_df, root, stored_through)
