"""Tests for the price jobs' shuffle and write volumes, and task scaling with input size."""

import re
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tests.builders import (
    Quote,
    closes,
    day,
    make_history_df,
    quotes,
    collect_sorted_rows,
    table,
)
from tests.sessions import NO_BROADCAST, get_query_plan, settings_changed
from troygram.measures.time_intelligence import period_to_date
from troygram.measures.trends import price_streaks
from troygram.models.anomalies import quote_signals
from troygram.operators import spans
from troygram.operators.closes import close_series, daily_closes, filter_valid_quotes
from troygram.plans.exports import export_sheets, refresh_export
from troygram.plans.layers import CLEAN_CURSORS, extend_clean, ingest_raw, rebuild_clean
from troygram.plans.restatement import (
    compact_store,
    restore_load,
    update_price_tables,
    roll_back_load,
)
from troygram.quality.history import reconcile
from troygram.runtime import (
    BROADCAST_SETTING,
    TASK_INPUT_SETTING,
    get_shuffle_partitions,
)
from troygram.settings import Pricing
from troygram.sources.quote_files import land_quote_files, read_quote_files
from troygram.sources.store import Store
from troygram.streaming.refresh import keep_price_tables
from troygram.streaming.runner import replay
from troygram.streaming.tables import DAILY_BARS, keep_daily_bars

AS_OF = day("2024-02-04")
FIRST_LOAD = [("2022-12-01", 1800), ("2023-06-05", 1850), ("2022-06-01", 25, "AG")]
LATE = Quote("2023-06-03", 1900, seq=9, batch=2)
RISING = [
    (f"2024-02-0{n}", n, f"S{series}") for series in range(500) for n in range(1, 5)
]
YEAR_END = day("2023-12-31")
MOST_OF_A_YEAR = [
    (day("2023-01-01") + timedelta(offset), 1800 + offset) for offset in range(350)
]


@pytest.fixture
def small_tasks(spark):
    """Lower the input size per task so even tiny files need more tasks than the session default."""
    spark.conf.set(TASK_INPUT_SETTING, "90")
    yield
    spark.conf.unset(TASK_INPUT_SETTING)


@pytest.fixture
def many_series(spark):
    """Simulate too many series to broadcast and too many days for a single task."""
    spark.conf.set(TASK_INPUT_SETTING, "2k")
    with settings_changed(spark, {BROADCAST_SETTING: "1b"}):
        yield
    spark.conf.unset(TASK_INPUT_SETTING)


@pytest.fixture
def many_quotes(spark):
    """Make a few thousand quotes require more tasks than the session default."""
    spark.conf.set(TASK_INPUT_SETTING, "600")
    yield
    spark.conf.unset(TASK_INPUT_SETTING)


@pytest.fixture
def written_shuffles(spark, monkeypatch):
    """Capture the row count of each shuffle in every DataFrame written during the test."""
    df_class, sizes = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def spy_write(df):
        sizes.extend(get_shuffle_sizes(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return sizes


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written during the test."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def spy_write(df):
        plans.append(get_query_plan(df, "simple"))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return plans


def has_extra_partitions(df):
    return df.rdd.getNumPartitions() > get_shuffle_partitions(df.sparkSession)


def get_shuffle_sizes(df):
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), .*rowCount=([\d.E+]+)", get_query_plan(df)
    )
    return list(map(float, counts))


def count_shuffled_rows(df):
    return sum(get_shuffle_sizes(df))


def mean_rows_per_sort_task(df):
    """Execute the DataFrame and return the mean rows per task for each sort in its plan."""
    df.collect()

    def get_children(node):
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(index) for index in range(node.children().size())]

    def count_rows(node):
        for metric in ("numOutputRows", "shuffleRecordsWritten"):
            if node.metrics().contains(metric):
                return node.metrics().apply(metric).value()
        return sum(map(count_rows, get_children(node)))

    def iter_sort_sizes(node):
        if node.nodeName() == "Sort":
            yield count_rows(node) / max(node.execute().getNumPartitions(), 1)
        for child in get_children(node):
            yield from iter_sort_sizes(child)

    return list(iter_sort_sizes(df._jdf.queryExecution().executedPlan().executedPlan()))


def round_trip_parquet(df, path):
    df.coalesce(1).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_with_late_load(spark, root):
    ingest_raw(quotes(spark, [*FIRST_LOAD, LATE]), root)
    update_price_tables(Store(spark, root), root, AS_OF)


def test_restore_compares_only_affected_rows(spark, root):
    publish_with_late_load(spark, root)
    roll_back_load(spark, root, 2)
    changes = restore_load(spark, root, 2)
    assert 0 < count_shuffled_rows(changes) < 30
    assert collect_sorted_rows(changes, "grain") == [
        ("day",),
        ("day",),
        ("month",),
        ("year",),
    ]


def test_rollback_compares_only_affected_rows(spark, root):
    publish_with_late_load(spark, root)
    changes = roll_back_load(spark, root, 2)
    assert 0 < count_shuffled_rows(changes) < 30
    assert collect_sorted_rows(
        changes.where("grain = 'day'"), "price_date", "old_sar_24k", "sar_24k"
    ) == [
        ("2023-06-03", 229.07, 217.02),
        ("2023-06-04", 229.07, 217.02),
    ]


def test_rollback_with_many_series_does_not_shuffle_earlier_days(
    spark, root, many_series, written_shuffles
):
    ingest_raw(
        quotes(spark, [*MOST_OF_A_YEAR, Quote("2023-12-05", 1900, batch=2)]), root
    )
    update_price_tables(Store(spark, root), root, YEAR_END)
    written_shuffles.clear()
    changes = roll_back_load(spark, root, 2)
    assert 0 < max(written_shuffles) < 100
    assert 0 < count_shuffled_rows(changes) < 30
    assert collect_sorted_rows(
        changes.where("grain = 'day'"), "price_date", "old_sar_24k", "sar_24k"
    ) == [("2023-12-05", 229.07, 257.77)]


def test_exported_sheet_is_cleaned_in_single_shuffle_by_symbol(
    spark, root, written_plans
):
    export_sheets(make_history_df(spark, [("2024-02-04", 4, 3, 2, 1)]), root)
    assert not refresh_export(quotes(spark, []), root, AS_OF, mode="overwrite")
    (plan,) = (plan for plan in written_plans if "FileScan csv" in plan)
    assert plan.count("Exchange ") == 1 and re.search(
        r"hashpartitioning\(symbol#\d+, \d", plan
    )


def test_stream_compresses_raw_layer_and_price_tables_with_zstd(spark):
    def run_job(stream, root):
        keep_price_tables(stream, root, AS_OF)

    store = replay(quotes(spark, FIRST_LOAD), "seq", run_job, n_deliveries=1)
    files = [
        path
        for table_def in store.tables().values()
        for path in store.read(table_def).inputFiles()
    ]
    assert files and all(path.endswith(".zstd.parquet") for path in files)


def test_clean_layer_computes_prices_after_shuffles_without_caching(
    spark, root, written_plans
):
    extend_clean(quotes(spark, FIRST_LOAD), root, AS_OF)
    (plan,) = (plan for plan in written_plans if "sar_24k" in plan)
    assert "sar_24k" not in plan.partition("Exchange ")[2] and "InMemory" not in plan


def test_rebuild_scales_partitions_with_input_size(
    spark, root, small_tasks, written_plans
):
    rebuild_clean(
        round_trip_parquet(quotes(spark, FIRST_LOAD), f"{root}-raw"), root, AS_OF
    )
    (n_tasks,) = re.findall(r"hashpartitioning\(symbol#\d+, (\d+)", written_plans[-1])
    assert int(n_tasks) > get_shuffle_partitions(spark)


def test_rebuild_distributes_sorts_across_tasks(spark, root, many_quotes, monkeypatch):
    raw_df = round_trip_parquet(quotes(spark, RISING), f"{root}-raw")
    sort_sizes = []
    original_replace = Store.replace

    def spy_replace(store, table_def, rows):
        sort_sizes.extend(mean_rows_per_sort_task(rows))
        return original_replace(store, table_def, rows)

    monkeypatch.setattr(Store, "replace", spy_replace)
    clean_df = rebuild_clean(raw_df, root, AS_OF)
    assert 0 < max(sort_sizes) <= len(RISING) / 4
    assert collect_sorted_rows(clean_df, "price_date", "usd_ounce", "symbol") == sorted(
        RISING
    )
    assert (
        collect_sorted_rows(Store(spark, root).read(CLEAN_CURSORS), "close_usd")
        == [(4,)] * 500
    )


def test_trailing_days_are_replaced_without_full_outer_join(spark, root, written_plans):
    update_price_tables(
        quotes(spark, FIRST_LOAD), root, day("2024-02-02"), take_late=False
    )
    written_plans.clear()
    new_pricing = Pricing(sar_per_usd=7.5)
    tables = update_price_tables(
        quotes(spark, []), root, AS_OF, take_late=False, pricing=new_pricing
    )
    assert not any(
        "FullOuter" in plan for plan in written_plans if "n_days" not in plan
    )
    trailing_df = tables.daily.where("symbol = 'AU' AND price_date >= '2024-01-31'")
    assert collect_sorted_rows(trailing_df, "sar_24k", "load_no") == [
        (223.05, 1),
        *[(446.09, 2)] * 4,
    ]


@pytest.mark.parametrize("n_slots", [spans.N_SLOTS, 1])
def test_refresh_with_many_series_does_not_shuffle_finalized_days(
    spark, root, many_series, written_shuffles, monkeypatch, n_slots
):
    monkeypatch.setattr(spans, "N_SLOTS", n_slots)
    update_price_tables(
        quotes(spark, MOST_OF_A_YEAR), root, day("2023-12-17"), take_late=False
    )
    new_quotes = [("2023-12-10", 1), ("2023-12-17", 2000), ("2023-12-02", 25, "NEW")]
    raw_df = round_trip_parquet(
        quotes(spark, MOST_OF_A_YEAR + new_quotes), f"{root}-raw"
    )
    written_shuffles.clear()
    daily_df = update_price_tables(raw_df, root, YEAR_END, take_late=False).daily
    assert 0 < max(written_shuffles) < 100
    assert 0 < count_shuffled_rows(daily_df) < 100
    finalized_rows = [("AU", close) for _, close in MOST_OF_A_YEAR]
    expected = sorted(finalized_rows + [("AU", 2000)] * 15 + [("NEW", 25)] * 30)
    assert collect_sorted_rows(daily_df, "symbol", "close_usd") == expected


def test_new_and_existing_bars_are_merged_in_single_shuffle(spark, written_plans):
    def run_job(stream, root):
        keep_daily_bars(stream, root, AS_OF)

    ticks = quotes(spark, [("2024-01-02", 5), ("2024-01-03", 6), ("2024-01-02", 7)])
    with settings_changed(spark, NO_BROADCAST):
        store = replay(ticks, "seq", run_job, n_deliveries=2)
    (plan,) = (plan for plan in written_plans if "Union" in plan)
    assert plan.count("Exchange ") == 1
    assert collect_sorted_rows(store.read(DAILY_BARS), "open_usd", "close_usd") == [
        (5, 7),
        (6, 6),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_quotes_landed_as_text_are_compressed(spark, root, file_format):
    ticks = quotes(spark, [("2024-01-02", close) for close in range(2000)])
    land_quote_files(ticks, root, file_format)
    assert sum(path.stat().st_size for path in Path(root).rglob("part-*")) < 2000 * 20
    assert collect_sorted_rows(
        read_quote_files(spark, root, file_format).drop("month")
    ) == collect_sorted_rows(ticks)


def test_quote_deduplication_reuses_join_shuffle(spark):
    unique_quotes = [Quote("2024-01-02", 1800, f"S{seq}", seq) for seq in range(1, 400)]
    instruments = table(spark, "symbol string, kind string", [("S1", "spot")])
    signals = quote_signals(quotes(spark, unique_quotes * 2), instruments)
    assert not re.search(
        r"hashpartitioning\([^)]*seq#", get_query_plan(signals, "simple")
    )
    assert signals.count() == len(unique_quotes)


def test_reconcile_scales_partitions_with_input_size(spark, root, small_tasks):
    history_df = round_trip_parquet(
        make_history_df(spark, [("2024-01-01", 241.13)]), root
    )
    audit = reconcile(history_df, closes(spark, {"AU": [2000]}))
    assert has_extra_partitions(audit) and collect_sorted_rows(audit, "status") == [
        ("agrees",)
    ]


def test_price_streaks_scales_partitions_with_input_size(spark, root, small_tasks):
    streaks = price_streaks(
        round_trip_parquet(closes(spark, {"AU": [1, 2, 3, 4]}), root)
    )
    assert has_extra_partitions(streaks) and collect_sorted_rows(
        streaks, "direction", "n_steps"
    ) == [("up", 3)]


def test_price_streaks_distributes_sorts_across_tasks(spark, root, many_quotes):
    streaks = price_streaks(
        close_series(round_trip_parquet(quotes(spark, RISING), root), AS_OF)
    )
    assert 0 < max(mean_rows_per_sort_task(streaks)) < len(RISING) / 10
    assert count_shuffled_rows(streaks) == len(RISING)
    assert (
        collect_sorted_rows(streaks, "direction", "n_steps", "end_close")
        == [("up", 3, 4)] * 500
    )


def test_skewed_symbol_is_reduced_to_closes_before_shuffle(spark, root, many_quotes):
    ticks = [
        (f"2024-02-0{n}", close / n, "BUSY")
        for n in range(1, 5)
        for close in range(1, 601)
    ]
    duplicates = [Quote("2024-02-04", 7, "BUSY", seq=9999)] * 2000
    raw_df = round_trip_parquet(quotes(spark, RISING + ticks + duplicates), root)
    streaks = price_streaks(close_series(raw_df, AS_OF))
    assert max(get_shuffle_sizes(streaks)) < len(RISING) + 100
    assert collect_sorted_rows(streaks, "direction", "start_close", "end_close") == [
        ("down", 600, 7),
        *[("up", 1, 4)] * 500,
    ]


@pytest.mark.parametrize(
    "n_times", [1, 2500], ids=["stamped at midnight", "timed to the second"]
)
def test_skewed_symbol_ticks_are_not_sorted_in_single_task(
    spark, root, many_quotes, n_times
):
    times = [
        f"00:{tick % n_times // 60:02}:{tick % n_times % 60:02}" for tick in range(2500)
    ]
    ticks = [
        (f"2024-02-0{n} {time}", n * close)
        for n in range(1, 5)
        for close, time in enumerate(times, start=1)
    ]
    streaks = price_streaks(
        close_series(round_trip_parquet(quotes(spark, ticks), root), AS_OF)
    )
    assert 0 < max(mean_rows_per_sort_task(streaks)) <= 4
    assert collect_sorted_rows(streaks, "direction", "start_close", "end_close") == [
        ("up", 2500, 10_000)
    ]


@pytest.mark.parametrize("n_slots", [spans.N_SLOTS, 1])
def test_skewed_symbol_closes_handle_late_ticks_ties_and_null_seq(
    spark, root, small_tasks, monkeypatch, n_slots
):
    monkeypatch.setattr(spans, "N_SLOTS", n_slots)
    rng, ticks, expected = Random(3), [], []
    for symbol in (None, "AU"):
        for price_date in (f"2024-01-{n:02}" for n in range(1, 32)):
            seqs = rng.choice([[None], [None, 1, 2], range(1, 99)])
            daily_ticks = [
                (
                    f"{price_date} 0{rng.randrange(4)}:00:00",
                    rng.choice(seqs),
                    rng.randrange(99),
                )
                for _ in range(20)
            ]
            ticks += [(symbol, *tick) for tick in daily_ticks]
            expected.append(
                (
                    symbol,
                    *max(daily_ticks, key=lambda tick: [value or 0 for value in tick]),
                )
            )
    raw_df = table(
        spark, "symbol string, ts timestamp_ntz, seq bigint, close_usd double", ticks
    )
    result = daily_closes(filter_valid_quotes(round_trip_parquet(raw_df, root), AS_OF))
    assert has_extra_partitions(result)
    assert collect_sorted_rows(result, "symbol", "ts", "seq", "close_usd") == expected


def test_price_streaks_uses_single_sort_and_no_aggregation(spark):
    streaks = price_streaks(closes(spark, {"AU": [1, 2, 1, 1, 3, 4]}), min_steps=1)
    plan = get_query_plan(streaks, "simple")
    assert "Aggregate" not in plan and plan.count("Sort ") == 1
    assert collect_sorted_rows(streaks.drop("symbol")) == [
        ("2024-01-01", "2024-01-02", "up", 1, 1, 2),
        ("2024-01-02", "2024-01-03", "down", 1, 2, 1),
        ("2024-01-04", "2024-01-06", "up", 2, 1, 4),
    ]


def test_period_to_date_scales_partitions_with_input_size(spark, root, small_tasks):
    means = period_to_date(
        round_trip_parquet(
            make_history_df(spark, [("2024-01-31", 1), ("2024-02-01", 3)]), root
        )
    )
    assert has_extra_partitions(means) and collect_sorted_rows(
        means, "mtd_mean", "ytd_mean"
    ) == [(1, 1), (3, 2)]
