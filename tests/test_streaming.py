"""Tests for streaming jobs: micro-batch boundaries, failure recovery and late data."""

import os
import shutil
from datetime import datetime, timedelta
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    Quote,
    make_arrow_table,
    day,
    make_quote_rows,
    quotes,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_matches_sql
from troygram import schemas
from troygram.operators.closes import filter_valid_quotes
from troygram.plans.layers import RAW_QUOTES, REJECTED_LINES
from troygram.queries import sql, streams
from troygram.queries.inputs import REPORT_DATE, read_valid_quotes
from troygram.sources.store import Store
from troygram.streaming import cursors, tables
from troygram.streaming.runner import CheckpointMismatchError, replay, watch_folder

AS_OF = day("2024-01-31")


class Inbox:
    """A streaming source directory where each delivery is one file, and so one micro-batch."""

    def __init__(self, spark, folder, schema=schemas.QUOTES):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), path)
        os.utime(path, (file_index + 1, file_index + 1))

    def stream(self):
        return watch_folder(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture(scope="module")
def ticks():
    """Return quotes spanning a year boundary in arrival order, some late, refetched or unpriced."""
    rng = Random(3)

    def make_tick(index):
        ts = datetime(2023, 12, 20) + timedelta(
            hours=8 * (index // 4 - rng.choice([0, 0, 9]))
        )
        close = rng.choice([None, -1, 2000, 2010, 2500])
        return Quote(ts, close, rng.choice("AAB"), volume=1)

    return make_quote_rows(map(make_tick, range(300)))


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (cursors.emit_filled_days, cursors.FILLED_DAYS),
        (cursors.emit_jumps, cursors.JUMPS),
        (cursors.emit_late_quotes, cursors.LATE_QUOTES),
    ],
)
def test_ordered_jobs_are_invariant_to_batching_and_redelivery(
    spark, root, inbox, ticks, job, output
):
    for batch in (ticks[:101][::-1], ticks[60:217], ticks[200:]):
        inbox.deliver(batch)
    job(inbox.stream(), root, AS_OF)
    single_batch_store = replay(
        table(spark, schemas.QUOTES, ticks), "seq", partial(job, as_of=AS_OF), 1
    )
    assert (
        collect_sorted_rows(Store(spark, root).read(output))
        == collect_sorted_rows(single_batch_store.read(output))
        != []
    )


def test_bars_and_latest_prices_are_order_independent_and_can_share_store(
    spark, root, inbox, ticks
):
    def run_both_jobs(stream, root):
        tables.keep_daily_bars(stream, root, AS_OF)
        tables.keep_latest_prices(
            stream, root, table(spark, schemas.INSTRUMENTS, [("A",)]), AS_OF
        )

    for batch in (ticks[150:], ticks[:200]):
        inbox.deliver(batch)
    run_both_jobs(inbox.stream(), root)
    single_batch_store = replay(
        table(spark, schemas.QUOTES, ticks), "seq", run_both_jobs, 1
    )
    for output in (tables.DAILY_BARS, tables.LATEST_PRICES):
        assert (
            collect_sorted_rows(Store(spark, root).read(output))
            == collect_sorted_rows(single_batch_store.read(output))
            != []
        )


@pytest.mark.parametrize("was_published", [False, True])
def test_failed_batch_is_processed_exactly_once(
    spark, root, inbox, monkeypatch, was_published
):
    original_publish = Store.publish

    def fail_in_second_batch(store, **metadata):
        is_second_batch = store.version == 1
        if was_published or not is_second_batch:
            original_publish(store, **metadata)
        if is_second_batch:
            raise OSError("stopped")

    quote_rows = make_quote_rows([(f"2024-01-0{day_no}", 1) for day_no in (5, 4, 7, 6)])
    for batch in (quote_rows[:1], quote_rows[1:3], quote_rows[3:]):
        inbox.deliver(batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "publish", fail_in_second_batch)
        cursors.emit_late_quotes(inbox.stream(), root, AS_OF)
    cursors.emit_late_quotes(inbox.stream(), root, AS_OF)

    store = Store(spark, root)
    assert collect_sorted_rows(
        store.read(cursors.LATE_QUOTES), "seq", "days_behind"
    ) == [(2, 1), (4, 1)]
    assert store.version == 3


@pytest.mark.parametrize("lost", ["_checkpoints", "_published"])
def test_store_and_checkpoint_mismatch_raises(spark, root, tmp_path, inbox, lost):
    inbox.deliver(make_quote_rows([("2024-01-05", 1)]))
    tables.dedupe_quotes(inbox.stream(), root, AS_OF)
    restored_root = shutil.copytree(
        root, tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    inbox.deliver(make_quote_rows([Quote("2024-01-06", 2, seq=2)]))
    with pytest.raises(CheckpointMismatchError):
        tables.dedupe_quotes(inbox.stream(), str(restored_root), AS_OF)


def test_out_of_order_quotes_are_reported_but_duplicates_are_not(
    spark, root, inbox, caplog
):
    quote_rows = make_quote_rows([(f"2024-01-0{day_no}", 1) for day_no in (5, 4, 7)])
    for batch in (quote_rows[::2], quote_rows):
        inbox.deliver(batch)
    cursors.emit_late_quotes(inbox.stream(), root, AS_OF)
    store = Store(spark, root)
    assert collect_sorted_rows(
        store.read(store.tables()["late_quotes_out_of_order"]), "seq"
    ) == [(2,)]
    assert "1 quotes out of order" in caplog.text


def test_late_tick_writes_one_bar_and_dedup_state_stores_only_seq(
    spark, root, inbox, ticks
):
    inbox.deliver(ticks)
    tables.keep_daily_bars(inbox.stream(), root, AS_OF)
    dirs_before = set(Store(spark, root).folders(tables.DAILY_BARS))
    inbox.deliver(make_quote_rows([Quote("2023-12-21", 9, "A", seq=999)]))
    tables.keep_daily_bars(inbox.stream(), root, AS_OF)
    store = Store(spark, root)
    assert (
        spark.read.parquet(*set(store.folders(tables.DAILY_BARS)) - dirs_before).count()
        == 1
    )
    assert store.read(tables.COUNTED_TICKS).columns == ["seq"]


def test_dedupe_keeps_first_row_per_day_and_accepts_late_days(spark, root, inbox):
    quote_rows = make_quote_rows(
        zip(["2024-01-09", "2038-01-01", "2024-01-09", "2001-01-01"], [1, 2, 3, 4])
    )
    for batch in (quote_rows[:2], quote_rows[2:]):
        inbox.deliver(batch)
        tables.dedupe_quotes(inbox.stream(), root, AS_OF)
    assert collect_sorted_rows(
        Store(spark, root).read(tables.UNIQUE_QUOTES), "close_usd"
    ) == [(1,), (4,)]


def test_dedupe_keeps_one_input_quote_per_symbol_and_date(spark, odd_dir):
    deduplicated_df = streams.stream_dedupe(spark, odd_dir)
    expected_keys_sql = f"WITH {sql.CLOSES_CTE} SELECT symbol, price_date FROM closes"
    assert_matches_sql(
        deduplicated_df.select("symbol", "price_date"), expected_keys_sql, odd_dir
    )
    valid_df = read_valid_quotes(spark, odd_dir, REPORT_DATE)
    assert deduplicated_df.subtract(valid_df.select(deduplicated_df.columns)).isEmpty()


def test_dedupe_drops_rows_older_than_watermark(spark, root, inbox):
    for row in make_quote_rows(
        [(f"2024-01-{day_no}", close) for close, day_no in enumerate([20, 20, 10, 19])]
    ):
        inbox.deliver([row])
    deduplicated_df = tables.dedupe_within_watermark(
        filter_valid_quotes(inbox.stream(), AS_OF), "3 days"
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{root}/rows", checkpointLocation=f"{root}/checkpoint"
    ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{root}/rows"), "close_usd") == [
        (0,),
        (3,),
    ]


def test_streamed_lines_are_upserted_or_quarantined(spark, root, tmp_path):
    inbox = Inbox(spark, tmp_path / "lines", schemas.FEED_LINES)
    texts = [
        "AU,2024-01-02 16:00:00,2000,",
        "AU,2024-01-02,0,",
        "AU,2024-01-02,9,",
        "AU,1999-01-02,9,",
    ]
    lines = [
        (line_no, "a.csv", "csv", line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    for batch in (lines[:2], lines[1:]):
        inbox.deliver(batch)
        tables.keep_feed_prices(inbox.stream(), root, AS_OF)
    store = Store(spark, root)
    assert collect_sorted_rows(
        store.read(tables.FEED_PRICES), "line_id", "sar_24k"
    ) == [(1, 241.13)]
    rejected = collect_sorted_rows(store.read(REJECTED_LINES), "line_id", "reason")
    assert rejected == [(2, "nonpositive"), (4, "out_of_range")]
