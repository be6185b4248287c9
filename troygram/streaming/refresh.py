"""Incrementally refresh the daily, monthly and yearly price tables from a stream of quotes.

Unlike the append-only refresh, this handles late and revised quotes, so the tables always match a
full backfill of all data received. Each micro-batch writes only the rows that it changes.
"""

from datetime import date

from pyspark.sql import DataFrame

from troygram.operators.closes import quoted_by, filter_valid_quotes
from troygram.plans.arrivals import RAW_QUOTES, without_withdrawn
from troygram.plans.reach import get_watermark
from troygram.plans.restatement import LIVE_DAILY, stage_updates
from troygram.runtime import run_concurrently
from troygram.settings import HISTORY_START, STANDARD_PRICING, Pricing, as_of_date
from troygram.sources.store import Store, Table
from troygram.sources.tables import empty_table
from troygram.streaming.runner import run_stream

# Buffer future-dated quotes so that runs need not scan the raw layer for those that are now due.
FUTURE_QUOTES = Table("future_quotes")


def keep_price_tables(
    stream: DataFrame,
    root: str,
    as_of: date | None = None,
    *,
    start: date = HISTORY_START,
    pricing: Pricing = STANDARD_PRICING,
) -> None:
    """Append each micro-batch to the raw layer and publish it with the three price tables.

    A run with no new quotes, such as on a weekend, still advances the tables to ``as_of``.
    """
    as_of = as_of_date(as_of)

    def refresh_tables(quotes: DataFrame, store: Store) -> None:
        if store.has(FUTURE_QUOTES):
            quotes = quotes.unionByName(store.read(FUTURE_QUOTES))
        quotes = without_withdrawn(quotes, store)
        run_concurrently(
            store.spark,
            lambda: stage_updates(
                store, filter_valid_quotes(quotes, as_of, start=start), as_of, pricing
            ),
            lambda: store.replace(FUTURE_QUOTES, quotes.where(~quoted_by(as_of))),
        )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        refresh_tables(store.append(RAW_QUOTES, batch_df), store)

    run_stream(stream, root, "price_tables", process_batch)
    store = Store(stream.sparkSession, root)
    if (watermark := get_watermark(store, LIVE_DAILY)) and watermark < as_of:
        refresh_tables(empty_table(store.spark, stream.schema), store)
        store.publish()
