"""Streaming jobs whose result does not depend on the order in which rows arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import to_day
from troygram.operators.closes import (
    CLOSE_COLUMNS,
    daily_closes,
    latest_quotes,
    filter_valid_quotes,
)
from troygram.operators.prices import with_prices
from troygram.plans.layers import REJECTED_LINES
from troygram.runtime import cached, run_concurrently
from troygram.settings import HISTORY_START, STANDARD_PRICING, Pricing, as_of_date
from troygram.sources.feed_lines import parse_lines, rejected_lines
from troygram.sources.store import BY_YEAR, DAY_KEYS, Store, Table
from troygram.streaming.runner import deduplicate_across_batches, run_stream

UNIQUE_QUOTES = Table("unique_quotes", BY_YEAR)
COUNTED_TICKS = Table("counted_ticks")
DAILY_BARS = Table("daily_bars", BY_YEAR)
LATEST_PRICES = Table("latest_prices")
FEED_PRICES = Table("feed_prices", BY_YEAR)


def dedupe_quotes(stream: DataFrame, root: str, as_of: date | None = None) -> None:
    """Append one quote per symbol and day to ``UNIQUE_QUOTES``, with no limit on lateness."""

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        closes = daily_closes(batch_df)
        if store.has(UNIQUE_QUOTES):
            # Distinct dates are few enough to collect, and the scan is filtered to those dates.
            days = [
                day for (day,) in batch_df.select("price_date").distinct().collect()
            ]
            existing = store.read(UNIQUE_QUOTES, {day.year for day in days})
            days_sql = ", ".join(["NULL", *(f"DATE '{day}'" for day in days)])
            closes = closes.join(
                existing.where(f"price_date IN ({days_sql})"), list(DAY_KEYS), "anti"
            )
        store.append(UNIQUE_QUOTES, closes)

    valid_df = filter_valid_quotes(stream, as_of_date(as_of))
    run_stream(valid_df.select(*CLOSE_COLUMNS), root, UNIQUE_QUOTES.name, process_batch)


def dedupe_within_watermark(valid_df: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate a stream of valid quotes by symbol and day, for feeds with bounded lateness.

    Unlike :func:`dedupe_quotes`, this keeps state only for recent days and drops quotes dated more
    than ``watermark_delay`` (e.g. '7 days') before the latest day seen.
    """
    # Watermarks need a time-zone-aware timestamp. Epoch seconds avoid using the session time zone.
    event_time = F.timestamp_seconds(F.unix_date("price_date").cast("bigint") * 86_400)
    watermarked_df = valid_df.withColumn("_day", event_time).withWatermark(
        "_day", watermark_delay
    )
    return watermarked_df.dropDuplicates(["symbol", "_day"]).drop("_day")


def keep_daily_bars(stream: DataFrame, root: str, as_of: date | None = None) -> None:
    """Upsert open, high, low, close and volume per symbol and day into ``DAILY_BARS``."""

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        one_tick_bars = deduplicate_across_batches(
            batch_df, store, COUNTED_TICKS
        ).selectExpr(
            "symbol",
            "price_date",
            *(
                f"close_usd AS {field}_usd"
                for field in ("open", "high", "low", "close")
            ),
            "1L AS n_quotes",
            "volume",
            "struct(ts, seq) AS opened_by",
            "struct(ts, seq) AS closed_by",
        )
        store.merge(DAILY_BARS, one_tick_bars, DAY_KEYS, _combine_bars)

    valid_df = filter_valid_quotes(stream, as_of_date(as_of), positive=True)
    run_stream(
        valid_df.select(*CLOSE_COLUMNS, "volume"), root, DAILY_BARS.name, process_batch
    )


def _combine_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "price_date").agg(
        F.min_by("open_usd", "opened_by").alias("open_usd"),
        F.max("high_usd").alias("high_usd"),
        F.min("low_usd").alias("low_usd"),
        F.max_by("close_usd", "closed_by").alias("close_usd"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("volume").alias("volume"),
        F.min("opened_by").alias("opened_by"),
        F.max("closed_by").alias("closed_by"),
    )


def keep_latest_prices(
    stream: DataFrame,
    root: str,
    instruments: DataFrame,
    as_of: date | None = None,
    pricing: Pricing = STANDARD_PRICING,
) -> None:
    """Maintain each symbol's latest price per gram and instrument title in ``LATEST_PRICES``."""

    def build_latest_prices(quotes: DataFrame) -> DataFrame:
        enriched_df = latest_quotes(quotes).join(instruments, "symbol", "left")
        return with_prices(
            enriched_df.select("symbol", "title", "seq", "ts", "close_usd"), pricing
        )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        if store.has(LATEST_PRICES):
            batch_df = batch_df.unionByName(
                store.read(LATEST_PRICES).select(*batch_df.columns)
            )
        store.replace(LATEST_PRICES, build_latest_prices(batch_df))

    valid_df = filter_valid_quotes(stream, as_of_date(as_of), positive=True)
    run_stream(
        valid_df.select("symbol", "seq", "ts", "close_usd"),
        root,
        LATEST_PRICES.name,
        process_batch,
    )


def keep_feed_prices(
    stream: DataFrame,
    root: str,
    as_of: date | None = None,
    *,
    start: date = HISTORY_START,
    pricing: Pricing = STANDARD_PRICING,
) -> None:
    """Upsert prices from a stream of vendor lines into ``FEED_PRICES``; quarantine invalid lines.

    Lines are rejected if they fail to parse or are flagged as 'out_of_range' or 'nonpositive'.
    """
    status = (
        F.when(~F.col("price_date").between(start, as_of_date(as_of)), "out_of_range")
        .when(F.col("close_usd") <= 0, "nonpositive")
        .otherwise(F.col("status"))
    )

    def build_daily_prices(lines: DataFrame) -> DataFrame:
        closes = daily_closes(lines.withColumnRenamed("line_id", "seq"))
        return with_prices(closes.withColumnRenamed("seq", "line_id"), pricing)

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        with cached(batch_df):
            valid_df = batch_df.where("status = 'ok'")
            run_concurrently(
                store.spark,
                lambda: store.append_new(
                    REJECTED_LINES, rejected_lines(batch_df), ["line_id"]
                ),
                lambda: store.merge(
                    FEED_PRICES, valid_df, DAY_KEYS, build_daily_prices
                ),
            )

    parsed_df = (
        parse_lines(stream)
        .withColumn("price_date", to_day("ts"))
        .withColumn("status", status)
    )
    run_stream(parsed_df, root, FEED_PRICES.name, process_batch)
