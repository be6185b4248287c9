"""Jobs that merge late-arriving and revised quotes into published tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import day_before
from troygram.operators.closes import (
    CLOSE_COLUMNS,
    close_series,
    first_valid_date,
    filter_valid_quotes,
)
from troygram.operators.periods import period_means
from troygram.operators.prices import build_daily_prices
from troygram.operators.resume import Cursors
from troygram.plans.reach import advance_watermark, set_watermark
from troygram.runtime import materialize
from troygram.settings import STANDARD_PRICING, Pricing, as_of_date
from troygram.sources.store import BY_YEAR, DAY_KEYS, Store, Table

DAILY_CLOSES = Table("daily_closes", BY_YEAR)
MONTHLY_MEANS = Table("monthly_means", BY_YEAR)


def merge_closes(quotes: DataFrame, root: str, as_of: date | None = None) -> DataFrame:
    """Upsert quotes into the stored daily closes, replacing a close only with a later quote.

    Returns the whole table, with each day's ``old_close_usd`` from before this merge and its
    ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    store = Store(quotes.sparkSession, root)
    merge_no = store.version + 1
    incoming = filter_valid_quotes(quotes, as_of_date(as_of)).selectExpr(
        *CLOSE_COLUMNS, "double(NULL) AS replaced_close", f"{merge_no} AS merge_no"
    )
    store.merge(
        DAILY_CLOSES,
        incoming,
        DAY_KEYS,
        lambda rows: _resolve_latest_closes(rows, merge_no),
    )
    store.publish()

    is_unchanged = F.col("merge_no") < merge_no
    replaced_close = F.col("replaced_close")
    outcome = (
        F.when(is_unchanged, "kept")
        .when(replaced_close.isNull(), "inserted")
        .otherwise("updated")
    )
    return store.read(DAILY_CLOSES).select(
        *CLOSE_COLUMNS,
        F.when(is_unchanged, F.col("close_usd"))
        .otherwise(replaced_close)
        .alias("old_close_usd"),
        outcome.alias("outcome"),
    )


def _resolve_latest_closes(rows: DataFrame, merge_no: int) -> DataFrame:
    """Return each day's latest quote, the merge that first stored it and the close it replaced."""
    # `is_stored` is the tiebreaker, so a stored close takes precedence over an incoming duplicate.
    is_stored = (F.col("merge_no") < merge_no).alias("is_stored")
    candidate = F.struct(
        "ts", "seq", is_stored, "close_usd", "replaced_close", "merge_no"
    )
    latest_per_day = rows.groupBy("symbol", "price_date").agg(
        F.max(candidate).alias("winner"),
        F.max(F.when(is_stored, F.col("close_usd"))).alias("stored_close"),
    )
    return latest_per_day.selectExpr("*", "winner.*").selectExpr(
        *CLOSE_COLUMNS,
        "IF(is_stored, replaced_close, stored_close) AS replaced_close",
        "merge_no",
    )


def publish_monthly_means(
    quotes: DataFrame,
    root: str,
    as_of: date | None = None,
    pricing: Pricing = STANDARD_PRICING,
) -> DataFrame:
    """Compute and store the monthly means that :func:`restate_months` keeps up to date."""
    as_of = as_of_date(as_of)
    daily = build_daily_prices(close_series(quotes, as_of), as_of, pricing)
    store = Store(quotes.sparkSession, root)
    means = store.replace(MONTHLY_MEANS, _monthly_rows(daily, pricing))
    set_watermark(store, MONTHLY_MEANS, as_of)
    store.publish()
    return means


def restate_months(
    quotes: DataFrame,
    new_quotes: DataFrame,
    root: str,
    as_of: date | None = None,
    pricing: Pricing = STANDARD_PRICING,
) -> DataFrame:
    """Update the stored monthly means for ``new_quotes``, the newly ingested subset of ``quotes``.

    A series is restated from the month of its earliest new quote, since closes are forward-filled
    into later months, or from the table's first incomplete month, whichever is earlier. Older
    quotes are filtered out before any shuffle. Returns the months whose means are new or changed,
    with each price as ``old_<price>`` and ``new_<price>``.
    """
    as_of = as_of_date(as_of)
    store = Store(quotes.sparkSession, root)
    if not (prev_watermark := advance_watermark(store, MONTHLY_MEANS, as_of)):
        raise LookupError(f"{root} has no monthly means to restate")

    cursors = Cursors(first_valid_date(filter_valid_quotes(new_quotes, as_of)))
    since = F.trunc(
        F.least("first_date", F.lit(prev_watermark + timedelta(days=1))), "month"
    )
    (earliest,) = (
        cursors.rows.agg(F.min("first_date").alias("first_date")).select(since).first()
    )
    recent_closes = cursors.closes_from(
        filter_valid_quotes(quotes, as_of, start=earliest), since
    )
    stored_means = store.read(
        MONTHLY_MEANS, range((earliest - timedelta(days=1)).year, as_of.year + 1)
    )
    seed_closes = stored_means.join(cursors.rows, "symbol", "left").where(
        F.col("price_date") == day_before(since)
    )
    closes = recent_closes.drop("seq", "ts").join(cursors.rows, "symbol", "left")
    closes = closes.unionByName(seed_closes.select(*closes.columns))

    restated = _monthly_rows(
        build_daily_prices(closes, as_of, pricing, since=since), pricing
    )
    restated = materialize(restated, "restated")
    existing = store.read_matching(MONTHLY_MEANS, restated, DAY_KEYS)
    changed = store.upsert(MONTHLY_MEANS, restated.subtract(existing), DAY_KEYS)
    store.publish()
    return _changed_months(existing, changed, pricing.columns)


def _monthly_rows(daily: DataFrame, pricing: Pricing) -> DataFrame:
    """Return monthly means with each month's last ``close_usd``, used to forward-fill the next."""
    last_close = F.max_by("close_usd", "price_date").alias("close_usd")
    return period_means(daily, "month", pricing, also=[last_close], rounded=True)


def _changed_months(
    before: DataFrame, after: DataFrame, price_cols: Sequence[str]
) -> DataFrame:
    return (
        after.alias("new")
        .join(before.alias("old"), ["symbol", "price_date"], "left")
        .where(
            " OR ".join(
                f"new.{price} IS DISTINCT FROM old.{price}" for price in price_cols
            )
        )
        .selectExpr(
            "symbol",
            "price_date AS month_end",
            *(
                f"{side}.{price} AS {side}_{price}"
                for price in price_cols
                for side in ("old", "new")
            ),
        )
    )
