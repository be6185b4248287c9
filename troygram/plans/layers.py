"""The raw layer, which stores source data unmodified, and the clean layer derived from it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import to_day
from troygram.operators.closes import (
    CLOSE_COLUMNS,
    daily_closes,
    latest_quotes,
    filter_valid_quotes,
)
from troygram.operators.prices import build_daily_prices, project_clean
from troygram.operators.resume import Cursors
from troygram.plans.arrivals import RAW_QUOTES, Arrivals, forget_mark
from troygram.plans.reach import advance_watermark, set_watermark
from troygram.runtime import cached, materialize, run_concurrently
from troygram.settings import HISTORY_START, STANDARD_PRICING, Pricing, as_of_date
from troygram.sources.feed_lines import accepted_quotes, parse_lines, rejected_lines
from troygram.sources.store import BY_YEAR, DAY_KEYS, Store, Table

FEED_QUOTES = Table("feed_quotes")
REJECTED_LINES = Table("rejected_lines")
CLEAN_PRICES = Table("clean_prices", BY_YEAR)
# The latest quote per series, so the clean layer can be extended without scanning it.
CLEAN_CURSORS = Table("clean_cursors")

_EXTEND = "extend"


def ingest_raw(quotes: DataFrame, root: str, *, whole_loads: bool = True) -> DataFrame:
    """Store quotes unchanged and return the raw layer.

    Re-ingesting a whole load overwrites its partition. With ``whole_loads=False``, the quotes are
    appended to the rows already stored for their loads.
    """
    store = Store(quotes.sparkSession, root)
    (store.replace_partitions if whole_loads else store.append)(RAW_QUOTES, quotes)
    store.publish()
    return store.read(RAW_QUOTES)


def ingest_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines, append the valid ones to the typed quotes table and quarantine the rest.

    Returns the rows appended to each table. Previously ingested lines are skipped.
    """
    store = Store(lines.sparkSession, root)
    with cached(parse_lines(lines)) as parsed:
        accepted, rejected = run_concurrently(
            store.spark,
            lambda: store.append_new(FEED_QUOTES, accepted_quotes(parsed), ["line_id"]),
            lambda: store.append_new(
                REJECTED_LINES, rejected_lines(parsed), ["line_id"]
            ),
        )
    store.publish()
    return accepted, rejected


def rebuild_clean(
    raw: DataFrame,
    root: str,
    as_of: date | None = None,
    *,
    start: date = HISTORY_START,
    pricing: Pricing = STANDARD_PRICING,
) -> DataFrame:
    """Fully rebuild the clean layer from the raw quotes with positive prices."""
    as_of = as_of_date(as_of)
    store = Store(raw.sparkSession, root)
    _build_clean(
        store,
        filter_valid_quotes(raw, as_of, start=start, positive=True),
        as_of,
        pricing,
    )
    set_watermark(store, CLEAN_PRICES, as_of)
    forget_mark(store, _EXTEND)
    store.publish()
    return store.read(CLEAN_PRICES)


def extend_clean(
    quotes: DataFrame | Store,
    root: str,
    as_of: date | None = None,
    *,
    by_arrival: bool = False,
    start: date = HISTORY_START,
    positive: bool = True,
    pricing: Pricing = STANDARD_PRICING,
) -> DataFrame:
    """Incrementally update the clean layer through ``as_of`` without gaps, and return it.

    Each series resumes *on* the date of its last actual quote, so newer prices overwrite the
    trailing forward-filled rows. Earlier days are unchanged; use :func:`rebuild_clean` to apply
    quotes that arrive that late. Only changed days are written. With ``positive=False``, zero and
    negative prices are accepted. If ``quotes`` is a store or ``by_arrival`` is set, only the data
    that :class:`Arrivals` identifies as new is read.
    """
    as_of = as_of_date(as_of)
    store = Store(
        quotes.spark if isinstance(quotes, Store) else quotes.sparkSession, root
    )
    arrivals = Arrivals(quotes, store, _EXTEND, as_of, by_arrival)
    valid_quotes = filter_valid_quotes(
        arrivals.quotes, as_of, start=start, positive=positive
    )
    has_changed = True
    if prev_watermark := advance_watermark(store, CLEAN_PRICES, as_of):
        has_changed = _overwrite_from_first_new_close(
            store, valid_quotes, prev_watermark, as_of, pricing
        )
    elif store.has(CLEAN_PRICES):
        raise ValueError(f"the clean layer under {root} was not built from quotes")
    else:
        _build_clean(store, valid_quotes, as_of, pricing)
    if has_changed or arrivals.has_new_folders():
        arrivals.mark_handled()
        store.publish()
    return store.read(CLEAN_PRICES)


def _build_clean(
    store: Store, valid_quotes: DataFrame, as_of: date, pricing: Pricing
) -> None:
    store.replace(CLEAN_CURSORS, latest_quotes(valid_quotes))
    daily = build_daily_prices(daily_closes(valid_quotes), as_of, pricing)
    store.replace(CLEAN_PRICES, project_clean(daily, pricing))


def _overwrite_from_first_new_close(
    store: Store,
    valid_quotes: DataFrame,
    prev_watermark: date,
    as_of: date,
    pricing: Pricing,
) -> bool:
    """Upsert each series' days from its first new close onward. Return whether there were any."""
    last_quotes = store.read(CLEAN_CURSORS).withColumn("price_date", to_day("ts"))
    cursors = Cursors(
        last_quotes.select("symbol", F.struct("price_date", "ts", "seq").alias("last"))
    )
    is_new = F.struct("price_date", "ts", "seq") > F.col("last")
    new_closes = cursors.closes_from(
        valid_quotes, F.coalesce("last.price_date", "price_date")
    )
    new_closes = new_closes.join(cursors.rows, "symbol", "left").where(
        is_new | F.isnull("last")
    )
    new_closes = materialize(new_closes.select(*CLOSE_COLUMNS), "closes")
    if as_of == prev_watermark and new_closes.isEmpty():
        return False

    closes = daily_closes(last_quotes.unionByName(new_closes)).join(
        cursors.rows, "symbol", "left"
    )
    since = F.when(~is_new, F.lit(prev_watermark + timedelta(days=1)))
    updates = project_clean(
        build_daily_prices(closes, as_of, pricing, since=since), pricing
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(CLEAN_PRICES, updates, DAY_KEYS),
        lambda: store.replace(
            CLEAN_CURSORS, latest_quotes(last_quotes.unionByName(new_closes))
        ),
    )
    return True
