"""Gap-free price tables that support late-arriving, revised and rolled-back quotes.

Each daily row stores its source quote, so new quotes only need to be compared with the table.
A load recomputes each affected series from its own first changed month and writes only the days,
months and years that differ. ``load_no`` is the last load that added a row or changed its prices.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.functions.dates import day_before, to_day
from troygram.functions.pricing import karat_prices
from troygram.operators.calendar import (
    forward_fill_calendar,
    is_forward_filled,
    cumulative_window,
)
from troygram.operators.closes import (
    CLOSE_COLUMNS,
    daily_closes,
    first_valid_date,
    filter_valid_quotes,
)
from troygram.operators.periods import period_totals, roll_up, with_means
from troygram.operators.prices import build_daily_prices, with_prices
from troygram.operators.resume import Cursors
from troygram.operators.spans import prune_before_start
from troygram.plans.arrivals import RAW_QUOTES, WITHDRAWN_LOADS, Arrivals, raw_quotes
from troygram.plans.price_tables import DAILY, MONTHLY, YEARLY, PriceTables
from troygram.plans.reach import advance_watermark, get_watermark
from troygram.runtime import (
    cached,
    fits_broadcast,
    materialize,
    run_concurrently,
    repartition_by_input_size,
)
from troygram.settings import HISTORY_START, STANDARD_PRICING, Pricing, as_of_date
from troygram.sources.patches import split_by_change_range
from troygram.sources.store import BY_YEAR, DAY_KEYS, Store, Table

_LOAD_NO_KEY = "load_no"
_YEARS_PER_MONTHLY_PARTITION = 5

LIVE_DAILY = replace(DAILY, partition_by=BY_YEAR)
LIVE_MONTHLY = replace(
    MONTHLY, partition_by=f"{BY_YEAR} DIV {_YEARS_PER_MONTHLY_PARTITION}"
)
LIVE_YEARLY = replace(YEARLY, partition_by=None)


def update_price_tables(
    quotes: DataFrame | Store,
    root: str,
    as_of: date | None = None,
    *,
    take_late: bool = True,
    load_no: int | None = None,
    start: date = HISTORY_START,
    pricing: Pricing = STANDARD_PRICING,
) -> PriceTables:
    """Apply a load, or a raw layer's new quotes, and publish the tables through ``as_of``.

    The result matches a full backfill of all quotes so far. With ``take_late=False``, days before
    a series' last actual quote are final, and only its trailing forward-filled rows are replaced.
    A run that changes no rows writes nothing. By default, ``load_no`` counts the runs that write.
    """
    as_of = as_of_date(as_of)
    store = Store(
        quotes.spark if isinstance(quotes, Store) else quotes.sparkSession, root
    )
    arrivals = Arrivals(quotes, store, "update", as_of, by_arrival=False)
    valid_quotes = filter_valid_quotes(arrivals.quotes, as_of, start=start)
    has_changed = stage_updates(store, valid_quotes, as_of, pricing, take_late, load_no)
    if has_changed or arrivals.has_new_folders():
        arrivals.mark_handled()
        store.publish()
    return PriceTables.read(store)


def stage_updates(
    store: Store,
    valid_quotes: DataFrame,
    as_of: date,
    pricing: Pricing,
    take_late: bool = True,
    load_no: int | None = None,
) -> bool:
    """Write updates for new quotes and dates without publishing. Return whether there were any."""
    prev_watermark = advance_watermark(store, LIVE_DAILY, as_of)
    store.notes[_LOAD_NO_KEY] = load_no or store.notes.get(_LOAD_NO_KEY, 0) + 1
    if not store.has(DAILY):
        _build_live_tables(
            store,
            _build_daily_rows(daily_closes(valid_quotes), as_of, pricing),
            pricing,
        )
        return True
    _require_live_tables(store)

    last_rows = store.read(LIVE_DAILY, [prev_watermark.year]).where(
        F.col("price_date") == prev_watermark
    )
    if take_late:
        closes = daily_closes(valid_quotes)
    else:
        cursors = Cursors(last_rows.select("symbol", to_day("ts").alias("resume_date")))
        closes = cursors.closes_from(
            valid_quotes, F.coalesce("resume_date", "price_date")
        )
    closes = materialize(closes, "closes")

    affected_days = closes.select(*DAY_KEYS)
    if as_of > prev_watermark:
        affected_days = affected_days.union(last_rows.select(*DAY_KEYS))
    return _AffectedRows(store, affected_days, as_of).restate(closes, pricing)


def roll_back_load(
    spark: SparkSession,
    root: str,
    batch_id: int | None,
    *,
    start: date = HISTORY_START,
    pricing: Pricing = STANDARD_PRICING,
) -> DataFrame:
    """Publish the price tables as if a load had never been ingested, and return the changed rows.

    ``root`` contains the tables and their raw layer. The load stays in the raw layer but is marked
    as withdrawn, so no job reads it again. Each changed row has its ``grain``, its new prices, the
    previous value of its first price as ``old_<price>`` and an ``outcome``: 'updated' or 'deleted'.
    """
    store = Store(spark, root)
    _require_live_tables(store)
    before = Store(spark, root)
    withdrawn_ids = store.notes.get(WITHDRAWN_LOADS, [])
    if batch_id not in (None, *withdrawn_ids):
        store.notes[WITHDRAWN_LOADS] = [*withdrawn_ids, batch_id]
        store.notes[_LOAD_NO_KEY] += 1
        as_of = get_watermark(store, LIVE_DAILY)
        withdrawn_quotes = filter_valid_quotes(
            store.read(RAW_QUOTES, [batch_id]), as_of, start=start
        )
        # The day before a series' first withdrawn quote is unaffected and seeds the forward fill.
        affected = _AffectedRows(
            store,
            withdrawn_quotes.withColumn("price_date", day_before("price_date")),
            as_of,
        )
        remaining_quotes = filter_valid_quotes(raw_quotes(store), as_of, start=start)
        closes = affected.starts.closes_from(remaining_quotes, F.col("first_date"))
        affected.restate(closes, pricing, trust_stored=False)
        store.publish()
    return _diff_snapshots(before, store, pricing)


def restore_load(
    spark: SparkSession,
    root: str,
    batch_id: int | None,
    *,
    start: date = HISTORY_START,
    pricing: Pricing = STANDARD_PRICING,
) -> DataFrame:
    """Restore a rolled-back load, or the corrected version since ingested under the same ID.

    Returns the changed rows as :func:`roll_back_load` does, with the outcome 'updated' or
    'inserted'. This is a no-op if the load is not currently rolled back.
    """
    store = Store(spark, root)
    _require_live_tables(store)
    before = Store(spark, root)
    withdrawn_ids = store.notes.get(WITHDRAWN_LOADS, [])
    if batch_id in withdrawn_ids:
        store.notes[WITHDRAWN_LOADS] = [
            other_id for other_id in withdrawn_ids if other_id != batch_id
        ]
        # Rewrite the partition so that jobs that skipped the withdrawn load pick it up as new.
        restored_quotes = store.replace_partitions(
            RAW_QUOTES, store.read(RAW_QUOTES, [batch_id])
        )
        as_of = get_watermark(store, LIVE_DAILY)
        stage_updates(
            store,
            filter_valid_quotes(restored_quotes, as_of, start=start),
            as_of,
            pricing,
        )
        store.publish()
    return _diff_snapshots(before, store, pricing)


def compact_store(spark: SparkSession, root: str) -> list[str]:
    """Compact tables that span multiple writes and return their names. Readers see no change.

    The raw layer is not compacted. Like every job, this publishes last, so it is safe to interrupt.
    """
    store = Store(spark, root)
    tables = [table for table in store.tables().values() if table != RAW_QUOTES]
    compacted = run_concurrently(
        spark, *(partial(store.compact, table) for table in tables)
    )
    if any(compacted):
        store.publish()
    return [
        table.name for table, was_compacted in zip(tables, compacted) if was_compacted
    ]


def _require_live_tables(store: Store) -> None:
    if store.tables().get(DAILY.name) != LIVE_DAILY:
        raise ValueError(f"{store.root} has no price tables that take corrections")


class _AffectedRows:
    """The stored rows to recompute: each affected series from its first affected month onward."""

    def __init__(self, store: Store, affected_days: DataFrame, as_of: date):
        self._store, self._as_of = store, as_of
        months = affected_days.withColumn("price_date", F.trunc("price_date", "month"))
        self.starts = Cursors(first_valid_date(months))
        earliest = self.starts.rows.agg(F.min("first_date")).first()[0] or as_of
        self._years = range(earliest.year, as_of.year + 1)

    def restate(
        self, closes: DataFrame, pricing: Pricing, *, trust_stored: bool = True
    ) -> bool:
        """Recompute the affected rows and write those that changed. Return whether any did.

        Rows are rebuilt from ``closes`` and the source quotes of the stored daily rows. With
        ``trust_stored=False``, only the stored quote on each series' first recomputed day is used.
        """
        store = self._store
        starts = self.starts.rows
        load_no = self._store.notes[_LOAD_NO_KEY]

        def upsert_aggregates(table: Table, old: DataFrame, totals: DataFrame) -> None:
            changeset = _build_changeset(
                old, with_means(totals, pricing), pricing.columns, load_no
            )
            store.upsert(table, changeset, DAY_KEYS, deleted=F.isnull("n_days"))

        stored = self._read(LIVE_DAILY, self._years, "first_date")
        if trust_stored:
            stored = stored.withColumn("is_sound", F.lit(True))
        else:
            is_first = F.expr("price_date = first_date")
            stored = stored.join(starts, "symbol").withColumn("is_sound", is_first)
        with cached(
            _restate_days(stored, closes, self._as_of, pricing, load_no)
        ) as restated:
            daily = restated.where(F.isnotnull("seq"))
            changes = restated.where("has_changed").drop("has_changed")
            if not changes.count():
                return False
            partitions = {year // _YEARS_PER_MONTHLY_PARTITION for year in self._years}
            old_months = self._read(
                LIVE_MONTHLY, partitions, "trunc(first_date, 'year')"
            )
            old_years = self._read(LIVE_YEARLY, None, "first_date")
            months = period_totals(daily, "month", pricing, rounded=True)
            earlier_months = old_months.join(starts, "symbol").where(
                "price_date < first_date"
            )
            months = months.unionByName(earlier_months.select(*months.columns))
            run_concurrently(
                store.spark,
                lambda: store.upsert(
                    LIVE_DAILY, changes, DAY_KEYS, deleted=F.isnull("seq")
                ),
                lambda: upsert_aggregates(LIVE_MONTHLY, old_months, months),
                lambda: upsert_aggregates(
                    LIVE_YEARLY, old_years, roll_up(months, "year", pricing)
                ),
            )
        return True

    def _read(
        self, table: Table, partitions: Collection[int] | None, since_expr: str
    ) -> DataFrame:
        starts = self.starts.rows

        def filter_affected(rows: DataFrame) -> DataFrame:
            if not fits_broadcast(starts):
                rows = prune_before_start(
                    rows, starts.selectExpr("symbol", f"{since_expr} AS price_date")
                )
            return rows.join(starts, "symbol").where(f"price_date >= {since_expr}")

        return self._store.read(table, partitions, filter_affected)


def _build_daily_rows(closes: DataFrame, as_of: date, pricing: Pricing) -> DataFrame:
    return build_daily_prices(closes, as_of, pricing).select(
        *CLOSE_COLUMNS, *pricing.columns
    )


def _restate_days(
    stored: DataFrame, closes: DataFrame, as_of: date, pricing: Pricing, load_no: int
) -> DataFrame:
    """Recompute every affected day with a ``has_changed`` flag. Deleted days have null values.

    Stored rows and new closes are unioned and shuffled once by symbol, which avoids a join.
    """

    def build_price_array(close_col: str) -> Column:
        return F.array(*karat_prices(close_col, pricing).values())

    prices = F.array(*pricing.columns)
    quote = F.struct("ts", "seq", "close_usd")
    # Shuffle stored prices only when they cannot be derived from their close.
    mismatched_prices = F.when(
        ~prices.eqNullSafe(build_price_array("close_usd")), prices
    ).alias("odd_prices")
    combined = stored.select(
        *CLOSE_COLUMNS, "is_sound", _LOAD_NO_KEY, mismatched_prices
    ).unionByName(
        closes.select(*CLOSE_COLUMNS, F.lit(True).alias("is_sound")),
        allowMissingColumns=True,
    )
    old = F.when(
        F.isnotnull(_LOAD_NO_KEY),
        F.struct(quote.alias("quote"), _LOAD_NO_KEY, "odd_prices"),
    )
    timeline = (
        repartition_by_input_size(combined, "symbol")
        .groupBy(*DAY_KEYS)
        .agg(
            F.max(F.when(F.col("is_sound"), quote)).alias("quote"),
            F.max(old).alias("old"),
        )
        .withColumn("quote", F.max("quote").over(cumulative_window()))
        .select("*", "quote.*")
    )
    prices_match = prices.eqNullSafe(
        F.coalesce("old.odd_prices", build_price_array("old.quote.close_usd"))
    )
    return (
        forward_fill_calendar(with_prices(timeline, pricing), as_of)
        .withColumn("old", F.when(~is_forward_filled(), F.col("old")))
        .select(
            *CLOSE_COLUMNS,
            *pricing.columns,
            F.when(prices_match, F.col(f"old.{_LOAD_NO_KEY}"))
            .otherwise(load_no)
            .alias(_LOAD_NO_KEY),
            (~(prices_match & F.expr("quote <=> old.quote"))).alias("has_changed"),
        )
    )


def _build_live_tables(store: Store, daily: DataFrame, pricing: Pricing) -> None:
    def write_table(table: Table, rows: DataFrame) -> DataFrame:
        return store.replace(
            table, rows.withColumn(_LOAD_NO_KEY, F.lit(store.notes[_LOAD_NO_KEY]))
        )

    months = period_totals(
        write_table(LIVE_DAILY, daily), "month", pricing, rounded=True
    )
    years = roll_up(
        write_table(LIVE_MONTHLY, with_means(months, pricing)), "year", pricing
    )
    write_table(LIVE_YEARLY, with_means(years, pricing))


def _build_changeset(
    old: DataFrame, new: DataFrame, price_cols: Sequence[str], load_no: int
) -> DataFrame:
    """Return the inserted and updated rows, plus a null-valued tombstone for each deleted row."""

    def build_equality_expr(columns: Sequence[str]) -> str:
        return " AND ".join(f"old.{name} <=> new.{name}" for name in columns)

    value_cols = new.drop(*DAY_KEYS).columns
    return (
        old.alias("old")
        .join(new.alias("new"), list(DAY_KEYS), "full")
        .where(f"NOT ({build_equality_expr(value_cols)})")
        .selectExpr(
            *DAY_KEYS,
            *(f"new.{name}" for name in value_cols),
            f"IF({build_equality_expr(price_cols)}, old.{_LOAD_NO_KEY}, {load_no}) AS {_LOAD_NO_KEY}",
        )
    )


def _diff_snapshots(before: Store, after: Store, pricing: Pricing) -> DataFrame:
    """Diff two snapshots, reading only the ranges patched in between, as no others can differ."""

    def read_versions(table: Table) -> list[DataFrame]:
        patches = after.patched_since(table, before.version)
        split = split_by_change_range(patches, DAY_KEYS)
        partitions = table.partitions_of(patches)
        return [
            store.read(table, partitions, lambda rows: split(rows)[0])
            for store in (before, after)
        ]

    reads = (
        partial(read_versions, table)
        for table in (LIVE_DAILY, LIVE_MONTHLY, LIVE_YEARLY)
    )
    old, new = (
        PriceTables(*tables).stacked(pricing)
        for tables in zip(*run_concurrently(after.spark, *reads))
    )
    first_price_col = pricing.columns[0]
    join_keys = ["grain", *DAY_KEYS]
    return (
        old.alias("old")
        .join(new.alias("new"), join_keys, "full")
        .where(
            " OR ".join(f"NOT old.{price} <=> new.{price}" for price in pricing.columns)
        )
        .selectExpr(
            *join_keys,
            f"CASE WHEN new.{first_price_col} IS NULL THEN 'deleted' "
            f"WHEN old.{first_price_col} IS NULL THEN 'inserted' ELSE 'updated' END AS outcome",
            f"old.{first_price_col} AS old_{first_price_col}",
            *(f"new.{price}" for price in pricing.columns),
        )
    )
