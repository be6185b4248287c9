"""Stateful streaming jobs that process each series in arrival order, with one state row per series.

Batches must arrive in ``seq`` order; the order within a batch does not matter. The state is unioned
with each batch as one extra row per series that sorts before its quotes, so results do not depend
on batch boundaries and redelivered quotes are recognised as already processed. A quote that arrives
in a later batch than its successors cannot be evaluated in sequence. It is recorded in the
``<output>_out_of_order`` table and a warning is logged.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.pricing import relative_difference
from troygram.operators.calendar import forward_fill_calendar, is_forward_filled
from troygram.operators.closes import CLOSE_COLUMNS, daily_closes, filter_valid_quotes
from troygram.operators.sequences import Sequences
from troygram.runtime import run_concurrently
from troygram.settings import JUMP_THRESHOLD, as_of_date
from troygram.sources.store import Store, Table
from troygram.streaming.runner import run_stream, filter_unseen

logger = logging.getLogger(__name__)

FILLED_DAYS = Table("filled_days")
JUMPS = Table("jumps")
LATE_QUOTES = Table("late_quotes")


def _follow(
    valid_quotes: DataFrame,
    root: str,
    state_cols: Mapping[str, Column],
    emit: Callable[[DataFrame], DataFrame],
    output: Table,
) -> None:
    """Track the per-series maximum of each state column and append the output of ``emit``.

    ``emit`` receives the batch's quotes with each state column and ``prior_<name>``, its maximum
    over the series' earlier quotes. It also receives the state rows, which have the state columns
    but a null ``seq``.
    """
    state_table = Table(f"{output.name}_cursors")

    def append_output(rows: DataFrame, store: Store) -> None:
        prior_cols = {f"prior_{name}": F.col(name) for name in state_cols}
        sequences = Sequences.of(rows, ["symbol"], "seq").with_running_max(prior_cols)
        store.append(output, emit(sequences.rows))

    def process_batch(batch: DataFrame, store: Store) -> None:
        rows = batch.withColumns(state_cols)
        if store.has(state_table):
            rows = rows.unionByName(store.read(state_table), allowMissingColumns=True)
        cursors = rows.groupBy("symbol").agg(
            *(F.max(name).alias(name) for name in state_cols)
        )
        run_concurrently(
            store.spark,
            lambda: append_output(rows, store),
            lambda: store.replace(state_table, cursors),
            lambda: _check_order(batch, store, output.name),
        )

    run_stream(valid_quotes.select(*CLOSE_COLUMNS), root, output.name, process_batch)


def _check_order(batch: DataFrame, store: Store, job_name: str) -> None:
    """Record unseen quotes at or below the ``seq`` high watermark as out of order."""
    seen = Table(f"{job_name}_seen")
    watermark_key = f"{job_name}_highest_seq"
    min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return
    watermark = store.notes.get(watermark_key, min_seq - 1)
    if min_seq <= watermark:
        out_of_order = filter_unseen(
            batch.where(F.col("seq") <= watermark), store, seen
        ).distinct()
        if n_out_of_order := out_of_order.count():
            logger.warning("%s got %d quotes out of order", job_name, n_out_of_order)
            store.append(Table(f"{job_name}_out_of_order"), out_of_order)
    store.append(seen, batch.select("seq"))
    store.notes[watermark_key] = max(watermark, max_seq)


def emit_filled_days(stream: DataFrame, root: str, as_of: date | None = None) -> None:
    """Append a forward-filled daily series to ``FILLED_DAYS``.

    A day is finalized when a quote for a later day arrives. Quotes for finalized days are ignored.
    """

    def emit(rows: DataFrame) -> DataFrame:
        on_time = rows.where(
            "(to_date(quote.ts) < to_date(prior_quote.ts)) IS NOT TRUE"
        )
        quotes = on_time.selectExpr(
            "symbol", "to_date(quote.ts) AS price_date", "quote.*"
        )
        return forward_fill_calendar(daily_closes(quotes), None).select(
            "symbol",
            "price_date",
            F.col("close_usd").alias("usd_ounce"),
            is_forward_filled().alias("is_filled"),
        )

    state_cols = {"quote": F.struct("ts", "seq", "close_usd")}
    _follow(
        filter_valid_quotes(stream, as_of_date(as_of)),
        root,
        state_cols,
        emit,
        FILLED_DAYS,
    )


def emit_jumps(
    stream: DataFrame,
    root: str,
    as_of: date | None = None,
    threshold: float = JUMP_THRESHOLD,
) -> None:
    """Append quotes whose relative price change exceeds ``threshold`` to ``JUMPS``.

    Each quote is compared with the previous one in its series. Late quotes are ignored.
    """

    def emit(rows: DataFrame) -> DataFrame:
        on_time = rows.where("ts > prior_newest.ts").selectExpr(
            "seq",
            "symbol",
            "ts",
            "close_usd",
            "~prior_newest.seniority AS prev_seq",
            "prior_newest.close_usd AS prev_close",
            "close_usd / prior_newest.close_usd AS ratio",
        )
        return on_time.where(relative_difference("close_usd", "prev_close") > threshold)

    # Invert `seq` so that ties on the latest timestamp resolve to the first quote delivered.
    state_cols = {"newest": F.expr("struct(ts, ~seq AS seniority, close_usd)")}
    _follow(
        filter_valid_quotes(stream, as_of_date(as_of), positive=True),
        root,
        state_cols,
        emit,
        JUMPS,
    )


def emit_late_quotes(stream: DataFrame, root: str, as_of: date | None = None) -> None:
    """Append quotes dated before the latest date seen in their series to ``LATE_QUOTES``."""

    def emit(rows: DataFrame) -> DataFrame:
        return rows.where(
            "seq > prior_last_seq AND price_date < prior_last_date"
        ).selectExpr(
            "seq",
            "symbol",
            "price_date",
            "close_usd",
            "prior_last_date AS cursor_date",
            "datediff(prior_last_date, price_date) AS days_behind",
        )

    state_cols = {"last_date": F.col("price_date"), "last_seq": F.col("seq")}
    _follow(
        filter_valid_quotes(stream, as_of_date(as_of)),
        root,
        state_cols,
        emit,
        LATE_QUOTES,
    )
