"""Jobs that publish tables derived from a price history."""

from pyspark.sql import DataFrame

from troygram.measures.time_intelligence import with_period_means
from troygram.operators.history import merge_increment
from troygram.quality.history import find_nonpositive_rows, filter_positive_prices
from troygram.runtime import cached, run_concurrently
from troygram.sources.store import Store, Table

MERGED_HISTORY = Table("merged_history")
ACCEPTED_PRICES = Table("accepted_prices")
QUARANTINED_PRICES = Table("quarantined_prices")
DASHBOARD_MODEL = Table("dashboard_model")


def _publish(table: Table, rows: DataFrame, root: str) -> DataFrame:
    store = Store(rows.sparkSession, root)
    written = store.replace(table, rows)
    store.publish()
    return written


def publish_merged_history(
    history: DataFrame, new_rows: DataFrame, root: str
) -> DataFrame:
    """Publish the history merged with the new rows for dates it does not already contain."""
    return _publish(MERGED_HISTORY, merge_increment(history, new_rows), root)


def publish_dashboard_model(
    history: DataFrame, instruments: DataFrame, root: str
) -> DataFrame:
    """Publish daily rows with their monthly and yearly means and instrument title and venue."""
    labels = instruments.select("symbol", "title", "venue")
    return _publish(
        DASHBOARD_MODEL, with_period_means(history).join(labels, "symbol", "left"), root
    )


def quarantine_nonpositive(
    history: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Publish the rows whose prices are all positive, quarantine the rest, and return both."""
    store = Store(history.sparkSession, root)
    with cached(history):
        accepted, quarantined = run_concurrently(
            store.spark,
            lambda: store.replace(ACCEPTED_PRICES, filter_positive_prices(history)),
            lambda: store.replace(QUARANTINED_PRICES, find_nonpositive_rows(history)),
        )
    store.publish()
    return accepted, quarantined
