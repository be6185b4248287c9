"""Run the gold price jobs. Every command can be safely rerun after a failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from troygram import schemas
from troygram.plans import dashboard, exports, layers, restatement, takeover
from troygram.plans import refresh as refresh_plans
from troygram.plans.arrivals import RAW_QUOTES, raw_quotes
from troygram.plans.price_tables import DAILY
from troygram.queries.catalog import named_queries
from troygram.session import build_session
from troygram.sources.database import open_table
from troygram.sources.store import Store
from troygram.sources.tables import read_sheets
from troygram.streaming import cursors as cursor_streams
from troygram.streaming import tables as table_streams
from troygram.streaming.refresh import keep_price_tables
from troygram.streaming.runner import watch_folder

_STREAM_JOBS = {
    "price-tables": keep_price_tables,
    "dedupe": table_streams.dedupe_quotes,
    "daily-bars": table_streams.keep_daily_bars,
    "latest-prices": table_streams.keep_latest_prices,
    "feed-prices": table_streams.keep_feed_prices,
    "filled-days": cursor_streams.emit_filled_days,
    "jumps": cursor_streams.emit_jumps,
    "late-quotes": cursor_streams.emit_late_quotes,
}


def _open_quotes(spark: SparkSession, path: str) -> DataFrame | Store:
    """Return the store at ``path`` if it has a raw layer, otherwise read the path as Parquet."""
    store = Store(spark, path)
    return (
        store
        if store.has(RAW_QUOTES)
        else spark.read.schema(schemas.QUOTES).parquet(path)
    )


def _read_quotes(spark: SparkSession, path: str) -> DataFrame:
    source = _open_quotes(spark, path)
    return raw_quotes(source) if isinstance(source, Store) else source


def backfill(
    spark: SparkSession, quotes: str, root: str, as_of: date | None = None
) -> None:
    """Build the daily, monthly and yearly tables from all quotes."""
    tables = refresh_plans.backfill(_read_quotes(spark, quotes), root, as_of)
    print(f"published; {tables.count_days()} daily rows")


def refresh(
    spark: SparkSession,
    quotes: str,
    root: str,
    sheets: str | None = None,
    as_of: date | None = None,
    by_arrival: bool = False,
    tolerant: bool = False,
) -> None:
    """Append missing days to each series and update the monthly and yearly means."""
    stored_sheets = read_sheets(spark, sheets, tolerant=tolerant) if sheets else None
    result = refresh_plans.refresh(
        _open_quotes(spark, quotes),
        root,
        as_of,
        sheets=stored_sheets,
        by_arrival=by_arrival,
    )
    print(f"{result.outcome}; {result.daily_rows} daily rows")


def update(
    spark: SparkSession,
    quotes: str,
    root: str,
    as_of: date | None = None,
    tails_only: bool = False,
) -> None:
    """Incrementally update gap-free price tables, writing only the changed rows."""
    source = _open_quotes(spark, quotes)
    tables = restatement.update_price_tables(
        source, root, as_of, take_late=not tails_only
    )
    print(f"{tables.count_days()} daily rows")


def withdraw(spark: SparkSession, root: str, batch_id: int) -> None:
    """Roll back a bad load from the price tables. The root must also contain the raw layer."""
    print(f"{restatement.roll_back_load(spark, root, batch_id).count()} rows changed")


def restore(spark: SparkSession, root: str, batch_id: int) -> None:
    """Reapply a rolled-back load to the price tables, using its current raw-layer data."""
    print(f"{restatement.restore_load(spark, root, batch_id).count()} rows changed")


def compact(spark: SparkSession, root: str) -> None:
    """Compact each table's small incremental writes into one."""
    print(
        f"compacted: {', '.join(restatement.compact_store(spark, root)) or 'nothing'}"
    )


def import_sheet(
    spark: SparkSession,
    sheet: str,
    frame: str,
    symbol: str,
    root: str,
    as_of: date | None = None,
) -> None:
    """Import one series from its CSV sheet and a vendor's CSV prices."""
    tables = takeover.import_sheet(
        sheet, spark.read.csv(frame, header=True), symbol, root, as_of
    )
    print(f"published; {tables.count_days()} daily rows")


def land(spark: SparkSession, quotes: str, root: str) -> None:
    """Ingest complete loads of quotes into the raw layer."""
    layers.ingest_raw(_read_quotes(spark, quotes), root)


def rebuild_clean(
    spark: SparkSession, quotes: str, root: str, as_of: date | None = None
) -> None:
    """Rebuild the clean layer from all quotes with a positive price."""
    layers.rebuild_clean(_read_quotes(spark, quotes), root, as_of)


def extend_clean(
    spark: SparkSession,
    quotes: str,
    root: str,
    as_of: date | None = None,
    by_arrival: bool = False,
) -> None:
    """Incrementally update the clean layer, replacing forward-filled days with newer prices."""
    layers.extend_clean(_open_quotes(spark, quotes), root, as_of, by_arrival=by_arrival)


def ingest(spark: SparkSession, lines: str, root: str) -> None:
    """Parse vendor CSV and JSON lines into typed quotes and quarantine the rejected lines."""
    lines_df = spark.read.schema(schemas.FEED_LINES).parquet(lines)
    accepted_df, rejected_df = layers.ingest_lines(lines_df, root)
    print(f"{accepted_df.count()} lines accepted, {rejected_df.count()} rejected")


def load_downloads(
    spark: SparkSession, downloads: str, root: str, as_of: date | None = None
) -> None:
    """Ingest vendor responses, then rebuild the clean layer and price tables from full history."""
    dashboard.land_downloads(
        spark.read.schema(schemas.DOWNLOADS).parquet(downloads), root
    )
    tables = dashboard.rebuild_from_downloads(spark, root, as_of)
    print(f"published; {tables.count_days()} daily rows")


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    root: str,
    instruments: str | None = None,
    as_of: date | None = None,
    files_per_batch: int = 1000,
) -> None:
    """Process the files that arrived since the streaming job last ran, then stop."""
    run_job = _STREAM_JOBS[job]
    if job == "latest-prices":
        if not instruments:
            raise SystemExit("latest-prices needs --instruments")
        run_job = partial(
            run_job,
            instruments=spark.read.schema(schemas.INSTRUMENTS).parquet(instruments),
        )
    schema = schemas.FEED_LINES if job == "feed-prices" else schemas.QUOTES
    run_job(watch_folder(spark, inbox, schema, files_per_batch), root, as_of=as_of)


def export(
    spark: SparkSession, root: str, output: str, mode: str = "errorifexists"
) -> None:
    """Write the published price tables as CSV sheets."""
    daily_df = Store(spark, root).read(DAILY)
    for sheet, folder in exports.export_sheets(daily_df, output, mode=mode).items():
        print(f"{sheet}\t{folder}")


def refresh_export(
    spark: SparkSession, quotes: str, output: str, mode: str, as_of: date | None = None
) -> None:
    """Append missing days to exported CSV sheets, using the sheets as the only state."""
    has_updates = exports.refresh_export(
        _read_quotes(spark, quotes), output, as_of, mode=mode
    )
    print("exported" if has_updates else "nothing to add")


def to_database(
    spark: SparkSession,
    root: str,
    address: str,
    since: date | None = None,
    connections: int = 4,
) -> None:
    """Upsert the published daily prices into a SQL database."""
    daily_df = Store(spark, root).read(DAILY)
    table = open_table(spark, address, connections=connections)
    table.upsert(daily_df.where(daily_df.price_date >= since) if since else daily_df)


def folders(spark: SparkSession, root: str) -> None:
    """List each table's current folders, and the unused ones that may be cleaned up."""
    store = Store(spark, root)
    for name, table in store.tables().items():
        for folder in store.folders(table):
            print(f"{name}\tcurrent\t{folder}")
        for folder in store.unlisted_folders(table):
            print(f"{name}\tunused\t{folder}")


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    as_of: date | None = None,
) -> None:
    """Run a named query and either show the first rows or write the full result as Parquet."""
    named_query = named_queries()[name]
    if as_of and not named_query.takes_as_of:
        raise SystemExit(f"{name} does not depend on a date")
    result_df = (
        named_query.run(spark, data, as_of) if as_of else named_query.run(spark, data)
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


_COMMANDS = (
    backfill,
    refresh,
    update,
    withdraw,
    restore,
    compact,
    import_sheet,
    land,
    rebuild_clean,
    extend_clean,
    ingest,
    load_downloads,
    stream,
    export,
    refresh_export,
    to_database,
    folders,
    query,
)

# Each command parameter maps to a CLI option, which is required unless the parameter has a default.
_OPTIONS = {
    "quotes": {"help": "Parquet table of quotes, or a root with a raw layer"},
    "sheets": {
        "help": "Parquet table of daily sheets, imported by the first run that publishes"
    },
    "lines": {"help": "Parquet table of vendor lines"},
    "downloads": {"help": "Parquet table of vendor responses"},
    "instruments": {"help": "Parquet table of instruments"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "data": {"help": "folder of input tables"},
    "root": {"help": "folder under which tables are published"},
    "output": {"help": "folder to write to"},
    "address": {"help": "jdbc:... or sqlite:<file>"},
    "as_of": {
        "help": "the day to treat as today, as yyyy-mm-dd",
        "type": date.fromisoformat,
    },
    "since": {
        "help": "the first day to load, as yyyy-mm-dd",
        "type": date.fromisoformat,
    },
    "by_arrival": {
        "help": "scan only what landed since the last such run",
        "action": "store_true",
    },
    "tolerant": {
        "help": "backfill if the sheets are missing or corrupt",
        "action": "store_true",
    },
    "tails_only": {
        "help": "ignore quotes older than a series' last one",
        "action": "store_true",
    },
    "mode": {
        "help": "Spark's save mode for the sheets",
        "choices": ["errorifexists", "overwrite"],
    },
    "sheet": {
        "help": "CSV file with the columns Date, SAR_24K, SAR_22K, SAR_21K and SAR_18K"
    },
    "frame": {"help": "CSV file with the columns Date and Close"},
    "symbol": {"help": "the name of the series"},
    "batch_id": {"help": "the load to withdraw or restore", "type": int},
    "files_per_batch": {"help": "the most files that one batch takes in", "type": int},
    "connections": {"help": "how many JDBC connections work side by side", "type": int},
    "job": {"choices": list(_STREAM_JOBS)},
    "name": {
        "help": "see the list command",
        "choices": list(named_queries()),
        "metavar": "NAME",
    },
}


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        is_required = parameter.default is parameter.empty
        options = {"required": True} if is_required else {"default": parameter.default}
        parser.add_argument(flag, **options, **_OPTIONS[parameter.name])
    parser.set_defaults(command=command)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("troygram", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, named_query in named_queries().items():
            print(f"{name:32}{named_query.summary}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("troygram").setLevel(logging.INFO)
    command(SparkSession.getActiveSession() or build_session(), **options)
