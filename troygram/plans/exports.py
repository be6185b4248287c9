"""Export the three price tables as CSV sheets at fixed paths, and refresh them with no other state.

These jobs take Spark's save ``mode``. They replace an existing export only if the caller passes
'overwrite', and even then fail if a sheet's directory contains anything other than export files.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.functions.dates import format_iso_date
from troygram.operators.calendar import date_window
from troygram.operators.history import clean_daily
from troygram.operators.periods import complete_periods, period_means
from troygram.operators.prices import build_daily_prices, project_daily
from troygram.operators.resume import Cursors, last_stored_date
from troygram.runtime import (
    cached,
    materialize,
    run_concurrently,
    repartition_by_input_size,
)
from troygram.settings import HISTORY_START, STANDARD_PRICING, Pricing, as_of_date
from troygram.sources.files import FileSystem
from troygram.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from troygram.sources.imports import read_exported_sheet

# The sheet names that the dashboard loads.
DAILY_SHEET = "Daily_Prices"
MONTHLY_SHEET = "Monthly_Averages"
YEARLY_SHEET = "Yearly_Averages"
SHEETS = (DAILY_SHEET, MONTHLY_SHEET, YEARLY_SHEET)

_DAILY_BACKUP_DIR = "_daily_copy"
_WRITER_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def export_sheets(
    history: DataFrame,
    root: str,
    pricing: Pricing = STANDARD_PRICING,
    mode: str = "errorifexists",
) -> dict[str, str]:
    """Write each sheet as CSV to ``<root>/<sheet>`` and return the directories by sheet name.

    Rows within a file are sorted by symbol and date. The daily sheet is written last.
    """
    spark = history.sparkSession
    output_dirs = {sheet: f"{root}/{sheet}" for sheet in SHEETS}
    for output_dir in output_dirs.values():
        _require_replaceable(output_dir, history)

    def write_sheet(sheet: str, rows: DataFrame) -> None:
        sorted_rows = project_daily(rows, pricing).sortWithinPartitions(
            "symbol", "price_date"
        )
        sorted_rows.write.save(output_dirs[sheet], "csv", mode, **WRITE_OPTIONS["csv"])

    # All three sheets reuse this single shuffle by symbol.
    with cached(
        repartition_by_input_size(project_daily(history, pricing), "symbol")
    ) as daily:
        aggregate_writes = (
            partial(
                write_sheet,
                sheet,
                complete_periods(period_means(daily, grain, pricing), grain),
            )
            for sheet, grain in ((MONTHLY_SHEET, "month"), (YEARLY_SHEET, "year"))
        )
        run_concurrently(spark, *aggregate_writes)
        write_sheet(DAILY_SHEET, daily)
    return output_dirs


def read_exported_sheets(
    spark: SparkSession, root: str, pricing: Pricing = STANDARD_PRICING
) -> DataFrame:
    """Read all exported sheets into one DataFrame with a ``sheet`` column."""
    schema = "symbol string, price_date date, " + ", ".join(
        f"{p} double" for p in pricing.columns
    )

    def read_sheet(sheet: str) -> DataFrame:
        rows = spark.read.load(f"{root}/{sheet}", "csv", schema, **READ_OPTIONS["csv"])
        return rows.select(F.lit(sheet).alias("sheet"), "*")

    return reduce(DataFrame.unionByName, map(read_sheet, SHEETS))


def read_export(
    spark: SparkSession, root: str, pricing: Pricing = STANDARD_PRICING
) -> DataFrame:
    """Read all exported rows, numbered by date within each ``sheet`` and series."""
    return read_exported_sheets(spark, root, pricing).select(
        "sheet",
        "symbol",
        format_iso_date("price_date").alias("date_text"),
        F.row_number()
        .over(date_window(["sheet", "symbol"]))
        .cast("bigint")
        .alias("row_no"),
        *pricing.columns,
    )


def refresh_export(
    quotes: DataFrame,
    root: str,
    as_of: date | None = None,
    *,
    mode: str,
    start: date = HISTORY_START,
    pricing: Pricing = STANDARD_PRICING,
) -> bool:
    """Append new days to the exported daily sheet and re-export. Return whether any were added.

    The extended history is first backed up next to the sheets. A run that finds a partially
    written daily sheet recovers from that backup.
    """
    spark = quotes.sparkSession
    as_of = as_of_date(as_of)
    backup_dir = f"{root}/{_DAILY_BACKUP_DIR}"
    fs = FileSystem(spark, root)

    def export_from_backup() -> None:
        export_sheets(spark.read.parquet(f"{backup_dir}/rows"), root, pricing, mode)

    if fs.exists(f"{backup_dir}/rows/_SUCCESS") and not fs.exists(
        f"{root}/{DAILY_SHEET}/_SUCCESS"
    ):
        export_from_backup()

    sheet = read_exported_sheet(spark, f"{root}/{DAILY_SHEET}", pricing.columns)
    cleaned = clean_daily(sheet, as_of, pricing.columns, few_repeats=True)
    history = materialize(cleaned.drop("row_id"), "sheet")
    closes = Cursors(last_stored_date(history)).pending_closes(quotes, as_of, start)
    new_rows = materialize(
        project_daily(build_daily_prices(closes, as_of, pricing), pricing), "days"
    )
    if new_rows.isEmpty():
        return False
    _require_replaceable(f"{backup_dir}/rows", quotes)
    history.unionByName(new_rows).write.parquet(
        f"{backup_dir}/rows", mode, **WRITE_OPTIONS["parquet"]
    )
    export_from_backup()
    return True


def _require_replaceable(output_dir: str, source: DataFrame) -> None:
    fs = FileSystem(source.sparkSession, output_dir)
    input_dirs = {path.rpartition("/")[0] for path in source.inputFiles()}
    if any(fs.is_inside(path, output_dir) for path in input_dirs):
        raise ValueError(f"{output_dir} holds the rows that are to be exported")
    if not all(
        name.lstrip(".").startswith(_WRITER_PREFIXES)
        for name in fs.list_names(output_dir)
    ):
        raise ValueError(f"{output_dir} holds files that no export wrote")
