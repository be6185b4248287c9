"""End-to-end CLI tests that invoke commands as a scheduler would."""

import sqlite3
from contextlib import closing

import pytest

from tests.builders import quotes, collect_sorted_rows
from troygram.cli import main
from troygram.plans.layers import CLEAN_PRICES
from troygram.sources.store import Store
from troygram.sources.tables import UnreadableTableError
from troygram.streaming.tables import LATEST_PRICES


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([command, *flags])
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def drop(spark, tmp_path):
    quotes(spark, [("2024-01-26", 2000), ("2024-01-29", 2030)]).write.parquet(
        f"{tmp_path}/drop"
    )
    return tmp_path / "drop"


def test_ingests_refreshes_and_exports_quotes(run, drop, root, tmp_path):
    run("land", quotes=drop, root=root)
    assert (
        run("backfill", quotes=root, root=root, as_of="2024-01-28")
        == "published; 3 daily rows"
    )
    assert (
        run("refresh", quotes=root, root=root, as_of="2024-01-30")
        == "published; 5 daily rows"
    )
    assert run("refresh", quotes=root, root=root) == "nothing to add; 5 daily rows"

    assert run("export", root=root, output=tmp_path / "sheets").startswith(
        "Daily_Prices\t"
    )
    assert "monthly_averages\tunused\t" in run("folders", root=root)
    run(
        "to-database",
        root=root,
        address=f"sqlite:{tmp_path}/prices.db",
        since="2024-01-30",
    )
    with closing(sqlite3.connect(tmp_path / "prices.db")) as connection:
        loaded_rows = connection.execute(
            "SELECT price_date, sar_24k FROM daily_prices"
        ).fetchall()
    assert loaded_rows == [("2024-01-30", 244.75)]


def test_invalid_sheets_path_fails_before_publishing(run, drop, root, tmp_path):
    with pytest.raises(UnreadableTableError):
        run("refresh", quotes=drop, root=root, sheets=tmp_path / "mistyped")
    assert run("folders", root=root) == ""


def test_updates_corrects_and_compacts_live_tables(run, drop, root):
    run("land", quotes=drop, root=root)
    assert run("update", quotes=root, root=root, as_of="2024-01-30") == "5 daily rows"
    assert run("withdraw", root=root, batch_id=1) == "7 rows changed"
    assert run("restore", root=root, batch_id=1) == "7 rows changed"
    assert run("withdraw", root=root, batch_id=1) == "7 rows changed"
    assert run("compact", root=root).startswith("compacted: daily_prices")
    assert run("backfill", quotes=root, root=root) == "published; 0 daily rows"


def test_rebuilds_and_extends_clean_layer(spark, run, drop, root):
    run("rebuild-clean", quotes=drop, root=root, as_of="2024-01-27")
    run("extend-clean", quotes=drop, root=root, as_of="2024-01-29")
    assert collect_sorted_rows(Store(spark, root).read(CLEAN_PRICES), "usd_ounce") == [
        (2000,)
    ] * 3 + [(2030,)]


def test_ingests_vendor_feeds_and_downloads(run, data_root, root):
    sample_dir = data_root / "sf0.001"
    lines_path = sample_dir / "feed_lines.parquet"
    downloads_path = sample_dir / "downloads.parquet"
    assert not run("ingest", lines=lines_path, root=root).startswith("0 ")
    assert run("ingest", lines=lines_path, root=root) == "0 lines accepted, 0 rejected"
    assert run("load-downloads", downloads=downloads_path, root=root).startswith(
        "published"
    )


def test_streaming_job_processes_all_available_input(spark, run, drop, root, odd_dir):
    with pytest.raises(SystemExit, match="needs --instruments"):
        run("stream", job="latest-prices", inbox=drop, root=root)
    instruments_path = f"{odd_dir}/instruments.parquet"
    run(
        "stream",
        job="latest-prices",
        inbox=drop,
        root=root,
        instruments=instruments_path,
    )
    assert collect_sorted_rows(Store(spark, root).read(LATEST_PRICES), "sar_24k") == [
        (244.75,)
    ]


def test_lists_named_queries_and_runs_with_as_of_date(spark, run, odd_dir, root):
    assert "daily_closes  " in run("list")
    run("query", name="daily_closes", data=odd_dir, as_of="2000-01-01", output=root)
    assert collect_sorted_rows(
        spark.read.parquet(root).select("price_date").distinct()
    ) == [("2000-01-01",)]
