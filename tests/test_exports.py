"""Tests for exporting, resuming from and importing CSV sheets."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.builders import day, make_history_df, quotes, collect_sorted_rows, table
from troygram.plans.exports import export_sheets, read_export, refresh_export
from troygram.settings import PRICE_COLUMNS

HEADER = "Date,SAR_24K,SAR_22K,SAR_21K,SAR_18K"
TICKS = [
    ("2023-12-30", 2000, 'A,"U" '),
    ("2024-01-01", 2010, 'A,"U" '),
    ("2024-01-02", 5, ""),
]


def test_overwrite_replaces_previous_export_with_sorted_csv_files(spark, root):
    export_sheets(make_history_df(spark, [("2020-01-01", 9)], "OLD"), root)
    daily_rows = [(f"2024-01-{day_of_month:02}", 1.5) for day_of_month in range(1, 21)]
    new_history_df = make_history_df(spark, daily_rows[::-1], 'A,"U" ').repartition(4)
    with pytest.raises(AnalysisException, match="already exists"):
        export_sheets(new_history_df, root)
    output_dirs = export_sheets(new_history_df, root, mode="overwrite")

    assert list(output_dirs) == ["Daily_Prices", "Monthly_Averages", "Yearly_Averages"]
    assert spark.read.csv(f"{root}/Daily_Prices", header=True).count() == 20
    assert collect_sorted_rows(
        read_export(spark, root).select("symbol").distinct()
    ) == [('A,"U" ',)]
    largest_file = max(
        Path(output_dirs["Daily_Prices"]).glob("*.csv"),
        key=lambda path: path.stat().st_size,
    )
    header, *csv_rows = csv.reader(largest_file.read_text().splitlines())
    assert header == ["symbol", "price_date", *PRICE_COLUMNS]
    assert csv_rows == [
        ['A,"U" ', price_date, "1.5", "", "", ""] for price_date, _ in daily_rows
    ]


def test_export_refuses_to_overwrite_input_or_unrelated_files(spark, root):
    history_df = make_history_df(spark, [("2024-01-01", 9)])
    history_df.write.parquet(f"{root}/Daily_Prices")
    with pytest.raises(ValueError, match="holds the rows"):
        export_sheets(
            spark.read.parquet(f"{root}/Daily_Prices"), root, mode="overwrite"
        )
    Path(root, "Daily_Prices", "notes.txt").touch()
    with pytest.raises(ValueError, match="no export wrote"):
        export_sheets(history_df, root, mode="overwrite")
    assert Path(root, "Daily_Prices", "notes.txt").exists()
