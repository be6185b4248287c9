"""Tests for readers and writers. All corrupt files and malformed lines are synthetic."""

import math
import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.builders import (
    day,
    make_history_df,
    quotes,
    collect_sorted_rows,
    make_sheets_df,
    table,
)
from tests.odd_tables import SYMBOLS
from tests.sessions import get_query_plan, settings_changed
from troygram import schemas
from troygram.operators.history import clean_daily
from troygram.sources.database import file_database, open_table
from troygram.sources.feed_lines import parse_lines
from troygram.sources.quote_files import land_quote_files, scan_quotes
from troygram.sources.tables import UnreadableTableError, read_or_empty, read_sheets


def test_unreadable_sheets_return_empty_only_in_tolerant_mode(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "corrupt").mkdir()
    (tmp_path / "corrupt" / "part-0.parquet").write_text("junk")
    for name in ("missing", "empty", "corrupt"):
        with pytest.raises(UnreadableTableError):
            read_sheets(spark, str(tmp_path / name))
        result = read_sheets(spark, str(tmp_path / name), tolerant=True)
        assert (result.schema, result.count()) == (schemas.STORED_DAILY, 0)
    with pytest.raises(UnreadableTableError):
        read_or_empty(spark, str(tmp_path / "corrupt"), schemas.STORED_DAILY, [])
    assert {path.name for path in tmp_path.rglob("*")} == {
        "empty",
        "corrupt",
        "part-0.parquet",
    }


def test_partially_corrupt_sheets_raise_instead_of_dropping_rows(spark, tmp_path):
    make_sheets_df(spark, [("2024-01-01", "240")]).write.parquet(
        str(tmp_path / "daily")
    )
    (tmp_path / "daily" / "part-9.parquet").write_text("junk")
    with pytest.raises((PySparkException, Py4JJavaError), match="part-9"):
        read_sheets(spark, str(tmp_path / "daily")).collect()


@pytest.mark.parametrize("column", ["date_text", "sar_21k"])
def test_read_sheets_raises_on_missing_required_column(spark, root, column):
    make_sheets_df(spark, [("2024-01-01", "240")]).drop(column).write.parquet(root)
    with pytest.raises(UnreadableTableError, match=column):
        read_sheets(spark, root)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_landed_quotes_round_trip_across_time_zones(spark, root, file_format):
    in_range = [("2018-11-04 00:00:00.000001", 0.1 + 0.2, symbol) for symbol in SYMBOLS]
    edge_cases = [
        ("2018-11-04", math.inf),
        ("2018-11-05", 1),
        ("2018-11-03 23:59:59.999999", 1),
    ]
    land_quote_files(
        quotes(spark, in_range + edge_cases + [("2018-11-04", 1, "AG")]),
        root,
        file_format,
    )
    expected = collect_sorted_rows(quotes(spark, in_range + [("2018-11-04", None)]))

    with settings_changed(spark, {"spark.sql.session.timeZone": "Asia/Riyadh"}):
        result = scan_quotes(
            spark, root, file_format, SYMBOLS, day("2018-11-04"), day("2018-11-05")
        )
        assert collect_sorted_rows(result) == expected
    empty_df = scan_quotes(
        spark, root, file_format, ["AU"], day("2030-01-01"), day("2031-01-01")
    )
    assert (empty_df.schema, empty_df.count()) == (schemas.QUOTES, 0)
    assert "EqualTo(symbol,AU)" in get_query_plan(empty_df)


def test_scan_prunes_month_partitions_outside_date_range(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    land_quote_files(
        quotes(spark, [("2024-01-31", 1), ("2024-02-01", 2)]),
        str(landing_dir),
        "parquet",
    )
    for path in landing_dir.glob("month=202402/*.parquet"):
        path.write_text("junk")
    result = scan_quotes(
        spark, str(landing_dir), "parquet", ["AU"], day("2024-01-01"), day("2024-02-01")
    )
    assert collect_sorted_rows(result, "close_usd") == [(1,)]


def test_unquoted_json_numbers_preserve_original_text(spark):
    fields = [
        '"symbol":1.50,"volume":-0',
        '"symbol" : 1e3 ,"volume":10',
        r'"s\u0079mbol":2.0',
    ]
    texts = [f'{{{fragment},"ts":"2024-01-02","close":5}}' for fragment in fields]
    lines = table(
        spark, schemas.FEED_LINES, [(1, "drop", "json", 1, text) for text in texts]
    )
    expected = [("1.50", None), ("1e3", 10), ("2.0", None)]
    assert collect_sorted_rows(parse_lines(lines), "symbol", "volume") == expected


def get_parse_outcomes(spark, file_format, texts):
    rows = [
        (line_no, "drop", file_format, line_no, text)
        for line_no, text in enumerate(texts)
    ]
    result = parse_lines(table(spark, schemas.FEED_LINES, rows))
    return {
        text: outcome
        for text, *outcome in collect_sorted_rows(
            result, "line_text", "status", "volume"
        )
    }


def test_csv_line_gets_first_matching_status(spark):
    expected = {
        "symbol,ts,close,volume": ["header", None],
        " AU , 2024-01-02 , -5 , 7 ": ["ok", 7],
        "AU,2024-01-02 10:00:00,2e3,": ["ok", None],
        'AU,2024-01-02,"2,000",7': ["malformed", None],
        "": ["malformed", None],
        " ,soon,x,7": ["no_symbol", None],
        "AU,2024-02-30,x,7": ["bad_time", None],
        "AU,2024-01-02,NaN,7": ["no_close", None],
    }
    assert get_parse_outcomes(spark, "csv", expected) == expected


def test_json_line_must_be_single_valid_object(spark):
    prefix = '{"symbol":"AU","ts":"2024-01-02"'
    valid_line = prefix + ',"close":2e3,"volume":7,"meta":{"close":"x"}}'
    malformed = [
        *(
            valid_line + suffix
            for suffix in (" x", valid_line, f",{valid_line}", "]", ",")
        ),
        *(
            prefix + suffix
            for suffix in ("", ',"close":NaN}', ',"close":1,}', ',"close":01}')
        ),
        *(valid_line.replace('"', "'"), f"[{valid_line}]", "null", "5", ""),
    ]
    expected = dict.fromkeys(malformed, ["malformed", None]) | {
        f" {valid_line} ": ["ok", 7],
        prefix + ',"close":" 5 ","volume":7.0}': ["ok", None],
        prefix + ',"Close":5}': ["no_close", None],
        prefix + ',"close":[5]}': ["no_close", None],
        prefix + ',"close":1e999}': ["no_close", None],
        '{"symbol":7,"ts":20240102}': ["bad_time", None],
        "{}": ["no_symbol", None],
    }
    assert get_parse_outcomes(spark, "json", expected) == expected


@pytest.fixture(params=["sqlite", "jdbc"])
def address(request, spark, tmp_path):
    """Return the URL of an embedded database, either file-based or in-memory in Spark's JVM."""
    if request.param == "sqlite":
        return file_database(spark, str(tmp_path))
    return f"jdbc:derby:memory:prices{uuid.uuid4().hex};create=true"


def test_overlapping_and_repeated_upserts_keep_one_row_per_symbol_and_date(
    spark, address
):
    first = [(symbol, "2018-11-04", 0.1 + 0.2, 1, None, -1e-300) for symbol in SYMBOLS]
    second = [("AU", "2018-11-04", 5, None, 5, 5), ("AU", "2018-11-05", 6, 6, 6, 6)]
    schema = make_history_df(spark, []).schema
    prices = open_table(spark, address)

    prices.upsert(table(spark, schema, []))
    assert prices.read().collect() == []
    for batch in (first, second, second):
        prices.upsert(table(spark, schema, batch))
    assert prices.read().dtypes == table(spark, schema, []).dtypes
    assert collect_sorted_rows(prices.read()) == collect_sorted_rows(
        table(spark, schema, first[1:] + second)
    )


def test_chunked_jdbc_merge_preserves_long_symbols(spark):
    jdbc_url = f"jdbc:derby:memory:prices{uuid.uuid4().hex};create=true"
    prices = replace(open_table(spark, jdbc_url, connections=3), rows_per_merge=20)
    initial_rows = [(f"S{i}", "2024-01-02", 1, 1, 1, 1) for i in range(100)]
    updated_rows = [
        (symbol, "2024-01-02", 2, 2, 2, 2)
        for symbol, *_ in [*initial_rows, ["é" * 600]]
    ]
    schema = make_history_df(spark, []).schema
    for batch in (initial_rows, updated_rows):
        prices.upsert(table(spark, schema, batch))
    assert prices.read().rdd.getNumPartitions() == 3
    assert collect_sorted_rows(prices.read()) == collect_sorted_rows(
        table(spark, schema, updated_rows)
    )


def test_open_table_rejects_unsupported_urls_and_unsafe_table_names(spark):
    with pytest.raises(ValueError, match="starts with"):
        open_table(spark, "prices.db")
    with pytest.raises(ValueError, match="plain SQL name"):
        open_table(spark, "sqlite:prices.db", "daily; --")
