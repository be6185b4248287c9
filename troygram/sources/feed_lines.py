"""Parse lines from vendor CSV and JSON files. Malformed lines never fail the job."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from troygram.functions.parsing import coerce_count, coerce_numeric, coerce_timestamp
from troygram.operators.filters import keep_where
from troygram.schemas import FEED_FIELDS

QUOTE_FIELDS = ("symbol", "ts", "close_usd", "volume")

_CSV_HEADER = ",".join(FEED_FIELDS.names)
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match a schema field name (which may use JSON Unicode escapes) with an unquoted numeric value.
_KEYS = "|".join(
    "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    for name in FEED_FIELDS.names
)
_BARE_NUMBER = (
    rf'("(?:{_KEYS})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'
)


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, a struct of the feed fields as strings, or null for a malformed line.

    A CSV line must contain exactly those fields, unquoted. A JSON line must be a single object.
    """
    line = F.col("line_text")
    file_format = F.col("file_format")
    # `from_json` ignores content after the first value. To detect it, wrap the line in an array
    # with a unique sentinel. The line is valid only if the sentinel parses as the second element.
    sentinel = uuid.uuid4().hex
    # `from_json` also normalizes numbers (1.50 becomes 1.5), so quote them to preserve their text.
    quoted = F.regexp_replace(line, _BARE_NUMBER, '$1"$2"')
    wrapped = F.concat(F.lit("["), quoted, F.lit(f',{{"symbol":"{sentinel}"}}]'))
    objects = F.from_json(wrapped, ArrayType(FEED_FIELDS), _STANDARD_JSON)
    raw_columns = {
        "_cells": F.when(file_format == "csv", F.split(line, ",")),
        "_objects": F.when(file_format == "json", objects),
    }
    cells = [
        F.get("_cells", index).alias(name)
        for index, name in enumerate(FEED_FIELDS.names)
    ]
    csv_row = F.when(F.size("_cells") == len(cells), F.struct(*cells))
    json_row = F.when(F.get("_objects", 1)["symbol"] == sentinel, F.get("_objects", 0))
    return lines.withColumns(raw_columns).withColumn(
        "_fields", F.coalesce(csv_row, json_row)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column and the typed quote fields, which are null unless status is 'ok'.

    Rejected lines get the first status that applies: 'header', 'malformed', 'no_symbol',
    'bad_time' or 'no_close'. Lines in an unknown format are treated as malformed.
    """
    typed = _with_raw_fields(lines).withColumns(
        {
            "symbol": F.trim("_fields.symbol"),
            "ts": coerce_timestamp("_fields.ts"),
            "close_usd": coerce_numeric("_fields.close"),
            "volume": coerce_count("_fields.volume"),
        }
    )
    status = (
        F.when(
            (F.col("file_format") == "csv") & (F.col("line_text") == _CSV_HEADER),
            "header",
        )
        .when(F.isnull("_fields"), "malformed")
        .when(F.coalesce("symbol", F.lit("")) == "", "no_symbol")
        .when(F.isnull("ts"), "bad_time")
        .when(F.isnull("close_usd"), "no_close")
        .otherwise("ok")
    )
    return typed.withColumn("status", status).selectExpr(
        *lines.columns,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in QUOTE_FIELDS),
    )


def accepted_quotes(parsed: DataFrame) -> DataFrame:
    """Return the typed quotes from the valid lines."""
    quotes = parsed.select("line_id", *QUOTE_FIELDS, "status")
    return keep_where(quotes, F.col("status") == "ok").drop("status")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location and rejection ``reason``."""
    return parsed.where("status != 'ok'").selectExpr(
        "line_id", "file_name", "line_no", "line_text", "status AS reason"
    )
