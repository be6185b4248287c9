"""Edge-case rows for every input table. All data, including the malformed text, is synthetic.

Values are sampled from small pools so that ties, duplicates and boundary cases often coincide.
"""

import json
import math
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_arrow_table, day
from troygram.schemas import INPUT_TABLES

_FIRST_ID = 10**15

_PLAIN_SYMBOLS = [
    "AU",
    "au",
    "AU ",
    " AU",
    "AUBENCH",
    "all",
    "null",
    "",
    "#AU",
    "ذهب",
    "🥇",
]
SYMBOLS = [*_PLAIN_SYMBOLS, 'A,"U"', '"', "A\\", "A\nU", "A\r\nU", "AU\r", "\tAU"]

_BOUNDARY_DAYS = """
    1999-12-30 1999-12-31 2000-01-01 2018-11-04 2023-02-28 2024-02-28 2024-02-29 2024-12-31
    2025-01-01 2025-02-28 2025-12-28 2025-12-31 2026-01-01 2026-01-22 2026-01-23 2026-01-24
    2026-01-25 2026-01-26""".split()
_TIMES = [time(0), time(0), time(0, 0, 0, 1), time(12), time(23, 59, 59, 999_999)]
_DELAY_HOURS = [0, 0, 0, 1, 24, 25, 96, 1000, 9000, -1, -50]
_EDGE_CASE_CLOSES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    1e-9,
    3e10,
    2009.0,
    2009.0,
]

_DATE_FORMATS = [
    " %Y-%m-%d ",
    "%Y-%m-%d 23:59:59",
    "%Y/%m/%d",
    "%d.%m.%Y",
    "%Y-%m-%dT10:00:00",
]
_INVALID_DATES = [
    "",
    "2025-02-29",
    "2025-1-2",
    "2025-01-02 24:00:00",
    "2025-01-02\n",
    "45000",
    "٢٠٢٥",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-3.5",
    "+.5",
    "7.",
    "1.015",
    "0.125",
    " 240.1 ",
    "2.4E2",
    "25e9",
    "240.12501",
]
_INVALID_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "inf",
    "1e999",
    "1f",
    "0x1p3",
    "1_0",
    "\t5",
    "٢٤٠",
    ".",
]


def _random_date(rng: Random) -> date:
    if rng.random() < 0.3:
        return day(rng.choice(_BOUNDARY_DAYS))
    return date(2026, 2, 1) - timedelta(days=rng.randrange(rng.choice([90, 900])))


def _random_timestamp(rng: Random) -> datetime:
    return datetime.combine(_random_date(rng), rng.choice(_TIMES))


def _random_close(rng: Random) -> float | None:
    is_edge_case = rng.random() < 0.3
    return (
        rng.choice(_EDGE_CASE_CLOSES) if is_edge_case else round(rng.gauss(2000, 90), 2)
    )


def _random_date_cell(rng: Random, edge_case_rate: float = 0.2) -> str:
    if rng.random() > edge_case_rate:
        return str(_random_date(rng))
    return rng.choice(
        [_random_date(rng).strftime(fmt) for fmt in _DATE_FORMATS] + _INVALID_DATES
    )


def _random_number_cell(rng: Random, value: float) -> str:
    is_edge_case = rng.random() < 0.3
    return (
        rng.choice(_EDGE_CASE_NUMBERS + _INVALID_NUMBERS)
        if is_edge_case
        else f"{value:.2f}"
    )


def _generate_quotes(rng: Random) -> list[tuple]:
    timestamps = sorted(_random_timestamp(rng) for _ in range(2500))
    rows = []
    for seq, ordered_ts in enumerate(timestamps, start=_FIRST_ID):
        ts = _random_timestamp(rng) if rng.random() < 0.05 else ordered_ts
        arrival_ts = ts + timedelta(hours=rng.choice(_DELAY_HOURS))
        symbol = "AU" if rng.random() < 0.4 else rng.choice(SYMBOLS)
        volume = rng.choice([None, 0, -1, 10, 500])
        batch_id = rng.choice([-1, 9001, 9002])
        rows.append((seq, symbol, ts, _random_close(rng), volume, batch_id, arrival_ts))
    singleton_symbol_rows = [
        (-3, "UNPRICED", "2025-05-05", None, None, 9001, "2025-05-05"),
        (-2, "SINGLE", "2026-01-25", 2000.0, None, 9001, "2026-01-25"),
        (-1, "BYGONE", "1999-12-31", 290.0, None, 9001, "2026-01-25"),
    ]
    return rows + rng.sample(rows, 200) + singleton_symbol_rows


def _generate_stored_daily(rng: Random) -> list[tuple]:
    def generate_price_cells() -> list[str | None]:
        price_24k = rng.gauss(240, 10)
        prices = [
            _random_number_cell(rng, price_24k * karat / 24)
            for karat in (24, 22, 21, 18)
        ]
        return prices if rng.random() < 0.9 else [None] * 4

    notes = [None, None, "", ' checked,\n"twice" ']
    rows = [
        (
            rng.choice(SYMBOLS[1:]),
            _random_date_cell(rng),
            *generate_price_cells(),
            rng.choice(notes),
        )
        for _ in range(2000)
    ]
    rows += [
        ("BYGONE", "1999-12-29", "35"),
        ("JUNK", None, "1"),
        ("AU", "2025-06-30", None, "9"),
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows, start=_FIRST_ID)]


def _generate_downloads(rng: Random) -> list[tuple]:
    def generate_bar(bar_date: date) -> dict | None:
        levels = rng.choice([None, [], [None, 5.0], *[[_random_close(rng), 5.0]] * 6])
        ts = (
            str(bar_date)
            if rng.random() < 0.95
            else rng.choice([None, _random_date_cell(rng, 1)])
        )
        fields = {"ts": ts, "close_usd": _random_close(rng), "close_levels": levels}
        return fields if rng.random() < 0.99 else None

    def generate_response() -> tuple:
        start = _random_date(rng)
        end = start + timedelta(days=rng.choice([-2, 0, 1, 7, 7, 30]))
        offsets = rng.choices(range(-3, 25), k=rng.randrange(7))
        bars = [generate_bar(start + timedelta(days=offset)) for offset in offsets]
        request = (
            rng.choice(SYMBOLS),
            start,
            end,
            _random_timestamp(rng),
            rng.random() < 0.5,
        )
        return (*request, bars if rng.random() < 0.9 else None)

    return [(_FIRST_ID + i, *generate_response()) for i in range(400)]


def _generate_feed_lines(rng: Random) -> list[tuple]:
    def generate_line(file_format: str) -> str:
        fields = {
            "symbol": rng.choice(_PLAIN_SYMBOLS),
            "ts": _random_date_cell(rng),
            "close": _random_number_cell(rng, rng.gauss(2000, 90)),
            "volume": rng.choice(
                ["7", " 7 ", "007", "", "-7", "7.0", "9" * 18, "9" * 19]
            ),
        }
        text = ",".join(fields.values()) if file_format == "csv" else json.dumps(fields)
        malformed_lines = [
            "",
            "null",
            "symbol,ts,close,volume",
            text[:-9],
            f"{text},{text}",
            f"[{text}]",
        ]
        return text if rng.random() < 0.85 else rng.choice(malformed_lines)

    formats = rng.choices(["csv", "json", "CSV"], [10, 10, 1], k=800)
    return [
        (
            _FIRST_ID + line_number,
            f"odd.{file_format}",
            file_format,
            line_number,
            generate_line(file_format),
        )
        for line_number, file_format in enumerate(formats, start=1)
    ]


def _generate_instruments(rng: Random) -> list[tuple]:
    venues = [None, "all", "unknown", "VNA", "vna"]
    kinds = [None, "unknown", "future", "Future"]
    return [
        (symbol, rng.choice([None, "Bar"]), rng.choice(venues), rng.choice(kinds))
        for symbol in [*SYMBOLS, "UNQUOTED", "SINGLE"]
        if symbol not in ("AUBENCH", "au")
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "quotes": _generate_quotes(rng),
        "stored_daily": _generate_stored_daily(rng),
        "downloads": _generate_downloads(rng),
        "feed_lines": _generate_feed_lines(rng),
        "instruments": _generate_instruments(rng),
        "load_batches": [(9001, "2026-01-01"), (9003, "2026-01-02")],
        "market_holidays": [
            ("all", "2025-12-25"),
            ("all", "2025-12-25"),
            ("vna", "2026-01-24"),
        ],
        "currency_pegs": [
            ("ZERO", 0.0),
            ("BELOW", -1.0),
            ("NAN", math.nan),
            ("sar", 3.0),
        ],
        "tax_rates": [("nan", math.nan), ("endless", math.inf), ("rebate", -0.1)],
        "karat_grades": [(0,), (9,)],
    }


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int = 0) -> None:
    """Copy each sample table to ``output_dir`` with the edge-case rows appended."""
    for name, rows in generate_edge_case_rows(seed).items():
        edge_cases = make_arrow_table(INPUT_TABLES[name], rows)
        sample = pq.read_table(sample_dir / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
