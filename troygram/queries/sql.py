"""DuckDB SQL fragments shared by the queries' SQL statements.

Constants are deliberately duplicated here so that the SQL does not inherit bugs from the library.
"""

from collections.abc import Callable

TODAY = "DATE '2026-01-25'"
START = "DATE '2000-01-01'"
KARATS = (24, 22, 21, 18)
PRICES = "sar_24k, sar_22k, sar_21k, sar_18k"
SERIES_WINDOW = "PARTITION BY symbol ORDER BY price_date"


def per_karat(template: Callable[[int], str]) -> str:
    return ", ".join(map(template, KARATS))


def round_to_cents(value: str) -> str:
    """Round ``value`` to cents: multiply by 100, round half to even and divide by 100."""
    scaled = f"({value} * 100)"
    is_tie = f"abs({scaled} - trunc({scaled})) = 0.5"
    return f"(if({is_tie}, 2 * round({scaled} / 2), round({scaled})) / 100)"


def gram_price(close: str, karat: int | str = 24) -> str:
    return round_to_cents(
        f"{close} / 31.1034768::DOUBLE * 3.75::DOUBLE * ({karat} / 24)"
    )


def gram_prices(close: str = "close_usd") -> str:
    return per_karat(lambda karat: f"{gram_price(close, karat)} AS sar_{karat}k")


def exact_mean(price: str, over: str = "") -> str:
    """Compute the decimal mean with 128-bit integer arithmetic, rounding half to even."""
    units = f"replace({price}::VARCHAR::DECIMAL(38, 14)::VARCHAR, '.', '')::HUGEINT"
    total = f"sum({units}) {over}"
    divisor = f"(nullif(count({price}) {over}, 0) * 1000000000000::HUGEINT)"
    cents = f"(abs({total}) // {divisor})"
    remainder = f"(abs({total}) % {divisor})"
    return f"(sign({total}) * ({cents} + (2 * {remainder} + {cents} % 2 > {divisor})::INT) / 100)"


def exact_means() -> str:
    return per_karat(lambda karat: f"{exact_mean(f'sar_{karat}k')} AS sar_{karat}k")


def percent_change(price: str, base: str) -> str:
    return f"({price} / nullif({base}, 0) - 1) * 100"


def parse_number(column: str) -> str:
    """Trim a string column and parse it as a finite number, returning null if invalid."""
    text = f"trim({column}, ' ')"
    is_numeric = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a string strictly as ``yyyy-MM-dd[ HH:mm:ss]``, returning null if invalid."""
    value = f"try_cast({text} AS TIMESTAMP)"
    canonical_forms = (
        f"strftime({value}, '%Y-%m-%d'), strftime({value}, '%Y-%m-%d %H:%M:%S')"
    )
    return f"if({text} IN ({canonical_forms}) AND year({value}) BETWEEN 1 AND 9999, {value}, NULL)"


def year_end(day: str) -> str:
    return f"make_date(year({day}), 12, 31)"


def date_range(start: str, end: str) -> str:
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def valid_quotes(where: str = "true", through: str = TODAY) -> str:
    """Select distinct quotes with a finite price within the reporting date range."""
    return f"""
        SELECT DISTINCT *, ts::DATE AS price_date FROM quotes
        WHERE isfinite(close_usd) AND ts::DATE BETWEEN {START} AND {through} AND {where}"""


def latest_per_day(quotes: str) -> str:
    return f"""
        SELECT * FROM ({quotes})
        QUALIFY row_number() OVER (PARTITION BY symbol, price_date
                                   ORDER BY ts DESC, seq DESC) = 1"""


def forward_fill(closes: str = "closes", through: str = TODAY) -> str:
    """Forward-fill each series over a daily calendar starting at its first close."""
    return f"""
        SELECT d.symbol, d.price_date, c.price_date AS close_date, c.close_usd
        FROM (SELECT symbol, {date_range("min(price_date)", through)} AS price_date
              FROM {closes} GROUP BY symbol) d
        ASOF JOIN {closes} c ON d.symbol = c.symbol AND d.price_date >= c.price_date"""


def interpolate(closes: str = "closes") -> str:
    """Add a linearly interpolated ``usd_ounce`` and its ``fill_kind`` to the forward-filled days."""
    return f"""
        SELECT p.*,
               CASE WHEN p.price_date = p.close_date THEN 'observed'
                    WHEN n.close_usd IS NULL THEN 'carried' ELSE 'interpolated' END AS fill_kind,
               if(fill_kind = 'interpolated',
                  p.close_usd + (n.close_usd - p.close_usd)
                      * ((p.price_date - p.close_date) / (n.price_date - p.close_date)),
                  p.close_usd) AS usd_ounce
        FROM ({forward_fill(closes)}) p
        ASOF LEFT JOIN {closes} n ON p.symbol = n.symbol AND p.price_date < n.price_date"""


def period_averages(daily: str, grain: str) -> str:
    """Compute day counts and exact means for every month or year in each series' date range."""
    period_end = "last_day(price_date)" if grain == "month" else year_end("price_date")
    return f"""
        SELECT symbol, period_end AS price_date, count(d.price_date) AS n_days, {exact_means()}
        FROM (SELECT DISTINCT symbol, {period_end} AS period_end
              FROM (SELECT symbol, {date_range("min(price_date)", "max(price_date)")} AS price_date
                    FROM {daily} GROUP BY symbol))
        LEFT JOIN (SELECT *, {period_end} AS period_end FROM {daily}) d USING (symbol, period_end)
        GROUP BY symbol, period_end"""


def union_grains(daily: str) -> str:
    return f"""
        SELECT 'day' AS grain, symbol, price_date, {PRICES} FROM {daily}
        UNION ALL SELECT 'month', symbol, price_date, {PRICES} FROM ({period_averages(daily, "month")})
        UNION ALL SELECT 'year', symbol, price_date, {PRICES} FROM ({period_averages(daily, "year")})"""


def unpivot_karats(table: str) -> str:
    selects = (
        f"SELECT *, {k} AS karat, sar_{k}k AS price FROM {table}" for k in KARATS
    )
    return " UNION ALL ".join(selects)


# Shared common table expressions (CTEs).
VALID_QUOTES_CTE = f"counted AS ({valid_quotes()})"
POSITIVE_QUOTES_CTE = f"counted AS ({valid_quotes('close_usd > 0')})"
CLOSES_CTE = f"closes AS ({latest_per_day(valid_quotes())})"
POSITIVE_CLOSES_CTE = f"closes AS ({latest_per_day(valid_quotes('close_usd > 0'))})"
DAILY_CTE = f"daily AS (SELECT *, {gram_prices()} FROM ({forward_fill()}))"
LAGGED_CLOSES_CTE = f"""steps AS (
    SELECT *, lag(price_date) OVER ({SERIES_WINDOW}) AS prev_date,
           lag(close_usd) OVER ({SERIES_WINDOW}) AS prev_close
    FROM closes)"""
TYPED_CTE = f"""typed AS (
    SELECT row_id, symbol, note, {parse_timestamp("trim(date_text, ' ')")}::DATE AS price_date,
           {per_karat(lambda karat: f"{parse_number(f'sar_{karat}k')} AS sar_{karat}k")}
    FROM stored_daily)"""
HISTORY_CTE = f"""{TYPED_CTE}, history AS (
    SELECT * FROM typed WHERE price_date <= {TODAY} AND coalesce({PRICES}) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY row_id) = 1)"""
CURSORS_CTE = """cursors AS (
    SELECT symbol, max(price_date) AS last_date, count(*) AS history_rows
    FROM history GROUP BY symbol)"""
