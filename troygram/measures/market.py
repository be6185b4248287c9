"""Cross-series aggregates: by venue, by kind, against the benchmark and for the whole market."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import period_end, period_label, to_day
from troygram.functions.means import (
    sum_totals,
    count_from_total,
    mean_from_total,
    price_total,
)
from troygram.operators.closes import consecutive_close_pairs
from troygram.operators.lookups import with_instrument_label
from troygram.operators.sequences import lookup_as_of_values
from troygram.operators.skew import salted_join

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    return F.explode(F.array(*(period_label(date_col, grain) for grain in grains)))


def _quantiles(
    value: Column | str, percentiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return one aggregate per named percentile, from one sketch with rank error ``1 / accuracy``."""
    estimates = F.percentile_approx(value, list(percentiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(percentiles)]


def venue_rollup(
    history: DataFrame, instruments: DataFrame, price_col: str = "sar_24k"
) -> DataFrame:
    """Aggregate positive prices by venue and by month, quarter, year and all time, with subtotals.

    Rows are pre-aggregated per series, so counting them gives an exact distinct count and the
    subtotals expand monthly rather than daily rows.
    """
    rollup_aggs = [
        sum_totals("total").alias("total"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    ]
    per_series = (
        history.where(F.col(price_col) > 0)
        .repartition("symbol")
        .groupBy("symbol", period_end("price_date", "month").alias("month_end"))
        .agg(
            price_total(price_col).alias("total"),
            F.min(price_col).alias("low_price"),
            F.max(price_col).alias("high_price"),
        )
        .withColumn(
            "period_label",
            _explode_periods("month_end", ("month", "quarter", "year", "all")),
        )
        .groupBy("symbol", "period_label")
        .agg(*rollup_aggs)
    )
    return (
        with_instrument_label(per_series, instruments, "venue")
        .groupingSets(
            [["venue", "period_label"], ["period_label"]], "venue", "period_label"
        )
        .agg(F.count("*").alias("n_symbols"), *rollup_aggs)
        .select(
            F.isnull("venue").alias("all_venues"),
            F.expr("coalesce(venue, 'all') AS venue"),
            "period_label",
            count_from_total("total").alias("n_rows"),
            "n_symbols",
            "low_price",
            "high_price",
            mean_from_total("total").alias("mean_price"),
        )
    )


def benchmark_premium(
    valid_quotes: DataFrame, benchmark: str, max_age: timedelta = timedelta(hours=96)
) -> DataFrame:
    """Compute each non-benchmark series' monthly mean ratio to the as-of benchmark quote.

    A benchmark quote stays valid for ``max_age``, which covers a long weekend by default.
    """
    is_benchmark = F.col("symbol") == benchmark
    other_quotes = valid_quotes.where(~is_benchmark).select(
        "seq", "symbol", "ts", "close_usd"
    )
    # Replicate each benchmark quote to every year it is valid in, so years are independent.
    benchmark_quotes = valid_quotes.where(is_benchmark).select(
        F.explode(F.sequence(F.year("ts"), F.year(F.col("ts") + max_age))).alias(
            "year"
        ),
        "ts",
        F.struct("ts", "seq", "close_usd").alias("partner"),
    )
    lookup_keys = other_quotes.select(F.year("ts").alias("year"), "ts")
    as_of_matches = lookup_as_of_values(
        lookup_keys, benchmark_quotes, "year", "ts", "partner"
    )
    # There can be an as-of match for every tick, so the matches must not be broadcast.
    joined = salted_join(
        other_quotes.distinct(), as_of_matches.hint("merge"), ["ts"], like=other_quotes
    )
    is_fresh = F.col("ts") - F.col("partner.ts") <= max_age
    ratio = F.when(is_fresh, F.try_divide("close_usd", "partner.close_usd"))
    return joined.groupBy(
        "symbol", period_end(to_day("ts"), "month").alias("month_end")
    ).agg(
        F.count("*").alias("n_quotes"),
        F.count(ratio).alias("n_paired"),
        F.avg(ratio).alias("mean_ratio"),
    )


def price_bands(valid_quotes: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the yearly 5th, 50th and 95th tick price percentiles, per series and market-wide."""
    ticks = valid_quotes.selectExpr(
        "seq", "symbol", "year(price_date) AS price_year", "close_usd"
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        ticks.distinct()
        .groupingSets(
            [["symbol", "price_year"], ["price_year"]], "symbol", "price_year"
        )
        .agg(
            F.count("*").alias("n_quotes"),
            *_quantiles("close_usd", percentiles, accuracy),
        )
        .selectExpr(
            "symbol IS NULL AS whole_market",
            "coalesce(symbol, 'all') AS symbol",
            "price_year",
            "n_quotes",
            *percentiles,
        )
    )


def series_counts(valid_quotes: DataFrame) -> DataFrame:
    """Estimate distinct counts of series and series-days per month, per year and overall.

    Only monthly HyperLogLog sketches are shuffled; they are merged for the longer periods.
    """
    hashed_keys = {
        "n_symbols": F.xxhash64("symbol"),
        "n_symbol_days": F.xxhash64("symbol", "price_date"),
    }
    monthly_sketches = valid_quotes.groupBy(
        period_end("price_date", "month").alias("month_end")
    ).agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashed_keys.items()
        ),
    )
    return (
        monthly_sketches.withColumn(
            "period_label", _explode_periods("month_end", ("month", "year", "all"))
        )
        .groupBy("period_label")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
    )


def jump_thresholds(
    closes: DataFrame, instruments: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate the p50, p99 and p99.9 of absolute daily returns per instrument kind and year."""
    abs_returns = consecutive_close_pairs(closes).selectExpr(
        "symbol",
        "year(price_date) AS price_year",
        "abs(close_usd / prev_close - 1) AS move",
    )
    percentiles = {"p50": 0.5, "p99": 0.99, "p999": 0.999}
    return (
        with_instrument_label(abs_returns, instruments, "kind")
        .groupBy("kind", "price_year")
        .agg(F.count("*").alias("n_moves"), *_quantiles("move", percentiles, accuracy))
    )
