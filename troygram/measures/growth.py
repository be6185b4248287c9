"""Price KPIs and growth metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troygram.functions.dates import Grain, day_after, period_end
from troygram.functions.means import count_from_total, mean_from_total, price_total
from troygram.functions.pricing import percent_change
from troygram.operators.calendar import date_window
from troygram.operators.prices import unpivot_karats
from troygram.settings import KARATS, SERIES_KEYS, price_column

DAYS_PER_YEAR = 365.25


def price_kpis(history: DataFrame, karats: Sequence[int] = KARATS) -> DataFrame:
    """Compute first, latest, lowest, highest and mean price and total growth per series and karat.

    If the lowest or highest price occurs more than once, its earliest date is reported.
    """
    kpis = (
        history.repartition("symbol")
        .groupBy("symbol")
        .agg(F.array(*map(_karat_kpis, karats)).alias("cards"))
        .select("symbol", F.inline("cards"))
    )
    return kpis.where(count_from_total("total") > 0).select(
        "symbol",
        "karat",
        count_from_total("total").alias("n_days"),
        "first_date",
        "first_price",
        "latest_date",
        "latest_price",
        F.col("low.price_date").alias("low_date"),
        F.col("low.price").alias("low_price"),
        F.col("high.price_date").alias("high_date"),
        (-F.col("high.negated")).alias("high_price"),
        mean_from_total("total").alias("mean_price"),
        percent_change("latest_price", "first_price").alias("growth_pct"),
    )


def _karat_kpis(karat: int) -> Column:
    """Aggregate one karat's prices into a struct of total, first, latest, low and high."""
    price = price_column(karat)
    priced_date = f"IF({price} IS NULL, NULL, price_date)"
    return F.struct(
        F.lit(karat).alias("karat"),
        price_total(price).alias("total"),
        F.expr(f"min({priced_date}) AS first_date"),
        F.expr(f"min_by({price}, {priced_date}) AS first_price"),
        F.expr(f"max({priced_date}) AS latest_date"),
        F.expr(f"max_by({price}, {priced_date}) AS latest_price"),
        F.expr(
            f"min(IF({price} IS NULL, NULL, struct({price} AS price, price_date))) AS low"
        ),
        F.expr(
            f"min(IF({price} IS NULL, NULL, struct(-{price} AS negated, price_date))) AS high"
        ),
    )


def period_change(
    prices: DataFrame, price: str, grain: Grain, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``prev_price``, ``change_sar`` and ``change_pct`` to series with one row per period.

    Each row is compared with the immediately preceding period. If it is missing, all three are null.
    """
    window = date_window(keys)
    next_period_end = period_end(day_after("price_date"), grain)
    is_adjacent = F.lag(next_period_end).over(window) == F.col("price_date")
    prev_price = F.when(is_adjacent, F.lag(price).over(window))
    return prices.withColumn("prev_price", prev_price).withColumns(
        {
            "change_sar": F.col(price) - F.col("prev_price"),
            "change_pct": percent_change(price, "prev_price"),
        }
    )


def yoy_growth(yearly: DataFrame, karats: Sequence[int] = KARATS) -> DataFrame:
    """Compute the year-over-year change in each karat's mean price, in SAR and in percent."""
    return period_change(
        unpivot_karats(yearly, karats), "price", "year", ["symbol", "karat"]
    ).selectExpr(
        "symbol",
        "karat",
        "price_date AS year_end",
        "price AS mean_price",
        "prev_price AS prev_mean",
        "change_sar",
        "change_pct",
    )


def top_yoy_leaps(yearly: DataFrame, price: str = "sar_24k", k: int = 3) -> DataFrame:
    """Return each series' top ``k`` years by percentage growth, breaking ties by earliest year."""
    rank_window = Window.partitionBy("symbol").orderBy(
        F.desc("change_pct"), "price_date"
    )
    return (
        period_change(yearly, price, "year")
        .where(F.isnotnull("change_pct"))
        .withColumn("leap_rank", F.row_number().over(rank_window))
        .where(F.col("leap_rank") <= k)
        .selectExpr(
            "symbol",
            "leap_rank",
            "price_date AS year_end",
            f"{price} AS mean_price",
            "prev_price AS prev_mean",
            "change_pct",
        )
    )


def growth_leaders(closes: DataFrame, instruments: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top ``k`` series by year-over-year growth of their last close.

    Spark keeps only each task's top ``k`` rows per year before the shuffle, so no single task has
    to rank all series for a year.
    """
    series_window = Window.partitionBy("symbol").orderBy("price_year")
    is_adjacent = F.lag("price_year").over(series_window) == F.col("price_year") - 1
    rank_window = Window.partitionBy("price_year").orderBy(
        F.desc("growth_factor"), "symbol"
    )
    leaders = (
        closes.repartition("symbol")
        .groupBy("symbol", F.year("price_date").alias("price_year"))
        .agg(F.max_by("close_usd", "price_date").alias("last_close"))
        .withColumn(
            "prev_close", F.when(is_adjacent, F.lag("last_close").over(series_window))
        )
        .withColumn("growth_factor", F.try_divide("last_close", "prev_close"))
        .where(F.isnotnull("growth_factor"))
        .withColumn("growth_rank", F.row_number().over(rank_window))
        .where(F.col("growth_rank") <= k)
    )
    return leaders.join(instruments, "symbol", "left").select(
        "price_year",
        "growth_rank",
        "symbol",
        "title",
        "prev_close",
        "last_close",
        "growth_factor",
    )


def fit_growth_trend(closes: DataFrame, min_closes: int = 3) -> DataFrame:
    """Fit a log-linear least-squares trend to each series' positive closing prices."""
    points = closes.selectExpr(
        "symbol", "unix_date(price_date) AS x", "ln(close_usd) AS y"
    )
    moments = points.groupBy("symbol").agg(
        F.count("*").alias("n_closes"),
        F.expr("min(y) = max(y) AS is_flat"),
        F.expr("IF(min(y) = max(y), 0, regr_slope(y, x)) AS slope"),
        F.expr("max(x) - avg(x) AS days_past_centre"),
        F.expr("avg(y) AS centre"),
        F.expr("try_divide(var_pop(x), var_pop(y)) AS variance_ratio"),
    )
    return moments.where(F.col("n_closes") >= min_closes).select(
        "symbol",
        "n_closes",
        (F.col("slope") * DAYS_PER_YEAR).alias("log_growth_per_year"),
        F.expr("exp(centre + slope * days_past_centre) AS trend_close"),
        F.expr(
            "IF(is_flat, NULL, least(slope * slope * variance_ratio, 1)) AS r_squared"
        ),
    )
