"""Anomaly scoring of raw quotes, used to prioritise manual review."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import clip_symmetric, is_positive
from troygram.functions.dates import to_day
from troygram.functions.windows import sorted_array_median, sorted_values_at_offsets
from troygram.models.market_level import with_premium
from troygram.operators.calendar import date_window
from troygram.operators.lookups import lookup_join, with_instrument_label
from troygram.operators.skew import salted_join
from troygram.runtime import coalesce_for_sketching, materialize
from troygram.settings import JUMP_THRESHOLD

# Lower bound on each signal's spread, for feeds in which the signal has zero variance.
_MIN_SPREAD = {"price_move": 1e-3, "market_gap": 1e-3, "volume": 0.25, "lateness": 0.9}

# Fraction of quotes in each tail that can be outliers without widening the baseline.
# Bad prices are rare, but a feed can easily deliver a tenth of its quotes late.
_TAIL_PROBABILITIES = dict.fromkeys(_MIN_SPREAD, 0.01) | {"lateness": 0.25}

# Lookback windows, in quoted days, for a series' recent price and typical volume.
_RECENT_DAYS, _VOLUME_DAYS = 3, 10


def _daily_context(dated_quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return ``kind`` and the expected log price and volume per series and day.

    Expected values come from the series' own history and from the other series.
    """
    series_window = date_window()
    priced_quote = F.when(is_positive("close_usd"), F.struct("ts", "seq", "close_usd"))
    # Use the midrange because, unlike the mean, it is unaffected by duplicate quotes.
    daily_stats = dated_quotes.groupBy("symbol", "price_date").agg(
        F.max(priced_quote)["close_usd"].alias("close_usd"),
        F.expr("(max(log1p(volume)) + min(log1p(volume))) / 2 AS log_volume"),
    )
    lookback_cols = {
        "recent": sorted_values_at_offsets(
            "close_usd", series_window, range(-_RECENT_DAYS, 0)
        ),
        "usual_volume": F.avg("log_volume").over(
            series_window.rowsBetween(-_VOLUME_DAYS, -1)
        ),
    }
    # A new series has no premium history, so it gets the maximum tolerance.
    tolerance = F.when(F.isnull("usual_premium"), JUMP_THRESHOLD).otherwise(
        F.col("market_doubt")
    )
    context = (
        with_premium(materialize(daily_stats, "days"))
        .withColumns(lookback_cols)
        .select(
            "symbol",
            "price_date",
            F.log(sorted_array_median("recent")).alias("recent_level"),
            F.expr("market_level + coalesce(usual_premium, 0) AS fair_level"),
            F.least(tolerance, F.lit(JUMP_THRESHOLD)).alias("fair_slack"),
            "usual_volume",
        )
    )
    return with_instrument_label(context, instruments, "kind")


def quote_signals(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return deduplicated quotes with their instrument ``kind`` and four signals, null if unknown.

    The signals are the log deviations from the series' recent closes, from that day's market and
    from the series' typical volume, plus the ingestion delay in hours on a signed log scale.
    """
    dated_quotes = quotes.withColumn("price_date", to_day("ts"))
    context = _daily_context(dated_quotes, instruments)
    log_price = F.when(is_positive("close_usd"), F.log("close_usd"))
    gap = log_price - F.col("fair_level")
    signals = F.struct(
        (log_price - F.col("recent_level")).alias("price_move"),
        (gap - clip_symmetric(gap, F.col("fair_slack"))).alias("market_gap"),
        (F.log1p("volume") - F.col("usual_volume")).alias("volume"),
        F.expr("asinh(bigint(landed_at - ts) / 3600) AS lateness"),
    )
    # The context has a row for nearly every quote, so it must not be broadcast.
    ticks = dated_quotes.drop("batch_id")
    join_keys = ["symbol", "price_date"]
    return salted_join(ticks, context.hint("merge"), join_keys, distinct=True).select(
        "seq", "symbol", "kind", "ts", "close_usd", signals.alias("signals")
    )


def fit_baseline(signals: DataFrame) -> DataFrame:
    """Estimate each signal's lower quantile, median and upper quantile per instrument kind."""
    quantiles = (
        F.percentile_approx(
            f"signals.{name}", [tail_prob, 0.5, 1 - tail_prob], 1000
        ).alias(name)
        for name, tail_prob in _TAIL_PROBABILITIES.items()
    )
    return coalesce_for_sketching(signals).groupBy("kind").agg(*quantiles)


def _robust_z_score(name: str) -> Column:
    """Return a signal's robust z-score, with a separate scale per side as delays are skewed."""
    low, median, high = (f"{name}[{index}]" for index in range(3))
    tail_distance = (
        f"IF(signals.{name} < {median}, {median} - {low}, {high} - {median})"
    )
    spread = f"greatest({tail_distance} / {NormalDist().inv_cdf(1 - _TAIL_PROBABILITIES[name])}, {_MIN_SPREAD[name]})"
    return F.expr(f"coalesce((signals.{name} - {median}) / {spread}, 0)")


def score_signals(
    signals: DataFrame, baseline: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score quotes against a baseline from :func:`fit_baseline`, possibly fitted on other quotes.

    ``anomaly_score`` is the Euclidean norm of the four z-scores and ``main_signal`` names the
    largest in magnitude. ``needs_review`` is set if the score exceeds ``threshold`` or the quote
    has no positive price.
    """
    score = F.expr(
        f"sqrt({' + '.join(f'{name}_z * {name}_z' for name in _MIN_SPREAD)})"
    )
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in _MIN_SPREAD
    )
    has_valid_price = F.coalesce(is_positive("close_usd"), F.lit(False))
    return (
        lookup_join(signals, baseline, ["kind"])
        .withColumns({f"{name}_z": _robust_z_score(name) for name in _MIN_SPREAD})
        .select(
            "seq",
            "symbol",
            "kind",
            "ts",
            "close_usd",
            *(f"{name}_z" for name in _MIN_SPREAD),
            score.alias("anomaly_score"),
            F.when(has_valid_price, F.expr(f"greatest({magnitudes}).name"))
            .otherwise("no_price")
            .alias("main_signal"),
            (~has_valid_price | (score > threshold)).alias("needs_review"),
        )
    )


def score_quotes(
    quotes: DataFrame, instruments: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Fit a baseline per instrument kind on all quotes, then score each quote against it."""
    signals = materialize(quote_signals(quotes, instruments), "signals")
    return score_signals(signals, fit_baseline(signals), threshold)
