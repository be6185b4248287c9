"""Consistency checks across a day's karat prices, which all derive from one pure gold price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.pricing import karat_price, round_price
from troygram.operators.filters import keep_where
from troygram.operators.prices import unpivot_karats
from troygram.settings import KARATS, PURE_KARAT, price_column


def find_karat_mismatches(
    history: DataFrame, karats: Sequence[int] = KARATS, tolerance: float = 0.01
) -> DataFrame:
    """Return the prices that differ from the value derived from 24K by more than rounding error."""
    alloy_karats = [karat for karat in karats if karat != PURE_KARAT]
    compared = unpivot_karats(history, alloy_karats).select(
        "symbol",
        "price_date",
        "karat",
        F.col("price").alias("stored_price"),
        karat_price("sar_24k", F.col("karat")).alias("expected_price"),
    )
    return compared.where(F.expr("abs(stored_price - expected_price)") > tolerance)


def suggest_karat_repairs(
    history: DataFrame, karats: Sequence[int] = KARATS, tolerance: float = 0.02
) -> DataFrame:
    """Suggest a ``repaired_price`` for each price that is null or disagrees with the consensus.

    Each positive price implies a pure gold price and votes for the day's implied prices within
    ``tolerance`` of it. The highest karat with the most votes becomes the ``source_karat`` for the
    day's repairs, so an incorrect 24K price is also detected. Days with a tied vote are skipped.
    """
    implied_prices = {
        f"pure_{karat}": F.expr(
            f"IF({name} > 0, {name} / ({karat} / {PURE_KARAT}), NULL)"
        )
        for karat, name in zip(karats, map(price_column, karats))
    }

    def build_candidate_sql(karat: int) -> str:
        votes = (
            f"IF(abs({other} - pure_{karat}) <= {tolerance}D, 1, 0)"
            for other in implied_prices
        )
        return f"struct({' + '.join(votes)} AS votes, {karat} AS karat, pure_{karat} AS pure)"

    # Each karat in a winning group gets one vote per member, so more leaders than votes is a tie.
    n_leaders = F.expr(
        "size(ballots) - size(array_remove(ballots.votes, source.votes))"
    )
    vote_results = (
        history.withColumns(implied_prices)
        .withColumn(
            "ballots", F.expr(f"array({', '.join(map(build_candidate_sql, karats))})")
        )
        .withColumn("source", F.array_max("ballots"))
        .withColumn("is_decided", n_leaders <= F.col("source.votes"))
        .select(
            "symbol", "price_date", *map(price_column, karats), "source", "is_decided"
        )
    )
    consensus_days = keep_where(vote_results, F.col("is_decided"))
    matches_consensus = (
        F.expr(f"abs(price / (karat / {PURE_KARAT}) - source.pure)") <= tolerance
    )
    return (
        unpivot_karats(consensus_days, karats)
        .where(~F.coalesce(matches_consensus, F.lit(False)))
        .select(
            "symbol",
            "price_date",
            "karat",
            F.col("price").alias("stored_price"),
            round_price(karat_price("source.pure", F.col("karat"))).alias(
                "repaired_price"
            ),
            F.col("source.karat").alias("source_karat"),
        )
    )
