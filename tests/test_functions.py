"""Tests for column expressions: parsing, rounding, conversion, date arithmetic and exact means."""

import math
from datetime import date, datetime, timezone
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.builders import collect_sorted_rows, table
from troygram.functions import dates, means, parsing, pricing
from troygram.functions.columns import finite_or_null, is_positive
from troygram.settings import Pricing, as_of_date


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate the expression with ``values`` as column ``x`` and return results in input order."""
    df = table(spark, f"place int, x {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", expression.alias("result"))
        )
    ]


def assert_maps(spark, data_type, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


def test_coerce_numeric_accepts_only_finite_ascii_numbers(spark):
    valid = {
        "240": 240.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "2.4E+2": 240.0,
        "0": 0.0,
    }
    invalid = ["", ".", "NaN", "inf", "1e999", "1,5", "SAR 5", "٢٤٠", None]
    invalid += ["1f", "0x1p3", "\t5", "5\n"]
    assert_maps(
        spark, "string", parsing.coerce_numeric("x"), valid | dict.fromkeys(invalid)
    )


def test_coerce_count_accepts_up_to_eighteen_digits(spark):
    cases = {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-7": None,
        "7.0": None,
        "": None,
    }
    assert_maps(spark, "string", parsing.coerce_count("x"), cases)


def test_coerce_date_accepts_only_valid_iso_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", " 2024-02-29 ", "2024-02-29 23:59:59"], "2024-02-29"
    )
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 24:00:00",
        "2024-02-29T10:00:00",
        None,
    ]
    assert_maps(
        spark, "string", parsing.coerce_date("x"), valid | dict.fromkeys(invalid)
    )


def test_coerce_date_supports_extra_formats(spark):
    expression = parsing.coerce_date("x", ["yyyy/MM/dd", "dd.MM.yyyy"])
    valid = dict.fromkeys(["2024/03/01", " 01.03.2024", "2024-03-01"], "2024-03-01")
    assert_maps(
        spark, "string", expression, valid | {"30.02.2024": None, "01x03x2024": None}
    )


def test_spreadsheet_date_requires_five_digit_serial(spark):
    cases = {
        "45292": "2024-01-01",
        "00001": "1899-12-31",
        "4529": None,
        "45292.5": None,
    }
    assert_maps(spark, "string", parsing.spreadsheet_date("x"), cases)


def test_parse_timestamp_preserves_time_in_session_dst_gap(spark):
    cases = {
        "2018-11-04": "2018-11-04 00:00:00",
        "2018-11-04 00:30:00": "2018-11-04 00:30:00",
    }
    assert_maps(spark, "string", parsing.parse_timestamp("x"), cases | {None: None})


def test_parse_timestamp_raises_on_invalid_input(spark):
    with pytest.raises(PySparkException, match="unreadable time: soon"):
        evaluate_expression(spark, "string", ["soon"], parsing.parse_timestamp("x"))


def test_nan_and_infinity_are_invalid_prices(spark):
    values = [1.5, -1e308, 0.0, math.nan, math.inf, -math.inf]
    assert evaluate_expression(spark, "double", values, finite_or_null("x")) == [
        *values[:3],
        None,
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, "double", values, is_positive("x"))
        == [True] + [False] * 5
    )


def test_round_price_matches_numpy_on_half_cents(spark):
    half_cents = np.arange(-2000, 2000) / 100 + 0.005
    rounded = evaluate_expression(
        spark, "double", [0.125, 1.015, *half_cents], pricing.round_price("x")
    )
    assert rounded == [0.12, 1.01, *np.round(half_cents, 2)]


def test_karat_prices_are_rounded_once_from_unrounded_24k_price(spark):
    closes_df = table(spark, "close double", [(31.1034768,), (2009.0,)])
    assert collect_sorted_rows(
        closes_df.withColumns(pricing.karat_prices("close"))
    ) == [
        (31.1034768, 3.75, 3.44, 3.28, 2.81),
        (2009.0, 242.22, 222.03, 211.94, 181.66),
    ]


def test_peg_weight_karats_and_decimals_are_configurable(spark):
    custom_pricing = Pricing(
        sar_per_usd=2.0, grams_per_ounce=3.0, karats=(12,), decimals=3
    )
    closes_df = table(spark, "close double", [(1.0,)])
    priced_df = closes_df.withColumns(pricing.karat_prices("close", custom_pricing))
    assert priced_df.first().asDict() == {"close": 1.0, "sar_12k": 0.333}


@pytest.mark.parametrize(
    ("grain", "ends"),
    [
        ("week", {"2024-12-29": "2024-12-29", "2024-12-30": "2025-01-05"}),
        ("month", {"2024-02-01": "2024-02-29", "2023-02-28": "2023-02-28"}),
        ("year", {"2024-01-01": "2024-12-31"}),
    ],
)
def test_period_ends(spark, grain, ends):
    assert_maps(spark, "date", dates.period_end("x", grain), ends)


def test_effective_start_is_not_before_first_price_date(spark):
    cases = {"1999-05-05": "2000-01-01", "2003-05-05": "2003-05-05", None: None}
    assert_maps(spark, "date", dates.effective_start(date(2000, 1, 1), "x"), cases)


def test_as_of_date_defaults_to_current_utc_date():
    before = datetime.now(timezone.utc).date()
    assert before <= as_of_date() <= datetime.now(timezone.utc).date()
    assert as_of_date(date(2024, 1, 1)) == date(2024, 1, 1)


def exact_mean(values, decimals):
    return float(round(sum(map(Fraction, values)) / len(values), decimals))


@pytest.mark.parametrize("decimals", [0, 2, 4])
def test_means_match_exact_fraction_arithmetic(spark, decimals):
    rng = Random(decimals)

    def make_random_group(digits):
        size = rng.choice([1, 2, 2, 30])
        return [f"{rng.uniform(-50, 500):.{digits}f}" for _ in range(size)]

    groups = [
        make_random_group(digits)
        for digits in (decimals, decimals + 1, 9)
        for _ in range(400)
    ]
    groups += [
        ["225.73", "225.74"],
        ["0.01", "0.000000000001"],
        ["4e12", "-4e12", "0.03"],
    ]
    groups += [["1e11", *make_random_group(9)] for _ in range(400)]
    groups += [
        [f"{rng.uniform(4e10, 9e10):.4f}" for _ in range(2000)] for _ in range(9)
    ]
    groups += [
        ["30.005000000000003"],
        ["30.014999999999997"],
        ["1e307"],
        ["1.7e308"] * 2,
    ]
    groups += [["0.01", "1e-40"], ["0.03", "-1e-300"], ["1e307", "-1e307", "240.1"]]
    minor_units = [rng.randrange(10 ** rng.randint(1, 6)) for _ in range(600)]
    ties = [(2 * units + 1) / (2 * 10**decimals) for units in minor_units]
    near_ties = [repr(math.nextafter(tie, rng.choice([0, math.inf]))) for tie in ties]
    groups += [
        near_ties[start : start + size] for start in range(0, 590) for size in (1, 3)
    ]
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    prices_df = table(spark, "number int, price double", rows).repartition(5)
    totals_df = prices_df.groupBy("number").agg(
        means.price_total("price", decimals).alias("total")
    )
    result_df = totals_df.select(
        "number", means.mean_from_total("total", decimals).alias("mean")
    )
    assert collect_sorted_rows(result_df) == list(
        enumerate(exact_mean(values, decimals) for values in groups)
    )


def test_mean_is_null_when_all_prices_are_null(spark):
    total_df = table(spark, "price double", [(None,)]).agg(
        means.price_total("price").alias("total")
    )
    assert total_df.select(
        means.count_from_total("total"), means.mean_from_total("total")
    ).first() == (0, None)
