"""Exact decimal means of prices, rounded half to even.

When a floating-point mean falls on half a cent, its rounding depends on summation error, and
therefore on partitioning. Decimal sums avoid this but are several times slower. Instead, each price
is split into components that can be summed exactly as doubles:

* ``n``: 1 if the price is not null;
* ``lots``: whole multiples of 2 ** 30, nonzero only for extremely large prices. Summing these
  separately prevents overflow and loss of precision in the other prices;
* ``cents``: the remaining whole cents;
* ``dust``: the sub-cent remainder, in whole trillionths of a cent;
* ``specks``: the residual below that, in trillionths of a ``dust`` unit.

A *total* is a struct of the component sums. Totals are additive, so rolling months up into years
gives exactly the same result as aggregating the days. A mean too large to represent cents is
accurate to double precision.

The functions take column names, and ``decimals`` sets the decimal place treated as a "cent".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_TOTAL_FIELDS = ("n", "lots", "cents", "dust", "specks")
_LOT = 2**30
_STEP_DIGITS = 12
_STEP = f"1e{_STEP_DIGITS}"


def _split_price_sql(
    price_col: str, decimals: int, is_rounded: bool = False
) -> dict[str, str]:
    """Return the SQL expression for each component of a price."""
    price_col, scale = f"`{price_col}`", 10**decimals
    lots = f"rint({price_col} / {_LOT})"
    remainder = f"({price_col} - {lots} * {_LOT}) * {scale}"
    integer_parts = {
        "n": f"IF({price_col} IS NULL, 0, 1)",
        "lots": lots,
        "cents": f"rint({remainder})",
    }
    if is_rounded:
        return integer_parts

    # A price that overflows one of these types has no digits at that scale, so null means zero.
    subcent_digits = decimals + _STEP_DIGITS
    residual_digits = decimals + 2 * _STEP_DIGITS
    subcent_cast = f"try_cast({price_col} AS DECIMAL(38, {subcent_digits}))"
    residual_cast = f"try_cast({price_col} AS DECIMAL(36, {residual_digits}))"
    subcent = f"rint(double({subcent_cast} % {1 / scale:.{decimals}f}BD) * 1e{subcent_digits})"
    lower_bound = f"rint(({remainder} - rint({remainder}) - 0.5D) * {_STEP})"
    residual = f"rint(double({residual_cast} - round({residual_cast}, {subcent_digits})) * 1e{residual_digits})"
    fractional_parts = {
        "dust": f"pmod({subcent} - {lower_bound}, {_STEP}) + {lower_bound}",
        "specks": f"{residual} + ({price_col} - double({residual_cast})) * 1e{residual_digits}",
    }
    # Only the few prices with sub-cent digits incur the cost of the decimal cast.
    is_whole_cents = f"rint({price_col} * {scale}) / {scale} = {price_col}"
    return integer_parts | {
        name: f"IF({is_whole_cents}, 0, coalesce({sql}, 0))"
        for name, sql in fractional_parts.items()
    }


def _build_total_struct(fields: dict[str, str]) -> Column:
    return F.expr(
        f"struct({', '.join(f'{fields.get(name, "0D")} AS {name}' for name in _TOTAL_FIELDS)})"
    )


def price_total(price_col: str, decimals: int = 2, is_rounded: bool = False) -> Column:
    """Aggregate a price column into a total, ignoring nulls.

    ``is_rounded`` assumes whole cents, which avoids planning and compiling the sub-cent components.
    """
    parts = _split_price_sql(price_col, decimals, is_rounded).items()
    return _build_total_struct({name: f"sum({part})" for name, part in parts})


def price_total_over(price_col: str, window: WindowSpec, decimals: int = 2) -> Column:
    """Compute the total of a price column over a window frame."""
    parts = _split_price_sql(price_col, decimals).items()
    return F.struct(
        *(F.expr(f"sum({part})").over(window).alias(name) for name, part in parts)
    )


def with_trailing_totals(
    df: DataFrame,
    price_col: str,
    key_col: str,
    order_col: str,
    spans: Sequence[int],
    decimals: int = 2,
) -> DataFrame:
    """Add ``last_<span>`` columns with rolling totals per ``key_col``.

    Each frame covers a range of ``span`` values of ``order_col``, ending at the current row.

    Spark recomputes a sliding frame for every row, so small integer components use the difference
    of two running sums instead, which is exact. The other components are unbounded, so a value
    outside the frame could distort that difference. They use a sliding frame, but only in the rare
    series where they are nonzero.
    """
    parts = {
        f"_{name}": F.expr(sql)
        for name, sql in _split_price_sql(price_col, decimals).items()
    }
    ordered_window = Window.partitionBy(key_col).orderBy(order_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    needs_sliding_sum = F.bool_or(F.expr("_lots != 0 OR _specks != 0")).over(
        full_window
    )
    sliding_window = Window.partitionBy(key_col, "_alone").orderBy(order_col)

    def build_rolling_sum(name: str, span: int) -> Column:
        if name in ("lots", "specks"):
            return F.coalesce(
                F.sum(f"_{name}").over(sliding_window.rangeBetween(1 - span, 0)),
                F.lit(0.0),
            )
        return F.col(f"_{name}_0") - F.coalesce(f"_{name}_{span}", F.lit(0))

    running_sums = {
        f"_{name}_{span}": F.sum(F.col(f"_{name}").cast("bigint")).over(
            ordered_window.rangeBetween(Window.unboundedPreceding, -span)
        )
        for name in ("n", "cents", "dust")
        for span in (0, *spans)
    }
    totals = {
        f"last_{span}": F.struct(
            *(build_rolling_sum(name, span).alias(name) for name in _TOTAL_FIELDS)
        )
        for span in spans
    }
    return (
        df.withColumns(parts)
        .withColumns(
            running_sums | {"_alone": F.when(~needs_sliding_sum, F.col(order_col))}
        )
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def sum_totals(total_col: str) -> Column:
    """Aggregate a column of totals by summing each component."""
    return _build_total_struct(
        {name: f"sum(`{total_col}`.{name})" for name in _TOTAL_FIELDS}
    )


def count_from_total(total_col: str) -> Column:
    """Return the number of prices in a total."""
    return F.col(f"`{total_col}`.n")


def mean_from_total(total_col: str, decimals: int = 2) -> Column:
    """Return the mean price of a total, rounded half to even, or null if it has no prices."""
    count, lots, cents, subcent, residual = (
        f"`{total_col}`.{name}" for name in _TOTAL_FIELDS
    )
    scale = 10**decimals
    # Wrapping the result in a count check would prevent subexpression elimination below.
    n = f"IF({count} > 0, double({count}), NULL)"
    # Long division preserves sub-cent precision when the sum is large.
    lot_quotient = f"rint({lots} / {n})"
    remaining_cents = f"(({lots} - {lot_quotient} * {n}) * {_LOT * scale} + {cents})"
    # Approximate the nearest half cent, then determine exactly which side of it the mean is on.
    nearest_half = f"(rint(2 * ({remaining_cents} + {subcent} / {_STEP}) / {n}) / 2)"
    error_sign = f"signum((({remaining_cents} - {nearest_half} * {n}) * {_STEP} + {subcent}) * {_STEP} + {residual})"
    overflow_lots = (
        f"IF(abs({lot_quotient}) < {2**53 // (_LOT * scale)}, 0, {lot_quotient})"
    )
    mean_cents = f"({lot_quotient} - {overflow_lots}) * {_LOT * scale} + rint({nearest_half} + {error_sign} / 4)"
    return F.expr(f"{overflow_lots} * {_LOT} + ({mean_cents}) / {scale}")
