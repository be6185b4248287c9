"""Window expressions with no built-in Spark equivalent."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def sorted_values_at_offsets(
    value_col: str, window: WindowSpec, offsets: range
) -> Column:
    """Collect the values at these offsets from the current row, sorted ascending, nulls first."""
    return F.sort_array(
        F.array(*(F.lead(value_col, offset).over(window) for offset in offsets))
    )


def sorted_array_median(array_col: str) -> Column:
    """Return the median of any non-null values in a :func:`sorted_values_at_offsets` array."""
    first_valid_index = (
        f"int(array_position(`{array_col}`, array_min(`{array_col}`))) - 1"
    )
    lower, upper = (
        f"get(`{array_col}`, shiftright({first_valid_index} + size(`{array_col}`) - {offset}, 1))"
        for offset in (1, 0)
    )
    return F.expr(f"{lower} / 2 + {upper} / 2")
