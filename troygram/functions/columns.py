"""Small helpers for writing column expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_finite(value: ColumnOrName) -> Column:
    """Check for a finite number. Spark sorts NaN above infinity, so the upper bound excludes it."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check for a finite number greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # `x % inf` is x for finite values and NaN otherwise. Unlike `when`, this references the
    # value only once, so Spark does not re-evaluate an expensive parsing expression.
    return F.nanvl(as_column(value) % math.inf, F.lit(None))


def clip_symmetric(value: ColumnOrName, limit: Column | float) -> Column:
    """Clip the value to ``[-limit, limit]``, treating null as zero."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )
