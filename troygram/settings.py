"""Business constants and price conversion parameters."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

# The riyal's peg to the dollar, the weight of a troy ounce, the retail karat grades and the start
# date of every price history.
SAR_PER_USD = 3.75
GRAMS_PER_TROY_OUNCE = 31.1034768
KARATS = (24, 22, 21, 18)
HISTORY_START = date(2000, 1, 1)

PURE_KARAT = 24

# A price that deviates from its reference price by more than this fraction counts as a jump.
JUMP_THRESHOLD = 0.10

# Default key columns that identify a series. Callers can override them per operator.
SERIES_KEYS = ("symbol",)


def price_column(karat: int) -> str:
    """Return the name of the SAR-per-gram price column for ``karat``."""
    return f"sar_{karat}k"


@dataclass(frozen=True)
class Pricing:
    """Parameters for converting a close in USD per troy ounce to prices per gram."""

    sar_per_usd: float = SAR_PER_USD
    grams_per_ounce: float = GRAMS_PER_TROY_OUNCE
    karats: tuple[int, ...] = KARATS
    decimals: int = 2

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(price_column(karat) for karat in self.karats)


STANDARD_PRICING = Pricing()
PRICE_COLUMNS = STANDARD_PRICING.columns


def as_of_date(value: date | None = None) -> date:
    """Return the given as-of date, defaulting to the current UTC date.

    Resolve it once per job and pass it on, so a run that spans midnight uses a single date.
    """
    return value or datetime.now(timezone.utc).date()
