"""Gold price series on Spark: from raw quotes per troy ounce to price tables per gram."""

from troygram.session import build_session
from troygram.settings import Pricing

__all__ = ["Pricing", "build_session"]
