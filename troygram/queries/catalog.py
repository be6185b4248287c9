"""Discovery of named queries, for the CLI and for tests that cover every query."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from troygram.queries import (
    closes,
    dashboard,
    deliveries,
    history,
    history_audits,
    layers,
    market,
    models,
    quote_audits,
    refresh,
    retail,
    streams,
    trends,
)

_MODULES = (
    refresh,
    layers,
    deliveries,
    history,
    closes,
    history_audits,
    quote_audits,
    dashboard,
    retail,
    trends,
    market,
    streams,
    models,
)


class Query(NamedTuple):
    """A named query's function and its reference SQL, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def takes_as_of(self) -> bool:
        return "as_of" in inspect.signature(self.run).parameters


def named_queries() -> dict[str, Query]:
    """Return a :class:`Query` for each public function defined in a query module, keyed by name."""
    return {
        name: Query(value, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
