"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from corpus_stats.queries import (
    associations,
    counting,
    distribution,
    models,
    retrieval,
    sketches,
    summaries,
    vectors,
    vocabulary,
)

_QUERY_MODULES = (
    counting,
    summaries,
    vectors,
    distribution,
    vocabulary,
    retrieval,
    associations,
    sketches,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def accepts_output_dir(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query takes an ``output`` directory for the tables or model it writes."""
    return "output" in inspect.signature(query).parameters
