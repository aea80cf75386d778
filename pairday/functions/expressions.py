"""Helpers that prevent Catalyst from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters read instead of recomputing.

    Predicate pushdown copies the whole expression behind an ordinary alias into the filter.
    Filters cannot be pushed below a generator, so the value is produced by a one-row ``explode``.
    """
    return explode(array(value))
