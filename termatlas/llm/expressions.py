"""Helpers for building nested column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def collect_flags(**conditions: Column) -> Column:
    """Return an array of the names whose conditions are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
