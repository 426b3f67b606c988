"""Helpers for Spark array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Spark re-evaluates an expression referenced inside a lambda for every element, which takes
    quadratic time on long texts. Binding it as a lambda argument avoids this.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1; empty unless `count` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
