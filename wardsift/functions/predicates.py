"""Filters that study staff can apply to a worklist column.

Each returns a non-null predicate, so filters can be safely combined with `&`, `|` and `~`.
"""

import operator
from collections.abc import Mapping
from datetime import date
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Test = TypeVar("Test")

_TEXT_PREDICATES = {
    "contains": F.contains,
    "equals": operator.eq,
    "starts_with": F.startswith,
    "ends_with": F.endswith,
    "blank": lambda value, _: value.isNull() | (F.trim(value) == ""),
}
_TEXT_NEGATIONS = {
    "not_contains": "contains",
    "not_equal": "equals",
    "not_blank": "blank",
}

_NUMBER_PREDICATES = {
    "equals": operator.eq,
    "not_equal": operator.ne,
    "less": operator.lt,
    "at_most": operator.le,
    "greater": operator.gt,
    "at_least": operator.ge,
    "in_range": lambda value, low, high: (value > low) & (value < high),
}


def text_filter(column: str, op: str, text: str = "") -> Column:
    """Build a case-insensitive string filter for a column of any type, without wildcard support.

    `op` is contains, not_contains, equals, not_equal, starts_with, ends_with, blank or
    not_blank. Nulls match only blank, not_contains and not_equal.
    """
    if op in _TEXT_NEGATIONS:
        return ~text_filter(column, _TEXT_NEGATIONS[op], text)
    value = F.lower(F.col(column).cast("string"))
    return _false_if_null(
        _get_predicate(_TEXT_PREDICATES, op)(value, F.lower(F.lit(text)))
    )


def number_filter(column: str, op: str, *bounds: float) -> Column:
    """Build a numeric filter from one bound, or two exclusive bounds for in_range.

    `op` is equals, not_equal, less, at_most, greater, at_least or in_range. Nulls never match.
    """
    predicate = _get_predicate(_NUMBER_PREDICATES, op)
    expected_count = 2 if op == "in_range" else 1
    if len(bounds) != expected_count:
        raise ValueError(
            f"filter {op!r} takes {expected_count} bound(s), not {len(bounds)}"
        )
    return _false_if_null(predicate(F.col(column), *bounds))


def is_after_day(column: str, day: date) -> Column:
    """Check whether a date or timestamp falls on a later calendar day than `day`."""
    return _false_if_null(F.col(column).cast("date") > day)


def _get_predicate(predicates: Mapping[str, Test], name: str) -> Test:
    if name not in predicates:
        raise ValueError(f"unknown filter {name!r}")
    return predicates[name]


def _false_if_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
