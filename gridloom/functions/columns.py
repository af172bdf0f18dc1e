"""Helpers for defining columns as `name="SQL expression"`."""

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**columns: str | Column) -> list[Column]:
    """Build aliased columns for `select` and `agg` from SQL strings or `Column` objects."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def formulas(**columns: str | Column) -> dict[str, Column]:
    """Build a mapping for `withColumns` from SQL strings or `Column` objects."""
    return {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in columns.items()
    }


def ends_in(column: str, suffixes: Iterable[str]) -> Column:
    """Test whether a column ends with any of `suffixes`. Unlike a regex, this supports Parquet predicate pushdown."""
    return reduce(operator.or_, (F.col(column).endswith(suffix) for suffix in suffixes))


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN abs({expr}) <= {sys.float_info.max} THEN {expr} END"


def total(expr: str, where: str | None = None) -> str:
    """Return SQL for an optionally filtered sum that defaults to 0 instead of null."""
    filtered_expr = expr if where is None else f"CASE WHEN {where} THEN {expr} END"
    return f"coalesce(sum({filtered_expr}), 0)"


def array_total(array_expr: str) -> str:
    """Return SQL that sums an array, treating null elements and null arrays as 0."""
    return f"coalesce(aggregate({array_expr}, 0D, (so_far, number) -> so_far + coalesce(number, 0)), 0)"


def lookup(entries: str, key: str) -> str:
    """Return SQL that looks up `key` in an array of (key, value) structs. Missing keys yield null."""
    return f"try_element_at(map_from_entries({entries}), {key})"
