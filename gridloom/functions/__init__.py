"""Scalar helper functions, all implemented as native Spark expressions."""

from gridloom.functions.columns import (
    array_total,
    ends_in,
    finite,
    formulas,
    lookup,
    named,
    total,
)

__all__ = ["array_total", "ends_in", "finite", "formulas", "lookup", "named", "total"]
