"""Input validation errors and helpers."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 5


class InputError(ValueError):
    """Raised when the input data or job arguments are invalid."""


def require_empty(invalid_rows: DataFrame, message: str) -> None:
    """Raise `InputError` with a few example rows if `invalid_rows` is not empty."""
    examples = invalid_rows.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise InputError(f"{message}, for example {[row.asDict() for row in examples]}")


def require_non_empty(df: DataFrame, message: str) -> None:
    """Raise `InputError` if `df` is empty."""
    if df.isEmpty():
        raise InputError(message)
