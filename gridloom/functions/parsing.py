"""Parse numbers and timestamps from strings. Invalid values become null instead of raising an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", "0x1p3" and "NaN", so validate the format first.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_TIMESTEP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_UTC_OFFSET_PATTERN = r":\d{2}(\.\d+)?\s*(Z|[+-]\d{2}(:?\d{2})?)\z"

_INT32_MAX = 2**31 - 1
_FLOAT32_MAX = 3.4028234663852886e38


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal notation, with optional sign, exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def to_exact_int(number: Column) -> Column:
    """Cast a double to int, returning null if it has a fractional part or is out of range."""
    return F.when(
        (F.abs(number) < _INT32_MAX) & (F.rint(number) == number),
        number.try_cast("int"),
    )


def to_float32(number: Column) -> Column:
    """Downcast a double to float32, the storage type for profiles, returning null on overflow."""
    return F.when(F.abs(number) <= _FLOAT32_MAX, number.cast("float"))


def parse_year(text: Column) -> Column:
    """Parse a four-digit year such as `1982` or `1982.0`."""
    year = to_exact_int(parse_double(text))
    return F.when(year.between(1000, 9999), year.try_cast("smallint"))


def timestep(text: Column) -> Column:
    """Parse a string in the exact format `YYYY-MM-DD HH:MM:SS` as `TIMESTAMP_NTZ`."""
    return F.when(text.rlike(_TIMESTEP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp to UTC, regardless of the session time zone. Assume UTC if it has no offset."""
    since_epoch = F.unix_micros(text.try_cast("timestamp")) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.when(text.rlike(_UTC_OFFSET_PATTERN), utc_timestamp).otherwise(
        text.try_cast("timestamp_ntz")
    )
