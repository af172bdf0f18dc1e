"""Host extraction from document and page URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:]*+)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, without user info, port or `www.`; null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(url.cast("string"))), _HOST_PATTERN, 1),
        F.lit(""),
    )
