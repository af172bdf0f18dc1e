"""SQL expressions for date arithmetic on `TIMESTAMP_NTZ` values, independent of the session time zone."""

from gridloom.conventions import FALLBACK_TARGET_YEARS

UTC_NOW = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds(current_timestamp()) * INTERVAL 1 SECOND"


def timestamp_from_date_and_hours(year: str, month: str, day: str, hours: str) -> str:
    """Return SQL for midnight on a date plus `hours`, which may cross day boundaries. Invalid dates yield null."""
    return f"try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0) + make_dt_interval(0, {hours})"


def format_timestamp_minutes(timestamp: str) -> str:
    """Return SQL that formats a timestamp as `YYYY-MM-DD HH:MM`. Unlike `date_format`, it is unaffected by DST."""
    return f"left(CAST({timestamp} AS string), 16)"


def target_year(period: str, kind: str = "smallint") -> str:
    """Return SQL for the planning year whose profiles a period uses, cast to the SQL type `kind`."""
    fallback_cases = " ".join(
        f"WHEN {period_year} THEN {year}"
        for period_year, year in FALLBACK_TARGET_YEARS.items()
    )
    return f"try_cast(CASE {period} {fallback_cases} ELSE {period} END AS {kind})"
