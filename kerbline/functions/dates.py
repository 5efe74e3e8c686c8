"""Validity periods from date strings, and UTC truncation independent of the session time zone."""

from datetime import date

from kerbline.functions.sql import Sql, matches

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def day_literal(day: str) -> Sql:
    """Return a SQL date literal. Raise ValueError if `day` is not a valid ISO date."""
    return f"DATE'{date.fromisoformat(day).isoformat()}'"


def parse_date(text: Sql) -> Sql:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return f"IF({matches(text, DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def is_open_ended(end_text: Sql) -> Sql:
    """Check whether a period has no valid end date."""
    return f"({parse_date(end_text)} IS NULL)"


def is_active_on(start: Sql, end: Sql, day: Sql) -> Sql:
    """Check whether `day` is in the half-open interval [start, end). A null end is unbounded."""
    return f"({start} <= {day} AND coalesce({end} > {day}, true))"


def ceil_to_year(day: Sql) -> Sql:
    """Return the year of the first 1 January on or after `day`."""
    return f"(year(date_sub({day}, 1)) + 1)"


def utc_month(timestamp: Sql) -> Sql:
    """Return the first day of the timestamp's month in UTC."""
    return f"trunc(date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400))), 'month')"


def utc_hour(timestamp: Sql) -> Sql:
    """Truncate the timestamp to the hour in UTC."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"
