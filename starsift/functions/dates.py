"""Extract date parts from a review's free-text date. Malformed values parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, startswith


def _extract_prefix(date: Column | str, pattern: str) -> Column:
    return regexp_substr(date, lit(rf"\A{pattern}"))


def year_of(date: Column | str) -> Column:
    """Extract the leading four-digit year as an integer."""
    return _extract_prefix(date, "[0-9]{4}").cast("int")


def month_of(date: Column | str) -> Column:
    """Extract the leading ``YYYY-MM`` as a string."""
    return _extract_prefix(date, "[0-9]{4}-(?:0[1-9]|1[0-2])")


def parse_date(date: Column | str) -> Column:
    """Parse the leading ``YYYY-MM-DD`` as a date, or return null if it is not a valid calendar date."""
    return _extract_prefix(date, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast("date")


def is_in_year(date: Column | str, year: int) -> Column:
    """Check whether the date starts with ``year``. A null date returns false rather than null."""
    return coalesce(startswith(date, lit(f"{year:04d}")), lit(False))
