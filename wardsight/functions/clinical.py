"""Column expressions for age, gender encoding, mortality labels and timestamp arithmetic."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, lit

DAYS_PER_YEAR = 365
MICROSECONDS_PER_HOUR = 3_600_000_000


def age_at(timestamp_col: str, birth_date_col: str) -> Column:
    """Return the age in 365-day years, ignoring the time of day."""
    return datediff(timestamp_col, birth_date_col) / DAYS_PER_YEAR


def gender_code(gender_col: str) -> Column:
    """Encode exactly 'M' as 0 and any other string as 1. Nulls stay null."""
    return (col(gender_col) != "M").cast("int")


def death_label(death_time_col: str) -> Column:
    """Return 1 if a death is recorded, otherwise 0."""
    return col(death_time_col).isNotNull().cast("int")


def add_hours(timestamp_col: str, hours: int) -> Column:
    """Add a whole number of hours to a timestamp column."""
    return expr(f"`{timestamp_col}` + INTERVAL '{hours:d}' HOUR")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the type used in the clinical tables."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_at_or_after(timestamp_col: str, cutoff: datetime) -> Column:
    """Return whether the timestamp is at or after the cutoff. Null timestamps return false."""
    return col(timestamp_col).isNotNull() & (
        col(timestamp_col) >= timestamp_ntz_literal(cutoff)
    )


def microseconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact elapsed time in microseconds, independent of the session time zone."""
    return expr(
        f"CAST(CAST(`{end_col}` - `{start_col}` AS DECIMAL(20, 6)) * 1000000 AS BIGINT)"
    )


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time in fractional hours."""
    return microseconds_between(start_col, end_col) / MICROSECONDS_PER_HOUR


def whole_days_between(start_col: str, end_col: str) -> Column:
    """Return the number of complete 24-hour periods between two timestamps."""
    return expr(f"extract(DAY FROM `{end_col}` - `{start_col}`)")
