"""Strict parsers for text fields. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Up to 18 digits always fit in a bigint. Year 0000 is not a valid calendar year.
ID_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_id(field: Column) -> Column:
    """Parse up to 18 ASCII digits as a bigint."""
    return when(field.rlike(ID_PATTERN), field).try_cast("bigint")


def parse_time(field: Column) -> Column:
    """Parse a valid 'YYYY-MM-DD hh:mm:ss' string as a ``timestamp_ntz``."""
    return when(field.rlike(TIME_PATTERN), field).try_cast("timestamp_ntz")


def parse_text(field: Column) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    return when(field != "", field)
