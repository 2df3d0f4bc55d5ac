"""Day-first date parsing and formatting, and UTC helpers independent of the session time zone."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.text import ColumnOrName

# Separators that source systems use between day, month and year.
DATE_SEPARATORS = " -/."
# DDMMYYYY; the calendar has no year 0.
DDMMYYYY_PATTERN = "([0-9]{2})([0-9]{2})(?!0000)([0-9]{4})"
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Timestamp options for JSON files. Spark's default format would truncate to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_SECONDS_PER_DAY = 86_400


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a DDMMYYYY string, ignoring separators. Invalid dates become null.

    The date logic is written as SQL because generated view definitions need it in that form.
    """
    digits_sql = reduce(
        lambda acc, sep: f"replace({acc}, '{sep}')", DATE_SEPARATORS, expr
    )
    # Non-matching input leaves all three capture groups empty, so the cast returns null.
    iso_date_sql = rf"regexp_replace({digits_sql}, r'(?s)\A(?:{DDMMYYYY_PATTERN}|.*)\z', '$3-$2-$1')"
    return f"try_cast({iso_date_sql} AS date)"


def format_date_sql(expr: str, data_type: str = "string") -> str:
    """Return SQL that formats a date as dd-MM-yyyy.

    Strings are formatted only if they are exactly eight digits, and are not validated as dates.
    """
    if data_type in ("date", "timestamp_ntz"):
        return f"date_format({expr}, 'dd-MM-yyyy')"
    parts_sql = f"substr({expr}, 1, 2), substr({expr}, 3, 2), substr({expr}, 5)"
    return rf"if({expr} RLIKE r'\A[0-9]{{8}}\z', concat_ws('-', {parts_sql}), NULL)"


def parse_day(column: str) -> Column:
    """Parse a day-first string column as a date, returning null for invalid values."""
    return F.expr(parse_date_sql(f"`{column}`"))


def display_day(column: str, data_type: str = "string") -> Column:
    """Format a date or date string column as dd-MM-yyyy."""
    return F.expr(format_date_sql(f"`{column}`", data_type))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC via ``to_csv``, since ``date_format`` has no time zone argument."""
    return F.to_csv(
        F.struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
