"""String helpers for whitespace, numeric strings, file names, codes and personal ID numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# String values that enable a flag.
TRUTHY_VALUES = ("1", "true", "yes")

_AFTER_ALL_POSITIONS = 10**9


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return F.coalesce(trim_whitespace(text), F.lit("")) == ""


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint, returning null for any other input."""
    return F.when(matches(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint"))


def sequence_position(text: ColumnOrName) -> Column:
    """Return a numeric sort key for a sequence number string. Non-numeric values sort last."""
    return F.coalesce(
        parse_digits(trim_whitespace(text), 9), F.lit(_AFTER_ALL_POSITIONS)
    )


def is_truthy(text: ColumnOrName) -> Column:
    """Return whether a flag value is truthy. Whitespace is not trimmed."""
    return F.lower(text).isin(*TRUTHY_VALUES)


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a diagnosis code, returning null if it is blank."""
    return F.upper(trim_to_null(text))


def person_of(number: ColumnOrName) -> Column:
    """Remove whitespace and hyphens from a personal ID number. An empty result becomes null."""
    return F.nullif(F.regexp_replace(number, f"[{WHITE_SPACE}-]", ""), F.lit(""))


def is_xml_name(file_name: ColumnOrName) -> Column:
    return matches(F.right(file_name, F.lit(4)), r"(?i)\.xml")


def base_name(path: ColumnOrName, separator: str = "\\") -> Column:
    """Return the last path component, or the whole path if it has no separator."""
    return F.substring_index(path, separator, -1)


def folder_name(path: ColumnOrName, separator: str = "\\") -> Column:
    """Return the part of the path before the last separator, or '' if it has no separator."""
    return F.left(path, F.length(path) - F.length(base_name(path, separator)) - 1)


def with_suffix(file_name: ColumnOrName, suffix: Column) -> Column:
    """Insert ``suffix`` before the last dot. The file name must have an extension."""
    return F.concat(
        folder_name(file_name, "."), suffix, F.lit("."), base_name(file_name, ".")
    )
