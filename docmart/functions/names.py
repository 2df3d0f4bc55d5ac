"""Derive table and column names from XML schema names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.text import ColumnOrName, is_blank

_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"
_LEADING_DIGIT_PATTERN = r"\A(?=\p{Nd})"
_EMPTY_STRING_PATTERN = r"\A\z"


def to_lower_alphanumeric(name: ColumnOrName) -> Column:
    """Lowercase a name, keeping only Unicode letters and digits."""
    return F.lower(F.regexp_replace(name, _SEPARATOR_PATTERN, ""))


def column_key(name: ColumnOrName) -> Column:
    """Normalize a name so that case and punctuation variants map to the same column."""
    return _to_identifier(to_lower_alphanumeric(name), digit_prefix="n", if_empty="id")


def pascal_name(name: ColumnOrName) -> Column:
    """Convert a name to a PascalCase identifier, e.g. ``lab-data`` to ``LabData``."""
    parts = F.transform(
        F.split(name, _SEPARATOR_PATTERN),
        lambda part: F.concat(
            F.upper(F.substring(part, 1, 1)), F.substr(part, F.lit(2))
        ),
    )
    return _to_identifier(F.array_join(parts, ""), digit_prefix="N", if_empty="Id")


def namespace_token(namespace: ColumnOrName) -> Column:
    """Derive a short identifier from the last segment of a namespace."""
    segments = F.array_remove(F.split(namespace, "[/#:.]"), "")
    last_segment = F.coalesce(F.try_element_at(segments, F.lit(-1)), F.lit(""))
    return F.when(is_blank(namespace), "Ns").otherwise(pascal_name(last_segment))


def _to_identifier(name: Column, digit_prefix: str, if_empty: str) -> Column:
    prefixed = F.regexp_replace(name, _LEADING_DIGIT_PATTERN, digit_prefix)
    return F.regexp_replace(prefixed, _EMPTY_STRING_PATTERN, if_empty)
