"""Parse raw strings into typed values: casting, defaults and domain validation."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.arrays import bind, case_when
from docmart.functions.dates import ISO_DATE_PATTERN, ISO_TIME_PATTERN
from docmart.functions.text import matches, trim_whitespace
from docmart.layout import ColumnDomain

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_FLOAT_PATTERN = _DECIMAL_PATTERN + "(?:[eE][+-]?[0-9]+)?"
_TIME_PATTERN = ISO_TIME_PATTERN + r"(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?"

# Accepted formats for each type. Spark's casts alone would also accept 'yes' or '2024-1'.
_NUMERIC_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "tinyint": _INTEGER_PATTERN,
    "decimal": _DECIMAL_PATTERN,
    "float": _FLOAT_PATTERN,
    "double": _FLOAT_PATTERN,
}
_TYPE_PATTERNS = _NUMERIC_PATTERNS | {
    "boolean": "(?i)true|false|1|0",
    "date": ISO_DATE_PATTERN,
    "timestamp_ntz": f"{ISO_DATE_PATTERN}T{_TIME_PATTERN}",
    "time": _TIME_PATTERN,
}
# Defaults for missing required values; numeric types default to 0.
_DEFAULTS = {
    "string": "",
    "boolean": "false",
    "date": "1900-01-01",
    "timestamp_ntz": "1900-01-01T00:00:00",
    "time": "00:00:00",
}
# Maps each facet to its rule name and the comparison with the facet value that detects a violation.
_LENGTH_FACETS = {
    "length": ("length", operator.ne),
    "minLength": ("min_length", operator.lt),
    "maxLength": ("max_length", operator.gt),
}
_RANGE_FACETS = {
    "minInclusive": ("min", operator.lt),
    "minExclusive": ("min", operator.le),
    "maxInclusive": ("max", operator.gt),
    "maxExclusive": ("max", operator.ge),
}
# Maps each rule to the rejection reason reported for a file that violates it.
_REJECTION_REASONS = {
    "type": "bad_value",
    "length": "wrong_length",
    "min_length": "too_short",
    "max_length": "too_long",
    "min": "out_of_range",
    "max": "out_of_range",
}
RANGE_FACETS = tuple(_RANGE_FACETS)
MISSING = "missing"
# Sentinel for invalid values. NUL is illegal in XML, so it cannot collide with real data.
REJECTED = "\0"


def default_text(domain: ColumnDomain) -> str:
    return _DEFAULTS.get(domain.data_type, "0")


def to_stored_value(text: Column, domain: ColumnDomain) -> Column:
    """Cast to the domain's type, defaulting missing required values. Invalid input becomes null."""
    if domain.required:
        text = F.coalesce(text, F.lit(default_text(domain)))
    if domain.data_type == "string":
        return text
    text = trim_whitespace(text)
    return F.when(
        matches(text, _TYPE_PATTERNS[_base_type(domain)]),
        text.try_cast(domain.spark_type),
    )


def broken_rules(text: Column, domain: ColumnDomain) -> Column:
    """Return the names of all violated rules. Defaults are validated like source values."""
    missing_check = MISSING, F.isnull(text) & F.lit(domain.required)
    failures = [
        missing_check,
        *_failure_conditions(text, to_stored_value(text, domain), domain),
    ]
    return F.array_compact(
        F.array(*(F.when(failed, rule) for rule, failed in failures))
    )


def rejection_reason(text: Column, domain: ColumnDomain) -> Column:
    """Return the rejection reason for a value, or null if it is valid."""
    reasons = _REJECTION_REASONS
    if _base_type(domain) in _NUMERIC_PATTERNS:
        reasons = reasons | {"type": "bad_number"}
    failures = _failure_conditions(text, to_stored_value(text, domain), domain)
    return case_when((failed, reasons[rule]) for rule, failed in failures).cast(
        "string"
    )


def checked_text(text: Column, domain: ColumnDomain) -> Column:
    """Return the stored value as a canonical string, or ``REJECTED``. The input is parsed once."""

    def validate_and_format(value: Column) -> Column:
        cases = (
            (failed, REJECTED) for _, failed in _failure_conditions(text, value, domain)
        )
        return case_when(cases, otherwise=value.cast("string"))

    value = to_stored_value(text, domain)
    return (
        validate_and_format(value)
        if domain.data_type == "string"
        else bind(value, validate_and_format)
    )


def _failure_conditions(
    text: Column, value: Column, domain: ColumnDomain
) -> list[tuple[str, Column]]:
    """Return each rule that causes rejection with its failure condition. Null inputs pass."""
    failures = []
    if domain.data_type != "string":
        failures.append(("type", F.isnotnull(text) & F.isnull(value)))
    for facet, facet_value in domain.checks:
        if facet in _LENGTH_FACETS:
            rule, violates = _LENGTH_FACETS[facet]
            failures.append(
                (rule, violates(F.length(F.rtrim(value)), int(facet_value)))
            )
        else:
            rule, violates = _RANGE_FACETS[facet]
            failures.append(
                (rule, violates(value, F.lit(facet_value).try_cast(domain.spark_type)))
            )
    return failures


def _base_type(domain: ColumnDomain) -> str:
    return domain.data_type.partition("(")[0]
