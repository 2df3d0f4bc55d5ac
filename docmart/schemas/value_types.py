"""Derive column types and check constraints from an XSD ``built_in`` type and its ``facets``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.arrays import nested_literal, case_when
from docmart.functions.values import RANGE_FACETS

# Maximum NVARCHAR length; wider columns use NVARCHAR(MAX) with a check constraint instead.
MAX_WIDTH = 4000
MAX_PRECISION = 38

# XSD built-in types that are not stored as text, mapped to (SQL type, Spark type).
_INTEGER_TYPES = (
    "int",
    "long",
    "integer",
    "positiveInteger",
    "negativeInteger",
    "nonPositiveInteger",
    "nonNegativeInteger",
)
_FIXED_TYPES = {
    **dict.fromkeys(_INTEGER_TYPES, ("BIGINT", "bigint")),
    "short": ("SMALLINT", "smallint"),
    "byte": ("TINYINT", "tinyint"),
    "unsignedByte": ("TINYINT", "smallint"),
    "unsignedShort": ("INT", "int"),
    "unsignedInt": ("INT", "bigint"),
    "unsignedLong": ("NVARCHAR(255)", "decimal(20,0)"),
    "boolean": ("BIT", "boolean"),
    "float": ("REAL", "float"),
    "double": ("FLOAT", "double"),
    "date": ("DATE", "date"),
    "dateTime": ("DATETIME2", "timestamp_ntz"),
    "time": ("TIME", "time"),
}
# Built-in types that support length facets, and per-type overrides of the default text width.
_TEXT_TYPES = (
    "string",
    "normalizedString",
    "token",
    "language",
    "Name",
    "NCName",
    "NMTOKEN",
    "ID",
    "IDREF",
    "anyURI",
)
_DEFAULT_WIDTH = 255
_WIDTHS = {"anyURI": 512, "duration": 64}

NON_TEXT_TYPES = (*_FIXED_TYPES, "decimal")
_ORDERED_TYPES = tuple(name for name in NON_TEXT_TYPES if name != "boolean")


def is_typed() -> Column:
    """Return whether the value is a number, boolean, date or time rather than text."""
    return _is_one_of(NON_TEXT_TYPES)


def text_width() -> Column:
    """Return the maximum length, in characters, of a value stored as text."""
    declared = F.expr(
        "try_cast(coalesce(facets['maxLength'], facets['length']) AS decimal(38))"
    )
    type_width = F.try_element_at(
        nested_literal(_WIDTHS, "map<string, int>"), "built_in"
    )
    return F.coalesce(
        F.when(_is_one_of(_TEXT_TYPES), declared), type_width, F.lit(_DEFAULT_WIDTH)
    )


def sql_type() -> Column:
    """The value's type in a SQL database, such as ``NVARCHAR(12)`` or ``DECIMAL(18,6)``."""
    width = text_width()
    width_sql = F.when(width > MAX_WIDTH, "MAX").otherwise(width.cast("string"))
    return F.coalesce(
        _fixed_type(0), _decimal_type(), F.format_string("NVARCHAR(%s)", width_sql)
    )


def data_type() -> Column:
    """Return the value's type in the mart, in the format used by ``Domain.data_type``."""
    return F.coalesce(_fixed_type(1), F.lower(_decimal_type()), F.lit("string"))


def check_facets() -> Column:
    """Return the facets that need a check constraint because the SQL type does not enforce them."""

    def needs_check(facet: Column, value: Column) -> Column:
        exceeds_max_width = (facet == "maxLength") & (
            value.try_cast("decimal(38)") > MAX_WIDTH
        )
        is_text = _is_one_of(_TEXT_TYPES)
        cases = [
            (is_text & F.map_contains_key("facets", "length"), facet == "length"),
            (is_text, (facet == "minLength") | exceeds_max_width),
            (_is_one_of(_ORDERED_TYPES), facet.isin(*RANGE_FACETS)),
        ]
        return case_when(cases, otherwise=False)

    return F.map_filter("facets", needs_check)


def _is_one_of(types: tuple[str, ...]) -> Column:
    return F.array_contains(nested_literal(types, "array<string>"), F.col("built_in"))


def _fixed_type(dialect_index: int) -> Column:
    type_names = {
        built_in: pair[dialect_index] for built_in, pair in _FIXED_TYPES.items()
    }
    return F.try_element_at(
        nested_literal(type_names, "map<string, string>"), "built_in"
    )


def _decimal_type() -> Column:
    digits = F.expr("try_cast(facets['totalDigits'] AS bigint)")
    fraction = F.expr("try_cast(facets['fractionDigits'] AS bigint)")
    precision = F.least(
        F.coalesce(digits, F.try_add(fraction, F.lit(10))), F.lit(MAX_PRECISION)
    )
    scale = F.least(F.coalesce(fraction, F.lit(0)), precision)
    cases = [
        (F.expr("built_in <> 'decimal'"), None),
        (F.isnull(F.coalesce(digits, fraction)), "DECIMAL(18,6)"),
    ]
    return case_when(
        cases, otherwise=F.format_string("DECIMAL(%d,%d)", precision, scale)
    )
