"""Format values for display and export: masking, previews, CSV cells and SQL literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.arrays import case_when
from docmart.functions.text import ColumnOrName
from docmart.layout import Field

PREVIEW_WIDTH = 64
# Columns whose names contain this marker hold personal ID (CPR) numbers.
PERSON_NUMBER_MARKER = "cpr"

# Match a command-line connection argument and a password in a connection string, respectively.
_CONNECTION_ARGUMENT_PATTERN = r'(?i)(?<![^ ])(--connection[= ])(?:"[^"]*+"|[^ ]++)'
_PASSWORD_PATTERN = (
    r"""(?i)(?<![a-z0-9])((?:password|pwd) *+= *+)(?:'[^']*+'|"[^"]*+"|[^;"\r\n]++)"""
)


def masked(text: ColumnOrName, shown: int = 2) -> Column:
    """Mask all but the last ``shown`` characters. Fully mask strings of that length or shorter."""
    visible_suffix = F.when(
        F.length(text) > shown, F.right(text, F.lit(shown))
    ).otherwise("")
    return F.lpad(visible_suffix, F.length(text), "*")


def quote_string(text: ColumnOrName) -> Column:
    quote = F.lit("'")
    return F.concat(quote, F.replace(text, quote, F.lit("''")), quote)


def sql_literal(value: Column) -> Column:
    """Format a value as a national character literal (``N'...'``) or ``NULL``."""
    return F.coalesce(
        F.concat(F.lit("N"), quote_string(value.cast("string"))), F.lit("NULL")
    )


def csv_cell(text: ColumnOrName) -> Column:
    """Format a string as a CSV cell, quoting only when needed. Null becomes an empty cell."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    needs_quotes = F.regexp_like(text, F.lit('[",\r\n]'))
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(text, F.lit("")))


def preview_style(field: Field) -> str:
    """Return a field's ``format_value_preview`` style: 'masked', 'quoted', 'bit' or 'plain'."""
    if PERSON_NUMBER_MARKER in field.name:
        return "masked"
    if field.domain.spark_type in ("string", "date", "timestamp_ntz"):
        return "quoted"
    return "bit" if field.domain.spark_type == "boolean" else "plain"


def format_value_preview(text: Column, style: Column) -> Column:
    """Format a string value for audit output, truncating or masking it according to ``style``."""
    truncated = F.concat(
        F.substring(text, 1, PREVIEW_WIDTH), F.lit("\N{HORIZONTAL ELLIPSIS}")
    )
    display_text = F.when(F.length(text) > PREVIEW_WIDTH, truncated).otherwise(text)
    cases = [
        (F.isnull(text), "NULL"),
        (style == "quoted", quote_string(display_text)),
        (style == "masked", F.concat(F.lit("'"), masked(text), F.lit("'"))),
        (style == "bit", F.when(text == "true", "1").otherwise("0")),
    ]
    return case_when(cases, otherwise=text)


def format_row_preview(values: Column, names: Column, styles: Column) -> Column:
    """Format a row as ``name=value; ...`` from three parallel arrays with one entry per column."""

    def format_entry(text: Column, index: Column) -> Column:
        return F.concat(
            F.get(names, index),
            F.lit("="),
            format_value_preview(text, F.get(styles, index)),
        )

    return F.array_join(F.transform(values, format_entry), "; ")


def format_counts(counts: ColumnOrName) -> Column:
    """Format a map of counts as ``name=count; ...``, sorted by name."""
    entries = F.sort_array(F.map_entries(counts))
    formatted_entries = F.transform(
        entries, lambda e: F.format_string("%s=%s", e["key"], e["value"])
    )
    return F.array_join(formatted_entries, "; ")


def redact_secrets(line: ColumnOrName) -> Column:
    """Replace connection arguments and passwords in a log line with ``***``."""
    connection_redacted = F.regexp_replace(line, _CONNECTION_ARGUMENT_PATTERN, "$1***")
    return F.regexp_replace(connection_redacted, _PASSWORD_PATTERN, "$1***")
