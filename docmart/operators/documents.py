"""File parsing and pre-import validation.

Each parsed file is a single row with its records in an array. All values can therefore be
validated within the row, and a file is accepted or rejected as a whole without a shuffle.
"""

import time
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import nested_literal, case_when
from docmart.functions.values import (
    REJECTED,
    checked_text,
    rejection_reason,
    to_stored_value,
)
from docmart.layout import ColumnDomain, Field, Layout, Table
from docmart.operators.frames import with_columns_once
from docmart.operators.python_rows import map_rows
from docmart.sources.xml_records import (
    RECORDS_TYPE,
    UNKNOWN_TYPE,
    MalformedXmlError,
    ExtractionSpec,
    build_extraction_spec,
    extract_records,
    parse_xml,
)

UNREADABLE = "unreadable"
MALFORMED = "malformed"

_PARSED_SCHEMA = (
    "reason string, detail string, parse_ms bigint, values_replaced bigint, "
    f"records {RECORDS_TYPE}, unknown {UNKNOWN_TYPE}"
)


def parse_documents(
    files: DataFrame, layout: Layout, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse each file into ``records`` and ``unknown`` elements, retaining the ``keep`` columns.

    ``content`` may be text or bytes. If it is null or not well-formed, the file has no records,
    ``reason`` is 'unreadable' or 'malformed', and ``detail`` holds any parser error message.
    ``values_replaced`` counts the leaf elements overwritten by a later, different value.
    """
    parse = partial(_parse, build_extraction_spec(layout))
    return map_rows(files, parse, ["content"], _PARSED_SCHEMA, keep)


def validate_documents(
    files: DataFrame, layout: Layout, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse files like ``parse_documents``, also setting ``reason`` if any value cannot be stored.

    If several reasons apply, the alphabetically first is reported, which prioritizes type errors.
    """
    return parse_documents(files, layout, keep).withColumn(
        "reason", _first_rejection_reason(layout)
    )


def with_stored_values(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Validate parsed files and normalize their texts to stored values in a single pass.

    Invalid files get an empty ``records`` array. Only those are scanned again, to find ``reason``.
    """
    checked_records, reason = _validation_columns(layout)
    validated = with_columns_once(
        with_columns_once(parsed, _checked=checked_records), reason=reason
    )
    records = F.expr("if(reason IS NULL, _checked, array())")
    return validated.withColumn("records", records).drop("_checked")


def filter_to_lineage(documents: DataFrame, layout: Layout, name: str) -> DataFrame:
    """Keep only the records of a table and its ancestors, grouped by table in document order."""
    table_nos = [layout.number(table.name) for table in layout.lineage(name)]
    level_filters = ", ".join(
        f"filter(records, record -> record.table_no = {no})" for no in table_nos
    )

    def remap_position(old_position: Column, level: Column) -> Column:
        level_offset = F.aggregate(
            F.slice("_sizes", 1, level), F.lit(0), lambda acc, size: acc + size
        )
        return level_offset + F.get("records", old_position)["number"] - 1

    def remap_ancestors(record: Column) -> Column:
        return record.withField(
            "ancestors", F.transform(record["ancestors"], remap_position)
        )

    remapped_records = F.transform(F.flatten("_levels"), remap_ancestors)
    with_levels = with_columns_once(
        documents, _levels=F.expr(f"array({level_filters})")
    )
    with_sizes = with_columns_once(
        with_levels, _sizes=F.transform("_levels", lambda level: F.size(level))
    )
    return with_columns_once(with_sizes, records=remapped_records).drop(
        "_levels", "_sizes"
    )


def parse_valid_documents(
    files: DataFrame, layout: Layout, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse files and return only those that pass validation."""
    return validate_documents(files, layout, keep).filter("reason IS NULL")


def per_table(
    layout: Layout, record: Column, get_value: Callable[[Table], object], data_type: str
) -> Column:
    """Look up ``get_value(table)`` for the table that a record belongs to."""
    table_values = nested_literal(
        [get_value(table) for table in layout.tables], f"array<{data_type}>"
    )
    return F.get(table_values, record["table_no"])


def lookup_by_field(
    layout: Layout, record: Column, get_value: Callable[[Field], object], data_type: str
) -> Column:
    """Look up ``get_value(field)`` for each field of a record, aligned with its ``texts``."""
    return per_table(
        layout,
        record,
        lambda table: list(map(get_value, table.fields)),
        f"array<{data_type}>",
    )


def table_name(layout: Layout, record: Column) -> Column:
    return per_table(layout, record, lambda table: table.name, "string")


def column_names(layout: Layout, record: Column) -> Column:
    return lookup_by_field(layout, record, lambda field: field.name, "string")


def map_values(
    layout: Layout, record: Column, convert: Callable[[Column, ColumnDomain], Column]
) -> Column:
    """Apply ``convert(text, domain)`` to every text value of a record from any table.

    The expression has a branch per distinct domain, not per column, so it stays small for layouts
    with hundreds of columns.
    """

    def convert_by_domain(text: Column, domain_no: Column) -> Column:
        domains = enumerate(layout.domains or [ColumnDomain()])
        return case_when(
            (domain_no == i, convert(text, domain)) for i, domain in domains
        )

    domain_nos = lookup_by_field(
        layout, record, lambda field: layout.domains.index(field.domain), "int"
    )
    return F.zip_with(record["texts"], domain_nos, convert_by_domain)


def stored_texts(layout: Layout, record: Column) -> Column:
    """Return a record's stored values as canonical strings, e.g. ' +07' becomes '7'."""
    return map_values(
        layout,
        record,
        lambda text, domain: to_stored_value(text, domain).cast("string"),
    )


@cache
def _first_rejection_reason(layout: Layout) -> Column:
    reasons = F.transform(
        "records",
        lambda record: F.array_min(map_values(layout, record, rejection_reason)),
    )
    return F.coalesce("reason", F.array_min(reasons))


@cache
def _validation_columns(layout: Layout) -> tuple[Column, Column]:
    checked_records = F.transform(
        "records", lambda r: r.withField("texts", map_values(layout, r, checked_text))
    )
    is_invalid = F.exists(
        "_checked", lambda record: F.array_contains(record["texts"], REJECTED)
    )
    return checked_records, F.when(
        is_invalid, _first_rejection_reason(layout)
    ).otherwise(F.col("reason"))


def _parse(shape: ExtractionSpec, content: str | bytes | None) -> tuple:
    if content is None:
        return UNREADABLE, None, 0, 0, [], []
    start_time = time.perf_counter()
    try:
        records, unknown, values_replaced = extract_records(parse_xml(content), shape)
    except MalformedXmlError as error:
        return MALFORMED, str(error), 0, 0, [], []
    return (
        None,
        None,
        int((time.perf_counter() - start_time) * 1000),
        values_replaced,
        records,
        unknown,
    )
