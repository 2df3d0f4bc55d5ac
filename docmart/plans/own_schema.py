"""Import documents from many feeds at once, each with its own schema, without validating values.

Thousands of feeds would require many thousands of tables, so all rows go to a single table. Each
row has a ``table_path``, a ``row_id`` and ``parent_id`` within its document, and a map of values.
"""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.layout import OWN_TEXT
from docmart.operators.python_rows import map_rows
from docmart.scratch import Scratch
from docmart.sources.store import Append, Replace, Store
from docmart.sources.xml_records import (
    RECORDS_TYPE,
    MalformedXmlError,
    ExtractionSpec,
    extract_records,
    parse_xml,
)
from docmart.sources.xsd_declarations import SchemaReader
from docmart.sources.xsd_files import Content, SchemaError

ROWS = "document_rows"
QUARANTINE = "quarantined_documents"
QUARANTINED_SCHEMA_SETS = "quarantined_schema_sets"

_PARSED_SCHEMA = (
    "reason string, tables array<struct<path: string, columns: array<string>>>, "
    f"records {RECORDS_TYPE}"
)
_OUTLINE_SQL = """to_json(transform(declarations, d -> struct(
    d.names, d.is_attribute, d.is_table, d.built_in
))) AS outline"""
_SHAPE_CACHE_SIZE = 256

# The path and column names of each table.
Tables = list[tuple[str, list[str]]]


def import_with_own_schemas(documents: DataFrame, store: Store) -> None:
    """Import rows of ``document_id``, ``xsd`` and ``xml``.

    A global element starts a row wherever it occurs, and value names are lowercased. Schemas that
    are unreadable, depend on other files, reference an unknown type or are recursive are rejected.
    """
    with Scratch(store.spark) as scratch:
        parsed = map_rows(
            documents, _parse, ["xsd", "xml"], _PARSED_SCHEMA, documents.columns
        )
        store.commit(_build_changes(parsed, ["xsd", "xml"], scratch))


def import_with_schema_sets(
    documents: DataFrame, schema_sets: DataFrame, store: Store
) -> None:
    """Import rows of ``document_id``, ``xsd_id`` and ``xml`` using ``read_schema_sets`` output.

    A global element not declared as a child of the enclosing row starts a row without a parent.
    Values keep their declared names, with attributes prefixed by ``@``. Documents that yield no
    rows are quarantined as 'no_schema', 'malformed' or 'no_rows'. Invalid schema sets are
    quarantined with their error.
    """
    with Scratch(store.spark) as scratch:
        schema_sets = scratch.save(
            schema_sets.selectExpr("xsd_id", "fault", "detail", _OUTLINE_SQL)
        )
        joined = documents.join(schema_sets.filter("fault IS NULL"), "xsd_id", "left")
        parsed = map_rows(
            joined,
            _SchemaSetParser(),
            ["outline", "xml"],
            _PARSED_SCHEMA,
            documents.columns,
        )
        invalid_sets = Replace(schema_sets.filter("fault IS NOT NULL").drop("outline"))
        store.commit(
            _build_changes(parsed, ["xsd_id", "xml"], scratch)
            | {QUARANTINED_SCHEMA_SETS: invalid_sets}
        )


def list_document_rows(store: Store) -> DataFrame:
    """List stored rows with their values as sorted text, and each quarantined document as row 0."""
    entries_sql = (
        "transform(map_entries(`values`), entry -> concat(entry.key, '=', entry.value))"
    )
    imported = store.read(ROWS).selectExpr(
        "document_id",
        "row_id AS row_no",
        "'imported' AS status",
        "parent_id AS parent_row_no",
        "table_path",
        f"array_join(sort_array({entries_sql}), '; ') AS row_values",
    )
    quarantined = store.read(QUARANTINE).selectExpr(
        "document_id", "0 AS row_no", "reason AS status"
    )
    return imported.unionByName(quarantined, allowMissingColumns=True)


def _build_changes(
    parsed: DataFrame, raw_columns: list[str], scratch: Scratch
) -> dict[str, Append]:
    rejected_payload = F.when(F.isnotnull("reason"), F.struct(*raw_columns))
    staged = scratch.save(
        parsed.withColumn("rejected", rejected_payload).drop(*raw_columns)
    )
    rows = staged.selectExpr(
        "document_id",
        """inline(transform(records, (record, position) -> struct(
            tables[record.table_no].path AS table_path,
            position + 1 AS row_id,
            try_element_at(record.ancestors, -1) + 1 AS parent_id,
            map_filter(map_from_arrays(tables[record.table_no].columns, record.texts),
                       (name, text) -> text IS NOT NULL) AS `values`
        )))""",
    )
    quarantined = staged.filter("reason IS NOT NULL").select(
        "document_id", "reason", "rejected.*"
    )
    return {ROWS: Append(rows), QUARANTINE: Append(quarantined)}


def _parse(xsd: Content, xml: Content) -> tuple:
    try:
        declarations = [
            decl._asdict() for decl in SchemaReader(xsd).usable_declarations()
        ]
        root = parse_xml(xml or "")
    except SchemaError as error:
        return f"{error.kind}_schema", [], []
    except MalformedXmlError:
        return "unreadable_document", [], []
    (root_spec, *table_specs), tables = _build_shapes(
        declarations, lambda prefix, name: name.lower()
    )
    for spec in table_specs:
        spec.children |= root_spec.children
    return None, tables, extract_records(root, root_spec).records


class _SchemaSetParser:
    """Parses a document using its schema set's outline, caching recent extraction specs."""

    def __init__(self) -> None:
        self._known: dict[str, tuple[ExtractionSpec, Tables]] = {}

    def __call__(self, outline: str | None, xml: Content) -> tuple:
        if outline is None:
            return "no_schema", [], []
        root_spec, tables = self._known.get(outline) or self._learn(outline)
        try:
            records = extract_records(parse_xml(xml or ""), root_spec).records
        except MalformedXmlError:
            return "malformed", [], []
        return (None, tables, records) if records else ("no_rows", [], [])

    def _learn(self, outline: str) -> tuple[ExtractionSpec, Tables]:
        (root_spec, *table_specs), tables = _build_shapes(
            json.loads(outline), lambda prefix, name: prefix + name
        )
        for spec in table_specs:
            spec.strays = root_spec.children
        if len(self._known) == _SHAPE_CACHE_SIZE:
            self._known.clear()
        return self._known.setdefault(outline, (root_spec, tables))


def _build_shapes(
    declarations: Iterable[Mapping], format_column_name: Callable[[str, str], str]
) -> tuple[list[ExtractionSpec], Tables]:
    """Return the extraction specs (the document's first, then one per table) and the tables."""
    specs, tables = {(): ExtractionSpec()}, []
    for decl in declarations:
        path = tuple(decl["names"])
        name = decl["names"][-1]
        is_table = decl["is_table"]
        if is_table and path not in specs:
            specs[path] = ExtractionSpec(table_no=len(tables))
            specs[path[:-1]].children.setdefault(name.lower(), specs[path])
            tables.append(("/".join(path), []))
        if decl.get("built_in") is not None:
            table_spec = specs[path if is_table else path[:-1]]
            prefix = "@" * decl["is_attribute"]
            columns = tables[table_spec.table_no][1]
            column = format_column_name(prefix, name)
            if column not in columns:
                columns.append(column)
            source = OWN_TEXT if is_table else prefix + name.lower()
            table_spec.slots[source], table_spec.width = columns.index(column), len(
                columns
            )
    return list(specs.values()), tables
