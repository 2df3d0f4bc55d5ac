"""Generate artifacts from each schema: relational model, document type and example XML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import nested_literal
from docmart.layout import Layout
from docmart.operators.frames import union_all, with_columns_once
from docmart.schemas.corpus import root_table_names
from docmart.schemas.sets import read_schema_sets
from docmart.schemas.to_layout import map_layouts, relational_models
from docmart.schemas.value_types import NON_TEXT_TYPES
from docmart.schemas.view_sql import standard_views
from docmart.scratch import Scratch
from docmart.sources.store import Replace, Store

MODEL = "schema_model"

# Sample value per built-in type; all other types fall back to placeholder text.
_SAMPLE_VALUES_BY_TYPE = dict.fromkeys(NON_TEXT_TYPES, "1") | {
    "negativeInteger": "-1",
    "nonPositiveInteger": "0",
    "boolean": "true",
    "date": "2000-01-01",
    "dateTime": "2000-01-01T12:00:00",
    "time": "12:00:00",
    "gYear": "2000",
    "duration": "P1D",
    "language": "en",
}
# Sample value for declaration ``d``, in order of preference: an enumeration value, a value derived
# from a range bound, the sample for its type, or placeholder text sized to fit the length facets.
_SAMPLE_VALUE_SQL = """coalesce(
    d.facets['enumeration'],
    d.facets['minInclusive'],
    d.facets['maxInclusive'],
    string(try_cast(d.facets['minExclusive'] AS decimal(30)) + 1),
    string(try_cast(d.facets['maxExclusive'] AS decimal(30)) - 1),
    if(d.built_in = 'date', string(try_cast(d.facets['minExclusive'] AS date) + 1), NULL),
    if(d.built_in = 'date', string(try_cast(d.facets['maxExclusive'] AS date) - 1), NULL),
    samples[d.built_in],
    rpad('text', coalesce(try_cast(d.facets['length'] AS int), least(
        greatest(4, try_cast(d.facets['minLength'] AS int)), try_cast(d.facets['maxLength'] AS int)
    )), 'x')
)"""

_TABLE_COMPONENTS_SQL = """concat(
    array(struct('primary_key' AS kind, table_name AS name, 'row_id' AS definition)),
    transform(array_compact(array(parent_name)), parent -> struct(
        'foreign_key' AS kind, table_name AS name,
        concat('parent_id REFERENCES ', parent) AS definition)),
    transform(fields, f -> struct(
        'column' AS kind, concat_ws('.', table_name, f.column_key) AS name,
        concat(f.sql_type, if(f.is_nullable, '', ' NOT NULL')) AS definition)),
    transform(unique_keys, (key, key_no) -> struct(
        'unique_key' AS kind, concat_ws('.', table_name, key_no + 1) AS name,
        array_join(key, ', ') AS definition)),
    flatten(transform(fields, f -> transform(f.checks, c -> struct(
        'check' AS kind, concat_ws('.', table_name, f.column_key, c.key) AS name,
        concat(c.key, ' ', c.value) AS definition))))
)"""


def write_models(schema_files: DataFrame, store: Store) -> DataFrame:
    """Write the model of every feed version, with one row per artifact ``kind`` and ``name``.

    Tables and views are defined by Spark SQL statements; run the table statements first. A
    'document_type' is a schema for Spark's XML reader. The other kinds are 'column',
    'primary_key', 'foreign_key', 'unique_key' and 'check'. Includes and imports are resolved within
    the feed version; a schema that cannot be resolved produces only a 'fault' row.
    """
    id_columns = ["feed", "feed_version", "schema_id"]
    with Scratch(store.spark) as scratch:
        schemas = resolved_schemas(schema_files, scratch)
        models = scratch.save(
            relational_models(schemas, root_table_names(schema_files))
        )
        errors = schemas.filter("fault IS NOT NULL").selectExpr(
            "schema_id", "'fault' AS kind", "fault AS name", "detail AS definition"
        )
        artifact_dfs = [
            _table_artifacts(models),
            _statement_artifacts(models),
            _document_struct_types(schemas),
            errors,
        ]
        model_rows = schema_files.select(*id_columns).join(
            union_all(artifact_dfs), "schema_id"
        )
        store.commit({MODEL: Replace(model_rows)})
    return store.read(MODEL).select(*id_columns, "kind", "name", "definition")


def resolved_schemas(schema_files: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``declarations`` under each file's own global elements.

    A file that fails to resolve has ``fault`` and ``detail`` instead. Includes and imports are
    resolved by path for files read from a folder, and otherwise by name within the feed version.
    """
    from_folder = "source_path" in schema_files.columns
    path_sql = "replace(source_path, '://', '/')" if from_folder else "file_name"
    files = schema_files.selectExpr(
        "schema_id AS xsd_id",
        "'' AS feed" if from_folder else "concat_ws('/', feed, feed_version) AS feed",
        f"{path_sql} AS file_path",
        "true AS is_main",
        "content",
    )
    schema_sets = read_schema_sets(files, scratch).join(
        files.select("xsd_id", "file_path"), "xsd_id"
    )
    count_sql = "size(filter(declarations, d -> size(d.names) = 1 AND d.declared_in = file_path))"
    filter_sql = "filter(declarations, d -> d.position[0] <= own_roots) AS declarations"
    with_counts = with_columns_once(schema_sets, own_roots=F.expr(count_sql))
    return scratch.save(
        with_counts.selectExpr("xsd_id AS schema_id", "fault", "detail", filter_sql)
    )


def example_documents(schemas: DataFrame) -> DataFrame:
    """Generate an example XML document per global element, with each declaration included once.

    Only the first branch of a choice is included. Names are namespace-qualified as the schema
    specifies. Values respect type, enumeration, length and range constraints, but not patterns.
    """
    prefix = "'n' || array_position(namespaces, d.namespace)"
    qname = f"concat_ws(':', {prefix}, element_at(d.names, -1))"
    binding = f"""concat(' xmlns:n', no + 1, '="', {_escape_xml("uri")}, '"')"""
    bindings = f"array_join(transform(namespaces, (uri, no) -> {binding}), '')"
    sample_value = f"if(d.built_in IS NULL, '', {_escape_xml(_SAMPLE_VALUE_SQL)})"
    document = _render_declaration_tree(
        opening=f"""if(d.is_attribute, concat(' ', {qname}, '="'),
                       concat('<', {qname}, if(size(d.names) = 1, {bindings}, '')))""",
        content=f"concat(if(d.is_attribute, '', '>'), {sample_value})",
        closing=f"""if(d.is_attribute, '"', concat('</', {qname}, '>'))""",
    )
    included_declarations = F.expr("filter(declarations, d -> NOT d.is_alternative)")
    roots = with_columns_once(
        _explode_root_elements(
            schemas.withColumn("declarations", included_declarations)
        ),
        samples=nested_literal(_SAMPLE_VALUES_BY_TYPE, "map<string, string>"),
        namespaces=F.array_distinct(F.array_compact("declarations.namespace")),
    )
    return roots.select("schema_id", "element_name", document.alias("example_xml"))


def _escape_xml(expr: str) -> str:
    return f"""replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '"', '&quot;')"""


def _table_artifacts(models: DataFrame) -> DataFrame:
    tables = models.selectExpr("schema_id", "inline(tables)")
    return tables.selectExpr(
        "schema_id", f"inline({_TABLE_COMPONENTS_SQL}) AS (kind, name, definition)"
    )


def _statement_artifacts(models: DataFrame) -> DataFrame:
    output_schema = (
        "statements array<struct<kind: string, name: string, definition: string>>"
    )
    return map_layouts(models, _render_statements, output_schema).selectExpr(
        "schema_id", "inline(statements)"
    )


def _render_statements(layout: Layout) -> tuple[list[tuple[str, str, str]]]:
    statements = [
        (
            "table",
            t.name,
            f"CREATE TABLE IF NOT EXISTS `{t.name}` ({t.schema}) USING parquet",
        )
        for t in layout.tables
    ]
    for name, query in standard_views(layout).items():
        statements.append(("view", name, f"CREATE OR REPLACE VIEW `{name}` AS {query}"))
    return (statements,)


def _document_struct_types(schemas: DataFrame) -> DataFrame:
    """Build the Spark XML reader schema for each global element.

    Values are read as strings so that invalid ones can be reported instead of being lost.
    """
    field_prefix = (
        "concat('`', if(d.is_attribute, '_', ''), element_at(d.names, -1), '`: ')"
    )
    type_ddl = _render_declaration_tree(
        opening=f"""concat(if(size(d.names) > 1, {field_prefix}, ''), if(d.repeats, 'array<', ''),
                           if(d.built_in IS NULL, 'struct<', 'string'))""",
        content="''",
        closing="concat(if(d.built_in IS NULL, '>', ''), if(d.repeats, '>', ''), ', ')",
    )
    definition = F.regexp_replace(type_ddl, r", (?=>|\z)", "")
    return (
        _explode_root_elements(schemas)
        .withColumn("definition", definition)
        .selectExpr(
            "schema_id", "'document_type' AS kind", "element_name AS name", "definition"
        )
    )


def _explode_root_elements(schemas: DataFrame) -> DataFrame:
    return schemas.selectExpr(
        "schema_id",
        """inline(transform(filter(declarations, d -> size(d.names) = 1), root -> struct(
            root.names[0] AS element_name,
            filter(declarations, d -> d.position[0] = root.position[0]) AS declarations
        )))""",
    )


def _render_declaration_tree(opening: str, content: str, closing: str) -> Column:
    """Render a declaration tree as text without recursion, by sorting three fragments per node.

    ``opening`` comes before a declaration's attributes, ``content`` between its attributes and
    child elements, and ``closing`` last. All three are SQL expressions over the declaration ``d``.
    """
    return F.expr(f"""array_join(sort_array(flatten(transform(declarations, d -> array(
        struct(d.position AS place, {opening} AS piece),
        struct(array_append(d.position, 0) AS place, {content} AS piece),
        struct(array_append(d.position, 2147483647) AS place, {closing} AS piece)
    )))).piece, '')""")
