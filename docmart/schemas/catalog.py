"""Tables, columns, types, checks and keys for a corpus of schemas.

A global element is a table, and so is every complex or repeating element below a table. Other
elements and attributes are columns. All functions but the readers take what
``read_declarations`` returns; no group that they form reaches beyond one schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import distinct_by
from docmart.functions.names import column_key, to_lower_alphanumeric, pascal_name
from docmart.layout import CHOSEN_BRANCH, OWN_NAME, OWN_TEXT
from docmart.operators.python_rows import map_rows
from docmart.schemas import value_types
from docmart.sources.xsd_declarations import (
    DECLARATIONS_TYPE,
    GLOBALS_TYPE,
    SchemaReader,
)
from docmart.sources.xsd_files import Content, SchemaError

MAX_LEVEL = 100

# SQL for the path of the element around a declaration ``d``, and for that of its value.
PARENT_PATH = "nullif(array_join(slice(d.names, 1, size(d.names) - 1), '/'), '')"
VALUE_PATH = f"concat_ws('/', {PARENT_PATH}, if(d.is_attribute, '@', '') || element_at(d.names, -1))"

# Besides a simple element's own column, a choice gives its table and its branches one each.
_COLUMNS_OF_DECLARATION = f"""array_compact(array(
    if(built_in IS NOT NULL, struct(
        if(is_table, table_path, parent_path) AS owner_path, name, position,
        optional OR (in_choice AND NOT is_table) AS is_nullable, built_in, facets,
        CASE WHEN is_table THEN '{OWN_TEXT}' WHEN is_attribute THEN concat('@', lower(name))
             ELSE lower(name) END AS source), NULL),
    if(is_table AND in_choice, struct(
        table_path AS owner_path, 'ChoiceParentOption' AS name, array() AS position,
        true AS is_nullable, 'string' AS built_in, map('maxLength', '64') AS facets,
        '{OWN_NAME}' AS source), NULL),
    if(has_choice, struct(
        table_path AS owner_path, 'ChoiceOption' AS name, array_append(position, 0) AS position,
        true AS is_nullable, 'string' AS built_in, map('maxLength', '64') AS facets,
        '{CHOSEN_BRANCH}' AS source), NULL)
))"""


def read_globals(
    schema_files: DataFrame, keep: Sequence[str] = ("schema_id",)
) -> DataFrame:
    """Per schema: whether it is ``readable``, its ``target_namespace`` and its ``globals``."""
    outputs = f"readable boolean, target_namespace string, globals {GLOBALS_TYPE}"
    return map_rows(schema_files, _parse_globals, ["content"], outputs, keep)


def read_declarations(
    schema_files: DataFrame, keep: Sequence[str] = ("schema_id",)
) -> DataFrame:
    """The schemas with the array of their ``declarations``, but for unreadable or recursive ones.

    Each file is described on its own. ``read_faults`` says why one is absent or unfit for imports.
    """
    outputs = f"declarations {DECLARATIONS_TYPE}"
    parsed = map_rows(schema_files, _parse_declarations, ["content"], outputs, keep)
    return parsed.filter("declarations IS NOT NULL")


def read_schema_errors(
    schema_files: DataFrame, keep: Sequence[str] = ("schema_id",)
) -> DataFrame:
    """The files that an import would refuse as a whole schema, with ``fault`` and ``detail``."""
    judged = map_rows(
        schema_files,
        _detect_schema_error,
        ["content"],
        "fault string, detail string",
        keep,
    )
    return judged.filter("fault IS NOT NULL")


def declaration_rows(schemas: DataFrame) -> DataFrame:
    """One row per declaration, with its ``name``, its own path and that of the element above."""
    return schemas.selectExpr("schema_id", "inline(declarations)").selectExpr(
        "*",
        "element_at(names, -1) AS name",
        "array_join(names, '/') AS table_path",
        "array_join(slice(names, 1, size(names) - 1), '/') AS parent_path",
    )


def declared_values() -> Column:
    """A schema's attributes and simple elements, as an array with one entry per ``value_path``."""
    values = F.expr(
        f"""transform(filter(declarations, d -> d.built_in IS NOT NULL), d -> struct(
        {VALUE_PATH} AS value_path, d.built_in, d.optional, d.facets
    ))"""
    )
    return distinct_by(values, "value_path")


def table_name(names: Column) -> Column:
    """The name of the table at a path of element names."""
    below_root = F.slice(names, 2, F.size(names))
    return pascal_name(F.concat_ws("_", pascal_name(F.get(names, 0)), below_root))


def tables(schemas: DataFrame) -> DataFrame:
    """Each table with its name, primary key and link to its parent."""
    declared = distinct_by(F.expr("filter(declarations, d -> d.is_table)"), "names")
    paths = schemas.select("schema_id", F.explode(declared["names"]).alias("names"))
    parent = table_name(F.expr("slice(names, 1, size(names) - 1)"))
    named = paths.withColumns(
        {
            "table_name": table_name(F.col("names")),
            "parent_table": F.when(F.size("names") > 1, parent),
        }
    )
    return named.selectExpr(
        "schema_id",
        "array_join(names, '/') AS table_path",
        "table_name",
        "concat(table_name, 'Id') AS pk_column",
        "parent_table",
        "concat(parent_table, 'Id') AS fk_column",
    )


def columns(schemas: DataFrame) -> DataFrame:
    """Each table's columns. Declarations whose names reduce to one ``column_key`` are merged.

    A merged column is nullable only if all its declarations are, and is unbounded text if any of
    them is text.
    """
    declared = (
        declaration_rows(schemas)
        .selectExpr("schema_id", f"inline({_COLUMNS_OF_DECLARATION})")
        .withColumnRenamed("owner_path", "table_path")
        .withColumns(
            {
                "column_key": column_key("name"),
                "is_text": ~value_types.is_typed(),
            }
        )
    )
    merged = declared.groupBy("schema_id", "table_path", "column_key").agg(
        F.expr("int(count(*)) AS declarations"),
        F.expr("bool_and(is_nullable) AS is_nullable"),
        F.expr("count(*) > 1 AND bool_or(is_text) AS is_unbounded"),
        F.expr("bool_or(built_in = 'ID') AS is_identifier"),
        F.expr("sort_array(collect_set(source)) AS sources"),
        F.expr("min_by(struct(position, built_in, facets), position) AS first"),
    )
    return merged.selectExpr(
        "* EXCEPT (first)",
        "first.position",
        "if(is_unbounded, 'string', first.built_in) AS built_in",
        "if(is_unbounded, map(), first.facets) AS facets",
    )


def typed_values(schemas: DataFrame) -> DataFrame:
    """Each declared value with its SQL type."""
    values = schemas.select("schema_id", F.inline(declared_values()))
    return values.select(
        "schema_id", "value_path", value_types.sql_type().alias("sql_type")
    )


def check_rules(schemas: DataFrame) -> DataFrame:
    """Each length or range check on a declared value, with its argument as written."""
    values = schemas.select("schema_id", F.inline(declared_values()))
    checks = F.explode(value_types.check_facets()).alias("rule", "argument")
    return values.select("schema_id", "value_path", checks)


def unique_keys(schemas: DataFrame) -> DataFrame:
    """Each table's unique keys, as arrays of column keys, with the ``precedence`` among them.

    Every value of type ID is a key. So is every key declared on a global element: it applies to
    that element's own table, and those of its fields that name no column there are dropped.
    """
    named = declaration_rows(schemas).withColumn("column_key", column_key("name"))
    own_columns = named.groupBy(
        "schema_id", F.expr("if(is_table, table_path, parent_path) AS table_path")
    ).agg(
        F.expr(
            "collect_set(column_key) FILTER (WHERE built_in IS NOT NULL) AS available"
        ),
        F.expr(
            "collect_list(struct(position, column_key)) FILTER (WHERE built_in = 'ID') AS ids"
        ),
        F.expr(
            "flatten(collect_list(keys) FILTER (WHERE size(names) = 1)) AS declared"
        ),
    )

    def known_fields(paths: Column) -> Column:
        fields = F.transform(
            paths, lambda path: column_key(F.regexp_replace(path, ".*[/:]", ""))
        )
        return F.filter(fields, lambda name: F.array_contains("available", name))

    identifiers = F.expr("transform(sort_array(ids), id -> array(id.column_key))")
    keys = F.array_distinct(
        F.concat(identifiers, F.transform("declared", known_fields))
    )
    listed = F.posexplode(keys).alias("precedence", "key_columns")
    return own_columns.select("schema_id", "table_path", listed).filter(
        "size(key_columns) > 0"
    )


def dependency_levels(schemas: DataFrame) -> DataFrame:
    """Each table's longest chain of links upward, and its turn when children are deleted first.

    Paths with the same letters and digits are one table, which may thus have several parents. A
    parent's key is always shorter than its child's, so one pass over the links in order of length
    finds all levels, with no iteration across the cluster.
    """

    def link(names: Column) -> Column:
        own = to_lower_alphanumeric(F.array_join(names, ""))
        parent = to_lower_alphanumeric(
            F.array_join(F.slice(names, 1, F.size(names) - 1), "")
        )
        has_parent = (F.size(names) > 1) & (parent != own)
        return F.struct(
            F.length(own), own.alias("own"), F.when(has_parent, parent).alias("parent")
        )

    def with_link(levels: Column, edge: Column) -> Column:
        through_parent = F.try_element_at(levels, edge["parent"]) + 1
        longest = F.greatest(
            through_parent, F.try_element_at(levels, edge["own"]), F.lit(0)
        )
        others = F.map_filter(levels, lambda key, level: key != edge["own"])
        return F.map_concat(
            others, F.create_map(edge["own"], F.least(longest, F.lit(MAX_LEVEL)))
        )

    links = F.sort_array(
        F.transform(F.expr("filter(declarations, d -> d.is_table).names"), link)
    )
    levels = F.aggregate(links, F.expr("CAST(map() AS map<string, int>)"), with_link)
    deepest_first = """sort_array(transform(
        map_entries(levels), entry -> struct(-entry.value AS negated_level, entry.key AS table_key)
    ))"""
    ordered = schemas.withColumn("levels", levels).selectExpr(
        "schema_id", f"posexplode({deepest_first}) AS (turn, entry)"
    )
    return ordered.selectExpr(
        "schema_id",
        "entry.table_key",
        "-entry.negated_level AS level",
        "turn + 1 AS delete_order",
    )


def _parse_globals(content: Content) -> tuple:
    try:
        reader = SchemaReader(content)
    except SchemaError:
        return False, None, []
    return True, reader.target_namespace, list(reader.globals())


def _parse_declarations(content: Content) -> tuple:
    try:
        return (list(SchemaReader(content).declarations()),)
    except SchemaError:
        return (None,)


def _detect_schema_error(content: Content) -> tuple:
    try:
        SchemaReader(content).usable_declarations()
    except SchemaError as fault:
        return fault.kind, fault.detail
    return None, None
