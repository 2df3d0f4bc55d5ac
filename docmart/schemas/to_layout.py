"""Convert a schema's catalog into the ``Layout`` used to import its documents."""

import json
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.layout import OWN_TEXT, ColumnDomain, Field, Layout, Table
from docmart.operators.frames import create_literal_df, with_columns_once
from docmart.operators.python_rows import map_rows
from docmart.schemas import catalog, value_types
from docmart.scratch import Scratch
from docmart.sources.hadoop import HadoopPath
from docmart.sources.xsd_declarations import DECLARATIONS_TYPE, SchemaReader


def layout_from_file(spark: SparkSession, location: str) -> Layout:
    """Build a layout from a schema file, resolving its includes and imports."""
    qualified_uri = HadoopPath(spark, location).qualified()
    fs_prefix, path = re.fullmatch("(.*?:(?://[^/]*)?)(.*)", qualified_uri).groups()

    def read_file(file_path: str) -> bytes:
        file = HadoopPath(spark, fs_prefix + file_path)
        if not file.exists():
            raise FileNotFoundError(f"{file_path} does not exist")
        return file.read_bytes()

    return _layout_from_reader(spark, SchemaReader(read_file(path), path, read_file))


def layout_from_xsd(spark: SparkSession, content: str | bytes) -> Layout:
    """Build a layout from XSD content. Raise ``SchemaError`` if the schema is unusable."""
    return _layout_from_reader(spark, SchemaReader(content))


def map_layouts(
    models: DataFrame, func: Callable[[Layout], tuple], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each model's layout; return ``schema_id`` and ``output_schema`` columns."""
    json_models = models.withColumn(
        "tables", F.to_json("tables", {"ignoreNullFields": "false"})
    )

    def apply_to_layout(tables_json: str) -> tuple:
        return func(as_layout(json.loads(tables_json)))

    return map_rows(
        json_models, apply_to_layout, ["tables"], output_schema, ["schema_id"]
    )


def relational_models(
    schemas: DataFrame, root_names: DataFrame | None = None
) -> DataFrame:
    """Return one row per schema with its ``tables``: names, parents, columns, checks and keys.

    ``root_names`` optionally supplies table names for global elements, as returned by
    ``corpus.root_table_names``. If two paths in a schema produce the same table name, the later one
    gets a numeric suffix. Each aggregation group is limited to one schema, i.e. one input row.
    """
    join_keys = ["schema_id", "table_path"]
    unique_keys = (
        catalog.unique_keys(schemas)
        .groupBy(*join_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(precedence, key_columns))).key_columns AS keys"
            )
        )
    )
    table_definitions = (
        _assign_table_names(schemas, root_names)
        .join(_fields(schemas), join_keys, "left")
        .join(unique_keys, join_keys, "left")
    )
    models = table_definitions.groupBy("schema_id").agg(
        F.expr("""sort_array(collect_list(struct(
            position, table_path, parent_path, table_name, element, branches,
            coalesce(fields, array()) AS fields, coalesce(keys, array()) AS unique_keys
        ))) AS tables""")
    )
    name_by_path = F.map_from_arrays("tables.table_path", "tables.table_name")
    with_parents = F.transform(
        "tables",
        lambda table: table.withField(
            "parent_name", F.col("name_of")[table.parent_path]
        ),
    )
    return with_columns_once(models, name_of=name_by_path).select(
        "schema_id", with_parents.alias("tables")
    )


def as_layout(tables: Sequence[Mapping]) -> Layout:
    """Convert one ``tables`` array from ``relational_models`` into a layout."""

    def build_field(field: Mapping) -> Field:
        checks = tuple((check["key"], check["value"]) for check in field["checks"])
        domain = ColumnDomain(field["data_type"], not field["is_nullable"], checks)
        return Field(field["column_key"], domain, tuple(field["sources"]))

    def build_table(table: Mapping) -> Table:
        return Table(
            name=table["table_name"],
            element=table["element"],
            parent=table["parent_name"],
            fields=tuple(map(build_field, table["fields"])),
            unique_keys=tuple(map(tuple, table["unique_keys"])),
            branches=tuple(table["branches"]),
        )

    return Layout(tuple(map(build_table, tables)))


def _layout_from_reader(spark: SparkSession, reader: SchemaReader) -> Layout:
    row = {
        "schema_id": 0,
        "declarations": [d._asdict() for d in reader.usable_declarations()],
    }
    schema_df = create_literal_df(
        spark, [row], f"schema_id bigint, declarations {DECLARATIONS_TYPE}"
    )
    with Scratch(spark) as scratch:
        model = relational_models(scratch.save(schema_df)).head()
    if model is None:
        raise ValueError("the schema has no global element")
    return as_layout(model.asDict(recursive=True)["tables"])


def _assign_table_names(schemas: DataFrame, root_names: DataFrame | None) -> DataFrame:
    # Emit a row for a declaration's own table, and one for its parent table if it is a choice branch.
    table_declarations = catalog.declaration_rows(schemas).selectExpr(
        "* EXCEPT (table_path)",
        """stack(2, true, if(is_table, table_path, NULL), false, if(in_choice, parent_path, NULL))
           AS (is_own, table_path)""",
    )
    tables = (
        table_declarations.filter("table_path IS NOT NULL")
        .groupBy("schema_id", "table_path")
        .agg(
            F.expr(
                "min(struct(position, names, parent_path)) FILTER (WHERE is_own) AS own"
            ),
            F.expr(
                "collect_list(struct(position, name)) FILTER (WHERE NOT is_own) AS branches"
            ),
        )
        .selectExpr(
            "schema_id",
            "table_path",
            "own.position",
            "own.names",
            "if(size(own.names) > 1, own.parent_path, NULL) AS parent_path",
            "element_at(own.names, -1) AS element",
            "sort_array(branches).name AS branches",
        )
    )
    if root_names is not None:
        tables = (
            tables.withColumn("element_name", F.get("names", 0))
            .join(root_names, ["schema_id", "element_name"])
            .withColumn(
                "names",
                F.expr("array_prepend(slice(names, 2, size(names)), table_name)"),
            )
        )
    name_window = Window.partitionBy("schema_id", F.lower("table_name")).orderBy(
        "position"
    )
    suffix = F.nullif(F.row_number().over(name_window), F.lit(1))
    named_tables = tables.withColumn("table_name", catalog.table_name(F.col("names")))
    return named_tables.withColumn("table_name", F.concat_ws("_", "table_name", suffix))


def _fields(schemas: DataFrame) -> DataFrame:
    """Return each table's typed columns.

    Spark strings have no length limit, so a text width is also enforced as a ``maxLength`` check.
    """
    sql_type = F.when(F.col("is_unbounded"), "NVARCHAR(MAX)").otherwise(
        value_types.sql_type()
    )
    typed_columns = catalog.columns(schemas).withColumns(
        {
            "sql_type": sql_type,
            "data_type": value_types.data_type(),
            "checks": value_types.check_facets(),
            "width": value_types.text_width(),
            # A missing element produces no row, so the element's own text column is never nullable.
            "is_nullable": F.expr(
                f"is_nullable AND NOT array_contains(sources, '{OWN_TEXT}')"
            ),
        }
    )
    needs_width = F.expr(
        """data_type = 'string' AND NOT is_unbounded
                            AND coalesce(checks['length'], checks['maxLength']) IS NULL"""
    )
    with_max_length = F.expr("map_concat(checks, map('maxLength', string(width)))")
    checks = F.sort_array(
        F.map_entries(F.when(needs_width, with_max_length).otherwise(F.col("checks")))
    )
    return (
        typed_columns.withColumn("checks", checks)
        .groupBy("schema_id", "table_path")
        .agg(F.expr("""sort_array(collect_list(struct(
            position, column_key, sql_type, data_type, is_nullable, checks, sources
        ))) AS fields"""))
    )
