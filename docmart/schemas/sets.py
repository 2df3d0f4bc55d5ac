"""Build the schema sets of a corpus by resolving XSD includes and imports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import distinct_by
from docmart.operators.lookups import join_lookup
from docmart.operators.python_rows import map_rows
from docmart.schemas.catalog import PARENT_PATH, VALUE_PATH
from docmart.scratch import Scratch
from docmart.sources.xsd_declarations import DECLARATIONS_TYPE, SchemaReader
from docmart.sources.xsd_files import SchemaError, linked_paths

USABLE = "usable"


def read_schema_sets(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse each main file's schema set into ``declarations``, or ``fault`` and ``detail``.

    ``files`` has ``xsd_id``, ``feed``, ``file_path``, ``is_main`` and ``content``. The result is
    keyed by the main file's ``xsd_id``. A schema location resolves to the first file with that path
    in the same feed. References are resolved with joins, so a task holds the files of one set
    rather than those of a whole feed.
    """
    members = _members(files, scratch).join(files, "xsd_id")
    file_struct = "struct(file_path, content)"
    schema_sets = members.groupBy(F.expr("main_id AS xsd_id")).agg(
        F.expr(f"first({file_struct}) FILTER (WHERE NOT is_linked) AS main"),
        F.expr(f"collect_list({file_struct}) FILTER (WHERE is_linked) AS linked"),
    )
    output_schema = f"fault string, detail string, declarations {DECLARATIONS_TYPE}"
    return map_rows(
        schema_sets, _parse_schema_set, ["main", "linked"], output_schema, ["xsd_id"]
    )


def schema_set_values(schema_sets: DataFrame) -> DataFrame:
    """Return each usable set's values with their declaring files, and one row per failed set."""
    values = F.expr(
        f"""transform(filter(declarations, d -> d.built_in IS NOT NULL), d -> struct(
        {VALUE_PATH} AS value_path,
        if(d.is_table, array_join(d.names, '/'), {PARENT_PATH}) AS table_path,
        d.built_in, NOT (d.optional OR d.in_choice) AS is_required, d.declared_in
    ))"""
    )
    return (
        schema_sets.select(
            "xsd_id", "fault", F.inline_outer(distinct_by(values, "value_path"))
        )
        .filter("coalesce(fault, value_path) IS NOT NULL")
        .selectExpr(
            "xsd_id",
            "coalesce(value_path, '') AS value_path",
            f"coalesce(fault, '{USABLE}') AS status",
            "* EXCEPT (xsd_id, value_path, fault)",
        )
    )


def _members(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each ``main_id`` with its own ``xsd_id`` and those of its transitive dependencies."""
    input_columns = ["content", "file_path"]
    keep_columns = ["xsd_id", "feed"]
    parsed = map_rows(
        files, _parse_linked_paths, input_columns, "paths array<string>", keep_columns
    )
    references = parsed.selectExpr("xsd_id", "feed", "explode(paths) AS file_path")
    ids_by_path = files.groupBy("feed", "file_path").agg(
        F.min("xsd_id").alias("target_id")
    )
    edges = scratch.save(
        join_lookup(references, ids_by_path, ["feed", "file_path"], "inner")
    )

    roots = files.filter("is_main").selectExpr(
        "xsd_id AS main_id", "xsd_id", "false AS is_linked"
    )
    members = scratch.pile(roots.schema)
    frontier = members.add(roots)
    while not frontier.isEmpty():
        neighbors = frontier.join(edges, "xsd_id").selectExpr(
            "main_id", "target_id", "true"
        )
        frontier = members.add(neighbors.toDF(*roots.columns).subtract(members.read()))
    return members.read()


def _parse_linked_paths(content: str | None, path: str) -> tuple[list[str]]:
    return (linked_paths(content, path),)


def _parse_schema_set(main: dict, linked: list[dict]) -> tuple:
    content_by_path = {file["file_path"]: file["content"] for file in linked}
    try:
        reader = SchemaReader(
            main["content"], main["file_path"], content_by_path.__getitem__
        )
        return None, None, reader.usable_declarations()
    except SchemaError as error:
        return error.kind, error.detail, []
