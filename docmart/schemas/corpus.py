"""Corpus-wide schema analysis: summaries, name collisions and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.names import namespace_token, pascal_name
from docmart.functions.text import base_name, folder_name
from docmart.operators.lookups import join_lookup
from docmart.operators.ordered import add_previous_non_null, add_row_numbers
from docmart.schemas.catalog import declared_values, read_declarations, read_globals
from docmart.scratch import Scratch, materialize
from docmart.sources.files import Folder
from docmart.sources.store import Replace, Store

SUMMARY_TEXT = "schema_summary_text"
SUMMARY_JSON = "schema_summary_json"


def read_schema_folder(location: str, scratch: Scratch) -> DataFrame:
    """Read a folder's .xsd files as a corpus. Each subfolder is a feed with a single version."""
    folder = Folder(scratch.spark, location, recursive=True)
    xsd_files = folder.list_files(scratch).filter("file_name ILIKE '%.xsd'")
    with_ids = add_row_numbers(xsd_files, [], ["source_path"], "schema_id")
    feed = base_name(folder_name("source_path", "/"), "/")
    return scratch.save(
        folder.read(with_ids).withColumns({"feed": feed, "feed_version": F.lit(1)})
    )


def write_summaries(schema_files: DataFrame, store: Store) -> DataFrame:
    """Write each schema's summary as text and as JSON; return one row per global declaration."""
    summaries = materialize(read_globals(schema_files, ["schema_id", "file_name"]))
    store.commit(
        {
            SUMMARY_JSON: Replace(summaries, "json"),
            SUMMARY_TEXT: Replace(
                summaries.select(_summary_text().alias("value")), "text"
            ),
        }
    )
    unreadable_sql = (
        "array(struct('unreadable' AS kind, '' AS declared_name, NULL AS type_name))"
    )
    return summaries.selectExpr(
        "*", f"inline(if(readable, globals, {unreadable_sql}))"
    ).select("schema_id", "kind", "declared_name", "target_namespace", "type_name")


def root_table_names(schema_files: DataFrame) -> DataFrame:
    """Return the table name of each global element.

    If a name is declared in several namespaces within a feed version, ``collides`` is true and
    each of its table names is prefixed with a namespace token.
    """
    schemas = read_globals(schema_files, ["schema_id", "feed", "feed_version"])
    elements = materialize(
        schemas.selectExpr("*", "inline(globals)")
        .filter("kind = 'element'")
        .selectExpr(
            "schema_id",
            "feed",
            "feed_version",
            "declared_name AS element_name",
            "lower(declared_name) AS name_key",
            "coalesce(target_namespace, '') AS namespace",
        )
    )
    join_keys = ["feed", "feed_version", "name_key"]
    collision_flags = elements.groupBy(*join_keys).agg(
        F.expr("min(lower(namespace)) <> max(lower(namespace)) AS collides")
    )
    prefix = F.when(F.col("collides"), namespace_token("namespace"))
    table_name = F.concat_ws("", prefix, pascal_name("element_name")).alias(
        "table_name"
    )
    flagged_elements = join_lookup(elements, collision_flags, join_keys)
    return flagged_elements.select("schema_id", "element_name", "collides", table_name)


def detect_schema_drift(schema_files: DataFrame) -> DataFrame:
    """Return the values added, removed or changed in each schema since its previous version."""
    partition_by = ["feed", "file_name"]
    order_by = ["feed_version", "schema_id"]
    schemas = read_declarations(schema_files, partition_by + order_by)
    entries_sql = (
        "transform(declared, v -> struct(v.value_path, struct(v.built_in, v.optional)))"
    )
    versions = materialize(
        schemas.withColumn("declared", declared_values()).selectExpr(
            *partition_by, *order_by, f"map_from_entries({entries_sql}) AS declared"
        )
    )
    with_previous = add_previous_non_null(
        versions, partition_by, order_by, F.struct("schema_id", "declared"), "previous"
    )
    value_pairs = with_previous.filter("previous IS NOT NULL").selectExpr(
        "schema_id",
        "previous.schema_id AS previous_schema_id",
        """explode(map_zip_with(previous.declared, declared, (path, was, now) -> struct(
            was AS was, now AS now
        ))) AS (value_path, value)""",
    )
    return value_pairs.selectExpr(
        "schema_id",
        "value_path",
        "previous_schema_id",
        """CASE WHEN value.was IS NULL THEN 'added'
                WHEN value.now IS NULL THEN 'removed'
                WHEN value.was.built_in <> value.now.built_in THEN 'retyped'
                WHEN value.was.optional AND NOT value.now.optional THEN 'now_required'
                WHEN value.now.optional AND NOT value.was.optional THEN 'now_optional'
           END AS change_kind""",
        "value.was.built_in AS old_type",
        "value.now.built_in AS new_type",
    ).filter("change_kind IS NOT NULL")


def _summary_text() -> Column:
    def render_section(title: str, condition: str) -> Column:
        matches = f"filter(globals, g -> {condition})"
        return F.expr(f"""concat(
            array(concat('{title}: ', size({matches}))),
            transform({matches}, g -> concat('  ', concat_ws(': ', g.declared_name, g.type_name)))
        )""")

    body = F.concat(
        F.expr("array(concat('Namespace: ', coalesce(target_namespace, 'none')))"),
        render_section("Elements", "g.kind = 'element'"),
        render_section("Types", "g.kind <> 'element'"),
    )
    return F.concat_ws(
        "\n",
        F.format_string("Schema %d (%s)", "schema_id", "file_name"),
        F.when(F.col("readable"), body).otherwise(
            F.array(F.lit("Not well-formed XML"))
        ),
        F.lit(""),
    )
