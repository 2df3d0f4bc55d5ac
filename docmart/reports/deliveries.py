"""Data profiling and import dry runs for delivered files of any layout.

All functions take parsed files, as returned by ``parse_valid_documents`` or ``parse_documents``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import nested_literal
from docmart.functions.values import MISSING, broken_rules, default_text
from docmart.layout import Layout
from docmart.mart import Mart
from docmart.operators.documents import (
    column_names,
    map_values,
    lookup_by_field,
    table_name,
)
from docmart.operators.identity import content_key, compute_stored_keys
from docmart.operators.lookups import join_lookup
from docmart.operators.merge import Duplicates, build_keyed_documents
from docmart.operators.ordered import add_prefix_sums
from docmart.operators.shred import Record, project_records, shred
from docmart.scratch import materialize


def find_unknown_elements(documents: DataFrame, layout: Layout) -> DataFrame:
    """Summarize elements not defined in the layout, by element name and parent table."""
    elements = documents.selectExpr(
        "file_id",
        """inline(transform(`unknown`, e -> struct(
            records[e.parent].table_no, lower(e.element) AS element_name, e.passed
        )))""",
    )
    parent_table = F.coalesce(table_name(layout, F.struct("table_no")), F.lit(""))
    return elements.groupBy(parent_table.alias("parent_table"), "element_name").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("count(DISTINCT file_id) AS files"),
        F.expr("min(file_id) AS first_file_id"),
        F.expr("sum(passed) AS records_passed"),
    )


def count_backfilled_values(
    documents: DataFrame, layout: Layout, per: str
) -> DataFrame:
    """Count defaulted values in each required column, grouped by the file-level column ``per``."""
    values = documents.selectExpr(per, "inline(records)").selectExpr(
        per, "table_no", "posexplode(texts) AS (slot, text)"
    )
    counts = values.groupBy(per, "table_no", "slot").agg(
        F.expr("count(*) AS records"), F.expr("count_if(text IS NULL) AS defaulted")
    )
    record = F.struct("table_no")
    defaults = lookup_by_field(
        layout,
        record,
        lambda f: default_text(f.domain) if f.domain.required else None,
        "string",
    )
    return counts.select(
        per,
        table_name(layout, record).alias("table_name"),
        F.get(column_names(layout, record), "slot").alias("leaf_name"),
        "records",
        "defaulted",
        F.get(defaults, "slot").alias("default_text"),
    ).filter("defaulted > 0 AND default_text IS NOT NULL")


def find_rule_violations(documents: DataFrame, layout: Layout, owner: str) -> DataFrame:
    """Find distinct column rule violations per record of table ``owner``, including descendants."""
    records = documents.selectExpr(
        "file_id",
        f"""inline(transform(records, record -> struct(
            record, coalesce(records[get(record.ancestors, {layout.level(owner)})], record) AS above
        )))""",
    )
    subtree_records = records.filter(f"above.table_no = {layout.number(owner)}")
    violations_by_column = map_values(layout, F.col("record"), broken_rules)
    return (
        subtree_records.select(
            "*", F.posexplode(violations_by_column).alias("slot", "rules")
        )
        .selectExpr(
            "file_id",
            "above.number",
            "record.table_no",
            "slot",
            "explode(rules) AS rule",
        )
        .withColumn(
            "column_name", F.get(column_names(layout, F.struct("table_no")), "slot")
        )
        .selectExpr("file_id", "number AS record_no", "column_name", "rule")
        .distinct()
        .withColumn("rejects_file", F.col("rule") != MISSING)
    )


def find_resent_files(documents: DataFrame, layout: Layout) -> DataFrame:
    """Find files with the same set of records as an earlier file, identified by ``first_file_id``.

    Ignores record order, duplicates and formatting. Files with no non-anchor records are excluded.
    """
    anchor_table_nos = [
        layout.number(table.name) for table in layout.tables if table.is_anchor
    ]
    non_empty = documents.filter(
        F.exists("records", lambda record: ~record["table_no"].isin(anchor_table_nos))
    )
    sorted_keys = F.sort_array(F.array_distinct(F.transform("row_keys", F.hex)))
    fingerprints = materialize(
        build_keyed_documents(non_empty, layout, Duplicates.ACROSS_FILES).select(
            "file_id", content_key(F.array_join(sorted_keys, "")).alias("fingerprint")
        )
    )
    first_files = fingerprints.groupBy("fingerprint").agg(
        F.min("file_id").alias("first_file_id")
    )
    matched = join_lookup(fingerprints, first_files, ["fingerprint"], "inner")
    return matched.filter("file_id > first_file_id").select("file_id", "first_file_id")


def dry_run_merge(documents: DataFrame, mart: Mart) -> DataFrame:
    """Count the inserts and skips per table if each file were merged into ``mart`` on its own."""
    layout = mart.layout
    records = build_keyed_documents(
        documents, layout, Duplicates.ACROSS_FILES
    ).selectExpr(
        "file_id",
        """inline(transform(records, (record, at) -> struct(
            record.table_no, row_keys[at] AS row_key, offsets[at] = at AS is_first
        )))""",
    )
    stored_keys = compute_stored_keys(mart, layout.below_anchors).selectExpr(
        "row_key", "true AS stored"
    )
    with_table_name = records.withColumn(
        "table_name", table_name(layout, F.struct("table_no"))
    )
    non_anchor_records = with_table_name.filter(
        F.col("table_name").isin([t.name for t in layout.below_anchors])
    )
    return (
        join_lookup(non_anchor_records, stored_keys.distinct(), ["row_key"])
        .groupBy("file_id", "table_name")
        .agg(
            F.expr("count_if(stored IS NULL AND is_first) AS would_insert"),
            F.expr("count(stored) AS skip_stored"),
            F.expr("count_if(stored IS NULL AND NOT is_first) AS skip_repeated"),
        )
    )


def find_existing_ids(documents: DataFrame, mart: Mart, target_table: str) -> DataFrame:
    """Return the count and lowest ID of the stored rows that match each record of a table."""
    records = shred(
        documents,
        mart.layout,
        [target_table],
        lambda r: {"record_no": r.number, "row_key": r.key},
    )
    matches = (
        compute_stored_keys(mart, [mart.layout[target_table]])
        .groupBy("row_key")
        .agg(F.expr("min(row_id) AS existing_id"), F.expr("count(*) AS matches"))
    )
    return join_lookup(records, matches, ["row_key"]).selectExpr(
        "file_id", "record_no", "existing_id", "coalesce(matches, 0) AS match_count"
    )


def assign_gapless_ids(
    documents: DataFrame, mart: Mart, table_names: Sequence[str]
) -> DataFrame:
    """Assign consecutive IDs to each table's records, starting after its highest stored ID.

    The prefix sums run over only one row per file. A record's ID is then derived from its number
    within the file, as is its parent's ID if the parent table is in ``table_names``.
    """
    layout = mart.layout

    def build_columns(record: Record) -> dict[str, Column]:
        has_parent = record.table.parent in table_names
        return {
            "slot": F.lit(table_names.index(record.table.name)),
            "record_no": record.number,
            "parent_slot": F.lit(
                table_names.index(record.table.parent) if has_parent else -1
            ),
            "parent_no": (record.parent if has_parent else record).number,
        }

    files = materialize(
        documents.select(
            "file_id", project_records(layout, table_names, build_columns).alias("rows")
        )
    )
    count_exprs = {
        f"before_{index}": F.expr(f"size(filter(rows.slot, slot -> slot = {index}))")
        for index in range(len(table_names))
    }
    max_ids_df = (
        mart.links(layout[name] for name in table_names)
        .groupBy("table_name")
        .max("row_id")
    )
    max_ids = dict(max_ids_df.collect())
    id_offsets = [
        F.col(column) + max_ids.get(name, 0)
        for column, name in zip(count_exprs, table_names)
    ]
    return (
        add_prefix_sums(files, ["file_id"], **count_exprs)
        .rows.select("file_id", F.array(*id_offsets).alias("bases"), F.inline("rows"))
        .withColumn(
            "table_name", F.get(nested_literal(table_names, "array<string>"), "slot")
        )
        .selectExpr(
            "table_name",
            "bases[slot] + record_no AS new_id",
            "file_id",
            "record_no",
            "get(bases, parent_slot) + parent_no AS parent_id",
        )
    )
