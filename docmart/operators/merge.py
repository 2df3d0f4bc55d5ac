"""Record deduplication and row id allocation.

Every record gets a candidate id: its file's ``first_id`` plus its position in the file. Ids
increase with ``file_id`` and document order, so keeping the lowest id keeps the first occurrence.
``offsets`` holds the id of the row that each record resolves to, relative to ``first_id``. A record
is inserted if its offset equals its position; its children reference the resolved row either way.
"""

from collections.abc import Iterable
from enum import Enum
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import (
    bind,
    nested_literal,
    first_occurrence_indices,
    array_indices,
)
from docmart.layout import Layout, Table
from docmart.operators import identity
from docmart.operators.documents import with_stored_values
from docmart.operators.frames import with_columns_once
from docmart.operators.lookups import filter_by_batch_keys, join_lookup, shuffled
from docmart.operators.ordered import add_prefix_sums
from docmart.operators.shred import build_unpack_exprs

_KEY_CANDIDATES_SQL = """transform(row_keys, (row_key, position) -> struct(
    position, row_key, first_id + offsets[position] AS row_id
))"""
# A map lookup is a linear search, whereas map_zip_with hashes the keys.
_REMAPPED_OFFSETS_SQL = """if(moves IS NULL, offsets, sort_array(map_entries(map_zip_with(
    map_from_arrays(transform(offsets, (offset, position) -> position), offsets),
    moves,
    (position, own, moved) -> coalesce(moved, own)
))).value)"""


class Duplicates(Enum):
    """The scope within which records are deduplicated."""

    KEEP = "keep"
    """No deduplication: every record is inserted, and unique keys are not enforced."""

    WITHIN_ANCHOR = "within-anchor"
    """Deduplicate within each anchor of a file. Declared unique keys are enforced across files."""

    ACROSS_FILES = "across-files"
    """Deduplicate across all files and against previously imported rows. Anchors are shared."""

    def spans_files(self, layout: Layout) -> bool:
        """Return whether a record of this layout can match a record from another file."""
        if self is Duplicates.WITHIN_ANCHOR:
            lineage_roots = (
                identity.get_key_lineage(layout, table)[0] for table in layout.tables
            )
            return not all(root.is_anchor for root in lineage_roots)
        return self is Duplicates.ACROSS_FILES


class IdAllocation(NamedTuple):
    documents: DataFrame
    next_id: int


def with_signatures(
    documents_df: DataFrame, layout: Layout, duplicates: Duplicates, batch_id: int = 0
) -> DataFrame:
    """Add the ``signatures`` of the records.

    ``batch_id`` distinguishes files that have the same ``file_id`` in different imports.
    """
    salted_df = documents_df.withColumn(
        "_file_mark", F.expr(f"concat_ws('/', {batch_id}, file_id)")
    )
    return with_columns_once(
        salted_df, signatures=_signatures(layout, duplicates)
    ).drop("_file_mark")


def match_duplicates_within_files(
    signatures_df: DataFrame, layout: Layout
) -> DataFrame:
    """Add ``row_keys``, and ``offsets`` that point to each record's first occurrence in its file."""
    row_keys, offsets = _matching_columns(layout)
    keyed_df = with_columns_once(signatures_df, row_keys=row_keys).drop("signatures")
    return with_columns_once(keyed_df, offsets=offsets)


def build_keyed_documents(
    parsed_df: DataFrame, layout: Layout, duplicates: Duplicates
) -> DataFrame:
    """Compute stored values and signatures, then match duplicates within each file only."""
    signatures_df = with_signatures(
        with_stored_values(parsed_df, layout), layout, duplicates
    )
    return match_duplicates_within_files(signatures_df, layout)


def mark_all_for_insert(documents_df: DataFrame) -> DataFrame:
    """Add ``offsets`` that mark every record for insertion."""
    return documents_df.withColumn("offsets", array_indices(F.col("records")))


def split_by_table(matched_df: DataFrame, layout: Layout) -> DataFrame:
    """Split records into one column per table, so each table's writer can prune the others."""
    indexed_records = F.expr("""transform(records, (record, position) -> struct(
        record.table_no, position, try_element_at(record.ancestors, -1) AS parent, record.texts
    ))""")
    table_exprs = [
        f"filter(records, record -> record.table_no = {table_no}) AS {_get_record_column_name(layout, table)}"
        for table_no, table in enumerate(layout.tables)
    ]
    return matched_df.withColumn("records", indexed_records).selectExpr(
        "* EXCEPT (records)", "records.table_no AS table_nos", *table_exprs
    )


def allocate_ids(documents_df: DataFrame, next_id: int) -> IdAllocation:
    """Add each file's ``first_id``, allocating consecutive record ids starting at ``next_id``."""
    numbered_df, totals = add_prefix_sums(
        documents_df, ["file_id"], first_id=F.size("offsets")
    )
    allocated_df = numbered_df.withColumn("first_id", F.col("first_id") + next_id)
    return IdAllocation(allocated_df, next_id + totals["first_id"])


def match_duplicates_across_files(
    documents_df: DataFrame, stored_keys_df: DataFrame
) -> DataFrame:
    """Remap the ``offsets`` of duplicates to the matching stored row or record of an earlier file.

    Only keys and ids are shuffled by key. The only collected group is a file's remapped offsets,
    whose size is bounded because they came from a single row.
    """
    candidates_df = documents_df.selectExpr(
        "file_id", "first_id", f"inline({_KEY_CANDIDATES_SQL})"
    )
    existing_df = filter_by_batch_keys(
        stored_keys_df, candidates_df, ["row_key"]
    ).select("row_key", "row_id")
    duplicate_keys_df = (
        existing_df.union(candidates_df.select("row_key", "row_id"))
        .groupBy("row_key")
        .agg(F.expr("min(row_id) AS kept_id"), F.expr("max(row_id) AS last_id"))
        .filter("kept_id < last_id")
        .drop("last_id")
    )
    offset_updates_df = (
        join_lookup(candidates_df, shuffled(duplicate_keys_df), ["row_key"], "inner")
        .filter("kept_id < row_id")
        .selectExpr("file_id", "struct(position, kept_id - first_id) AS move")
        .groupBy("file_id")
        .agg(F.expr("map_from_entries(collect_list(move)) AS moves"))
    )
    joined_df = documents_df.join(shuffled(offset_updates_df), "file_id", "left")
    return joined_df.selectExpr(
        "* EXCEPT (offsets, moves)", f"{_REMAPPED_OFFSETS_SQL} AS offsets"
    )


def build_decisions_sql(layout: Layout, tables: Iterable[Table]) -> str:
    """Build SQL for a file's records in ``tables``, with their ids and an ``inserted`` flag."""
    columns_sql = ", ".join(_get_record_column_name(layout, table) for table in tables)
    return f"""transform(concat({columns_sql}), record -> struct(
        record.table_no,
        record.texts,
        first_id + offsets[record.position] AS row_id,
        first_id + offsets[record.parent] AS parent_id,
        offsets[record.position] = record.position AS inserted
    ))"""


def get_inserted_rows(
    documents_df: DataFrame, layout: Layout, table: Table
) -> DataFrame:
    """Return a table's new rows with typed columns, ids and the source ``file_id``."""
    decisions_df = documents_df.selectExpr(
        "file_id", f"inline({build_decisions_sql(layout, [table])})"
    )
    return decisions_df.filter("inserted").selectExpr(
        "row_id", "parent_id", *build_unpack_exprs(table), "file_id"
    )


def get_record_decisions(documents_df: DataFrame, layout: Layout) -> DataFrame:
    """Return every record, inserted or skipped, with its position and resolved ``row_id``."""
    decisions_sql = ", ".join(
        f"""transform({_get_record_column_name(layout, table)}, (record, at) -> struct(
            '{table.name}' AS table_name, at + 1 AS record_no, record.position,
            record.parent AS parent_position, first_id + offsets[record.position] AS row_id,
            offsets[record.position] = record.position AS inserted, record.texts
        ))""" for table in layout.tables
    )
    return documents_df.selectExpr("file_id", f"inline(concat({decisions_sql}))")


def get_inserted_keys(documents_df: DataFrame) -> DataFrame:
    """Return ``row_key`` and ``row_id`` for the new rows of all tables."""
    candidates_df = documents_df.selectExpr(
        "first_id", f"inline({_KEY_CANDIDATES_SQL})"
    )
    return candidates_df.filter("row_id = first_id + position").select(
        "row_key", "row_id"
    )


def count_inserted_per_table(layout: Layout) -> Column:
    """Count a file's new rows as a map from table name to count, omitting zero counts."""
    return _count_per_table(layout, "filter(table_nos, (no, at) -> offsets[at] = at)")


def count_records_per_table(layout: Layout) -> Column:
    """Count a file's records, inserted or skipped, as a map by table name, omitting zero counts."""
    return _count_per_table(layout, "table_nos")


def get_record_column_names(layout: Layout) -> list[str]:
    """Return the names of the per-table record columns created by ``split_by_table``."""
    return [_get_record_column_name(layout, table) for table in layout.tables]


def _get_record_column_name(layout: Layout, table: Table) -> str:
    return f"records_{layout.number(table.name)}"


# These expressions depend only on the layout, so cache them to avoid rebuilding them per batch.
@cache
def _count_per_table(layout: Layout, table_nos: str) -> Column:
    names = nested_literal(layout.names, "array<string>")

    def count_occurrences(indices: Column) -> Column:
        return F.transform(
            names,
            lambda name, index: F.size(indices)
            - F.size(F.array_remove(indices, index)),
        )

    counts_by_table = F.map_from_arrays(
        names, bind(F.expr(table_nos), count_occurrences).cast("array<bigint>")
    )
    return F.map_filter(counts_by_table, lambda name, count: count > 0)


@cache
def _signatures(layout: Layout, duplicates: Duplicates) -> Column:
    file_salt = F.col("_file_mark") if duplicates is Duplicates.WITHIN_ANCHOR else None
    return identity.record_signatures(layout, file_salt)


@cache
def _matching_columns(layout: Layout) -> tuple[Column, Column]:
    return identity.record_keys(layout), first_occurrence_indices(F.col("row_keys"))
