"""Content keys for detecting duplicate rows across files, runs and stored tables.

A row's *signature* is a hash of its table name and stored values. Its *key* is a hash of its
ancestors' signatures and its own, so rows match only if their parents match. A table with a
declared unique key ignores its ancestors: a row is identified by the unique key values alone, or by
all of its values if the unique key contains a null.

Hashes are SHA-256 truncated to 128 bits. The collision probability for 10^12 rows is about 10^-15.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import string_array_sql
from docmart.layout import Layout, Table
from docmart.mart import Mart
from docmart.operators.documents import per_table, table_name
from docmart.operators.frames import union_all
from docmart.operators.lookups import shuffled

_HASH_HEX_DIGITS = 32


def get_identity_columns(table: Table) -> Sequence[str]:
    return table.unique_keys[0] if table.unique_keys else table.columns


def get_key_lineage(layout: Layout, table: Table) -> list[Table]:
    """Return the tables whose signatures form a row's key, from the top down to ``table``."""
    parent = _get_key_parent(layout, table)
    return [table] if parent is None else [*get_key_lineage(layout, parent), table]


def signature(name: Column, values: Column) -> Column:
    """Hash a table name and an array of string values, treating null and '' as distinct."""
    return _hash(F.concat(name, F.to_json(values)))


def is_key_complete(key_values: Column) -> Column:
    return ~F.exists(key_values, lambda value: F.isnull(value))


def identity_values(key_values: Column, all_values: Column) -> Column:
    return F.when(is_key_complete(key_values), key_values).otherwise(all_values)


def row_signature(table: Table) -> Column:
    """Return the signature of a flat row with the table's columns."""
    values = F.expr(string_array_sql(table.columns))
    if table.unique_keys:
        values = identity_values(
            F.expr(string_array_sql(get_identity_columns(table))), values
        )
    return signature(F.lit(table.name), values)


def content_key(signatures: Column) -> Column:
    """Hash the concatenated signatures of a row's key lineage into a binary key."""
    return F.unhex(_hash(signatures))


def record_signatures(layout: Layout, file_salt: Column | None = None) -> Column:
    """Return the signatures of a file's ``records``, whose texts must be canonical stored values.

    Anchors have no values, so by default they all match. A ``file_salt`` that is unique per file
    makes each anchor distinct, along with every record whose key depends on it.
    """

    def get_identity_slots(table: Table) -> list[int]:
        return [table.slot(column) for column in get_identity_columns(table)]

    def compute_signature(record: Column, position: Column) -> Column:
        values = record["texts"]
        if any(table.unique_keys for table in layout.tables):
            slots = per_table(layout, record, get_identity_slots, "array<int>")
            key_values = F.transform(slots, lambda slot: F.get(record["texts"], slot))
            values = identity_values(key_values, values)
        if file_salt is not None:
            is_anchor = per_table(
                layout, record, lambda table: table.is_anchor, "boolean"
            )
            values = F.when(
                is_anchor, F.array(file_salt, position.cast("string"))
            ).otherwise(values)
        return signature(table_name(layout, record), values)

    return F.transform("records", compute_signature)


def record_keys(layout: Layout) -> Column:
    """Compute the content keys of a file's ``records`` from their ``signatures``."""

    def compute_key(record: Column, position: Column) -> Column:
        length = per_table(
            layout, record, lambda table: len(get_key_lineage(layout, table)), "int"
        )
        lineage = F.slice(
            F.array_append(record["ancestors"], position), -length, length
        )
        signatures = F.transform(lineage, lambda index: F.get("signatures", index))
        return content_key(F.array_join(signatures, ""))

    return F.transform("records", compute_key)


def compute_stored_keys(
    mart: Mart, tables: Sequence[Table], ids: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return ``table_name``, the ``ids`` columns and ``row_key`` for all rows of the given tables.

    If a parent is missing, its id is used in place of its signatures. An orphaned row never matches
    an incoming record, but does match its duplicates under the same missing parent.
    """
    tables_by_parent: dict[Table | None, list[Table]] = {}
    for table in tables:
        tables_by_parent.setdefault(_get_key_parent(mart.layout, table), []).append(
            table
        )
    signatures_df = union_all(
        _with_lineage_signatures(mart, siblings)
        for siblings in tables_by_parent.values()
    )
    return signatures_df.select(
        "table_name", *ids, content_key(F.col("signatures")).alias("row_key")
    )


def _with_lineage_signatures(mart: Mart, siblings: list[Table]) -> DataFrame:
    """Return the rows of sibling tables with their key lineage's concatenated ``signatures``."""
    df = union_all(
        mart[table.name]
        .select(F.lit(table.name), "row_id", "parent_id", row_signature(table))
        .toDF("table_name", "row_id", "parent_id", "signatures")
        for table in siblings
    )
    parent = _get_key_parent(mart.layout, siblings[0])
    if parent is None:
        return df
    if parent.is_anchor:
        return df.withColumn(
            "signatures", F.concat(row_signature(parent), "signatures")
        )
    parents_df = _with_lineage_signatures(mart, [parent]).selectExpr(
        "row_id AS parent_id", "signatures AS above"
    )
    lineage_sql = (
        "concat(coalesce(above, concat_ws(' ', 'lost', parent_id, 'then')), signatures)"
    )
    joined_df = df.join(shuffled(parents_df), "parent_id", "left")
    return joined_df.withColumn("signatures", F.expr(lineage_sql))


def _get_key_parent(layout: Layout, table: Table) -> Table | None:
    return None if table.unique_keys or table.parent is None else layout[table.parent]


def _hash(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, _HASH_HEX_DIGITS)
