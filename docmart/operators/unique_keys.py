"""Resolve matches and conflicts for tables with more than one unique key.

A record is matched on the first of its table's keys found in an existing row, and is inserted only
if none matches. A key containing a null never matches. A skipped record reserves none of its keys,
so whether a record is inserted can depend on a chain of earlier decisions. These are resolved here
before content keys are computed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import string_array_sql
from docmart.layout import Layout, Table
from docmart.mart import Mart
from docmart.operators.documents import per_table, table_name
from docmart.operators.frames import union_all
from docmart.operators.graphs import connected_components
from docmart.operators.identity import is_key_complete, row_signature, signature
from docmart.operators.lookups import filter_by_batch_keys, join_lookup
from docmart.operators.ordered import add_row_numbers
from docmart.operators.python_rows import map_rows
from docmart.scratch import Scratch

_KEY_COLUMNS = ["key_no", "key_value"]
# Maximum number of records from one conflict group that a task resolves per pass.
_RECORDS_AT_A_TIME = 50_000


def get_multi_key_tables(layout: Layout) -> list[Table]:
    return [table for table in layout.tables if len(table.unique_keys) > 1]


def resolve_unique_key_matches(
    documents_df: DataFrame, mart: Mart, scratch: Scratch
) -> DataFrame:
    """Assign each record that matches on a unique key the signature of the matched row.

    Later steps then treat the two as ordinary duplicates, so their children are merged as well.
    """
    documents_df = scratch.save(documents_df)
    record_keys_df = scratch.save(_extract_record_keys(documents_df, mart.layout))
    stored_by_key = filter_by_batch_keys(
        _extract_stored_keys(mart), record_keys_df, _KEY_COLUMNS
    ).groupBy(*_KEY_COLUMNS)
    holders = scratch.save(
        stored_by_key.agg(F.expr("min_by(signature, row_id) AS signature"))
    )
    holders = union_all(
        [holders, _resolve_key_conflicts(record_keys_df, holders, scratch)]
    )

    key_lookup_df = holders.selectExpr(
        *_KEY_COLUMNS, "place AS held_since", "signature AS held_by"
    )
    matches_df = (
        join_lookup(record_keys_df, key_lookup_df, _KEY_COLUMNS, "inner")
        .filter("held_since IS NULL OR held_since < place")
        .groupBy("place.file_id", "place.position")
        .agg(F.expr("min_by(held_by, key_no) AS adopted"))
    )
    file_signatures_df = (
        documents_df.selectExpr(
            "file_id", "posexplode_outer(signatures) AS (position, own)"
        )
        .join(matches_df, ["file_id", "position"], "left")
        .selectExpr(
            "file_id", "struct(position, coalesce(adopted, own) AS signature) AS entry"
        )
        .groupBy("file_id")
        .agg(
            F.expr(
                "array_compact(sort_array(collect_list(entry)).signature) AS signatures"
            )
        )
    )
    return documents_df.drop("signatures").join(file_signatures_df, "file_id")


def _resolve_key_conflicts(
    record_keys_df: DataFrame, holders: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the keys of all records to insert, given the existing keys in ``holders``.

    Records that share keys, directly or transitively, form a conflict group (the ``tangle``
    column). Groups are independent, and one task resolves each in order, however long its
    dependency chains are. Only a very large group needs further passes, for the later records
    that remain unresolved.
    """
    accepted_keys = scratch.pile(record_keys_df.schema)
    while True:
        matched_df = join_lookup(
            record_keys_df, holders.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_semi"
        ).select("place")
        record_keys_df = scratch.save(
            record_keys_df.join(matched_df, "place", "left_anti")
        )
        ranked_df = add_row_numbers(
            scratch.save(_with_conflict_groups(record_keys_df)),
            ["tangle"],
            ["place"],
            "turn",
        )
        records = scratch.save(ranked_df)
        in_current_pass = F.col("turn") <= _RECORDS_AT_A_TIME
        holders = accepted_keys.add(
            _explode_keys(_resolve_conflict_groups(records.filter(in_current_pass)))
        )
        record_keys_df = _explode_keys(records.filter(~in_current_pass))
        if record_keys_df.isEmpty():
            return accepted_keys.read()


def _with_conflict_groups(record_keys_df: DataFrame) -> DataFrame:
    """Return one row per record, with its ``keys`` and its conflict group id (``tangle``)."""
    records = record_keys_df.groupBy("place", "signature").agg(
        F.sort_array(F.collect_list(F.struct(*_KEY_COLUMNS))).alias("keys")
    )
    first_key_expr = "keys[0].key_value AS node"
    components_df = connected_components(
        records.selectExpr(first_key_expr, "explode(keys.key_value)")
    )
    return join_lookup(
        records.selectExpr("*", first_key_expr), components_df, ["node"]
    ).selectExpr(*records.columns, "coalesce(component, node) AS tangle")


def _resolve_conflict_groups(records: DataFrame) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("place", "signature", "keys")))
    groups_df = records.groupBy("tangle").agg(members.alias("members"))
    group_keys_df = groups_df.withColumn("keys", F.col("members.keys"))
    resolved_df = map_rows(
        group_keys_df, _select_first_wins, ["keys"], "inserted array<int>", ["members"]
    )
    return resolved_df.selectExpr("inline(transform(inserted, at -> members[at]))")


def _select_first_wins(records: list[list[dict]]) -> tuple[list[int]]:
    reserved_keys, inserted_indices = set(), []
    for index, keys in enumerate(records):
        record_keys = [tuple(key.values()) for key in keys]
        if reserved_keys.isdisjoint(record_keys):
            reserved_keys.update(record_keys)
            inserted_indices.append(index)
    return (inserted_indices,)


def _explode_keys(records: DataFrame) -> DataFrame:
    return records.select("place", "signature", F.inline("keys"))


def _key_value(name: Column, texts: Column) -> Column:
    return F.when(is_key_complete(texts), signature(name, texts))


def _extract_record_keys(documents_df: DataFrame, layout: Layout) -> DataFrame:
    def get_key_indices(table: Table) -> list[list[int]]:
        keys = table.unique_keys if table in get_multi_key_tables(layout) else ()
        return [[table.slot(column) for column in key] for key in keys]

    def build_key_value(indices: Column) -> Column:
        texts = F.transform(indices, lambda index: F.get(record["texts"], index))
        return _key_value(table_name(layout, record), texts)

    record = F.col("entry.records")
    key_values = F.transform(
        per_table(layout, record, get_key_indices, "array<array<int>>"), build_key_value
    )
    entries_df = documents_df.selectExpr(
        "file_id", "posexplode(arrays_zip(records, signatures)) AS (position, entry)"
    )
    return entries_df.select(
        F.expr("struct(file_id, position) AS place"),
        F.expr("entry.signatures AS signature"),
        F.posexplode(key_values).alias(*_KEY_COLUMNS),
    ).filter("key_value IS NOT NULL")


def _extract_stored_keys(mart: Mart) -> DataFrame:
    def extract_table_keys(table: Table) -> DataFrame:
        key_values = (
            _key_value(F.lit(table.name), F.expr(string_array_sql(key)))
            for key in table.unique_keys
        )
        signature_column = row_signature(table).alias("signature")
        return mart[table.name].select(
            "row_id",
            signature_column,
            F.posexplode(F.array(*key_values)).alias(*_KEY_COLUMNS),
        )

    return union_all(map(extract_table_keys, get_multi_key_tables(mart.layout)))
