"""Streaming deduplication that appends only records not already stored or seen."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docmart.layout import Table
from docmart.mart import Mart
from docmart.operators.documents import parse_valid_documents
from docmart.operators.frames import repartition_small_scan, union_all
from docmart.operators.identity import compute_stored_keys
from docmart.operators.lookups import anti_join_history
from docmart.operators.shred import shred, build_unpack_exprs
from docmart.scratch import Scratch
from docmart.sources.key_index import rows_near
from docmart.sources.store import Append, Notes, Replace, Store
from docmart.streaming.batches import start_stream


def append_new_rows(
    files: DataFrame,
    mart: Mart,
    table_name: str,
    store: Store,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a stream that appends a table's distinct records missing from ``mart`` to the store.

    The mart is read once, at startup. Its keys and the keys of appended rows are the stream's
    only state, so duplicates are dropped no matter how late they arrive. Keys are stored sorted,
    so a small micro-batch reads only the pages that may contain its keys.
    """
    layout = mart.layout
    table = mart.layout[table_name]
    key_table = f"{table_name}_known_keys"
    keys = union_all(
        [compute_stored_keys(mart, [table]), read_appended_rows(store, table)]
    ).select("row_key")
    store.commit({key_table: Replace(keys, sorted_by="row_key")})

    def append_batch(batch: DataFrame, progress: Notes) -> None:
        records = shred(
            parse_valid_documents(repartition_small_scan(batch, "file_id"), layout),
            layout,
            [table_name],
            lambda record: {"row_key": record.key, "texts": record.stored_texts},
            keep=[],
        )
        with Scratch(store.spark) as scratch:
            records = scratch.save(records.distinct())
            candidate_keys = rows_near(
                store.read(key_table), store.size_bytes(key_table), records, "row_key"
            )
            new_records = scratch.save(
                anti_join_history(records, candidate_keys, ["row_key"])
            )
            changes = {
                _table_name(table): Append(
                    new_records.selectExpr("row_key", *build_unpack_exprs(table))
                ),
                key_table: Append(new_records.select("row_key"), sorted_by="row_key"),
            }
            store.commit(changes, progress)

    return start_stream(
        files, store, _table_name(table), append_batch, interval_seconds
    )


def read_appended_rows(store: Store, table: Table) -> DataFrame:
    """Return the rows appended so far, including their ``row_key``."""
    return store.read(
        _table_name(table), ", ".join(["row_key binary", *table.typed_columns])
    )


def _table_name(table: Table) -> str:
    return f"{table.name}_new"
