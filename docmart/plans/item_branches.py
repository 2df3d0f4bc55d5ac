"""Record which choice branch each item state uses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.feeds import ITEM, ITEM_FEED, ITEM_FILLED, ITEM_LINE, ITEM_OPEN, ITEM_STATE
from docmart.operators.shred import Record, shred, build_typed_columns
from docmart.scratch import materialize
from docmart.sources.store import Replace, Store

# Descendant tables of the item state, keyed by their row count column.
_COUNT_COLUMN_TABLES = {
    "open_rows": ITEM_OPEN,
    "filled_rows": ITEM_FILLED,
    "line_rows": ITEM_LINE,
}


def write_branches(documents: DataFrame, store: Store) -> DataFrame:
    """Write the state, branch and line tables, and return each state with its row counts.

    Rows are keyed by ``file_id`` and ``row_no``, and reference their parent by ``parent_no``.
    """
    tables = [ITEM_STATE, *_COUNT_COLUMN_TABLES.values()]
    rows = materialize(shred(documents, ITEM_FEED, tables, _project_record))
    store.commit({name: Replace(_select_table_rows(rows, name)) for name in tables})

    choice_sql = f"texts[{ITEM_FEED[ITEM_STATE].slot('choiceoption')}]"
    return rows.groupBy("file_id", "state_no", "item_id").agg(
        F.expr(
            f"max(if(table_name = '{ITEM_STATE}', {choice_sql}, NULL)) AS choice_option"
        ),
        *(
            F.expr(f"count_if(table_name = '{t}') AS {name}")
            for name, t in _COUNT_COLUMN_TABLES.items()
        ),
    )


def _project_record(record: Record) -> dict[str, Column]:
    return {
        "table_name": F.lit(record.table.name),
        "row_no": record.number,
        "parent_no": record.parent.number,
        "state_no": record.ancestor(ITEM_STATE).number,
        "item_id": record.ancestor(ITEM).value("id"),
        "texts": record.texts,
    }


def _select_table_rows(df: DataFrame, table_name: str) -> DataFrame:
    columns = [
        "file_id",
        "row_no",
        "parent_no",
        *build_typed_columns(ITEM_FEED[table_name]),
    ]
    return df.filter(F.col("table_name") == table_name).select(*columns)
