"""Jobs that rewrite a stored mart: loading, truncation, expiry, deduplication and orphan removal.

Each job invalidates the importer's row key table, so that table is dropped in the same commit and
rebuilt by the next import that needs it.
"""

from collections.abc import Mapping
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.feeds import EXPORT_FEED, REQUISITION
from docmart.functions.dates import parse_day
from docmart.layout import Layout, Table
from docmart.mart import Mart
from docmart.operators.frames import (
    create_literal_df,
    no_rows,
    count_rows_by_name,
    sum_by_name,
    union_all,
)
from docmart.operators.identity import compute_stored_keys
from docmart.operators.lookups import join_lookup, shuffled
from docmart.plans.importer import OUTCOMES, ROW_KEYS
from docmart.scratch import Scratch
from docmart.sources.ledger_files import LEDGER, LEDGER_CHANGES
from docmart.sources.store import Append, Replace, Store

REMOVED_DUPLICATES = "removed_copies"
REJECTED_ROWS = "rejected_rows"

_REJECTED_SCHEMA = (
    "table_name string, row_id bigint, parent_id bigint, reason string, row_json string"
)


def load_mart(store: Store, mart: Mart) -> None:
    """Overwrite the store's tables with those of ``mart``, preserving ids."""
    changes = {
        name: Replace(df) for name, df in mart.frames(mart.layout.tables).items()
    }
    store.commit(changes, {"next_id": None}, forget=[ROW_KEYS])


def clear(store: Store, layout: Layout, reset_ledger: bool = False) -> DataFrame:
    """Truncate all tables, children first, and return each table's step number and row counts.

    Previous import outcomes are also dropped, so a folder can be reloaded. With ``reset_ledger``
    the ledger is dropped too, and the next poll re-ingests the whole share.
    """
    mart_before = store.mart(layout)
    steps = []
    for step, table in enumerate(layout.children_first(), start=1):
        store.truncate(table.name, forget=[ROW_KEYS, OUTCOMES])
        steps.append(
            {"table_name": table.name, "level": layout.level(table.name), "step": step}
        )
    if reset_ledger:
        store.commit({}, forget=[LEDGER, LEDGER_CHANGES])
    counts = count_rows_by_name(
        "table_name",
        rows_deleted=mart_before.frames(layout.tables),
        rows_left=store.mart(layout).frames(layout.tables),
    )
    steps_df = create_literal_df(
        store.spark, steps, "table_name string, level int, step int"
    )
    return steps_df.join(counts, "table_name")


def cascade_delete(
    store: Store, layout: Layout, table_name: str, condition: Column
) -> DataFrame:
    """Delete rows matching ``condition`` and their descendants; return row counts per table.

    The deepest tables are committed first, so an interrupted run creates no orphans and a rerun
    completes the delete.
    """
    mart = store.mart(layout)
    should_delete = F.equal_null(condition, F.lit(True))
    to_delete = {table_name: mart[table_name].filter(should_delete)}
    remaining = {table_name: mart[table_name].filter(~should_delete)}
    with Scratch(store.spark) as scratch:
        for parent in layout.tables:
            if parent.name not in to_delete or not layout.children(parent.name):
                continue
            deleted_ids = scratch.save(
                to_delete[parent.name].selectExpr("row_id AS gone_id")
            )
            join_condition = F.expr("parent_id = gone_id")
            for child in layout.children(parent.name):
                to_delete[child.name] = mart[child.name].join(
                    deleted_ids, join_condition, "left_semi"
                )
                remaining[child.name] = mart[child.name].join(
                    deleted_ids, join_condition, "left_anti"
                )
        affected = [
            table.name for table in layout.children_first() if table.name in remaining
        ]
        for _, level_tables in groupby(affected, key=layout.level):
            _replace(store, {table: remaining[table] for table in level_tables})
    tables = [layout[table] for table in affected]
    counts = count_rows_by_name(
        "table_name",
        rows_before=mart.frames(tables),
        rows_left=store.mart(layout).frames(tables),
    )
    return counts.selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_left AS rows_deleted",
        "rows_left",
    )


def expire_requisitions(store: Store, received_before: date) -> DataFrame:
    """Delete requisitions received before the cutoff. Those without a valid date never expire."""
    is_expired = parse_day("modtdato") < received_before
    return cascade_delete(store, EXPORT_FEED, REQUISITION, is_expired)


def deduplicate(mart: Mart, store: Store) -> DataFrame:
    """Write ``mart`` keeping the lowest id in each duplicate group, and return the removed ids.

    Children of a removed row are reparented to the retained row, where they may also be duplicates.
    Content keys cover all levels at once, so levels need not be processed sequentially.
    """
    with Scratch(store.spark) as scratch:
        row_keys = scratch.save(compute_stored_keys(mart, mart.layout.below_anchors))
        duplicate_groups = (
            row_keys.groupBy("row_key")
            .agg(F.expr("min(row_id) AS kept_id"), F.expr("count(*) AS copies"))
            .filter("copies > 1")
        )
        duplicates = join_lookup(
            row_keys, duplicate_groups, ["row_key"], "inner"
        ).filter("row_id > kept_id")
        removed = scratch.save(duplicates.select("table_name", "row_id", "kept_id"))

        def get_removed_rows(table_name: str | None) -> DataFrame:
            return removed.filter(F.col("table_name") == F.lit(table_name))

        tables = {REMOVED_DUPLICATES: removed}
        for table in mart.layout.tables:
            parent_mapping = get_removed_rows(table.parent).selectExpr(
                "row_id AS parent_id", "kept_id"
            )
            tables[table.name] = (
                mart[table.name]
                .join(get_removed_rows(table.name), "row_id", "left_anti")
                .join(parent_mapping, "parent_id", "left")
                .withColumn("parent_id", F.coalesce("kept_id", "parent_id"))
                .selectExpr("row_id", "* EXCEPT (row_id, kept_id)")
            )
        _replace(store, tables)
    return store.read(REMOVED_DUPLICATES)


def reject_orphans(mart: Mart, store: Store) -> DataFrame:
    """Write the rows of ``mart`` with valid parent references, reject the rest, and count both.

    Rejected rows from all tables go to a single table, with their values as JSON and the reason
    'no_parent' or 'parent_rejected'. Anchors hold no data, so a missing anchor rejects nothing.
    """
    layout = mart.layout
    valid_dfs = {}
    rejected_dfs = []
    parent_lookups = {}
    with Scratch(store.spark) as scratch:
        for table in layout.tables:
            df = mart[table.name]
            if table.parent in parent_lookups:
                df = df.join(
                    shuffled(parent_lookups[table.parent]), "parent_id", "left"
                )
                rejected_dfs.append(
                    _as_rejected(df.filter("parent_kept IS NOT TRUE"), table)
                )
            else:
                df = df.withColumn("parent_kept", F.lit(True))
            if layout.children(table.name) and not table.is_anchor:
                lookup = df.selectExpr(
                    "row_id AS parent_id", "parent_kept IS TRUE AS parent_kept"
                )
                parent_lookups[table.name] = (
                    scratch.save(lookup) if table.parent in parent_lookups else lookup
                )
            valid_rows = df.filter("parent_kept")
            valid_dfs[table.name] = valid_rows.selectExpr(
                "row_id", "* EXCEPT (row_id, parent_kept)"
            )
        rejected_rows = union_all(
            [no_rows(store.spark, _REJECTED_SCHEMA), *rejected_dfs]
        )
        changes = {name: Replace(rows) for name, rows in valid_dfs.items()}
        store.commit(
            {**changes, REJECTED_ROWS: Append(rejected_rows)}, forget=[ROW_KEYS]
        )

    status_flags = union_all(
        [
            store.mart(layout)
            .links(layout.below_anchors)
            .selectExpr("table_name", "true AS kept"),
            store.read_last_write(REJECTED_ROWS).selectExpr(
                "table_name",
                *(f"reason = '{r}' AS {r}" for r in ("no_parent", "parent_rejected")),
            ),
        ]
    )
    return sum_by_name(
        status_flags, "table_name", (t.name for t in layout.below_anchors)
    )


def _as_rejected(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "row_id",
        "parent_id",
        "if(parent_kept IS NULL, 'no_parent', 'parent_rejected') AS reason",
        "to_json(struct(* EXCEPT (parent_kept))) AS row_json",
    )


def _replace(store: Store, tables: Mapping[str, DataFrame]) -> None:
    store.commit({name: Replace(df) for name, df in tables.items()}, forget=[ROW_KEYS])
