"""Cumulative import statistics that can be aggregated incrementally over any batching of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.sources.event_log import (
    COPY,
    FAILURE,
    SUCCESS,
    as_log_records,
    add_missing_event_columns,
)
from docmart.sources.store import Append, Change, Replace, Store

EVENTS = "import_events"
STATISTICS = "import_statistics"

# Maps each event type to its (count column, latest timestamp column).
_COLUMNS_BY_EVENT_TYPE = {
    SUCCESS: ("success_files", "last_success_at"),
    FAILURE: ("failed_files", "last_failure_at"),
    COPY: ("remote_files_copied", "last_remote_copy_at"),
}
_STATISTICS_COLUMNS = (
    "total_files",
    "success_files",
    "failed_files",
    "total_rows",
    "per_table",
    "last_success_at",
    "last_failure_at",
    "remote_files_copied",
    "last_remote_copy_at",
)
_SUM_COLUMNS = [
    "total_files",
    "total_rows",
    *(count_col for count_col, _ in _COLUMNS_BY_EVENT_TYPE.values()),
]
_TIMESTAMP_COLUMNS = [ts_col for _, ts_col in _COLUMNS_BY_EVENT_TYPE.values()]


def summarize_events(
    events: DataFrame, previous_stats: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``events`` into one row of statistics, merged with ``previous_stats`` if given."""
    partial_stats = events.selectExpr(
        f"bigint(event_type <> '{COPY}') AS total_files",
        f"if(event_type = '{SUCCESS}', total_rows, NULL) AS total_rows",
        f"if(event_type = '{SUCCESS}', by_table, NULL) AS per_table",
        *(
            f"bigint(event_type = '{kind}') AS {name}"
            for kind, (name, _) in _COLUMNS_BY_EVENT_TYPE.items()
        ),
        *(
            f"if(event_type = '{kind}', ts, NULL) AS {name}"
            for kind, (_, name) in _COLUMNS_BY_EVENT_TYPE.items()
        ),
    )
    if previous_stats is not None:
        partial_stats = partial_stats.unionByName(previous_stats)
    max_timestamps = [F.expr(f"max({name}) AS {name}") for name in _TIMESTAMP_COLUMNS]
    # Compute per-table and overall totals in one pass. To avoid double counting, each input
    # row's overall counts are summed only for its first exploded entry.
    per_table = (
        partial_stats.selectExpr(
            "*", "posexplode_outer(per_table) AS (entry_no, table_name, table_rows)"
        )
        .groupBy(F.expr("upper(table_name) AS table_name"))
        .agg(
            F.expr("coalesce(sum(table_rows), 0) AS table_rows"),
            *(
                F.expr(f"sum(if(entry_no > 0, 0, {name})) AS {name}")
                for name in _SUM_COLUMNS
            ),
            *max_timestamps,
        )
    )
    statistics = per_table.agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS),
        F.expr("""map_from_entries(sort_array(
            collect_list(struct(table_name, table_rows)) FILTER (WHERE table_name IS NOT NULL)
        )) AS per_table"""),
        *max_timestamps,
    )
    return statistics.select(*_STATISTICS_COLUMNS)


def build_event_changes(store: Store, events: DataFrame) -> dict[str, Change]:
    """Build the changes that append ``events`` to the store's log and update its statistics."""
    events = add_missing_event_columns(events)
    previous_stats = store.read(STATISTICS) if STATISTICS in store else None
    return {
        EVENTS: Append(as_log_records(events), "json"),
        STATISTICS: Replace(summarize_events(events, previous_stats), "json"),
    }


def rebuild_statistics(store: Store, events: DataFrame) -> DataFrame:
    """Recompute the statistics from a complete event log and overwrite the stored JSON document."""
    store.commit({STATISTICS: Replace(summarize_events(events), "json")})
    return store.read(STATISTICS)
