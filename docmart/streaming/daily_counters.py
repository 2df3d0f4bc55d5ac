"""Maintain the importer's daily counters from the stream of its log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docmart.functions.dates import to_utc_date
from docmart.operators.lookups import anti_join_history
from docmart.scratch import Scratch
from docmart.sources.event_log import SUCCESS, read_events
from docmart.sources.store import Append, Notes, Store
from docmart.streaming.batches import AggregateTable, start_stream

DAILY_COUNTERS = AggregateTable(
    "daily_counters",
    "event_day date, counter_name string, total bigint",
    {"total": "sum"},
)
COUNTED_LINES = "counted_lines"


def count_events(
    log_lines: DataFrame, store: Store, interval_seconds: float | None = None
) -> StreamingQuery:
    """Count each event once under its event date, however late it or a duplicate arrives.

    A watermark would expire deduplication state, so all counted line ids are stored in a table.
    """

    def upsert_batch(batch_df: DataFrame, progress: Notes) -> None:
        with Scratch(store.spark) as scratch:
            columns = ["line_id", "ts", "event_type", "total_rows", "by_table"]
            events = scratch.save(read_events(batch_df).select(*columns))
            if COUNTED_LINES in store:
                events = scratch.save(
                    _filter_uncounted(events, store.read(COUNTED_LINES))
                )
            line_id_changes = {COUNTED_LINES: Append(events.select("line_id"))}
            store.commit(
                DAILY_COUNTERS.upsert(store, _counter_increments(events))
                | line_id_changes,
                progress,
            )

    return start_stream(
        log_lines, store, DAILY_COUNTERS.name, upsert_batch, interval_seconds
    )


def _filter_uncounted(events: DataFrame, counted_lines: DataFrame) -> DataFrame:
    """Drop events that have already been counted.

    Line ids mostly increase, so filtering on the batch's id range skips most of the history.
    """
    min_id, max_id = events.selectExpr("min(line_id)", "max(line_id)").head()
    return anti_join_history(
        events,
        counted_lines.filter(counted_lines.line_id.between(min_id, max_id)),
        ["line_id"],
    )


def _counter_increments(events: DataFrame) -> DataFrame:
    return events.withColumn("event_day", to_utc_date("ts")).selectExpr(
        "event_day",
        f"""inline(concat(
            array(struct(event_type AS counter_name, 1L AS total)),
            if(event_type <> '{SUCCESS}', array(), concat(
                array(struct('rows' AS counter_name, coalesce(total_rows, 0) AS total)),
                transform(coalesce(map_entries(by_table), array()), entry -> struct(
                    concat('rows:', upper(entry.key)) AS counter_name,
                    coalesce(entry.value, 0) AS total
                ))
            ))
        ))""",
    )
