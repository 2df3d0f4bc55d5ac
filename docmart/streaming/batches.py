"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docmart.sources.store import MAX_FOLDERS, Append, Change, Notes, Replace, Store

# Receives a micro-batch and progress notes. It must make a single commit that includes the notes.
BatchHandler = Callable[[DataFrame, Notes], None]

_MAX_INCREMENTS = 16


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    batch_handler: BatchHandler,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a stream from its checkpoint. Without an interval, it stops once it has caught up.

    Spark replays a batch if it stopped before checkpointing it. The batch id is committed with
    the batch's rows, so replays are detected and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so a new checkpoint's batch 0 is not a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"stream/{name}/{query_id}"
        if batch_id > store.notes.get(progress_key, -1):
            batch_handler(batch_df, {progress_key: batch_id})
            store.compact(MAX_FOLDERS)

    writer = stream_df.writeStream.foreachBatch(process_batch_once)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint_folder(store, name)).start()


def checkpoint_folder(store: Store, name: str) -> str:
    return f"{store.root}/_streams/{name}"


@dataclass(frozen=True)
class AggregateTable:
    """A table of aggregates that batches are upserted into.

    ``aggregates`` maps each column to a function that can re-aggregate its own results: sum, min or
    max. Each batch appends partial aggregates that are merged on read, so the cost of an upsert
    depends only on the batch size. The partial aggregates are compacted periodically.
    """

    name: str
    schema: str
    aggregates: Mapping[str, str]

    def read(self, store: Store) -> DataFrame:
        return self._combine(store.read(self.name, self.schema))

    def upsert(self, store: Store, df: DataFrame) -> dict[str, Change]:
        """Return the change that upserts ``df``, which must have the table's columns."""
        if len(store.folders(self.name)) < _MAX_INCREMENTS:
            return {self.name: Append(self._combine(df))}
        return {
            self.name: Replace(self._combine(store.read(self.name).unionByName(df)))
        }

    def _combine(self, df: DataFrame) -> DataFrame:
        group_cols = [column for column in df.columns if column not in self.aggregates]
        return df.groupBy(*group_cols).agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in self.aggregates.items()
            )
        )
