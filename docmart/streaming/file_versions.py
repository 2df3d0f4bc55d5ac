"""Track every observed version of each remote file from the stream of folder listings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docmart.operators.ledger import filter_remote_listings
from docmart.operators.ordered import add_row_numbers
from docmart.sources.store import Notes, Store
from docmart.streaming.batches import AggregateTable, start_stream

FILE_VERSIONS = AggregateTable(
    "file_versions",
    "path_key string, size_bytes bigint, modified_at timestamp, first_seen_at timestamp, "
    "last_seen_at timestamp, sightings bigint",
    {"first_seen_at": "min", "last_seen_at": "max", "sightings": "sum"},
)


def track_file_versions(
    listings: DataFrame, store: Store, interval_seconds: float | None = None
) -> StreamingQuery:
    """Upsert each batch of folder listings into the file versions table."""
    observations = filter_remote_listings(listings).selectExpr(
        "path_key",
        "size_bytes",
        "modified_at",
        "polled_at AS first_seen_at",
        "polled_at AS last_seen_at",
        "1L AS sightings",
    )

    def upsert_batch(batch_df: DataFrame, progress: Notes) -> None:
        store.commit(FILE_VERSIONS.upsert(store, batch_df), progress)

    return start_stream(
        observations, store, FILE_VERSIONS.name, upsert_batch, interval_seconds
    )


def numbered_versions(store: Store) -> DataFrame:
    """Return each path's versions, numbered on read because late listings can reorder them."""
    order_cols = ["first_seen_at", "modified_at", "size_bytes"]
    versions = add_row_numbers(
        FILE_VERSIONS.read(store), ["path_key"], order_cols, "version_no"
    )
    return versions.selectExpr(
        "path_key", "int(version_no) AS version_no", "* EXCEPT (path_key, version_no)"
    )
