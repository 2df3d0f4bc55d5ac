"""Streaming file ingestion. To ingest from a landing directory, see ``plans.service``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docmart.functions.text import is_xml_name
from docmart.operators.frames import repartition_small_scan
from docmart.plans.importer import Importer
from docmart.sources.store import Notes
from docmart.streaming.batches import start_stream


def watch_files(
    importer: Importer, files: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Import the XML files in a stream of rows with ``file_id``, ``file_name`` and ``content``."""

    def import_batch(batch: DataFrame, progress: Notes) -> None:
        importer.import_files(repartition_small_scan(batch, "file_id"), progress)

    xml_files = files.filter(is_xml_name("file_name"))
    return start_stream(
        xml_files, importer.store, "files", import_batch, interval_seconds
    )
