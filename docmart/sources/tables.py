"""Schemas and readers for the input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from docmart import feeds
from docmart.functions.text import is_xml_name
from docmart.layout import Table
from docmart.mart import Mart
from docmart.operators.frames import repartition_small_scan
from docmart.sources.hadoop import HadoopPath


def _string_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "export_files": (
        "file_id bigint, sender string, source_path string, file_name string, size_bytes bigint, "
        "modified_at timestamp, content string"
    ),
    "item_files": "file_id bigint, file_name string, modified_at timestamp, content string",
    "schema_files": (
        "schema_id bigint, feed string, feed_version int, file_name string, content string, "
        "example_xml string"
    ),
    "requisitions": (
        "rekv_id bigint, dset_id bigint, inst string, rekvnr string, "
        + _string_columns_ddl(feeds.REQUISITION_LEAVES)
    ),
    "materials": (
        "mate_id bigint, rekv_id bigint, inst string, rekvnr string, matnr bigint, mattype string"
    ),
    "diagnoses": (
        "diag_id bigint, mate_id bigint, inst string, rekvnr string, matnr bigint, "
        "sekvensnr string, snomedkode string, fritekst string"
    ),
    "report_texts": (
        "text_id bigint, mate_id bigint, text_kind string, inst string, rekvnr string, "
        "matnr bigint, sekvensnr string, fritekst string"
    ),
    "lab_counts": (
        "lprp_id bigint, rekv_id bigint, mate_id bigint, inst string, rekvnr string, "
        "mattype string, " + _string_columns_ddl(feeds.LAB_MEASURES)
    ),
    "folder_listings": (
        "listing_id bigint, polled_at timestamp, place string, full_path string, "
        "file_name string, size_bytes bigint, modified_at timestamp"
    ),
    "ledger_entries": (
        "entry_id bigint, source_path string, file_name string, size_bytes bigint, "
        "modified_at timestamp, local_path string, status int, updated_at timestamp"
    ),
    "audit_lines": "line_id bigint, line string",
    "log_lines": "line_id bigint, log_name string, line string",
    "slide_files": "file_id bigint, file_name string, modified_at timestamp, content string",
    "schema_set_files": (
        "xsd_id bigint, feed string, file_path string, is_main boolean, content string"
    ),
    "feed_files": "file_id bigint, xsd_id bigint, file_name string, content string",
}

# Maps each mart table to (source table, row id column, parent id column, filter condition).
_MART_TABLE_SOURCES = {
    feeds.REQUISITION: ("requisitions", "rekv_id", "dset_id", "true"),
    feeds.REQUISITION_COUNTS: ("lab_counts", "lprp_id", "rekv_id", "mate_id IS NULL"),
    feeds.MATERIAL: ("materials", "mate_id", "rekv_id", "true"),
    feeds.MATERIAL_COUNTS: ("lab_counts", "lprp_id", "mate_id", "mate_id IS NOT NULL"),
    feeds.DIAGNOSIS: ("diagnoses", "diag_id", "mate_id", "true"),
    **{
        table: ("report_texts", "text_id", "mate_id", f"text_kind = '{kind}'")
        for kind, table in feeds.REPORT_TEXTS.items()
    },
}
# Maximum input size per micro-batch when a stream processes a large backlog.
_BATCH_BYTES = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with one file per row, repartitioning small scans.

    XML compresses so well that a few input splits can hold a lot of parsing work.
    """
    documents = read_table(spark, data_dir, name)
    return repartition_small_scan(documents, unique_column=documents.columns[0])


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending export files whose names end in .xml."""
    return read_documents(spark, data_dir, "export_files").filter(
        is_xml_name("file_name")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, from a single file or a folder that receives new files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", _BATCH_BYTES
    )
    path = f"{data_dir}/{name}.parquet"
    if HadoopPath(spark, path).is_folder():
        return reader.parquet(path)
    # The file stream source only accepts a single file if it is given as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def load_stored_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Load the five previously imported input tables as the export feed's nine mart tables."""

    def load_table(table: Table) -> DataFrame:
        if table.is_anchor:
            dataset_ids = (
                read_table(spark, data_dir, "requisitions").select("dset_id").distinct()
            )
            return dataset_ids.selectExpr(
                "dset_id AS row_id", "bigint(NULL) AS parent_id"
            )
        source_table, row_id_col, parent_id_col, condition = _MART_TABLE_SOURCES[
            table.name
        ]
        df = read_table(spark, data_dir, source_table).filter(condition)
        return df.selectExpr(
            f"{row_id_col} AS row_id", f"{parent_id_col} AS parent_id", *table.columns
        )

    return Mart(spark, feeds.EXPORT_FEED, load_table)


def with_input_ids(df: DataFrame, name: str) -> DataFrame:
    """Rename a mart table's id columns to match its input table."""
    _, row_id_col, parent_id_col, _ = _MART_TABLE_SOURCES[name]
    return df.withColumnsRenamed({"row_id": row_id_col, "parent_id": parent_id_col})
