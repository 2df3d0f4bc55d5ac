"""Jobs that import pending files from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart import feeds
from docmart.feeds import EXPORT_FEED, ITEM_FEED, SLIDE_FEED
from docmart.operators.documents import filter_to_lineage
from docmart.operators.merge import Duplicates
from docmart.plans import current_versions, gate, own_schema
from docmart.plans.audit_trail import AUDIT_COUNTS
from docmart.plans.database_load import Database, load_into_database, sqlite_database
from docmart.plans.importer import DECISIONS, Importer
from docmart.plans.maintenance import load_mart
from docmart.reports import exports, imported
from docmart.reports.slides import summarize_slide_decisions
from docmart.schemas.sets import read_schema_sets
from docmart.scratch import Scratch
from docmart.sources.store import Store
from docmart.sources.tables import (
    read_documents,
    read_exports,
    read_table,
    load_stored_mart,
)


def import_append_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the exports without deduplication and count each file's rows and their parents."""
    importer = Importer(Store(spark, out_dir), EXPORT_FEED, Duplicates.KEEP)
    importer.import_files(read_exports(spark, data_dir))
    return imported.count_rows_per_file(importer.mart())


def import_with_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the exports with auditing and count audit records per file, event and table."""
    importer = Importer(Store(spark, out_dir), EXPORT_FEED, audit=True)
    importer.import_files(read_exports(spark, data_dir))
    return importer.store.read(AUDIT_COUNTS)


def merge_exports_into_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the exports into a copy of the mart, inserting only new rows."""
    importer = Importer(Store(spark, out_dir), EXPORT_FEED, Duplicates.ACROSS_FILES)
    if feeds.REQUISITION not in importer.store:
        load_mart(importer.store, load_stored_mart(spark, data_dir))
    mart_before = importer.mart()
    outcomes = importer.import_files(read_exports(spark, data_dir))
    return imported.summarize_merge(mart_before, outcomes)


def import_item_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the item files, keeping the first item per ID, and return the stored items."""
    importer = Importer(Store(spark, out_dir), ITEM_FEED, Duplicates.ACROSS_FILES)
    importer.import_files(read_documents(spark, data_dir, "item_files"))
    tag_counts = (
        importer.store.read(feeds.ITEM_TAG)
        .groupBy(F.expr("parent_id AS row_id"))
        .count()
    )
    return (
        importer.store.read(feeds.ITEM)
        .join(tag_counts, "row_id", "left")
        .selectExpr(
            "id AS item_id",
            "file_id",
            *ITEM_FEED[feeds.ITEM].columns[1:],
            "coalesce(count, 0) AS tag_count",
        )
    )


def import_with_two_unique_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import slides with two unique keys and report the matching key and row for each slide.

    The first matching key takes precedence. A skipped slide reserves neither of its keys.
    """
    importer = Importer(Store(spark, out_dir), SLIDE_FEED, decisions=True)
    importer.import_files(read_documents(spark, data_dir, "slide_files"))
    return summarize_slide_decisions(importer.store.read(DECISIONS))


def import_into_sql_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the exports into a SQL database, one transaction per file, skipping existing rows.

    ``database`` defaults to a SQLite file alongside the quarantine table.
    """
    store = Store(spark, out_dir)
    database = database or sqlite_database(f"{store.root}/mart.sqlite")
    return load_into_database(
        read_exports(spark, data_dir), EXPORT_FEED, database, store
    )


def import_by_own_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each example document using its own schema and count rows and values per table."""
    store = Store(spark, out_dir)
    documents = read_documents(spark, data_dir, "schema_files").selectExpr(
        "schema_id AS document_id", "content AS xsd", "example_xml AS xml"
    )
    own_schema.import_with_own_schemas(documents, store)
    rows = store.read(own_schema.ROWS)
    return rows.groupBy(F.expr("document_id AS schema_id"), "table_path").agg(
        F.expr("count(*) AS row_count"), F.expr("sum(size(`values`)) AS value_count")
    )


def import_by_schema_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each document using its multi-file schema and return its rows or failure reason."""
    store = Store(spark, out_dir)
    documents = read_documents(spark, data_dir, "feed_files").selectExpr(
        "file_id AS document_id", "xsd_id", "content AS xml"
    )
    with Scratch(spark) as scratch:
        schema_sets = read_schema_sets(
            read_table(spark, data_dir, "schema_set_files"), scratch
        )
        own_schema.import_with_schema_sets(documents, schema_sets, store)
    return own_schema.list_document_rows(store).withColumnRenamed(
        "document_id", "file_id"
    )


def quarantine_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive valid exports unchanged, quarantine invalid files in full, and return the reasons."""
    store = Store(spark, out_dir)
    gate.archive_or_quarantine_files(read_exports(spark, data_dir), EXPORT_FEED, store)
    return store.read(gate.QUARANTINE).select(
        "file_id", "sender", "file_name", "reason"
    )


def code_report_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the code report directly from the raw exports, quarantining invalid files."""
    validated_files = gate.validate_files(read_exports(spark, data_dir), EXPORT_FEED)
    pruned_files = filter_to_lineage(
        validated_files.drop("unknown"), EXPORT_FEED, feeds.DIAGNOSIS
    )
    return exports.build_code_report(
        gate.quarantine_invalid_files(pruned_files, Store(spark, out_dir))
    )


def upsert_current_requisitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the current version of each requisition from exports that may arrive in any order."""
    store = Store(spark, out_dir)
    if current_versions.CURRENT_REQUISITIONS not in store:
        current_versions.initialize_current_versions(
            store, load_stored_mart(spark, data_dir)
        )
    current_versions.upsert_files(store, read_exports(spark, data_dir))
    return current_versions.current_requisitions(store).selectExpr(
        "inst",
        "rekvnr",
        "cprnr",
        "stamansv",
        "senedato",
        "versions",
        """CASE WHEN NOT was_stored THEN 'inserted'
                WHEN from_file THEN 'updated' ELSE 'kept' END AS action""",
    )
