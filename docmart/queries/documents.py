"""Queries that inspect pending files without importing them."""

from pyspark.sql import DataFrame, SparkSession

from docmart.feeds import EXPORT_FEED, ITEM, ITEM_FEED, MATERIAL, REQUISITION
from docmart.operators.documents import (
    validate_documents,
    parse_documents,
    parse_valid_documents,
)
from docmart.plans.item_branches import write_branches
from docmart.reports import deliveries, exports, items
from docmart.sources.store import Store
from docmart.sources.tables import read_documents, read_exports, load_stored_mart


def shred_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the requisitions in the exports into rows, leaving missing values null."""
    return exports.extract_requisitions(_read_valid_exports(spark, data_dir))


def shred_diagnoses_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract diagnoses from the exports, with content keys stable across files and runs."""
    return exports.extract_keyed_diagnoses(_read_valid_exports(spark, data_dir))


def shred_report_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three report text types from the exports, with their requisition and specimen."""
    return exports.report_texts(_read_valid_exports(spark, data_dir))


def shred_lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract populated production counts from the exports, labeled with each level's table."""
    return exports.lab_counts(_read_valid_exports(spark, data_dir))


def dataset_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requisitions per delivered dataset, including empty deliveries."""
    return exports.count_dataset_requisitions(_read_valid_exports(spark, data_dir))


def unknown_elements_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered elements that the schema does not declare and the records nested in them."""
    return deliveries.find_unknown_elements(
        _read_valid_exports(spark, data_dir), EXPORT_FEED
    )


def backfilled_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing required values that are filled with a default, per sender and column."""
    documents = parse_valid_documents(
        read_exports(spark, data_dir), EXPORT_FEED, keep=["sender"]
    )
    return deliveries.count_backfilled_values(documents, EXPORT_FEED, per="sender")


def export_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requisition, column and violated rule for each rejected well-formed export."""
    invalid_documents = validate_documents(
        read_exports(spark, data_dir), EXPORT_FEED
    ).filter("reason IS NOT NULL")
    violations = deliveries.find_rule_violations(
        invalid_documents, EXPORT_FEED, owner=REQUISITION
    )
    return violations.filter("rejects_file").selectExpr(
        "file_id", "record_no AS rekv_no", "column_name", "rule"
    )


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that duplicate an earlier one, ignoring file name and formatting."""
    return deliveries.find_resent_files(
        _read_valid_exports(spark, data_dir), EXPORT_FEED
    )


def import_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each export would insert into the mart or skip, without writing anything."""
    return deliveries.dry_run_merge(
        _read_valid_exports(spark, data_dir), load_stored_mart(spark, data_dir)
    )


def existing_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each incoming requisition's existing ID, which its child rows would reference."""
    documents = _read_valid_exports(spark, data_dir)
    mart = load_stored_mart(spark, data_dir)
    return deliveries.find_existing_ids(
        documents, mart, REQUISITION
    ).withColumnsRenamed({"record_no": "rekv_no", "existing_id": "existing_rekv_id"})


def assign_identity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless IDs to incoming requisitions and specimens, following the existing IDs."""
    documents = _read_valid_exports(spark, data_dir)
    mart = load_stored_mart(spark, data_dir)
    return deliveries.assign_gapless_ids(documents, mart, [REQUISITION, MATERIAL])


def item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode repeated item tags into a child table with each tag's text and position."""
    return items.tags(_read_valid_items(spark, data_dir))


def item_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all codes in the item feed with their source table and choice branch."""
    return items.build_code_report(_read_valid_items(spark, data_dir))


def item_choice_branches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the choice branch of each item's state and write one table per branch."""
    return write_branches(_read_valid_items(spark, data_dir), Store(spark, out_dir))


def item_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item changes that a first-write-wins import drops because the ID already exists."""
    return items.find_key_conflicts(_read_valid_items(spark, data_dir))


def item_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all required-value, type, length and range violations in the item files."""
    documents = parse_documents(
        read_documents(spark, data_dir, "item_files"), ITEM_FEED
    )
    violations = deliveries.find_rule_violations(documents, ITEM_FEED, owner=ITEM)
    return violations.withColumnRenamed("record_no", "item_no")


def _read_valid_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_documents(read_exports(spark, data_dir), EXPORT_FEED)


def _read_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_documents(
        read_documents(spark, data_dir, "item_files"), ITEM_FEED
    )
