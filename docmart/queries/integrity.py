"""Data integrity checks on the mart, and cleanup jobs that run on a copy of it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docmart.feeds import EXPORT_FEED, REQUISITION
from docmart.plans import maintenance
from docmart.reports import integrity
from docmart.sources.store import Store
from docmart.sources.tables import load_stored_mart


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys."""
    return integrity.find_duplicate_keys(load_stored_mart(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that reference a missing parent."""
    mart = load_stored_mart(spark, data_dir)
    return integrity.find_orphans(mart, mart.layout.below_anchors)


def natural_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child rows whose lab, requisition or specimen number differs from their parent's."""
    return integrity.find_parent_key_mismatches(load_stored_mart(spark, data_dir))


def stored_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate schema constraints, per table, column and rule."""
    return integrity.count_constraint_violations(load_stored_mart(spark, data_dir))


def requisition_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes between consecutive versions of each requisition."""
    return integrity.diff_requisition_versions(load_stored_mart(spark, data_dir))


def date_quality_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the quality of date strings per laboratory."""
    return integrity.profile_date_quality(load_stored_mart(spark, data_dir))


def clear_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Truncate all tables in a copy of the mart, children first, preserving their schemas."""
    return maintenance.clear(
        _get_or_create_mart_copy(spark, data_dir, out_dir), EXPORT_FEED
    )


def cascade_delete_expired(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    received_before: date = date(2023, 1, 1),
) -> DataFrame:
    """Cascade-delete requisitions received before the cutoff date from a copy of the mart."""
    store = _get_or_create_mart_copy(spark, data_dir, out_dir)
    return maintenance.expire_requisitions(store, received_before)


def deduplicate_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tables without duplicates from repeated imports and return the removed rows."""
    return maintenance.deduplicate(
        load_stored_mart(spark, data_dir), Store(spark, out_dir)
    )


def orphan_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tables without orphans or their descendants; count retained and rejected rows."""
    return maintenance.reject_orphans(
        load_stored_mart(spark, data_dir), Store(spark, out_dir)
    )


def _get_or_create_mart_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    """Return a store with a copy of the mart, reusing a previous run's copy if one exists."""
    store = Store(spark, out_dir)
    if REQUISITION not in store:
        maintenance.load_mart(store, load_stored_mart(spark, data_dir))
    return store
