"""Tests for the output and idempotency of the maintenance jobs."""

from datetime import date

from docmart.feeds import DIAGNOSIS, EXPORT_FEED
from docmart.plans import maintenance
from docmart.queries.imports import merge_exports_into_mart, upsert_current_requisitions
from docmart.reports.integrity import find_orphans
from docmart.sources.tables import load_stored_mart
from tests.support.results import assert_same_rows, rows_of


def orphans(mart):
    return set(rows_of(find_orphans(mart, mart.layout.tables)))


def total(report_df, column):
    return report_df.groupBy().sum(column).head()[0]


def test_deduplication_reparents_children_and_removes_all_duplicates(
    spark, odd_dir, store
):
    mart = load_stored_mart(spark, odd_dir)
    removed_count = maintenance.deduplicate(mart, store).count()

    deduped_mart = store.mart(EXPORT_FEED)
    rows_before, rows_after = (
        m.links(EXPORT_FEED.tables).count() for m in (mart, deduped_mart)
    )
    assert rows_before - rows_after == removed_count > 0
    assert orphans(deduped_mart) <= orphans(mart)
    assert deduped_mart[DIAGNOSIS].columns == mart[DIAGNOSIS].columns
    assert maintenance.deduplicate(deduped_mart, store).isEmpty()


def test_rejecting_orphans_restores_referential_integrity(spark, odd_dir, store):
    mart = load_stored_mart(spark, odd_dir)
    assert total(maintenance.reject_orphans(mart, store), "parent_rejected") > 0
    assert not orphans(store.mart(EXPORT_FEED))
    assert store.read(DIAGNOSIS).columns == mart[DIAGNOSIS].columns
    assert '"row_id"' in store.read(maintenance.REJECTED_ROWS).head().row_json


def test_rejecting_orphans_does_not_broadcast_parent_ids(
    spark, odd_dir, store, written_plans
):
    mart = load_stored_mart(spark, odd_dir)
    report_df = maintenance.reject_orphans(mart, store)
    checked_count = sum(
        total(report_df, column) for column in ("kept", "no_parent", "parent_rejected")
    )
    assert checked_count == mart.links(EXPORT_FEED.below_anchors).count()
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )


def test_expiry_creates_no_orphans_and_clear_preserves_schemas(spark, odd_dir, store):
    mart = load_stored_mart(spark, odd_dir)
    cutoff = date(2023, 1, 15)
    maintenance.load_mart(store, mart)

    assert total(maintenance.expire_requisitions(store, cutoff), "rows_deleted") > 0
    assert orphans(store.mart(EXPORT_FEED)) == orphans(mart)
    assert total(maintenance.expire_requisitions(store, cutoff), "rows_deleted") == 0

    maintenance.clear(store, EXPORT_FEED)
    assert total(maintenance.clear(store, EXPORT_FEED), "rows_deleted") == 0
    assert store.read(DIAGNOSIS).dtypes == mart[DIAGNOSIS].dtypes


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_report_df = merge_exports_into_mart(spark, odd_dir, str(tmp_path))
    second_report_df = merge_exports_into_mart(spark, odd_dir, str(tmp_path))
    assert total(first_report_df, "rows_after") == total(
        second_report_df, "rows_before"
    )
    assert total(second_report_df, "inserted") == 0


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = rows_of(upsert_current_requisitions(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        upsert_current_requisitions(spark, odd_dir, str(tmp_path)), first_run_rows
    )
