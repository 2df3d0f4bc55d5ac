"""Tests for permanent views over a store, queried from other Spark sessions."""

from datetime import date

from docmart.feeds import DIAGNOSIS, EXPORT_FEED
from docmart.plans.importer import Importer
from docmart.plans.publishing import publish_permanent_views
from docmart.sources.store import Append, Store
from tests.support.results import as_files, assert_same_rows
from tests.support.samples import export, requisition


def test_views_include_later_commits_and_exclude_uncommitted_data(spark, tmp_path):
    def query_codes():
        return spark.newSession().sql(
            "SELECT snomedkode, rekv_nr, modtdato FROM lab.vw_Snomed"
        )

    store = Store(spark, f"{tmp_path}/lab's store")
    publish_permanent_views(store, EXPORT_FEED, "lab")
    assert query_codes().isEmpty()

    for number in (1, 2):
        files_df = as_files(
            spark, export(requisition(number, f"M{number}")), first_id=number
        )
        Importer(store, EXPORT_FEED).import_files(files_df)
    store.compact()
    store.write_table(DIAGNOSIS, "never-committed", Append(store.read(DIAGNOSIS)))

    assert_same_rows(
        query_codes(), [("M1", "1", "01-02-2024"), ("M2", "2", "01-02-2024")]
    )
    received_dates_df = (
        spark.newSession().table("lab.vw_DSETREKV").select("modtdato_date")
    )
    assert_same_rows(received_dates_df, [(date(2024, 2, 1),)] * 2)
