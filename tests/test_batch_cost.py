"""Batch cost must scale with the batch size, not with the amount of data already stored."""

import re

import pytest

from docmart.feeds import DIAGNOSIS, EXPORT_FEED, REQUISITION
from docmart.operators import python_rows
from docmart.operators.merge import Duplicates
from docmart.plans import current_versions, maintenance
from docmart.plans import importer as importer_module
from docmart.plans.importer import ROW_KEYS, Importer
from docmart.sources.key_index import rows_near
from docmart.sources.store import Append
from docmart.sources.tables import load_stored_mart
from tests.support.odd_tables import write_tables
from tests.support.results import as_files, assert_same_rows
from tests.support.samples import export, requisition, stored_codes


def count_scanned_rows(df):
    """Return the number of rows decoded by the single scan in a DataFrame's plan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_small_merge_prunes_key_index_scan(spark, store, monkeypatch):
    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES)
    pruned_dfs = []
    importer.import_files(as_files(spark, export(requisition("1", "M1"))))
    filler_df = spark.range(10**6).selectExpr(
        "unhex(md5(string(id))) AS row_key", "-id AS row_id"
    )
    store.commit({ROW_KEYS: Append(filler_df, sorted_by="row_key")})
    store.compact()

    def prune_spy(*args):
        pruned_dfs.append(rows_near(*args))
        return pruned_dfs[-1]

    monkeypatch.setattr(importer_module, "rows_near", prune_spy)
    batch_df = as_files(spark, export(requisition("1", "M1", "M2")), first_id=2)
    outcomes_df = importer.import_files(batch_df)

    assert outcomes_df.head().by_table == {DIAGNOSIS: 1}
    assert stored_codes(importer.mart()) == [("1", "M1"), ("1", "M2")]
    assert pruned_dfs[0].count() == 4 and count_scanned_rows(pruned_dfs[0]) < 250_000


def test_large_merge_does_not_broadcast_parents_or_ids(
    spark, store, monkeypatch, written_plans
):
    monkeypatch.setattr(importer_module, "_MAX_BROADCAST_RECORDS", 4)
    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES)
    importer.import_files(as_files(spark, export(requisition("1", "M1"))))
    store.commit({}, forget=[ROW_KEYS])
    written_plans.clear()

    importer.import_files(
        as_files(spark, export(requisition("1", "M2", "M1")), first_id=2)
    )

    assert stored_codes(importer.mart()) == [("1", "M1"), ("1", "M2")]
    for join_key in ("parent_id", "file_id"):
        assert any(f"SortMergeJoin [{join_key}" in plan for plan in written_plans)
        assert not any(
            f"BroadcastHashJoin [{join_key}" in plan for plan in written_plans
        )


@pytest.mark.parametrize(("codes", "readers"), [(["M1"], 0), (["M1", "M2"], 1)])
def test_only_tables_with_new_rows_scan_redelivery(
    spark, store, written_plans, codes, readers
):
    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES)
    importer.import_files(as_files(spark, export(requisition("1", "M1"))))
    written_plans.clear()

    importer.import_files(as_files(spark, export(requisition("1", *codes)), None))

    assert stored_codes(importer.mart()) == [("1", code) for code in codes]
    assert importer.outcomes().count() == 3
    assert (
        len(re.findall("FileScan.*records_[0-9]", "\n".join(written_plans))) == readers
    )


@pytest.mark.parametrize("contents", [[], [None, ""]])
def test_batch_without_records_creates_all_tables(spark, store, contents):
    Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES).import_files(
        as_files(spark, *contents)
    )
    for table in EXPORT_FEED.tables:
        assert store.read(table.name).columns == [
            "row_id",
            "parent_id",
            *table.columns,
            "file_id",
        ]
    assert store.mart(EXPORT_FEED).links(EXPORT_FEED.tables).isEmpty()
    assert store.read(ROW_KEYS).isEmpty()


def test_key_pruning_shuffles_batch_only_if_leading_keys_have_duplicates(
    spark, cost_of
):
    def build_keys(key_expr):
        return spark.range(0, 1000, 1, 2).selectExpr(
            f"unhex(md5(string({key_expr}))) AS row_key"
        )

    def prune(batch_df):
        return rows_near(build_keys("id"), 4 * 1024 * 1024, batch_df, "row_key")

    assert cost_of(lambda: prune(build_keys("id"))).shuffled == 0
    assert (
        prune(build_keys("id")).count()
        == prune(build_keys("greatest(id, 900)")).count()
        == 1000
    )
    assert (
        prune(build_keys("greatest(id, 997)")).count()
        == prune(build_keys("id").limit(3)).count()
        == 3
    )
    assert prune(build_keys("id").limit(0)).isEmpty()


def test_first_merge_scans_loaded_rows_once(spark, store, tmp_path, cost_of):
    rows = [{"diag_id": i, "mate_id": 1, "snomedkode": f"M{i}"} for i in range(20_000)]
    write_tables(tmp_path, {"diagnoses": rows})
    maintenance.load_mart(store, load_stored_mart(spark, str(tmp_path)))
    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES)

    cost = cost_of(
        lambda: importer.import_files(as_files(spark, export(requisition("1"))))
    )

    # One scan of the rows builds their keys, and one scan of those keys matches the batch.
    assert cost.read // len(rows) == 2


@pytest.mark.parametrize(
    ("ids", "last_id"),
    [
        ([], 0),
        ([(-5, None), (None, None)], 0),
        ([(7, None), (7, None), (7, 3)], 7),
        ([(1, 40), (None, 90)], 90),
    ],
)
def test_first_merge_assigns_ids_above_max_loaded_id(
    spark, store, tmp_path, ids, last_id
):
    write_tables(
        tmp_path,
        {
            "diagnoses": [
                {"diag_id": row_id, "mate_id": parent_id} for row_id, parent_id in ids
            ]
        },
    )
    maintenance.load_mart(store, load_stored_mart(spark, str(tmp_path)))
    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES)

    importer.import_files(as_files(spark, export(requisition("1"))))

    links_df = importer.mart().links([EXPORT_FEED[REQUISITION], EXPORT_FEED[DIAGNOSIS]])
    assert_same_rows(links_df.drop("table_name"), [*ids, (last_id + 2, last_id + 1)])


def test_upsert_writes_only_batch_keys_until_increments_are_merged(
    spark, store, monkeypatch
):
    monkeypatch.setattr(current_versions, "_MAX_INCREMENTS", 2)

    def upsert(file_id, *numbers):
        document = export(
            *(requisition(number, person=f"p{file_id}") for number in numbers)
        )
        current_versions.upsert_files(
            store, as_files(spark, document, first_id=file_id)
        )
        return current_versions.current_requisitions(store).select(
            "rekvnr", "cprnr", "versions"
        )

    upsert(5, "a", "b", "c")
    assert_same_rows(upsert(9, "a"), [("a", "p9", 2), ("b", "p5", 1), ("c", "p5", 1)])
    assert store.read_last_write(current_versions.CURRENT_REQUISITIONS).count() == 1
    store.compact()
    assert current_versions.current_requisitions(store).count() == 3
    assert_same_rows(
        upsert(1, "a", "b"), [("a", "p9", 3), ("b", "p5", 2), ("c", "p5", 1)]
    )
    assert len(store.folders(current_versions.CURRENT_REQUISITIONS)) == 1


def test_large_files_are_parsed_in_smaller_chunks():
    large_file_bytes = 3 * 1024 * 1024
    chunks = list(python_rows._iter_chunks([large_file_bytes] * 4 + [10] * 130))
    assert chunks == [(0, 2), (2, 4), (4, 132), (132, 134)]
