"""Tests for table store commits and the scratch folders used for intermediate results."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from docmart.feeds import DATASET, EXPORT_FEED
from docmart.scratch import Scratch, new_scratch_path
from docmart.sources.files import Folder
from docmart.sources.store import Append, ConcurrentCommit, Replace, Store
from tests.support.odd_tables import TEXTS
from tests.support.results import assert_same_rows, rows_of


def test_changes_and_notes_are_committed_atomically(spark, store):
    store.commit(
        {"a": Append(spark.range(2)), "b": Append(spark.range(2))}, {"batch": 1}
    )
    earlier = Store(spark, store.root)
    store.commit(
        {"a": Append(spark.range(1)), "b": Replace(spark.range(1))}, {"batch": 2}
    )

    later = Store(spark, store.root)
    assert (later.read("a").count(), later.read("b").count(), later.notes) == (
        3,
        1,
        {"batch": 2},
    )
    assert (earlier.read("a").count(), earlier.read("b").count()) == (2, 2)


def test_concurrent_commit_is_rejected(spark, store):
    concurrent_writer = Store(spark, store.root)
    store.commit({"a": Append(spark.range(2))})
    with pytest.raises(ConcurrentCommit):
        concurrent_writer.commit({"a": Append(spark.range(5))})
    assert Store(spark, store.root).read("a").count() == 2


def test_compact_preserves_rows_and_truncate_preserves_schema(spark, store):
    for _ in range(2):
        store.commit({"a": Append(spark.range(2), "json")})
    store.compact()
    assert (len(store.folders("a")), store.read("a").count()) == (1, 4)
    store.truncate("a")
    truncated_df = Store(spark, store.root).read("a")
    assert (truncated_df.dtypes, truncated_df.count()) == ([("id", "bigint")], 0)


def test_incremental_compaction_skips_large_old_folder(spark, store):
    for num_rows in (100_000, 2, 2, 2):
        store.commit({"a": Append(spark.range(num_rows))})
    oldest_folder = store.folders("a")[0]
    store.compact(max_folders=4)
    assert store.version == 4
    store.compact(max_folders=3)
    reopened = Store(spark, store.root)
    assert (reopened.folders("a")[:-1], reopened.read("a").count()) == (
        [oldest_folder],
        100_006,
    )


def test_purge_removes_only_superseded_folders_from_current_run(spark, tmp_path):
    earlier = Store(spark, str(tmp_path))
    earlier.commit({"a": Append(spark.range(1))})
    (tmp_path / "a" / "notes").mkdir()
    store = Store(spark, str(tmp_path))
    for num_rows in (2, 3):
        store.commit({"a": Replace(spark.range(num_rows))})
    assert len(store.superseded_folders()) == 2

    assert store.purge() == store.superseded_folders() == earlier.folders("a")
    assert (len(list((tmp_path / "a").iterdir())), store.read("a").count()) == (3, 3)


def test_folder_listing_is_paginated_and_optionally_recursive(spark, tmp_path):
    (tmp_path / "sub" / "deep").mkdir(parents=True)
    (tmp_path / "sub" / "deep" / "x").write_text("abc")
    (tmp_path / "dangling").symlink_to(tmp_path / "gone")
    for number in range(10_500):
        (tmp_path / f"_{number}").touch()
    for recursive, expected in ((False, (10_500, 0)), (True, (10_501, 3))):
        with Scratch(spark) as scratch:
            listing_df = Folder(spark, str(tmp_path), recursive).list_files(scratch)
            assert (
                listing_df.selectExpr("count(modified_at)", "sum(size_bytes)").head()
                == expected
            )


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_formats_round_trip(spark, store, file_format):
    texts = [text for text in TEXTS if text] + [
        '"',
        "\r",
        "\\",
        "\N{BYTE ORDER MARK}x",
        "a\0b",
    ]
    df = spark.createDataFrame(enumerate(texts), "id bigint, text string")
    store.commit({"a": Replace(df, file_format)})
    assert_same_rows(store.read("a"), rows_of(df))


def test_json_preserves_microsecond_precision(spark, store):
    timestamp = datetime(2024, 11, 3, 9, 30, 0, 123456, UTC)
    store.commit(
        {"a": Replace(spark.createDataFrame([(timestamp,)], "at timestamp"), "json")}
    )
    assert_same_rows(store.read("a"), [(timestamp,)])


def test_scratch_uses_shared_root_and_cleans_up_only_its_own_folder(spark):
    sibling_dir = Path(new_scratch_path(spark, "neighbour").removeprefix("file:"))
    sibling_dir.mkdir(parents=True)
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(sibling_dir.parent)
    assert not scratch_file.exists() and sibling_dir.exists()


def test_folder_write_rejects_path_traversal(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "inside"))
    traversal_df = spark.createDataFrame(
        [(f"{folder.location}/../out.xml", "<a/>")], ["path", "content"]
    )
    with pytest.raises(Exception, match="is not in"):
        folder.write(traversal_df, "path")
    assert not (tmp_path / "out.xml").exists()


def test_version_diff_returns_rows_from_unshared_folders(spark, store):
    def make_dataset_df(*ids):
        return spark.createDataFrame(
            [(row_id, None) for row_id in ids], EXPORT_FEED[DATASET].schema
        )

    def diff_row_ids(left, right):
        return (
            left.mart_beyond(EXPORT_FEED, right)
            .links(EXPORT_FEED.tables)
            .select("row_id")
        )

    store.commit({DATASET: Append(make_dataset_df(1))})
    earlier = Store(spark, store.root)
    store.commit({DATASET: Append(make_dataset_df(1, 1, None))})
    assert_same_rows(diff_row_ids(store, earlier), [(1,), (1,), (None,)])
    assert_same_rows(diff_row_ids(earlier, store), [])

    store.commit({DATASET: Replace(make_dataset_df(2))})
    assert_same_rows(diff_row_ids(store, earlier), [(2,)])
    assert_same_rows(diff_row_ids(earlier, store), [(1,)])
