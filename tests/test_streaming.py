"""Streaming results must not depend on batch boundaries, arrival order, restarts or replays."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docmart.queries import sql, streams
from docmart.streaming import batches
from tests.support import export_model
from tests.support.results import assert_same_rows, rows_of, run_sql


def uncommit_last_batch(store_root):
    """Delete the last checkpoint commit to simulate a crash just before Spark commits a batch."""
    last_commit = max(
        Path(store_root).glob("_streams/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_statistics", "log_lines"),
        ("stream_changed_files", "folder_listings"),
        ("stream_distinct_requisitions", "export_files"),
    ],
)
def test_out_of_order_input_with_restart_and_replay(
    spark, odd_dir, tmp_path, name, table
):
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()
    shutil.copy(f"{odd_dir}/requisitions.parquet", tmp_path)
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))

    for part in range(2):
        pq.write_table(
            rows.take(shuffled_indices[part::2]), source_dir / f"{part}.parquet"
        )
        result_df = getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "out"))
        uncommit_last_batch(tmp_path / "out")

    if name in sql.load_statements():
        assert_same_rows(
            result_df, rows_of(run_sql(odd_dir, sql.load_statements()[name]))
        )
    else:
        assert_same_rows(result_df, getattr(export_model, name)(odd_dir))


def test_aggregate_table_increments_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "_MAX_INCREMENTS", 2)
    table = batches.AggregateTable(
        "totals", "key bigint, total bigint", {"total": "sum"}
    )
    for _ in range(4):
        store.commit(
            table.upsert(
                store, spark.range(4).selectExpr("id % 2 AS key", "id AS total")
            )
        )
    assert len(store.folders("totals")) == 2
    assert_same_rows(table.read(store), [(0, 8), (1, 16)])
