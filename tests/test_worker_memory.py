"""Arrow batches sent to Python workers must stay within a few MB, regardless of partition size."""

import pytest
from pyspark.sql import functions as F

from docmart.feeds import EXPORT_FEED
from docmart.operators import python_rows
from docmart.operators.merge import Duplicates
from docmart.plans.importer import Importer
from docmart.sources.files import Folder
from tests.support.samples import export, requisition, stored_codes

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def large_batches_fail(spark, monkeypatch):
    """Reset the batch limit to Spark's default and fail any task that gets a batch over 5 MB."""
    row_bytes = python_rows._row_bytes
    original_limit = spark.conf.get(BATCH_SETTING, None)

    def checked_row_bytes(batch, *args):
        if batch.nbytes > 5_000_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return row_bytes(batch, *args)

    monkeypatch.setattr(python_rows, "_row_bytes", checked_row_bytes)
    spark.conf.unset(BATCH_SETTING)
    yield
    spark.conf.unset(BATCH_SETTING)
    if original_limit is not None:
        spark.conf.set(BATCH_SETTING, original_limit)


@pytest.fixture
def files(spark):
    """Return 12 MB of synthetic, space-padded export files in a single partition."""
    content = F.rpad(F.lit(export(requisition("1", "M1"))), 200_000, " ")
    files_df = spark.range(0, 60, 1, 1).selectExpr(
        "id AS file_id", "id || '.xml' AS file_name"
    )
    return files_df.withColumn("content", content)


def test_files_are_copied_in_small_batches(spark, files, tmp_path):
    inbox = Folder(spark, str(tmp_path))
    inbox.write(
        files.withColumn("path", F.concat(F.lit(f"{tmp_path}/"), "file_name")), "path"
    )
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [200_000] * 60


def test_resumed_import_parses_in_small_batches(store, files):
    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES)
    importer.import_unfinished(files)
    assert importer.outcomes().filter("status = 'imported'").count() == 60
    assert stored_codes(importer.mart()) == [("1", "M1")]


def test_configured_batch_limit_is_not_overridden(spark):
    spark.conf.set(BATCH_SETTING, "1000000")
    python_rows.limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SETTING) == "1000000"
