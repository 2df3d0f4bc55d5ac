"""Report on the importer's insert or skip decision for each delivered slide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.feeds import SLIDE, SLIDE_FEED, SLIDE_SCAN
from docmart.operators.shred import build_unpack_exprs


def summarize_slide_decisions(decisions: DataFrame) -> DataFrame:
    """Return the matched key, retained row and new scan count for each slide in ``decisions``.

    The importer matches on ID first, so ``lab_serial`` is the matched key if and only if the
    retained slide has a different ID.
    """
    slides = decisions.filter(F.col("table_name") == SLIDE).selectExpr(
        "* EXCEPT (texts)", *build_unpack_exprs(SLIDE_FEED[SLIDE])
    )
    inserted_slides = slides.filter("inserted").selectExpr(
        "row_id",
        "id AS kept_id",
        "file_id AS kept_file_id",
        "record_no AS kept_slide_no",
    )
    inserted_scans = decisions.filter(F.col("table_name") == SLIDE_SCAN).filter(
        "inserted"
    )
    scan_counts = inserted_scans.groupBy(
        "file_id", F.expr("parent_position AS position")
    ).count()
    with_scan_counts = slides.join(scan_counts, ["file_id", "position"], "left")
    return with_scan_counts.join(inserted_slides, "row_id", "left").selectExpr(
        "file_id",
        "record_no AS slide_no",
        "id AS slide_id",
        "lab",
        "serial",
        "if(inserted, 'inserted', 'skipped') AS action",
        "if(inserted, NULL, if(id = kept_id, 'id', 'lab_serial')) AS matched_key",
        "kept_file_id",
        "kept_slide_no",
        "coalesce(count, 0) AS scans_added",
    )
