"""Standard views and extracts of the mart."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.feeds import DATASET, DIAGNOSIS, EXPORT_FEED, MATERIAL, REQUISITION
from docmart.functions.rendering import csv_cell
from docmart.operators.frames import create_literal_df, count_rows_by_name
from docmart.plans.importer import Importer
from docmart.plans.publishing import publish_permanent_views
from docmart.reports import extracts, views
from docmart.sources.store import Replace, Store
from docmart.sources.tables import read_exports, load_stored_mart, with_input_ids


def code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis code with its person, its requisition's identifiers and its display dates."""
    return with_input_ids(
        views.build_code_view(load_stored_mart(spark, data_dir)), DIAGNOSIS
    )


def requisition_dates_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requisitions with a parsed date and a validity flag for each date string."""
    return with_input_ids(
        views.with_parsed_dates(load_stored_mart(spark, data_dir), REQUISITION),
        REQUISITION,
    )


def date_normalization_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requisitions with an unparseable date string."""
    return with_input_ids(
        views.find_invalid_dates(load_stored_mart(spark, data_dir), REQUISITION),
        REQUISITION,
    )


def requisition_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requisition with a row count for each direct child table."""
    requisitions = views.with_child_counts(
        load_stored_mart(spark, data_dir), REQUISITION
    )
    return with_input_ids(requisitions, REQUISITION)


def material_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen with a row count for each of its five child tables."""
    return with_input_ids(
        views.with_child_counts(load_stored_mart(spark, data_dir), MATERIAL), MATERIAL
    )


def publish_mart_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the standard views by name and return the row count of each."""
    view_names = views.publish_views(load_stored_mart(spark, data_dir))
    return count_rows_by_name(
        "view_name", row_count={name: spark.table(name) for name in view_names}
    )


def serve_lasting_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    published_at: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish permanent views and count their rows before and after a second import.

    Exports modified before ``published_at`` are imported before publishing, and the rest
    afterwards. Each set of counts is read from a new Spark session.
    """

    def count_rows_in_new_session() -> DataFrame:
        return views.count_view_rows(spark.newSession(), database, view_names)

    importer = Importer(Store(spark, out_dir), EXPORT_FEED)
    files = read_exports(spark, data_dir)
    database = database or f"docmart_{uuid.uuid4().hex}"
    importer.import_files(files.filter(F.col("modified_at") < published_at))
    view_names = publish_permanent_views(importer.store, EXPORT_FEED, database)
    counts_at_publish = dict(count_rows_in_new_session().drop("child_rows").collect())
    importer.import_files(files.filter(F.col("modified_at") >= published_at))
    view_counts = [
        row.asDict() | {"rows_at_publish": counts_at_publish[row.view_name]}
        for row in count_rows_in_new_session().collect()
    ]
    schema = "view_name string, rows_at_publish bigint, rows bigint, child_rows bigint"
    return create_literal_df(spark, view_counts, schema).withColumnRenamed(
        "rows", "rows_at_end"
    )


def validate_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a load by counting datasets, requisitions and requisitions with invalid dates."""
    mart = load_stored_mart(spark, data_dir)
    checks = {
        DATASET: mart[DATASET],
        REQUISITION: mart[REQUISITION],
        "DateNormalizationIssues": views.find_invalid_dates(mart, REQUISITION),
    }
    return count_rows_by_name("check_name", row_count=checks)


def assemble_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each specimen's report text fragments and return them with its codes."""
    return extracts.assemble_specimen_reports(load_stored_mart(spark, data_dir))


def audit_param_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build short previews of requisitions and diagnoses, masking personal ID numbers."""
    mart = load_stored_mart(spark, data_dir)
    requisitions = extracts.build_row_previews(
        mart, REQUISITION, parent_column="dset_id"
    )
    return requisitions.union(
        extracts.build_row_previews(mart, DIAGNOSIS, parent_column="mate_id")
    )


def masked_diagnosis_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export diagnoses to CSV with masked personal ID numbers and return the records read back."""
    store = Store(spark, out_dir)
    masked_diagnoses = extracts.mask_diagnoses(load_stored_mart(spark, data_dir))
    store.commit({"masked_diagnoses": Replace(masked_diagnoses, "csv")})
    csv_line = F.concat_ws(",", "diag_id", *map(csv_cell, masked_diagnoses.columns[1:]))
    return store.read("masked_diagnoses").select("diag_id", csv_line.alias("csv_line"))


def diagnosis_seed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format diagnoses as safely quoted SQL value lists for seeding another database."""
    return with_input_ids(
        extracts.build_seed_values(load_stored_mart(spark, data_dir), DIAGNOSIS),
        DIAGNOSIS,
    )
