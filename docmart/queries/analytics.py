"""Analytical queries on the examinations in the mart."""

from pyspark.sql import DataFrame, SparkSession

from docmart.learning.finding_codes import suggest_codes
from docmart.reports import clinical
from docmart.sources.store import Store
from docmart.sources.tables import load_stored_mart


def turnaround_by_lab_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround time in days from receipt to result, per laboratory and month."""
    return clinical.compute_turnaround(load_stored_mart(spark, data_dir))


def monthly_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent codes per axis and month."""
    return clinical.rank_top_codes(load_stored_mart(spark, data_dir))


def first_diagnosis_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients diagnosed with each finding for the first time, per month."""
    return clinical.count_first_findings(load_stored_mart(spark, data_dir))


def site_morphology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of a finding and the preceding body site code on the same specimen."""
    return clinical.count_site_finding_pairs(load_stored_mart(spark, data_dir))


def lab_production_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the blocks, slides, stains and analyses reported by each laboratory."""
    return clinical.compute_production_totals(load_stored_mart(spark, data_dir))


def screening_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each screened patient's next examination and the follow-up interval in days."""
    return clinical.find_follow_ups(load_stored_mart(spark, data_dir))


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into families using the mother references on their requisitions."""
    return clinical.group_families(load_stored_mart(spark, data_dir))


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each code, per laboratory and overall."""
    return clinical.estimate_persons_per_code(load_stored_mart(spark, data_dir))


def learn_code_from_conclusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on conclusion text and predict a finding code for each specimen."""
    return suggest_codes(load_stored_mart(spark, data_dir), Store(spark, out_dir))
