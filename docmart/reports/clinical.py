"""Reports on stored examinations: turnaround, codes, production, screening and families."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.feeds import (
    DIAGNOSIS,
    LAB_MEASURES,
    MATERIAL_COUNTS,
    REQUISITION,
    REQUISITION_COUNTS,
)
from docmart.functions.arrays import nested_literal
from docmart.functions.dates import parse_day
from docmart.functions.text import (
    normalize_code,
    parse_digits,
    is_blank,
    trim_to_null,
    person_of,
    sequence_position,
)
from docmart.mart import Mart
from docmart.operators.frames import union_all
from docmart.operators.graphs import connected_components
from docmart.operators.lookups import join_lookup
from docmart.operators.ordered import add_previous_non_null
from docmart.operators.picking import get_last_per_key

# 2^13 HyperLogLog registers give a standard error of about 1.1%; small counts are nearly exact.
_SKETCH_BITS = 13


def compute_turnaround(mart: Mart) -> DataFrame:
    """Compute turnaround in days from receipt to answer, per laboratory and month.

    Uses the latest version of each requisition. Exact quantiles are computed from a histogram,
    whose size is bounded by the date range rather than by the number of requisitions.
    """
    versions = _get_examinations(mart).filter(~is_blank("inst") & ~is_blank("rekvnr"))
    with_dates = versions.select(
        "inst",
        "rekvnr",
        "row_id",
        "received_on",
        parse_day("svardato").alias("answered_on"),
    )
    latest = get_last_per_key(with_dates, ["inst", "rekvnr"], ["row_id"]).filter(
        "received_on IS NOT NULL"
    )
    histogram = latest.groupBy(
        "inst",
        F.expr("trunc(received_on, 'month') AS received_month"),
        F.expr(
            "if(answered_on >= received_on, datediff(answered_on, received_on), NULL) AS days"
        ),
    ).count()
    month_window = Window.partitionBy("inst", "received_month")
    answered_count = F.expr("sum(if(days IS NULL, 0, count))")
    cumulative = histogram.withColumns(
        {
            "reached": answered_count.over(month_window.orderBy("days")),
            "all_answered": answered_count.over(month_window),
        }
    )
    return cumulative.groupBy("inst", "received_month").agg(
        F.expr("sum(count) AS received"),
        F.expr("max(all_answered) AS answered"),
        F.expr("try_divide(sum(days * count), max(all_answered)) AS mean_days"),
        F.expr("min(days) FILTER (WHERE reached * 2 >= all_answered) AS median_days"),
        F.expr("min(days) FILTER (WHERE reached * 10 >= all_answered * 9) AS p90_days"),
    )


def rank_top_codes(mart: Mart, top_n: int = 10) -> DataFrame:
    """Return the top codes by requisition count, per receipt month and axis (first character)."""
    requisitions = (
        _get_examinations(mart)
        .filter("received_on IS NOT NULL")
        .selectExpr(
            "row_id",
            "row_id AS rekv_id",
            "trunc(received_on, 'month') AS received_month",
        )
    )
    counts = (
        _get_coded_diagnoses(mart, requisitions)
        .groupBy("received_month", "code")
        .agg(F.expr("count(DISTINCT rekv_id) AS requisition_count"))
    )
    # Filtering on the rank lets Spark keep only the top rows of each task before the shuffle.
    ranked = counts.selectExpr(
        "received_month",
        "left(code, 1) AS axis",
        """row_number() OVER (PARTITION BY received_month, left(code, 1)
                              ORDER BY requisition_count DESC, code) AS code_rank""",
        "code",
        "requisition_count",
    )
    return ranked.filter(F.col("code_rank") <= top_n)


def count_first_findings(mart: Mart) -> DataFrame:
    """Count newly diagnosed persons per finding and month, with a running total."""
    visits = _get_dated_visits(mart).select("row_id", "person", "received_on")
    first_findings = (
        _get_coded_diagnoses(mart, visits)
        .filter("startswith(code, 'M')")
        .groupBy("code", "person")
        .agg(F.expr("trunc(min(received_on), 'month') AS first_month"))
    )
    monthly = first_findings.groupBy("code", "first_month").agg(
        F.expr("count(*) AS new_persons")
    )
    return monthly.selectExpr(
        "*",
        "sum(new_persons) OVER (PARTITION BY code ORDER BY first_month) AS persons_so_far",
    )


def count_site_finding_pairs(mart: Mart) -> DataFrame:
    """Count how often each finding (M) follows each body site (T) in a specimen's codes."""
    codes = (
        mart[DIAGNOSIS]
        .select(
            "parent_id",
            sequence_position("sekvensnr"),
            "row_id",
            normalize_code("snomedkode"),
        )
        .toDF("mate_id", "place", "row_id", "code")
        .filter("left(code, 1) IN ('T', 'M')")
    )
    site_code = F.expr("if(startswith(code, 'T'), code, NULL)")
    return (
        add_previous_non_null(
            codes, ["mate_id"], ["place", "row_id"], site_code, "site"
        )
        .filter("startswith(code, 'M')")
        .groupBy(
            F.expr("coalesce(site, '') AS site_code"), F.expr("code AS finding_code")
        )
        .agg(
            F.expr("count(*) AS findings"),
            F.expr("count(DISTINCT mate_id) AS specimens"),
        )
    )


def compute_production_totals(mart: Mart) -> DataFrame:
    """Sum reported production per laboratory and measure, and count the unparseable values."""
    unpivoted = union_all(
        mart[name].selectExpr(
            "inst",
            f"'{name}' AS table_name",
            f"posexplode(array({', '.join(LAB_MEASURES)})) AS (slot, text)",
        )
        for name in (REQUISITION_COUNTS, MATERIAL_COUNTS)
    )
    # The strings have low cardinality, so aggregate before parsing them as numbers.
    value_counts = (
        unpivoted.filter("text <> ''")
        .groupBy("inst", "table_name", "slot", "text")
        .count()
    )
    parsed = (
        value_counts.withColumn("text", trim_to_null("text"))
        .filter("text IS NOT NULL")
        .withColumns(
            {
                "measure": F.get(nested_literal(LAB_MEASURES, "array<string>"), "slot"),
                "amount": parse_digits(F.col("text"), 9),
            }
        )
    )
    return parsed.groupBy("inst", "table_name", "measure").agg(
        F.expr("coalesce(sum(amount * count), 0) AS total"),
        F.expr("sum(if(amount IS NULL, 0, count)) AS counted_rows"),
        F.expr("sum(if(amount IS NULL, count, 0)) AS other_rows"),
    )


def find_follow_ups(mart: Mart) -> DataFrame:
    """For each screening, find the same person's next examination on a later day.

    Visits are first deduplicated by person and day, so even the window partition for the
    placeholder person has at most one row per calendar day.
    """
    visits = _get_dated_visits(mart)
    daily_visits = visits.groupBy("person", "received_on").agg(
        F.min("row_id").alias("row_id")
    )
    next_visits = daily_visits.selectExpr(
        "person",
        "received_on",
        "lead(struct(row_id, received_on)) OVER (PARTITION BY person ORDER BY received_on) AS next",
    )
    screenings = visits.filter(~is_blank("folkeund"))
    return join_lookup(screenings, next_visits, ["person", "received_on"]).selectExpr(
        "row_id AS rekv_id",
        "received_on AS screened_on",
        "next.row_id AS next_rekv_id",
        "datediff(next.received_on, received_on) AS days_until",
    )


def group_families(mart: Mart) -> DataFrame:
    """Return the family ID and family size of each person connected by mother-child links."""
    edges = mart[REQUISITION].select(person_of("cprnr"), person_of("cprnrmor"))
    members = connected_components(edges).toDF("person", "family_id")
    sizes = members.groupBy("family_id").agg(F.expr("count(*) AS family_size"))
    return join_lookup(members, sizes, ["family_id"])


def estimate_persons_per_code(mart: Mart) -> DataFrame:
    """Estimate distinct persons per code, both by laboratory and across all laboratories.

    The overall estimate merges the per-laboratory HLL sketches, so diagnoses are scanned once.
    """
    patients = (
        _get_examinations(mart)
        .filter("person IS NOT NULL")
        .select("row_id", "inst", "person")
    )
    per_lab = (
        _get_coded_diagnoses(mart, patients.withColumnRenamed("inst", "lab"))
        .groupBy("code", "lab")
        .agg(
            F.expr("count(*) AS diagnoses"),
            F.hll_sketch_agg("person", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        per_lab.selectExpr(
            "*", "stack(2, false, lab, true, string(NULL)) AS (all_labs, inst)"
        )
        .groupBy("code", "all_labs", "inst")
        .agg(
            F.expr("sum(diagnoses) AS diagnosis_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS persons"),
        )
    )


def _get_examinations(mart: Mart) -> DataFrame:
    derived_columns = {
        "person": person_of("cprnr"),
        "received_on": parse_day("modtdato"),
    }
    return mart[REQUISITION].withColumns(derived_columns)


def _get_dated_visits(mart: Mart) -> DataFrame:
    return _get_examinations(mart).filter(
        "person IS NOT NULL AND received_on IS NOT NULL"
    )


def _get_coded_diagnoses(mart: Mart, requisitions: DataFrame) -> DataFrame:
    """Return diagnoses with a non-null ``code``, joined to their row in ``requisitions``."""
    diagnoses = mart.inherit(DIAGNOSIS, REQUISITION, requisitions, how="inner")
    return diagnoses.withColumn("code", normalize_code("snomedkode")).filter(
        "code IS NOT NULL"
    )
