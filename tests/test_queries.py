"""Check every query against an independent reference, on both typical and edge-case data."""

import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from docmart import queries
from docmart.queries import sql
from tests.support import (
    export_model,
    item_model,
    schema_model,
    schema_set_model,
    slide_model,
)
from tests.support.results import assert_same_rows, rows_of, run_sql, table_rows

QUERIES = queries.get_queries()
STATEMENTS = sql.load_statements()
MODELS = {
    name: getattr(model, name)
    for model in (export_model, item_model, schema_model, schema_set_model, slide_model)
    for name in QUERIES
    if hasattr(model, name) and name != "shred_diagnoses_with_keys"
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since one query on small tables leaves cores idle."""
    cases = [item for item in request.session.items if "results" in item.fixturenames]
    query_names = dict.fromkeys(case.callspec.params["name"] for case in cases)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_reference(results, data_dir, name):
    result = results[name].result()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert_same_rows(result, rows_of(expected))


@pytest.mark.parametrize("name", sorted(MODELS))
def test_query_matches_python_reference(results, data_dir, name):
    assert_same_rows(results[name].result(), MODELS[name](data_dir))


def test_content_keys_map_one_to_one_to_identities(spark, data_dir):
    result = sorted(rows_of(QUERIES["shred_diagnoses_with_keys"](spark, data_dir)))
    expected = sorted(export_model.shred_diagnoses_with_keys(data_dir))
    assert [row[:2] + row[5:] for row in result] == [
        row[:2] + row[5:] for row in expected
    ]
    pairs = {
        pair
        for row, ref_row in zip(result, expected)
        for pair in zip(row[2:5], ref_row[2:5])
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({identity for _, identity in pairs})
    )


def test_previews_mask_cpr_numbers_and_truncate_long_strings(spark, data_dir):
    def render(column, value):
        if not isinstance(value, str):
            return "NULL" if value is None else str(value)
        if column.startswith("cprnr"):
            return (
                "'"
                + (value[-2:] if len(value) > 2 else "").rjust(len(value), "*")
                + "'"
            )
        return "'" + (value[:64] + "…" * (len(value) > 64)).replace("'", "''") + "'"

    expected = []
    for table, source in (
        ("DSETREKV", "requisitions"),
        ("DSETREKVMATEDIAG", "diagnoses"),
    ):
        for (_, row_id), *cells in (
            row.items() for row in table_rows(data_dir, source)
        ):
            expected.append(
                (table, row_id, "; ".join(f"{c}={render(c, v)}" for c, v in cells))
            )
    assert_same_rows(QUERIES["audit_param_previews"](spark, data_dir), expected)


def test_secrets_are_redacted(spark, data_dir):
    def redact(line):
        line = re.sub(
            r'(?ai)((?:^|(?<= ))--connection[= ])("[^"]*"|[^ ]+)', r"\1***", line
        )
        password_re = (
            r"""(?ai)((?<![a-z0-9])(?:password|pwd) *= *)('[^']*'|"[^"]*"|[^;"\r\n]*)"""
        )
        return re.sub(
            password_re, lambda match: match[1] + "***" * bool(match[2]), line
        )

    lines = {row["line_id"]: row["line"] for row in table_rows(data_dir, "log_lines")}
    redacted = {line_id: line and redact(line) for line_id, line in lines.items()}
    expected = [
        (line_id, text, text != lines[line_id]) for line_id, text in redacted.items()
    ]
    assert_same_rows(QUERIES["redact_log_secrets"](spark, data_dir), expected)


def test_approx_patient_counts_are_close_to_exact_counts(spark, data_dir):
    exact_counts_sql = sql.expand_includes("""-- with: date_texts, examinations, codes
        SELECT code, grouping(inst) = 1, inst, count(*), count(DISTINCT person)
        FROM codes JOIN examinations USING (rekv_id) WHERE person IS NOT NULL
        GROUP BY GROUPING SETS ((code, inst), (code))""")
    expected = {row[:4]: row[4] for row in rows_of(run_sql(data_dir, exact_counts_sql))}
    result = rows_of(QUERIES["approx_patients_per_code"](spark, data_dir))
    assert len(result) == len(expected)
    assert {row[:4]: row[4] for row in result} == pytest.approx(
        expected, rel=0.04, abs=1
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations = defaultdict(list)
    for record in run_sql(data_dir, STATEMENTS["audit_read_records"]).to_pylist():
        table = record["table_name"]
        duration = record["duration_ms"]
        if record["event"] == "insert" and None not in (table, duration):
            durations[table].append(duration)
    result = rows_of(QUERIES["approx_duration_percentiles"](spark, data_dir))
    assert {row[:2] for row in result} == {
        (name, len(ms)) for name, ms in durations.items()
    }
    for table, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted(durations[table])[min_rank - 1 : max_rank]


def test_predicted_durations_match_least_squares_fit(spark, data_dir):
    timed_events_sql = sql.expand_includes("""-- with: logged_events
        FROM logged_events WHERE event_type = 'file-success' AND duration_ms IS NOT NULL
        ORDER BY line_id""")
    events = run_sql(data_dir, timed_events_sql).to_pylist()

    def count_rows(table, event):
        return sum(
            e["value"] or 0
            for e in event["by_table"] or []
            if e["key"].upper() == table
        )

    tables = list(export_model.LEAVES)[1:]
    features = np.array(
        [[1, *(count_rows(table, event) for table in tables)] for event in events]
    )
    features = features.reshape(len(events), 1 + len(tables))
    durations = np.array([event["duration_ms"] for event in events])
    fitted = features @ np.linalg.lstsq(features, durations, rcond=None)[0]

    result = sorted(rows_of(QUERIES["learn_import_duration"](spark, data_dir)))
    assert [r[:3] for r in result] == [
        (e["line_id"], e["file_name"], e["duration_ms"]) for e in events
    ]
    assert [row[3] for row in result] == pytest.approx(fitted, rel=1e-9, abs=1e-7)
    assert [row[4] for row in result] == pytest.approx(
        durations / np.maximum(fitted, 1)
    )
