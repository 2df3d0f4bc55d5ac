"""Helpers to read inputs as plain Python values and compare results, ignoring row order."""

from collections import Counter
from functools import cache

import duckdb
import pyarrow.parquet as pq

from docmart.sources.tables import SCHEMAS


@cache
def table_rows(data_dir, name):
    """Return the rows of an input table as dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def rows_of(result):
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result, expected_rows):
    """Assert that ``result`` matches ``expected_rows``, counting duplicates and ignoring order."""
    actual = Counter(map(_round_floats, rows_of(result)))
    expected = Counter(map(_round_floats, expected_rows))
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} lacking rows, such as {sorted(missing, key=repr)[:3]}"
    )


def as_files(spark, *contents, first_id=1):
    """Build an importer input DataFrame with one row per document."""
    rows = [
        (i, f"file{i}.xml", text) for i, text in enumerate(contents, start=first_id)
    ]
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, content string"
    )


def _round_floats(row):
    return tuple(
        round(value, 6) if isinstance(value, float) else value for value in row
    )
