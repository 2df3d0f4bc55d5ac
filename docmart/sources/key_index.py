"""Data skipping for lookups in a table sorted by a random key, such as a content hash."""

from pyspark.sql import DataFrame

# Parquet stores min/max statistics for each page and uses them to skip pages.
_PAGE_BYTES = 512 * 1024
_MAX_PROBES = 4096


def rows_near(
    table: DataFrame, table_bytes: int, batch: DataFrame, key: str
) -> DataFrame:
    """Prune a sorted ``table`` to a superset of the rows whose binary ``key`` occurs in ``batch``.

    A small batch reads one page per key, regardless of table size. If the batch has more keys than
    the table has pages, or too many for one predicate, the whole table is returned for the join.
    """
    max_keys = min(table_bytes // _PAGE_BYTES, _MAX_PROBES)
    if not max_keys:
        return table
    keys = _distinct_keys(batch.select(key), max_keys + 1)
    if len(keys) > max_keys:
        return table
    return table.filter(_binary_search_predicate(key, sorted(keys)))


def _distinct_keys(keys: DataFrame, threshold: int) -> set[str]:
    """Collect all distinct keys as hex strings, or at least ``threshold`` of them.

    The first rows are usually sufficient, which avoids a full ``distinct``.
    """
    sample_rows = keys.take(2 * threshold)
    sample_keys = {row[0].hex() for row in sample_rows}
    if len(sample_keys) >= threshold or len(sample_rows) < 2 * threshold:
        return sample_keys
    return {row[0].hex() for row in keys.distinct().take(threshold)}


def _binary_search_predicate(column: str, keys: list[str]) -> str:
    """Build a SQL predicate that matches the sorted ``keys`` by binary search.

    With an IN list, Parquet would prune only by the list's minimum and maximum.
    """
    if len(keys) < 2:
        return f"{column} = X'{keys[0]}'" if keys else "false"
    middle = len(keys) // 2
    low = _binary_search_predicate(column, keys[:middle])
    high = _binary_search_predicate(column, keys[middle:])
    return f"({column} < X'{keys[middle]}' AND {low} OR {column} >= X'{keys[middle]}' AND {high})"
