"""Select one row per key using aggregation.

Unlike a ranking window, an aggregation reduces each key within every task before the shuffle, so
heavily skewed keys cost no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), plus any ``aggregates``."""
    return _select_row_per_key(F.min, df, keys, order_by, aggregates)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus any ``aggregates``."""
    return _select_row_per_key(F.max, df, keys, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_columns = [
        column for column in df.columns if column not in {*keys, *order_by}
    ]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row"), *aggregates
    )
    return aggregated_df.selectExpr(
        *keys, "_row.*", *aggregated_df.columns[len(keys) + 1 :]
    )
