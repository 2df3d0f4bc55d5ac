"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, and a lookup table just aggregated by the same keys would skip its shuffle. A
    null-safe join hashes different expressions than the plain keys, which forces that shuffle and
    lets the rows of a hot key be spread across many tasks.
    """
    aliases = {key: f"_looked_up_{key}" for key in join_keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def shuffled(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the next join is broadcast.

    Spark estimates size from compressed files and ignores ``explode``, so the hash table for a
    "small" side can be a hundred times the estimate. A sort-merge join can spill to disk.
    """
    return df.hint("merge")


def filter_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``history_df`` whose join keys occur in ``batch_df``.

    A batch under Spark's broadcast threshold is broadcast, which avoids shuffling the history
    for a few new rows. A larger batch uses a regular shuffle join.
    """
    return join_lookup(
        history_df, batch_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def anti_join_history(
    batch_df: DataFrame, history_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose join keys are not in a large ``history_df``."""
    return join_lookup(
        batch_df,
        filter_by_batch_keys(
            history_df.select(*join_keys), batch_df, join_keys
        ).distinct(),
        join_keys,
        "left_anti",
    )
