"""General-purpose helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docmart.functions.arrays import nested_literal


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression only once per row.

    The optimizer inlines a plain projection into every filter and lambda that references it, so it
    is re-evaluated per condition or per array element. Generator output is never inlined.
    """
    columns_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(c for c in df.columns if c not in columns), F.inline(F.array(columns_struct))
    )


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``aggregates`` during the write, avoiding an extra scan.

    Read the observation only after the write; otherwise it blocks indefinitely.
    """
    observation = Observation()
    metrics = (value.alias(name) for name, value in aggregates.items())
    return df.observe(observation, *metrics), observation


def sum_by_name(df: DataFrame, name_column: str, names: Iterable[str]) -> DataFrame:
    """Sum all other columns by ``name_column``, returning zeros for ``names`` that have no rows."""
    name_rows = [{name_column: name} for name in names]
    names_df = create_literal_df(df.sparkSession, name_rows, f"{name_column} string")
    value_columns = [column for column in df.columns if column != name_column]
    sum_exprs = [F.expr(f"coalesce(sum(bigint({c})), 0) AS {c}") for c in value_columns]
    return union_all([df, names_df]).groupBy(name_column).agg(*sum_exprs)


def count_rows_by_name(
    name_column: str, **dfs_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows of named DataFrames, returning one row per name and one column per keyword."""
    indicators_df = union_all(
        df.select(
            F.lit(name), *(F.lit(column == other) for other in dfs_by_column)
        ).toDF(name_column, *dfs_by_column)
        for column, dfs_by_name in dfs_by_column.items()
        for name, df in dfs_by_name.items()
    )
    names = dict.fromkeys(
        name for dfs_by_name in dfs_by_column.values() for name in dfs_by_name
    )
    return sum_by_name(indicators_df, name_column, names)


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Return larger scans unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, unique_column)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
