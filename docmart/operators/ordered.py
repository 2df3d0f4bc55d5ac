"""Order-dependent computations that avoid processing a large table or skewed group in one task.

A window sorts each group in a single task. These operators first use a bounded sample to find
boundaries that split oversized groups into slices. The window then runs per slice, and state from
preceding slices is carried forward as one summary row per slice. The result does not depend on
the choice of boundaries; sampling only balances the load.

``order_by`` names columns that sort ascending and uniquely identify the rows within a group. The
input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from docmart.functions.arrays import nested_literal, case_when
from docmart.functions.dates import JSON_TIMESTAMP_OPTIONS
from docmart.operators.frames import get_shuffle_partitions

# Tables with at most this many rows are processed as one slice, skipping boundary sampling.
_ROWS_WITHOUT_CUTS = 50_000
_MIN_SLICES = 32
_SAMPLES_PER_SLICE = 8
_IDS_PER_TASK = 2**33


class PrefixSumResult(NamedTuple):
    rows: DataFrame
    totals: dict[str, int]


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> PrefixSumResult:
    """Add one column per keyword with the sum of its integer expression over all preceding rows."""
    sum_exprs = [
        F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in values.items()
    ]
    row_count, *totals = df.agg(F.count("*"), *sum_exprs).head()
    if row_count > _ROWS_WITHOUT_CUTS:
        result_df = _add_prefix_sums_by_slice(df, order_by, values, sum_exprs)
    else:
        # The input is small, so avoid Spark's warning about a window partitioned by a constant.
        window = _preceding_rows_window([F.xxhash64(*order_by) % 1], order_by)
        prefix_sums = {
            name: F.sum(value).over(window) for name, value in values.items()
        }
        result_df = df.withColumns(
            {name: F.zeroifnull(expr) for name, expr in prefix_sums.items()}
        )
    return PrefixSumResult(result_df, dict(zip(values, totals)))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Number rows consecutively from 1 within each group, or globally if ``keys`` is empty."""
    if keys:
        counted_df = _prefix_scan(df, keys, order_by, F.lit(1), name, _SUM)
    else:
        counted_df = add_prefix_sums(df, order_by, **{name: F.lit(1)}).rows
    return counted_df.withColumn(name, F.coalesce(name, F.lit(0)) + 1)


def add_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows of the same group."""
    return _prefix_scan(df, keys, order_by, value, name, _LAST)


def concat_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], text: str
) -> DataFrame:
    """Concatenate the ``text`` column in order, returning one row per group.

    The final task for a skewed group receives only the pre-concatenated parts of its output value.
    """
    parts_df = concat_per_slice(df, keys, order_by, text)
    return parts_df.groupBy(*keys).agg(ordered_concat_agg(text, ["part_no"]))


def concat_per_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], text: str
) -> DataFrame:
    """Concatenate ``text`` into parts ordered by ``part_no``, one per group unless it is skewed."""
    boundaries = _SliceBoundaries(df, keys, order_by)
    if not boundaries.count:
        return df.groupBy(*keys).agg(
            F.lit(0).alias("part_no"), ordered_concat_agg(text, order_by)
        )
    sliced_df = boundaries.assign(df).withColumnRenamed("_slice", "part_no")
    return sliced_df.groupBy(*keys, "part_no").agg(ordered_concat_agg(text, order_by))


def ordered_concat_agg(text: str, order_by: Sequence[str]) -> Column:
    """Build an aggregate that concatenates ``text`` in order. Use only for groups of bounded size."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text)))[text], ""
    ).alias(text)


def _add_prefix_sums_by_slice(
    df: DataFrame,
    order_by: Sequence[str],
    values: dict[str, Column],
    sum_exprs: list[Column],
) -> DataFrame:
    boundaries = _SliceBoundaries(df, [], order_by)
    sliced_df = boundaries.assign(df)
    sums_by_slice = {
        row["_slice"]: row
        for row in sliced_df.groupBy("_slice").agg(*sum_exprs).collect()
    }
    slice_window = _preceding_rows_window(["_slice"], order_by)
    columns = {}
    for name, value in values.items():
        slice_totals = [
            sums_by_slice[i][name] if i in sums_by_slice else 0
            for i in range(boundaries.count + 1)
        ]
        *offsets, _ = accumulate(slice_totals, initial=0)
        offset = F.get(nested_literal(offsets, "array<bigint>"), "_slice")
        columns[name] = offset + F.coalesce(F.sum(value).over(slice_window), F.lit(0))
    return sliced_df.withColumns(columns).drop("_slice")


class _ScanAggregate(NamedTuple):
    """The window, per-slice and combine functions of an associative prefix scan aggregate."""

    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _ScanAggregate(
    over_window=F.sum,
    over_slice=lambda value, sort_key: F.sum(value),
    combine=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
)
_LAST = _ScanAggregate(
    over_window=lambda value: F.last(value, ignorenulls=True),
    over_slice=lambda value, sort_key: F.max_by(
        value, F.when(F.isnotnull(value), sort_key)
    ),
    combine=lambda earlier, later: F.coalesce(later, earlier),
)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    aggregate: _ScanAggregate,
) -> DataFrame:
    """Add the ``aggregate`` of ``value`` over preceding rows in each group; null for the first row."""
    boundaries = _SliceBoundaries(df, keys, order_by)
    if not boundaries.count:
        return df.withColumn(
            name,
            aggregate.over_window(value).over(_preceding_rows_window(keys, order_by)),
        )

    sliced_df = boundaries.assign(df)
    summaries_df = (
        sliced_df.filter(boundaries.borders_on_own_group())
        .groupBy(*keys, "_slice")
        .agg(aggregate.over_slice(value, F.struct(*order_by)).alias("_summary"))
    )
    carry = aggregate.over_window(F.col("_summary")).over(
        _preceding_rows_window(keys, ["_slice"])
    )
    carry_df = summaries_df.select(
        "_slice", F.struct(*keys).alias("_group"), carry.alias("_carry")
    )
    # Safe to broadcast: at most one group carries into each slice, and config bounds the slice count.
    broadcast_carry_df = F.broadcast(carry_df.filter("_carry IS NOT NULL"))
    group_carry = F.when(F.col("_group") == F.struct(*keys), F.col("_carry"))
    return (
        sliced_df.withColumn(
            name,
            aggregate.over_window(value).over(
                _preceding_rows_window([*keys, "_slice"], order_by)
            ),
        )
        .join(broadcast_carry_df, "_slice", "left")
        .select(*df.columns, aggregate.combine(group_carry, F.col(name)).alias(name))
    )


def _preceding_rows_window(
    keys: Sequence[Column | str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class _SliceBoundaries:
    """Sorted range boundaries that split each skewed group into roughly task-sized slices."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = keys
        self._columns = [*keys, *order_by]
        slice_start_sql = f"get(points, no - {_SAMPLES_PER_SLICE})"
        is_boundary_sql = " AND ".join(
            [
                f"no > 0 AND no % {_SAMPLES_PER_SLICE} = 0",
                *(f"{slice_start_sql}.`{key}` <=> point.`{key}`" for key in keys),
            ]
        )
        boundaries_df = self._sample(df).selectExpr(
            f"filter(points, (point, no) -> {is_boundary_sql}) AS cuts"
        )
        self.count, boundaries_json = boundaries_df.select(
            F.size("cuts"), F.to_json("cuts", JSON_TIMESTAMP_OPTIONS)
        ).head()
        boundaries = F.from_json(
            F.lit(boundaries_json),
            boundaries_df.schema["cuts"].dataType,
            JSON_TIMESTAMP_OPTIONS,
        )
        self._cuts = F.sort_array(boundaries)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            candidate = index + step
            is_reached = (candidate <= self.count) & self._is_reached(
                F.get(self._cuts, candidate - 1)
            )
            return F.when(is_reached, candidate).otherwise(index)

        steps = [2**power for power in reversed(range(self.count.bit_length()))]
        slice_index = F.aggregate(
            nested_literal(steps, "array<int>"), F.lit(0), advance
        )
        return df.withColumn("_slice", slice_index)

    def borders_on_own_group(self) -> Column:
        """Return whether either boundary of a row's slice falls within the row's group."""

        def is_in_same_group(boundary: Column) -> Column:
            return reduce(
                and_, (F.equal_null(boundary[key], key) for key in self._keys)
            )

        lower_bound = F.get(self._cuts, F.expr("_slice - 1"))
        upper_bound = F.get(self._cuts, "_slice")
        return is_in_same_group(lower_bound) | is_in_same_group(upper_bound)

    def _is_reached(self, boundary: Column) -> Column:
        """Return whether a row sorts at or after ``boundary``. Struct comparison is far slower."""
        comparisons = (
            (
                ~F.equal_null(boundary[name], name),
                F.isnull(boundary[name]) | (boundary[name] < F.col(name)),
            )
            for name in self._columns
        )
        return case_when(comparisons, otherwise=True)

    def _sample(self, df: DataFrame) -> DataFrame:
        """Return a sorted, fixed-size uniform sample: the point with the lowest hash per bucket.

        The n-th row of a task is very unlikely to be selected unless its normalized hash (``draw``)
        is below about sample_size / n, so most rows are filtered out before the aggregation.
        """
        sample_size = (
            max(get_shuffle_partitions(df.sparkSession), _MIN_SLICES)
            * _SAMPLES_PER_SLICE
        )
        hashed_df = df.select(F.struct(*self._columns).alias("point")).selectExpr(
            "point",
            f"pmod(xxhash64(point), {sample_size}) AS bucket",
            "xxhash64(point) / pow(2, 64) + 0.5 AS draw",
            f"monotonically_increasing_id() % {_IDS_PER_TASK} AS row_in_task",
        )
        candidates_df = hashed_df.filter(f"draw * row_in_task <= {4 * sample_size}")
        sampled_df = candidates_df.groupBy("bucket").agg(
            F.expr("min_by(point, draw) AS point")
        )
        return sampled_df.agg(F.expr("sort_array(collect_list(point)) AS points"))
