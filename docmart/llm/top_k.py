"""Exact top-k inner product search over vectors bucketed by norm.

The pruning rules follow Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in
a Matrix Product" (2015).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.arrays import nested_literal
from docmart.llm.batches import expand_runs, map_chunks, unpack_lists
from docmart.llm.workspace import Workspace
from docmart.operators.lookups import shuffled

# Norms within a bucket differ by at most this factor.
_BUCKET_RATIO = 1.1
# Maximum fraction of a vector's coordinates used for coordinate pruning.
_FOCUS_FRACTION = 2 / 3
# Relative tolerance on bounds, so rounding errors never prune a tie.
_TOLERANCE = 1e-9
# Maximum number of query batches, and of vector blocks, in one cell of the join grid.
_CELL_SIDE = 16
# Shrink the cells if a core would otherwise get fewer than this many.
_CELLS_PER_CORE = 8
# Number of queries pruned together, small enough for their bounds to fit in the CPU cache.
_QUERY_BATCH_SIZE = 64
# Each sweep multiplies the total number of blocks searched by this factor.
_SWEEP_GROWTH = 8
_INTEGER_ARRAY_TYPES = (
    "array<tinyint>",
    "array<smallint>",
    "array<int>",
    "array<bigint>",
)


class VectorBlock(NamedTuple):
    """Vectors stored as the rows of ``matrix``, sorted by descending norm."""

    matrix: np.ndarray
    norms: np.ndarray


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, breaking ties by smaller id.

    Both inputs have ``vec_id`` and ``embedding``. Vectors are bucketed by norm, and buckets and
    queries are split into blocks of about ``block_rows`` rows. The highest-norm block sets each
    query's initial score threshold, and progressively larger sweeps raise it. A batch of queries
    is joined only to buckets whose norms can reach that threshold. Each query then prunes by norm
    or by coordinates, depending on its local cosine threshold, and scores the remaining vectors.
    Integer products are exact if they fit in 64 bits. Neither input is broadcast or collected.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. A query gets fewer than
    ``k`` rows if there are too few vectors, and empty inputs give no rows. ``skip_own`` excludes
    the query's own id. Rows with a null id or vector, or a null or non-finite component, are
    dropped. Duplicate ids resolve to the greatest vector, vectors with fewer dimensions are
    zero-padded, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integer = all(
        df.select("embedding").dtypes[0][1] in _INTEGER_ARRAY_TYPES
        for df in (queries, vectors)
    )
    number = "long" if is_integer else "double"
    search = partial(_search, k=k, skip_own=skip_own, number=number)
    with Workspace(vectors.sparkSession) as workspace:
        queries, vectors = (
            workspace.save(_prepare_vectors(df, number)) for df in (queries, vectors)
        )
        buckets, block_count = _plan_buckets(vectors, block_rows)
        blocks = workspace.save(_build_blocks(vectors, buckets))
        batch_count = max(1, math.ceil(queries.count() / block_rows))
        queries = queries.withColumn("batch", _shard_id(F.lit(batch_count)))

        unbounded = queries.withColumns({"floor": F.lit(-math.inf), "reach": F.lit(1)})
        top_k = workspace.save(
            _select_top_k(search(unbounded, blocks, range(1), batch_count), k)
        )
        for sweep in _plan_sweeps(block_count, batch_count):
            thresholds = top_k.filter(F.col("rank") == k).select("query_id", "score")
            bounded = queries.join(
                shuffled(thresholds.toDF("vec_id", "floor")), "vec_id", "left"
            )
            matches = search(
                _with_candidate_block_count(bounded, buckets),
                blocks,
                sweep,
                batch_count,
            )
            top_k = workspace.save(_select_top_k(top_k.drop("rank").union(matches), k))
        return workspace.keep(top_k)


def find_candidate_pairs(
    queries: np.ndarray, thresholds: np.ndarray | float, block: VectorBlock
) -> np.ndarray:
    """Return the (query, block row) pairs whose inner product may reach the query's threshold.

    Pairs are flat indices in query-major order, so for a single query they are rows of ``block``.
    """
    queries = np.atleast_2d(queries).astype(float)
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    thresholds = np.reshape(thresholds, (-1, 1)) - _TOLERANCE * norms * block.norms[0]
    is_candidate = norms * block.norms >= thresholds

    # Focus on enough of each query's largest coordinates that the rest contribute less than half
    # of the local cosine threshold.
    order = np.argsort(np.abs(queries))
    focus = np.empty(queries.shape, bool)
    cumulative_norms = np.sqrt(
        np.cumsum(np.take_along_axis(queries, order, 1) ** 2, axis=1)
    )
    np.put_along_axis(
        focus, order, cumulative_norms * block.norms[0] > thresholds / 2, 1
    )
    has_small_focus = focus.sum(axis=1) <= _FOCUS_FRACTION * queries.shape[1]
    prunable = np.flatnonzero(
        (thresholds[:, 0] > 0) & is_candidate[:, 0] & has_small_focus
    )

    queries = queries[prunable]
    focus = focus[prunable]
    candidates = block.matrix[: np.count_nonzero(is_candidate[prunable].any(axis=0))]
    upper_bounds = np.sqrt(~focus @ candidates.T**2)
    upper_bounds *= np.linalg.norm(queries * ~focus, axis=1, keepdims=True)
    upper_bounds += (queries * focus) @ candidates.T
    is_candidate[prunable, : len(candidates)] &= upper_bounds >= thresholds[prunable]
    return np.flatnonzero(is_candidate)


def _prepare_vectors(df: DataFrame, number: str) -> DataFrame:
    """Return one valid ``vector`` per ``vec_id``, with its ``norm`` and ``bucket``."""
    vector = F.col("embedding").cast(f"array<{number}>")
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    bucket = F.floor(F.log(_BUCKET_RATIO, F.least(F.col("norm") + 1e-30, F.lit(1e30))))
    return (
        df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
        .withColumn("bucket", bucket)
    )


def _plan_buckets(vectors: DataFrame, block_rows: int) -> tuple[Column, int]:
    """Return the buckets and their block ranges by descending norm, and the total block count.

    There are fewer than 1,500 buckets, so their statistics are safe to collect.
    """
    stats_df = vectors.groupBy("bucket").agg(
        F.max("norm"), F.ceil(F.count("*") / block_rows)
    )
    bucket_stats = sorted(stats_df.collect(), reverse=True)
    ends = accumulate(blocks for _, _, blocks in bucket_stats)
    plan = [
        {
            "bucket": bucket,
            "longest": min(max_norm, 1e308),
            "blocks": blocks,
            "end": end,
        }
        for (bucket, max_norm, blocks), end in zip(bucket_stats, ends)
    ]
    buckets = nested_literal(
        plan, "array<struct<bucket long, longest double, blocks int, end int>>"
    )
    return buckets, sum(blocks for _, _, blocks in bucket_stats)


def _plan_sweeps(block_count: int, batch_count: int) -> Iterator[range]:
    """Yield geometrically growing ranges that cover every block after the first.

    Range size is capped so that a sweep's replicated blocks do not exceed the full table in size.
    """
    start = 1
    max_width = max(_CELL_SIDE, block_count * _CELL_SIDE // batch_count)
    while start < block_count:
        stop = min(start * _SWEEP_GROWTH, start + max_width, block_count)
        yield range(start, stop)
        start = stop


def _build_blocks(vectors: DataFrame, buckets: Column) -> DataFrame:
    bucket = F.get(
        buckets, F.array_position(buckets["bucket"], F.col("bucket")).cast("int") - 1
    )
    block = bucket["end"] - 1 - _shard_id(bucket["blocks"])
    block_vectors = F.collect_list(F.struct("vec_id", "vector", "norm"))
    return vectors.groupBy(block.alias("block")).agg(block_vectors.alias("vectors"))


def _shard_id(shard_count: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), shard_count).cast("int")


def _with_candidate_block_count(queries: DataFrame, buckets: Column) -> DataFrame:
    """Add ``reach``, the number of blocks in buckets whose local cosine threshold is at most 1."""
    threshold = F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf))
    candidates = F.filter(
        buckets, lambda b: b["longest"] * F.col("norm") * (1 + _TOLERANCE) >= threshold
    )
    return queries.withColumns(
        {"floor": threshold, "reach": F.array_max(candidates["end"])}
    )


def _search(
    queries: DataFrame,
    blocks: DataFrame,
    sweep: range,
    batch_count: int,
    k: int,
    skip_own: bool,
    number: str,
) -> DataFrame:
    """Return each query's top ``k`` from each of its batch's candidate blocks in ``sweep``.

    The join is partitioned as a grid: query batches are assigned to rows (``lane``) and blocks to
    columns (``strip``). Each (lane, strip) pair is one cell, so a batch is shuffled once per strip
    and a block once per lane.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    cell_side = min(
        math.isqrt(batch_count * len(sweep) // (cores * _CELLS_PER_CORE)) or 1,
        _CELL_SIDE,
    )
    lane_count = math.ceil(batch_count / cell_side)
    strip_count = math.ceil(len(sweep) / cell_side)
    queries = queries.filter(F.col("reach") > sweep.start)
    blocks = blocks.filter(F.col("block").between(sweep.start, sweep.stop - 1))
    batch_queries = F.collect_list(F.struct("vec_id", "vector", "floor")).alias(
        "queries"
    )
    batches = queries.groupBy("batch").agg(batch_queries, F.max("reach").alias("reach"))
    last_strip = f"(least(reach, {sweep.stop}) - 1 - {sweep.start}) div {cell_side}"
    batch_replicas = batches.selectExpr(
        "*",
        f"batch % {lane_count} AS lane",
        f"explode(sequence(0L, {last_strip})) AS strip",
    )
    block_replicas = blocks.selectExpr(
        "*",
        f"(block - {sweep.start}) div {cell_side} AS strip",
        f"explode(sequence(0, {lane_count - 1})) AS lane",
    )
    join_keys = ["lane", "strip"]
    batch_replicas, block_replicas = (
        df.repartition(lane_count * strip_count, *join_keys)
        for df in (batch_replicas, block_replicas)
    )
    tiles = (
        batch_replicas.join(shuffled(block_replicas), join_keys)
        .filter("block < reach")
        .select("queries", "vectors")
    )
    search_tile = partial(_search_tile, k, skip_own)
    schema = f"query_id long, vec_id long, score {number}"
    return map_chunks(tiles, search_tile, schema, by="vectors", portion_bytes=1)


def _search_tile(k: int, skip_own: bool, tile: pa.RecordBatch) -> dict[str, np.ndarray]:
    queries = tile["queries"].flatten()
    vectors = tile["vectors"].flatten()
    vectors = vectors.sort("descending", by="norm")
    query_matrix, matrix = _to_matrices(
        queries.field("vector"), vectors.field("vector")
    )
    vec_ids = vectors.field("vec_id").to_numpy()
    block = VectorBlock(
        np.asfortranarray(matrix, float), vectors.field("norm").to_numpy()
    )
    query_ids, thresholds = (
        queries.field(name).to_numpy() for name in ("vec_id", "floor")
    )
    results = []
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        pairs = find_candidate_pairs(query_matrix[chunk], thresholds[chunk], block)
        query_rows, vec_rows = np.divmod(pairs + start * len(vec_ids), len(vec_ids))
        scores = _compute_inner_products(query_matrix, query_rows, matrix, vec_rows)
        is_excluded = skip_own & (vec_ids[vec_rows] == query_ids[query_rows])
        hits = np.flatnonzero((scores >= thresholds[query_rows]) & ~is_excluded)
        hits = hits[
            np.lexsort((vec_ids[vec_rows[hits]], -scores[hits], query_rows[hits]))
        ]
        _, ranks = expand_runs(np.bincount(query_rows[hits] - start))
        top_k = hits[ranks < k]
        results.append(
            (query_ids[query_rows[top_k]], vec_ids[vec_rows[top_k]], scores[top_k])
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _compute_inner_products(
    queries: np.ndarray,
    query_rows: np.ndarray,
    matrix: np.ndarray,
    vec_rows: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product, gathering at most ``len(matrix)`` pairs at a time."""
    scores = np.empty(len(vec_rows), matrix.dtype)
    for start in range(0, len(vec_rows), len(matrix)):
        chunk = slice(start, start + len(matrix))
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[query_rows[chunk]], matrix[vec_rows[chunk]]
        )
    return scores


def _to_matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    unpacked = [unpack_lists(column) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in unpacked)
    matrices = [
        np.zeros((len(offsets) - 1, width), values.dtype)
        for values, offsets in unpacked
    ]
    for matrix, (values, offsets) in zip(matrices, unpacked):
        matrix[expand_runs(np.diff(offsets))] = values
    return matrices


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
