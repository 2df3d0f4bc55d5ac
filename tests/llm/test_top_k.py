import math

import numpy as np
import pytest

from docmart.llm import top_k
from docmart.llm.top_k import VectorBlock, top_inner_products, find_candidate_pairs
from tests.support.results import assert_same_rows


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(map(math.prod, zip(query, v))), i) for i, v in vectors if i != query_id
        ]
        top_scores = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, i, score)
            for rank, (score, i) in enumerate(top_scores, start=1)
        ]
    return results


@pytest.mark.parametrize("number", ["long", "double"])
def test_matches_brute_force_with_varied_norms_ties_and_skew(spark, number):
    rng = np.random.default_rng(1)
    matrix = np.floor(rng.normal(size=(600, 6)) * rng.lognormal(1.5, 1, size=(600, 1)))
    matrix[::3] = [30, -20, 10, 0, 5, 5]
    matrix[7], matrix[14] = 0, -np.abs(matrix).max()
    vectors = list(
        enumerate((matrix.astype(int) if number == "long" else matrix / 8).tolist())
    )
    df = spark.createDataFrame(vectors, f"vec_id long, embedding array<{number}>")
    result_df = top_inner_products(df.filter("vec_id % 7 = 0"), df, k=4, block_rows=32)
    assert_same_rows(result_df, brute_force_top_k(vectors[::7], vectors, 4))


def test_tasks_emit_few_candidates_when_largest_norm_bucket_is_tiny(spark, monkeypatch):
    original_search = top_k._search
    emitted_counts = []

    def search_spy(*args, **kwargs):
        candidates_df = original_search(*args, **kwargs)
        emitted_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(top_k, "_search", search_spy)
    matrix = (
        np.random.default_rng(3).choice([-9, 9], size=(4000, 24)) + np.arange(24) % 3
    )
    matrix[1] *= 50
    vectors = list(enumerate(matrix.tolist()))
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<long>")
    result_df = top_inner_products(
        df.filter("vec_id % 400 = 0"), df, k=3, block_rows=16
    )
    assert_same_rows(result_df, brute_force_top_k(vectors[::400], vectors, 3))
    unpruned_count = 10 * 3 * len(vectors) // 16
    assert sum(emitted_counts) < unpruned_count / 10


def test_neither_queries_nor_vectors_are_broadcast(spark, written_plans):
    vectors = list(
        enumerate(np.random.default_rng(4).integers(-9, 9, size=(160, 4)).tolist())
    )
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<long>")
    result_df = top_inner_products(df, df, k=2, block_rows=4)
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors, 2))
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )


def test_sweeps_cover_all_blocks_with_bounded_size_for_many_queries():
    sweeps = list(top_k._plan_sweeps(block_count=8000, batch_count=160))
    assert [block for sweep in sweeps for block in sweep] == list(range(1, 8000))
    assert max(map(len, sweeps)) == 800


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [-3.0]), (3, []), (4, [-1.0, -1.0, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [
        (*row, "clash", "clash")
        for row in [*valid_rows, *valid_rows, *invalid_rows, (1, [0.0, 5.0])]
    ]
    schema = "vec_id long, embedding array<double>, score string, vector string"
    df = spark.createDataFrame(rows, schema)
    assert_same_rows(
        top_inner_products(df, df, k=5), brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([(1, [1])], "vec_id long, embedding array<long>")
    assert top_inner_products(df, df.limit(0), k=3).count() == 0
    assert top_inner_products(df.limit(0), df, k=3).count() == 0


@pytest.mark.parametrize(
    "cosine, most_verified", [(-0.5, 1), (0.001, 1), (0.7, 0.2), (1.01, 0)]
)
def test_prunes_by_local_threshold_without_false_negatives(cosine, most_verified):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(2000, 16))
    query = rng.normal(size=16)
    norms = np.linspace(1.1, 1, 2000)
    matrix *= (norms / np.linalg.norm(matrix, axis=1))[:, None]
    threshold = cosine * np.linalg.norm(query) * 1.1
    candidates = find_candidate_pairs(query, threshold, VectorBlock(matrix, norms))
    assert set(np.flatnonzero(matrix @ query >= threshold)) <= set(candidates)
    assert len(candidates) <= most_verified * 2000
