"""Test that the threshold algorithm matches brute-force top-k search and terminates early when possible."""

import random

import numpy as np
import pytest

from halocline.llm import jobs
from halocline.llm.threshold_search import SortedLists, quantize, top_inner_products
from tests.llm.samples import create_df, with_conflicting_columns
from tests.support.compare import query_duckdb, assert_same_rows

SCHEMA = "vec_id long, embedding array<long>"
MAX_INT64 = 2**63 - 1


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                max(
                    -MAX_INT64 - 1,
                    min(MAX_INT64, sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def run_search(
    spark, queries: list[tuple], candidates: list[tuple], k: int, **options
) -> list[tuple]:
    input_dfs = (
        with_conflicting_columns(create_df(spark, rows, SCHEMA), "score", "shard")
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_inner_products(*input_dfs, k, **options).collect()))


@pytest.mark.parametrize("block_components", [1 << 22, 40])
def test_handles_ties_and_duplicate_vectors_with_one_or_many_shards(
    spark, block_components
):
    rng = random.Random(5)
    rows = [(3 * i - 200, [rng.randint(-2, 2) for _ in range(4)]) for i in range(240)]
    rows += [(1000 + i, [2, -2, 1, 0]) for i in range(120)] + [(7777, [0, 0, 0, 0])]
    queries = rows[::12]
    assert run_search(
        spark, queries, rows, 5, block_components=block_components
    ) == brute_force_top_k(queries, rows, 5)


def test_handles_ragged_empty_duplicate_and_null_vectors(spark):
    valid_rows = [(1, [3, -1]), (2, [1, 1, 9]), (3, []), (4, [-5])]
    rows = [*valid_rows, valid_rows[0], (None, [9, 9]), (5, None), (6, [1, None])]
    assert run_search(spark, rows, rows, 5) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )
    assert run_search(spark, [(1, [])], [(2, []), (1, [])], 2) == [(1, 1, 2, 0)]


def test_queries_with_same_id_are_ranked_together(spark):
    results = run_search(
        spark, [(1, [1, 0]), (1, [0, 1])], [(1, [9, 9]), (2, [5, 0]), (3, [1, 4])], 2
    )
    assert results == [(1, 1, 2, 5), (1, 2, 3, 4)]


def test_scores_are_exact_beyond_double_precision_and_clamped_to_bigint(spark):
    rows = [(i, [2**30 + i, 2**30 - i % 3, 1]) for i in range(12)]
    rows += [(20, [MAX_INT64, 0, 0]), (21, [MAX_INT64, 5, 0]), (22, [-MAX_INT64, 0, 0])]
    assert run_search(spark, rows, rows, 4, block_components=6) == brute_force_top_k(
        rows, rows, 4
    )


def test_empty_input_or_self_match_returns_no_results(spark):
    single_row = [(1, [1])]
    assert (
        run_search(spark, [], single_row, 3)
        == run_search(spark, single_row, [], 3)
        == run_search(spark, single_row, single_row, 3)
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001, 0.003]),
        (2, []),
        (3, None),
        (4, [0.1, None]),
        (5, [float("nan")]),
        (6, [float("inf")]),
    ]
    quantized_df = quantize(
        create_df(spark, [*rows, (7, [3e38])], "vec_id long, embedding array<float>")
    )
    assert dict(quantized_df.collect()) == {1: [128, -1, 0], 2: [], 7: [MAX_INT64]}


def test_search_terminates_early_when_threshold_falls_below_kth_score():
    rng = np.random.default_rng(3)
    vectors = np.rint(rng.normal(size=(20_000, 4)) * 100)
    queries = np.rint(rng.normal(size=(10, 4)) * 100)
    query_ids = np.arange(-10, 0)
    index = SortedLists(np.arange(len(vectors)), vectors)
    results = index.search(query_ids, queries, np.full(10, -np.inf), 5)
    assert np.array_equal(
        np.sort(results["score"].reshape(10, 5)), np.sort(queries @ vectors.T)[:, -5:]
    )
    assert index.rows_scored < 0.3 * len(queries) * len(vectors)

    fresh_index = SortedLists(np.arange(len(vectors)), vectors)
    assert (
        len(fresh_index.search(query_ids, queries, np.full(10, 1e9), 5)["score"])
        == fresh_index.rows_scored
        == 0
    )


def test_nearest_by_inner_product_job_matches_reference_sql(spark, small_dir):
    expected = query_duckdb(small_dir, jobs.NEAREST_BY_INNER_PRODUCT_SQL).to_pylist()
    result_df = jobs.nearest_by_inner_product(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert expected
    assert_same_rows(result_df, expected)
