"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.duckdb_sql import NEAREST_EMBEDDINGS
from starloom.llm.queries import nearest_embeddings
from starloom.llm.search import prune_candidates, quantize, top_inner_products
from starloom.sources.literals import create_arrow_dataframe
from tests.comparing import assert_matches_sql, collect_sorted_rows


def brute_force_knn(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    "spread, blocks",
    [(2, (8_192, 8_192)), (100, (8_192, 8_192)), (100, (9, 150)), (2**28, (50, 900))],
)
def test_pruning_is_exact_with_ties_multiple_blocks_and_large_scores(
    spark, spread, blocks
):
    matrix = np.random.default_rng(spread).integers(-spread, spread, (700, 27)) // (
        1 + np.arange(27) // 9
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_arrow_dataframe(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 4, *blocks
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        vectors, list(range(0, 700, 10)), 4
    )


def test_prunes_most_candidates_after_half_the_dimensions():
    query, *candidates = (
        np.random.default_rng(1).normal(0, 32, (5_001, 64)).astype(np.int64)
    )
    columns = np.transpose(candidates)
    steps = list(
        prune_candidates(query, columns, (columns**2).sum(0), np.arange(5_000), k=5)
    )
    assert len(steps[3][0]) < 500 and set(steps[-1][0]) == set(
        np.argsort(-(query @ columns))[:5]
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (1, [0.1]),
        (2, []),
        (-3, [-1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = create_arrow_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    ).withColumns(
        {
            "vector": quantize(col("embedding")),
            "score": lit("other"),
            "query_block": lit("other"),
        }
    )
    expected = brute_force_knn(
        {1: [128, -1], 2: [], -3: [-256, 512, 768]}, [1, 2, -3], 5
    )
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df)) == expected
    assert top_inner_products(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df).collect() == []


def test_query_matches_sql(spark, data_dirs):
    assert_matches_sql(
        nearest_embeddings(spark, data_dirs["large"]),
        data_dirs["large"],
        NEAREST_EMBEDDINGS,
    )
