import math

import numpy as np
import pytest

from isohyet.llm import search
from tests.support import NAN, assert_rows, frame

VECTOR_SCHEMA = "vec_id long, embedding array<double>, score string, weights string"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scored = [
            (
                -sum(
                    math.floor(256 * x) * math.floor(256 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    ("density", "lowest"), [(1, -90), (0.1, 0), (0.1, -3), (0.5, -1)]
)
def test_shard_search_matches_brute_force_on_dense_sparse_and_tied_vectors(
    density, lowest
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(lowest, 2 - lowest, (400, 24)) * (
        rng.random((400, 24)) < density
    )
    ids = rng.permutation(400)
    shard = search.Shard(ids, vectors, k=5)
    for query_id, query in zip(ids, vectors):
        top_rows = [
            row for row in np.lexsort((ids, -(vectors @ query))) if ids[row] != query_id
        ][:5]
        actual_ids, scores = shard.search(query, query_id)
        assert (actual_ids.tolist(), scores.tolist()) == (
            list(ids[top_rows]),
            list(vectors[top_rows] @ query),
        )


def test_search_skips_postings_of_low_weight_terms():
    vectors = np.ones((100, 3), np.int64)
    vectors[10:, 0] = 0
    shard = search.Shard(np.arange(100), vectors, k=2)
    shard.postings[1:] = [None, None]
    assert shard.search(np.array([50, 1, 1]), own_id=0)[0].tolist() == [1, 2]


@pytest.mark.parametrize("blocks", [{}, {"shard_rows": 16, "block_queries": 5}])
def test_merged_shard_results_match_brute_force_on_edge_cases(spark, blocks):
    rng = np.random.default_rng(2)
    valid_rows = [(n - 20, rng.normal(0, 0.2, 8).tolist()) for n in range(120)]
    valid_rows += [
        (200, [0.0] * 8),
        (205, []),
        (210, [0.5]),
        (215, [1e6, -1e6] + [0.1] * 9),
    ]
    valid_rows += [(n, valid_rows[0][1]) for n in range(300, 312)] + [
        valid_rows[5],
        valid_rows[6],
    ]
    invalid_rows = [
        (None, [1.0]),
        (400, None),
        (405, [None]),
        (410, [NAN]),
        (415, [1.0, -math.inf]),
    ]
    vectors_df = search.quantise(
        frame(spark, VECTOR_SCHEMA, valid_rows + invalid_rows + [(420, [1e30])])
    )
    queries = {
        vec_id: vector for vec_id, vector in valid_rows if vec_id % 5 == 0
    }.items()
    actual_df = search.top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, **blocks
    )
    assert_rows(actual_df, brute_force_top_k(queries, valid_rows, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_top_k_handles_fewer_than_k_rows(spark, count):
    vectors = [(n, [1.0 - n]) for n in range(count)]
    vectors_df = search.quantise(frame(spark, VECTOR_SCHEMA, vectors))
    assert_rows(
        search.top_k(vectors_df, vectors_df, 5), brute_force_top_k(vectors, vectors, 5)
    )
