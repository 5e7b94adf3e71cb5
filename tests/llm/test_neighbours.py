"""Test nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm.multiprobe import HashTables
from roomtide.llm.neighbours import NeighbourIndex
from tests.llm.brute_force import compute_recall, l2_normalize
from tests.llm.corpus import create_df, with_conflicting_columns

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def test_probes_are_ordered_by_success_probability_and_reach_target_recall():
    rng = np.random.default_rng(1)
    query = l2_normalize(rng.standard_normal(32))
    near_hits = []
    far_hits = []
    for seed in range(300):
        tables = HashTables(32, tables=4, hashes=6, width=1.5, seed=seed)
        probes = tables.probes(query, radius=0.5, recall=0.9, max_probes=512)
        direction, far_point = l2_normalize(rng.standard_normal((2, 32)))
        near_point = query + 0.5 * direction
        for point, hits in ((near_point, near_hits), (far_point, far_hits)):
            hits.append(any(b in p for b, p in zip(tables.buckets(point), probes)))
    assert np.mean(near_hits) > 0.85 and np.mean(far_hits) < 0.3

    _, top_probabilities = tables._likeliest(query, 0.5, 20)
    _, all_probabilities = tables._likeliest(query, 0.5, 3**6)
    assert top_probabilities == pytest.approx(-np.sort(-all_probabilities)[:, :20])


@pytest.mark.parametrize("spread", [0.1, 10])
def test_recall_on_clustered_and_scattered_vectors(spark, spread):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((20, 24))[rng.integers(20, size=1500)]
    matrix = (matrix + spread * rng.standard_normal(matrix.shape)) * rng.random(
        (1500, 1)
    )
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    results = (
        NeighbourIndex(vectors_df, sample_rows=500)
        .search(vectors_df.filter("vec_id % 25 = 0"))
        .collect()
    )
    assert compute_recall(results, matrix, range(0, 1500, 25)) >= 0.9


def test_duplicate_vectors_in_small_blocks_break_ties_by_smallest_id(spark):
    matrix = np.random.default_rng(3).standard_normal((600, 7))
    matrix[::3] = matrix[0]
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = NeighbourIndex(vectors_df, tables=2, block_bytes=40 * 7 * 8)
    results = (
        index.search(vectors_df.filter("vec_id % 6 = 0"), k=3)
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = [
        [vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id][:3]
        for query_id in range(0, 600, 6)
    ]
    assert [row.vec_id for row in results] == sum(expected, [])


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [(1, [1e300, 0.0]), (2, [0.0, 1e-300]), (3, [-1.0, 0.0]), (3, [-1.0, 0.0])]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    assert sorted(NeighbourIndex(vectors_df).search(vectors_df).collect()) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]


def test_falls_back_to_exact_search_when_probes_are_exhausted(spark):
    matrix = np.random.default_rng(4).standard_normal((400, 16))
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = NeighbourIndex(vectors_df, tables=1, block_bytes=100 * 16 * 8)
    results = index.search(vectors_df.filter("vec_id < 9"), max_probes=1).collect()
    assert compute_recall(results, matrix, range(9)) == 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert NeighbourIndex(vectors_df).search(vectors_df).collect() == []
