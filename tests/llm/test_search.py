"""Test pruned top-k vector search against brute-force scoring of every pair."""

import math
from operator import mul
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterlens.llm import jobs
from quarterlens.llm.search import quantize, top_k
from quarterlens.llm.tiles import TopKCandidates, Tile, pack_tiles
from tests.support import INF, assert_rows, collect_column, read_rows

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        ]
        scores = [
            (-max(min(sum(map(mul, query, vector)), 2**63 - 1), -(2**63)), vec_id)
            for vec_id, vector in eligible
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_tiles(rows, tile_size, block_size):
    batch = pa.record_batch(
        list(zip(*rows)), pa.schema({"id": pa.int64(), "vector": pa.list_(pa.int64())})
    )
    return [Tile.unpack(packed, block_size) for packed in pack_tiles(batch, tile_size)]


def make_clustered_vectors(count: int, dimensions: int) -> list[tuple]:
    """Generate vectors clustered around a few centroids. A third are identical."""
    rng = np.random.default_rng(count)
    vectors = rng.integers(-200, 200, (12, dimensions))[rng.integers(0, 12, count)]
    vectors += rng.integers(-20, 20, vectors.shape)
    vectors[::3] = vectors[0]
    return list(zip((rng.permutation(count) - 50).tolist(), vectors.tolist()))


@settings(max_examples=300, deadline=None)
@given(
    st.data(),
    st.sampled_from([1, 127, 1700, 2**25, 2**31, 2**63 - 1]),
    st.integers(1, 4),
    st.integers(1, 4),
)
def test_pruned_search_is_exact_for_any_magnitude_or_dimension(
    data, max_value, k, block_size
):
    vectors = st.lists(
        st.integers(-max_value - 1, max_value),
        min_size=data.draw(st.sampled_from([0, 6])),
        max_size=6,
    )
    rows = list(enumerate(data.draw(st.lists(vectors, min_size=1, max_size=40))))[::-1]
    actual = []
    for queries in make_tiles(rows, 16, block_size):
        candidates = TopKCandidates(queries, k, block_size, skip_own=True)
        for tile in make_tiles(rows, 9, block_size):
            candidates.search(tile)
        actual += zip(
            queries.ids[candidates.rows].tolist(),
            candidates.ids.tolist(),
            candidates.scores.tolist(),
        )
    assert sorted(actual) == sorted(
        (query_id, *result) for query_id, _, *result in brute_force_top_k(rows, rows, k)
    )


def test_pruning_skips_most_dot_products_for_clustered_vectors():
    rows = [row for i, row in enumerate(make_clustered_vectors(4500, 128)) if i % 3]
    candidates = TopKCandidates(make_tiles(rows[:20], 20, 8)[0], 10, 8, skip_own=True)
    for tile in make_tiles(rows, 512, 8):
        candidates.search(tile)
    assert candidates.ids.tolist() == [
        vec_id for _, _, vec_id, _ in brute_force_top_k(rows[:20], rows, 10)
    ]
    assert candidates.products < 0.5 * 20 * len(rows) * (128 // 8)


@pytest.mark.parametrize(("task_bytes", "skip_own"), [(8 << 20, True), (5000, False)])
def test_top_k_is_independent_of_task_partitioning(frame, task_bytes, skip_own):
    rows = make_clustered_vectors(600, 24)
    actual = top_k(
        frame(VECTORS_SCHEMA, rows[:300]),
        frame(VECTORS_SCHEMA, rows).repartition(9),
        5,
        skip_own,
        7,
        task_bytes,
    )
    assert_rows(actual, brute_force_top_k(rows[:300], rows, 5, skip_own))


def test_handles_edge_case_vectors_and_empty_input(frame):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (-(2**63), [0, 5, 9]),
        (2**63 - 1, [1] * 50_000),
    ]
    rows = [
        *valid_rows,
        (1, [0, 7]),
        (4, None),
        (5, [9, None]),
        (1, [9, None]),
        (None, [9, 9]),
    ]
    vectors = frame(VECTORS_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in ("id", "x", "tile", "score", "rank")}
    )
    queries = dict(valid_rows).items()
    assert_rows(
        top_k(vectors, vectors, 10, skip_own=True),
        brute_force_top_k(queries, [*valid_rows, (1, [0, 7])], 10),
    )
    assert (
        top_k(vectors.limit(0), vectors, 3).collect()
        == top_k(vectors, vectors.limit(0), 3).collect()
        == []
    )


def test_quantize_floors_components_and_returns_null_for_non_finite_vectors(frame):
    embeddings = [
        [0.5, -0.0001, 0.0],
        [1.0, None],
        [math.nan],
        [-INF],
        None,
        [],
        [3e38],
    ]
    quantized = frame("n INT, x ARRAY<FLOAT>", enumerate(embeddings)).selectExpr(
        "n", f"{quantize('x', 1024)} AS vector"
    )
    assert collect_column(quantized, "vector", "n") == [
        [512, -1, 0],
        None,
        None,
        None,
        None,
        [],
        [2**63 - 1],
    ]


def test_search_embeddings_job_matches_brute_force(spark, sample):
    embeddings = read_rows(Path(sample, "embeddings.parquet"))
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    assert_rows(
        jobs.search_embeddings(spark, sample),
        brute_force_top_k([r for r in rows if r[0] % 100 == 0], rows, 10),
    )
