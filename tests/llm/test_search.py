"""Tests for multi-index hashing (exact on binary codes, approximate on vectors) against brute-force k-NN."""

import math
from dataclasses import replace

import duckdb
import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepwatch.llm import jobs
from keepwatch.llm.binary_codes import BinaryEncoder
from keepwatch.llm.hamming_search import find_nearest_codes
from keepwatch.llm.multi_index import MultiIndex, ShardingConfig
from keepwatch.llm.vector_search import build_vector_index
from keepwatch.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_tables_equal

SMALL_SHARDS = ShardingConfig(shard_rows=150, block_queries=8)
VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def clustered_codes(seed: int, count: int, num_bytes: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.random((4, 8 * num_bytes)) < 0.5
    return np.packbits(
        centres[rng.integers(4, size=count)]
        ^ (rng.random((count, 8 * num_bytes)) < 0.1),
        axis=1,
    )


def hamming(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes ^ query, axis=1).sum(axis=1).astype(int)


def euclidean(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors - query, axis=1)


def brute_force_knn(points: np.ndarray, query_ids, metric, k: int = 10) -> list[tuple]:
    neighbours = []
    for query in query_ids:
        ranked = sorted(
            (dist, row)
            for row, dist in enumerate(metric(points, points[query]).tolist())
            if row != query
        )
        neighbours += [
            (query, rank, row, dist)
            for rank, (dist, row) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 99),
    st.integers(1, 300),
    st.integers(1, 17),
    st.integers(0, 70),
    st.integers(1, 12),
)
def test_multi_index_radius_and_knn_searches_match_brute_force(
    seed, count, num_bytes, radius, k
):
    codes = clustered_codes(seed, count + 4, num_bytes)
    index, queries = MultiIndex(codes[4:]), codes[:4]
    results = zip(
        queries,
        index.search(queries, radius),
        index.search(queries, 8 * num_bytes, k),
        strict=True,
    )
    for query, (within_radius, distances), (nearest, _) in results:
        true_distances = hamming(codes[4:], query)
        assert (
            sorted(within_radius) == np.flatnonzero(true_distances <= radius).tolist()
        )
        assert distances.tolist() == true_distances[within_radius].tolist()
        assert (
            sorted(nearest)
            == np.flatnonzero(
                true_distances <= np.sort(true_distances)[:k][-1]
            ).tolist()
        )


def test_knn_search_stops_early_on_clustered_codes(monkeypatch):
    codes = clustered_codes(0, 4000, 8)
    probe_calls = []
    original_probe = MultiIndex._probe
    monkeypatch.setattr(
        MultiIndex,
        "_probe",
        lambda *args: probe_calls.append(1) or original_probe(*args),
    )
    [(_, distances)] = MultiIndex(codes).search(codes[:1], 64, 10)
    assert len(probe_calls) == distances.max() + 1 < 12


def test_nearest_codes_are_exact_across_shards_with_many_duplicates(spark):
    codes = clustered_codes(1, 900, 9)
    codes[::3] = codes[0]
    df = create_local_df(
        spark, enumerate(map(bytes, codes)), "vec_id long, code binary"
    )
    result = find_nearest_codes(df, df.where("vec_id % 50 = 0"), sharding=SMALL_SHARDS)
    assert sorted(result.collect()) == brute_force_knn(
        codes, range(0, 900, 50), hamming
    )


def test_queries_exceeding_pilot_radius_return_exact_results(spark, monkeypatch):
    codes = clustered_codes(3, 600, 8)
    codes[[50, 300]] = np.random.default_rng(4).integers(256, size=(2, 8))
    df = create_local_df(
        spark, enumerate(map(bytes, codes)), "vec_id long, code binary"
    )
    query_counts, nearest = [], ShardingConfig.nearest
    monkeypatch.setattr(
        ShardingConfig,
        "nearest",
        lambda *args: query_counts.append(args[2].count()) or nearest(*args),
    )
    result = find_nearest_codes(
        df,
        df.where("vec_id % 5 = 0"),
        sharding=ShardingConfig(150, 64),
        pilot_queries=60,
    )
    assert sorted(result.collect()) == brute_force_knn(codes, range(0, 600, 5), hamming)
    pilot_count, bounded_count, unbounded_count = query_counts
    assert (pilot_count, bounded_count) == (60, 120) and 2 <= unbounded_count < 20


def test_radius_is_unbounded_when_pilot_finds_fewer_than_k_codes(spark):
    codes = clustered_codes(5, 6, 2)
    df = create_local_df(
        spark, enumerate(map(bytes, codes)), "vec_id long, code binary"
    )
    result = find_nearest_codes(df, df, sharding=ShardingConfig(2, 4), pilot_queries=2)
    assert sorted(result.collect()) == brute_force_knn(codes, range(6), hamming)


def test_code_search_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\x03"),
        (2, b"\x07"),
        (3, None),
        (4, b""),
        (5, b"ab"),
        (None, b"\x00"),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, code binary")
    )
    assert sorted(find_nearest_codes(df, df).collect()) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert (
        find_nearest_codes(df.limit(0), df).isEmpty()
        and find_nearest_codes(df, df.limit(0)).isEmpty()
    )


def test_nearest_sign_codes_job_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{medium_tables}/embeddings.parquet'"
        )
        expected = conn.sql(jobs.NEAREST_SIGN_CODES_SQL).to_arrow_table()
    assert_tables_equal(
        jobs.nearest_sign_codes(spark, medium_tables).toArrow(), expected
    )


@pytest.mark.parametrize("bits", [8, 16, 48])
def test_learned_rotation_is_orthogonal_and_reduces_quantization_error(bits):
    rng = np.random.default_rng(0)
    sample = (
        np.sign(rng.normal(size=(800, 16))) @ np.linalg.qr(rng.normal(size=(16, 16))).Q
        + 5
    )
    initial, trained = (
        BinaryEncoder.learn(sample, bits, iterations) for iterations in (0, 30)
    )
    np.testing.assert_allclose(np.linalg.svdvals(trained.rotation), 1)
    before, after = (
        np.abs((sample - encoder.centre) @ encoder.rotation).mean()
        for encoder in (initial, trained)
    )
    assert after > 1.02 * before


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate clustered vectors with widely varying norms, a third of them identical."""
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(12, 24))[rng.integers(12, size=900)]
        + 0.4 * rng.normal(size=(900, 24))
    ) + 3
    points *= rng.uniform(0.7, 1.5, (900, 1))
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def index(spark, vectors):
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return build_vector_index(df, bits=64, sample_rows=300, sharding=SMALL_SHARDS)


def test_tuned_radius_maintains_recall_on_other_queries(index, vectors):
    queries = index.rows.where("vec_id % 25 = 0")
    neighbours = sorted(index.search(queries).collect())
    measured_recall = recall(
        neighbours, brute_force_knn(vectors, range(0, 900, 25), euclidean)
    )
    assert index.rows.count() == 900 and index.radius < 32
    assert measured_recall >= 0.9 and index.recall(queries) == pytest.approx(
        measured_recall
    )
    assert [row.vec_id for row in neighbours[:10]] == list(range(3, 33, 3))


def test_query_with_too_few_results_is_retried_with_wider_radius(index):
    result = replace(index, radius=0).search(index.rows.where("vec_id < 3")).collect()
    assert sorted((row.query_id, row.rank) for row in result) == [
        (q, rank) for q in range(3) for rank in range(1, 11)
    ]


def test_vector_search_ignores_invalid_and_duplicate_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [4.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=3),
    ]
    df = with_conflicting_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    assert sorted(build_vector_index(df).search(df).collect()) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    assert build_vector_index(df.limit(0)).search(df).isEmpty()


def test_nearest_embeddings_job_has_exact_scores_and_90_percent_recall(
    spark, medium_tables
):
    data_dir = medium_tables.replace("sf0.01", "sf0.1")
    points = np.stack(
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    result = jobs.nearest_embeddings(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = result.collect()
    expected = brute_force_knn(points, range(0, len(points), 100), euclidean)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    true_scores = [
        np.linalg.norm(points[row.query_id] - points[row.vec_id]) for row in actual
    ]
    np.testing.assert_allclose([row.score for row in actual], true_scores, rtol=1e-14)
