from __future__ import annotations

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns
from tests.support import NAN, to_multiset, connect_duckdb, frame, session_settings
from twinsite.llm.definitions import EXACT_NEIGHBOURS_SQL
from twinsite.llm.neighbours import Quantizer, nearest_neighbours
from twinsite.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_against_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    results = embedding_neighbours(spark, sf_dir).collect()
    with connect_duckdb(sf_dir) as connection:
        exact_scores = {
            (query_id, vec_id): score
            for query_id, _, vec_id, score in connection.sql(
                EXACT_NEIGHBOURS_SQL
            ).fetchall()
        }
    hits = [row for row in results if (row.query_id, row.vec_id) in exact_scores]
    assert len(results) == len(exact_scores) and len(hits) >= 0.98 * len(exact_scores)
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], abs=1e-12)
        for row in hits
    )


def test_top_k_across_tiles_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(900, 24)) + 2) * rng.uniform(0.1, 10, (900, 1))
    ).astype(np.float32)
    vectors[::3] = vectors.max(0) / 2
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 300"),
        k=5,
        confidence=5,
        block_values=128 * 200,
    )
    scores = (vectors[:300, None].astype(float) * vectors).sum(2)
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    expected = [
        (query_id, rank + 1, top_k_ids[query_id, rank])
        for query_id in range(300)
        for rank in range(5)
    ]
    assert to_multiset(result_df.drop("score")) == to_multiset(expected)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_top_k_is_exact_when_tiles_share_tasks_and_span_batches(spark, batch_rows):
    # Small integer values produce many duplicate vectors and many score ties between distinct vectors.
    vectors = np.random.default_rng(2).choice([-2.0, -1.0, 1.0], (700, 4))
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    scores = vectors[:90] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    expected = [
        (query_id, rank + 1, vec_id, scores[query_id, vec_id])
        for (query_id, rank), vec_id in np.ndenumerate(top_k_ids)
    ]
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with session_settings(spark, settings):
        result_df = nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id < 90"),
            k=3,
            confidence=6,
            block_values=128 * 30,
        )
        assert to_multiset(result_df) == to_multiset(expected)


def test_quantizer_is_unbiased_and_error_bounds_allow_pruning():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 64)) + 1
    queries = rng.normal(size=(50, 64))
    quantizer = Quantizer(vectors.mean(0), 256, 0)
    codes, scales, deviations = quantizer.encode(vectors)
    estimates = quantizer.estimates(queries, quantizer.signs(codes), scales)
    exact_scores = queries @ vectors.T
    std_errors = np.outer(np.linalg.norm(queries, axis=1), deviations)
    assert codes.nbytes == 32 * len(vectors)
    assert abs(((estimates - exact_scores) / std_errors).mean()) < 0.02
    assert np.mean(exact_scores > estimates + 2.5 * std_errors) < 0.007
    assert (
        np.mean(estimates + 2.5 * std_errors >= np.sort(exact_scores)[:, -20:-19])
        < 0.15
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (20, None),
        (21, []),
        (22, [0.0, -0.0]),
        (23, [1.0, None]),
        (24, [NAN, 1.0]),
        (25, [np.inf, 1.0]),
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, [*rows, *invalid_rows, (None, [9.0, 9.0])])
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 5.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 5.0),
        (3, 2, 1, 2.0),
    ]
    assert to_multiset(nearest_neighbours(vectors_df, vectors_df)) == to_multiset(
        expected
    )


def test_empty_vectors_or_queries(spark):
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    single_row_df = frame(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
