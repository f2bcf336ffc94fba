"""Tests for bit-sliced top-k search against brute-force inner products."""

import math
import random

import pytest

from ridgebeam.llm import jobs
from ridgebeam.llm.jobs_sql import TOP_INNER_PRODUCTS_SQL
from ridgebeam.llm.top_k import build_index, quantise, search
from tests.llm.support import fetch_sql_rows, make_table, with_extra_columns
from tests.support import assert_same_rows


def compute_reference_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    hits = []
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, candidate, strict=False))
            for vec_id, candidate in vectors.items()
        }
        top_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return hits


@pytest.mark.parametrize(
    ("components", "lengths", "n_rows"),
    [
        ([x / 512 for x in range(-400, 400)], [12], 150),
        ([0.0, 1 / 256, -1 / 256], [3], 200),
        ([-(2.0**20), 2.0**20, 0.5, -3.0], [0, 1, 5], 70),
        ([0.0], [0], 3),
        ([1.0], [2], 1),
    ],
    ids=["spread", "ties", "huge and ragged", "empty vectors", "one row"],
)
def test_search_matches_brute_force_inner_products(spark, components, lengths, n_rows):
    rng = random.Random(n_rows)
    rows = [
        (vec_id, rng.choices(components, k=rng.choice(lengths)))
        for vec_id in rng.sample(range(-999, 999), n_rows)
    ]
    vectors_df = quantise(make_table(spark, "embeddings", rows))
    hits_df = search(
        build_index(vectors_df, block_values=400), vectors_df, k=5, queries_per_task=64
    )
    assert_same_rows(hits_df, compute_reference_top_k(rows, 5))


def test_quantise_drops_invalid_vectors_and_deduplicates_ids(spark):
    invalid_rows = [
        (1, None),
        (2, [0.5, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = make_table(
        spark,
        "embeddings",
        [*invalid_rows, (6, [-0.001, 0.999]), (7, [2.0]), (7, [1.0]), (7, [1.0])],
    )
    assert_same_rows(
        quantise(with_extra_columns(embeddings_df, "vector", "block", "score")),
        [(6, [-1, 255]), (7, [256])],
    )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        jobs.top_inner_products(spark, sample_dir),
        fetch_sql_rows(sample_dir, TOP_INNER_PRODUCTS_SQL),
    )
