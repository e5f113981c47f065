"""Test branch-and-bound top-k search against brute-force inner products."""

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from lendgauge.llm.branch_and_bound import top_k_inner_products
from lendgauge.llm.definitions import TOP_K_INNER_PRODUCTS_SQL
from lendgauge.llm.queries import exact_top_k
from lendgauge.llm.vector_search import find_nearest_vectors, quantise

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(
    ("largest", "width"), [(0, 8), (1, 16), (20, 64), (2**28, 24), (3, 1024)]
)
def test_pruned_search_matches_brute_force_including_ties(largest, width):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (3000, width))
    ids = rng.permutation(3000) - 50
    vectors[::3] = vectors[0]
    actual = np.hstack(
        list(top_k_inner_products(ids[:150], vectors[:150], ids, vectors, 7))
    ).T.tolist()

    expected = []
    for query_id, scores in zip(ids, vectors[:150] @ vectors.T, strict=False):
        top_indices = [
            index for index in np.lexsort((ids, -scores))[:8] if ids[index] != query_id
        ][:7]
        expected += [[query_id, ids[index], scores[index]] for index in top_indices]
    assert actual == expected


def test_pruning_reduces_multiplications_on_stored_and_skewed_embeddings():
    stored = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    )["embedding"]
    scaled = 64 * np.array(stored.to_pylist())
    for components, max_fraction in (
        (scaled, 0.9),
        (100 * scaled * 0.85 ** np.arange(scaled.shape[1]), 0.25),
    ):
        vectors = np.floor(components).astype(np.int64)
        ids = np.arange(len(scaled))
        op_counts = Counter()
        list(
            top_k_inner_products(ids[::20], vectors[::20], ids, vectors, 20, op_counts)
        )
        assert op_counts["products"] < max_fraction * len(ids[::20]) * vectors.size


def test_rejects_vectors_whose_scores_could_overflow():
    vectors = np.full((2, 8), 2**30)
    ids = np.arange(2)
    with pytest.raises(OverflowError, match="too large"):
        list(top_k_inner_products(ids, vectors, ids, vectors, 1))


@pytest.mark.background
def test_query_matches_sql_definition(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    assert sorted(exact_top_k(spark, data_dir).collect()) == sorted(
        conn.sql(TOP_K_INNER_PRODUCTS_SQL).fetchall()
    )


@pytest.mark.background
def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, [0.5, 0.0]),
        (3, []),
        (4, [0.0, 1.0, 1.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    vectors = quantise(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
            "*", "'extra' AS vector", "'extra' AS score"
        )
    )
    actual = find_nearest_vectors(vectors.filter("vec_id % 5 = 0"), vectors).collect()
    assert sorted(actual) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 2048),
        (0, 3, 3, 0),
        (0, 4, 4, -64),
    ]


@pytest.mark.background
def test_empty_table(spark):
    vectors = quantise(spark.createDataFrame([], EMBEDDING_SCHEMA))
    assert find_nearest_vectors(vectors, vectors).collect() == []
