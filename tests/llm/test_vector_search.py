"""Exact search against a full comparison."""

import numpy as np

from product_signals.llm import queries, vector_search


def full_comparison(rows, is_query, k=10):
    usable = {i: np.floor(1024 * np.array(v, np.float64)) for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in filter(is_query, usable):
        scored = sorted((-int(usable[q][:min(len(usable[q]), len(v))] @ v[:len(usable[q])]), i) for i, v in usable.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_corpus(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = [(r["vec_id"], r["embedding"]) for r in queries.table(spark, folder, "embeddings").collect()]
        assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == full_comparison(rows, lambda i: i % 100 == 0)


def test_pruning_keeps_the_best():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16)) * 5
    vectors = np.floor(centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 16)))
    index = vector_search.BlockIndex(np.arange(6000), vectors, 64)
    for q in range(0, 6000, 500):
        bounds = index.bounds(vectors[q:q + 1])[0]
        scores, keys = index.search(q, vectors[q], bounds, (np.zeros(0), np.zeros(0, np.int64)), 10)
        want = sorted((-s, i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:10]
        assert [(-s, i) for s, i in zip(scores, keys)] == want
        assert (bounds < scores[-1]).mean() > 0.5  # most blocks are never scored


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [float("inf"), 1.0]), (8, []), (9, [-1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vector_search.integer_vectors(table)
    got = vector_search.top_k(vectors, vectors.where("key in (0, 9)"), 3, query_block=1)
    assert {tuple(r) for r in got.collect()} == full_comparison(rows, lambda i: i in (0, 9), 3)
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
