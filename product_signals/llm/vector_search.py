"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are non-negative or negative weights of their dimensions, as documents are of their
terms. Every task reads its share of the candidates, puts similar vectors next to each other and
cuts them into blocks. A block keeps the greatest and smallest weight of each dimension, which
bound the score that any of its vectors can reach for a query. Each query visits the blocks from
the highest bound down, scores a block through its own forward index, and stops at the first
block whose bound is below its k-th best score. The tasks' best rows are then merged.

Queries are sent to the tasks in blocks of bounded size, and every block meets all candidates.

Defined cases: NULL vectors and vectors with a NULL or non-finite component take no part;
a shorter vector counts as padded with zeros; ties go to the smaller id; an empty table gives an
empty result. Scores are exact while they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 1024.0
TOP = 10
BLOCK_ROWS = 256
HELD_ROWS = 1 << 17  # candidates that a task holds at once
QUERY_BLOCK = 20_000  # queries sent at once


def integer_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", scale: float = SCALE) -> DataFrame:
    """``key`` and ``vector`` of the usable rows, each component x as floor(scale * x)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector).isNotNull() & finite)
            .select(F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector")))


def _matrix(rows, width: int | None = None) -> np.ndarray:
    width = max(map(len, rows), default=0) if width is None else width
    if all(len(r) == width for r in rows):
        return np.array([np.asarray(r) for r in rows], dtype=np.float64).reshape(len(rows), width)
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, :min(len(r), width)] = r[:width]
    return out


class BlockIndex:
    """Candidates in blocks of similar vectors with the bounds of each block."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS):
        if len(keys) > block_rows:
            order = _similar_together(vectors, block_rows)
            keys, vectors = keys[order], vectors[order]
        self.keys, self.vectors = keys, vectors
        self.starts = np.arange(0, len(keys), block_rows)
        self.ends = np.minimum(self.starts + block_rows, len(keys))
        self.greatest = np.maximum.reduceat(vectors, self.starts, axis=0)
        self.smallest = np.minimum.reduceat(vectors, self.starts, axis=0)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each block (column) can hold for each query (row)."""
        return np.maximum(queries, 0) @ self.greatest.T + np.minimum(queries, 0) @ self.smallest.T

    def search(self, query_key, query: np.ndarray, bounds: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        """``best`` (scores, keys; best first) of the query after this index."""
        scores, keys = best
        for b in np.argsort(-bounds, kind="stable"):
            if len(scores) >= k and bounds[b] < scores[k - 1]:
                break
            a, e = self.starts[b], self.ends[b]
            new, ids = self.vectors[a:e] @ query, self.keys[a:e]
            keep = ids != query_key
            if len(scores) >= k:
                keep &= new >= scores[k - 1]
            if keep.any():
                scores, keys = np.concatenate([scores, new[keep]]), np.concatenate([keys, ids[keep]])
                top = np.lexsort((keys, -scores))[:k]
                scores, keys = scores[top], keys[top]
        return scores, keys


def _similar_together(vectors: np.ndarray, block_rows: int) -> np.ndarray:
    """An order with similar vectors side by side: halved along the widest direction until a block remains."""
    done, left = [], [np.arange(len(vectors))]
    while left:
        rows = left.pop()
        if len(rows) <= block_rows:
            done.append(rows)
            continue
        some = vectors[rows[:: max(1, len(rows) // 512)]]
        centred = some - some.mean(axis=0)
        direction = centred[np.argmax((centred ** 2).sum(axis=1))]
        for _ in range(4):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1.0
        half = len(rows) // 2 // block_rows * block_rows or block_rows
        rows = rows[np.argsort(vectors[rows] @ direction, kind="stable")]
        left += [rows[half:], rows[:half]]
    return np.concatenate(done)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP, *, query_block: int = QUERY_BLOCK) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best candidates of each query, its own id left out.

    Both inputs have the columns of ``integer_vectors``.
    """
    spark = vectors.sparkSession
    key_type = vectors.schema["key"].dataType.simpleString()
    schema = f"query_id {key_type}, vec_id {key_type}, score long"
    blocks = max(1, -(-queries.count() // query_block))

    def search(block: int) -> DataFrame:
        held = queries.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect()  # about query_block rows
        sent = spark.sparkContext.broadcast(([r["key"] for r in held], _matrix([r["vector"] for r in held])))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            query_keys, wanted = sent.value
            best = [(np.zeros(0), np.zeros(0, np.int64))] * len(query_keys)
            for rows in _gathered(batches):
                index = BlockIndex(rows["key"].to_numpy(), _matrix(list(rows["vector"]), wanted.shape[1]))
                for at in range(0, len(query_keys), 256):
                    bounds = index.bounds(wanted[at:at + 256])
                    for i, bound in enumerate(bounds, at):
                        best[i] = index.search(query_keys[i], wanted[i], bound, best[i], k)
            for q, (scores, keys) in zip(query_keys, best):
                if len(keys):
                    yield pd.DataFrame({"query_id": q, "vec_id": keys, "score": scores.astype(np.int64)})
        return vectors.mapInPandas(run, schema)

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= HELD_ROWS:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)
