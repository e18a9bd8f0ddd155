"""Exact search for the largest inner products, with a pivot table.

Distances from every vector to a set of pivots are stored once.  By the triangle
inequality they bound the distance, and so the inner product, of any query and vector.
Candidates are evaluated in order of that bound until no bound reaches the k-th best
score, so the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.vector_blocks import BLOCK_ROWS, Block, best_of, search_blocks

PIVOTS = 32
SCALE = 256
#: Range of scores; products beyond it count as its ends.
LEAST, GREATEST = -(2**63) + 1, 2**63 - 1


def _pivots(dims: int) -> np.ndarray:
    """The same pivots for every block, so that queries and vectors can be compared: random directions of typical length."""
    directions = np.random.default_rng(dims).normal(size=(PIVOTS, dims))
    return SCALE * directions / np.linalg.norm(directions, axis=1, keepdims=True)


def pivot_table(vectors: np.ndarray) -> list[np.ndarray]:
    """Squared length of each vector and its distance to each pivot."""
    pivots = _pivots(vectors.shape[1])
    squares = (vectors**2).sum(1)
    distances = np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T, 0))
    return [squares, distances]


def eliminate(queries: Block, block: Block, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query within a block."""
    squares, distances = np.frombuffer(block.extra[0]), np.frombuffer(block.extra[1]).reshape(-1, PIVOTS)
    of, found, scores = [], [], []
    own_squares, own_distances = np.frombuffer(queries.extra[0]), np.frombuffer(queries.extra[1]).reshape(-1, PIVOTS)
    columns = np.ascontiguousarray(distances.T)
    exact = (np.abs(block.vectors).max() * np.abs(queries.vectors).max() * block.vectors.shape[1]) < 2**53
    for i, query in enumerate(queries.vectors):
        apart = np.abs(columns[0] - own_distances[i, 0])
        for p in range(1, PIVOTS):
            np.maximum(apart, np.abs(columns[p] - own_distances[i, p]), out=apart)
        bound = (squares + own_squares[i] - apart**2) / 2
        bound += 1 + 1e-9 * (squares + own_squares[i])  # for rounding
        bound[block.ids == queries.ids[i]] = -np.inf

        def products(at: np.ndarray, query: np.ndarray = query) -> np.ndarray:
            if exact:
                return (block.vectors[at] @ query).astype(np.int64)
            whole = (sum(int(a) * int(b) for a, b in zip(v, query, strict=True)) for v in block.vectors[at])
            return np.array([min(max(x, LEAST), GREATEST) for x in whole], np.int64)

        # First the highest bounds, which set a score to beat; then the others that can reach it, in order.
        first = np.argpartition(-bound, min(32 * k, len(bound) - 1))[: 32 * k]
        at = first[np.isfinite(bound[first])]
        score = products(at)
        rest = bound.copy()
        rest[first] = -np.inf
        beat = np.partition(score, len(score) - k)[len(score) - k] if len(score) >= k else -np.inf
        left = np.flatnonzero((rest >= beat) & np.isfinite(rest))
        left = left[np.argsort(-rest[left])]
        step = 1024
        while len(left) and (len(score) < k or rest[left[0]] >= beat):
            more, left = left[:step], left[step:]
            at, score = np.concatenate([at, more]), np.concatenate([score, products(more)])
            top = best_of(-score, block.ids[at], k)
            at, score = at[top], score[top]
            beat, step = score.min() if len(score) >= k else -np.inf, 2 * step
        top = best_of(-score, block.ids[at], k)
        of.append(np.full(len(top), i))
        found.append(at[top])
        scores.append(score[top])
    return np.concatenate(of), np.concatenate(found), np.concatenate(scores)


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product, exactly: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are first turned into whole numbers, ``floor(256 * x)``.  Products out of the range of 64 bits count as
    its ends.  See ``search_blocks`` for ties and for
    vectors that take no part.
    """

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
        return df.select(F.col(vec_id).alias("vec_id"), F.when(_finite(F.col(vector)), numbers).alias("vector"))

    return search_blocks(
        whole(vectors), whole(queries), pivot_table, eliminate, k, ascending=False, vec_id="vec_id", vector="vector", block_rows=block_rows
    )


def _finite(vector: F.Column) -> F.Column:
    """floor() would turn numbers that aren't finite into ordinary ones."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
