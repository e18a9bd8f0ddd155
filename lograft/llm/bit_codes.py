"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector less its block's centre is rotated at random, and only the signs are kept,
packed in bits, with two numbers: its length and how well the signs stand for it.  Bits
and numbers give an estimate of the distance to a query together with an error bound.
Vectors whose lower bound is within the k-th best distance are measured exactly.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.vector_blocks import BLOCK_ROWS, Block, best_of, search_blocks

#: Standard deviations of the estimate's error that the bound allows for.
DEVIATIONS = 3.0
#: Bits of each component of a rotated query.
QUERY_BITS = 6


@cache
def _rotation(dims: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> list[np.ndarray]:
    """Centre, codes, lengths and corrections (the inner product of each unit vector and its code)."""
    centre = vectors.mean(0)
    rotated = (vectors - centre) @ _rotation(vectors.shape[1])
    lengths = np.linalg.norm(rotated, axis=1)
    corrections = np.abs(rotated).sum(1) / np.maximum(lengths, 1e-300) / np.sqrt(vectors.shape[1])
    return [centre, _packed(rotated > 0), lengths, np.where(lengths > 0, corrections, 1.0)]


def estimate(query: np.ndarray, extra: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distance of each coded vector to the query, and how far off that may be."""
    dims = len(query)
    centre, lengths, corrections = (np.frombuffer(extra[i]) for i in (0, 2, 3))
    codes = np.frombuffer(extra[1], np.uint64).reshape(len(lengths), -1)
    rotated = (query - centre) @ _rotation(dims)
    length = float(np.linalg.norm(rotated))
    if length == 0:
        return lengths**2, np.zeros(len(lengths))
    unit = rotated / length
    low = unit.min()
    step = (unit.max() - low) / ((1 << QUERY_BITS) - 1) or 1.0
    levels = np.rint((unit - low) / step).astype(np.int64)
    total = np.zeros(len(codes))
    for bit in range(QUERY_BITS):
        plane = _packed(((levels >> bit) & 1 == 1)[None, :])
        total += (1 << bit) * np.bitwise_count(codes & plane).sum(1, dtype=np.int64)
    positive = low * np.bitwise_count(codes).sum(1, dtype=np.int64) + step * total
    product = (2 * positive - (low * dims + step * levels.sum())) / np.sqrt(dims) / corrections
    error = DEVIATIONS * np.sqrt(np.maximum(1 - corrections**2, 0) / max(dims - 1, 1)) / corrections + step / corrections
    return lengths**2 + length**2 - 2 * lengths * length * product, 2 * lengths * length * error


def search_codes(queries: Block, block: Block, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query that the error bounds let through, with exact distances."""
    of, found, scores = [], [], []
    for i, query in enumerate(queries.vectors):
        about, error = estimate(query, block.extra)
        about[block.ids == queries.ids[i]] = np.inf

        def distances(at: np.ndarray, query: np.ndarray = query) -> np.ndarray:
            return np.sqrt(((block.vectors[at] - query) ** 2).sum(1))

        first = np.argpartition(about, min(2 * k, len(about) - 1))[: 2 * k]
        first = first[np.isfinite(about[first])]
        score = distances(first)
        reach = np.partition(score, k - 1)[k - 1] ** 2 if len(score) >= k else np.inf
        about[first] = np.inf
        more = np.flatnonzero((about - error <= reach) & np.isfinite(about))
        at, score = np.concatenate([first, more]), np.concatenate([score, distances(more)])
        top = best_of(score, block.ids[at], k)
        of.append(np.full(len(top), i))
        found.append(at[top])
        scores.append(score[top])
    return np.concatenate(of), np.concatenate(found), np.concatenate(scores)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each query's ``k`` nearest vectors found, by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact distances in double precision.  Zero vectors take no part; see ``search_blocks`` for the others
    that don't, and for ties.
    """
    def nonzero(df: DataFrame) -> DataFrame:
        return df.filter(F.exists(F.col(vector), lambda x: x != 0))

    return search_blocks(
        nonzero(vectors), nonzero(queries), one_bit_codes, search_codes, k, ascending=True, vec_id=vec_id, vector=vector, block_rows=block_rows
    )
