"""A set of query vectors against all vectors, in blocks.

Vectors are packed into blocks of bounded size, each with the index that a search
method builds for it.  Every block of queries meets every block of vectors once, in a
task of its own, which returns the best few of each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
_SCHEMA = "dims int, ids binary, vectors binary, extra array<binary>"

Index = Callable[[np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class Block:
    """Ids and vectors (one row each), and what the search method stored with them."""

    ids: np.ndarray
    vectors: np.ndarray
    extra: list[bytes]


#: From queries, vectors and k: positions of queries and vectors found, and their scores.  A method returns
#: every vector that can be among a query's best k of the block, the query's own row left out.
Search = Callable[[Block, Block, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _blocks(vectors: DataFrame, index: Index, rows: int) -> DataFrame:
    """Blocks of vectors of equal length; unusable vectors (see ``search_blocks``) are left out."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*waiting.pop(dims), strict=True))
            extra = pa.array([[x.tobytes() for x in index(values)]], pa.list_(pa.binary()))
            columns = {"dims": pa.array([dims], pa.int32()), "ids": pa.array([ids.tobytes()]), "vectors": pa.array([values.tobytes()])}
            return pa.RecordBatch.from_pydict(columns | {"extra": extra})

        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                batch = batch.filter(pc.and_(batch["vector"].is_valid(), batch["id"].is_valid()))
                lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
                for dims in np.unique(lengths[lengths > 0]).tolist():
                    some = batch.filter(pa.array(lengths == dims))
                    values = pc.fill_null(some["vector"].flatten(), np.nan).to_numpy(zero_copy_only=False).reshape(-1, dims)
                    usable = np.isfinite(values).all(1)
                    if usable.any():
                        waiting.setdefault(dims, []).append((some["id"].to_numpy()[usable], values[usable]))
                        if sum(len(i) for i, _ in waiting[dims]) >= rows:
                            yield block(dims)
        for dims in list(waiting):
            yield block(dims)

    return vectors.mapInArrow(pack, _SCHEMA)


def search_blocks(
    vectors: DataFrame, queries: DataFrame, index: Index, search: Search, k: int, ascending: bool,
    vec_id: str = "vec_id", vector: str = "embedding", block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best ``k`` vectors other than its own row.

    Equal scores go to the smaller ``vec_id``.  A query with fewer candidates gets all of them.  Vectors take no part
    if they are NULL or empty, hold NULL or a number that isn't finite, or have no id; vectors of different length are
    not compared.  Of rows that repeat an id only one counts, that of the smallest vector, and a query never finds its own id.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.groupBy("id").agg(F.min("vector").alias("vector"))

    wanted = prepared(queries)
    parts = max(1, -(-wanted.count() // block_rows))
    sides = []
    for name, df in (("v", prepared(vectors)), ("q", wanted.repartition(parts))):
        packed = _blocks(df, index, block_rows).checkpoint()
        sides.append(packed.select([F.col(c).alias(f"{name}_{c}") for c in packed.columns]))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = batch.slice(row, 1).to_pylist()[0]
                if x["v_dims"] != x["q_dims"]:
                    continue
                v, q = (
                    Block(np.frombuffer(x[f"{s}_ids"], np.int64), np.frombuffer(x[f"{s}_vectors"]).reshape(-1, x["v_dims"]), x[f"{s}_extra"])
                    for s in "vq"
                )
                of, found, scores = search(q, v, k)
                kind = pa.float64() if scores.dtype.kind == "f" else pa.int64()
                yield pa.RecordBatch.from_pydict({"query_id": q.ids[of], "vec_id": v.ids[found], "score": pa.array(scores, kind)})

    # A block of the stated queries meets each block of vectors: few, large rows, and no side is sent to all executors.
    pairs = sides[0].hint("shuffle_replicate_nl").crossJoin(sides[1])
    found = pairs.mapInArrow(meet, f"query_id long, vec_id long, score {'double' if ascending else 'long'}").filter("query_id != vec_id")
    best = F.asc("score") if ascending else F.desc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` lowest scores, smaller ids first among equals."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
        return near[np.lexsort((ids[near], scores[near]))[:k]]
    return np.lexsort((ids, scores))
