"""Shared helpers: tables, bounded batches and word hashing for operators that read whole texts."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SLICE = 500


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def free_memory() -> None:
    """Give unused memory back to the system: Spark keeps its Python workers, and theirs, for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only some C libraries have it
        ctypes.CDLL(None).malloc_trim(0)


def leaves_no_memory(task: Task) -> Task:
    """Free the worker's memory before and after the task."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        yield from task(batches)
        free_memory()

    return run


def remainder(column: str, divisor: int) -> F.Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def bounded_sample(df: DataFrame, column: str, rows: int, seed: str) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by a hash of ``column``."""
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * (1 << 30))
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 30)) < share)


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct numbers in order.  Sorting is faster here than the hash table that ``np.unique`` uses."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def hashed_words(texts: pa.Array, hash_word: Callable[[str], int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, split at ASCII white space, end to end, and where each text begins.

    ``hash_word`` runs once for each distinct word of the batch; words that it maps to 0 are left out.
    The second array has one entry more than there are texts.  NULL texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    known = np.fromiter((hash_word(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    used = np.concatenate([[0], np.cumsum(hashes != 0)])
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return hashes[hashes != 0], used[ends]


def filter_rows(documents: DataFrame, keep: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose texts ``keep`` marks as true."""

    @leaves_no_memory
    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(keep(batch[text])))

    return documents.mapInArrow(chosen, documents.schema)
