"""Pack token sequences of documents into training sequences of a fixed capacity.

Documents over a third of the capacity fit at most twice into a sequence, so they are
matched greedily in pairs; smaller ones then go where they leave the smallest gap.  The
plan needs only how many pieces there are of each length, which is a short table however
many documents there are.  Pieces then look up their place by length and rank.
"""

from __future__ import annotations

import os
import string
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm.text import leaves_no_memory, slices

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Encoded words that a task remembers, and characters in them.
REMEMBERED, REMEMBERED_CHARS = 600_000, 20_000_000
#: Words encoded as one text, and such texts in one call, whose result takes far more memory than the ids.
WORDS_PER_TEXT, TEXTS_PER_CALL = 50, 100


class WordTokenizer:
    """Ids of whole texts by a ``tokenizers`` file whose tokens never reach across spaces, word by word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.stop = next(iter(self.tokenizer.encode(".", add_special_tokens=False).ids), -1)
        self.known: dict[str, bytes] = {}
        self.chars = 0

    @staticmethod
    def _split(word: str) -> tuple[str, str]:
        stem = word.rstrip(string.punctuation)
        last = stem[-1:]
        if not last.isascii():  # some letters turn into a letter and an accent, which belongs to the marks
            last = unicodedata.normalize("NFC", last).lower()[-1:]
        if not last.isalpha():
            stem = word
        return stem.lower() if stem.isascii() else stem, word[len(stem) :]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.  Words go into texts with full stops between them, which takes less time than one by one."""
        groups = chain(batched([w for w in words if "." not in w], WORDS_PER_TEXT), ((w,) for w in words if "." in w))
        for some in batched(groups, TEXTS_PER_CALL):
            encoded = self.tokenizer.encode_batch_fast([" . ".join(group) for group in some], add_special_tokens=False)
            for group, e in zip(some, encoded, strict=True):
                ids = np.array(e.ids, np.uint32)
                stops = (4 * np.flatnonzero(ids == self.stop)).tolist() if len(group) > 1 else []
                if len(stops) == len(group) - 1:
                    data = ids.tobytes()
                    yield from zip(group, map(data.__getitem__, map(slice, [0, *(at + 4 for at in stops)], [*stops, len(data)])), strict=True)
                else:  # a tokenizer that has no id for full stops alone
                    for word in group:
                        yield word, np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; NULL is an empty text."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        every = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist for strings
        missing = [word for word in every if word not in self.known]
        if len(self.known) + len(missing) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.known.clear()
            self.chars, missing = 0, every
        self.chars += sum(map(len, missing))
        # Case doesn't matter, and marks after a letter have tokens of their own, so only the rest is encoded.
        split = list(map(self._split, missing))
        self.known.update(self._encode_words(list(set(chain.from_iterable(split)).difference(self.known))))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, (stem, marks) in zip(missing, split, strict=True))
        joined = pa.array([self.known[word] for word in every], pa.large_binary()).take(coded.indices)
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(pc.list_value_length(lists)))].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(ends)]


def cut_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of each row's token ids, an end-of-document id last: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian 32-bit numbers.  Only documents longer than ``capacity`` are cut, and only their last
    piece is shorter than it.  NULL and empty texts are one id long.  ``part`` and ``place`` number the pieces of equal
    length: ``place`` counts them within a part.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    @leaves_no_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = WordTokenizer(SparkFiles.get(name)), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            found, pieces = [], []
            for row, ids in enumerate(tokenizer.encode(batch["text"])):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + capacity)]
                    length = len(own) // 4
                    found.append((row, piece, start, length, int(seen[length])))
                    pieces.append(own)
                    seen[length] += 1
            columns = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(columns[0])), "piece": columns[1].astype(np.int32), "start": columns[2],
                "length": columns[3], "ids": pa.array(pieces, pa.binary()), "part": np.full(len(found), part, np.int32), "place": columns[4],
            })

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, place long")


@dataclass(frozen=True)
class PackingPlan:
    """Where pieces go.  Each entry covers pieces of one length from a rank on: ``per_sequence`` of them follow each
    other from ``offset`` in each of the sequences from ``sequence`` on."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by their length and their rank among pieces of that length."""
        key = (self.length << 44) | self.rank
        at = np.searchsorted(key, (length << 44) | rank, side="right") - 1
        along = rank - self.rank[at]
        return self.sequence[at] + along // self.per_sequence[at], self.offset[at] + along % self.per_sequence[at] * length


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """A plan for so many pieces of each length.  Its size depends on the capacity, not on the number of pieces."""
    left = {length: n for length, n in counts.items() if n}
    done = dict.fromkeys(left, 0)
    entries: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room: runs of sequences (first, how many)
    used = 0

    def place(length: int, n: int, first: int, each: int, offset: int) -> None:
        entries.append((length, done[length], first, each, offset))
        done[length] += n
        left[length] -= n

    def free(gap: int, first: int, n: int) -> None:
        if n and gap:
            gaps.setdefault(gap, []).append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        fitting = bisect_left(large, capacity - longest + 1) - 1
        while fitting >= 0 and left[large[fitting]] < 1 + (large[fitting] == longest):
            fitting -= 1
        if fitting < 0:  # nothing large fits beside it
            n = left[longest]
            place(longest, n, used, 1, 0)
            free(capacity - longest, used, n)
        else:
            partner = large[fitting]
            n = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            place(longest, n, used, 1, 0)
            place(partner, n, used, 1, longest)
            free(capacity - longest - partner, used, n)
        used += n
        large = [length for length in large if left[length]]

    for length in sorted((length for length, n in left.items() if n), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                n = -(-left[length] // (capacity // length))
                free(capacity, used, n)
                used += n
                continue
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = min(gap // length, left[length])  # the fullest sequence stays the best fit until it is full
            taken = min(n, left[length] // each)
            place(length, taken * each, first, each, capacity - gap)
            free(gap - each * length, first, taken)
            free(gap, first + taken, n - taken)
    table = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    return PackingPlan(*table, used)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces as ``cut_documents`` returns them.

    Every piece gets a place, pieces of a sequence follow each other without gaps, and no sequence is over capacity.
    Repeated rows are packed as documents of their own.
    """
    pieces = pieces.checkpoint()  # numbers within parts must not change between the plan and its use
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = by_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    plan = plan_packing({r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    placed = pieces.join(ranked, ["length", "part"]).withColumn("rank", F.col("place") + F.col("before"))
    kept = [c for c in pieces.columns if c not in ("part", "place")]
    rows = placed.select(*kept, "rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "rank")
    return rows.mapInArrow(assign, f"{schema}, sequence_id long, offset long")
