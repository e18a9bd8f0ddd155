"""Spelling variants: words that differ by one character, grouped under their most frequent form.

Words are arranged in a trie by how often they hold each letter group, one group a level.  An inserted, deleted or
replaced character changes these counts by one surplus and one deficit at most, so a search descends with a budget of
one each and compares only the words of the leaves it reaches.

The trie's first levels decide which tasks a word goes to: it is stored in one cell and looks for neighbours in the
few cells within its budget.  Large cells are split into a grid in which every stored word still meets every search.
A task reports one row for each word that it searched for, never pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.text import slices

WORD = re.compile("[a-zÀ-ÿ]+")
#: Letter groups by the trie's levels: each letter by itself, other characters in six groups.
LETTERS = "eainrtosldcumpghbkvfwzyxjq"
GROUPS = len(LETTERS) + 6
#: Levels that decide on the cell.
ROUTED = 4
#: Most words stored or searched for in one task, roughly.
CELL_WORDS = 200_000
#: Nodes with so few words are not divided further.
LEAF = 60
#: Characters compared at once at each end of two words; longer ones are compared one by one.
COMPARED = 24
#: Distinct words that a task counts before it passes them on.
COUNTED = 400_000


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of letters (A-Z in lower case, U+00C0 to U+00FF) occurs in whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches, 100):
            for content in batch["text"].to_pylist():
                if content:
                    seen.update(WORD.findall(content.encode("utf-8", "replace").lower().decode()))  # bytes: A-Z only
            if len(seen) >= COUNTED:
                yield _words(seen)
                seen.clear()
        yield _words(seen)

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _words(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})


def _group_of(codes: np.ndarray) -> np.ndarray:
    table = np.full(128, -1)
    table[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
    own = table[np.minimum(codes, 127)]
    return np.where((codes < 128) & (own >= 0), own, len(LETTERS) + codes % (GROUPS - len(LETTERS)))


def frequency_vectors(words: list[str]) -> np.ndarray:
    """How often each word holds each letter group, up to 255."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    at = np.repeat(np.arange(len(words)), lengths) * GROUPS + _group_of(codes)
    return np.minimum(np.bincount(at, minlength=len(words) * GROUPS), 255).astype(np.uint8).reshape(-1, GROUPS)


def pair_bits(words: list[str]) -> np.ndarray:
    """64 bits for each word that mark its pairs of neighbouring characters, ends included.

    One changed character clears two bits and sets two others at most.
    """
    codes = np.frombuffer("".join([f"\0{w}\0" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = (codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]) * np.uint64(0x9E3779B97F4A7C15)
    bits = np.uint64(1) << (mixed >> np.uint64(58))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    bits[starts[1:] - 1] = 0  # between two words
    return np.bitwise_or.reduceat(bits, starts) if len(words) else bits


def _ends(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's length, first characters and last characters (backwards), ``COMPARED`` of them, 0 where it has fewer."""
    first = np.array([w[:COMPARED] for w in words], f"U{COMPARED}").view(np.uint32).reshape(-1, COMPARED)
    last = np.array([w[: -COMPARED - 1 : -1] for w in words], f"U{COMPARED}").view(np.uint32).reshape(-1, COMPARED)
    return np.fromiter(map(len, words), np.int64, len(words)), first, last


class LetterTrie:
    """Words arranged by their frequency vectors.  A node is a run of the sorted words; a level maps it and a count to a child."""

    def __init__(self, words: dict[str, int]):
        names, counts = list(words), np.fromiter(words.values(), np.int64, len(words))
        vectors = frequency_vectors(names)
        order = np.argsort(vectors.view(f"S{GROUPS}").ravel(), kind="stable")
        self.words, self.counts, vectors = [names[i] for i in order], counts[order], vectors[order]
        self.bits, self.ends = pair_bits(self.words), _ends(self.words)
        # Place of each word by frequency, then in code-point order.
        self.preferred = np.array(sorted(range(len(order)), key=lambda i: (-self.counts[i], self.words[i])), np.int64)
        self.place = np.argsort(self.preferred)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rows, node = np.arange(len(names)), np.zeros(len(names), np.int64)
        for level in range(GROUPS):
            if not len(rows):
                break
            key = node * 256 + vectors[rows, level]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(first, len(key)))
            self.levels.append((key[first], rows[first], sizes))
            # Rows of small nodes are leaves: the levels below hold only what is divided further.
            node = np.repeat(np.arange(len(first)), sizes)
            deeper = np.repeat(sizes > LEAF, sizes)
            rows, node = rows[deeper], node[deeper]

    def candidates(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of searched and stored words whose counts differ by one surplus and one deficit at most.

        Of these, only those that also share all but a few pairs of neighbouring characters are returned.
        """
        vectors = frequency_vectors(words)
        query = np.arange(len(vectors))
        node = surplus = deficit = np.zeros(len(vectors), np.int64)
        of, start, size = [], [], []
        for level, (keys, first, counts) in enumerate(self.levels):
            steps = []
            for change, able in ((0, slice(None)), (1, surplus == 0), (-1, deficit == 0)):
                q, s, d = query[able], surplus[able], deficit[able]
                count = vectors[q, level].astype(np.int64) + change
                key = node[able] * 256 + count
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                found = (keys[at] == key) & (count >= 0) & (count < 256)
                steps.append((q[found], at[found], s[found] + (change > 0), d[found] + (change < 0)))
            query, node, surplus, deficit = (np.concatenate(x) for x in zip(*steps, strict=True))
            leaf = counts[node] <= (LEAF if level < GROUPS - 1 else len(self.words))
            of.append(query[leaf])
            start.append(first[node[leaf]])
            size.append(counts[node[leaf]])
            query, node, surplus, deficit = query[~leaf], node[~leaf], surplus[~leaf], deficit[~leaf]
            if not len(query):
                break
        of, start, size = np.concatenate(of), np.concatenate(start), np.concatenate(size)
        ends = np.cumsum(size)
        stored = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)
        differing = np.bitwise_count(np.repeat(pair_bits(words)[of], size) ^ self.bits[stored])
        close = np.flatnonzero(differing <= 4)
        return np.repeat(of, size)[close], stored[close]


    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of searched and stored words that are one inserted, deleted or replaced character apart."""
        of, stored = self.candidates(words)
        length, first, last = _ends(words)
        longest = np.maximum(length[of], self.ends[0][stored])
        shortest = np.minimum(length[of], self.ends[0][stored])
        common = np.zeros(len(of), np.int64)
        for own, other in ((first, self.ends[1]), (last, self.ends[2])):
            differ = own[of] != other[stored]
            common += np.minimum(np.where(differ.any(1), differ.argmax(1), COMPARED), shortest)
        # Equal words have both ends in common, up to twice their length.
        near = (longest - shortest <= 1) & (common >= longest - 1) & ~((longest == shortest) & (common == 2 * longest))
        for i in np.flatnonzero(longest > COMPARED).tolist():
            near[i] = one_apart(words[of[i]], self.words[stored[i]])
        return of[near], stored[near]


def one_apart(a: str, b: str) -> bool:
    """True if the words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


_CHANGES = np.array([
    c for c in product((0, 1, -1), repeat=ROUTED) if c.count(1) <= 1 and c.count(-1) <= 1
])
_PLACES = 256 ** np.arange(ROUTED, dtype=np.int64)


def _route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words packed by cell: once where they are stored, and for every cell that they search."""
    for batch in batches:
        if not batch.num_rows:
            continue
        own = frequency_vectors(batch["word"].to_pylist())[:, :ROUTED].astype(np.int64)
        reached = own[:, None, :] + _CHANGES
        valid = ((reached >= 0) & (reached < 256)).all(2)
        word, change = np.nonzero(valid)
        for stored, rows, cells in ((True, np.arange(len(own)), own @ _PLACES), (False, word, reached[word, change] @ _PLACES)):
            order = np.argsort(cells, kind="stable")
            cell, first = np.unique(cells[order], return_index=True)
            taken, bounds = batch.take(pa.array(rows[order])), pa.array(np.append(first, len(order)).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "cell": cell, "stored": pa.array(np.full(len(cell), stored)),
                "words": pa.ListArray.from_arrays(bounds, taken["word"]), "counts": pa.ListArray.from_arrays(bounds, taken["n"]),
            })


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every searched word with near words in its cell: how many there are, and the most frequent of them."""
    place, trie, stored = None, None, {}
    for batch in batches:
        for row in range(batch.num_rows):
            here = tuple(batch[name][row].as_py() for name in ("cell", "block", "turn"))
            if here != place:
                place, trie, stored = here, None, {}
            words = batch["words"][row].as_py()
            if batch["stored"][row].as_py():
                stored.update(zip(words, batch["counts"][row].as_py(), strict=True))
            elif stored:
                trie = trie or LetterTrie(stored)
                for start in range(0, len(words), 5000):
                    yield _nearest(trie, words[start : start + 5000])


def _nearest(trie: LetterTrie, words: list[str]) -> pa.RecordBatch:
    of, stored = trie.near(words)
    order = np.argsort(of, kind="stable")
    searched, first, n = np.unique(of[order], return_index=True, return_counts=True)
    best = trie.preferred[np.minimum.reduceat(trie.place[stored[order]], first)] if len(first) else first
    return pa.RecordBatch.from_pydict({
        "word": pa.array([words[i] for i in searched], pa.string()), "n_near": n.astype(np.int64),
        "form_n": trie.counts[best], "form": pa.array([trie.words[i] for i in best], pa.string()),
    })


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``form_n`` and ``form`` for every distinct word (``word``, ``n``) with a word one character apart.

    ``form`` is the near word with the largest ``n``, the first in code-point order among equals.
    """
    packed = words.select("word", "n").mapInArrow(_route, "cell long, stored boolean, words array<string>, counts array<long>").checkpoint()
    held = lambda stored: F.sum(F.when(F.col("stored") == stored, F.size("words")).otherwise(0))
    sizes = packed.groupBy("cell").agg(
        F.ceil(held(True) / cell_words).cast("int").alias("blocks"), F.ceil(held(False) / cell_words).cast("int").alias("turns")
    ).filter("blocks > 0")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    one = lambda n: F.array(F.pmod(F.xxhash64("words"), F.col(n)).cast("int"))
    grid = packed.join(sizes, "cell")
    grid = grid.withColumn("block", F.explode(F.when(F.col("stored"), one("blocks")).otherwise(every("blocks"))))
    grid = grid.withColumn("turn", F.explode(F.when(F.col("stored"), every("turns")).otherwise(one("turns"))))
    place = ["cell", "block", "turn"]
    # Stored words come first in each place.
    ordered = grid.drop("blocks", "turns").repartition(*place).sortWithinPartitions(*place, F.desc("stored"))
    found = ordered.mapInArrow(_search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"
    )


def spelling_variants(
    documents: DataFrame, text: str = "text", min_chars: int = 5, min_count: int = 3, ratio: float = 2, cell_words: int = CELL_WORDS
) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of the texts.

    Words are distinct runs of letters of at least ``min_chars`` characters that occur ``min_count`` times or more.  A
    word's form is its most frequent near word if that is ``ratio`` times as frequent, else NULL; ``root`` is where
    forms lead in the end.  ``n_near`` counts near words.  NULL and empty texts have no words; repeated rows count.
    """
    counted = count_words(documents, text).filter((F.length("word") >= min_chars) & (F.col("n") >= min_count)).checkpoint()
    near = near_words(counted, cell_words)
    known = F.col("form_n") >= ratio * F.col("n")
    words = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(words.filter("form is not null").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def follow_forms(links: DataFrame) -> DataFrame:
    """Replace each word's ``root`` by where the chain of roots ends; every round doubles the steps taken."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        links = after.select("word", "root")
        if after.filter("next is not null").isEmpty():
            return links
