"""How the tokens of two tokenizers lie over each other in the same texts.

Tokens are rows of sparse matrices over the bytes that they cover.  The product of one tokenizer's matrix with the
other's transpose links overlapping tokens; where neither token goes on from one link to the next, both tokenizers end
a token, which cuts the text into groups.  Products over groups then link all tokens of a group.

Both tokenizers end a token at every single space between words, so texts are cut there, each distinct chunk is aligned
once in a task, and a product of documents by chunks with chunks by links gives each document's links.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm.text import leaves_no_memory, slices

#: Entries that a product expands at once.
EXPANDED = 1 << 22
#: Chunks that a task remembers.
REMEMBERED = 250_000
#: Id pairs whose counts are held in one place, and links looked up there by one task.
PART_PAIRS, PART_LINKS = 1_000_000, 16_000_000

SPACE = "▁"  # how word pieces write a space
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in compressed rows: row i has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> SparseRows:
        """From entries in any order; those with the same place are added up."""
        place = rows * (int(columns.max(initial=0)) + 1) + columns
        if (place[1:] <= place[:-1]).any():
            order = np.argsort(place)
            place = place[order]
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            rows, columns, values = rows[order[first]], columns[order[first]], np.add.reduceat(values[order], first)
        return cls(np.searchsorted(rows, np.arange(n_rows + 1)), columns, values)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def take(self, rows: np.ndarray) -> SparseRows:
        """Only these rows, in their order."""
        lengths = np.diff(self.starts)[rows]
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(self.starts[rows] - ends + lengths, lengths)
        return SparseRows(np.concatenate([[0], ends]), self.columns[at], self.values[at])

    def times(self, right: SparseRows) -> SparseRows:
        """The matrix product, row by row: each row adds up the rows of ``right`` that its columns name."""
        lengths = np.diff(right.starts)[self.columns]
        ends, own = np.concatenate([[0], np.cumsum(lengths)]), self.rows()
        done, first = [], 0
        while first < len(self.columns):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + EXPANDED, side="right")) - 1)
            some = slice(first, last)
            at = np.arange(ends[first], ends[last]) + np.repeat(right.starts[self.columns[some]] - ends[first:last], lengths[some])
            part = SparseRows.of(np.repeat(own[some], lengths[some]), right.columns[at], np.repeat(self.values[some], lengths[some]) * right.values[at], len(self.starts) - 1)
            done.append((part.rows(), part.columns, part.values))
            first = last
        if not done:
            return SparseRows(np.zeros(len(self.starts), np.int64), *[np.zeros(0, np.int64)] * 2)
        return SparseRows.of(*(np.concatenate(x) for x in zip(*done, strict=True)), len(self.starts) - 1)


def byte_symbols() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_count(pieces: str) -> int:
    """Vocabulary size of a ``sentencepiece`` model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces).get_piece_size()


class Aligner:
    """Aligns texts by a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B).

    Tokens of both may hold a space only at their start.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        symbols, n_a, self.n_b = byte_symbols(), self.a.get_vocab_size(), self.b.get_piece_size()
        tokens = [self.a.id_to_token(i) or "" for i in range(n_a)]
        self.a_bytes = [bytes([symbols[c] for c in t]) if all(c in symbols for c in t) else t.encode() for t in tokens]
        piece = lambda i: self.b.id_to_piece(i)
        self.b_bytes = [
            bytes([int(piece(i)[3:5], 16)]) if self.b.is_byte(i) else piece(i).replace(SPACE, " ").encode() for i in range(self.n_b)
        ]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.width = max(n_a, self.n_b)
        self.written = [f"{i}{end}" for end in ",|;" for i in range(self.width)]
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.uses, self.sizes = np.zeros(0, np.int64), np.zeros((0, 4), np.int64)
        self.links = SparseRows(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _forget(self) -> None:
        """Keep only short chunks that were used often, a quarter of what may be remembered at most."""
        names, least = list(self.known), 2
        useful = self.uses * (np.fromiter(map(len, names), np.int64, len(names)) <= 40)
        while (useful >= least).sum() > REMEMBERED // 4:
            least *= 2
        kept = np.flatnonzero(useful >= least)
        self.known = {names[i]: n for n, i in enumerate(kept.tolist())}
        self.groups = [self.groups[i] for i in kept.tolist()]
        self.uses, self.sizes, self.links = self.uses[kept], self.sizes[kept], self.links.take(kept)

    def _usable(self, chunks: list[str], every_a: list[list[int]], every_b: list[list[int]]) -> list[int]:
        """Positions of the chunks that both tokenizers restore exactly."""
        tokens_a, tokens_b = ([b"".join([known[t] for t in own]) for own in every] for known, every in ((self.a_bytes, every_a), (self.b_bytes, every_b)))
        if tokens_a == tokens_b and b"".join(tokens_a) == (" " + " ".join(chunks)).encode("utf-8", "replace"):
            return list(range(len(chunks)))
        return [i for i, (c, a, b) in enumerate(zip(chunks, tokens_a, tokens_b, strict=True)) if a == b == b" " + c.encode("utf-8", "replace")]

    def _learn(self, chunks: list[str]) -> None:
        """Align chunks that follow a space and remember their groups, sizes and links."""
        every_a = [e.ids for e in self.a.encode_batch_fast([" " + c for c in chunks], add_special_tokens=False)]
        every_b = self.b.encode(chunks, num_threads=1)
        usable = self._usable(chunks, every_a, every_b)
        groups: list[str | None] = [None] * len(chunks)
        sizes, rows = np.zeros((len(chunks), 4), np.int64), np.array(usable, np.int64)
        links = SparseRows(np.zeros(len(chunks) + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        if usable:
            a, b = (np.fromiter(chain.from_iterable([x[i] for i in usable]), np.int64) for x in (every_a, every_b))
            of_a, of_b = (np.repeat(rows, [len(x[i]) for i in usable]) for x in (every_a, every_b))
            group_a, group_b = self._groups(self.a_lengths[a], self.b_lengths[b])
            n_groups = int(group_a[-1]) + 1
            chunk_of = np.zeros(n_groups, np.int64)
            chunk_of[group_a] = of_a
            for i, own in enumerate((of_a, of_b, chunk_of)):
                sizes[:, i] = np.bincount(own, minlength=len(chunks))
            # Ids of a group linked with each other: distinct A ids by groups, times groups by distinct B ids.
            by_group = SparseRows.of(group_a, a, np.ones(len(a), np.int64), n_groups)
            left = SparseRows(np.arange(len(by_group.columns) + 1), by_group.rows(), by_group.values)
            linked = left.times(SparseRows.of(group_b, b, np.ones(len(b), np.int64), n_groups))
            of = linked.rows()
            links = SparseRows.of(
                chunk_of[left.columns[of]], by_group.columns[of] * self.n_b + linked.columns, linked.values, len(chunks)
            )
            sizes[:, 3] = np.bincount(links.rows(), links.values, len(chunks))
            for i, text in zip(usable, self._spelled(a, b, group_a, group_b, of_a, of_b), strict=True):
                groups[i] = text
        start = len(self.known)
        self.known.update((c, start + i) for i, c in enumerate(chunks))
        self.groups += groups
        self.uses, self.sizes = np.append(self.uses, np.zeros(len(chunks), np.int64)), np.concatenate([self.sizes, sizes])
        self.links = SparseRows(
            np.concatenate([self.links.starts, links.starts[1:] + self.links.starts[-1]]),
            np.concatenate([self.links.columns, links.columns]), np.concatenate([self.links.values, links.values]),
        )

    @staticmethod
    def _groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of every token, from how many bytes each covers."""
        n_bytes = int(a_lengths.sum())
        every = np.arange(n_bytes + 1)
        a_by_byte = SparseRows(np.concatenate([[0], np.cumsum(a_lengths)]), every[:-1], np.ones(n_bytes, np.int64))
        byte_by_b = SparseRows(every, np.repeat(np.arange(len(b_lengths)), b_lengths), np.ones(n_bytes, np.int64))
        overlap = a_by_byte.times(byte_by_b)
        a, b = overlap.rows(), overlap.columns
        group = np.concatenate([[0], np.cumsum((a[1:] != a[:-1]) & (b[1:] != b[:-1]))])
        return group[overlap.starts[:-1]], group[np.searchsorted(b, np.arange(len(b_lengths)))]

    def _spelled(self, a, b, group_a, group_b, of_a, of_b) -> Iterator[str]:
        """Each chunk's groups as text, every one closed by a semicolon."""
        closes = lambda group: np.append(group[1:] != group[:-1], True)
        which = np.concatenate([a + self.width * closes(group_a), b + 2 * self.width * closes(group_b)])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        chunk = np.concatenate([of_a, of_b])[order]
        bounds = [0, *(np.flatnonzero(chunk[1:] != chunk[:-1]) + 1).tolist(), len(chunk)]
        spelled = [self.written[i] for i in which[order].tolist()]
        return ("".join(spelled[s:e]) for s, e in zip(bounds[:-1], bounds[1:], strict=True))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], SparseRows]:
        """For each text: numbers of A tokens, B tokens, groups and links; its groups; and how often it links each id pair."""
        parts = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        every = set().union(*parts)
        missing = every.difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED:
            self._forget()
            missing = every.difference(self.known)
        if missing:
            self._learn(list(missing))
        numbers = [[self.known[c] for c in p] for p in parts]
        groups = [[self.groups[i] for i in own] for own in numbers]
        for i, own in enumerate(groups):
            if None in own:
                numbers[i], groups[i] = [], []
        chunks = np.fromiter(chain.from_iterable(numbers), np.int64)
        documents = SparseRows.of(np.repeat(np.arange(len(parts)), [len(n) for n in numbers]), chunks, np.ones(len(chunks), np.int64), len(parts))
        self.uses += np.bincount(chunks, minlength=len(self.uses))
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.sizes[documents.columns] * documents.values[:, None], axis=0)])
        return np.diff(totals[documents.starts], axis=0), ["".join(own)[:-1] for own in groups], documents.times(self.links)


def align_documents(documents: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over every whole text.

    ``byte_level`` is a byte-level ``tokenizers`` file (A), ``pieces`` a ``sentencepiece`` model (B); each text is read
    after a space.  Columns: ``doc_id``; ``row``, a number of its own for every row; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``groups``, the ids by groups as in ``a1,a2|b1;a3|b2``; ``pairs`` and ``times``, the distinct linked
    ids (A id times B's vocabulary size, plus B id) and how often each is linked, as packed 64-bit and 32-bit numbers.
    Texts that are NULL, empty or not restored exactly by both tokenizers have no tokens.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    for path in (byte_level, pieces):
        rows.sparkSession.sparkContext.addFile(path)
    names = os.path.basename(byte_level), os.path.basename(pieces)

    @leaves_no_memory
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(*map(SparkFiles.get, names)), TaskContext.get().partitionId() << 36
        for batch in slices(batches, 200):
            sizes, groups, links = aligner.align(batch["text"].to_pylist())
            cut = lambda x: pa.array([x[s:e].tobytes() for s, e in zip(links.starts[:-1], links.starts[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "row": np.arange(row, row + batch.num_rows),
                **{name: sizes[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                "groups": pa.array(groups, pa.string()), "pairs": cut(links.columns), "times": cut(links.values.astype(np.uint32)),
            })
            row += batch.num_rows

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        align, f"doc_id {kind}, row long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
    )


def count_pairs(aligned: DataFrame, n_b: int) -> DataFrame:
    """``pair``, ``n`` (documents that link it) and ``best`` (no pair with the same A id has more) of all linked ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pair, "n": n.astype(np.int64)})

    counted = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / n_b)))
    return counted.select("pair", "n", (F.col("n") == most).alias("best"))


def score_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``row``, ``n_best`` (links of a best pair) and ``count_sum`` (counts of all links) of each row with links.

    ``aligned`` must be stored, so that ``row`` stays as it is.  Pairs and links are dealt by pair, in parts that fit
    into a task; a part with many links is looked up by several tasks.
    """
    pairs = pairs.checkpoint()
    size = pairs.agg(F.count("*").alias("pairs"), F.coalesce(F.sum("n"), F.lit(0)).alias("links")).first()
    parts = max(1, -(-size["pairs"] // PART_PAIRS))
    turns = max(1, -(-size["links"] // (parts * PART_LINKS)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, 2000), TaskContext.get().partitionId()):
            lengths = np.array([len(p) // 8 for p in batch["pairs"].to_pylist()], np.int64)
            pair, times = (np.frombuffer(b"".join(batch[c].to_pylist()), t) for c, t in (("pairs", np.int64), ("times", np.uint32)))
            row = np.repeat(batch["row"].to_numpy(), lengths)
            for part in range(parts):
                own = np.flatnonzero(pair % parts == part)
                first = np.flatnonzero(np.concatenate([[True], row[own][1:] != row[own][:-1]])) if len(own) else own
                packed = {"pairs": pair[own], "times": times[own], "rows": row[own][first], "starts": first}
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "turn": pa.array([number % turns], pa.int32()), "table": pa.array([False]),
                    **{name: pa.array([x.tobytes()], pa.binary()) for name, x in packed.items()},
                })

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(parts):
                own = batch.filter(pa.array(batch["pair"].to_numpy() % parts == part))
                value = 2 * own["n"].to_numpy() + own["best"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "pairs": pa.array([own["pair"].to_numpy().tobytes()], pa.binary()),
                    "times": pa.array([value.astype(np.int64).tobytes()], pa.binary()),
                })

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, known, values, held = None, None, None, []
        for batch in batches:
            for i in range(batch.num_rows):
                x = {c: batch[c][i].as_py() for c in batch.schema.names}
                if (x["part"], x["turn"]) != place:
                    place, known, held = (x["part"], x["turn"]), None, []
                if x["table"]:
                    held.append((np.frombuffer(x["pairs"], np.int64), np.frombuffer(x["times"], np.int64)))
                    continue
                if not x["rows"]:
                    continue
                if known is None:
                    known, values = (np.concatenate(c) for c in zip(*held, strict=True))
                    order = np.argsort(known)
                    known, values, held = known[order], values[order], []
                times, starts = np.frombuffer(x["times"], np.uint32).astype(np.int64), np.frombuffer(x["starts"], np.int64)
                value = values[np.searchsorted(known, np.frombuffer(x["pairs"], np.int64))]
                yield pa.RecordBatch.from_pydict({
                    "row": np.frombuffer(x["rows"], np.int64), "n_best": np.add.reduceat((value & 1) * times, starts),
                    "count_sum": np.add.reduceat((value >> 1) * times, starts),
                })

    columns = "pairs binary, times binary"
    links = aligned.select("row", "pairs", "times").mapInArrow(deal, f"part int, turn int, table boolean, {columns}, rows binary, starts binary")
    none = F.lit(None).cast("binary")
    table = pairs.mapInArrow(pack, f"part int, {columns}").select(
        "part", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"), F.lit(True).alias("table"), "pairs", "times",
        none.alias("rows"), none.alias("starts"),
    )
    # The counts come first in each place.
    met = links.union(table).repartition("part", "turn").sortWithinPartitions("part", "turn", F.desc("table"))
    scored = met.mapInArrow(score, "row long, n_best long, count_sum long")
    return scored.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
