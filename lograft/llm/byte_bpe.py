"""Byte-level BPE encoding and decoding with a rank file.

A piece of text starts as single bytes.  While a neighbouring pair forms a known
token, the pair of lowest rank (the leftmost, if several) is merged.  A segment tree
over the byte positions holds the lowest rank and its position, so each merge costs a
few updates along the tree instead of a new search through the piece.  Pieces of
similar length go through their trees side by side, one row each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.text import slices

#: How text is split before merging; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded chunks that a worker remembers.
REMEMBERED = 500_000
#: Longest piece, in bytes, that is merged side by side with others.
SIDE_BY_SIDE = 64
_NONE = np.int64(1) << np.int64(62)


class BytePairs:
    """Encoder and decoder for one set of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern)
        #: A space between two other characters begins a piece, whatever surrounds it.
        self.spaces = regex.compile(r"(?<!\s) (?!\s)")
        #: What ``\s`` matches; ``str.isspace`` also counts the separators U+001C to U+001F.
        self.white = frozenset(regex.findall(r"\s", "".join(map(chr, range(0x3001)))))
        self.tokens = {i: t for t, i in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[t[:k]] << 32) | ranks[t[k:]]: i
            for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes | None] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair forms, which is also its rank; ``_NONE`` if it forms none or an end is missing."""
        if not len(self.pairs):
            return np.full(len(left), _NONE)
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit numbers; all pieces have the same tree size (see ``encode_pieces``)."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = 1 << (int(lengths.max()) - 1).bit_length()
        rows = np.arange(len(pieces))
        token = np.full((len(pieces), width + 1), -1, np.int64)  # -1 beyond the end and where a merge took a byte away
        token[np.arange(width + 1) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = np.tile(np.arange(-1, width), (len(pieces), 1))
        # A node holds rank and position in one number, so that the lowest is the leftmost of the lowest rank.
        tree = np.full((len(pieces), 2 * width), _NONE, np.int64)
        place = np.arange(width)
        rank = self._rank(token[:, :-1].ravel(), token[:, 1:].ravel()).reshape(len(pieces), width)
        tree[:, width:] = np.where(rank < _NONE, rank * width + place, _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(r: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
            node = at + width
            tree[r, node] = np.where(rank < _NONE, rank * width + at, _NONE)
            while node[0] > 1:  # all leaves are equally deep
                node = node >> 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])

        rows = rows[tree[:, 1] < _NONE]
        while len(rows):
            best = tree[rows, 1]
            left = best % width
            right = after[rows, left]
            following = after[rows, right]
            token[rows, left], token[rows, right] = best // width, -1
            after[rows, left] = following
            inside = following <= width
            before[rows[inside], following[inside]] = left[inside]
            update(rows, right, np.full(len(rows), _NONE))
            update(rows, left, self._rank(token[rows, left], token[rows, np.minimum(following, width)]))
            previous = before[rows, left]
            some = previous >= 0
            if some.any():
                r, p = rows[some], previous[some]
                update(r, p, self._rank(token[r, p], token[r, left[some]]))
            rows = rows[tree[rows, 1] < _NONE]
        left = token >= 0
        packed = token[left].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left.sum(1))).tolist()
        return [packed[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=True)]

    def merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece, whose merges follow each other anyway."""
        width = 1 << (len(piece) - 1).bit_length()
        token = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        ranks, nothing = self.ranks, (1 << 62)
        text = [piece[i : i + 1] for i in range(len(piece))]

        def pair(left: int) -> int:
            right = after[left]
            rank = ranks.get(text[left] + text[right]) if right < len(token) else None
            return nothing if rank is None else rank * width + left

        tree = [nothing] * width + [pair(i) for i in range(len(token))] + [nothing] * (width - len(token))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                low = a if a < b else b
                if tree[node] == low:
                    break
                tree[node] = low

        while tree[1] < nothing:
            rank, left = divmod(tree[1], width)
            right = after[left]
            token[left], text[left], after[left] = rank, text[left] + text[right], after[right]
            token[right] = -1
            if after[left] < len(token):
                before[after[left]] = left
            update(right, nothing)
            update(left, pair(left))
            if before[left] >= 0:
                update(before[left], pair(before[left]))
        return np.array([t for t in token if t >= 0], "<u4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece.  A piece that is itself a token is not merged."""
        out = [b""] * len(pieces)
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > SIDE_BY_SIDE:
                out[i] = self.merge_long(piece)
            else:
                by_size.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for size, members in by_size.items():
            step = max(1, (1 << 18) >> size)  # bounds the trees held at once
            for k in range(0, len(members), step):
                some = members[k : k + step]
                for i, ids in zip(some, self.merge([pieces[i] for i in some]), strict=True):
                    out[i] = ids
        return out

    def _keys(self, text: str) -> list[str]:
        """Chunks of any text that can be encoded apart, named as in ``_learn``."""
        parts = self.spaces.split(text)
        if len(parts) > 1:
            parts[-1] = "   " + parts[-1]  # it may end in white space
        parts[0] = "  " + parts[0]
        return parts

    def _learn(self, texts: list[list[str]]) -> None:
        """Encode and remember the chunks of these texts.

        A key stands for itself after a space, or, if it begins with two spaces, for what follows those.  A key of
        the first kind that is empty or has white space at an end stands for nothing: its ids depend on what
        surrounds it.
        """
        every = set().union(*texts)
        keys = every.difference(self.known)
        if len(self.known) + len(keys) > REMEMBERED:
            self.known.clear()
            keys = every
        self.known.update(dict.fromkeys(keys))
        usable = [k for k in keys if k[:2] == "  " or (k and k[0] not in self.white and k[-1] not in self.white)]
        find = self.split.findall
        split = [find(k[2:] if k[:2] == "  " else " " + k) for k in usable]
        distinct = list({p for pieces in split for p in pieces})
        ids = dict(zip(distinct, self.encode_pieces([p.encode("utf-8", "replace") for p in distinct]), strict=True))
        self.known.update(zip(usable, [b"".join([ids[p] for p in pieces]) for pieces in split], strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; NULL is an empty text."""
        # Cutting at every space is right unless white space meets white space there.
        parts = [("  " + (text or "")).split(" ") for text in texts]
        for p in parts:
            p[:3] = ["  " + p[2]]
        self._learn(parts)
        get = self.known.__getitem__
        packed: list[bytes | None] = []
        for p in parts:
            try:
                packed.append(None if p[0][-1] in self.white and len(p) > 1 else b"".join(map(get, p)))
            except TypeError:  # a chunk that stands for nothing
                packed.append(None)
        again = [i for i, ids in enumerate(packed) if ids is None]
        parts = [self._keys(texts[i]) for i in again]
        self._learn(parts)
        for i, p in zip(again, parts, strict=True):
            packed[i] = b"".join(map(get, p))
        return [np.frombuffer(ids, "<u4") for ids in packed]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in (line.split() for line in lines if line.strip())}


@cache
def _shipped(name: str) -> BytePairs:
    """One encoder for each worker process."""
    return BytePairs(read_ranks(SparkFiles.get(name)))


def encode_documents(documents: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the ids' bytes) of every row, from its whole text.

    ``ranks_file`` is a path on the driver; Spark ships the file to the executors.  NULL and empty texts have no ids.
    Repeated rows give repeated results.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _shipped(name)
        for batch in slices(batches):
            ids = coder.encode(batch["text"].to_pylist())
            offsets = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(offsets, flat),
                "decoded": pa.array([coder.decode(i) for i in ids], pa.binary()),
            })

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded binary")
