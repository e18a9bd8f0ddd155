"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its 5-word shingles.  Its signature holds 32 symbols of 16
bits, cut into 8 chunks of 4.  Two signatures that differ in at most 15 symbols have
a chunk with at most one difference (pigeonhole), so each chunk is indexed once for
each symbol left out, and such a pair always shares a key.  At a similarity of 0.85 a
pair differs in 5 of 32 symbols on average; more than 15 happen about twice in a million.

Pairs that share a key are confirmed on their full shingle sets, in cells of bounded
size.  First every document meets the smallest id that it shares a key with, which
joins large groups of copies in one step.  Then only documents of one key that are not
yet joined meet each other.  Cells report links that join something, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.components import connected_components
from lograft.llm.text import distinct, hashed_words, leaves_no_memory, slices

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS = 8, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Signatures up to this distance always share a key.
MOST_DIFFERENT = 2 * CHUNKS - 1
#: Documents, and shingles of all of them, that one block of a cell holds on average at most; a cell has one or two blocks.
CELL, CELL_SHINGLES = 512, 2_000_000
#: The same number where all documents of a key meet: each is repeated once for each block, so blocks are larger.
FAMILY = 2048

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 32, (SYMBOLS, 2), np.uint32) | np.uint32(1)


def _word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass").lower()) or 1 if word else 0  # bytes: A-Z only


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _PRIME
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its 5-word shingles.

    Words are separated by ASCII white space, with A-Z in lower case.  Fewer than five words form one shingle;
    without words the set is empty.
    """
    words, ends = hashed_words(texts, _word_hash)
    spans = np.zeros(len(words), np.uint64)
    if len(words) >= SHINGLE_WORDS:
        n = len(words) - SHINGLE_WORDS + 1
        for k in range(SHINGLE_WORDS):
            spans[:n] = _mix(spans[:n] + words[k : n + k])
    sets = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(distinct(spans[start : end - SHINGLE_WORDS + 1]))
        else:
            whole = np.zeros(min(end - start, 1), np.uint64)
            for word in words[start:end]:
                whole = _mix(whole + word)
            sets.append(whole)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit MinHash symbols for each set; zeros for an empty one."""
    out = np.zeros((len(sets), SYMBOLS), np.uint16)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        shingles = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        for k, (first, second) in enumerate(_MULTIPLIERS):
            h = shingles * first
            h ^= h >> np.uint32(15)
            h *= second
            out[full, k] = (np.minimum.reduceat(h, starts) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


@leaves_no_memory
def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch["text"])
        chunks = signatures(sets).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "content": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            "signature": pa.array(chunks.tolist(), pa.list_(pa.int64())),
        })


def _keys(signature: F.Column) -> F.Column:
    """One key for each chunk and each symbol of it left out, with its number in the lowest bits."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_SYMBOLS):
            rest = signature[chunk].bitwiseAND(F.lit(~(0xFFFF << 16 * left_out) if left_out < 3 else 0xFFFFFFFFFFFF).cast("long"))
            number = chunk * CHUNK_SYMBOLS + left_out
            keys.append(F.xxhash64(rest, F.lit(number)).bitwiseAND(F.lit(-SYMBOLS)).bitwiseOR(F.lit(number)))
    return F.array(*keys)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Runs of rows with equal keys, across batches; rows come sorted by the keys."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(max(batch.num_rows - 1, 0), bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        bounds = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if start == end:
                continue
            key = tuple(c[start] for c in columns)
            if held and key != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int, joined: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join documents whose sets share at least ``percent`` per cent of their union.

    Enough links are returned to connect all that such pairs connect.  ``joined`` numbers groups known to be connected.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(ids)) if joined is None else np.unique(joined, return_inverse=True)[1]
    if len(ids) == 2:
        common = np.intersect1d(*sets, assume_unique=True).size
        close = group[0] != group[1] and 100 * common >= percent * (sizes.sum() - common)
        return [(int(ids[0]), int(ids[1]))] if close else []
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(shingle, kind="stable")
    holders, first = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    links = []
    for i in range(len(ids) - 1):
        if (group == group[i]).all():
            break
        own = shingle[starts[i] : starts[i + 1]]
        lengths = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[at], minlength=len(ids))
        close = (100 * common >= percent * (sizes + sizes[i] - common)) & (group != group[i])
        for j in np.flatnonzero(close):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _confirm(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) within each cell; ``cells`` has ``cell``, ``part``, ``id`` and ``label``."""

    @leaves_no_memory
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for _, rows in _groups(batches, ["cell", "part"]):
            members = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
            if len(members) > 1:
                links += link_sets(rows["id"].to_numpy(), members, percent, rows["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({
            "a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())
        })

    rows = cells.join(sets, "id").select("cell", "part", "id", "label", "shingles")
    return rows.repartition("cell", "part").sortWithinPartitions("cell", "part", "id").mapInArrow(link, "a long, b long")


@leaves_no_memory
def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each key's documents, those with a close signature in another group, unless a lower key brings the two together."""
    for (key, part), rows in _groups(batches, ["key", "part"]):
        labels = rows["label"].to_numpy()
        if (labels == labels[0]).all():
            continue
        symbols = np.array(rows["signature"].to_pylist(), np.int64).view(np.uint16)
        number = int(key) & (SYMBOLS - 1)
        keep = np.zeros(len(labels), bool)
        for i in range(len(labels) - 1):
            differ = (symbols[i + 1 :] != symbols[i]).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
            by_chunk = differ.sum(2)
            chunk = (by_chunk <= 1).argmax(1)
            here = differ[np.arange(len(differ)), chunk]
            lowest = chunk * CHUNK_SYMBOLS + here.argmax(1)
            meet = (lowest == number) & (by_chunk.sum(1) <= MOST_DIFFERENT) & (labels[i + 1 :] != labels[i])
            if meet.any():
                keep[i] = True
                keep[i + 1 :] |= meet
        if keep.any():
            n = int(keep.sum())
            yield pa.RecordBatch.from_pydict({
                "cell": np.full(n, key, np.int64), "part": np.full(n, part, np.int64),
                "id": rows["id"].to_numpy()[keep], "label": labels[keep],
            })


def _blocks(most: int) -> F.Column:
    """How many blocks of ``most`` documents a group needs, or more by their ``size`` in shingles."""
    return F.greatest(F.ceil(F.count("*") / most), F.ceil(F.sum("size") / CELL_SHINGLES)).alias("blocks")


def _in_parts(rows: DataFrame, key: str) -> DataFrame:
    """Give rows of keys that need several blocks a ``part`` for each pair of blocks, so that all still meet."""
    blocks = rows.groupBy(key).agg(_blocks(FAMILY))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    return rows.join(blocks, key).withColumn("part", F.explode(pairs)).drop("blocks")


def near_duplicates(documents: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if their shingle sets share at least ``percent`` per cent of their union; ``component_id`` is
    the smallest id that links lead to and ``kept`` marks the document with that id.  Empty and NULL texts are linked
    with nothing.  Repeated rows are each returned.  Ids are integers; a NULL id has a NULL component unless its text
    is near another's, and is never kept.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = source.mapInArrow(_signed, "doc_id long, n_shingles long, content binary, signature array<long>").checkpoint()
    # Equal sets are one document from here on, called by its smallest id.
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")
    )
    # One id may have several texts; then the id is one document that has all of them, and links of each count.
    keys = classes.select("id", "n_shingles", F.explode(_keys(F.col("signature"))).alias("key"))
    keyed = keys.groupBy("id", "key").agg(F.sum("n_shingles").alias("size"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = keyed.join(shared, "key").select("key", "id", "first", "size").checkpoint()

    wanted = members.select("id").distinct()
    sets = _full_sets(source, wanted).checkpoint()

    # Each document meets the first one of its keys.  A block of a large group has its own copy of the first.
    met = members.filter("id != first").groupBy(F.col("first").alias("cell"), "id").agg(F.max("size").alias("size"))
    blocks = met.groupBy("cell").agg(_blocks(CELL))
    met = met.join(blocks, "cell").select("cell", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("part"), "id")
    cells = met.union(met.select("cell", "part", F.col("cell").alias("id")).distinct())
    links = _confirm(cells.withColumn("label", F.col("id")), sets, percent).checkpoint()
    joined = connected_components(links)

    # Keys whose documents are not all joined by now: compare signatures, then full sets, across groups.
    labelled = members.join(joined, "id", "left").select("key", "id", "size", F.coalesce("label", "id").alias("label"))
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    signature = classes.groupBy("id").agg(F.first("signature").alias("signature"))
    rest = _in_parts(labelled.join(open_keys.select("key"), "key"), "key").join(signature, "id")
    apart = (
        rest.select("key", "part", "id", "label", "signature").repartition("key", "part")
        .sortWithinPartitions("key", "part", "id").mapInArrow(_apart, "cell long, part long, id long, label long")
    )
    links = links.union(_confirm(apart, sets, percent)).checkpoint()
    labels = connected_components(links)

    named = classes.select("content", "id").join(labels, "id", "left").select("content", F.coalesce("label", "id").alias("label"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "doc_id")).otherwise(F.col("doc_id"))
    return signed.join(named, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"),
    )


def _full_sets(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle set of each wanted ``id``, as packed 64-bit hashes."""

    @leaves_no_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = pa.array([s.tobytes() or None for s in shingle_sets(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_pydict({"id": batch["doc_id"], "shingles": packed})

    texts = source.join(wanted, source["doc_id"] == wanted["id"], "left_semi")
    return texts.mapInArrow(pack, "id long, shingles binary").filter("shingles is not null")
