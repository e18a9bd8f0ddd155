"""Secrets in texts: fixed patterns, and a small convolutional network for what they miss.

The network reads every token that may be a secret together with the characters around
it.  It is trained on credentials that a pattern finds, without their keywords, against
tokens of which nothing is known: most are harmless, but some are secrets too.  Its scores
are calibrated, and the threshold still finds a set share of known secrets.
"""

from __future__ import annotations

import pickle
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.text import leaves_no_memory, slices
from lograft.session import run_folder, through_files

#: Kinds of findings in the order in which they are listed, with the shortest value that counts.
#: The last group of each pattern is its value.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"(?<![0-9a-f])([0-9a-f]{16,})"), 16),
}
LEARNED = "learned"
#: Patterns whose values are certainly secrets, and what gives such a value away at its beginning.
CREDENTIALS = {
    "assign": re.compile(r"(?:password|passwd|secret|token|api_?key)=", re.I | re.A),
    "access": re.compile("AKIA"),
}
_NAME = string.ascii_letters + string.digits + "_-.\"'"  # characters of a name that ends in a keyword
#: Tokens that may be secrets: as many characters of the usual alphabets as an assigned value needs.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{12,}")

TOKEN_CHARS, SIDE_CHARS = 40, 24
WINDOW = TOKEN_CHARS + 2 * SIDE_CHARS
STEP_CHARS = 8  # from one window of a long token to the next
#: Passes over few findings.  Many are dealt to so many rounds at most, so that each has its turn.
ROUNDS = 30
FINDINGS_PER_TASK = 5_000
LEAST_RECALL = 0.99
_ALPHABET = 98  # printable ASCII, then all others, then nothing
_WIDTH, _FILTERS = 5, 24
#: Where a filter may begin before, in and after the token.
_ZONES = [(0, SIDE_CHARS), (SIDE_CHARS, SIDE_CHARS + TOKEN_CHARS), (SIDE_CHARS + TOKEN_CHARS - _WIDTH, WINDOW - _WIDTH + 1)]

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of each pattern's findings in order of their start; matches never overlap within a kind."""
    found = []
    for order, (kind, (pattern, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end() - m.start(m.lastindex) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _windows(before: str, token: str, after: str) -> list[bytes]:
    """Coded windows that together show a whole token and the characters around it; a short token has one, filled up."""
    sides = before[-SIDE_CHARS:].rjust(SIDE_CHARS, "\0"), after[:SIDE_CHARS].ljust(SIDE_CHARS, "\0")
    whole = sides[0] + token.ljust(TOKEN_CHARS, "\0") + sides[1]
    coded = bytes(97 if c == "\0" else ord(c) - 32 if " " <= c <= "~" else 96 for c in whole)
    last = len(coded) - WINDOW
    return [coded[i : i + WINDOW] for i in (*range(0, last, STEP_CHARS), last)]


def candidate_windows(text: str, known: list[Span]) -> list[tuple[int, int, bytes]]:
    """Start, end and coded windows, end to end, of each candidate token that the known spans don't cover completely."""
    starts, ends = [], []  # of what they cover together
    for _, start, end in known:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    assigned = [s[1] for s in known if s[0] == "assign"], [s[2] for s in known if s[0] == "assign"]
    out = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        at = bisect_right(assigned[1], start)
        if at < len(assigned[0]) and assigned[0][at] < end:  # an assigned value reaches the token's end; the rest stands alone
            end = assigned[0][at]
            if end <= start or not CANDIDATE.fullmatch(text, start, end):
                continue
        at = bisect_right(starts, start) - 1
        if at < 0 or ends[at] < end:
            windows = _windows(text[max(0, start - SIDE_CHARS) : start], text[start:end], text[end : end + SIDE_CHARS])
            out.append((start, end, b"".join(windows)))
    return out


def credential_windows(text: str) -> list[bytes]:
    """Coded windows of the credentials that a pattern finds, without the words, signs and quotes by which it finds them.

    What is left looks like a secret that no pattern finds, so the network can't rely on the keyword.
    """
    out = []
    for kind, keyword in CREDENTIALS.items():
        pattern, least = PATTERNS[kind]
        for m in pattern.finditer(text):
            value = m[m.lastindex]
            if len(value) < least:
                continue
            while inner := keyword.match(value):
                value = value[inner.end() :]
            if CANDIDATE.fullmatch(value):
                before = text[max(0, m.start() - 3 * SIDE_CHARS) : m.start()].rstrip(_NAME)
                after = text[m.end() : m.end() + SIDE_CHARS + 1]
                out += _windows(before, value, after[1:] if after[:1] in ("'", '"') else after)
    return out


@dataclass(frozen=True)
class SecretModel:
    """A convolution over characters, the highest response of each filter in each of three zones, and a logistic layer."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _total(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at each place."""
        n = WINDOW - _WIDTH + 1
        return sum(self.filters[k].take(windows[:, k : k + n], 0) for k in range(_WIDTH)) + self.offsets

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter before, in and after the token, and where it is."""
        total = self._total(windows)
        at = np.stack([total[:, a:b].argmax(1) + a for a, b in _ZONES], 1)
        top = np.take_along_axis(total, at.reshape(len(windows), -1, _FILTERS), 1)
        return np.maximum(top, 0), at

    def raw(self, windows: np.ndarray) -> np.ndarray:
        some = (windows[i : i + 64] for i in range(0, max(1, len(windows)), 64))  # their responses fit a processor's cache
        tops = (np.stack([total[:, a:b].max(1) for a, b in _ZONES], 1) for total in map(self._total, some))
        return np.concatenate([(np.maximum(top, 0) * self.weights).sum((1, 2)) for top in tops]) + self.bias

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated probability that each token is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(windows) + self.shift, -35, 35)))


#: Runs a task on windows, their labels and which of them are held out, and lists its results.  Findings may lie in many
#: parts, which give a result each; with a round's number, only those meant for that round are taken.
Each = Callable[..., list]


def fit_secret_model(windows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, least_recall: float = LEAST_RECALL) -> SecretModel:
    """Train on four fifths of the findings; calibrate and set the threshold on the rest.

    Label 1 is a known secret, 0 a token of which nothing is known.  Tokens of the second kind that score
    nearer to the usual known secret than to the usual unknown token may be secrets: the model is trained again without them.
    With under ten findings of either label nothing can be learned, and the model finds nothing.
    """
    held = np.zeros(len(labels), bool)
    held[np.random.default_rng(11).permutation(len(labels))[::5]] = True
    return _fitted(lambda task, turn=None: [task(windows, labels, held)], rounds, least_recall)


def _fitted(each: Each, rounds: int, least_recall: float) -> SecretModel:
    """The same for findings in one or many parts."""
    if min(np.sum(each(lambda windows, labels, held: [(labels == 0).sum(), (labels == 1).sum()]) or [[0, 0]], 0)) < 10:
        return _untrained()
    first = _trained(each, rounds, lambda windows, labels: np.ones(len(labels), bool))
    scores = _counted_scores(each, lambda windows, labels, held: (first.raw(windows), labels))
    cut = (_median(scores, 1) + _median(scores, 0)) / 2
    clear = lambda windows, labels: (labels == 1) | (first.raw(windows) < cut)
    raw, labels, counts = scores
    unclear = counts[(labels == 0) & (raw >= cut)].sum()
    if not unclear or counts[labels == 0].sum() - unclear < 10:
        model, clear = first, lambda windows, labels: np.ones(len(labels), bool)
    else:
        model = _trained(each, rounds, clear)

    def rest(windows: np.ndarray, labels: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows, labels = windows[held], labels[held]
        used = clear(windows, labels)
        return model.raw(windows[used]), labels[used]

    return _calibrated(model, *_counted_scores(each, rest), least_recall)


def _untrained() -> SecretModel:
    rng = np.random.default_rng(11)
    filters = rng.normal(0, 0.1, (_WIDTH, _ALPHABET, _FILTERS)).astype(np.float32)
    return SecretModel(filters, np.zeros(_FILTERS, np.float32), rng.normal(0, 0.1, (3, _FILTERS)).astype(np.float32), 0.0)


def _trained(each: Each, rounds: int, used: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> SecretModel:
    """A model trained on the findings that are used and not held out: each part goes on from the mean of all parts' models."""
    model = _untrained()
    for turn in range(rounds):

        def teach(windows: np.ndarray, labels: np.ndarray, held: np.ndarray) -> tuple[int, SecretModel]:
            windows, labels = windows[~held], labels[~held]
            kept = used(windows, labels)
            return int(kept.sum()), _taught(model, windows[kept], labels[kept], turn)

        parts = [(n, part) for n, part in each(teach, turn) if part is not None]
        if parts:
            sizes = [n for n, _ in parts]
            mean = lambda name: np.average([getattr(part, name) for _, part in parts], axis=0, weights=sizes).astype(np.float32)
            model = SecretModel(mean("filters"), mean("offsets"), mean("weights"), float(mean("bias")))
    return model


def _taught(model: SecretModel, windows: np.ndarray, labels: np.ndarray, turn: int) -> SecretModel | None:
    """The model after one pass over these findings, or None if they have one label only.

    Every batch holds both labels and gives them the same weight; the rarer findings come as often as that takes.
    """
    rng = np.random.default_rng(turn)
    few, many = sorted((rng.permutation(np.flatnonzero(labels == label)) for label in (0, 1)), key=len)
    if not len(few):
        return None
    n = max(1, len(many) // 48)
    few = np.resize(few, max(len(few), 16 * n))
    rate = 0.2
    for some in zip(np.array_split(many, n), np.array_split(few, n), strict=True):
        batch, weight = np.concatenate(some), np.repeat([0.5 / len(s) for s in some], [len(s) for s in some])
        x = windows[batch]
        top, at = model.responses(x)
        score = (top * model.weights).sum((1, 2)) + model.bias
        error = ((1 / (1 + np.exp(-np.clip(score, -35, 35))) - labels[batch]) * weight).astype(np.float32)
        back = error[:, None, None] * model.weights * (top > 0)
        change = np.zeros_like(model.filters)
        for k in range(_WIDTH):
            character = np.take_along_axis(x, (at + k).reshape(len(x), -1), 1).reshape(at.shape)
            np.add.at(change[k].reshape(-1), (character.astype(np.int64) * _FILTERS + np.arange(_FILTERS)).ravel(), back.ravel())
        weights = model.weights - rate * ((top * error[:, None, None]).sum(0) + 1e-4 * model.weights)
        model = SecretModel(
            model.filters - rate * change, model.offsets - rate * back.sum((0, 1)), weights, model.bias - rate * float(error.sum())
        )
    return model


def _counted_scores(each: Each, score: Callable[..., tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Raw scores, rounded down to a 256th, with their labels and how many findings have them."""

    def count(*findings: np.ndarray) -> np.ndarray:
        raw, labels = score(*findings)
        steps = np.floor(np.clip(raw, -100, 100) * 256).astype(np.int64)
        return np.stack(np.unique(2 * steps + labels, return_counts=True))

    keys, counts = np.concatenate([np.zeros((2, 0), np.int64), *each(count)], 1)
    keys, place = np.unique(keys, return_inverse=True)
    return (keys >> 1) / 256, keys & 1, np.bincount(place, counts, len(keys))


def _median(scores: tuple[np.ndarray, np.ndarray, np.ndarray], label: int) -> float:
    raw, labels, counts = scores
    until = np.cumsum(counts[labels == label])
    return float(raw[labels == label][np.searchsorted(until, until[-1] / 2)])


def _calibrated(model: SecretModel, raw: np.ndarray, labels: np.ndarray, counts: np.ndarray, least_recall: float) -> SecretModel:
    """Fit a logistic curve over the counted raw scores, then set the threshold.

    Of all thresholds that keep ``least_recall`` and let the fewest others through, it is the middle one.
    """
    if not len(raw):
        return model
    share = counts / counts.sum()
    spread = float(np.sqrt((share * (raw - (share * raw).sum()) ** 2).sum())) or 1.0
    x, scale, shift = raw / spread, 1.0, 0.0
    target = np.where(labels == 1, 1 - 1 / (counts[labels == 1].sum() + 2), 1 / (counts[labels == 0].sum() + 2))
    for _ in range(2000):
        error = (1 / (1 + np.exp(-np.clip(scale * x + shift, -35, 35))) - target) * share
        scale, shift = scale - 0.5 * float((error * x).sum()), shift - 0.5 * float(error.sum())
    scores = 1 / (1 + np.exp(-np.clip(scale * x + shift, -35, 35)))
    secret, until = scores[labels == 1], np.cumsum(counts[labels == 1])
    highest = float(secret[np.searchsorted(until, int((1 - least_recall) * until[-1]), side="right")]) if len(secret) else 1.0
    threshold = (highest + float(scores[(labels == 0) & (scores < highest)].max(initial=0.0))) / 2
    return replace(model, scale=scale / spread, shift=shift, threshold=threshold)


def learn_secrets(documents: DataFrame, text: str = "text", rows: int = FINDINGS_PER_TASK) -> SecretModel:
    """Train on the findings of all documents: credentials that the patterns find, against the other candidate tokens.

    Every distinct window is used.  Up to ``rows`` of them are learned in one place.  More are dealt to tasks, which
    learn from about ``rows`` in each round; however many there are, each one has its turn.
    """

    @leaves_no_memory
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            unknown, known = set(), set()
            for t in filter(None, batch["text"].to_pylist()):
                unknown.update(w[i : i + WINDOW] for _, _, w in candidate_windows(t, pattern_spans(t)) for i in range(0, len(w), WINDOW))
                known.update(credential_windows(t))
            yield pa.RecordBatch.from_pydict({
                "characters": pa.array([*unknown, *known], pa.binary()), "label": pa.array([0] * len(unknown) + [1] * len(known), pa.int32()),
            })

    spark = documents.sparkSession
    found = documents.select(F.col(text).alias("text")).mapInArrow(label, "characters binary, label int").distinct()
    found = through_files(found, f"{run_folder(spark, 'secrets')}/findings")
    counts = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    total = sum(counts.values())
    if total <= rows:
        all_found = found.sort("characters", "label").toArrow()
        return fit_secret_model(_joined(all_found["characters"]), all_found["label"].to_numpy())
    turns = min(ROUNDS, -(-total // rows))
    dealt = _dealt(found, counts, turns, -(-total // (turns * rows))).persist(StorageLevel.DISK_ONLY)

    def each(task: Callable, turn: int | None = None) -> list:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(_joined(b["characters"]), [np.repeat(b[c].to_numpy(False), b["n"].to_numpy()) for c in ("label", "held")]) for b in batches]
            if parts:
                labels, held = (np.concatenate(c) for c in zip(*(columns for _, columns in parts), strict=True))
                result = task(np.concatenate([windows for windows, _ in parts]), labels, held)
                yield pa.RecordBatch.from_pydict({"result": pa.array([pickle.dumps(result)], pa.binary())})

        some = dealt if turn is None else dealt.filter(F.col("turn") == turn % turns)
        return [pickle.loads(r) for r in some.mapInArrow(run, "result binary").toArrow()["result"].to_pylist()]

    model = _fitted(each, ROUNDS, LEAST_RECALL)
    dealt.unpersist()
    return model


def _joined(windows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(windows.to_pylist()), np.uint8).reshape(-1, WINDOW)


def _dealt(found: DataFrame, counts: dict[int, int], turns: int, tasks: int) -> DataFrame:
    """Findings dealt evenly to tasks and turns, those of one turn and label joined in blocks of ``n``.

    A fifth is held out.  Where a label is rare, its other findings go to several turns, so that all tasks see some.
    """
    place, held = F.xxhash64("characters"), F.pmod(F.xxhash64("characters", F.lit("held")), F.lit(5)) == 0
    copies = F.lit(1)
    for label, n in counts.items():
        copies = F.when((F.col("label") == label) & ~held, min(turns * tasks, -(-100 * turns * tasks // n))).otherwise(copies)
    rows = found.select("characters", "label", held.alias("held"), place.alias("place"), F.explode(F.sequence(F.lit(1), copies)).alias("copy"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(["turn", "label", "held"]).aggregate([("characters", "list")])
            lists = grouped["characters_list"].to_pylist()
            yield pa.RecordBatch.from_pydict({
                **{c: grouped[c].combine_chunks() for c in ("turn", "label", "held")},
                "n": pa.array(map(len, lists), pa.int32()), "characters": pa.array(map(b"".join, lists), pa.binary()),
            })

    turn = F.pmod(F.col("place") + F.col("copy"), F.lit(turns)).cast("int").alias("turn")
    return rows.select("characters", "label", "held", turn).repartition(tasks).mapInArrow(
        join, "turn int, label int, held boolean, n int, characters binary"
    )


def find_secrets(text: str, model: SecretModel) -> list[Span]:
    """The patterns' spans, and the candidates that these don't cover completely and that the network takes for secrets."""
    known = pattern_spans(text)
    tokens = candidate_windows(text, known)
    if not tokens:
        return known
    scores = model.scores(np.frombuffer(b"".join(w[2] for w in tokens), np.uint8).reshape(-1, WINDOW))
    first = np.cumsum([0, *(len(w[2]) // WINDOW for w in tokens[:-1])])
    scores = np.maximum.reduceat(scores, first)  # a token counts by its most suspicious part
    added = [(LEARNED, start, end) for (start, end, _), s in zip(tokens, scores, strict=True) if s >= model.threshold]
    order = [*PATTERNS, LEARNED]
    return sorted(known + added, key=lambda s: (s[1], order.index(s[0])))


def scan_secrets(documents: DataFrame, model: SecretModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``found``, an array of ``kind``, ``start`` and ``end`` by start, for every row.

    Positions count code points and ends are exclusive.  Whole texts are read; NULL and empty texts hold nothing.
    Repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", model)] for t in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "found": pa.array(found, kind)})

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, found array<struct<kind: string, start: long, end: long>>")


def without_secrets(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(documents: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by its kind in brackets."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: without_secrets(t, find_secrets(t, model)) if t else t)

    return documents.withColumn(text, redacted(F.col(text)))
