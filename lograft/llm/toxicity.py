"""Toxicity scores by sparse logistic regression over hashed words, word pairs and skip pairs.

Training is FTRL-proximal: every weight has its own learning rate and an L1 penalty
keeps it at zero until the evidence outweighs it, so the model is a short list of
weights that travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.text import bounded_sample, distinct, hashed_words, leaves_no_memory, slices

FEATURE_BITS = 20
#: Labelled rows used for training; more change the weights little.
TRAINING_ROWS = 10_000
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights other than zero by feature number, in order, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _word_hash(word: str) -> int:
    letters = word.lower().rstrip(".,;:!?")
    if not letters.isalnum():
        letters = "".join(filter(str.isalnum, letters))
    return xxhash.xxh3_64_intdigest(letters.encode("utf-8", "surrogatepass")) or 1 if letters else 0


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of each distinct feature of each text, sorted by row.

    Features are words without case and punctuation, neighbouring words, and words with one word between them.
    """
    words, ends = hashed_words(texts, _word_hash)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    hashes, rows = [words], [row]
    for distance, multiplier in ((1, _PAIR), (2, _SKIP)):
        same = row[:-distance] == row[distance:]
        hashes.append(((words[:-distance] * multiplier) ^ words[distance:])[same] * _SKIP)
        rows.append(row[:-distance][same])
    feature = np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)
    both = distinct((np.concatenate(rows).astype(np.uint64) << np.uint64(FEATURE_BITS)) | feature)
    return (both >> np.uint64(FEATURE_BITS)).astype(np.int64), (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)


def fit_ftrl(
    examples: list[np.ndarray], labels: np.ndarray, passes: int = 6, alpha: float = 2.0, beta: float = 1.0,
    l1: float = 10.0, l2: float = 0.1,
) -> ToxicityModel:
    """Weights from lists of feature numbers and labels (0 or 1).  Without both labels all weights are 0."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    share = min(max(float(np.mean(labels)) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    if len(set(labels.tolist())) == 2:
        order = np.random.default_rng(5)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                at = examples[i]
                w = weights(at)
                g = 1 / (1 + np.exp(-min(max(bias + w.sum(), -35), 35))) - labels[i]
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
    w = weights(slice(None))
    used = np.flatnonzero(w)
    return ToxicityModel(used.astype(np.int32), w[used], bias)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents (all, if there are fewer)."""
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("label")).filter("_id is not null and label in (0, 1)").distinct()
    sample = bounded_sample(known, "_id", rows, "toxicity")  # the bound allows to send it to every task
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    # An id counts once, however many rows repeat it.
    return texts.join(F.broadcast(sample), "_id").groupBy("_id", "label").agg(F.min("text").alias("text")).select("text", "label")


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Train on ``text`` and ``label`` (0 or 1) of a bounded sample; rows without either are left out.

    The tasks turn texts into feature numbers; the driver gets only these, 4 bytes each.
    """
    usable = labelled.select("text", F.col("label").cast("int")).filter("text is not null and label in (0, 1)")

    @leaves_no_memory
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, feature = document_features(batch["text"])
            parts = np.split(feature, np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_pydict({
                "label": batch["label"], "features": pa.array([p.tobytes() for p in parts], pa.binary()),
            })

    sample = usable.mapInArrow(features, "label int, features binary").toArrow()
    examples = [np.frombuffer(f, np.int32) for f in sample["features"].to_pylist()]
    # Tasks finish in any order; the model should not depend on it.
    labels = sample["label"].to_numpy()
    order = sorted(range(len(examples)), key=lambda i: (xxhash.xxh3_64_intdigest(examples[i].tobytes()), labels[i]))
    return fit_ftrl([examples[i] for i in order], labels[order] if len(labels) else np.zeros(0, np.int32))


def toxicity_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """A score from 0 to 1 for each whole text; texts without words get the score of the bias alone."""
    row, feature = document_features(texts)
    if not len(model.features):
        return np.full(len(texts), 1 / (1 + np.exp(-model.bias)))
    at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
    found = np.where(model.features[at] == feature, model.weights[at], 0.0)
    total = model.bias + np.bincount(row, found, len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5) of every row.

    Whole texts are read.  Empty and NULL texts get the score of the bias alone.  Repeated rows give repeated results.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = toxicity_scores(batch["text"], model)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32),
            })

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
