"""Language identification by rank-order profiles of character n-grams.

A language's profile lists the most frequent 1- to 3-grams of its training texts
in order of frequency.  A document is ranked the same way, and the language whose
profile is the least out of place wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm.text import leaves_no_memory, slices

UNDETERMINED = "und"
PROFILE_SIZE = 300
#: Training documents used for a language; profiles hardly change beyond this.
SAMPLE_PER_LANGUAGE = 1500
#: Labelled texts of a language from which its least score can be told.
ENOUGH_TEXTS = 100
_BOUNDARY = 1  # stands for everything between words; never a letter


@dataclass(frozen=True)
class Profiles:
    """n-grams of all languages, and each one's rank in each language (-1: not in its profile)."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of letters and word boundaries, packed in 21 bits a character, with counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = np.where(_letters()[codes], codes, _BOUNDARY)
    codes = np.concatenate([[_BOUNDARY], codes, [_BOUNDARY]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != _BOUNDARY) | (codes[:-1] != _BOUNDARY)])]
    if len(codes) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = ((pairs[:-1] << np.uint64(21)) | codes[2:])[codes[1:-1] != _BOUNDARY]
    return np.unique(np.concatenate([codes[codes != _BOUNDARY], pairs, triples]), return_counts=True)


def _labelled_sample(documents: DataFrame, text: str, lang: str, per_language: int) -> DataFrame | None:
    """``text`` and ``lang`` of about ``per_language`` labelled texts of each language; ``None`` if there are none."""
    labelled = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    shares = {r["lang"]: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    return labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))


def learn_profiles(
    documents: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE,
    size: int = PROFILE_SIZE,
) -> Profiles:
    """Profiles of every language named in ``lang``, from about ``per_language`` texts of each.

    Rows without text or language teach nothing.  Only the profiles, ``size`` n-grams a language, reach the driver.
    """
    sample = _labelled_sample(documents, text, lang, per_language)
    if sample is None:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int32))

    @leaves_no_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = defaultdict(list)
            for value, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                found[name].append(ngrams(value))
            for name, parts in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                sums = np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([name] * len(grams), pa.string()), "ngram": grams.astype(np.int64), "n": sums}
                )

    counts = sample.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    rows = counts.withColumn("rank", rank).filter(F.col("rank") <= size).collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["ngram"] for r in rows}), np.uint64)
    ranks = np.full((len(grams), len(languages)), -1, np.int32)
    for r in rows:
        ranks[np.searchsorted(grams, np.uint64(r["ngram"])), languages.index(r["lang"])] = r["rank"] - 1
    return Profiles(languages, grams, ranks)


def identify(text: str | None, profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The language with the smallest out-of-place distance, and 1 less that distance as a share of the largest possible."""
    grams, counts = ngrams(text)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top = grams[np.argsort(-counts, kind="stable")[:size]]
    at = np.minimum(np.searchsorted(profiles.ngrams, top), len(profiles.ngrams) - 1)
    ranks = np.where((profiles.ngrams[at] == top)[:, None], profiles.ranks[at], -1)
    out_of_place = np.where(ranks < 0, size, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
    best = int(out_of_place.argmin())
    return profiles.languages[best], float(1 - out_of_place[best] / (size * len(top)))


def identify_languages(documents: DataFrame, profiles: Profiles, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text.

    Texts that are NULL or have no letters are ``und`` with score 0, as is every text if no language was learned.
    Languages equally far go to the first by name.  Repeated rows give repeated results.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [identify(t, profiles) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()),
            })

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def least_scores(documents: DataFrame, profiles: Profiles, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """For each language, the score below which a text is in none: two thirds of what 99 % of all labelled texts reach.

    Languages with few labelled texts take the lowest bound of the others, or 0 if there is none.
    """
    labelled = documents.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    scores = identify_languages(labelled, profiles, doc_id=lang, text=text).groupBy("lang_pred")
    rows = scores.agg(F.percentile_approx("score", 0.01, 10_000).alias("low"), F.count("*").alias("n")).collect()
    found = {r["lang_pred"]: r["low"] * 2 / 3 for r in rows if r["n"] >= ENOUGH_TEXTS and r["lang_pred"] != UNDETERMINED}
    return dict.fromkeys(profiles.languages, min(found.values(), default=0.0)) | found


def in_some_language(text: str | None, profiles: Profiles, least: dict[str, float]) -> bool:
    """Whether a text has letters and fits a profile; without profiles, letters are enough."""
    if not profiles.languages:
        return len(ngrams(text)[0]) > 0
    language, score = identify(text, profiles)
    return language != UNDETERMINED and score >= least[language]
