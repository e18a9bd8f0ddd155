"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lograft.llm import spelling


def _distance_one(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {b[:i] + b[i + 1 :] for i in range(len(b))}
    same_length = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return same_length or (abs(len(a) - len(b)) == 1 and (a in edits or b in edits))


def _variants(counts, ratio=2):
    forms, near = {}, {}
    for w in counts:
        close = [x for x in counts if x != w and _distance_one(w, x)]
        near[w] = len(close)
        best = min(close, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        while forms[w]:
            w = forms[w]
        return w

    return {(w, forms[w], root(w), counts[w], near[w], counts.get(forms[w])) for w in counts}


def _made_up_texts():
    """Words with misspellings of misspellings, anagrams, accents and very long runs."""
    rng, words = random.Random(3), ["house", "mouse", "moose", "ångström", "Éclair", "éclair", "aaaaa", "aaaaaa", "x" * 300, "x" * 299 + "y", "x" * 301]
    words += ["".join(rng.choice("abeint") for _ in range(rng.randint(4, 7))) for _ in range(150)]
    texts = []
    for _ in range(4000):
        w = words[int(rng.random() ** 3 * len(words))]
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            i = rng.randrange(len(w) + 1)
            w = w[:i] + rng.choice(["", "e", "z", "ü"]) + w[i + rng.randint(0, 1) :]
        texts.append(rng.choice(["{} ", "({})", "\n{}1", "{}×", "-{}"]).format(w))
    return [None, "", "...", *["".join(texts[i : i + 7]) * 2 for i in range(0, len(texts), 7)]]


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 10])
def test_variants_equal_comparison_of_all_words(spark, cell_words):
    texts = _made_up_texts()
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in spelling.WORD.findall((t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, word string").repartition(3)
    found = spelling.spelling_variants(docs, cell_words=cell_words).collect()
    assert len(found) == len(counts) > 100
    assert {tuple(r) for r in found} == _variants(counts)
    assert any(r.root != r.form and r.form for r in found)


def test_one_apart():
    for a, b in [("abc", "abd"), ("abc", "ab"), ("abc", "xabc"), ("aab", "ab"), ("abc", "abc"), ("abc", "acb"), ("ab", "abcd"), ("a", ""), ("abcd", "bcda")]:
        assert spelling.one_apart(a, b) == spelling.one_apart(b, a) == _distance_one(a, b)


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
