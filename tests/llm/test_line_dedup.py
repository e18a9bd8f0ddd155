"""Shared lines against a plain version that holds every line."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from lograft.llm import line_dedup, queries
from tests.brute import table

WHITE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def _without_common(rows, least):
    """``rows`` are distinct (id, text) pairs; the kept text, line count and dropped count of each."""
    lines = {row: (row[1] or "").split("\n") for row in rows}
    holders = defaultdict(set)
    for row, own in lines.items():
        for line in own:
            holders[line.strip(WHITE).translate(LOWER)].add(row)
    out = {}
    for row, own in lines.items():
        kept = [x for x in own if not (key := x.strip(WHITE).translate(LOWER)) or len(holders[key]) < least]
        out[row] = ("\n".join(kept), len(own), len(own) - len(kept))
    return out


ROWS = [
    (1, "Share me\nown one\n\n  share ME \t\nend"), (2, "share me"), (3, "SHARE ME\n\n\nown two"), (4, None), (5, ""), (6, "\n"),
    (7, "own\n\x0bshare me\r\nÄrger"), (8, "ärger\nÄrger\nÄRGER"), (8, "same id\nshare me"), (None, "no id\nshare me\n"),
    (2, "share me"), (9, "ÄRGER\n" + "x " * 5000 + "\nshare me"), (10, "ÄRGER"), (11, "last line\nÄRGER"),
]


@pytest.mark.parametrize("least", [1, 3, 4, 50])
def test_lines_of_odd_texts(spark, least):
    docs = spark.createDataFrame([(i, t, "old", "own") for i, t in ROWS], "doc_id long, text string, kept string, position string")
    clean = line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs, min_documents=least))
    assert clean.columns == [*docs.columns, "clean"]
    wanted = _without_common(set(ROWS), least)
    rows = clean.collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        assert (r.clean.text, r.clean.n_lines, r.clean.n_dropped) == wanted[r.doc_id, r.text]


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(3, "a\nb\na"), (2, "x\nA"), (5, "a")], "doc_id long, text string")
    clean = line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs, min_documents=2, keep_first=True))
    assert {r.doc_id: r.clean.text for r in clean.collect()} == {2: "x\nA", 3: "b", 5: ""}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_over_documents(spark, data_root, folder):
    found = queries.documents_without_common_lines(spark, f"{data_root}/{folder}").collect()
    docs = table(f"{data_root}/{folder}", "documents")
    rows = [(int(i), t) for i, t in zip(docs["doc_id"], docs["text"])]
    wanted = _without_common(set(rows), 10)
    digests = sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for (i, _), (t, n, d) in wanted.items())
    assert sorted(tuple(r) for r in found) == digests


def test_plan_needs_no_python_and_one_range_shuffle(spark, small):
    plan = queries.documents_without_common_lines(spark, small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "rangepartitioning" in plan
