"""Token alignment against whole texts encoded directly and linked token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lograft.llm import alignment, queries
from tests.brute import table


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _brute(texts):
    a, b = Tokenizer.from_file(_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=_path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    a_bytes = lambda i: bytes(symbols[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    every = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[a_bytes(i) for i in ids[0]], [b_bytes(i) for i in ids[1]]]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            every.append([])
            continue
        ends = [np.cumsum([len(x) for x in t]).tolist() for t in tokens]
        groups, at = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            groups.append([i[s:e] for i, s, e in zip(ids, at, to)])
            at = to
        every.append(groups)
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in every]
    holders = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    out = []
    for groups, own in zip(every, links):
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        out.append((
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(own.values()),
            sum(n for pair, n in own.items() if holders[pair] == best[pair[0]]),
            sum(n * holders[pair] for pair, n in own.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


ODD = [
    None, "", " ", "  two  spaces ", "\n\n x\ty \n", "<|endoftext|> <s> </s> <unk> <0x0A>", "a▁b c", "naïve café 日本語 🙂🙂 ẞß", "a\x1c b \x1c c",
    "x" * 3000, "aaaa bbbb " * 400, " nbsp  em  space", "don't DON'T it's 12345 67", "\x00 nul", "é ́", " lead", "trail ", "﻿bom", "a ​ b",
]


@pytest.mark.parametrize("split", [False, True])
def test_query_equals_direct_alignment(spark, tmp_path, split, monkeypatch):
    if split:  # several parts, each looked up by several tasks
        monkeypatch.setattr(alignment, "PART_PAIRS", 300)
        monkeypatch.setattr(alignment, "PART_LINKS", 50)
    texts = ODD + ODD[2:9]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(r) for r in queries.aligned_tokenizers(spark, str(tmp_path)).collect())
    assert found == [(i, *r) for i, r in enumerate(_brute(texts))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_over_documents(spark, data_root, folder):
    docs = table(f"{data_root}/{folder}", "documents")
    found = queries.aligned_tokenizers(spark, f"{data_root}/{folder}").collect()
    assert sorted(tuple(r) for r in found) == sorted((int(i), *r) for i, r in zip(docs["doc_id"], _brute(docs["text"])))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokenizers(spark, str(tmp_path)).count() == 0


def test_forgetting_chunks_changes_nothing(monkeypatch):
    aligner = alignment.Aligner(_path("byte_bpe_50k.json"), _path("piece_bpe_32k.model"))
    wanted = [aligner.align([t])[1] for t in ODD]
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    assert [aligner.align([t])[1] for t in ODD] == wanted


@pytest.mark.parametrize("expanded", [alignment.EXPANDED, 1, 6])
def test_sparse_product(expanded, monkeypatch):
    monkeypatch.setattr(alignment, "EXPANDED", expanded)
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 3, (9, 7)) * rng.integers(0, 2, (9, 7)), rng.integers(0, 4, (7, 5))
    sparse = lambda m: alignment.SparseRows.of(*np.nonzero(m), m[np.nonzero(m)], len(m))
    found, wanted = sparse(a).times(sparse(b)), sparse(a @ b)
    assert all((getattr(found, f) == getattr(wanted, f)).all() for f in ("starts", "columns", "values"))
