"""Near duplicates, URL reputation, vector search, packing and the pipeline, against brute force."""

from __future__ import annotations

import base64
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lograft.llm import bit_codes, near_duplicates, packing, pivot_search, queries, toxicity, url_reputation
from lograft.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows, percent):
    """Smallest reachable id of each document, over all pairs."""
    sets, parent = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in parent}


def _made_up_copies():
    """Families of texts with a few words changed, exact copies, short and empty texts."""
    rng, rows = random.Random(5), []
    for size in (40, 120, 300):
        for changes in (0, 1, 2, 4, 8):
            base = [f"w{rng.randrange(900)}" for _ in range(size)]
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randint(0, changes)):
                    copy[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
                rows.append(" ".join(copy))
    rows += ["", None, " \n", "one", "ONE", "one two", "One\ttwo", "é É", "É é", "a b c d e", "a b c d e f", "a b c d e"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize(("cell", "shingles"), [(near_duplicates.CELL, near_duplicates.CELL_SHINGLES), (5, 100)])
def test_near_duplicates_equal_all_pairs(spark, percent, cell, shingles, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", shingles)
    rows = _made_up_copies()
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as label", "3 as n_shingles")
    found = near_duplicates.near_duplicates(documents, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_families_of_similar_texts_are_not_repeated_for_blocks(spark):
    rows = spark.range(2000).selectExpr("id", "7L AS key", "100L AS size")
    assert near_duplicates._in_parts(rows, "key").count() <= 2 * rows.count()


def test_near_duplicates_of_tables(spark, small, odd):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    found = queries.near_duplicate_groups(spark, small).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, 85)
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    odd_rows = documents.union(documents.limit(20)).union(documents.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    assert near_duplicates.near_duplicates(odd_rows).count() == odd_rows.count()
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 99), (99, 98), (7, 7), (200, 200)]
    found = {r["id"]: r["label"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {98: 98, 99: 98, 100: 98, 200: 200}


def test_url_rules_equal_a_plain_version(spark, small, odd):
    made_up = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x#y", "x://example.org/en/1", "x://org", "x://org/", "x://a.com/fr/", "x://Ünï.com/de/a b?c://d", "x://co.uk/", "x://a.b.co.uk:80?q", "a#b://org/\n/x", "://com/de/?"]
    pages = spark.read.parquet(f"{small}/pages.parquet").union(spark.read.parquet(f"{odd}/pages.parquet")).select("url").union(
        spark.createDataFrame([(u,) for u in made_up], "url string")).selectExpr("monotonically_increasing_id() as page_id", "url", "1 as host", "2 as bound").checkpoint()
    urls = {r["page_id"]: r["url"] for r in pages.collect()}
    found = url_reputation.judge_urls(pages, queries.URL_RULES).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (urls[r["page_id"]] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(rule), rule, v) for v, rule in queries.URL_RULES if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert r["verdict"] == (max(fits)[2] if fits else r["verdict"]) and r["verdict"] in ("allow", "block")
    assert url_reputation.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_reputation_is_shrunk_towards_the_domain(spark):
    """Made-up outcomes: a bad domain, a good one, and hosts with few pages in each."""
    outcomes = [("a.bad.com", False)] * 60 + [("b.bad.com", False)] * 60 + [("a.good.com", True)] * 60 + [("b.good.com", True)] * 60 + [("c.good.com", False)]
    pages = [(i, f"http://{h}/x") for i, h in enumerate(["a.bad.com", "new.bad.com", "a.good.com", "c.good.com", "new.good.com", "other.net"])]
    rows = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), [], outcomes=spark.createDataFrame(outcomes, "host string, good boolean"))
    verdicts = {r["host"]: r["verdict"] for r in rows.collect()}
    assert verdicts == {"a.bad.com": "block", "new.bad.com": "block", "a.good.com": "allow", "c.good.com": "allow", "new.good.com": "allow", "other.net": "allow"}


def _vectors(spark):
    """Made-up vectors: clusters, many equal ones, and some that take no part."""
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(12, 24))[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 24)))]
    rows += [(i, rows[0][1]) for i in range(900, 1000)]
    rows += [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] + [1.0] * 23), (1101, [None] + [1.0] * 23), (1102, [float("inf")] * 24), (1150, []), (1200, [1.0, 2.0]), (1250, [2.0, 1.0]), (None, [1.0] * 24)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), {i: np.array(v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()}


def test_largest_products_equal_brute_force(spark):
    frame, vectors = _vectors(spark)
    found = {}
    for r in pivot_search.largest_products(frame, frame.filter("vec_id % 50 = 0"), block_rows=130).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        assert sorted(found.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert not found


def test_nearest_neighbours_recall(spark, data_root):
    frame, vectors = _vectors(spark)
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    given = {r["vec_id"]: np.array(r["embedding"], float) for r in table.collect() if r["embedding"] is not None}
    for df, known in ((frame, {i: v for i, v in vectors.items() if v.any()}), (table, given)):
        found = {}
        for r in bit_codes.nearest_neighbours(df, df.filter("vec_id % 50 = 0"), block_rows=300).collect():
            found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
        hits = total = 0
        for q in (i for i in known if i % 50 == 0):
            exact = sorted((float(np.sqrt(((known[q] - v) ** 2).sum())), i) for i, v in known.items() if i != q and len(v) == len(known[q]))[:10]
            hits, total = hits + len({i for _, i in exact} & set(found.get(q, {}))), total + len(exact)
            assert all(np.isclose(s, np.sqrt(((known[q] - known[i]) ** 2).sum()), rtol=1e-12) for i, s in found.get(q, {}).items())
        assert hits / total > 0.97


def test_packing_is_whole_and_tight(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    documents = documents.union(documents.limit(30)).selectExpr("*", "1 as part", "2 as rank")
    pieces = packing.cut_documents(documents, queries.tokenizer_path("word_bpe_49k.json"), capacity=512)
    rows = packing.pack_pieces(pieces, capacity=512).collect()
    assert len(rows) == pieces.count()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.03 * -(-sum(r["length"] for r in rows) // 512) + 1
    assert packing.pack_pieces(packing.cut_documents(documents.limit(0), queries.tokenizer_path("word_bpe_49k.json"))).count() == 0


def test_packed_sequences_hold_all_token_ids(spark, odd):
    documents, path = spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"]), queries.tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_pieces(packing.cut_documents(documents, path, capacity=512), capacity=512).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + bytes(r["ids"])
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    end = packing.END_OF_DOCUMENT.to_bytes(4, "little")
    assert found == {i: ids + end for i, ids in zip(texts, packing.WordTokenizer(path).encode(pa.array(texts.values(), pa.string())), strict=True)}


def test_packing_plans_of_random_lengths():
    rng = np.random.default_rng(8)
    for _ in range(60):
        counts = {int(length): int(n) for length, n in zip(rng.integers(1, 101, 25), rng.integers(1, 400, 25), strict=True)}
        plan = packing.plan_packing(counts, 100)
        length = np.repeat(list(counts), list(counts.values()))
        rank = np.concatenate([np.arange(n) for n in counts.values()])
        sequence, offset = plan.places(length, rank)
        order = np.lexsort((offset, sequence))
        ends, starts = (offset + length)[order], offset[order]
        new = np.diff(sequence[order], prepend=-1) != 0
        assert (starts[new] == 0).all() and (starts[1:][~new[1:]] == ends[:-1][~new[1:]]).all() and ends.max() <= 100
        assert len(np.unique(sequence)) == plan.sequences


def test_language_stage_drops_only_what_fits_no_profile(spark, data_root):
    """Encoded and foreign texts are made up."""
    folder = f"{data_root}/sf0.01"
    clean = spark.read.parquet(f"{folder}/documents.parquet").filter("text rlike '[a-z]{3}'").select("doc_id", "text", "lang")
    rng = random.Random(3)
    odd = [base64.b64encode(rng.randbytes(600)).decode() for _ in range(5)] + ["Это просто обычный текст на русском языке. " * 5]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], clean.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, clean.union(added), folder).collect()}
    assert kept == {r["doc_id"] for r in clean.collect()}
    unlabelled = clean.limit(50).withColumn("lang", F.lit(None).cast("string")).union(spark.createDataFrame([(-1, "12 %", None)], clean.schema))
    assert corpus_pipeline.keep_languages(spark, unlabelled, folder).filter("doc_id >= 0").count() == 50
    assert corpus_pipeline.keep_languages(spark, unlabelled, folder).filter("doc_id < 0").count() == 0


ODD = "doc_id long, text string, lang string, label string, content string, row int, component_id long, _content int"


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_with_odd_rows(spark, small, name, stage):
    """NULLs, empty and repeated rows, columns whose names clash, and no rows at all.  The credential is made up."""
    plain = "The river runs past the old mill and the people of the town walk there in the evening"
    secret = "In this file the password=Zx81kQ0rT5vB7nM2 is what the server reads when it starts again"
    texts = {1: plain, 2: plain.upper(), 3: None, 4: "", 5: secret}
    rows = [(i, t, "en" if t else None, "a", "b", 7, i, None) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], rows[2], rows[4], (None, "12 %", None, None, None, None, None, 3)], ODD)
    found = stage(spark, docs, small)
    ids = sorted(r["doc_id"] or 0 for r in found.collect())
    expected = {
        "toxicity": [0, 1, 1, 2, 3, 3, 4, 5, 5], "language": [1, 1, 2, 5, 5], "near_duplicates": [0, 1, 3, 4, 5],
        "secrets": [0, 1, 1, 2, 3, 3, 4, 5, 5], "packing": [0, 1, 1, 2, 3, 3, 4, 5, 5],
    }
    assert ids == expected[name]
    if name != "packing":
        assert found.columns == docs.columns
        assert all(r["row"] == 7 and r["component_id"] == r["doc_id"] for r in found.filter("doc_id is not null").collect())
    if name == "secrets":
        assert not found.filter("text like '%Zx81%'").count()
    assert stage(spark, docs.limit(0), small).count() == 0


def test_one_kind_of_label_rejects_nothing(spark, tmp_path):
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "some words"), (2, "other words"), (3, "more words")], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3


def test_pipeline(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small).checkpoint()
        assert docs.schema.names == documents.schema.names
        assert 0.8 * before.count() < docs.count() <= before.count()
    packed = corpus_pipeline.run(spark, small).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()}
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed)


def test_repeated_and_huge_vectors(spark):
    """A query stored twice gets each neighbour once, and products beyond 64 bits don't end the search."""
    rows = [(i, [float(i), 1.0]) for i in range(8)] + [(0, [0.0, 1.0]), (3, [3.0, 1.0]), (9, [1e10, -1e10]), (10, [2e10, 1e10])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search in (pivot_search.largest_products, bit_codes.nearest_neighbours):
        found = search(vectors, vectors.filter("vec_id in (0, 3, 9)"), k=4).collect()
        by_query = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 3, 9)}
        assert all(len(ids) == len(set(ids)) == 4 for ids in by_query.values())
        if search is pivot_search.largest_products:
            assert by_query[3] == [10, 9, 7, 6] and by_query[9] == [10, 7, 6, 5]
            assert [r.score for r in found if r.query_id == 9 and r.rank == 1] == [2**63 - 1]


def test_a_repeated_id_teaches_once(spark):
    docs = spark.createDataFrame([(1, "bad words")] * 500 + [(2, "good words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 1)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.labelled_sample(docs, labels).collect())) == [("bad words", 1), ("good words", 0)]
