"""Prepare a corpus for training: filter, deduplicate, remove secrets and pack.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.  Other columns than
``doc_id``, ``text`` and ``lang`` pass through all stages but the last, whatever their names.  No rows give no rows.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm import language_id, near_duplicates, packing, queries, secret_scan, toxicity
from lograft.llm.text import filter_rows, table
from lograft.session import apply_recommended, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic.

    NULL and empty texts score as the share of toxic labels.  Repeated rows share one verdict.  Where nothing can be
    learned, as without labels of both kinds, everything stays.
    """
    apply_recommended(spark)
    model = toxicity.learn_toxicity(toxicity.labelled_sample(docs, table(spark, tables_dir, "labels")))
    if not len(model.features):
        return docs
    return filter_rows(docs, lambda texts: toxicity.toxicity_scores(texts, model) < 0.5)


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents in no known language: without letters, encoded data, code, or unlike all labelled texts.

    NULL and empty texts have no letters, so they go.  Repeated rows share one verdict.
    """
    apply_recommended(spark)
    profiles = language_id.learn_profiles(docs)
    least = language_id.least_scores(docs, profiles)

    def known(texts: pa.Array) -> np.ndarray:
        return np.array([language_id.in_some_language(t, profiles, least) for t in texts.to_pylist()], bool)

    return filter_rows(docs, known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each repeated row.

    NULL and empty texts resemble nothing, so each id keeps one.
    """
    apply_recommended(spark)
    groups = near_duplicates.near_duplicates(docs, percent=80)
    extra = groups.filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    rows = kept.select("doc_id", F.xxhash64("text").alias("content"), F.struct(*kept.columns).alias("row"))
    return rows.dropDuplicates(["doc_id", "content"]).select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind, and bring ``n_chars`` up to date where there is such a column.

    All rows stay, repeated ones too.  NULL and empty texts hold no secrets.
    """
    apply_recommended(spark)
    clean = secret_scan.redact_secrets(docs, secret_scan.learn_secrets(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with their place in the training sequences.

    NULL and empty texts are an end-of-document id alone.  Each repeated row is packed as a document of its own.
    """
    apply_recommended(spark)
    return packing.pack_pieces(packing.cut_documents(docs, queries.tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; each one's result is written to the shared folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}-{uuid.uuid4().hex[:6]}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
