"""Queries that apply the operators of this package to the corpus, page, chat and vector tables.

Each takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm import (
    alignment, bit_codes, byte_bpe, chat_format, language_id, line_dedup, near_duplicates, packing, pivot_search, secret_scan,
    toxicity, url_reputation,
)
from lograft.llm.text import remainder, table
from lograft.session import run_folder

URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents teach nothing and are marked as held out."""
    documents = table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    profiles = language_id.learn_profiles(documents.filter(F.coalesce(~held_out, F.lit(True))))
    return language_id.identify_languages(documents, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the reputation of its host."""
    return url_reputation.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles agree in at least 85 % of their union."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def byte_bpe_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode_documents(table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents teach nothing and are marked as held out."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 5) == 0
    model = toxicity.learn_toxicity(toxicity.labelled_sample(documents, labels.filter(~held_out)))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its rendering: all turns, and the assistants' texts under the loss mask."""

    def read_back(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state, out = None, None, []
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.position == 0:
                    if state:
                        out.append((conv, *_closed(state)))
                    conv, state = row.conv_id, {"turns": 0, "loss_chars": 0, "chars": 0, "all": hashlib.sha256(), "loss": hashlib.sha256()}
                if pd.isna(row.text_start):
                    continue
                for message in chat_format.parse_instructions(row.formatted):
                    state["turns"] += 1
                    state["all"].update(f"{message['role']}\n{message['text']}\n".encode("utf-8", "replace"))
                    if message["role"] == "assistant":
                        text = chat_format.unescape(row.formatted[int(row.text_start) : int(row.text_end)])
                        state["loss_chars"] += len(text)
                        state["loss"].update(text.encode("utf-8", "replace"))
                state["chars"] += len(row.formatted)
            if len(out) >= 1000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if state:
            out.append((conv, *_closed(state)))
        yield pd.DataFrame(out, columns=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    return chat_format.format_turns(conversations).mapInPandas(read_back, schema)


def _closed(state: dict) -> tuple:
    return state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"]


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of what the patterns find, and all spans."""
    documents = table(spark, tables_dir, "documents")
    found = secret_scan.scan_secrets(documents, secret_scan.learn_secrets(documents))
    by_pattern = F.filter("found", lambda s: s["kind"] != secret_scan.LEARNED)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.PATTERNS],
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, exactly."""
    vectors = table(spark, tables_dir, "embeddings")
    return pivot_search.largest_products(vectors, vectors.filter("vec_id % 50 = 0"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours found of every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return bit_codes.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of its token ids."""
    pieces = packing.cut_documents(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share, as a digest."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    clean = line_dedup.keep_lines(documents, line_dedup.keep_bitmaps(documents, min_documents=10))
    return clean.select("doc_id", "clean.n_lines", "clean.n_dropped", F.sha2(F.col("clean.text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers share byte ranges in every document, and how common the linked ids are overall."""
    pieces = tokenizer_path("piece_bpe_32k.model", tokenizers)
    found = alignment.align_documents(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    path = f"{run_folder(spark, 'alignment')}/documents"
    found.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    aligned = spark.read.parquet(path)
    scores = alignment.score_links(aligned, alignment.count_pairs(aligned, alignment.piece_count(pieces)))
    total = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups_sha256"
    )
