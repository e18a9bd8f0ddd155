"""Lines that many documents share, found by their hashes alone.

Every line becomes a row of two hashes and its place.  The rows are range-partitioned by hash and document and sorted
by place, so a task streams them past and marks a line's first occurrence in each document; a line that fills a third
of the corpus is spread over many tasks.  What comes back for each document is a keep bitmap in run-length form, not
text.  Everything is a Spark expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space left out at both ends of a line when lines are compared.
WHITE = " \t\n\x0b\x0c\r"

BITMAP = "kept array<struct<first:int,last:int>>"


def _lines(text: Column) -> Column:
    """The lines of a text; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case.  ``lower`` does just that, and faster, where every character is a single byte."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _hashed_lines(documents: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``line`` and ``check`` (128 bits of hash), the document's id and text hash, and ``position`` of every line."""
    rows = documents.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.posexplode(_lines(_lower_ascii(F.col(text)))).alias("position", "content"),
    )
    key = F.btrim("content", F.lit(WHITE))
    return rows.withColumn("content", key).filter(F.length("content") >= min_chars).select(
        F.xxhash64("content").alias("line"), F.xxhash64(F.lit(1), "content").alias("check"), "doc_id", "text_hash", "position"
    )


def keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``kept`` of every document that loses lines.

    A line found in at least ``min_documents`` documents is dropped wherever it stands; with ``keep_first`` its first
    occurrence by document id and position stays.  Lines are compared without white space at their ends and with A-Z
    in lower case; those with under ``min_chars`` characters are always kept.  ``kept`` lists the runs of lines to keep
    (``first`` and ``last`` position from 0, ``last`` NULL for all that follow).  A repeated row counts as one document,
    an id with several texts as several; a NULL id is an id like others.
    """
    lines = _hashed_lines(documents, doc_id, text, min_chars)
    hashes, document = ["line", "check"], ["doc_id", "text_hash"]
    ranged = lines.repartitionByRange(*hashes, *document).sortWithinPartitions(*hashes, *document, "position")
    # The ranges and their order already suit this window, so the rows are only streamed past.
    within = F.row_number().over(Window.partitionBy(*hashes, *document).orderBy("position"))
    first = ranged.withColumn("within", within).filter("within = 1")
    earliest = F.min(F.struct(*document, "position")).alias("earliest")
    common = first.groupBy(*hashes).agg(F.count("*").alias("found"), earliest).filter(F.col("found") >= min_documents)

    dropped = ranged.join(common.select(*hashes, "earliest"), hashes)
    if keep_first:
        dropped = dropped.filter(~F.col("earliest").eqNullSafe(F.struct(*document, "position")))
    places = dropped.groupBy(*document).agg(F.array_sort(F.collect_set("position")).alias("places"))
    # Kept runs lie between the dropped places.
    before = F.concat(F.array(F.lit(-1)), "places")
    after = F.concat(F.transform("places", lambda p: p - 1), F.array(F.lit(None).cast("int")))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), b.alias("last")))
    some = F.filter(runs, lambda r: r["last"].isNull() | (r["last"] >= r["first"]))
    return places.select(*document, some.alias("kept"))


def keep_lines(documents: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "clean") -> DataFrame:
    """All rows and columns of ``documents`` with a column ``into``: ``text``, ``n_lines`` (before) and ``n_dropped``.

    ``bitmaps`` is what ``keep_bitmaps`` found for these documents.  A text that loses every line becomes empty, a NULL
    text too.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("content"))
    found = bitmaps.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "kept")
    joined = rows.join(found, rows["id"].eqNullSafe(found["found_id"]) & (rows["hash"] == found["found_hash"]), "left")
    lines = joined.withColumn("lines", _lines(F.col("content")))
    pieces = F.transform("kept", lambda r: F.slice("lines", r["first"] + 1, F.coalesce(r["last"] + 1, F.size("lines")) - r["first"]))
    cut = lines.withColumn("left", F.when(F.col("kept").isNull(), F.col("lines")).otherwise(F.flatten(pieces)))
    n_lines = F.size("lines").cast("long")
    result = F.struct(
        F.array_join("left", "\n").alias("text"), n_lines.alias("n_lines"), (n_lines - F.size("left")).alias("n_dropped")
    )
    return cut.select("row", result.alias("result")).select("row.*", "result").withColumnRenamed("result", into)
