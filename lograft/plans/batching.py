"""Batching and indexing queries over the stored topic, and the backfill job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.operators import batching as bt
from lograft.operators import indexing as ix
from lograft.operators import normalize as nz
from lograft.plans.records import KEY, accepted_records
from lograft.session import run_folder, through_files
from lograft.sources import topic as src

T = src.DEFAULT_TOPIC
DEFAULT_COLLECTION = "app-logs"


def key_by_container(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Each record's 1-based position among its container's records, by arrival order."""
    r = accepted_records(spark, tables_dir, topic)
    return bt.sequence_in_container(r).select(*KEY, "container_id", F.col("seq").cast("bigint"))


def tumbling_window(spark: SparkSession, tables_dir: str, topic: str = T, w: int = 10) -> DataFrame:
    """Each record's epoch-aligned arrival window of ``w`` seconds."""
    r = accepted_records(spark, tables_dir, topic)
    return bt.tumbling_window(r, w).select(*KEY, "container_id", "window_start", "window_end")


def window_batches(spark: SparkSession, tables_dir: str, topic: str = T, w: int = 10) -> DataFrame:
    """One batch per container and ``w``-second window, with its documents in arrival order."""
    logs = nz.log_records(src.raw_messages(src.read_dump(spark, tables_dir), topic))
    return bt.window_batches(logs, w)


def window_batches_daily(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Accepted records per container and UTC day."""
    r = accepted_records(spark, tables_dir, topic)
    return bt.window_batches(r, 86400, with_docs=False)


def _send_and_store(spark, logs, transport, seconds, max_docs, folder) -> DataFrame:
    """Send the batches once, store the responses and return the stored copy."""
    responses = ix.send_batches(logs, transport, seconds=seconds, max_docs=max_docs)
    path = f"{folder}/responses"
    responses.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def index_write(
    spark: SparkSession,
    tables_dir: str,
    topic: str = T,
    collection: str = DEFAULT_COLLECTION,
    urls: str | None = None,
    ca_file: str | None = None,
    w: int = 10,
    max_docs: int | None = None,
    kerberos: bool = False,
) -> DataFrame:
    """Send every container-window batch as one bulk add; one response row per request.

    With ``urls`` the requests go to the index service (TLS trust store
    ``ca_file``; Kerberos/SPNEGO with ``kerberos``); without, requests are
    written under the run folder for later bulk loading.
    """
    folder = run_folder(spark, "index_write")
    transport = ix.index_transport(folder, collection, urls, ca_file, kerberos)
    logs = nz.log_records(src.raw_messages(src.read_dump(spark, tables_dir), topic))
    stored = _send_and_store(spark, logs, transport, w, max_docs, folder)
    return stored.select("container_id", "window_start", "n_docs", "status", "error")


def index_responses(spark: SparkSession, tables_dir: str, topic: str = T, **options) -> DataFrame:
    """The outcome of every bulk request sent, one row per request (chunk)."""
    folder = run_folder(spark, "index_responses")
    logs = nz.log_records(src.raw_messages(src.read_dump(spark, tables_dir), topic))
    transport = ix.FolderTransport(f"{folder}/requests", options.get("collection", DEFAULT_COLLECTION))
    return _send_and_store(spark, logs, transport, options.get("w", 10), options.get("max_docs"), folder)


def index_backfill(
    spark: SparkSession,
    raw: DataFrame,
    transport,
    folder: str,
    seconds: int = 10,
    max_docs: int | None = None,
) -> DataFrame:
    """Replay raw records into the index as a batch job.

    ``raw`` may hold export copies of a message; each message is sent and
    dead-lettered once.  ``folder`` must be new.  Keeps the normalised rows
    (``folder/normalized``), writes the dead-letter rows (``folder/rejects``),
    sends one bulk add per container and window, stores all responses
    (``folder/responses``) and those with an error (``folder/errors``).
    Returns one row per request sent: ``container_id, window_start,
    window_end, n_docs``.
    """
    # Files, unlike cached rows, are read in small pieces however large the pieces of the dump are.
    payload = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    normalized = through_files(nz.normalize(raw).select(*nz.LOG_COLUMNS, "reason", payload), f"{folder}/normalized")
    # Rejects are few, so collapsing their export copies here is cheap.
    rejects = normalized.where(F.col("reason").isNotNull()).select(*KEY, "arrival_ts", "value", "reason")
    nz.write_dead_letters(src.one_per_message(rejects), f"{folder}/rejects", mode="overwrite")
    logs = nz.accepted(normalized).select(*nz.LOG_COLUMNS)
    responses = _send_and_store(spark, logs, transport, seconds, max_docs, folder)
    ix.failed_responses(responses).write.mode("overwrite").parquet(f"{folder}/errors")
    sent = responses.groupBy("container_id", "window_start").agg(F.sum("n_docs").alias("n_docs"))
    return sent.select("container_id", "window_start", bt.window_end(F.col("window_start"), seconds).alias("window_end"), "n_docs")


def index_logs_backfill(
    spark: SparkSession,
    tables_dir: str,
    topic: str = T,
    w: int = 10,
    collection: str = DEFAULT_COLLECTION,
    urls: str | None = None,
    ca_file: str | None = None,
    kerberos: bool = False,
) -> DataFrame:
    """Replay the stored topic into the index, one bulk request per container and window."""
    folder = run_folder(spark, "index_logs_backfill")
    transport = ix.index_transport(folder, collection, urls, ca_file, kerberos)
    raw = src.raw_messages(src.read_dump(spark, tables_dir), topic)
    return index_backfill(spark, raw, transport, folder, seconds=w)
