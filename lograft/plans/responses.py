"""Reports over the outcomes of bulk index requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.functions import text as tx
from lograft.operators import batching as bt
from lograft.operators import indexing as ix
from lograft.operators import normalize as nz
from lograft.plans.records import KEY, accepted_records
from lograft.session import run_folder
from lograft.sources import tables as tb
from lograft.sources import topic as src

# Requests whose error is set, whatever their status (a status 0 answer may carry an error).
INDEX_ERRORS_SQL = """
SELECT request_id, collection, container_id, window_start, sent_ts, n_docs, status, error
FROM update_responses
WHERE error IS NOT NULL
"""

RESPONSE_ERROR_RATE_SQL = """
SELECT collection, date_trunc('hour', sent_ts) AS hour,
       count(*) AS n_requests,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_failed,
       CAST(coalesce(sum(n_docs) FILTER (WHERE error IS NOT NULL), 0) AS BIGINT) AS docs_failed,
       (count(*) FILTER (WHERE error IS NOT NULL)) / count(*) AS failed_share
FROM update_responses
GROUP BY 1, 2
"""

SLOW_REQUESTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY qtime_ms DESC, request_id) AS INTEGER) AS rank,
       request_id, container_id, node, n_docs, qtime_ms
FROM update_responses
WHERE qtime_ms IS NOT NULL
QUALIFY rank <= 100
"""

RESENT_BATCHES_SQL = """
SELECT collection, container_id, window_start, count(*) AS n_requests,
       min(sent_ts) AS first_sent, max(sent_ts) AS last_sent,
       arg_max(error IS NOT NULL, (sent_ts, request_id)) AS last_failed
FROM update_responses
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""


# Index freshness per collection and UTC hour of the batch window, for the
# default target of 60 seconds; delays are whole microseconds until the end.
INDEX_DELIVERY_DELAY_SQL = """
WITH batches AS (
    SELECT collection, container_id, window_start, max(window_end) AS window_end,
           min(sent_ts) FILTER (WHERE error IS NULL) AS delivered_ts
    FROM update_responses
    GROUP BY 1, 2, 3
), delays AS (
    SELECT collection, date_trunc('hour', window_start) AS hour, delivered_ts,
           epoch_us(delivered_ts) - epoch_us(window_end) AS delay_us
    FROM batches
)
SELECT collection, hour,
       count(*) AS n_batches,
       count(delivered_ts) AS n_delivered,
       count(*) - count(delivered_ts) AS n_never_delivered,
       count(*) FILTER (WHERE delay_us <= 60000000) AS n_within_slo,
       sum(delay_us) / count(delay_us) / 1000000.0 AS mean_delay_s,
       max(delay_us) / 1000000.0 AS max_delay_s
FROM delays
GROUP BY 1, 2
"""


def index_errors(responses: DataFrame) -> DataFrame:
    """Responses that carry an error, whatever their status."""
    return responses.where(F.col("error").isNotNull()).select(
        "request_id", "collection", "container_id", "window_start", "sent_ts", "n_docs", "status", "error"
    )


def index_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that carry an error, written to the error table for alerting and replay."""
    path = f"{run_folder(spark, 'index_errors')}/errors"
    write_index_errors(index_errors(tb.update_responses(spark, tables_dir)), path)
    return spark.read.parquet(path)


def write_index_errors(errors: DataFrame, path: str) -> None:
    """Append failed responses to the error table."""
    errors.write.mode("append").parquet(path)


def response_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests and documents per collection and UTC hour of sending."""
    r = tb.update_responses(spark, tables_dir)
    failed = F.col("error").isNotNull()
    return (
        r.groupBy("collection", tx.utc_hour(F.col("sent_ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(failed).alias("n_failed"),
            F.coalesce(F.sum(F.when(failed, F.col("n_docs"))), F.lit(0)).alias("docs_failed"),
        )
        .withColumn("failed_share", F.col("n_failed") / F.col("n_requests"))
    )


def index_delivery_delay(spark: SparkSession, tables_dir: str, slo: float = 60.0) -> DataFrame:
    """How soon after its window closed each batch reached the index, per collection and hour.

    A batch is a collection, container and window; it is delivered by its
    first request without an error, and its delay is that request's send
    time minus the window end.  Per UTC hour of the window start: batches,
    delivered and never-delivered batches, batches delivered within ``slo``
    seconds, and the mean and largest delay of the delivered ones.  Resends
    collapse per batch first (hash aggregation on the batch key, so a busy
    container spreads over its windows); the second aggregation is one row
    per hour.
    """
    r = tb.update_responses(spark, tables_dir)
    batches = r.groupBy("collection", "container_id", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.min(F.when(F.col("error").isNull(), F.col("sent_ts"))).alias("delivered_ts"),
    )
    delay_us = F.unix_micros("delivered_ts") - F.unix_micros("window_end")
    delays = batches.select(
        "collection", tx.utc_hour(F.col("window_start")).alias("hour"), "delivered_ts", delay_us.alias("delay_us")
    )
    return delays.groupBy("collection", "hour").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count("delivered_ts").alias("n_delivered"),
        (F.count(F.lit(1)) - F.count("delivered_ts")).alias("n_never_delivered"),
        F.count_if(F.col("delay_us") <= F.lit(int(round(slo * 1_000_000)))).alias("n_within_slo"),
        (F.sum("delay_us") / F.count("delay_us") / F.lit(1_000_000.0)).alias("mean_delay_s"),
        (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_s"),
    )


def slow_requests(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k requests with the longest server time (ties by request id)."""
    r = tb.update_responses(spark, tables_dir).where(F.col("qtime_ms").isNotNull())
    order = [F.desc("qtime_ms"), F.asc("request_id")]
    top = r.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "request_id", "container_id", "node", "n_docs", "qtime_ms",
    )


def resent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container windows sent more than once, and whether the last attempt failed."""
    r = tb.update_responses(spark, tables_dir)
    last = F.max_by(F.col("error").isNotNull(), F.struct("sent_ts", "request_id"))
    return (
        r.groupBy("collection", "container_id", "window_start")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("sent_ts").alias("first_sent"),
            F.max("sent_ts").alias("last_sent"),
            last.alias("last_failed"),
        )
        .where(F.col("n_requests") >= 2)
    )


def failed_batches(responses: DataFrame) -> DataFrame:
    """(container_id, window_start) pairs whose failure was never followed by a success.

    A pair failed when some response has an error and no error-free
    response was sent later; ``last_error`` is the latest failed response's
    error (ties: greater request id).
    """
    failed = F.col("error").isNotNull()
    per_batch = responses.groupBy("container_id", "window_start").agg(
        F.max(F.when(failed, F.struct("sent_ts", "request_id", "error"))).alias("last_failure"),
        F.max(F.when(~failed, F.col("sent_ts"))).alias("last_success"),
    )
    return per_batch.where(
        F.col("last_failure").isNotNull()
        & (F.col("last_success").isNull() | (F.col("last_success") <= F.col("last_failure.sent_ts")))
    ).select("container_id", "window_start", F.col("last_failure.error").alias("last_error"))


def records_of_failed_batches(logs: DataFrame, responses: DataFrame, w: int = 10) -> DataFrame:
    """Accepted records whose container-window batch failed and was never sent again successfully."""
    failed = failed_batches(responses)
    return bt.tumbling_window(logs, w).join(failed, ["container_id", "window_start"])


def failed_batch_records(
    spark: SparkSession, tables_dir: str, topic: str = src.DEFAULT_TOPIC, w: int = 10, transport=None
) -> DataFrame:
    """Records of failed batches, resent as a replay batch (one request per container and window).

    Without a transport the replay requests are written as files under the
    run folder.  Returns the replayed records with the error that failed them.
    """
    folder = run_folder(spark, "replay_failed")
    logs = nz.log_records(src.read_topic(spark, tables_dir, topic))
    replay = records_of_failed_batches(logs, tb.update_responses(spark, tables_dir), w).persist()
    try:
        sender = transport or ix.FolderTransport(f"{folder}/requests", "replay")
        ix.send_batches(replay.drop("window_start", "window_end"), sender, seconds=w).write.mode("overwrite").parquet(
            f"{folder}/responses"
        )
        replay.select(*KEY, "container_id", "window_start", "last_error").write.mode("overwrite").parquet(
            f"{folder}/records"
        )
    finally:
        replay.unpersist()
    return spark.read.parquet(f"{folder}/records")


BATCH = ["container_id", "window_start"]


def _outcomes(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Per batch: its requests, whether it failed without a later success, and the documents last acknowledged."""
    failed = F.col("error").isNotNull()
    last_failure, last_success = (F.max(F.when(x, F.col("sent_ts"))) for x in (failed, ~failed))
    return responses.groupBy(*keys).agg(
        F.count("*").alias("n_requests"),
        F.coalesce(last_failure.isNotNull() & (last_success.isNull() | (last_success <= last_failure)), F.lit(False)).alias("failed"),
        F.max(F.when(~failed, F.struct("sent_ts", "request_id", "n_docs")))["n_docs"].alias("docs_acknowledged"),
    )


def index_reconciliation(
    spark: SparkSession, tables_dir: str, topic: str = src.DEFAULT_TOPIC, collection: str = "app-logs", w: int = 10, transport=None
) -> DataFrame:
    """Compare the batches due with the index's answers, and queue the records of batches that were never sent.

    Without a transport the queue is written as request files under the run folder.
    """
    folder = run_folder(spark, "index_reconciliation")
    due = bt.tumbling_window(accepted_records(spark, tables_dir, topic), w).groupBy(*BATCH).agg(F.count("*").alias("n_records"))
    answered = _outcomes(tb.update_responses(spark, tables_dir).where(F.col("collection") == collection), BATCH)
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    outcome = F.when(F.col("n_requests").isNull(), "never_sent").when(F.col("failed"), "failed").otherwise("delivered")
    due.join(answered, BATCH, "full").select(
        *BATCH, count("n_records"), count("n_requests"), "docs_acknowledged", outcome.alias("outcome")
    ).write.parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")

    lost = batches.where("outcome = 'never_sent'").select(*BATCH)
    logs = bt.tumbling_window(nz.log_records(src.raw_messages(src.read_dump(spark, tables_dir), topic)), w)
    queued = logs.join(lost, BATCH, "left_semi").drop("window_start", "window_end")
    sender = transport or ix.FolderTransport(f"{folder}/queue", collection)
    ix.send_batches(queued, sender, seconds=w).write.parquet(f"{folder}/queued")
    return batches


def index_retry_plan(spark: SparkSession, tables_dir: str, topic: str = src.DEFAULT_TOPIC, w: int = 10) -> DataFrame:
    """The bulk requests to send again for failed batches, with their documents rebuilt from the topic.

    The stored plan is returned; failed batches of which the topic holds no record are listed beside it, in ``missing``.
    """
    folder = run_folder(spark, "index_retry_plan")
    failed = _outcomes(tb.update_responses(spark, tables_dir), ["collection", *BATCH]).where("failed").select("collection", *BATCH)
    logs = nz.log_records(src.raw_messages(src.read_dump(spark, tables_dir), topic))
    # Only the records of failed batches are gathered.
    wanted = bt.tumbling_window(logs, w).join(failed.select(*BATCH).distinct(), BATCH, "left_semi").drop("window_start", "window_end")
    bt.window_batches(wanted, w).join(failed, BATCH).select(
        "collection", *BATCH, "window_end", "n_docs", "docs"
    ).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    failed.join(plan, ["collection", *BATCH], "left_anti").write.parquet(f"{folder}/missing")
    return plan
