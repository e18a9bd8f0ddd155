"""Reports on how messages were delivered: copies, producer retries, offset gaps and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.functions import text as tx
from lograft.operators import normalize as nz
from lograft.plans.records import KEY
from lograft.sources import topic as src
from lograft.sources import tables as tb

T = src.DEFAULT_TOPIC

REPEATED_EXPORT_ROWS_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS n_rows
FROM log_messages
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""

DUPLICATE_DELIVERIES_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM log_messages
           WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, count(*) AS n_copies,
       list_sort(list(kafka_offset)) AS offsets
FROM m
GROUP BY topic, kafka_partition, value
HAVING count(*) >= 2
"""

PARTITION_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM log_messages),
n AS (SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt FROM o)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - kafka_offset - 1 AS n_missing
FROM n
WHERE nxt - kafka_offset > 1
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, kafka_partition,
         arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset,
         max(commit_ts) AS commit_ts
  FROM consumer_commits GROUP BY 1, 2, 3),
ends AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM log_messages GROUP BY 1, 2)
SELECT l.group_id, l.topic, l.kafka_partition, l.committed_offset, l.commit_ts, e.end_offset,
       e.end_offset - l.committed_offset AS lag
FROM latest l JOIN ends e USING (topic, kafka_partition)
"""

COMMIT_RESETS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, kafka_partition, commit_ts, committed_offset FROM consumer_commits),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, kafka_partition
                                            ORDER BY commit_ts, committed_offset) AS previous_offset FROM c)
SELECT group_id, topic, kafka_partition, commit_ts, previous_offset, committed_offset,
       previous_offset - committed_offset AS rewind
FROM p
WHERE committed_offset < previous_offset
"""

RESUME_FROM_COMMITS_SQL = """
WITH m AS (SELECT kafka_partition, kafka_offset, min(kafka_ts) AS kafka_ts FROM log_messages
           WHERE topic = 'logs.app' GROUP BY 1, 2),
latest AS (SELECT kafka_partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
           FROM consumer_commits WHERE group_id = 'log-indexer' AND topic = 'logs.app' GROUP BY 1),
r AS (SELECT p.kafka_partition, coalesce(l.committed_offset, p.end_offset) AS resume_offset
      FROM (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM m GROUP BY 1) p
      LEFT JOIN latest l USING (kafka_partition))
SELECT r.kafka_partition, r.resume_offset,
       count(m.kafka_offset) AS pending, min(m.kafka_ts) AS next_ts
FROM r LEFT JOIN m ON m.kafka_partition = r.kafka_partition AND m.kafka_offset >= r.resume_offset
GROUP BY 1, 2
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered at two or more offsets of one partition (producer retries).

    Grouping by the payload's SHA-256 and collecting the set of offsets collapses
    export copies (same offset) and finds retries in a single, narrow shuffle.
    """
    dump = src.read_dump(spark, tables_dir)
    payloads = dump.where(F.col("value").isNotNull() & (F.length("value") > 0))
    groups = payloads.groupBy("topic", "kafka_partition", F.sha2("value", 256).alias("payload")).agg(F.collect_set("kafka_offset").alias("offsets"))
    return groups.where(F.size("offsets") >= 2).select(
        "topic",
        "kafka_partition",
        F.array_min("offsets").alias("first_offset"),
        F.size("offsets").cast("bigint").alias("n_copies"),
        F.sort_array("offsets").alias("offsets"),
    )


def first_deliveries(dump: DataFrame, topic: str | None = T) -> DataFrame:
    """Raw records keeping, per topic partition and payload bytes, only the smallest offset."""
    if topic is not None:
        dump = dump.where(F.col("topic") == F.lit(topic))
    # Fixed-width buffers keep this a hash aggregation (no sort of payload rows).
    first = dump.groupBy("topic", "kafka_partition", "value").agg(
        F.min("kafka_offset").alias("kafka_offset"), F.min_by("kafka_ts", "kafka_offset").alias("kafka_ts")
    )
    return first.select(
        "topic", "kafka_partition", "kafka_offset",
        F.col("kafka_ts").cast("timestamp").alias("arrival_ts"), src.decode_utf8(F.col("value")).alias("value"),
    )


def dedup_logs(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Accepted records without producer-retry copies: the first delivery of each payload per partition."""
    return nz.log_records(first_deliveries(src.read_dump(spark, tables_dir), topic))


def repeated_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message identities held by two or more rows of the dump."""
    dump = src.read_dump(spark, tables_dir)
    return dump.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)


# Offsets are ranked inside ranges of this many offsets, so one large
# partition never lands in a single task.
OFFSET_RANGE = 1 << 20


def partition_offset_gaps(spark: SparkSession, tables_dir: str, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of missing offsets between each partition's smallest and largest offset."""
    offsets = (
        src.read_dump(spark, tables_dir)
        .select("topic", "kafka_partition", "kafka_offset")
        .distinct()
        .withColumn("_range", F.floor(F.col("kafka_offset") / offset_range))
    )
    part = ["topic", "kafka_partition"]
    inner = Window.partitionBy(*part, "_range").orderBy("kafka_offset")
    within = offsets.select(*part, "kafka_offset", F.lead("kafka_offset").over(inner).alias("_next"))
    bounds = offsets.groupBy(*part, "_range").agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
    across = bounds.select(
        *part, F.col("hi").alias("kafka_offset"), F.lead("lo").over(Window.partitionBy(*part).orderBy("_range")).alias("_next")
    )
    pairs = within.unionByName(across).where(F.col("_next") - F.col("kafka_offset") > 1)
    return pairs.select(
        *part,
        (F.col("kafka_offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("kafka_offset") - 1).alias("n_missing"),
    )


def _latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per group and partition: greatest commit_ts, then greatest offset."""
    order = F.struct("commit_ts", "committed_offset")
    latest = commits.groupBy("group_id", "topic", "kafka_partition").agg(F.max(order).alias("c"))
    return latest.select(
        "group_id", "topic", "kafka_partition",
        F.col("c.committed_offset").alias("committed_offset"), F.col("c.commit_ts").alias("commit_ts"),
    )


def _partition_ends(dump: DataFrame) -> DataFrame:
    return dump.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's latest committed offset trails the end of each partition."""
    latest = _latest_commits(tb.consumer_commits(spark, tables_dir))
    ends = _partition_ends(src.read_dump(spark, tables_dir))
    return latest.join(ends, ["topic", "kafka_partition"]).select(
        "group_id", "topic", "kafka_partition", "committed_offset", "commit_ts", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def commit_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards, with the size of the rewind."""
    commits = (
        tb.consumer_commits(spark, tables_dir)
        .select("group_id", "topic", "kafka_partition", "commit_ts", "committed_offset")
        .distinct()
    )
    order = Window.partitionBy("group_id", "topic", "kafka_partition").orderBy("commit_ts", "committed_offset")
    prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(order))
    return prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "group_id", "topic", "kafka_partition", "commit_ts", "previous_offset", "committed_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewind"),
    )


def resume_from_commits(
    spark: SparkSession, tables_dir: str, group: str = "log-indexer", topic: str = T
) -> DataFrame:
    """Where the group resumes in each partition of the topic and how much is left to read."""
    messages = (
        src.read_dump(spark, tables_dir)
        .where(F.col("topic") == topic)
        .groupBy("kafka_partition", "kafka_offset")
        .agg(F.min("kafka_ts").alias("kafka_ts"))
    )
    commits = tb.consumer_commits(spark, tables_dir).where((F.col("group_id") == group) & (F.col("topic") == topic))
    latest = _latest_commits(commits).select("kafka_partition", "committed_offset")
    ends = messages.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))
    resume = ends.join(latest, "kafka_partition", "left").select(
        "kafka_partition", F.coalesce("committed_offset", "end_offset").alias("resume_offset")
    )
    # One row per partition of one topic: bounded by the topic's partition count,
    # so it is broadcast and a partition holding most messages is never shuffled to one task.
    pending = messages.join(F.broadcast(resume), "kafka_partition").where(
        F.col("kafka_offset") >= F.col("resume_offset")
    )
    left = pending.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("pending"), F.min("kafka_ts").cast("timestamp").alias("next_ts")
    )
    return resume.join(left, "kafka_partition", "left").select(
        "kafka_partition", "resume_offset", F.coalesce("pending", F.lit(0)).alias("pending"), "next_ts"
    )


def reject_reason_breakdown(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Rejected messages per partition, reason and UTC hour of arrival."""
    raw = src.raw_messages(src.read_dump(spark, tables_dir), topic)
    verdict = nz.normalize(raw).where(F.col("reason").isNotNull()).select(*KEY, "arrival_ts", "reason").distinct()
    return verdict.groupBy("kafka_partition", "reason", tx.utc_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rejects")
    )
