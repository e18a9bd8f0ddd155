"""Reading a stretch of the topic between two points in time into the log table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.operators import normalize as nz
from lograft.plans.logtable import topic_documents
from lograft.session import run_folder
from lograft.sources import log_table as lt
from lograft.sources import topic as src

START, END = datetime(2026, 3, 4, tzinfo=timezone.utc), datetime(2026, 3, 5, tzinfo=timezone.utc)


def between(raw: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Raw records from each partition's position at ``start`` up to its position at ``end``.

    The position at a time is the smallest offset with an arrival at that time or later, or the end of the partition.
    Where times run backwards, records stay with the offsets around them, so adjoining intervals read each record once.
    """
    at = lambda t: F.coalesce(F.min(F.when(F.col("arrival_ts") >= F.lit(t), F.col("kafka_offset"))), F.max("kafka_offset") + 1)
    positions = raw.groupBy("topic", "kafka_partition").agg(at(start).alias("_from"), at(end).alias("_to"))
    # One row for each partition of the topic.
    inside = raw.join(F.broadcast(positions), ["topic", "kafka_partition"]).where("kafka_offset >= _from and kafka_offset < _to")
    return inside.select(*raw.columns)


def interval_backfill(
    spark: SparkSession, tables_dir: str, topic: str = src.DEFAULT_TOPIC, start: datetime = START, end: datetime = END, table: str | None = None
) -> DataFrame:
    """Merge what the stored topic received between two times into the log table, and return those records."""
    folder = run_folder(spark, "interval_backfill")
    stretch = between(src.raw_messages(src.read_dump(spark, tables_dir), topic), start, end)
    return load_interval(spark, stretch, folder, table or f"{folder}/log_table")


def load_interval(spark: SparkSession, raw: DataFrame, folder: str, table: str) -> DataFrame:
    """Merge raw records, as ``between`` or ``kafka_interval`` reads them, into the log table ``table``.

    ``folder`` must be new; ``folder/rejects`` gets the rejected ones with their reason.  Returns the accepted records.
    Loading an interval again changes nothing.
    """
    path = f"{folder}/normalized"
    rejected = F.col("reason").isNotNull()
    normalized = nz.normalize(src.one_per_message(raw)).select(
        *nz.LOG_COLUMNS, "reason", F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, "rejected").otherwise("accepted").alias("status"),
    )
    normalized.write.partitionBy("status").parquet(path)
    stored = spark.read.schema(normalized.schema).parquet(path)
    dead = stored.where("status = 'rejected'").select("topic", "kafka_partition", "kafka_offset", "arrival_ts", "value", "reason")
    nz.write_dead_letters(dead, f"{folder}/rejects")
    accepted = stored.where("status = 'accepted'").select(*nz.LOG_COLUMNS)
    lt.merge_records(spark, table, topic_documents(accepted))
    return accepted
