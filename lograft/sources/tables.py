"""Readers for the job's stored tables besides the topic dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.sources.topic import table_path


def consumer_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset commits of the consumer groups (next offset to read per partition)."""
    df = spark.read.parquet(table_path(tables_dir, "consumer_commits"))
    return df.withColumn("commit_ts", F.col("commit_ts").cast("timestamp"))


def update_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of bulk index requests sent by earlier runs."""
    df = spark.read.parquet(table_path(tables_dir, "update_responses"))
    for c in ("window_start", "window_end", "sent_ts"):
        df = df.withColumn(c, F.col(c).cast("timestamp"))
    return df


def stored_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table as an earlier run wrote it."""
    df = spark.read.parquet(table_path(tables_dir, "stored_logs"))
    return df.withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))


def archived_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of archived JSON-lines log files."""
    return spark.read.parquet(table_path(tables_dir, "archived_lines"))
