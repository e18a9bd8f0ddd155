"""The lasting log table: one row per document, kept up to date by merging records into it.

The table is a folder of Parquet files, partitioned by day (``log_day``, ``none`` for rows without a date).  A merge
stages the whole new content of the days it touches, then lets Spark replace just those partitions, so other days keep
their files and a merge that was cut off can be run again.  Each replaced day holds one row without a ``doc_id``, which
readers skip; it lets a day become empty.  Run one merge at a time on a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.session import run_folder, through_files

COLUMNS = ["doc_id", "arrival_ts", "log_date", "container_id", "application_id", "fields"]
SCHEMA = (
    "doc_id string, arrival_ts timestamp, log_date date, container_id string, application_id string, "
    "fields map<string,string>, log_day string"
)


def with_day(records: DataFrame) -> DataFrame:
    """Add each row's partition: its date as text, ``none`` without one."""
    return records.withColumn("log_day", F.coalesce(F.col("log_date").cast("string"), F.lit("none")))


def _rows(spark: SparkSession, table: str) -> DataFrame:
    # Starts an empty table; one that exists is left alone.
    spark.createDataFrame([], SCHEMA).write.mode("ignore").partitionBy("log_day").parquet(table)
    return spark.read.schema(SCHEMA).parquet(table).where(F.col("doc_id").isNotNull())


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows."""
    return _rows(spark, table).select(*COLUMNS)


def latest_per_document(records: DataFrame, *order: str) -> DataFrame:
    """One row per ``doc_id``: the greatest by ``order``."""
    best = records.groupBy("doc_id").agg(F.max_by(F.struct(*COLUMNS[1:]), F.struct(*order)).alias("r"))
    return best.select("doc_id", "r.*")


def replace_days(rows: DataFrame, table: str) -> None:
    """Write ``rows`` (with ``log_day``) in place of the days they belong to.

    Gathers each day in few files; adaptive execution splits days that are too large for one task.
    """
    by_day = rows.select(*COLUMNS, "log_day").hint("rebalance", "log_day")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_day").parquet(table)


def merge_records(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Put ``records`` (one row per ``doc_id``) into the table, replacing rows with the same ids.

    Rewrites the days of the new records and those that a replaced record leaves.  Returns the table's rows with
    ``merged``, true for those of ``records``.
    """
    folder = run_folder(spark, "log_table_merge")
    with_day(records.select(*COLUMNS)).write.parquet(f"{folder}/new")
    new, stored = spark.read.schema(SCHEMA).parquet(f"{folder}/new"), _rows(spark, table)
    left = stored.select("doc_id", "log_day").join(new.select("doc_id"), "doc_id", "left_semi")
    # One row per day, so small enough to fetch.
    days = [r.log_day for r in new.select("log_day").union(left.select("log_day")).distinct().collect()]

    touched = F.col("log_day").isin(days)
    kept = stored.where(touched).join(new.select("doc_id"), "doc_id", "left_anti").withColumn("merged", F.lit(False))
    staged = through_files(kept, f"{folder}/kept").unionByName(new.withColumn("merged", F.lit(True)))
    marks = spark.createDataFrame([(None,) * len(COLUMNS) + (day,) for day in days], SCHEMA)
    if days:
        replace_days(staged.drop("merged").unionByName(marks), table)
    others = _rows(spark, table).where(~touched).withColumn("merged", F.lit(False))
    return staged.unionByName(others).select(*COLUMNS, "merged")
