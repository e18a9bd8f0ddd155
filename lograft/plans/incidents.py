"""Queries that explain crashes and find new faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import ids
from lograft.functions import text as tx
from lograft.operators import batching as bt
from lograft.operators import normalize as nz
from lograft.operators.multiline import multiline_records
from lograft.plans.activity import exception_classes
from lograft.plans.logtable import classify_lines
from lograft.plans.records import KEY, accepted_records
from lograft.sources import tables as tb
from lograft.sources import topic as src

T = src.DEFAULT_TOPIC


def failure_lead_up(spark: SparkSession, tables_dir: str, topic: str = T, k: int = 20) -> DataFrame:
    """The ``k`` records that each container logged directly before every FATAL one.

    Records are numbered within their container first, which spreads a hot container over many tasks.  Numbers then say
    which records are wanted, and only those have their messages looked up.
    """
    level = tx.level(F.col("fields"))
    r = accepted_records(spark, tables_dir, topic, field_keys=("level",), level=level).where(F.col("container_id") != ids.UNKNOWN)
    numbered = bt.sequence_in_container(r).select("container_id", "seq", *KEY, "arrival_ts", "level")
    steps = F.explode(F.sequence(F.lit(1), F.least(F.lit(k), F.col("seq") - 1).cast("int"))).alias("steps_before")
    wanted = numbered.where((F.col("level") == "FATAL") & (F.col("seq") > 1) & F.lit(k >= 1)).select(
        "container_id", "seq", F.col("kafka_partition").alias("fatal_partition"), F.col("kafka_offset").alias("fatal_offset"), steps
    )
    before = numbered.join(wanted.withColumn("seq", F.col("seq") - F.col("steps_before")), ["container_id", "seq"])
    messages = accepted_records(spark, tables_dir, topic, field_keys=("message",), message=F.col("fields")["message"])
    return before.join(messages.select(*KEY, "message"), KEY).select(
        "container_id", "fatal_partition", "fatal_offset", "steps_before", "kafka_partition", "kafka_offset", "arrival_ts", "level", "message"
    )


def new_exception_kinds(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Kinds of exceptions on the topic that the archived logs never showed.

    A kind is the list of exception classes from the outermost to the root cause.
    """
    archived, kind = tb.archived_lines(spark, tables_dir), exception_classes().alias("exception_classes")
    single = classify_lines(archived).where("status = 'accepted'").select(kind)
    longer = nz.accepted(nz.normalize(multiline_records(archived).withColumnRenamed("text", "value"))).select(kind)
    known = single.union(longer).where("exception_classes is not null").distinct()

    r = accepted_records(spark, tables_dir, topic, exception_classes=exception_classes()).where("exception_classes is not null")
    kinds = r.groupBy("exception_classes").agg(
        F.count("*").alias("n_records"), F.count_distinct("application_id").alias("n_applications"),
        F.min(F.struct(*bt.ORDER)).alias("first"),
    )
    return kinds.join(known, "exception_classes", "left_anti").select(
        "exception_classes", "n_records", "n_applications", F.col("first.arrival_ts").alias("first_arrival"),
        F.col("first.kafka_partition").alias("first_partition"), F.col("first.kafka_offset").alias("first_offset"),
    )
