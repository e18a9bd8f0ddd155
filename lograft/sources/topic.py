"""Reading the log topic: live from Kafka, or bounded from a dump of its messages.

Both paths yield the same *raw* frame, one row per message:
``topic, kafka_partition, kafka_offset, arrival_ts, value`` where ``value`` is
the payload decoded as UTF-8 (each maximal invalid byte sequence replaced by
U+FFFD; NULL payload stays NULL, an empty one is '').
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")
DEFAULT_TOPIC = "logs.app"
DUMP_TABLE = "log_messages"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing every maximal invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def needed_repair(payload: Column) -> Column:
    """True when decoding the payload replaced invalid bytes (false for NULL)."""
    return F.coalesce(~F.is_valid_utf8(payload.cast("string")), F.lit(False))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dump of topic messages (one row per delivered message, copies included)."""
    return spark.read.parquet(table_path(tables_dir, DUMP_TABLE))


def raw_messages(
    dump: DataFrame, topic: str | None = DEFAULT_TOPIC, payload_hash: bool = False
) -> DataFrame:
    """Raw records of one topic (all topics when ``topic`` is None); copies are kept.

    With ``payload_hash`` a ``payload_sha`` column holds the SHA-256 of the
    payload bytes, which tells byte-identical payloads apart from ones that
    only decode to the same text.
    """
    if topic is not None:
        dump = dump.where(F.col("topic") == F.lit(topic))
    extra = [F.sha2(F.col("value"), 256).alias("payload_sha")] if payload_hash else []
    return dump.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("kafka_ts").cast("timestamp").alias("arrival_ts"),
        decode_utf8(F.col("value")).alias("value"),
        *extra,
    )


def one_per_message(df: DataFrame) -> DataFrame:
    """Collapse rows repeated under one message identity.

    Rows sharing a message identity are byte-identical export copies, so a
    plain ``distinct`` keeps one of each; it runs as a hash aggregation whose
    map-side step Spark skips when copies are rare, instead of sorting whole
    payload rows around a ``first()`` per key.
    """
    return df.distinct()


def read_topic(spark: SparkSession, tables_dir: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Bounded read of the topic dump: one raw row per distinct message."""
    return one_per_message(raw_messages(read_dump(spark, tables_dir), topic))


def kafka_stream(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    options: Mapping[str, str] | None = None,
    starting_offsets: str = "latest",
    payload_hash: bool = False,
) -> DataFrame:
    """Unbounded read of one Kafka topic as raw records.

    Every ``kafka.*`` option (group id, SASL, TLS, ...) is passed to the
    consumer unchanged; other keys are source options such as
    ``maxOffsetsPerTrigger``.  Offsets resume from the query checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_records(reader.load(), payload_hash)


def kafka_batch(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    options: Mapping[str, str] | None = None,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Bounded read of one Kafka topic as raw records, for backfills; options as for ``kafka_stream``."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .option("failOnDataLoss", "true")
    )
    return kafka_records(reader.options(**(options or {})).load())


def kafka_interval(
    spark: SparkSession, topic: str, bootstrap_servers: str, start: datetime, end: datetime, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Bounded read of what one Kafka topic received between two times; options as for ``kafka_stream``.

    Each partition is read from its first offset at ``start`` or later up to its first one at ``end`` or later.
    """
    millis = lambda t: str(int(t.timestamp() * 1000))
    interval = {
        "startingTimestamp": millis(start), "endingTimestamp": millis(end),
        "startingOffsetsByTimestampStrategy": "latest",  # a partition without newer messages has nothing to read
    }
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    return kafka_records(reader.options(**interval, **(options or {})).load())


def starting_offsets(resume: DataFrame, topic: str) -> str:
    """Kafka ``startingOffsets`` JSON from per-partition resume offsets.

    ``resume`` has one row per partition of one topic (``kafka_partition``,
    ``resume_offset``), so collecting it is bounded by the topic's partition
    count.  Passing the result to ``kafka_stream`` restarts every partition
    exactly where the consumer group stopped.
    """
    positions = {str(r.kafka_partition): int(r.resume_offset) for r in resume.select("kafka_partition", "resume_offset").collect()}
    return json.dumps({topic: positions}, sort_keys=True)


def kafka_records(kafka: DataFrame, payload_hash: bool = False) -> DataFrame:
    """Map Kafka source columns to the raw record frame; ``payload_hash`` as for ``raw_messages``."""
    return kafka.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        decode_utf8(F.col("value")).alias("value"),
        *([F.sha2(F.col("value"), 256).alias("payload_sha")] if payload_hash else []),
    )


def dump_stream(
    spark: SparkSession,
    dump_dir: str,
    topic: str | None = DEFAULT_TOPIC,
    files_per_trigger: int | None = None,
    file_glob: str = f"{DUMP_TABLE}*.parquet",
    payload_hash: bool = False,
) -> DataFrame:
    """Stream dumps of the topic as raw records, for replay and tests.

    A dump that matches ``file_glob`` is a file or, as Spark writes tables, a folder of files.  Unless
    ``files_per_trigger`` says otherwise, a trigger takes a quarter of the files there are, so that a dump of many files
    is read by many tasks and not in as many triggers.
    """
    path = f"{dump_dir.rstrip('/')}/{file_glob}"
    dump = spark.read.parquet(path)
    files = files_per_trigger or -(-len(dump.inputFiles()) // 4) or 1
    stream = spark.readStream.schema(dump.schema).option("maxFilesPerTrigger", files).parquet(path)
    return raw_messages(stream, topic, payload_hash=payload_hash)
