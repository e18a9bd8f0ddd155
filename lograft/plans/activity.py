"""Reports over accepted log records: volume, severity, timing, exceptions and fields.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame.  Aggregations rely on map-side partial aggregation, so
a hot container or application only concentrates pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.functions import ids
from lograft.functions import text as tx
from lograft.functions.json import STRICT_JSON
from lograft.plans.records import KEY, accepted_records, attach_total, one_row_total
from lograft.sources import topic as src

T = src.DEFAULT_TOPIC


def records_per_application(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Records, distinct containers and arrival span per application."""
    r = accepted_records(spark, tables_dir, topic)
    return r.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("container_id").alias("n_containers"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def level_counts_hourly(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Records per application, UTC hour of arrival and severity level."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("level",), level=tx.level(F.col("fields")))
    return r.groupBy("application_id", tx.utc_hour(F.col("arrival_ts")).alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("n_records")
    )


def error_rate_per_container(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Share of ERROR and FATAL records per container."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("level",), level=tx.level(F.col("fields")))
    return (
        r.groupBy("container_id")
        .agg(
            F.any_value("application_id").alias("application_id"),
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(tx.is_error(F.col("level"))).alias("n_errors"),
        )
        .withColumn("error_share", F.col("n_errors") / F.col("n_records"))
    )


def top_error_loggers(spark: SparkSession, tables_dir: str, topic: str = T, k: int = 20) -> DataFrame:
    """The k loggers with most error records (ties by name), with the containers involved."""
    r = accepted_records(
        spark,
        tables_dir,
        topic,
        field_keys=("level", "logger_name"),
        level=tx.level(F.col("fields")),
        logger_name=F.col("fields")["logger_name"],
    )
    errors = r.where(tx.is_error(F.col("level")) & F.col("logger_name").isNotNull())
    per_logger = errors.groupBy("logger_name").agg(
        F.count(F.lit(1)).alias("n_errors"), F.count_distinct("container_id").alias("n_containers")
    )
    top = per_logger.orderBy(F.desc("n_errors"), F.asc("logger_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_errors"), F.asc("logger_name")))
    return top.select(rank.cast("int").alias("rank"), "logger_name", "n_errors", "n_containers")


def late_records(spark: SparkSession, tables_dir: str, topic: str = T, d: float = 300.0) -> DataFrame:
    """Records that arrived more than ``d`` seconds after the time stamped in them."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("@timestamp",), event_ts=tx.event_time(F.col("fields")["@timestamp"]))
    lag = tx.seconds_between(F.col("arrival_ts"), F.col("event_ts"))
    return r.where(F.col("event_ts").isNotNull() & (lag > d)).select(
        *KEY, "container_id", "event_ts", "arrival_ts", lag.alias("lag_seconds")
    )


def container_activity_spans(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """First and last arrival, record count and distinct hosts per container."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("source_host",), source_host=F.col("fields")["source_host"])
    return (
        r.where(F.col("container_id") != ids.UNKNOWN)
        .groupBy("container_id")
        .agg(
            F.any_value("application_id").alias("application_id"),
            F.count(F.lit(1)).alias("n_records"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
            F.count_distinct("source_host").alias("n_hosts"),
        )
        .select(
            "container_id", "application_id", "n_records", "first_arrival", "last_arrival",
            tx.seconds_between(F.col("last_arrival"), F.col("first_arrival")).alias("span_seconds"),
            "n_hosts",
        )
    )


def hot_container_share(spark: SparkSession, tables_dir: str, topic: str = T, s: float = 0.01) -> DataFrame:
    """Containers holding at least a share ``s`` of all accepted records, ranked."""
    r = accepted_records(spark, tables_dir, topic)
    per_container = r.groupBy("container_id").agg(F.count(F.lit(1)).alias("n_records"))
    total = one_row_total(per_container, "n_total", F.sum("n_records"))
    shares = attach_total(per_container, total).withColumn("share", F.col("n_records") / F.col("n_total"))
    # At most 1/s containers pass the filter, so the ranking window stays small.
    hot = shares.where(F.col("share") >= s)
    rank = F.row_number().over(Window.orderBy(F.desc("n_records"), F.asc("container_id")))
    return hot.select("container_id", "n_records", "share", rank.cast("int").alias("rank"))


def approx_distinct_containers(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Distinct containers per application and UTC day, with the record count.

    Distinct (application, day, container) triples are collapsed map-side
    first, so the count is exact at the cost of one small shuffle; a
    HyperLogLog sketch would save that shuffle but cannot promise exact
    small counts.
    """
    r = accepted_records(spark, tables_dir, topic).withColumn("day", tx.utc_date(F.col("arrival_ts")))
    triples = r.groupBy("application_id", "day", "container_id").agg(F.count(F.lit(1)).alias("n"))
    return triples.groupBy("application_id", "day").agg(
        F.count(F.lit(1)).alias("est_containers"), F.sum("n").alias("n_records")
    )


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, topic: str = T, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of delivery lag per partition and UTC day (rank error <= n/accuracy)."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("@timestamp",), event_ts=tx.event_time(F.col("fields")["@timestamp"]))
    lags = r.where(F.col("event_ts").isNotNull()).select(
        "kafka_partition",
        tx.utc_date(F.col("arrival_ts")).alias("day"),
        tx.seconds_between(F.col("arrival_ts"), F.col("event_ts")).alias("lag"),
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("kafka_partition", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "kafka_partition", "day", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_messages(spark: SparkSession, tables_dir: str, topic: str = T, s: float = 0.005) -> DataFrame:
    """Digit-masked message shapes holding at least a share ``s`` of records with a message."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("message",), template=tx.digit_template(F.col("fields")["message"]))
    with_message = r.where(F.col("template").isNotNull())
    counts = with_message.groupBy("template").agg(F.count(F.lit(1)).alias("est_count"))
    total = one_row_total(counts, "n_total", F.sum("est_count"))
    return attach_total(counts, total).where(F.col("est_count") >= F.lit(s) * F.col("n_total")).select(
        "template", "est_count"
    )


# Variable parts of a log message, masked in this order to form its template.
TEMPLATE_MASKS = (
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?\b", "<ip>"),
    (r"\b[\w-]+(?:\.[\w-]+){2,}(?::[0-9]+)?\b", "<host>"),
    (r"(?:/[\w.\-]+){2,}/?", "<path>"),
    (r"'[^']*'|\"[^\"]*\"", "<str>"),
    (r"\b(?:0x)?[0-9a-fA-F]*[0-9][0-9a-fA-F]*\b", "<num>"),
    (r"\b\w*[0-9]\w*\b", "<id>"),
)


def message_template(message):
    """Template of a message: its whole text, trimmed, with variable parts masked."""
    out = tx.strip_space(message)
    for pattern, mask in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, mask)
    return F.regexp_replace(out, r"\s+", " ")


def message_templates(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Recurring message templates with record, application and container counts and an example."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("message",), message=F.col("fields")["message"])
    t = r.where(F.col("message").isNotNull()).withColumn("template", message_template(F.col("message")))
    return t.groupBy("template").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("application_id").alias("n_applications"),
        F.approx_count_distinct("container_id").alias("approx_containers"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
        F.min("message").alias("example"),
    )


def error_burst_anomaly(
    spark: SparkSession,
    tables_dir: str,
    topic: str = T,
    window_seconds: int = 60,
    z: float = 3.0,
    min_errors: int = 5,
) -> DataFrame:
    """Windows in which an application's error rate departs sharply from its usual rate.

    The usual rate is learned per application from all its windows (mean and
    standard deviation of the per-window error share); a window is flagged
    when its share lies ``z`` deviations above the mean and it holds at least
    ``min_errors`` errors.
    """
    r = accepted_records(spark, tables_dir, topic, field_keys=("level",), level=tx.level(F.col("fields")))
    start = tx.utc_floor(F.col("arrival_ts"), window_seconds)
    windows = r.groupBy("application_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(tx.is_error(F.col("level"))).alias("n_errors")
    ).withColumn("error_share", F.col("n_errors") / F.col("n_records"))
    per_app = Window.partitionBy("application_id")
    scored = windows.select(
        "*",
        F.avg("error_share").over(per_app).alias("baseline_share"),
        F.stddev_pop("error_share").over(per_app).alias("baseline_stddev"),
    ).withColumn(
        "z_score",
        F.when(F.col("baseline_stddev") > 0, (F.col("error_share") - F.col("baseline_share")) / F.col("baseline_stddev")),
    )
    return scored.where((F.col("z_score") >= z) & (F.col("n_errors") >= min_errors)).select(
        "application_id", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_seconds * 1_000_000)).alias("window_end"),
        "n_records", "n_errors", "error_share", "baseline_share", "z_score",
    )


def application_attempts(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Applications whose containers span two or more attempt numbers."""
    r = accepted_records(spark, tables_dir, topic).where(F.col("container_id") != ids.UNKNOWN)
    per_container = r.groupBy("application_id", "container_id").agg(F.count(F.lit(1)).alias("n"))
    return attempts_per_application(per_container)


def attempts_per_application(containers: DataFrame) -> DataFrame:
    """The same from one row per container; ``max_attempt`` is NULL beyond the range of an int."""
    with_attempt = containers.withColumn("attempt", ids.attempt_number(F.col("container_id")))
    return (
        with_attempt.groupBy("application_id")
        .agg(
            F.count_distinct("attempt").alias("n_attempts"),
            F.max(F.struct(F.length("attempt"), "attempt"))["attempt"].try_cast("int").alias("max_attempt"),
            F.count(F.lit(1)).alias("n_containers"),
        )
        .where(F.col("n_attempts") >= 2)
    )


def timestamp_format_audit(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """How records write ``@timestamp``, per source host."""
    r = accepted_records(
        spark, tables_dir, topic, field_keys=("source_host", "@timestamp"),
        source_host=F.col("fields")["source_host"],
        ts_format=tx.timestamp_format(F.col("fields")["@timestamp"]),
    )
    return r.groupBy("source_host", "ts_format").agg(F.count(F.lit(1)).alias("n_records"))


def field_presence_by_application(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Which fields each application's records carry, and how often."""
    r = accepted_records(spark, tables_dir, topic, keys=F.map_keys(F.col("fields")))
    per_app = r.groupBy("application_id").agg(F.count(F.lit(1)).alias("n_app"))
    present = r.select("application_id", F.explode("keys").alias("field_name"))
    counts = present.groupBy("application_id", "field_name").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.join(per_app, "application_id").select(
        "application_id", "field_name", "n_records", (F.col("n_records") / F.col("n_app")).alias("share")
    )


def term_pattern(term: str) -> str:
    """Case-insensitive whole-word pattern: the term not touching other letters or digits."""
    return r"(?iu)(?<![\p{L}\p{N}])\Q" + term + r"\E(?![\p{L}\p{N}])"


def message_term_search(spark: SparkSession, tables_dir: str, topic: str = T, term: str = "retrying") -> DataFrame:
    """Records whose message holds ``term`` as a whole word, ignoring case."""
    r = accepted_records(spark, tables_dir, topic, field_keys=("message",), message=F.col("fields")["message"])
    return r.where(F.col("message").rlike(term_pattern(term))).select(
        *KEY, "container_id", "arrival_ts", "message"
    )


def host_level_matrix(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Records per source host and severity level, one column per level."""
    r = accepted_records(
        spark,
        tables_dir,
        topic,
        field_keys=("source_host", "level"),
        source_host=F.col("fields")["source_host"],
        level=tx.level(F.col("fields")),
    )
    lv = F.col("level")
    return r.groupBy("source_host").agg(
        F.count_if(lv == "TRACE").alias("n_trace"),
        F.count_if(lv == "DEBUG").alias("n_debug"),
        F.count_if(lv == "INFO").alias("n_info"),
        F.count_if(lv == "WARN").alias("n_warn"),
        F.count_if(tx.is_error(lv)).alias("n_error"),
        F.count_if(~lv.isin("TRACE", "DEBUG", "INFO", "WARN", *tx.ERROR_LEVELS)).alias("n_other"),
        F.count(F.lit(1)).alias("n_records"),
    )


def _last_member(parsed_map, key):
    """Value of the last entry named ``key`` in a parsed map (a repeated key keeps its last value)."""
    values = F.map_values(F.map_filter(parsed_map, lambda k, v: k == F.lit(key)))
    return F.try_element_at(values, F.lit(-1))


def _exception():
    """The payload's top-level ``exception`` member as a variant, when it is an object."""
    v = _last_member(F.from_json(F.col("value"), "map<string,variant>", STRICT_JSON), "exception")
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def _string_at(v, path):
    """The variant value at ``path`` when it is a JSON string, else NULL."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", node.cast("string"))


def exception_class_counts(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Logged exceptions per application and class."""
    r = accepted_records(spark, tables_dir, topic, exception_class=_string_at(_exception(), "$.exception_class"))
    return (
        r.where(F.col("exception_class").isNotNull())
        .groupBy("application_id", "exception_class")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("container_id").alias("n_containers"))
    )


def exception_root_cause(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Innermost cause of each logged exception, counted per application, class and chain depth."""
    exc = _exception()

    def follow(state: Column, _: Column) -> Column:
        cause = F.try_variant_get(state["node"], "$.cause", "variant")
        deeper = F.struct(cause.alias("node"), (state["depth"] + 1).alias("depth"))
        return F.when(F.schema_of_variant(cause).startswith("OBJECT"), deeper).otherwise(state)

    # A payload nests no deeper than it has opening braces.
    braces = F.length("value") - F.length(F.replace(F.col("value"), F.lit("{"), F.lit("")))
    last = F.aggregate(F.sequence(F.lit(1), F.greatest(braces, F.lit(1))), F.struct(exc.alias("node"), F.lit(0).alias("depth")), follow)
    depth, root = last["depth"], _string_at(last["node"], "$.exception_class")
    r = accepted_records(
        spark, tables_dir, topic, has_exception=exc.isNotNull(), depth=depth, root_class=root
    )
    return (
        r.where("has_exception")
        .groupBy("application_id", "root_class", "depth")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def exception_classes() -> Column:
    """Classes of the payload's exception and its causes from the outermost on, NULL without an exception.

    A class that is absent or no string is NULL.
    """
    exc = _exception()
    braces = F.length("value") - F.length(F.replace(F.col("value"), F.lit("{"), F.lit("")))
    is_object = lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def follow(state: Column, _: Column) -> Column:
        node, classes = state["node"], state["classes"]
        named = F.array_append(classes, _string_at(node, "$.exception_class"))
        deeper = F.struct(F.try_variant_get(node, "$.cause", "variant").alias("node"), named.alias("classes"))
        return F.when(is_object(node), deeper).otherwise(state)

    start = F.struct(exc.alias("node"), F.array().cast("array<string>").alias("classes"))
    return F.when(exc.isNotNull(), F.aggregate(F.sequence(F.lit(1), F.greatest(braces, F.lit(1))), start, follow)["classes"])


def log_volume_daily(spark: SparkSession, tables_dir: str, topic: str = T) -> DataFrame:
    """Records, payload bytes and errors per application, container and UTC day, for index capacity planning."""
    r = accepted_records(
        spark, tables_dir, topic, field_keys=("level",),
        payload_bytes=F.octet_length("value"),
        is_error=tx.is_error(tx.level(F.col("fields"))),
    )
    return r.groupBy("application_id", "container_id", tx.utc_date(F.col("arrival_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.count_if("is_error").alias("n_errors"),
    )
