"""Normalising raw log messages into flat string records.

Steps, in this order (the order matters: the container id is turned into
text before it is tested):

1. parse the payload as one JSON object (``malformed_json`` otherwise);
2. drop the top-level keys ``mdc``, ``file`` and ``@version`` (exact case);
3. turn every remaining value into text (Java ``String.valueOf`` rendering);
4. derive the application id from ``yarnContainerId`` by the token rule
   (``bad_container_id`` when fewer than three tokens remain);
5. records without a container key get ``UNKNOWN`` for both ids; an incoming
   ``yarnApplicationId`` is always replaced.

All steps are narrow column expressions: no shuffle happens here, so the
normaliser runs in the scan stage on every executor and works the same on a
batch or a streaming frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lograft.functions import ids
from lograft.functions import json as js

# Top-level keys the normaliser removes (exact, case-sensitive).
REMOVED_FIELDS = ("mdc", "file", "@version")

MALFORMED = "malformed_json"
BAD_CONTAINER = "bad_container_id"


def freeze(df: DataFrame, keep: Sequence[str], **cols: Column) -> DataFrame:
    """Project ``cols`` behind a generator so later filters reuse them instead of recomputing."""
    row = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select(*keep, F.inline(F.array(row)))


def parse_payloads(
    raw: DataFrame,
    value: str = "value",
    types: str | Column = "nested",
    skip_keys: Sequence[str] = REMOVED_FIELDS,
) -> DataFrame:
    """Add ``members``: the top-level members of the payload, NULL when it does not parse.

    ``members`` is ``array<struct<key, text, kind>>`` in input order with one
    entry per key (a repeated key keeps its last value).  ``text`` is the
    value as Spark's JSON reader renders it (strings unescaped, other values as
    compact JSON); ``kind`` is the JSON type.  Types cost a second parse, so
    with ``types='nested'`` they are only computed for rows where a member
    outside ``skip_keys`` could be an object or an array; ``types='all'``
    computes them everywhere, and a condition where it holds.
    """
    keep = raw.columns
    parsed = freeze(raw, keep, _obj=js.parse_object(F.col(value)))
    obj = F.col("_obj")
    if isinstance(types, Column):
        need = types
    elif types == "all":
        need = F.lit(True)
    else:
        skip = list(skip_keys)
        need = F.exists(
            F.map_entries(obj),
            lambda e: ~e["key"].isin(*skip) & js.looks_nested(e["value"]) if skip else js.looks_nested(e["value"]),
        )
    fallback = F.transform(F.map_values(obj), js.guessed_kind)
    kinds = F.when(need, F.coalesce(js.member_kinds(F.col(value)), fallback))
    return parsed.select(*keep, js.members(obj, kinds).alias("members"))


# Rendering expressions are large; they only name columns, so each Spark
# application builds them once and reuses them in every plan.
_SHARED: dict[tuple, Column] = {}


def _shared(spark, name: str, nested: str, build) -> Column:
    key = (spark.sparkContext.applicationId, name, nested)
    if key not in _SHARED:
        _SHARED[key] = build()
    return _SHARED[key]


def rendered(member: Column, nested: str = "java") -> Column:
    """Text of one member's value: Java rendering (default) or compact JSON for nested values."""
    if nested == "json":
        return js.json_text(member["text"])
    return js.java_text(member["text"], member["kind"])


def normalize(
    raw: DataFrame,
    removed: Sequence[str] = REMOVED_FIELDS,
    epoch_aware: bool = False,
    nested: str = "java",
    value: str = "value",
) -> DataFrame:
    """Add the normaliser's verdict and output to every raw row.

    New columns: ``reason`` (NULL when accepted, else ``malformed_json`` or
    ``bad_container_id``), ``has_container``, ``had_app_id``,
    ``container_id``, ``application_id`` and ``fields`` (the normalised
    record as ``map<string,string>``; meaningful for accepted rows).
    """
    keep = raw.columns
    removed = list(removed)
    parsed = parse_payloads(raw, value=value, skip_keys=removed)
    kept = F.filter(F.col("members"), lambda m: ~m["key"].isin(*removed)) if removed else F.col("members")
    stage = parsed.select(*keep, kept.alias("_kept"))

    # The verdict needs only the container member, rendered on its own.  It is
    # computed in projections (which share common subexpressions); the
    # generator below only fences the finished columns from filter pushdown.
    container = F.filter(F.col("_kept"), lambda m: m["key"] == ids.CONTAINER_KEY)
    stage = stage.select(
        *keep,
        "_kept",
        (F.size(container) > 0).alias("_has_c"),
        _shared(raw.sparkSession, "container", nested, lambda: rendered(F.get(container, 0), nested)).alias("_ctext"),
    )
    derive = ids.application_id_epoch_aware if epoch_aware else ids.application_id
    stage = stage.select(*keep, "_kept", "_has_c", "_ctext", derive(F.col("_ctext")).alias("_app"))
    has_container = F.col("_has_c")
    reason = (
        F.when(F.col("_kept").isNull(), F.lit(MALFORMED))
        .when(has_container & F.col("_app").isNull(), F.lit(BAD_CONTAINER))
    )
    stage = stage.select(
        *keep,
        "_kept",
        reason.alias("reason"),
        F.coalesce(has_container & F.col("_kept").isNotNull(), F.lit(False)).alias("has_container"),
        F.coalesce(F.exists(F.col("_kept"), lambda m: m["key"] == ids.APPLICATION_KEY), F.lit(False)).alias("had_app_id"),
        F.when(reason.isNull(), F.when(has_container, F.col("_ctext")).otherwise(F.lit(ids.UNKNOWN))).alias("container_id"),
        F.when(reason.isNull(), F.when(has_container, F.col("_app")).otherwise(F.lit(ids.UNKNOWN))).alias("application_id"),
    )
    verdict = ["reason", "has_container", "had_app_id", "container_id", "application_id"]
    frozen = freeze(stage, [*keep, "_kept"], **{c: F.col(c) for c in verdict})
    # The record itself is a plain projection, so queries that never read
    # `fields` do not render any value.
    other = F.filter(F.col("_kept"), lambda m: ~m["key"].isin(ids.CONTAINER_KEY, ids.APPLICATION_KEY))
    entries = F.concat(
        _shared(
            raw.sparkSession,
            "entries",
            nested,
            lambda: F.transform(other, lambda m: F.struct(m["key"].alias("key"), rendered(m, nested).alias("value"))),
        ),
        F.array(
            F.struct(F.lit(ids.CONTAINER_KEY).alias("key"), F.col("container_id").alias("value")),
            F.struct(F.lit(ids.APPLICATION_KEY).alias("key"), F.col("application_id").alias("value")),
        ),
    )
    fields = F.when(F.col("reason").isNull(), F.map_from_entries(entries))
    return frozen.select(
        *keep, "reason", "has_container", "had_app_id", "container_id", "application_id", fields.alias("fields"), "_kept"
    )


def only_fields(normalized: DataFrame, keys: Sequence[str], nested: str = "java") -> DataFrame:
    """Replace ``fields`` by a map holding only ``keys`` (when present), rendering nothing else.

    Reports that read a few fields use this so the full record map is never
    built; values are rendered exactly as in the full map.
    """
    wanted = [k for k in keys if k not in (ids.CONTAINER_KEY, ids.APPLICATION_KEY)]
    spark = normalized.sparkSession
    subset = normalized.withColumn("_sub", F.filter(F.col("_kept"), lambda m: m["key"].isin(*wanted)))
    entries = _shared(
        spark,
        "subset",
        nested,
        lambda: F.transform(F.col("_sub"), lambda m: F.struct(m["key"].alias("key"), rendered(m, nested).alias("value"))),
    )
    id_entries = [
        F.struct(F.lit(k).alias("key"), F.col(c).alias("value"))
        for k, c in ((ids.CONTAINER_KEY, "container_id"), (ids.APPLICATION_KEY, "application_id"))
        if k in keys
    ]
    record = F.map_from_entries(F.concat(entries, F.array(*id_entries)) if id_entries else entries)
    return subset.withColumn("fields", F.when(F.col("reason").isNull(), record)).drop("_sub")


LOG_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "arrival_ts", "container_id", "application_id", "fields")


def accepted(normalized: DataFrame) -> DataFrame:
    """Accepted records only."""
    return normalized.where(F.col("reason").isNull())


def log_records(raw: DataFrame, **options) -> DataFrame:
    """The ``logs`` frame: accepted records with their ids and normalised fields."""
    return accepted(normalize(raw, **options)).select(*LOG_COLUMNS)


def rejected(raw: DataFrame, **options) -> DataFrame:
    """Dead-letter rows: every dropped message with its payload text and reason."""
    return (
        normalize(raw, **options)
        .where(F.col("reason").isNotNull())
        .select("topic", "kafka_partition", "kafka_offset", "arrival_ts", "value", "reason")
    )


def write_dead_letters(rejects: DataFrame, path: str, mode: str = "append") -> dict:
    """Write rejected rows to the dead-letter table; return the number written per reason.

    The counts are gathered while writing (``observe``), so the rows are
    read only once.
    """
    metrics = Observation("dead_letters")
    counted = rejects.observe(
        metrics,
        F.count(F.lit(1)).alias("rejected"),
        F.count_if(F.col("reason") == MALFORMED).alias(MALFORMED),
        F.count_if(F.col("reason") == BAD_CONTAINER).alias(BAD_CONTAINER),
    )
    counted.write.mode(mode).parquet(path)
    return metrics.get
