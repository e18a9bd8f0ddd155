"""Field catalogue of normalised records and a typed projection of them.

The normalised record is a ``map<string,string>``; the index stores it
schemaless.  The catalogue finds the fields present and guesses, for each, the
narrowest type every non-``null`` value converts to, so records can be
projected into typed columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.functions.text import iso_instant
from lograft.operators.batching import ORDER

# Candidate types, narrowest first; `string` is the fallback.
TYPE_ORDER = ("bigint", "double", "boolean", "timestamp")

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def convert(value: Column, type_name: str) -> Column:
    """Convert a field's text to ``type_name``; NULL when it does not fit."""
    if type_name == "bigint":
        return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))
    if type_name == "double":
        return F.when(value.rlike(_DECIMAL), value.try_cast("double"))
    if type_name == "boolean":
        return F.when(value == "true", F.lit(True)).when(value == "false", F.lit(False))
    if type_name == "timestamp":
        return iso_instant(value)
    return value


def field_catalog(logs: DataFrame, message: Sequence[str] = ()) -> DataFrame:
    """One row per field name: records having it, ``null`` values and the guessed type.

    If ``logs`` may hold copies of a message, ``message`` names the columns that identify one.  Copies collapse once
    each value is reduced to the types that it fits, so no values are shuffled.
    """

    def types(value: Column) -> Column:
        """One bit for each candidate type that the value converts to; NULL for ``null``."""
        fits = [F.when(convert(value, t).isNotNull(), 1 << i).otherwise(0) for i, t in enumerate(TYPE_ORDER)]
        return F.when(value != "null", reduce(Column.bitwiseOR, fits))

    fields = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field_name"), types(e["value"]).alias("types")))
    records = logs.select(*message, fields.alias("fields"))
    if message:
        records = records.distinct()
    stats = records.select(F.inline("fields")).groupBy("field_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("types").isNull()).alias("n_null"), F.bit_and("types").alias("types")
    )
    guess = F.lit("string")
    for i, t in reversed(list(enumerate(TYPE_ORDER))):
        guess = F.when(F.col("types").bitwiseAND(1 << i) > 0, F.lit(t)).otherwise(guess)
    return stats.select("field_name", "n_records", "n_null", guess.alias("guessed_type"))


def catalog_columns(catalog: DataFrame) -> list[tuple[str, str]]:
    """``(field_name, guessed_type)`` of every field: the driver needs one for each column of the view."""
    return [(r.field_name, r.guessed_type) for r in catalog.select("field_name", "guessed_type").collect()]


def column_names(names: list[str], taken: list[str] | None = None) -> dict[str, str]:
    """A column name for each field; one that is taken, in any case, gets the next free numeric suffix.

    Names in ``taken`` are never given, and a field whose own name is free keeps it.
    """
    used, out = {t.lower() for t in taken or []}, {}
    keeps = {n.lower(): n for n in sorted(names, reverse=True) if n.lower() not in used}
    used |= keeps.keys()
    for name in sorted(names):
        if keeps.get(name.lower()) == name:
            out[name] = name
            continue
        n = 2
        while f"{name}_{n}".lower() in used:
            n += 1
        out[name] = f"{name}_{n}"
        used.add(out[name].lower())
    return out


def typed_view(logs: DataFrame, catalog: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Project each record into one typed column per catalogued field (NULL when absent or ``null``)."""
    names = column_names([f for f, _ in catalog], keep)
    cols = [F.col(c) for c in (keep or [])]
    for field, type_name in sorted(catalog):
        value = F.col("fields")[field]
        cols.append(convert(F.when(value != "null", value), type_name).alias(names[field]))
    return logs.select(*cols)


#: Bytes of field names and types that may be sent to every task.
BROADCAST_BYTES = 32 << 20


def value_type(value: Column) -> Column:
    """Type that a schemaless index gives a text: ``boolean`` (any case), ``bigint``, ``double``, ``timestamp`` or ``string``."""
    return (
        F.when(value.rlike(r"^(?i:true|false)\z"), F.lit("boolean"))
        .when(value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(), F.lit("bigint"))
        .when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), F.lit("double"))
        .when(iso_instant(value).isNotNull(), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def type_conflicts(logs: DataFrame) -> DataFrame:
    """Values that don't fit the type of their field's earliest value: ``topic``, position, ``field_name``, ``field_type``, ``value``.

    ``string`` fields take every value and ``double`` fields whole numbers too.  Copies of a message may be left in ``logs``.
    """
    position = ["topic", "kafka_partition", "kafka_offset"]
    values = logs.select("arrival_ts", *position, F.explode("fields").alias("field_name", "value")).withColumn("own", value_type(F.col("value")))
    first = values.groupBy("field_name").agg(F.min_by("own", F.struct(*ORDER)).alias("field_type")).where("field_type != 'string'").checkpoint()
    size = first.agg(F.sum(F.octet_length("field_name") + 16)).first()[0] or 0
    known = F.broadcast(first) if size <= BROADCAST_BYTES else first
    fits = (F.col("own") == F.col("field_type")) | ((F.col("field_type") == "double") & (F.col("own") == "bigint"))
    return values.join(known, "field_name").where(~fits).select(*position, "field_name", "field_type", "value").distinct()
