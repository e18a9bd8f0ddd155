"""Shared inputs of the log queries: accepted records, one row per topic message.

Copies of a message in the dump are identical, so reports that need only a
few columns project them first and collapse copies afterwards: the shuffle
then moves a handful of narrow columns per message instead of whole payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.operators import normalize as nz
from lograft.sources import topic as src

KEY = list(src.MESSAGE_KEY)


def accepted_records(
    spark: SparkSession,
    tables_dir: str,
    topic: str | None = src.DEFAULT_TOPIC,
    field_keys: Sequence[str] | None = None,
    **columns: Column,
) -> DataFrame:
    """Accepted records with identity, arrival time, both ids and ``columns`` computed from them.

    ``columns`` may use ``fields`` (the normalised map) but must not return
    maps themselves; copies of a message collapse on all selected columns.
    With ``field_keys``, ``fields`` holds only those keys, so only the values a
    report reads are rendered.
    """
    raw = src.raw_messages(src.read_dump(spark, tables_dir), topic)
    logs = nz.accepted(nz.normalize(raw))
    if field_keys is not None:
        logs = nz.only_fields(logs, field_keys)
    extra = [c.alias(name) for name, c in columns.items()]
    return logs.select(*KEY, "arrival_ts", "container_id", "application_id", *extra).distinct()


def one_row_total(df: DataFrame, name: str, value: Column) -> DataFrame:
    """A one-row frame holding a global aggregate, joinable on the constant ``_one``."""
    return df.agg(value.alias(name)).withColumn("_one", F.lit(1))


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row (broadcast of a single row, no cross product)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")
