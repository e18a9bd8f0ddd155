"""Field catalogue type guesses and the typed projection, against brute-force rules."""

from __future__ import annotations

import re

import pytest

from lograft.operators import catalog as ct
from lograft.plans import activity
from tests import brute

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")


def fits(value: str, kind: str) -> bool:
    if kind == "bigint":
        return re.fullmatch(r"-?[0-9]+", value) is not None and -(2**63) <= int(value) < 2**63
    if kind == "double":
        return re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value) is not None
    if kind == "boolean":
        return value in ("true", "false")
    if kind == "timestamp":
        return ISO.fullmatch(value) is not None
    return True


def guess(values: list[str]) -> str:
    present = [v for v in values if v != "null"]
    if not present:
        return "string"
    for kind in ("bigint", "double", "boolean", "timestamp"):
        if all(fits(v, kind) for v in present):
            return kind
    return "string"


def test_clashing_fields_each_get_a_column(spark):
    names = ct.column_names(["A", "a", "a_2", "topic", "B"], ["topic", "container_id"])
    assert names == {"A": "A", "a": "a_3", "a_2": "a_2", "topic": "topic_2", "B": "B"}
    logs = spark.createDataFrame([("t", {"A": "1", "a": "2", "a_2": "3", "Topic": "4"})], "topic string, fields map<string,string>")
    view = ct.typed_view(logs, [(f, "bigint") for f in ("A", "a", "a_2", "Topic")], keep=["topic"])
    assert view.columns == ["topic", "A", "Topic_2", "a_3", "a_2"] and tuple(view.first()) == ("t", 1, 4, 2, 3)


def test_attempts_of_any_size(spark):
    # Made-up containers of one application.
    rows = [("a", f"container_1_1_{n}_1") for n in ("7", "007", "1" * 40, "2" * 40)] + [("b", "container_1_2_01_1"), ("b", "container_1_2_10_1")]
    found = activity.attempts_per_application(spark.createDataFrame(rows, "application_id string, container_id string"))
    assert sorted(map(tuple, found.collect())) == [("a", 3, None, 4), ("b", 2, 10, 2)]
