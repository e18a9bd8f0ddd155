"""The normaliser: parity with the documented record rules and with a plain-Python model."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lograft.operators import normalize as nz
from tests import jsonmodel as jm

# A log record made up for the test, shaped like the records the job receives.
FIXTURE_A = {
    "@timestamp": "2024-01-01T08:15:30.250Z",
    "@version": 1,
    "level": "INFO",
    "message": "Stored order 42 (3 items in 18 ms).",
    "source_host": "node-1.example.org",
    "thread_name": "worker-2",
    "logger_name": "shop.orders",
    "class": "shop.Handler",
    "method": "handle",
    "file": "Handler.java",
    "line_number": "57",
    "mdc": {},
    "yarnContainerId": "container_1700000000000_0007_01_000003",
}


def run(spark, payloads):
    rows = [("logs.app", 0, i, None, p) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string")
    out = nz.normalize(raw).orderBy("kafka_offset").collect()
    return [(r.reason, r.container_id, r.application_id, r.fields) for r in out]


def test_fixture_records(spark):
    b = {k: v for k, v in FIXTURE_A.items() if k != "yarnContainerId"}
    (ra, ca, aa, fa), (rb, cb, ab, fb) = run(spark, [json.dumps(FIXTURE_A, indent=2), json.dumps(b, indent=2)])
    assert ra is None and len(fa) == 11
    assert fa["source_host"] == "node-1.example.org" and fa["@timestamp"] == "2024-01-01T08:15:30.250Z"
    assert not {"mdc", "file", "@version"} & set(fa)
    assert fa["yarnApplicationId"] == aa == "application_1700000000000_0007"
    assert rb is None and len(fb) == 11
    assert fb["yarnContainerId"] == fb["yarnApplicationId"] == cb == ab == "UNKNOWN"


U = "UNKNOWN"
EDGE_CASES = [
    ("{}", None, U, U, {}),
    ('{"n":7,"d":1.50,"e":1e3,"b":true,"z":null}', None, U, U, {"n": "7", "d": "1.5", "e": "1000.0", "b": "true", "z": "null"}),
    ('{"a":12345678.9,"b":0.0001}', None, U, U, {"a": "1.23456789E7", "b": "1.0E-4"}),
    ('{"file":"x","File":"y","mdc":{"k":1}}', None, U, U, {"File": "y"}),
    ('{"a":1,"a":2}', None, U, U, {"a": "2"}),
    ('{"a":1} junk', None, U, U, {"a": "1"}),
    ('{"yarnApplicationId":"mine"}', None, U, U, {}),
    ('{"yarnContainerId":"a_b_c","yarnApplicationId":"mine"}', None, "a_b_c", "application_b_c", {}),
    ('{"yarnContainerId":"x","yarnContainerId":"a_b_c"}', None, "a_b_c", "application_b_c", {}),
    ('{"yarnContainerId":"a__c"}', None, "a__c", "application__c", {}),
    ('{"yarnContainerId":"container_e17_170_0007_01_03"}', None, "container_e17_170_0007_01_03", "application_e17_170", {}),
    ('{"yarnContainerId":null}', "bad_container_id", None, None, None),
    ('{"yarnContainerId":""}', "bad_container_id", None, None, None),
    ('{"yarnContainerId":12}', "bad_container_id", None, None, None),
    ('{"yarnContainerId":"container_9"}', "bad_container_id", None, None, None),
    ('{"yarnContainerId":"a_b_"}', "bad_container_id", None, None, None),
    ('{"yarnContainerId":"UNKNOWN"}', "bad_container_id", None, None, None),
    ('{"a":1', "malformed_json", None, None, None),
    ('[{"a":1}]', "malformed_json", None, None, None),
    ("null", "malformed_json", None, None, None),
    ("42", "malformed_json", None, None, None),
    ("{'a':1}", "malformed_json", None, None, None),
    ('{"a":NaN}', "malformed_json", None, None, None),
    ('{"a":1,}', "malformed_json", None, None, None),
    ("", "malformed_json", None, None, None),
    (None, "malformed_json", None, None, None),
]


def test_edge_cases(spark):
    got = run(spark, [c[0] for c in EDGE_CASES])
    for case, (reason, cid, aid, fields) in zip(EDGE_CASES, got):
        payload, e_reason, e_cid, e_aid, e_other = case
        assert reason == e_reason, payload
        assert cid == e_cid and aid == e_aid, payload
        if e_other is not None:
            other = {k: v for k, v in fields.items() if k not in ("yarnContainerId", "yarnApplicationId")}
            assert other == e_other, payload


def test_nested_values_java_and_json(spark):
    payload = '{"o":{"file":1,"l":[true,null]},"s":"[not, an, array]","d":{"x":{"y":{"z":[{"q":"w"}]}}},"k":{"a":1,"a":2,"b":3}}'
    ((_, _, _, fields),) = run(spark, [payload])
    assert fields["o"] == "{file=1, l=[true, null]}"
    assert fields["s"] == "[not, an, array]"
    assert fields["d"] == "{x={y={z=[{q=w}]}}}"
    assert fields["k"] == "{a=2, b=3}"
    rows = [("logs.app", 0, 0, None, payload)]
    raw = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string")
    as_json = nz.normalize(raw, nested="json").first().fields
    assert json.loads(as_json["o"]) == {"file": 1, "l": [True, None]}


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray(b""),), (None,)], "value binary")
    from lograft.sources.topic import decode_utf8, needed_repair

    rows = df.select(decode_utf8(F.col("value")).alias("t"), needed_repair(F.col("value")).alias("r")).collect()
    assert [(r.t, r.r) for r in rows] == [("a�b", True), ("", False), (None, False)]


def test_java_double_layout():
    assert [jm.java_double(x) for x in (1.5, 1000.0, 12345678.9, 0.0001, 0.001, 1e7)] == [
        "1.5", "1000.0", "1.23456789E7", "1.0E-4", "0.001", "1.0E7",
    ]


def test_payload_is_parsed_once(spark, small):
    import re

    from pyspark.sql import functions as F

    from lograft.sources import topic as src

    raw = src.raw_messages(src.read_dump(spark, small))
    logs = nz.log_records(raw).where(F.col("fields")["level"] == "ERROR").where(F.col("container_id") != "UNKNOWN")
    plan = logs._jdf.queryExecution().executedPlan().toString()
    options = r"\(allowSingleQuotes,false\), \(allowNonNumericNumbers,false\), value#\d+"
    string_parses = re.findall(r"from_json\(MapType\(StringType,StringType,true\), " + options, plan)
    variant_parses = re.findall(r"from_json\(MapType\(StringType,VariantType,true\), " + options, plan)
    assert len(string_parses) == 1
    # The typed parse sits in two exclusive CASE branches (rows with and without
    # repeated keys), so it still runs at most once per row.
    assert len(variant_parses) <= 2
