"""Jobs that recover, export, compare, repair and erase logs, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import glob
import json
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lograft.operators import catalog
from lograft.plans import backfill, responses
from lograft.sources import topic as src
from tests import brute
from tests import jsonmodel as jm
from tests.test_reports_more import event_time

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df, *times):
    """Collected rows with these columns as UTC times."""
    for name in times:
        df = df.withColumn(name, F.unix_micros(name))
    return df.collect()


def micros(ts):
    return None if ts is None or pd.isna(ts) else round(pd.Timestamp(ts).value / 1000)


def level(fields):
    return fields["level"].strip().upper() if "level" in fields else "NONE"


def archive(folder):
    """File to numbered lines."""
    t = brute.table(folder, "archived_lines").drop_duplicates(["file_path", "line_no"]).sort_values(["file_path", "line_no"])
    return {p: list(zip(g["line_no"].tolist(), g["line"])) for p, g in t.groupby("file_path")}


def archived_records(folder):
    """(file, line, container, application, fields) of accepted single lines."""
    out = []
    for path, lines in archive(folder).items():
        for n, line in lines:
            reason, container, application, fields = jm.normalize(line[:-1] if line.endswith("\r") else line)
            if reason is None:
                out.append((path, n, container, application, fields))
    return out


def _classes(text):
    exception, out = jm.parse(text).get("exception"), []
    while isinstance(exception, list) and (not exception or isinstance(exception[0], tuple)) and type(exception).__name__ == "_Pairs":
        members = dict(exception)
        name = members.get("exception_class")
        out.append(name if type(name) is str else None)
        exception = members.get("cause")
    return tuple(out)


def _position(messages, t):
    later = messages[messages["arrival_ts"] >= t]["kafka_offset"]
    return later.min() if len(later) else messages["kafka_offset"].max() + 1


def test_interval_where_times_run_backwards(spark, tmp_path):
    at = lambda minute: dt.datetime(2026, 3, 4, 0, minute)
    made_up = [("t", 0, o, at(m), "{}") for o, m in enumerate([1, 5, 2, 6, 9, 3])]
    raw = spark.createDataFrame(made_up, "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string")
    cut = lambda a, b: sorted(r.kafka_offset for r in backfill.between(raw, at(a).replace(tzinfo=UTC), at(b).replace(tzinfo=UTC)).collect())
    assert [cut(0, 5), cut(5, 6), cut(6, 30), cut(30, 40)] == [[0], [1, 2], [3, 4, 5], []]


def test_kafka_interval_options(monkeypatch):
    class Reader:
        def __init__(self):
            self.seen = {}

        def format(self, _):
            return self

        def option(self, key, value):
            self.seen[key] = value
            return self

        def options(self, **more):
            self.seen |= more
            return self

        def load(self):
            return self.seen

    monkeypatch.setattr(src, "kafka_records", lambda frame: frame)
    session = type("Session", (), {"read": Reader()})
    seen = src.kafka_interval(session, "logs.app", "b:1", backfill.START, backfill.END, {"kafka.group.id": "g"})
    assert seen["kafka.group.id"] == "g" and seen["endingTimestamp"] == "1772668800000" and seen["subscribe"] == "logs.app"


def _requests(folder, keys, collection=None):
    """Requests per batch in order of sending."""
    batches = defaultdict(list)
    for r in brute.table(folder, "update_responses").itertuples():
        if collection in (None, r.collection):
            batches[tuple(micros(v) if k == "window_start" else v for k, v in ((k, getattr(r, k)) for k in keys))].append(r)
    return {k: sorted(v, key=lambda r: (r.sent_ts, r.request_id)) for k, v in batches.items()}


def _failed(requests):
    ok = [r.sent_ts for r in requests if pd.isna(r.error)]
    return any(not pd.isna(r.error) and not any(t > r.sent_ts for t in ok) for r in requests)


def value_type(text):
    if text.lower() in ("true", "false"):
        return "boolean"
    if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return "bigint"
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return "double"
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?", text):
        try:
            dt.datetime.fromisoformat(text[:19])
            return "timestamp"
        except ValueError:
            pass
    return "string"


def test_value_types(spark):
    texts = ["TRUE", "true ", "-12", "12\n", "9223372036854775808", "1e5", "1.", ".5", "2026-02-30T00:00:00Z", "2026-02-28 00:00:00.5+01:00", "2026-02-28", "null", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.k for r in df.select("t", catalog.value_type(F.col("t")).alias("k")).collect()} == {t: value_type(t) for t in texts}


def _stored(folder):
    """Newest stored row of each document."""
    t = brute.table(folder, "stored_logs")
    t["fields"] = [dict(f) for f in t["fields"]]
    return t, t.sort_values(["batch_id", "arrival_ts"]).drop_duplicates("doc_id", keep="last")


def _names(text, user):
    """The name alone, as it stands or with JSON escapes decoded."""
    short = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}
    plain = re.sub(r"\\(?:u([0-9a-fA-F]{4})|(.))", lambda m: chr(int(m[1], 16)) if m[1] else short.get(m[2], m[2]), text, flags=re.S)
    return any(re.search(rf"(?<![^\W_]){re.escape(user)}(?![^\W_])", t) for t in (text, plain))
