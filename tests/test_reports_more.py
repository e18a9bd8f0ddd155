"""More reports checked against brute-force versions built with pandas and the Python model."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from lograft.plans import delivery
from tests import brute
from tests import jsonmodel as jm

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def naive(ts):
    return pd.Timestamp(ts).tz_localize(None) if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts)


ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")


def event_time(stamp):
    if stamp is None:
        return None
    if ISO.fullmatch(stamp):
        s = stamp.replace(" ", "T")
        if s.endswith("Z"):
            s = s[:-1] + "+00:00"
        t = dt.datetime.fromisoformat(s)
        return t if t.tzinfo else t.replace(tzinfo=UTC)
    if re.fullmatch(r"-?[0-9]+", stamp):
        return dt.datetime.fromtimestamp(int(stamp) / 1000, UTC)
    return None


def exception_chain(text):
    obj = jm.parse(text)
    exc = obj.get("exception") if obj else None
    if not isinstance(exc, jm._Pairs):
        return None
    node, depth = jm.linked(exc), 0
    while isinstance(node.get("cause"), jm._Pairs):
        node, depth = jm.linked(node["cause"]), depth + 1
    cls = node.get("exception_class")
    root = cls if isinstance(cls, str) and not isinstance(cls, jm._Num) else None
    top = jm.linked(exc).get("exception_class")
    top = top if isinstance(top, str) and not isinstance(top, jm._Num) else None
    return top, root, depth


def test_dedup_logs_keeps_first_delivery(spark, folder):
    msgs = brute.messages(folder)
    msgs["payload"] = msgs["value"].map(lambda v: None if v is None else bytes(v))
    first = msgs.dropna(subset=["payload"]).sort_values("kafka_offset").drop_duplicates(["topic", "kafka_partition", "payload"])
    keep = {(r.kafka_partition, r.kafka_offset) for r in first.itertuples() if jm.normalize(r.text)[0] is None}
    got = {(r.kafka_partition, r.kafka_offset) for r in delivery.dedup_logs(spark, folder).collect()}
    assert got == keep


def test_index_delivery_delay_on_built_responses(spark, tmp_path):
    # Made-up request outcomes: a batch delivered on a resend, one that never
    # succeeds, one with status 0 but an error, one late beyond the target,
    # and one delivered twice (the earlier success counts).
    t0 = dt.datetime(2024, 3, 1, 10, 0, 0, tzinfo=UTC)
    sec = dt.timedelta(seconds=1)
    rows = [
        (1, "logs", "c1", t0, t0 + 10 * sec, t0 + 12 * sec, 5, 500, 3, "boom", "n1"),
        (2, "logs", "c1", t0, t0 + 10 * sec, t0 + 20 * sec, 5, 0, 4, None, "n1"),
        (3, "logs", "c2", t0, t0 + 10 * sec, t0 + 11 * sec, 2, 503, None, "busy", "n2"),
        (4, "logs", "c3", t0 + 10 * sec, t0 + 20 * sec, t0 + 21 * sec, 1, 0, 1, "bad doc", "n1"),
        (5, "logs", "c4", t0 + 3599 * sec, t0 + 3609 * sec, t0 + 3700 * sec, 7, 0, 2, None, "n2"),
        (6, "logs", "c4", t0 + 3599 * sec, t0 + 3609 * sec, t0 + 3610 * sec + dt.timedelta(microseconds=7), 7, 0, 2, None, "n1"),
        (7, "other", "c1", t0 + 3600 * sec, t0 + 3610 * sec, t0 + 3730 * sec, 3, 0, 9, None, "n2"),
    ]
    cols = ["request_id", "collection", "container_id", "window_start", "window_end", "sent_ts",
            "n_docs", "status", "qtime_ms", "error", "node"]
    pdf = pd.DataFrame(rows, columns=cols)
    pdf["qtime_ms"] = pdf["qtime_ms"].astype("Int32")
    pdf["status"] = pdf["status"].astype("int32")
    pdf.to_parquet(tmp_path / "update_responses.parquet", index=False, coerce_timestamps="us")

    batches = {}
    for r in pdf.itertuples():
        key = (r.collection, r.container_id, r.window_start)
        b = batches.setdefault(key, {"end": r.window_end, "ok": []})
        b["end"] = max(b["end"], r.window_end)
        if r.error is None:
            b["ok"].append(r.sent_ts)
    want = {}
    for (coll, _, start), b in batches.items():
        hour = naive(start).floor("h")
        w = want.setdefault((coll, hour), {"n": 0, "d": 0, "slo": 0, "delays": []})
        w["n"] += 1
        if b["ok"]:
            delay = (min(b["ok"]) - b["end"]) / pd.Timedelta(microseconds=1)
            w["d"] += 1
            w["slo"] += delay <= 60_000_000
            w["delays"].append(delay)
    want = {
        (c, h, w["n"], w["d"], w["n"] - w["d"], w["slo"],
         round(sum(w["delays"]) / len(w["delays"]) / 1e6, 9) if w["delays"] else None,
         round(max(w["delays"]) / 1e6, 9) if w["delays"] else None)
        for (c, h), w in want.items()
    }
    from lograft.plans import responses

    got = {
        (r.collection, naive(r.hour), r.n_batches, r.n_delivered, r.n_never_delivered, r.n_within_slo,
         None if r.mean_delay_s is None else round(r.mean_delay_s, 9),
         None if r.max_delay_s is None else round(r.max_delay_s, 9))
        for r in responses.index_delivery_delay(spark, str(tmp_path)).collect()
    }
    assert got == want
