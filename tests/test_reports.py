"""Reports over accepted records checked against brute-force pandas versions."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from lograft.functions import ids
from lograft.plans import  delivery, responses
from tests import brute


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_delivery_reports(spark, small):
    dump = brute.table(small, "log_messages")
    rep = dump.groupby(["topic", "kafka_partition", "kafka_offset"]).size()
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.n_rows for r in delivery.repeated_export_rows(spark, small).collect()}
    assert got == {k: int(v) for k, v in rep[rep > 1].items()}
    uniq = dump.drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    gaps = set()
    for (t, p), g in uniq.groupby(["topic", "kafka_partition"]):
        offs = sorted(g["kafka_offset"])
        gaps |= {(t, p, a + 1, b - 1) for a, b in zip(offs, offs[1:]) if b - a > 1}
    assert as_set(delivery.partition_offset_gaps(spark, small, offset_range=16), ["topic", "kafka_partition", "gap_start", "gap_end"]) == gaps
    dup = uniq[uniq["value"].notna() & (uniq["value"].map(lambda v: v is not None and len(v) > 0))]
    groups = dup.groupby(["topic", "kafka_partition", dup["value"].map(bytes)])["kafka_offset"].apply(sorted)
    want = {(t, p, o[0], len(o)) for (t, p, _), o in groups.items() if len(o) > 1}
    assert as_set(delivery.duplicate_deliveries(spark, small), ["topic", "kafka_partition", "first_offset", "n_copies"]) == want


def test_consumer_positions(spark, small):
    commits = brute.table(small, "consumer_commits")
    dump = brute.table(small, "log_messages")
    latest = commits.sort_values(["commit_ts", "committed_offset"]).groupby(["group_id", "topic", "kafka_partition"]).last()
    ends = dump.groupby(["topic", "kafka_partition"])["kafka_offset"].max() + 1
    want = {
        (g, t, p, int(ends[(t, p)] - r.committed_offset))
        for (g, t, p), r in latest.iterrows() if (t, p) in ends.index
    }
    assert as_set(delivery.consumer_lag(spark, small), ["group_id", "topic", "kafka_partition", "lag"]) == want
    got = delivery.resume_from_commits(spark, small).collect()
    msgs = dump[dump["topic"] == "logs.app"].drop_duplicates(["kafka_partition", "kafka_offset"])
    for r in got:
        part = msgs[msgs["kafka_partition"] == r.kafka_partition]
        assert r.pending == int((part["kafka_offset"] >= r.resume_offset).sum())


SQL_CASES = [
    (responses.index_error_report, responses.INDEX_ERRORS_SQL),
    (responses.response_error_rate, responses.RESPONSE_ERROR_RATE_SQL),
    (responses.slow_requests, responses.SLOW_REQUESTS_SQL),
    (responses.resent_batches, responses.RESENT_BATCHES_SQL),
    (responses.index_delivery_delay, responses.INDEX_DELIVERY_DELAY_SQL),
    (delivery.repeated_export_rows, delivery.REPEATED_EXPORT_ROWS_SQL),
    (delivery.duplicate_deliveries, delivery.DUPLICATE_DELIVERIES_SQL),
    (delivery.partition_offset_gaps, delivery.PARTITION_OFFSET_GAPS_SQL),
    (delivery.consumer_lag, delivery.CONSUMER_LAG_SQL),
    (delivery.commit_resets, delivery.COMMIT_RESETS_SQL),
    (delivery.resume_from_commits, delivery.RESUME_FROM_COMMITS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, query, sql):
    small = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("update_responses", "stored_logs", "log_messages", "consumer_commits"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small}/{name}.parquet'")
    want = con.execute(sql).df()
    got = query(spark, small).toPandas()
    assert list(got.columns) == list(want.columns)
    key = list(got.columns)

    def norm(df):
        out = df.copy()
        for c in out.columns:
            if pd.api.types.is_datetime64_any_dtype(out[c]):
                out[c] = pd.to_datetime(out[c], utc=True).dt.tz_localize(None)
            elif out[c].dtype.kind == "f":
                out[c] = out[c].round(9)
            elif out[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any():
                out[c] = out[c].map(lambda v: tuple(int(x) for x in v))
        return out.astype(str).sort_values(key).reset_index(drop=True)

    pd.testing.assert_frame_equal(norm(got), norm(want), check_dtype=False)


def test_resume_positions_become_starting_offsets(spark, small):
    import json

    from lograft.sources.topic import starting_offsets

    resume = delivery.resume_from_commits(spark, small)
    text = starting_offsets(resume, "logs.app")
    positions = json.loads(text)["logs.app"]
    assert positions == {str(r.kafka_partition): r.resume_offset for r in resume.collect()}
