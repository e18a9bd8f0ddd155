"""The lasting log table: merges replace by document id, can be repeated and leave other days alone."""

from __future__ import annotations

import glob
from datetime import date, datetime
from lograft.sources import log_table as lt

SCHEMA = "doc_id string, arrival_ts timestamp, log_date date, container_id string, application_id string, fields map<string,string>"


def records(spark, *rows):
    """Made-up records: (id, day of the month or None, text)."""
    full = [(i, d and datetime(2026, 3, d, 12), d and date(2026, 3, d), "c", "a", {"message": m}) for i, d, m in rows]
    return spark.createDataFrame(full, SCHEMA)


def content(spark, table):
    return sorted((r.doc_id, r.log_date and r.log_date.day, r.fields["message"]) for r in lt.read_log_table(spark, table).collect())


def files(table):
    return set(glob.glob(f"{table}/**/*.parquet", recursive=True))


def test_merge_moves_replaces_and_repeats(spark, tmp_path):
    table = str(tmp_path / "logs")
    assert content(spark, table) == []
    lt.merge_records(spark, table, records(spark, ("x", 1, "old"), ("y", 2, "old"), ("z", 3, "old"), ("n", None, "old")))
    before = files(table)
    # x leaves day 1, which becomes empty; day 3 and the rows without a day are not touched.
    change = records(spark, ("x", 2, "new"), ("w", 4, "new"))
    want = [("n", None, "old"), ("w", 4, "new"), ("x", 2, "new"), ("y", 2, "old"), ("z", 3, "old")]
    for _ in range(2):
        lt.merge_records(spark, table, change)
        assert content(spark, table) == want
    untouched = lambda paths: {f for f in paths if "log_day=2026-03-03" in f or "log_day=none" in f}
    assert untouched(before) == untouched(files(table)) != set()


def test_empty_merge_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "logs")
    lt.merge_records(spark, table, records(spark, ("x", 1, "old")))
    lt.merge_records(spark, table, records(spark))
    assert content(spark, table) == [("x", 1, "old")]


def test_merge_stages_new_records_once(spark, tmp_path, monkeypatch):
    """Beside the new records, a merge stages only the stored ones that stay."""
    table = str(tmp_path / "logs")
    lt.merge_records(spark, table, records(spark, ("x", 1, "old"), ("y", 1, "old")))
    monkeypatch.setattr(lt, "run_folder", lambda spark, name: str(tmp_path / "merge"))
    merged = lt.merge_records(spark, table, records(spark, ("y", 1, "new"), ("z", 1, "new")))
    assert {r.doc_id: r.merged for r in merged.collect()} == {"x": False, "y": True, "z": True}
    staged = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "merge"))
    assert sorted(r.doc_id for r in staged.collect()) == ["x", "y", "z"]
