"""Ingest with quarantine and resume, verified copy, and the report runner."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clubhouse.operators import quality
from clubhouse.plans import jobs
from clubhouse.schema import CLUB_TABLES
from clubhouse.sources.tables import SchemaMismatch, compare_copy, load_tables, read_table, removing_intermediate_tables, save_once, settled, write_tables


def test_ingest_quarantine_and_accepted_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    target = str(tmp_path / "ingest")
    got = {tuple(r) for r in jobs.ingest_tables(spark, root, target).collect()}
    distinct = {n: df.dropDuplicates() for n, df in load_tables(spark, root, CLUB_TABLES).items()}
    assert got == {tuple(r) for r in quality.all_violations(distinct).collect()}
    for name in CLUB_TABLES:
        curated = spark.read.parquet(f"{target}/curated/{name}.parquet")
        quarantined = spark.read.parquet(f"{target}/quarantine/{name}.parquet").drop("rules")
        both = curated.unionByName(quarantined)
        assert both.exceptAll(distinct[name]).count() == 0 and distinct[name].exceptAll(both).count() == 0
    with pytest.raises(FileExistsError):
        jobs.ingest_tables(spark, root, target)


def test_ingest_resumes_after_a_stop(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/odd"
    target = str(tmp_path / "ingest")
    real = jobs.save_once
    calls = {"n": 0}

    def stop_after_four(spark_, df, path):
        calls["n"] += 1
        if calls["n"] > 4:
            raise RuntimeError("stopped")
        return real(spark_, df, path)

    monkeypatch.setattr(jobs, "save_once", stop_after_four)
    with pytest.raises(RuntimeError):
        jobs.ingest_tables(spark, root, target)
    monkeypatch.setattr(jobs, "save_once", real)
    resumed = {tuple(r) for r in jobs.ingest_tables(spark, root, target).collect()}
    fresh_target = str(tmp_path / "fresh")
    fresh = {tuple(r) for r in jobs.ingest_tables(spark, root, fresh_target).collect()}
    assert resumed == fresh
    for name in CLUB_TABLES:
        a = spark.read.parquet(f"{target}/curated/{name}.parquet")
        b = spark.read.parquet(f"{fresh_target}/curated/{name}.parquet")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_copy_cut_off_while_it_committed_is_written_again(spark, tmp_path):
    rows = spark.range(10)
    path = str(tmp_path / "numbers.parquet")
    assert save_once(spark, rows, path) == path == save_once(spark, rows, path)
    os.remove(f"{path}/_SUCCESS")
    again = save_once(spark, rows, path)
    assert again != path and spark.read.parquet(again).count() == 10
    assert save_once(spark, rows, path) == again


def test_intermediate_tables_go_once_the_result_is_written(spark, tmp_path):
    kept = settled(spark.range(5), "kept")
    with removing_intermediate_tables(spark):
        inner = settled(kept.where("id > 2"), "inner")
        inner.write.parquet(str(tmp_path / "result"))
    paths = [{os.path.dirname(f).removeprefix("file://") for f in df.inputFiles()}.pop() for df in (kept, inner)]
    assert [os.path.exists(p) for p in paths] == [True, False]
    assert kept.count() == 5 and spark.read.parquet(str(tmp_path / "result")).count() == 2
    with pytest.raises(ValueError), removing_intermediate_tables(spark):
        inner = settled(kept, "inner")
        raise ValueError
    assert not os.path.exists(inner.inputFiles()[0].removeprefix("file://")) and kept.count() == 5


def test_settings_and_audit_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    settings = [tuple(r) for r in spark.read.parquet(f"{root}/system_settings.parquet").select("id", "key", "value").collect()]
    empty = {key for _, key, value in settings if value is None}
    assert sorted(map(tuple, jobs.delete_system_settings(spark, root).collect())) == sorted(r for r in settings if r[1] in empty)
    entries = {r["id"]: r for r in read_table(spark, root, "audit_logs").collect()}
    for row in jobs.append_audit_logs(spark, root).collect():
        entry = entries[row["id"]]
        kind = None if entry["user_id"] is None and entry["entity_id"] is None else entry["entity_type"]
        reason = "not_null:action" if entry["action"] is None else "too_long:action" if len(entry["action"]) > 100 else None
        reason = reason or ("too_long:entity_type" if len(kind or "") > 50 else None)
        stored = (None, None) if reason else (kind, entry["performed_at"] or datetime(2025, 7, 1))
        assert tuple(row)[1:] == (reason is None, reason, *stored)
    updated = [r["key"] for r in jobs.upsert_system_settings(spark, root).collect()]
    assert len(updated) > len(settings) and None not in updated


def test_strict_read_refuses_other_types(spark, tmp_path):
    spark.createDataFrame([(1, 5)], "id int, capacity int").write.parquet(str(tmp_path / "rooms.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "rooms", strict=True)


def test_write_club_tables_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = {r["table_name"]: r for r in jobs.write_club_tables(spark, root).collect()}
    for name in CLUB_TABLES:
        assert out[name]["matches"] is True
        assert out[name]["rows_written"] == read_table(spark, root, name).count()
    target = str(tmp_path / "copy")
    write_tables({"sports": read_table(spark, root, "sports")}, target)
    with pytest.raises(FileExistsError):
        write_tables({"rooms": read_table(spark, root, "rooms")}, target)
    assert sorted(os.listdir(target)) == ["_COMPLETE", "_STARTED", "sports.parquet"]


def test_a_stopped_write_of_tables_is_completed(spark, data_dir, tmp_path):
    tables, target = load_tables(spark, f"{data_dir}/odd", ["sports", "rooms", "classes"]), str(tmp_path / "copy")
    fails = tables["rooms"].withColumn("capacity", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        write_tables({**tables, "rooms": fails}, target)
    assert not os.path.exists(f"{target}/_COMPLETE")
    before = os.path.getmtime(f"{target}/sports.parquet/_SUCCESS")
    with pytest.raises(FileExistsError, match="other tables"):
        write_tables({"sports": tables["sports"]}, target)
    write_tables(tables, target)
    assert os.path.exists(f"{target}/_COMPLETE") and os.path.getmtime(f"{target}/sports.parquet/_SUCCESS") == before
    assert all(r["matches"] for r in compare_copy(spark, tables, target).collect())
    os.makedirs(tmp_path / "other")
    for taken in (target, str(tmp_path / "other")):
        with pytest.raises(FileExistsError):
            write_tables(tables, taken)


def test_run_club_reports_writes_each_report(spark, data_dir):
    out = {r["report"]: r for r in jobs.run_club_reports(spark, f"{data_dir}/sf0.001").collect()}
    assert len(out) == 16 and out["referral_rewards"]["rows"] > 0
    assert out["bookings_per_day"]["rows"] == 7 and out["loyalty_rank"]["rows"] == 10

