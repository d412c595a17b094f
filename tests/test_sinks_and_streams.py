"""Sinks re-run idempotently, round-trip exactly, and streams match their
batch twins across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import uuid

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import fleet, samples, tables
from fleetscope.sinks import export, ingest, partitions, repository
from fleetscope.sources.tables import read_table, table_path
from fleetscope.streaming import load_profile as stream_profile
from fleetscope.streaming.common import read_stream, run_available
from tests.helpers import rows_of

UTC = dt.timezone.utc


def split_files(src: str, folder: str, name: str, parts: int, sort_col: str) -> list[str]:
    """Write a table as ``parts`` files in arrival order, for stream tests."""
    df = pq.read_table(src).to_pandas().sort_values(sort_col, kind="stable")
    paths = []
    size = (len(df) + parts - 1) // parts
    for i in range(parts):
        p = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(pq.read_table(src).schema.empty_table().from_pandas(df.iloc[i * size:(i + 1) * size],
                                                                            preserve_index=False), p)
        paths.append(p)
    return paths


def test_ingest_session_samples_is_idempotent(spark, small, scratch):
    src = table_path(small, "ash_samples")
    first = ingest.ingest_session_samples(spark, src, f"{scratch}/t", f"{scratch}/q")
    again = ingest.ingest_session_samples(spark, src, f"{scratch}/t", f"{scratch}/q")
    assert again == {"appended": 0, "quarantined": 0}
    table = spark.read.parquet(f"{scratch}/t")
    assert table.count() == first["appended"]
    assert table.select(*ingest.ASH_KEY).distinct().count() == table.count()


def test_ingest_quarantines_bad_rows(spark, scratch):
    # Made-up rows: one valid, one on CPU with an event, one with a bad state.
    from fleetscope.sources.schemas import SCHEMAS

    schema = SCHEMAS["ash_samples"]
    base = {f.name: None for f in schema.fields}
    good = dict(base, dbid=1, instance_number=1, sample_id=1, session_id=1, session_state="ON CPU",
                sample_time=dt.datetime(2026, 3, 1, tzinfo=UTC))
    bad1 = dict(good, session_id=2, event="db file sequential read")
    bad2 = dict(good, session_id=3, session_state="on cpu")
    src = f"{scratch}/src"
    spark.createDataFrame([good, bad1, bad2], schema).write.parquet(src)
    out = ingest.ingest_session_samples(spark, src, f"{scratch}/t", f"{scratch}/q")
    assert out == {"appended": 1, "quarantined": 2}
    reasons = {r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert reasons == {"event while on CPU", "bad session_state"}


def test_workload_repository_rerun_leaves_table_unchanged(spark, small, scratch):
    cal, st = read_table(spark, small, "db_snapshots"), read_table(spark, small, "stat_values")
    first = rows_of(repository.load_workload_repository(cal, st, f"{scratch}/h"))
    second = rows_of(repository.load_workload_repository(cal, st, f"{scratch}/h"))
    assert first == second and len(first) > 0


def test_workload_repository_reads_only_new_snapshots(spark, small, scratch):
    cal, st = read_table(spark, small, "db_snapshots"), read_table(spark, small, "stat_values")
    last = cal.groupBy("dbid", "instance_number").agg(F.max("snap_id").alias("last"))
    until = lambda back: cal.join(last, ["dbid", "instance_number"]).where(F.col("snap_id") <= F.col("last") - back).select(*cal.columns)
    late = F.col("snap_id") % 50 != 7  # snapshots that reach the calendar after younger ones
    repository.load_workload_repository(until(3).where(late), st, f"{scratch}/h").count()
    wanted = repository.snapshots_to_load(until(1).where(late), spark.read.parquet(f"{scratch}/h"))
    read = repository.counters_to_read(st, wanted).select("dbid", "instance_number", "snap_id").distinct()
    assert 0 < read.count() <= 3 * last.count()
    assert "GreaterThanOrEqual(snap_id," in read._jdf.queryExecution().executedPlan().toString()
    repository.load_workload_repository(until(1).where(late), st, f"{scratch}/h")
    steps = repository.load_workload_repository(cal, st, f"{scratch}/h")
    assert rows_of(steps) == rows_of(repository.load_workload_repository(cal, st, f"{scratch}/once"))


def test_export_round_trip_and_manifest(spark, small, scratch):
    texts = read_table(spark, small, "sql_texts")
    manifest = export.export_typed_csv(texts, f"{scratch}/out")
    assert manifest["rows"] == texts.count()
    assert manifest["header"] == '"DBID BIGINT","SQL_ID STRING","COMMAND_TYPE BIGINT","SQL_TEXT STRING"'
    lines = spark.read.text(f"{scratch}/out/data")
    assert lines.count() == texts.count()


def test_export_escapes_and_rejects_types(spark, scratch):
    # Made-up text with a quote, a backslash and a line feed.
    df = spark.createDataFrame(
        [(1, 'say "hi"\\ now\nplease', dt.datetime(2026, 3, 1, 12, 30, 5, tzinfo=UTC)), (None, None, None)],
        "n long, s string, ts timestamp",
    )
    got = [r["line"] for r in tables.typed_csv_lines(df).collect()]
    assert got == ['1,"say \\"hi\\"\\\\ nowplease","20260301123005"', ',"",""']
    with pytest.raises(TypeError):
        tables.typed_csv_lines(spark.createDataFrame([(True,)], "b boolean"))


def _target(spark, small, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    ingest.ingest_session_samples(spark, table_path(small, "ash_samples"), f"{scratch}/clean", f"{scratch}/q")
    cols = read_table(spark, small, "ash_samples").columns
    clean = spark.read.parquet(f"{scratch}/clean").select(*cols, "day")
    clean.write.partitionBy("day").format("parquet").saveAsTable(f"{db}.ash")
    return db, cols, clean


def test_publish_replaces_one_day_only(spark, small, scratch):
    db, cols, clean = _target(spark, small, scratch)
    day = dt.date(2026, 3, 2)
    before_other = rows_of(spark.table(f"{db}.ash").where(F.col("day") != F.lit(day)))
    fewer = clean.select(*cols).where(F.col("session_id") % 2 == 0)
    out = partitions.publish_day_partition(fewer, f"{db}.ash", f"{db}.stage1", day, "sample_time", ingest.ASH_KEY)
    assert out.count() == fewer.where(F.to_date("sample_time") == F.lit(day)).count()
    assert rows_of(spark.table(f"{db}.ash").where(F.col("day") != F.lit(day))) == before_other


def test_publish_rejects_bad_staging_and_empty_staging_empties(spark, small, scratch):
    db, cols, clean = _target(spark, small, scratch)
    day = dt.date(2026, 3, 2)
    day_rows = clean.select(*cols).where(F.to_date("sample_time") == F.lit(day))
    before = spark.table(f"{db}.ash").count()
    with pytest.raises(ValueError):
        partitions.publish_day_partition(day_rows.unionByName(day_rows), f"{db}.ash", f"{db}.stage2", day,
                                         "sample_time", ingest.ASH_KEY)
    assert spark.table(f"{db}.ash").count() == before
    dry = partitions.publish_day_partition(day_rows, f"{db}.ash", f"{db}.stage3", day, "sample_time",
                                           ingest.ASH_KEY, dry_run=True)
    assert dry.count() == day_rows.count()
    empty = day_rows.limit(0)
    out = partitions.publish_day_partition(empty, f"{db}.ash", f"{db}.stage4", day, "sample_time", ingest.ASH_KEY)
    assert out.count() == 0
    assert spark.table(f"{db}.ash").count() == before - day_rows.count()


def test_expire_partitions_plans_only_old_days(spark, small, scratch):
    db, _, _ = _target(spark, small, scratch)
    before = {r["day"] for r in spark.table(f"{db}.ash").select("day").distinct().collect()}
    as_of = dt.datetime(2026, 3, 4, tzinfo=UTC)
    plan = partitions.drop_expired(spark, f"{db}.ash", as_of, 1).collect()
    assert [r["day"] for r in plan] == [dt.date(2026, 3, 1)]
    assert plan[0]["statement"] == f"ALTER TABLE `{db}`.`ash` DROP IF EXISTS PARTITION (day = DATE'2026-03-01')"
    left = {r["day"] for r in spark.table(f"{db}.ash").select("day").distinct().collect()}
    assert left == before


def test_stream_load_profile_matches_batch_across_restart(spark, small, scratch):
    os.makedirs(f"{scratch}/in")
    split_files(table_path(small, "ash_samples"), f"{scratch}/in", "ash", 6, "sample_time")
    files = sorted(os.listdir(f"{scratch}/in"))
    hold = f"{scratch}/hold"
    os.makedirs(hold)
    for f in files[3:]:
        os.rename(f"{scratch}/in/{f}", f"{hold}/{f}")
    stream = read_stream(spark, "ash_samples", f"{scratch}/in", max_files=1)
    run_available(stream_profile.stream_load_profile(stream, f"{scratch}/sink", f"{scratch}/ck"))
    for f in files[3:]:
        os.rename(f"{hold}/{f}", f"{scratch}/in/{f}")
    stream = read_stream(spark, "ash_samples", f"{scratch}/in", max_files=1)
    run_available(stream_profile.stream_load_profile(stream, f"{scratch}/sink", f"{scratch}/ck"))
    got = stream_profile.read_profile(spark, f"{scratch}/sink")
    batch = samples.load_profile(read_table(spark, small, "ash_samples")).withColumnRenamed("period", "minute")
    assert rows_of(got) == rows_of(batch)


def test_profile_table_matches_brute_force(spark, small):
    ash = read_table(spark, small, "ash_samples").select("dbid", "sql_id", "event", "p1")
    got = {(r["partition"], r["column_name"]): r for r in tables.profile_table(ash, ["dbid"]).collect()}
    pdf = ash.toPandas()
    for col in ["sql_id", "event", "p1"]:
        s = pdf[col].astype("string")
        whole = got[(None, col)]
        assert whole["rows"] == len(s) and whole["nulls"] == int(s.isna().sum())
        assert whole["distinct_values"] == s.dropna().nunique()
        assert whole["avg_len"] == pytest.approx(s.dropna().map(lambda v: len(v.encode())).mean())
        for dbid, part in pdf.groupby("dbid"):
            row = got[(str(dbid), col)]
            assert row["distinct_values"] == part[col].dropna().nunique()


def test_profile_table_keeps_nulls_repeats_and_partition_texts(spark):
    """A null partition has the text NULL, like one that is named so; values count as their text."""
    rows = [(None, 1, 0.0), ("NULL", 1, -0.0), ("NULL", 22, None), ("a", 1, 1.5), ("a", 1, 1.5), ("a", None, None)]
    df = spark.createDataFrame(rows, "p string, n long, x double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in tables.profile_table(df, ["p"], ["n", "x"]).collect()}
    assert got == {
        ("NULL", "n"): (3, 2, 0, 4 / 3), ("a", "n"): (3, 1, 1, 1.0), (None, "n"): (6, 2, 1, 6 / 5),
        ("NULL", "x"): (3, 2, 1, 3.5), ("a", "x"): (3, 1, 1, 3.0), (None, "x"): (6, 3, 2, 13 / 4),
    }
    assert [tuple(r) for r in tables.profile_table(df, columns=["n"]).collect()] == [(None, "n", 6, 2, 1, 6 / 5)]
    assert tables.profile_table(df.limit(0), ["p"]).count() == 0


def test_profile_table_holds_one_column_at_a_time(spark, small):
    profile = tables.profile_table(read_table(spark, small, "ash_samples"), ["dbid"])
    plan = profile._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert len(scans) == plan.count("ReadSchema") > 0
    assert all(len(columns.split(",")) <= 2 for columns in scans)


def test_approximate_aggregates_within_bounds(spark, small):
    ash = read_table(spark, small, "ash_samples")
    approx = fleet.approx_sql_sessions(ash)
    exact = ash.where("sql_id IS NOT NULL").groupBy("dbid", "sql_id", F.to_date("sample_time").alias("day")).agg(
        F.count_distinct("instance_number", "session_id", "session_serial").alias("exact")
    )
    j = approx.join(exact, ["dbid", "sql_id", "day"])
    assert j.count() == exact.count()
    assert j.where(F.abs(F.col("sessions") - F.col("exact")) > F.greatest(F.lit(1), 0.1 * F.col("exact"))).count() == 0
    pct = fleet.load_percentiles(ash).collect()
    per = samples.per_sample_counts(ash).withColumn("hour", F.date_trunc("hour", "sample_time")).toPandas()
    for r in pct[:20]:
        vals = per[(per.dbid == r["dbid"]) & (per.instance_number == r["instance_number"]) &
                   (pd.to_datetime(per.hour) == pd.Timestamp(r["hour"]))]["active"].sort_values().to_list()
        rank = sum(v <= r["p95"] for v in vals) / len(vals)
        assert rank >= 0.95 - 0.01


def test_statements_with_few_sessions_have_small_sketches(spark):
    """Made-up samples of 5,000 statements, each with one session."""
    ash = spark.range(5000, numPartitions=2).select(
        F.lit(1).alias("dbid"), F.col("id").cast("string").alias("sql_id"), F.timestamp_seconds(F.lit(0)).alias("sample_time"),
        F.lit(1).alias("instance_number"), F.col("id").alias("session_id"), F.lit(1).alias("session_serial"))
    counted = fleet.approx_sql_sessions(ash)
    assert {r["sessions"] for r in counted.collect()} == {1}
    node = counted._jdf.queryExecution().executedPlan().executedPlan().plan()
    while not node.nodeName().startswith("ShuffleQueryStage"):
        node = node.children().apply(0)
    assert node.plan().metrics().apply("dataSize").value() < 5000 * 300


def test_approximate_profile_close_to_exact(spark, small):
    ash = read_table(spark, small, "ash_samples").select("dbid", "sql_id", "session_id", "event")
    exact = {(r["partition"], r["column_name"]): r for r in tables.profile_table(ash, ["dbid"]).collect()}
    approx = {(r["partition"], r["column_name"]): r for r in tables.profile_table(ash, ["dbid"], approx=True).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a["rows"], a["nulls"]) == (e["rows"], e["nulls"])
        assert abs(a["distinct_values"] - e["distinct_values"]) <= max(2, 0.08 * e["distinct_values"])
        assert a["avg_len"] == pytest.approx(e["avg_len"]) if e["avg_len"] is not None else a["avg_len"] is None


def test_clean_history_path_matches_raw_path(spark, small, scratch):
    ingest.ingest_session_samples(spark, table_path(small, "ash_samples"), f"{scratch}/h", f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/h")
    raw = read_table(spark, small, "ash_samples")
    as_of = dt.datetime(2026, 3, 3, 23, 59, tzinfo=UTC)
    assert rows_of(samples.load_profile(clean, dedupe_copies=False)) == rows_of(samples.load_profile(raw))
    got = samples.top_cpu_sql(clean, as_of, minutes=600, dedupe_copies=False)
    assert rows_of(got) == rows_of(samples.top_cpu_sql(raw, as_of, minutes=600))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_replayed_batch_is_written_once(spark, scratch):
    from fleetscope.streaming.common import latest_per_key, read_changelog, write_batch_once

    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    # A write of batch 8 that died before its commit marker: files but no _SUCCESS.
    spark.createDataFrame([(1, "lost")], "k long, v string").write.parquet(f"{scratch}/log/batch_id=8/attempt=0dead")
    os.remove(f"{scratch}/log/batch_id=8/attempt=0dead/_SUCCESS")
    assert write_batch_once(batch, f"{scratch}/log", 7) is True
    assert write_batch_once(batch, f"{scratch}/log", 7) is False
    newer = spark.createDataFrame([(1, "c")], "k long, v string")
    assert write_batch_once(newer, f"{scratch}/log", 8) is True
    assert write_batch_once(newer, f"{scratch}/log", 8) is False
    log = read_changelog(spark, f"{scratch}/log")
    assert sorted((r["batch_id"], r["k"], r["v"]) for r in log.collect()) == [(7, 1, "a"), (7, 2, "b"), (8, 1, "c")]
    got = {r["k"]: r["v"] for r in latest_per_key(spark, f"{scratch}/log", ["k"]).collect()}
    assert got == {1: "c", 2: "b"}


def test_counter_problems_count_copies_like_a_row_by_row_pass(spark):
    from collections import Counter

    # Made-up counter rows: copies, repeats with other values, orphans and negatives.
    rows = [
        (1, 1, 10, "sysstat", "a", 5.0), (1, 1, 10, "sysstat", "a", 5.0), (1, 1, 10, "sysstat", "a", 5.0),
        (1, 1, 10, "sysstat", "b", 7.0), (1, 1, 10, "sysstat", "b", 3.0), (1, 1, 10, "sysstat", "b", 3.0),
        (1, 1, 10, "sysstat", "c", -1.0), (1, 1, 10, "sysstat", "c", 2.0),
        (1, 1, 99, "sysstat", "a", 1.0), (1, 1, 99, "sysstat", "a", 1.0),
        (1, 1, 11, "osstat", "d", 4.0),
    ]
    df = spark.createDataFrame(rows, "dbid long, instance_number long, snap_id long, stat_source string, "
                                     "stat_name string, value double")
    cal = spark.createDataFrame([(1, 1, 10), (1, 1, 11)], "dbid long, instance_number long, snap_id long")
    got = Counter()
    for r in ingest.counter_problems(df, cal, "stat_values").collect():
        got[(r["stat_name"], r["snap_id"], r["value"], r["reason"])] += r["copies"]
    want = Counter()
    seen = Counter()
    for r in sorted(rows, key=lambda r: (r[:5], r[5])):
        k = r[:5]
        seen[k] += 1
        if r[2] not in (10, 11):
            reason = "orphan"
        elif r[5] < 0:
            reason = "negative"
        elif seen[k] > 1:
            reason = "repeat"
        else:
            reason = None
        want[(r[4], r[2], r[5], reason)] += 1
    assert got == want


def test_changelog_reads_one_committed_attempt_per_batch(spark, scratch):
    from fleetscope.streaming.common import read_changelog

    # Two committed writes of batch 3, as a crash between writes could leave.
    spark.createDataFrame([(1, "first")], "k long, v string").write.parquet(f"{scratch}/log/batch_id=3/attempt=aaa")
    spark.createDataFrame([(1, "second")], "k long, v string").write.parquet(f"{scratch}/log/batch_id=3/attempt=bbb")
    rows = [(r["batch_id"], r["k"], r["v"]) for r in read_changelog(spark, f"{scratch}/log").collect()]
    assert rows == [(3, 1, "first")]
    assert "attempt" not in read_changelog(spark, f"{scratch}/log").columns


def test_reading_a_changelog_moves_no_rows(spark, scratch):
    from fleetscope.streaming.common import read_changelog, write_batch_once

    for batch_id in (1, 2):
        write_batch_once(spark.createDataFrame([(batch_id,)], "k long"), f"{scratch}/log", batch_id)
    plan = read_changelog(spark, f"{scratch}/log")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    # A write that died before its commit marker leaves nothing to read.
    for folder in glob.glob(f"{scratch}/log/*/*"):
        os.remove(f"{folder}/_SUCCESS")
    assert read_changelog(spark, f"{scratch}/log").count() == 0


def test_captures_load_once_with_their_locks(spark, small, scratch):
    src = table_path(small, "session_captures")
    first = ingest.ingest_session_captures(spark, src, f"{scratch}/s", f"{scratch}/l")
    assert ingest.ingest_session_captures(spark, src, f"{scratch}/s", f"{scratch}/l") == {"sessions": 0, "locks": 0}
    caps = read_table(spark, small, "session_captures")
    key = ["dbid", "instance_number", "captured_at", "sid"]
    assert first["sessions"] == caps.select(*key).distinct().count() == spark.read.parquet(f"{scratch}/s").count()
    locks = caps.select(*key, F.explode("locks").alias("l")).distinct()
    assert first["locks"] == locks.count() == spark.read.parquet(f"{scratch}/l").count()


def test_rejected_rows_with_nulls_are_kept_once(spark, scratch):
    # Made-up rejected rows that differ in one column only.
    bad = spark.createDataFrame([(1, None, "x"), (2, None, "x"), (None, "a", "x")], "k long, v string, problem string")
    assert ingest.quarantine(bad, "problem", f"{scratch}/q") == 3
    assert ingest.quarantine(bad, "problem", f"{scratch}/q") == 0
