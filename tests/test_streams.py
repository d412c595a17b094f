"""Streams keep their place: late rows, restarts, repeated batches and silence."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from fleetscope.plans import streams
from fleetscope.sources.schemas import SCHEMAS
from fleetscope.streaming import counters, load_profile, redo
from fleetscope.streaming.common import read_changelog, read_stream, run_available

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)


def arrive(spark, folder: str, name: str, rows: list[dict]) -> None:
    """One made-up file of a table, with nulls in the columns that aren't given."""
    blank = dict.fromkeys(SCHEMAS[name].names)
    spark.createDataFrame([blank | row for row in rows], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.01)  # files are ordered by time


def counter(snap_id: int, value: float | None, name: str = "DB time", dbid: int = 1) -> dict:
    return dict(dbid=dbid, instance_number=1, snap_id=snap_id, stat_source="sysstat", stat_name=name, value=value)


def test_counters_are_taken_as_they_arrive(spark, scratch):
    def run():
        stream = read_stream(spark, "stat_values", f"{scratch}/in", arrival=True)
        run_available(counters.start_counter_deltas(stream, f"{scratch}/out", f"{scratch}/last", f"{scratch}/ck"))
        rows = counters.read_deltas(spark, f"{scratch}/out").collect()
        return sorted((r["stat_name"], r["snap_id"], r["value"], r["delta"], r["late"]) for r in rows if r["dbid"] == 1)

    arrive(spark, f"{scratch}/in", "stat_values", [counter(1, 10.0), counter(3, 30.0), counter(2, 25.0), counter(3, 99.0), counter(4, 35.0)])
    first = [("DB time", 1, 10.0, None, False), ("DB time", 2, 25.0, None, True), ("DB time", 3, 30.0, 20.0, False), ("DB time", 3, 99.0, None, True), ("DB time", 4, 35.0, 5.0, False)]
    assert run() == first
    arrive(spark, f"{scratch}/in", "stat_values", [counter(4, 36.0), counter(6, 7.0), counter(1, 1.0, "DB CPU"), counter(1, 1.0, dbid=2)])
    later = [("DB CPU", 1, 1.0, None, False), ("DB time", 4, 36.0, None, True), ("DB time", 6, 7.0, 7.0, False)]
    assert run() == sorted(first + later)
    arrive(spark, f"{scratch}/in", "stat_values", [counter(2, 5.0, dbid=2)])
    run()
    commits = spark.read.parquet(f"{scratch}/last/commits")
    assert [r["dbid"] for r in commits.where("version = 3").collect()] == [2]


def test_a_repeated_batch_starts_from_what_was_known_before(spark, scratch):
    steps = []
    for value in (10.0, 30.0):
        arrive(spark, f"{scratch}/in", "stat_values", [counter(int(value), value)])
        stream = read_stream(spark, "stat_values", f"{scratch}/in", arrival=True)
        # without its checkpoint, the second run repeats everything as batch 0
        run_available(counters.start_counter_deltas(stream, f"{scratch}/out{value}", f"{scratch}/last", f"{scratch}/ck{value}"))
        steps.append([(r["delta"], r["late"]) for r in counters.read_deltas(spark, f"{scratch}/out{value}").orderBy("snap_id").collect()])
    assert steps == [[(None, False)], [(None, False), (20.0, False)]]


def log(sequence: int, **more) -> dict:
    return dict(dbid=1, dbinc_key=1, thread=1, sequence=sequence, dest="LOCAL", archived="YES", name=f"log{sequence}", blocks=1) | more


def test_each_log_is_shipped_once_however_late(spark, scratch):
    def run():
        stream = read_stream(spark, "redo_logs", f"{scratch}/in", arrival=True)
        run_available(redo.start_log_feed(stream, f"{scratch}/feed", f"{scratch}/marks", f"{scratch}/ck"))
        shipped = read_changelog(spark, f"{scratch}/feed").orderBy("dbid", "dbinc_key", "thread", "sequence").collect()
        marks = {(r["dbid"], r["thread"]): r["sequence"] for r in redo.shipped_marks(spark, f"{scratch}/marks").collect()}
        return [(r["dbinc_key"], r["thread"], r["sequence"], r["name"]) for r in shipped], marks

    assert redo.shipped_marks(spark, f"{scratch}/marks").count() == 0
    arrive(spark, f"{scratch}/in", "redo_logs", [log(1), log(2, name="first"), log(2, name="again"), log(5), log(6, dest="S1"), log(7, archived="NO")])
    assert run() == ([(1, 1, 1, "log1"), (1, 1, 2, "first"), (1, 1, 5, "log5")], {(1, 1): 5})
    arrive(spark, f"{scratch}/in", "redo_logs", [log(5), log(3, completion_time=NOON - dt.timedelta(days=30)), log(1, dbinc_key=2), log(9, thread=2)])
    shipped, marks = run()
    assert shipped == [(1, 1, 1, "log1"), (1, 1, 2, "first"), (1, 1, 3, "log3"), (1, 1, 5, "log5"), (1, 2, 9, "log9"), (2, 1, 1, "log1")]
    assert marks == {(1, 1): 5, (1, 2): 9}
    ranges = redo.current(spark, f"{scratch}/marks", redo.RANGES, redo.MARK_PARTS).where("thread = 1 AND dbinc_key = 1")
    assert sorted((r["first"], r["last"]) for r in ranges.collect()) == [(1, 3), (5, 5)]


def test_silence_raises_an_alert(spark, scratch):
    """A made-up standby applies its logs, then sends nothing more."""
    times = dict(first_time=NOON, next_time=NOON, completion_time=NOON, applied="YES", dest="S1")
    old = times | dict(completion_time=NOON - dt.timedelta(days=9))
    arrive(spark, f"{scratch}/in", "redo_logs", [log(8, **old), log(9, **times), log(10, **times)])
    run_available(redo.start_log_store(read_stream(spark, "redo_logs", f"{scratch}/in"), f"{scratch}/logs", f"{scratch}/ck"))
    assert [(r["logs"], r["alert"]) for r in redo.standby_alerts(spark, f"{scratch}/logs").collect()] == [(2, False)]
    plan = redo.standby_alerts(spark, f"{scratch}/logs", NOON)._jdf.queryExecution().executedPlan().toString()
    assert "(day" in plan[plan.index("PartitionFilters") :]

    beats = iter([NOON + dt.timedelta(minutes=1), NOON + dt.timedelta(hours=3)])
    query = redo.start_heartbeat(spark, f"{scratch}/logs", f"{scratch}/alerts", f"{scratch}/beat", "1 second", lambda: next(beats, None))
    found, deadline = None, time.monotonic() + 90
    while time.monotonic() < deadline and (found is None or not found.count()):
        time.sleep(1)
        found = read_changelog(spark, f"{scratch}/alerts")
    query.stop()
    assert [(r["dest"], r["as_of"].astimezone(UTC)) for r in found.collect()] == [("S1", NOON + dt.timedelta(hours=3))]


def test_profile_state_is_a_few_numbers_a_sample(spark, scratch):
    state = load_profile.sample_counts(read_stream(spark, "ash_samples", scratch))
    assert not [kind for _, kind in state.dtypes if kind.startswith(("array", "map"))]


def test_ranges_join(spark):
    rows = [(1, 1, 1, a, b) for a, b in ((1, 1), (2, 4), (3, 3), (6, 9), (7, 7), (10, 10), (12, 12))]
    joined = redo.joined_ranges(spark.createDataFrame(rows, redo.RANGES))
    assert sorted((r["first"], r["last"]) for r in joined.select(F.col("first"), F.col("last")).collect()) == [(1, 4), (6, 10), (12, 12)]


def test_counters_are_read_from_a_table_of_several_files(spark, scratch):
    for row in (counter(1, 10.0), counter(2, 25.0)):
        arrive(spark, f"{scratch}/stat_values.parquet", "stat_values", [row])
    rows = streams.stream_counter_deltas(spark, scratch).collect()
    assert sorted((r["snap_id"], r["delta"]) for r in rows if r["snap_id"] > 1) == [(2, 15.0)] and len(rows) == 2


def test_samples_are_read_from_a_table_of_several_files(spark, scratch):
    for session in (1, 2):
        sample = dict(dbid=1, instance_number=1, sample_id=1, sample_time=NOON, session_id=session, session_state="ON CPU")
        arrive(spark, f"{scratch}/ash_samples.parquet", "ash_samples", [sample])
    assert [(r["cpu"], r["active"]) for r in streams.stream_load_profile(spark, scratch).collect()] == [(2.0, 2.0)]


def test_logs_are_shipped_from_a_table_of_several_files(spark, scratch):
    for sequence in (1, 2):
        arrive(spark, f"{scratch}/redo_logs.parquet", "redo_logs", [log(sequence)])
    assert sorted(r["name"] for r in streams.stream_log_feed(spark, scratch).collect()) == ["log1", "log2"]


def test_alerts_come_from_a_table_of_several_files(spark, scratch):
    for sequence in (1, 2):
        times = dict(first_time=NOON, next_time=NOON, completion_time=NOON)
        arrive(spark, f"{scratch}/redo_logs.parquet", "redo_logs", [log(sequence, dest="S1", applied="NO", **times)])
    assert [(r["dest"], r["logs"], r["alert"]) for r in streams.stream_standby_alerts(spark, scratch).collect()] == [("S1", 2, True)]
