"""Operators over engine views, checked on small rows built here. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetscope.operators import catalog, memory, sessions, statements

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
P = "dbid long, instance_number long, captured_at timestamp"


def test_shared_memory_rollup(spark):
    df = spark.createDataFrame([(1, 1, T, "buffer_cache", 3 * 2**20), (1, 1, T, "log_buffer", 2**20)], f"{P}, name string, bytes long")
    got = {r["name"]: r["mb"] for r in memory.shared_memory_rollup(df).collect()}
    assert got == {"buffer_cache": 3, "log_buffer": 1, "TOTAL": 4}


def test_workarea_histogram_and_pass_mix(spark):
    cols = f"{P}, low_optimal_size long, high_optimal_size long, optimal_executions long, onepass_executions long, multipasses_executions long, total_executions long"
    df = spark.createDataFrame(
        [(1, 1, T, 2048, 4095, 5, 0, 0, 5), (1, 1, T, 65536, 131071, 6, 3, 1, 10), (1, 1, T, 131072, 262143, 0, 0, 0, 0)], cols
    )
    hist = memory.workarea_histogram(df).orderBy("low_kb").collect()
    assert [(r["low_kb"], r["high_kb"]) for r in hist] == [(2, 4), (64, 128)]
    mix = memory.workarea_pass_mix(df).first()
    assert (mix["optimal_pct"], mix["onepass_pct"], mix["multipass_pct"]) == (60.0, 30.0, 10.0)
    empty = memory.workarea_pass_mix(df.where("total_executions = 0")).first()
    assert empty["optimal_pct"] == 0.0


def test_active_workareas(spark):
    early = T - dt.timedelta(days=1)
    line = "dbid long, sql_id string, sql_exec_start timestamp, sql_exec_id long"
    monitor = spark.createDataFrame(
        [(1, "q", T, 7, 3, 4100, None), (1, "q", T, 7, 3, 4100, None), (1, "q", T, 7, 4, 9000, 2048), (1, "q", T, 7, 5, None, None), (1, "r", T, 7, 3, 1024, 0)],
        f"{line}, plan_line_id long, workarea_mem long, workarea_tempseg long",
    )
    areas = spark.createDataFrame(
        [(1, 1, early, "q", 0, 3, "OLD", 1), (1, 2, T, "q", 0, 3, "HASH", 1), (1, 1, T, "q", 1, 3, "SORT", 1), (1, 1, T, "q", 0, 3, "HASH-JOIN", 8191)],
        f"{P}, sql_id string, sql_child_number long, operation_id long, operation_type string, estimated_optimal_size long",
    )
    ash = spark.createDataFrame([(1, "q", T, 7, 65535), (1, "q", T, 7, 70_000), (1, "r", T, 7, 65535), (1, "q", T, 8, 1)], f"{line}, session_id long")
    got = {tuple(r)[1:] for r in memory.active_workareas(monitor, areas, ash).drop("sql_exec_start", "sql_exec_id").collect()}
    assert got == {("q", 3, 70_000, "HASH-JOIN", 7, 4, None), ("q", 4, 70_000, None, None, 8, 2), ("r", 3, None, None, None, 1, 0)}


def test_plan_workareas(spark):
    """A made-up printed plan that prints one step twice."""
    plan = ["Plan hash value: 5", "| Id | Operation | Name |", "|  0 | SELECT STATEMENT |  |", "|* 1 |  HASH JOIN | |", "|* 2 | SORT | T1 |", "| 2 | AGAIN | T2 |", None, "1 - access"]
    texts = spark.createDataFrame([(1, "q", 0, i, t) for i, t in enumerate(plan)], "dbid long, sql_id string, sql_child_number long, line_no long, text string")
    early = T - dt.timedelta(days=1)
    areas = spark.createDataFrame(
        [(1, 1, early, "q", 0, 2, 1024, 1024, 1, 1, 1), (1, 2, T, "q", 0, 1, 9999, 1, 9, 9, 9), (1, 1, T, "q", 0, 1, 2047, 1024, 20, 4, 0), (1, 1, T, "q", 0, 9, 1, 1, 1, 1, 1)],
        f"{P}, sql_id string, sql_child_number long, operation_id long, estimated_optimal_size long, estimated_onepass_size long, "
        "optimal_executions long, onepass_executions long, multipasses_executions long",
    )
    got = [tuple(r)[3:] for r in memory.plan_workareas(texts, areas).orderBy("plan_line_id").collect()]
    assert got == [(0, "SELECT STATEMENT", None, None, None, None), (1, "HASH JOIN", None, 1, 1, "20/4/0"), (2, "SORT", "T1", None, None, None)]


def test_dictionary_hit_ratio_zero_gets(spark):
    df = spark.createDataFrame([(1, 1, T, 0, 0), (1, 2, T, 200, 50)], f"{P}, gets long, getmisses long")
    got = {r["instance_number"]: r["hit_pct"] for r in memory.dictionary_hit_ratio(df).collect()}
    assert got == {1: 0.0, 2: 75.0}


def test_named_statistics_preset(spark):
    df = spark.createDataFrame([(1, 1, "logons current", 5.0), (1, 1, "logons cumulative", 50.0), (1, 1, "other", 1.0)],
                               "dbid long, instance_number long, name string, value double")
    r = memory.named_statistics(df, ["dbid", "instance_number"], "process_counts").first()
    assert (r["logons current"], r["logons cumulative"]) == (5.0, 50.0)


def test_effective_privileges_one_hop(spark):
    sys_grants = spark.createDataFrame(
        [(1, "ALICE", "CREATE TABLE"), (1, "DBA_ROLE", "DROP ANY TABLE"), (1, "PUBLIC", "CREATE SESSION"), (1, "INNER", "ALTER SYSTEM")],
        "dbid long, grantee string, privilege string",
    )
    roles = spark.createDataFrame([(1, "BOB", "DBA_ROLE"), (1, "DBA_ROLE", "INNER")], "dbid long, grantee string, granted_role string")
    got = {(r["grantee"], r["privilege"]) for r in catalog.effective_privileges(sys_grants, roles).collect()}
    assert ("BOB", "DROP ANY TABLE") in got and ("ALICE", "CREATE SESSION") in got
    assert ("BOB", "ALTER SYSTEM") not in got


def test_sql_source_objects(spark):
    cursors = spark.createDataFrame(
        [(1, "q1", 77, 12), (1, "q1", 77, 12), (1, "q1", 77, None), (1, "q2", -1, 0), (1, None, 77, 1), (2, "q1", 77, 12)],
        "dbid long, sql_id string, program_id long, program_line long",
    )
    objects = spark.createDataFrame([(1, 77, "APP", "PKG", "PACKAGE BODY")] * 2, "dbid long, object_id long, owner string, object_name string, object_type string")
    got = {tuple(r)[1:5] for r in statements.sql_source_objects(cursors, objects).collect()}
    assert got == {("q1", 77, 12, "APP"), ("q1", 77, None, "APP")}


def test_latch_holder_sql(spark):
    holders = spark.createDataFrame([(1, 1, T, 5, "cache"), (1, 1, T, 5, "cache"), (1, 1, T, 6, "cache")], f"{P}, sid long, latch string")
    running = spark.createDataFrame([(1, 1, T, 5, "q"), (1, 1, T, 6, None), (1, 1, T, 7, "q")], f"{P}, sid long, sql_id string")
    texts = spark.createDataFrame([(1, "q", "select 1")] * 2, "dbid long, sql_id string, sql_text string")
    got = sorted(tuple(r)[3:] for r in sessions.latch_holder_sql(holders, running, texts).collect())
    assert got == [(5, "cache", "q", "select 1"), (6, "cache", None, None)]


def test_process_memory_and_counter_pass_mix(spark):
    captured = spark.createDataFrame(
        [(1, 1, T, 9, "AA", "late", 5, 30, 40), (1, 1, T, 7, "AA", "ora_p000", 10, 30, 40), (1, 1, T, 8, "BB", None, 1, 2, 3)],
        f"{P}, sid long, paddr string, program string, pga_used_mem long, pga_alloc_mem long, pga_max_mem long",
    )
    got = {tuple(r)[3:] for r in memory.process_memory(captured).collect()}
    assert got == {("AA", "ora_p000", 10, 30, 20, 40, 2), ("BB", None, 1, 2, 1, 3, 1)}
    stats = spark.createDataFrame(
        [(1, 1, T, "workarea executions - optimal", 90.0), (1, 1, T, "workarea executions - onepass", 10.0)],
        f"{P}, name string, value double",
    )
    r = memory.workarea_pass_mix_from_counters(stats).first()
    assert (r["optimal_pct"], r["onepass_pct"], r["multipass_pct"]) == (90.0, 10.0, 0.0)
