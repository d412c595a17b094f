"""Reports over session, instance, database and plan details, with results worked
out by hand. All rows, log lines and plan texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetscope.operators import catalog, memory, plan_lines, recovery, session_details, statements

T = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
P = "dbid long, instance_number long, captured_at timestamp"


def test_session_time_profile_keeps_sessions_with_one_input(spark):
    stats = spark.createDataFrame(
        [(1, 1, T, 5, "CPU used by this session", 250), (1, 1, T, 5, "table scans (long tables)", 9)],
        f"{P}, sid long, stat_name string, value long",
    )
    waits = spark.createDataFrame([(1, 1, T, 6, "idle wait", 0), (1, 1, T, 5, "log file sync", 50)], f"{P}, sid long, event string, time_waited long")
    got = {(r.sid, r.time_source): r.secs for r in session_details.session_time_profile(stats, waits).collect()}
    assert got == {(5, "CPU"): 2.5, (5, "log file sync"): 0.5, (6, "idle wait"): 0.0}


def test_full_scan_sessions(spark):
    sessions = spark.createDataFrame([(1, 1, T, 5, "APP", "x"), (1, 1, T, 6, "APP", "x")], f"{P}, sid long, username string, program string")
    stats = spark.createDataFrame(
        [(1, 1, T, 5, "table scans (short tables)", 10), (1, 1, T, 5, "table scans (long tables)", 2),
         (1, 1, T, 5, "table scan blocks gotten", 1050), (1, 1, T, 6, "table scans (short tables)", 3)],
        f"{P}, sid long, stat_name string, value long",
    )
    assert [(r.sid, r.blocks_per_long_scan) for r in session_details.full_scan_sessions(sessions, stats).collect()] == [(5, 500.0)]


def test_parallel_session_waits_by_role(spark):
    sessions = spark.createDataFrame([(1, 1, T, s, "q1", 0) for s in (1, 2, 3, 4)], f"{P}, sid long, sql_id string, sql_child_number long")
    px = spark.createDataFrame([(1, 1, T, 1, None), (1, 1, T, 2, 1), (1, 1, T, 3, 1)], f"{P}, sid long, qcsid long")
    waits = spark.createDataFrame([(1, 1, T, s, "PX Deq", 1, 100) for s in (1, 2, 3, 4)], f"{P}, sid long, event string, total_waits long, time_waited long")
    got = {r.role: (r.qcsid, r.sql_id, r.sessions, r.secs) for r in session_details.parallel_session_waits(sessions, px, waits).collect()}
    assert got == {"QC": (1, "q1", 1, 1.0), "WORKER": (1, "q1", 2, 2.0)}  # session 4 runs the statement alone


def test_long_operations_order(spark):
    ops = spark.createDataFrame(
        [(1, 1, T, 5, 1, "Sort", 50, 100, 10), (1, 1, T, 6, 1, "Scan", 100, 100, 0), (1, 1, T, 7, 1, "Scan", 1, 100, None), (1, 1, T, 8, 1, "Scan", 1, 4, 90),
         (1, 1, T, 9, 1, "Scan", 4, 4, None), (1, 1, T, 10, 1, "Load", 7, None, None), (1, 1, T, 11, 1, "Load", 7, 0, 0)],
        f"{P}, sid long, serial long, opname string, sofar long, totalwork long, time_remaining long",
    )
    assert [(r.sid, r.pct_done) for r in session_details.long_operations(ops).collect()] == [(8, 25.0), (5, 50.0), (7, 1.0), (10, None)]


def test_undo_by_session_and_refresh_progress(spark):
    sessions = spark.createDataFrame(
        [(1, 1, T, 5, 1, "APP", "x", "AA"), (1, 1, T, 6, 2, "APP", "x", None), (1, 1, T, 7, 1, "APP", "x", "ZZ")],
        f"{P}, sid long, serial long, username string, program string, taddr string",
    )
    open_ones = spark.createDataFrame(
        [(1, 1, T, "AA", "U1", 3, 40, 8192), (1, 1, T, None, "U2", 3, 40, 8192)],
        f"{P}, addr string, undo_segment string, used_ublk long, used_urec long, block_size long",
    )
    assert [(r.sid, r.undo_segment, r.undo_kb) for r in session_details.undo_by_session(sessions, open_ones).collect()] == [(5, "U1", 24.0)]
    refreshes = spark.createDataFrame(
        [(1, 1, T, 5, 1, 6, "O", "V1", 1, 2, 3, 4, 5), (1, 1, T, 6, 1, 6, "O", "V2", 1, 2, 3, 4, 5), (1, 1, T, 7, 1, 1, "O", "V3", 1, 2, 3, 4, 5)],
        f"{P}, sid long, serial long, activity_type long, view_owner string, view_name string, refresh_type long, group_state long, "
        "inserts long, updates long, deletes long",
    )
    got = session_details.refresh_progress(refreshes, sessions).collect()
    assert [(r.view_name, r.kind, r.state, r.rows) for r in got] == [("V1", "FAST", "INSTANTIATE", 12)]


def test_cached_objects_and_library_cache(spark):
    cache = spark.createDataFrame(
        [(1, 1, T, 1, "A", "P1", "PROCEDURE", 101, 9), (1, 1, T, 2, "A", "P2", "PROCEDURE", 100, 9), (1, 1, T, 3, "A", "T", "TABLE", 0, 9),
         (1, 1, T, 4, "A", "G", "TRIGGER", 500, 9), (1, 1, T, 5, "A", "P1", "PROCEDURE", 0, 9)],
        f"{P}, hash_value long, owner string, name string, type string, executions long, sharable_mem long",
    )
    assert {(r.hash_value, r.finding) for r in memory.cached_objects(cache).collect()} == {(1, "HOT"), (3, "UNUSED"), (5, "UNUSED")}
    library = spark.createDataFrame(
        [(1, 1, T, "SQL AREA", 100, 90, 500, 2, 1), (1, 1, T, "BODY", 0, 0, 0, 0, 0)],
        f"{P}, namespace string, gets long, gethits long, pins long, reloads long, invalidations long",
    )
    assert [(r.namespace, r.loads) for r in memory.library_cache_summary(library).collect()] == [("SQL AREA", 10)]


def test_spilling_sql_keeps_statements_without_text(spark):
    areas = spark.createDataFrame(
        [(1, 1, T, "a", 0, 1, 0), (1, 1, T, "a", 1, 2, 1), (1, 1, T, "b", 0, 0, 0)],
        f"{P}, sql_id string, sql_child_number long, onepass_executions long, multipasses_executions long",
    )
    texts = spark.createDataFrame([(2, "a", "other database")], "dbid long, sql_id string, sql_text string")
    assert [(r.sql_id, r.onepass, r.multipass, r.sql_text) for r in memory.spilling_sql(areas, texts).collect()] == [("a", 3, 1, None)]


def test_broken_objects_down_to_subpartitions(spark):
    objects = spark.createDataFrame(
        [(1, "APP", "PK1", "PACKAGE BODY", "INVALID"), (1, "APP", "V1", "VIEW", "INVALID"), (1, "APP", "V1", "VIEW", "INVALID"), (1, "APP", "OK", "VIEW", "VALID")],
        "dbid long, owner string, object_name string, object_type string, status string",
    )
    indexes = spark.createDataFrame(
        [(1, "APP", "I1", "P1", "S1", "UNUSABLE"), (1, "APP", "I1", "P1", "S2", "UNUSABLE"), (1, "APP", "I1", "P1", None, "N/A")],
        "dbid long, owner string, index_name string, partition_name string, subpartition_name string, status string",
    )
    got = sorted((r.name, r.subpartition_name or "", r.remedy) for r in catalog.broken_objects(objects, indexes).collect())
    assert got == [("I1", "S1", "REBUILD"), ("I1", "S2", "REBUILD"), ("PK1", "", "COMPILE BODY"), ("V1", "", "COMPILE")]


def test_index_and_column_usage_names(spark):
    objects = spark.createDataFrame(
        [(1, 10, "A", "IX"), (1, 10, "A", "IX"), (1, 20, "B", "TAB"), (2, 10, "C", "OTHER")], "dbid long, object_id long, owner string, object_name string"
    )
    watched = spark.createDataFrame(
        [(1, 10, 20, 65536, 1, T, None), (1, 11, 20, 0, 0, T, T)],
        "dbid long, object_id long, table_object_id long, index_flags long, usage_flags long, start_monitoring timestamp, end_monitoring timestamp",
    )
    got = {(r.index_name, r.table_owner, r.table_name, r.monitoring, r.used) for r in catalog.index_usage(watched, objects).collect()}
    assert got == {("IX", "B", "TAB", True, True), (None, "B", "TAB", False, False)}
    kinds = ["equality_preds", "equijoin_preds", "nonequijoin_preds", "range_preds", "like_preds", "null_preds"]
    counts = spark.createDataFrame([(1, 20, "C1", 1, 2, 3, 4, 5, 6)], "dbid long, object_id long, column_name string, " + ", ".join(f"{k} long" for k in kinds))
    assert [tuple(r) for r in catalog.column_usage(counts, objects).collect()] == [(1, "B", "TAB", "C1", 1, 2, 3, 4, 5, 6)]


def test_sequence_cache_advice_takes_the_newest_capture(spark):
    early = T - dt.timedelta(days=1)
    cache = spark.createDataFrame(
        [
            (1, 1, T, "APP", "S1", "SEQUENCE", 10, None, 1), (1, 1, early, "APP", "S1", "SEQUENCE", 900, None, 1),
            (1, 1, T, "APP", "S1", "SEQUENCE", 70, "FAR", 1), (1, 1, T, "APP", "S1", "SEQUENCE", 70, None, 0),
        ],
        f"{P}, owner string, name string, type string, locks long, db_link string, child_latch long",
    )
    sequences = spark.createDataFrame([(1, "APP", "S1", 20), (1, "SYS", "S1", 20)], "dbid long, sequence_owner string, sequence_name string, cache_size long")
    assert [r.suggested_cache for r in catalog.sequence_cache_advice(cache, sequences).collect()] == [round(10 / 20.25 + 20)]


def test_backup_log_errors(spark):
    lines = spark.createDataFrame(
        [(1, 1, "Starting backup"), (1, 2, None), (2, 1, "RMAN-00571: ====="), (2, 3, "RMAN-06059: log not found"), (2, 2, "RMAN-03009: failure of backup")],
        "run_id long, line_no long, text string",
    )
    got = {r.run_id: (r.failed, r.lines, r.error_lines, r.first_error) for r in recovery.backup_log_errors(lines, ["run_id"]).collect()}
    assert got == {1: (False, 2, 0, None), 2: (True, 3, 2, "RMAN-03009: failure of backup")}


def test_plan_regressions_compare_with_earlier_plans(spark):
    rows = [
        (1, "q", 1, 10, 1, 2_000_000), (1, "q", 2, 12, 1, 1_000_000), (1, "q", 3, 15, 1, 3_000_000), (1, "q", 4, 9, 0, 5),
        (1, "z", 1, 1, 1, 0), (1, "z", 2, 2, 1, 5), (1, "same", 1, 3, 1, 1), (1, "same", 2, 3, 1, 9),
    ]
    stats = spark.createDataFrame(rows, "dbid long, sql_id string, plan_hash_value long, snap_id long, executions_delta long, elapsed_time_delta long")
    got = {(r.sql_id, r.plan_hash_value): r.slowdown for r in statements.plan_regressions(stats).collect()}
    assert got == {("q", 3): 3.0, ("z", 2): None}


def test_restore_logs_start_at_the_oldest_writable_backup(spark):
    chain = spark.createDataFrame(
        [(1, 1, 1, 0, 100, 50), (1, 1, 1, 1, 101, 80), (1, 1, 2, 0, 100, 60), (1, 1, 3, 0, 100, 5)],
        "dbid long, dbinc_key long, file_id long, level long, bs_key long, ckp_scn long",
    )
    backups = spark.createDataFrame([(1, 100, 1, False), (1, 101, 1, False), (1, 100, 2, False), (1, 100, 3, True)], "dbid long, bs_key long, file_id long, read_only boolean")
    logs = spark.createDataFrame(
        [(1, 1, 1, 1, 40, 59, 7), (1, 1, 1, 2, 59, 60, None), (1, 1, 1, 2, 59, 60, 8), (1, 1, 1, 3, 60, 90, None)],
        "dbid long, dbinc_key long, thread long, sequence long, first_scn long, next_scn long, backup_bs_key long",
    ).selectExpr("*", "'LOCAL' dest", "2048L blocks", "512L block_size")
    assert sorted((r.sequence, r.backup_bs_key, r.mb) for r in recovery.restore_logs(chain, backups, logs).collect()) == [(2, 8, 1.0), (3, None, 1.0)]


def _plan_lines(spark):
    late = T + dt.timedelta(hours=1)
    rows = [
        (1, 1, 1, 1, "q", 0, T, 1, 9), (1, 1, 2, 1, "q", 0, late, 2, 1), (1, 1, 2, 1, "q", 0, late, 2, 1), (1, 2, 3, 1, "q", 0, late, 2, 1),
        (1, 1, 4, 1, "q", 0, late, 2, None), (1, 1, 5, 1, "q", None, T, 1, 3), (None, 1, 6, 1, "q", 0, late, 2, 1), (None, 1, 7, 1, "q", 0, T, 9, 1),
    ]
    ash = spark.createDataFrame(
        rows, "dbid long, instance_number long, sample_id long, session_id long, sql_id string, sql_child_number long, "
        "sql_exec_start timestamp, sql_exec_id long, sql_plan_line_id long",
    )
    monitor = spark.createDataFrame(
        [(1, "q", late, 2, 1, late, 1500, 2048, 0, None, None), (1, "q", late, 2, 2, late, 7, 0, 0, None, None), (None, "q", late, 2, 1, late, 9, 0, 0, None, None)],
        "dbid long, sql_id string, sql_exec_start timestamp, sql_exec_id long, plan_line_id long, last_change_time timestamp, output_rows long, "
        "physical_read_bytes long, physical_write_bytes long, workarea_mem long, workarea_tempseg long",
    )
    return plan_lines.plan_line_profile(ash, monitor)


def test_plan_line_profile_joins_samples_and_monitoring(spark):
    got = {(r.dbid, r.sql_child_number, r.plan_line_id): (r.samples, r.output_rows) for r in _plan_lines(spark).collect()}
    assert got == {(1, 0, 1): (2, 1500), (1, 0, 2): (0, 7), (1, 0, None): (1, None), (1, None, 3): (1, None), (None, 0, 1): (1, None)}


def test_plan_line_profile_counts_only_samples_of_latest_executions(spark):
    plan = _plan_lines(spark)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(" not in plan[plan.index("Join LeftSemi"):plan.index("Join Inner")]


def test_samples_are_not_sorted_to_find_the_latest_executions(spark):
    plan = _plan_lines(spark)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "LeftSemi, BuildRight" in plan


def test_annotate_plans(spark):
    lines = ["Plan hash value: 42", "| Id  | Operation          |", "|   0 | SELECT STATEMENT   |", "|*  1 |  TABLE ACCESS FULL |", None,
             "Predicate Information", "|   1 | not a plan row"]
    text = spark.createDataFrame([(1, "q", 0, i, s) for i, s in enumerate(lines)], "dbid long, sql_id string, sql_child_number long, line_no long, text string")
    out = {r.line_no: r.text for r in plan_lines.annotate_plans(text, _plan_lines(spark)).collect()}
    assert out == dict(enumerate(lines)) | {3: lines[3] + " samples=2 output_rows=1.5k physical_read_bytes=2.0K"}
