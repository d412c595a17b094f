"""Hand-computed cases for the operators, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import counters, recovery, samples, sessions, statements, tables

UTC = dt.timezone.utc


def t(day, hour=0, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second, tzinfo=UTC)


def snaps(spark, rows):
    return spark.createDataFrame(
        rows,
        "dbid long, instance_number long, snap_id long, db_name string, begin_interval_time timestamp, "
        "end_interval_time timestamp, startup_time timestamp",
    )


def stats(spark, rows):
    return spark.createDataFrame(
        rows, "dbid long, instance_number long, snap_id long, stat_source string, stat_name string, value double"
    )


def test_counter_deltas_policies(spark):
    df = stats(
        spark,
        [
            (1, 1, 1, "sysstat", "x", 100.0),
            (1, 1, 2, "sysstat", "x", 150.0),
            (1, 1, 2, "sysstat", "x", 150.0),  # re-sent copy
            (1, 1, 3, "sysstat", "x", 20.0),  # restart: counter fell
            (1, 1, 5, "sysstat", "x", 70.0),  # after a gap
            (2, 1, 2, "sysstat", "x", 5.0),  # another database, same ids
        ],
    )
    adj = {r["snap_id"]: r["delta"] for r in counters.counter_deltas(df).where("dbid = 1").collect()}
    assert adj == {2: 50.0, 3: 20.0}
    bridged = counters.counter_deltas(df, first="zero", adjacent_only=False).where("dbid = 1")
    assert {r["snap_id"]: r["delta"] for r in bridged.collect()} == {1: 0.0, 2: 50.0, 3: 20.0, 5: 50.0}
    whole = counters.counter_deltas(df, first="value", adjacent_only=False).where("dbid = 2").collect()
    assert [r["delta"] for r in whole] == [5.0]


def test_counter_deltas_sum_to_last_minus_first_without_resets(spark):
    rows = [(1, 1, i, "sysstat", "x", float(10 * i * i)) for i in range(1, 30)]
    out = counters.counter_deltas(stats(spark, rows), first="zero")
    assert out.agg(F.sum("delta")).first()[0] == 10.0 * 29 * 29 - 10.0


def test_average_active_sessions_example(spark):
    cal = snaps(spark, [(1, 1, 1, "DB", t(1, 0), t(1, 1), t(1, 0)), (1, 1, 2, "DB", t(1, 1), t(1, 2), t(1, 0))])
    st = stats(spark, [(1, 1, 1, "sysstat", "DB time", 1000.0), (1, 1, 2, "sysstat", "DB time", 721000.0)])
    row = counters.average_active_sessions(st, cal).first()
    assert (row["db_time_secs"], row["elapsed_secs"], row["aas"]) == (7200, 3600.0, 2.0)


def test_cpu_utilization_example(spark):
    cal = snaps(spark, [(1, 1, 1, "DB", t(1, 0), t(1, 1), t(1, 0)), (1, 1, 2, "DB", t(1, 1), t(1, 2), t(1, 0))])
    st = stats(
        spark,
        [
            (1, 1, 1, "time_model", "DB CPU", 0.0),
            (1, 1, 1, "time_model", "background cpu time", 0.0),
            (1, 1, 2, "time_model", "DB CPU", 5000e6),
            (1, 1, 2, "time_model", "background cpu time", 760e6),
        ],
    )
    params = spark.createDataFrame(
        [(1, 1, 2, "cpu_count", " 4 ")], "dbid long, instance_number long, snap_id long, parameter_name string, value string"
    )
    row = counters.cpu_utilization(st, cal, params).first()
    assert row["pct"] == pytest.approx(40.0) and row["busy"] is True and row["cpus"] == 4


def test_parameter_changes_example(spark):
    values = ["10", "20", "AUTO", " auto ", None, "5"]
    params = spark.createDataFrame(
        [(1, 1, i + 1, "p", v) for i, v in enumerate(values)],
        "dbid long, instance_number long, snap_id long, parameter_name string, value string",
    )
    cal = snaps(spark, [(1, 1, i + 1, "DB", t(1, i), t(1, i + 1), t(1, 0)) for i in range(6)])
    out = counters.parameter_changes(params, cal, t(2), 7).orderBy("snap_id").collect()
    assert [(r["old_value"], r["new_value"], r["diff"]) for r in out] == [("10", "20", 10), ("20", "auto", None)]


def test_load_profile_nearest_minute_and_copies(spark):
    schema = "dbid long, instance_number long, sample_id long, session_id long, sample_time timestamp, session_state string"
    rows = [
        (1, 1, 1, 1, t(1, 0, 0, 29), "ON CPU"),
        (1, 1, 1, 2, t(1, 0, 0, 29), "WAITING"),
        (1, 1, 1, 2, t(1, 0, 0, 29), "WAITING"),  # re-sent copy
        (1, 1, 2, 1, t(1, 0, 0, 30), "ON CPU"),  # half a minute rounds up
    ]
    out = samples.load_profile(spark.createDataFrame(rows, schema)).orderBy("period").collect()
    assert [(r["period"].minute, r["active"], r["var_to_mean"]) for r in out] == [(0, 2.0, 0.0), (1, 1.0, 0.0)]


def test_redo_chain_gap_example(spark):
    logs = spark.createDataFrame(
        [
            (1, 1, 1, 1, 100, 200, "LOCAL", 1),
            (1, 1, 1, 2, 200, 300, "LOCAL", 1),
            (1, 1, 1, 3, 350, 400, "LOCAL", None),
        ],
        "dbid long, dbinc_key long, thread long, sequence long, first_scn long, next_scn long, dest string, "
        "backup_bs_key long",
    ).withColumn("first_time", F.lit(t(1))).withColumn("next_time", F.lit(t(1))).withColumn(
        "blocks", F.lit(1).cast("long")
    ).withColumn("block_size", F.lit(512).cast("long"))
    base = spark.createDataFrame([(1, 150)], "dbid long, base_scn long")
    gaps = recovery.redo_chain_gaps(base, logs).collect()
    assert [(r["after_sequence"], r["gap_from_scn"], r["gap_to_scn"]) for r in gaps] == [(2, 300, 350)]


def test_standby_lag_example(spark):
    logs = spark.createDataFrame(
        [(1, 1, 10, "LOCAL", None), (1, 1, 8, "s1", "YES"), (1, 1, 7, "s2", "YES"), (1, 1, 9, "s3", "NO")],
        "dbid long, thread long, sequence long, dest string, applied string",
    )
    out = {r["dest"]: r["behind"] for r in recovery.standby_lag(logs).collect()}
    assert out == {"s1": False, "s2": True, "s3": True}


def test_expand_date_ranges_example_and_error(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 6, tzinfo=UTC))],
                               "id long, b timestamp, e timestamp")
    out = [r["at"].day for r in tables.expand_date_ranges(df, "b", "e", 2).orderBy("at").collect()]
    assert out == [3, 5, 7]
    bad = spark.createDataFrame([(1, dt.datetime(2026, 1, 6, tzinfo=UTC), dt.datetime(2026, 1, 1, tzinfo=UTC))],
                                "id long, b timestamp, e timestamp")
    with pytest.raises(Exception):
        tables.expand_date_ranges(bad, "b", "e").collect()


def test_lock_blockers_example(spark):
    lock = "array<struct<type:string,id1:long,id2:long,lmode:long,request:long>>"
    caps = spark.createDataFrame(
        [
            (1, 1, t(1), 10, [("TX", 5, 0, 6, 0)]),  # A holds
            (1, 1, t(1), 11, [("TX", 5, 0, 0, 6)]),  # B waits
            (1, 1, t(1), 12, [("TX", 5, 0, 3, 6)]),  # C converts
            (1, 1, t(1), 13, [("TX", 9, 0, 0, 6)]),  # D waits on nobody
            (1, 1, t(1), 14, None),
        ],
        f"dbid long, instance_number long, captured_at timestamp, sid long, locks {lock}",
    )
    out = {(r["waiter_sid"], r["holder_sid"]) for r in sessions.lock_blockers(caps).collect()}
    assert out == {(11, 10), (13, None)}


def test_blocking_chain_roots_against_brute_force(spark):
    edges = [(1, 2), (2, 3), (4, 2), (5, 6), (6, 5), (7, 8), (7, 9), (9, 10)]
    df = spark.createDataFrame(
        [(1, 1, t(1), w, h) for w, h in edges],
        "dbid long, instance_number long, captured_at timestamp, waiter_sid long, holder_sid long",
    )
    got = {(r["waiter_sid"], r["root_sid"], r["depth"]) for r in sessions.blocking_chain_roots(df).collect()}
    adj: dict[int, list[int]] = {}
    for w, h in edges:
        adj.setdefault(w, []).append(h)

    def paths(node, seen, d):
        for h in adj.get(node, []):
            if h in seen:
                continue
            if h not in adj:
                yield h, d + 1
            else:
                yield from paths(h, seen | {h}, d + 1)

    expected = set()
    for w in adj:
        best: dict[int, int] = {}
        for root, d in paths(w, {w}, 0):
            best[root] = min(d, best.get(root, d))
        expected |= {(w, r, d) for r, d in best.items()} if best else {(w, None, None)}
    assert got == expected


def test_sql_per_execution_divides_by_one(spark):
    st = spark.createDataFrame(
        [(1, 1, 1, "q", 7, 0, 500, 0, 0, 0)],
        "dbid long, instance_number long, snap_id long, sql_id string, plan_hash_value long, executions_delta long, "
        "buffer_gets_delta long, disk_reads_delta long, cpu_time_delta long, elapsed_time_delta long",
    )
    cal = snaps(spark, [(1, 1, 1, "DB", t(1, 0), t(1, 1), t(1, 0))])
    assert statements.sql_per_execution(st, cal, t(2)).first()["gets_pe"] == 500.0


def test_repartitioning_changes_nothing(spark, small):
    from fleetscope.sources.tables import read_table

    ash = read_table(spark, small, "ash_samples")
    a = samples.load_profile(ash).collect()
    b = samples.load_profile(ash.repartition(13, "session_id")).collect()
    assert sorted(a) == sorted(b)


def test_second_database_leaves_first_unchanged(spark, small):
    from fleetscope.sources.tables import read_table

    ash = read_table(spark, small, "ash_samples")
    first = samples.top_cpu_sql(ash, t(3, 23, 59), minutes=600).collect()
    other = ash.withColumn("dbid", F.col("dbid") + 7)
    both = samples.top_cpu_sql(ash.unionByName(other), t(3, 23, 59), minutes=600)
    dbids = {r["dbid"] for r in first}
    assert sorted(first) == sorted(both.where(F.col("dbid").isin(list(dbids))).collect())


def test_snapshot_bounds_hourly_form(spark):
    cal = snaps(spark, [(1, 1, i, "DB", t(1, i), t(1, i + 1), t(1, 0)) for i in range(1, 5)] +
                [(1, 2, 9, "DB", t(1, 1), t(1, 2), t(1, 0))])
    got = {r["instance_number"]: (r["begin_snap"], r["end_snap"])
           for r in counters.snapshot_bounds(cal, t(1, 4, 30), hourly=True).collect()}
    assert got == {1: (2, 3)}


def test_related_sessions_share_the_holder_process(spark):
    caps = spark.createDataFrame(
        [(1, 1, t(1), 10, "P1", "APP", "pool", "INACTIVE", None), (1, 1, t(1), 11, "P1", "APP", "pool", "ACTIVE", "q"),
         (1, 1, t(1), 12, "P2", "APP", "web", "ACTIVE", "r")],
        "dbid long, instance_number long, captured_at timestamp, sid long, paddr string, username string, "
        "osuser string, status string, sql_id string",
    ).withColumns({"serial": F.lit(1).cast("long"), "logon_time": F.col("captured_at")})
    blockers = spark.createDataFrame([(1, 1, t(1), 12, 10)],
                                     "dbid long, instance_number long, captured_at timestamp, waiter_sid long, holder_sid long")
    got = [(r["blocker_sid"], r["related_sid"]) for r in sessions.related_sessions(blockers, caps).collect()]
    assert got == [(10, 11)]


def test_blocking_chain_roots_on_real_captures_match_python_walk(spark, data_dir):
    import os

    from fleetscope.sources.tables import read_table

    caps = read_table(spark, os.path.join(data_dir, "sf0.01"), "session_captures")
    blockers = sessions.lock_blockers(caps)
    got = {tuple(r) for r in sessions.blocking_chain_roots(blockers).collect()}
    edges: dict = {}
    for r in blockers.where("holder_sid IS NOT NULL AND holder_sid <> waiter_sid").collect():
        edges.setdefault((r["dbid"], r["instance_number"], r["captured_at"]), {}).setdefault(r["waiter_sid"], set()).add(r["holder_sid"])
    expected = set()
    for cap, adj in edges.items():
        for start in adj:
            depth, frontier, roots = {start: 0}, [start], {}
            while frontier:
                nxt = []
                for node in frontier:
                    for h in sorted(adj.get(node, ())):
                        if h in depth:
                            continue
                        depth[h] = depth[node] + 1
                        (nxt.append(h) if h in adj else roots.__setitem__(h, depth[h]))
                frontier = nxt
            expected |= {(*cap, start, r, d) for r, d in roots.items()} or {(*cap, start, None, None)}
    assert got == expected and len(got) > 0


def test_assemble_sql_text_round_trip(spark, small):
    from fleetscope.sources.tables import read_table

    texts = read_table(spark, small, "sql_texts").groupBy("dbid", "sql_id").agg(F.min("sql_text").alias("sql_text"))
    # Split every text into numbered 64-character pieces and shuffle them.
    n = F.greatest(F.ceil(F.length("sql_text") / 64), F.lit(1)).cast("int")
    pieces = texts.select(
        "dbid", "sql_id", "sql_text", F.explode(F.sequence(F.lit(0), n - 1)).alias("piece")
    ).select("dbid", "sql_id", "piece", F.substring("sql_text", F.col("piece") * 64 + 1, 64).alias("sql_text"))
    pieces = pieces.repartition(7, "piece")
    got = statements.assemble_sql_text(pieces)
    assert got.exceptAll(texts).count() == 0 and texts.exceptAll(got).count() == 0
    odd = spark.createDataFrame([(1, "a", 2, "c  "), (1, "a", 1, " b"), (1, "a", 10, "d")],
                                "dbid long, sql_id string, piece long, sql_text string")
    assert statements.assemble_sql_text(odd).first()["sql_text"] == " bc  d"


def test_blocking_chain_of_1500_waiters_and_a_cycle(spark):
    """Made-up locks: session n waits on n + 1 up to session 1500, and two sessions wait on each other."""
    rows = [(1, 1, t(1), n, n + 1) for n in range(1500)] + [(1, 1, t(1), 9001, 9002), (1, 1, t(1), 9002, 9001)]
    blockers = spark.createDataFrame(rows, "dbid long, instance_number long, captured_at timestamp, waiter_sid long, holder_sid long")
    got = {r["waiter_sid"]: (r["root_sid"], r["depth"]) for r in sessions.blocking_chain_roots(blockers).collect()}
    assert got == {n: (1500, 1500 - n) for n in range(1500)} | {9001: (None, None), 9002: (None, None)}


def test_spike_over_a_constant_baseline_is_an_anomaly(spark):
    from fleetscope.operators import fleet
    from fleetscope.sources.schemas import SCHEMAS

    # Made-up samples: two sessions at noon each day, but five on the last day.
    rows, empty = [], {f.name: None for f in SCHEMAS["ash_samples"].fields}
    for day in range(1, 7):
        for sid in range(5 if day == 6 else 2):
            at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
            rows.append(empty | {"dbid": 1, "instance_number": 1, "sample_id": day, "session_id": sid, "sample_time": at, "session_state": "ON CPU"})
    ash = spark.createDataFrame(rows, SCHEMAS["ash_samples"])
    stats, snaps = (spark.createDataFrame([], SCHEMAS[name]) for name in ("stat_values", "db_snapshots"))
    found = fleet.load_anomalies(ash, stats, snaps).where("anomaly").collect()
    assert [r["active"] for r in found] == [5.0]
