"""Every recoverability status on a small made-up catalog, plus consistency
of the fleet health row with the jobs it combines."""

from __future__ import annotations

import datetime as dt

from fleetscope.operators import recovery

UTC = dt.timezone.utc
PITR = dt.datetime(2026, 3, 10, 12, tzinfo=UTC)

DF_SCHEMA = ("dbid long, dbinc_key long, file_id long, file_name string, tablespace_name string, status string, "
             "create_scn long, drop_scn long, read_only boolean, bytes long, free_bytes long")
BK_SCHEMA = ("dbid long, dbinc_key long, file_id long, tablespace_name string, read_only boolean, create_scn long, "
             "ckp_scn long, ckp_time timestamp, backup_type string, incr_level long, incr_scn long, bs_key long, "
             "piece_handle string, piece_status string, start_time timestamp, completion_time timestamp, "
             "piece_bytes long, block_size long, blocks long")
LOG_SCHEMA = ("dbid long, dbinc_key long, thread long, sequence long, first_scn long, next_scn long, "
              "first_time timestamp, next_time timestamp, dest string, archived string, applied string, "
              "completion_time timestamp, blocks long, block_size long, name string, backup_bs_key long")


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def files(db, n=2):
    return [(db, 1, f, f"f{f}", "USERS", "ONLINE", 1, None, False, 100, 10) for f in range(1, n + 1)]


def full(db, f, scn, when, bs=100):
    return (db, 1, f, "USERS", False, 1, scn, when, "D", 0, 0, bs, f"h{bs}", "A", when, when, 1000, 8192, 10)


def log(db, seq, first, nxt, first_time, backed=True, thread=1):
    return (db, 1, thread, seq, first, nxt, first_time, first_time + dt.timedelta(hours=1), "LOCAL", "YES", None,
            first_time + dt.timedelta(hours=1), 10, 512, f"l{seq}", 1 if backed else None)


def test_every_status(spark):
    dfs, bks, logs = [], [], []
    # 1 MISSING_BACKUP: file 2 has no full backup.
    dfs += files(1)
    bks += [full(1, 1, 1000, t(9))]
    # 2 NO_START_LOG: inconsistent baseline, no log covers it.
    dfs += files(2)
    bks += [full(2, 1, 1000, t(9)), full(2, 2, 1100, t(9))]
    logs += [log(2, 50, 5000, 6000, t(9))]
    # 3 BACKUP_GAP: gap among backed-up logs.
    dfs += files(3)
    bks += [full(3, 1, 1000, t(9)), full(3, 2, 1100, t(9))]
    logs += [log(3, 1, 900, 1200, t(9)), log(3, 2, 1300, 1400, t(9, 1)), log(3, 3, 1400, 1500, t(10, 13))]
    # 4 ARCHIVE_GAP: gap after the last backed-up log.
    dfs += files(4)
    bks += [full(4, 1, 1000, t(9)), full(4, 2, 1100, t(9))]
    logs += [log(4, 1, 900, 1200, t(9)), log(4, 2, 1200, 1300, t(9, 1), backed=False),
             log(4, 3, 1350, 1400, t(10, 13), backed=False)]
    # 5 PITR_UNREACHABLE: chain intact but ends before the target.
    dfs += files(5)
    bks += [full(5, 1, 1000, t(9)), full(5, 2, 1100, t(9))]
    logs += [log(5, 1, 900, 1200, t(9)), log(5, 2, 1200, 1300, t(9, 5), backed=False)]
    # 6 OK: intact chain past the target.
    dfs += files(6)
    bks += [full(6, 1, 1000, t(9)), full(6, 2, 1100, t(9))]
    logs += [log(6, 1, 900, 1200, t(9)), log(6, 2, 1200, 1300, t(10, 13), backed=False)]
    # 7 OK without logs: a consistent baseline at the target.
    dfs += files(7)
    bks += [full(7, 1, 1000, t(10, 12)), full(7, 2, 1000, t(10, 12))]
    out = recovery.recoverability(
        spark.createDataFrame(dfs, DF_SCHEMA), spark.createDataFrame(bks, BK_SCHEMA),
        spark.createDataFrame(logs, LOG_SCHEMA), PITR,
    )
    got = {r["dbid"]: r["status"] for r in out.collect()}
    assert got == {1: "MISSING_BACKUP", 2: "NO_START_LOG", 3: "BACKUP_GAP", 4: "ARCHIVE_GAP",
                   5: "PITR_UNREACHABLE", 6: "OK", 7: "OK"}


def test_restore_chain_levels(spark):
    dfs = files(1, 1)
    bks = [
        full(1, 1, 1000, t(1), bs=10),
        full(1, 1, 2000, t(8), bs=20),
        (1, 1, 1, "USERS", False, 1, 2500, t(9), "I", 1, 2000, 30, "h30", "A", t(9), t(9), 10, 8192, 1),
        (1, 1, 1, "USERS", False, 1, 2600, t(10), "I", 1, 1500, 40, "h40", "A", t(10), t(10), 10, 8192, 1),
        (1, 1, 1, "USERS", False, 1, 2700, t(10), "I", 1, 2000, 50, "h50", "X", t(10), t(10), 10, 8192, 1),
    ]
    chain = recovery.restore_chain(spark.createDataFrame(dfs, DF_SCHEMA), spark.createDataFrame(bks, BK_SCHEMA))
    assert {(r["level"], r["bs_key"]) for r in chain.collect()} == {(0, 20), (1, 30)}


def test_read_telemetry_csv_and_target_filter(spark, scratch):
    from fleetscope.sources.tables import database_names, for_target, read_telemetry
    from fleetscope.operators.tables import number_series

    # Made-up calendar rows written as CSV with an empty-string name.
    path = f"{scratch}/cal.csv"
    with open(path, "w") as f:
        f.write("dbid,instance_number,snap_id,db_name,begin_interval_time,end_interval_time,startup_time\n")
        f.write("1,1,5,,2026-03-01 00:00:00,2026-03-01 01:00:00,2026-02-01 00:00:00\n")
        f.write("2,1,6,PROD,2026-03-01 00:00:00,2026-03-01 01:00:00,2026-02-01 00:00:00\n")
    cal = read_telemetry(spark, "db_snapshots", path, "csv")
    assert [r["db_name"] for r in cal.orderBy("dbid").collect()] == [None, "PROD"]
    assert [r["dbid"] for r in for_target(cal, database_names(cal), "pro%").collect()] == [2]
    assert [r["n"] for r in number_series(spark, 3).collect()] == [1, 2, 3]
