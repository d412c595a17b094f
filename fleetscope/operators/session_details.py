"""Reports on what captured sessions did: time, scans, undo, refreshes and parallel work.

Statistics and waits are totals since logon. All joins carry the capture key
``P``, since session ids are only unique within one capture of an instance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

P = ["dbid", "instance_number", "captured_at"]

CPU_STAT = "CPU used by this session"
SCAN_STATS = {
    "short_scans": "table scans (short tables)",
    "long_scans": "table scans (long tables)",
    "blocks": "table scan blocks gotten",
}


def session_time_profile(stats: DataFrame, waits: DataFrame) -> DataFrame:
    """Seconds that each session spent on CPU and in each wait event, idle ones included."""
    cpu = stats.where(F.col("stat_name") == CPU_STAT).select(
        *P, "sid", F.lit("CPU").alias("time_source"), (F.col("value") / 100.0).alias("secs")
    )
    return cpu.unionByName(
        waits.select(*P, "sid", F.col("event").alias("time_source"), (F.col("time_waited") / 100.0).alias("secs"))
    )


def full_scan_sessions(sessions: DataFrame, stats: DataFrame) -> DataFrame:
    """Sessions with long table scans: short and long scans, blocks, and
    ``(blocks - 5 x short) / long`` blocks per long scan."""
    scans = stats.where(F.col("stat_name").isin(list(SCAN_STATS.values()))).groupBy(*P, "sid").agg(
        *[F.sum(F.when(F.col("stat_name") == name, F.col("value"))).alias(c) for c, name in SCAN_STATS.items()]
    )
    out = sessions.select(*P, "sid", "username", "program").join(scans.where(F.col("long_scans") > 0), [*P, "sid"])
    per_scan = (F.col("blocks") - 5 * F.coalesce(F.col("short_scans"), F.lit(0))) / F.col("long_scans")
    return out.withColumn("blocks_per_long_scan", per_scan)


def parallel_session_waits(sessions: DataFrame, px_sessions: DataFrame, waits: DataFrame) -> DataFrame:
    """Wait totals of the coordinator and the workers of each parallel execution.

    A session is ``QC`` when it has no coordinator or is its own, otherwise
    ``WORKER``. ``sql_id`` is the statement that the coordinator was running.
    """
    qcsid = F.coalesce("qcsid", "sid")
    role = F.when(qcsid == F.col("sid"), F.lit("QC")).otherwise(F.lit("WORKER"))
    members = px_sessions.select(*P, "sid", qcsid.alias("qcsid"), role.alias("role"))
    running = sessions.select(*P, F.col("sid").alias("qcsid"), "sql_id", "sql_child_number")
    return (
        members.join(waits.select(*P, "sid", "event", "total_waits", "time_waited"), [*P, "sid"])
        .groupBy(*P, "qcsid", "role", "event")
        .agg(
            F.count_distinct("sid").alias("sessions"),
            F.sum("total_waits").alias("waits"),
            (F.sum("time_waited") / 100.0).alias("secs"),
        )
        .join(running, [*P, "qcsid"], "left")
    )


def long_operations(longops: DataFrame) -> DataFrame:
    """Unfinished long-running operations, most time remaining first. Operations
    without an estimate of the time left come last. Where the total is unknown
    (null or 0), an operation without an estimate counts as unfinished."""
    no_total = F.coalesce(F.col("totalwork"), F.lit(0)) == 0
    unfinished = (F.col("sofar") < F.col("totalwork")) | (no_total & F.col("time_remaining").isNull())
    return longops.where(unfinished).select(
        *P, "sid", "serial", "opname", "sofar", "totalwork",
        F.try_divide(F.lit(100.0) * F.col("sofar"), F.col("totalwork")).alias("pct_done"), "time_remaining",
    ).orderBy(F.col("time_remaining").desc_nulls_last(), *P, "sid")


def undo_by_session(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Undo kilobytes and records of each session's open transaction."""
    open_ones = transactions.select(
        *P, F.col("addr").alias("taddr"), "undo_segment", "used_urec",
        (F.col("used_ublk") * F.col("block_size") / 1024.0).alias("undo_kb"),
    )
    return sessions.select(*P, "sid", "serial", "username", "program", "taddr").join(open_ones, [*P, "taddr"]).drop("taddr")


def undo_by_sql(undo: DataFrame, texts: DataFrame, block_kb: int = 8) -> DataFrame:
    """Per longest-running statement: active undo summed over the intervals that it
    led, peak unexpired undo, peak tuned retention and the last such interval's end."""
    led = undo.where(F.col("maxqueryid").isNotNull()).groupBy("dbid", F.col("maxqueryid").alias("sql_id")).agg(
        (F.sum("activeblks") * block_kb / 1024.0).alias("active_mb"),
        (F.max("unexpiredblks") * block_kb / 1024.0).alias("peak_unexpired_mb"),
        F.max("tuned_undoretention").alias("peak_retention_secs"),
        F.max("end_time").alias("latest"),
    )
    text = texts.groupBy("dbid", "sql_id").agg(F.min("sql_text").alias("sql_text"))
    return led.join(text, ["dbid", "sql_id"], "left")


def refresh_progress(refreshes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Materialized views being refreshed by sessions that still exist, with the
    kind of refresh, its phase and the rows changed so far."""
    live = sessions.select(*P, "sid", "serial")
    running = refreshes.where(F.col("activity_type") == 6).join(live, [*P, "sid", "serial"], "left_semi")
    return running.select(
        *P, "sid", "serial", "view_owner", "view_name",
        F.when(F.col("refresh_type") == 1, F.lit("FAST")).when(F.col("refresh_type") == 2, F.lit("COMPLETE")).alias("kind"),
        F.when(F.col("group_state") == 1, F.lit("SETUP")).when(F.col("group_state") == 2, F.lit("INSTANTIATE"))
        .when(F.col("group_state") == 3, F.lit("WRAP-UP")).alias("state"),
        (F.col("inserts") + F.col("updates") + F.col("deletes")).alias("rows"),
    )
