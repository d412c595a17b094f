"""Fleet-wide views that combine several telemetry sources, approximate
aggregates for very large histories, and load baselines."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.exprs import as_timestamp, dedupe, seconds_between
from fleetscope.operators import counters, recovery, samples, sessions

INSTANCE = ["dbid", "instance_number"]


def approx_sql_sessions(ash: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct sessions per statement and UTC day, fleet-wide.

    A session is ``(instance, session_id, session_serial)``. HyperLogLog
    sketches merge map-side, so a statement holding a large share of rows
    costs one sketch per task, never a set of its sessions. A sketch takes a few
    bytes a session until it is full, so the many statements with few sessions
    need little memory. ``rsd`` is the relative standard error (2% by default).
    """
    session = F.xxhash64("instance_number", "session_id", "session_serial")
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)  # the error is 1.04 / sqrt(2^size)
    return (
        ash.where(F.col("sql_id").isNotNull())
        .groupBy("dbid", "sql_id", F.to_date("sample_time").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(session, size)).alias("sessions"))
    )


def load_percentiles(ash: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of active sessions per
    sample, per instance and UTC hour. ``accuracy`` 10000 bounds the rank
    error to 0.01% of the hour's samples."""
    per_sample = samples.per_sample_counts(ash)
    q = F.percentile_approx("active", [0.5, 0.95, 0.99], accuracy)
    out = per_sample.groupBy(*INSTANCE, F.date_trunc("hour", "sample_time").alias("hour")).agg(q.alias("q"))
    return out.select(
        *INSTANCE,
        "hour",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def hourly_load(ash: DataFrame) -> DataFrame:
    """Mean active sessions per sample per instance and UTC hour."""
    per_sample = samples.per_sample_counts(ash)
    return per_sample.groupBy(*INSTANCE, F.date_trunc("hour", "sample_time").alias("hour")).agg(
        F.avg("active").alias("active"), F.count(F.lit(1)).alias("samples")
    )


def load_anomalies(ash: DataFrame, stats: DataFrame, snapshots: DataFrame, z_limit: float = 3.0, min_history: int = 3) -> DataFrame:
    """Flag instance-hours whose load departs from their learned baseline.

    The baseline of an hour is the same hour of the same weekday in other
    weeks when at least ``min_history`` such hours exist, else the same hour
    of the day on other days. Each hour is left out of its own baseline
    (sums minus the hour itself), so one spike cannot hide itself. An hour
    is anomalous when ``|z| > z_limit``, or when it departs at all from at
    least ``min_history`` hours that were all alike. The database-time rate from the
    counters is attached as a second view of the same load.
    """
    hours = hourly_load(ash).withColumn("hod", F.hour("hour")).withColumn("dow", F.dayofweek("hour"))

    def loo(keys: list[str], prefix: str):
        w = Window.partitionBy(*keys)
        n = F.count(F.lit(1)).over(w) - 1
        s = F.sum("active").over(w) - F.col("active")
        ss = F.sum(F.col("active") * F.col("active")).over(w) - F.col("active") * F.col("active")
        mean = F.try_divide(s, n)
        var = F.try_divide(ss - n * mean * mean, n - 1)
        return [n.alias(f"{prefix}_n"), mean.alias(f"{prefix}_mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias(f"{prefix}_std")]

    hours = hours.select("*", *loo([*INSTANCE, "hod"], "d"))
    hours = hours.select("*", *loo([*INSTANCE, "dow", "hod"], "w"))
    weekly = F.col("w_n") >= min_history
    mean = F.when(weekly, F.col("w_mean")).otherwise(F.col("d_mean"))
    std = F.when(weekly, F.col("w_std")).otherwise(F.col("d_std"))
    history = F.when(weekly, F.col("w_n")).otherwise(F.col("d_n"))
    departs = (history >= min_history) & (std == 0) & (F.abs(F.col("active") - mean) > 1e-6)
    scored = hours.select(
        *INSTANCE,
        "hour",
        "active",
        "samples",
        F.when(weekly, F.lit("weekly")).otherwise(F.lit("daily")).alias("baseline"),
        mean.alias("baseline_mean"),
        std.alias("baseline_std"),
        departs.alias("_departs"),
    ).withColumn("z", F.when(F.col("baseline_std") > 0, (F.col("active") - F.col("baseline_mean")) / F.col("baseline_std")))
    aas = counters.average_active_sessions(stats, snapshots).select(
        *INSTANCE, F.date_trunc("hour", "end_interval_time").alias("hour"), F.col("aas").alias("db_time_aas")
    ).groupBy(*INSTANCE, "hour").agg(F.avg("db_time_aas").alias("db_time_aas"))
    return scored.join(aas, [*INSTANCE, "hour"], "left").withColumn(
        "anomaly", F.coalesce(F.abs(F.col("z")) > z_limit, F.lit(False)) | F.coalesce("_departs", F.lit(False))
    ).drop("_departs")


def standby_alerts_daily(redo_logs: DataFrame) -> DataFrame:
    """Standby alert per database, destination and day, evaluated at the end
    of each UTC day over that day's 24 hours (completion in ``(day, day+1]``).

    The same rules as ``standby_health``, computed for every day in one
    aggregation instead of one run per day.
    """
    rows = redo_logs.where(F.col("dest") != "LOCAL").distinct()
    day = F.to_date(F.col("completion_time") - F.make_dt_interval(secs=F.lit(0.000001)))
    rows = rows.where(F.col("completion_time").isNotNull()).withColumn("day", day)
    end = F.to_timestamp(F.date_add(F.col("day"), 1))
    applied = F.col("applied") == "YES"
    agg = rows.groupBy("dbid", "dest", "day").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(applied).alias("applied_logs"),
        F.max("next_time").alias("_gen"),
        F.max("completion_time").alias("_arch"),
        F.max(F.when(applied, F.col("completion_time"))).alias("_applied"),
    )
    alert = (
        (F.col("logs") > F.col("applied_logs") + 1)
        | F.coalesce(seconds_between(F.col("_gen"), end) > 7200, F.lit(False))
        | F.coalesce(seconds_between(F.col("_arch"), end) > 4800, F.lit(False))
        | F.coalesce(seconds_between(F.col("_applied"), end) > 3600, F.lit(False))
    )
    return agg.select("dbid", "dest", "day", alert.alias("alert"))


def fleet_daily_health(
    ash: DataFrame,
    stats: DataFrame,
    snapshots: DataFrame,
    params: DataFrame,
    redo_logs: DataFrame,
    datafiles: DataFrame,
    backup_files: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """One row per database and day with samples: peak hourly load, CPU use,
    top wait event, standby alert and recoverability status.

    Each part is its own aggregate keyed by ``(dbid, day)``; the parts are
    joined at that grain, so the wide join is over a few rows per database
    and day, not over the facts. Samples are read and freed of copies once.
    """
    # Both uses of the samples need the same filters and columns to share one scan and exchange.
    active = ash.where(F.col("dbid").isNotNull()).select(*samples.SAMPLE_KEY, "sample_time", "session_state", "event")
    active = dedupe(active, samples.SAMPLE_KEY)
    hourly = samples.load_profile(active, grain="hour", dedupe_copies=False)
    peak = hourly.groupBy("dbid", F.to_date("period").alias("day")).agg(F.max("active").alias("peak_active"))
    cpu = counters.cpu_utilization_daily(stats, snapshots, params).groupBy("dbid", "day").agg(
        F.avg("pct").alias("cpu_pct")
    )
    waits = active.groupBy("dbid", F.to_date("sample_time").alias("day"), "event").agg(F.count_if(F.col("session_state") == "WAITING").alias("n"))
    waited = F.when((F.col("n") > 0) & F.col("event").isNotNull(), F.struct((-F.col("n")).alias("less"), "event"))
    days = waits.groupBy("dbid", "day").agg(F.min(waited)["event"].alias("top_event"))
    standby = standby_alerts_daily(redo_logs).groupBy("dbid", "day").agg(
        F.max(F.col("alert").cast("int")).cast("boolean").alias("standby_alert")
    )
    pitr = as_timestamp(as_of) - F.make_dt_interval(hours=F.lit(1))
    status = recovery.recoverability(datafiles, backup_files, redo_logs, pitr).select("dbid", "status")
    return (
        days.join(peak, ["dbid", "day"], "left")
        .join(cpu, ["dbid", "day"], "left")
        .join(standby, ["dbid", "day"], "left")
        .join(status, "dbid", "left")
        .select(
            "dbid",
            "day",
            "peak_active",
            "cpu_pct",
            "top_event",
            F.coalesce(F.col("standby_alert"), F.lit(False)).alias("standby_alert"),
            "status",
        )
    )


def incident_timeline(snapshots: DataFrame, params: DataFrame, captures: DataFrame) -> DataFrame:
    """Restarts, configuration changes and blocked sessions of each instance, in time order.

    Shows what came before a problem. ``kind`` is ``RESTART``, ``PARAMETER``
    (``subject`` is the parameter, ``detail`` its old and new value) or
    ``BLOCKED`` (``detail`` is the number of sessions that wait for a held
    lock). Startups before an instance's first snapshot are left out.
    """
    cal, none = counters.calendar(snapshots), F.lit(None).cast("string")

    def events(rows: DataFrame, at: str, kind: str, subject: Column, detail: Column) -> DataFrame:
        return rows.select(*INSTANCE, F.col(at).alias("happened_at"), F.lit(kind).alias("kind"), subject.alias("subject"), detail.alias("detail"))

    starts = cal.groupBy(*INSTANCE, "startup_time").agg(F.min("begin_interval_time").alias("_begin"))
    first = F.min("_begin").over(Window.partitionBy(*INSTANCE))
    restarts = starts.withColumn("_first", first).where(F.col("startup_time") >= F.col("_first"))
    always = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    ends = cal.select(*INSTANCE, "snap_id", "end_interval_time")
    changes = counters.parameter_changes(params, snapshots, always, 0).join(ends, [*INSTANCE, "snap_id"])
    blocked = sessions.lock_blockers(captures).where(F.col("holder_sid").isNotNull())
    blocked = blocked.groupBy(*sessions.P).agg(F.count_distinct("waiter_sid").cast("string").alias("_waiting"))
    return (
        events(restarts, "startup_time", "RESTART", none, none)
        .unionByName(events(changes, "end_interval_time", "PARAMETER", F.col("parameter_name"), F.concat_ws(" -> ", "old_value", "new_value")))
        .unionByName(events(blocked, "captured_at", "BLOCKED", none, F.col("_waiting")))
        .orderBy("dbid", "happened_at")
    )


def sample_load_generator(ash: DataFrame, start: dt.datetime, hours: int = 24, sample_secs: int = 10, seed: int = 7) -> DataFrame:
    """Stand-in session samples shaped like each instance's load.

    Learns, per instance and hour of day, the mean active sessions per
    sample and the on-CPU share, and per instance the mix of wait events;
    then emits samples every ``sample_secs`` for ``hours`` from ``start``
    with that many sessions (randomly rounded so the mean is kept) and
    states and events drawn from the learned mix. Used to size jobs and
    clusters before real data arrives. Work is spread by instance and
    sample; nothing is collected to the driver.
    """
    per_sample = samples.per_sample_counts(ash)
    shape = per_sample.groupBy(*INSTANCE, F.hour("sample_time").alias("hod")).agg(
        F.avg("active").alias("mean_active"),
        F.try_divide(F.sum("cpu"), F.sum("active")).alias("cpu_share"),
    )
    mix = (
        ash.where((F.col("session_state") == "WAITING") & F.col("event").isNotNull())
        .groupBy(*INSTANCE, "event", "wait_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(*INSTANCE).orderBy(F.col("n").desc(), "event").rowsBetween(Window.unboundedPreceding, 0)
    mix = mix.withColumn("cum", F.sum("n").over(w) / F.sum("n").over(Window.partitionBy(*INSTANCE)))
    events = mix.groupBy(*INSTANCE).agg(
        F.array_sort(F.collect_list(F.struct("cum", "event", "wait_class"))).alias("events")
    )
    n_samples = int(hours * 3600 // sample_secs)
    t0 = as_timestamp(start)
    grid = shape.select(*INSTANCE).distinct().select(
        *INSTANCE, F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))).alias("k")
    )
    grid = grid.withColumn("sample_time", t0 + F.make_dt_interval(secs=(F.col("k") * sample_secs).cast("double")))
    grid = grid.withColumn("hod", F.hour("sample_time")).join(shape, [*INSTANCE, "hod"], "left")
    mean = F.coalesce(F.col("mean_active"), F.lit(0.0))
    count = (F.floor(mean) + F.when(F.rand(seed) < mean - F.floor(mean), 1).otherwise(0)).cast("int")
    sessions = grid.withColumn("n", count).where(F.col("n") > 0).select(
        *INSTANCE, F.col("k").alias("sample_id"), "sample_time", "cpu_share",
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("session_id"),
    )
    sessions = (
        sessions.join(events, INSTANCE, "left")
        .withColumn("_cpu_draw", F.rand(seed + 1))
        .withColumn("_event_draw", F.rand(seed + 2))
    )
    waiting = (F.col("_cpu_draw") >= F.coalesce(F.col("cpu_share"), F.lit(1.0))) & F.col("events").isNotNull()
    picked = F.filter("events", lambda e: e["cum"] >= F.col("_event_draw"))[0]
    return sessions.select(
        *INSTANCE,
        F.col("sample_id").cast("long"),
        "sample_time",
        F.col("session_id").cast("long"),
        F.when(waiting, F.lit("WAITING")).otherwise(F.lit("ON CPU")).alias("session_state"),
        F.when(waiting, picked["event"]).alias("event"),
        F.when(waiting, picked["wait_class"]).alias("wait_class"),
    )
