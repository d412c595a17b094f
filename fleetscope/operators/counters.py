"""Counter time series: deltas, rates, trends and configuration changes.

Cumulative counters are stored per snapshot and fall back to zero when an
instance restarts. ``counter_deltas`` turns them into per-interval
increments under one of four policies; every report here builds on it.
Windows are always partitioned by the full series key (database, instance,
source and name), so the sort that feeds ``lag`` is spread across tasks by
series rather than held in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.exprs import (
    as_number,
    as_timestamp,
    minus_seconds,
    reset_delta,
    round_half_up,
    seconds_between,
    share,
)

K = ["dbid", "instance_number", "snap_id"]
INSTANCE = ["dbid", "instance_number"]
STAT_SERIES = ["dbid", "instance_number", "stat_source", "stat_name"]
WAIT_SERIES = ["dbid", "instance_number", "event_name"]


def counter_deltas(
    df: DataFrame,
    keys: Sequence[str] = STAT_SERIES,
    order: str = "snap_id",
    values: Sequence[str] = ("value",),
    first: str = "none",
    adjacent_only: bool = True,
    keep_prev: bool = False,
) -> DataFrame:
    """Per-interval increments of cumulative counters.

    Per series (``keys``) ordered by ``order``, ``prev`` is the value at the
    nearest lower ``order`` present. A fall below ``prev`` is a reset and the
    increment is the new value itself; otherwise it is ``value - prev``.

    Policies:

    - ``first``: what the first row of a series (no ``prev``) gives:
      ``'none'`` drops it, ``'zero'`` gives 0, ``'null'`` gives NULL and
      ``'value'`` gives the whole value.
    - ``adjacent_only``: when true, only rows whose ``prev`` is exactly one
      ``order`` step lower keep their delta; rows after a gap are handled like
      first rows. When false, gaps are bridged.

    Exact repeated rows count once. With one value the result column is
    ``delta``; with several it is ``<value>_delta`` for each.
    """
    if first not in ("none", "zero", "null", "value"):
        raise ValueError("first must be one of none, zero, null, value")
    keys = list(keys)
    values = list(values)
    # Copies are exact, so they are dropped on all columns by an aggregate
    # that combines map-side; the window then sees one row per snapshot.
    df = df.dropDuplicates(df.columns)
    w = Window.partitionBy(*keys).orderBy(order)
    prev_order = F.lag(order).over(w)
    df = df.withColumn("_prev_order", prev_order)
    for v in values:
        df = df.withColumn(f"_prev_{v}", F.lag(v).over(w))
    has_prev = F.col("_prev_order").isNotNull()
    if adjacent_only:
        has_prev = has_prev & (F.col("_prev_order") == F.col(order) - 1)
    out_names = ["delta"] if len(values) == 1 else [f"{v}_delta" for v in values]
    for v, name in zip(values, out_names):
        real = reset_delta(F.col(v), F.col(f"_prev_{v}"))
        if first == "zero":
            fallback: Column = F.lit(0).cast(df.schema[v].dataType)
        elif first == "value":
            fallback = F.col(v)
        else:
            fallback = F.lit(None).cast(df.schema[v].dataType)
        df = df.withColumn(name, F.when(has_prev, real).otherwise(fallback))
        if keep_prev:
            df = df.withColumn(f"prev_{v}", F.when(has_prev, F.col(f"_prev_{v}")))
    if first == "none":
        df = df.where(has_prev)
    return df.drop("_prev_order", *[f"_prev_{v}" for v in values])


def stat_deltas(stats: DataFrame, source: str | None, names: Sequence[str] | None, **kw) -> DataFrame:
    """``counter_deltas`` over a subset of ``stat_values``.

    Filtering by source and name first is pushed to the Parquet scan and,
    because it is on the window's partition keys, it is also valid before
    the ``lag``.
    """
    rows = stats
    if source is not None:
        rows = rows.where(F.col("stat_source") == source)
    if names is not None:
        rows = rows.where(F.col("stat_name").isin(list(names)))
    return counter_deltas(rows, **kw)


def calendar(snapshots: DataFrame) -> DataFrame:
    """The snapshot calendar with re-sent copies (exact copies) removed."""
    return snapshots.dropDuplicates(snapshots.columns)


def _elapsed(cal: DataFrame) -> DataFrame:
    return cal.select(
        *K,
        "begin_interval_time",
        "end_interval_time",
        seconds_between("begin_interval_time", "end_interval_time").alias("elapsed_secs"),
    )


def with_previous_snapshot(cal: DataFrame) -> DataFrame:
    """Calendar rows whose ``snap_id - 1`` is also in the calendar.

    A semi join against the calendar shifted by one keeps this a hash join on
    the full key rather than a window over each instance's whole history.
    """
    shifted = cal.select("dbid", "instance_number", (F.col("snap_id") + 1).alias("snap_id"))
    return cal.join(shifted, K, "left_semi")


def average_active_sessions(stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Database time and average active sessions per adjacent snapshot pair.

    ``DB time`` from the system statistics is in centiseconds. The interval
    is the snapshot's own begin-to-end time, not an assumed hour.
    """
    deltas = stat_deltas(stats, "sysstat", ["DB time"])
    cal = _elapsed(with_previous_snapshot(calendar(snapshots)))
    secs = round_half_up(F.col("delta") / 100.0, 0).cast("long")
    return deltas.join(cal, K).select(
        *K,
        "end_interval_time",
        secs.alias("db_time_secs"),
        "elapsed_secs",
        round_half_up(F.try_divide(secs, F.col("elapsed_secs")), 1).alias("aas"),
    )


def parameter_values(params: DataFrame, name: str, alias: str) -> DataFrame:
    return params.where(F.col("parameter_name") == name).select(*K, as_number("value").alias(alias)).dropDuplicates(K)


def cpu_per_snapshot(stats: DataFrame, snapshots: DataFrame, params: DataFrame) -> DataFrame:
    """Database CPU seconds, elapsed seconds and CPU count per snapshot."""
    deltas = stat_deltas(stats, "time_model", ["DB CPU", "background cpu time"])
    cpu = deltas.groupBy(*K).agg(
        (F.sum("delta") / 1e6).alias("cpu_secs"), F.count(F.lit(1)).alias("_parts")
    ).where(F.col("_parts") == 2)
    cal = _elapsed(calendar(snapshots))
    cpus = parameter_values(params, "cpu_count", "cpus")
    return cpu.join(cal, K, "left").join(cpus, K, "left").select(
        *K, "begin_interval_time", "cpu_secs", "elapsed_secs", "cpus"
    )


def cpu_utilization(stats: DataFrame, snapshots: DataFrame, params: DataFrame, threshold: float = 40) -> DataFrame:
    """Database CPU as a percentage of available CPU seconds, per snapshot.

    Foreground (``DB CPU``) plus background CPU over elapsed seconds times
    CPUs; flagged ``busy`` at or above ``threshold``.
    """
    snap = cpu_per_snapshot(stats, snapshots, params)
    pct = F.when(
        F.col("cpus").isNotNull() & (F.col("cpus") != 0),
        F.try_divide(F.lit(100.0) * F.col("cpu_secs"), F.col("elapsed_secs") * F.col("cpus")),
    )
    return snap.select(*K, "cpu_secs", "elapsed_secs", "cpus", pct.alias("pct")).withColumn(
        "busy", F.col("pct") >= F.lit(threshold)
    )


def cpu_utilization_daily(
    stats: DataFrame, snapshots: DataFrame, params: DataFrame, threshold: float = 40
) -> DataFrame:
    """Per instance and UTC day: CPU use as a ratio of sums, with the peak.

    ``busy`` when the day's busiest snapshot reached ``threshold``, which a
    day's average can hide.
    """
    snap = cpu_per_snapshot(stats, snapshots, params)
    pct = F.when(
        F.col("cpus").isNotNull() & (F.col("cpus") != 0),
        F.try_divide(F.lit(100.0) * F.col("cpu_secs"), F.col("elapsed_secs") * F.col("cpus")),
    )
    snap = snap.withColumn("pct", pct).where(F.col("pct").isNotNull())
    daily = snap.groupBy(*INSTANCE, F.to_date("begin_interval_time").alias("day")).agg(
        F.try_divide(F.lit(100.0) * F.sum("cpu_secs"), F.sum(F.col("elapsed_secs") * F.col("cpus"))).alias("pct"),
        F.max("pct").alias("peak_pct"),
    )
    return daily.withColumn("busy", F.col("peak_pct") >= F.lit(threshold))


def stat_trends(
    stats: DataFrame, snapshots: DataFrame, pattern: str, grain: str = "day", source: str | None = None
) -> DataFrame:
    """Deltas of matching statistics summed across instances by day or hour.

    Each delta goes to the period of its snapshot's end time. Daily rows
    carry their share of the statistic's total over all days; hourly rows
    their share of their own day. Sources count some equal names in different
    units, so they are never added.
    """
    if grain not in ("day", "hour"):
        raise ValueError("grain must be 'day' or 'hour'")
    rows = stats.where(F.col("stat_name").like(pattern))
    if source is not None:
        rows = rows.where(F.col("stat_source") == source)
    deltas = counter_deltas(rows)
    ends = calendar(snapshots).select(*K, "end_interval_time")
    totals = (
        deltas.join(ends, K)
        .groupBy("dbid", "stat_source", "stat_name", F.date_trunc(grain, "end_interval_time").alias("period"))
        .agg(F.sum("delta").alias("total"))
    )
    within = ["dbid", "stat_source", "stat_name", *([] if grain == "day" else [F.date_trunc("day", "period")])]
    return totals.withColumn("share", share("total", within))


def wait_event_trends(
    waits: DataFrame,
    snapshots: DataFrame,
    pattern: str,
    grain: str,
    as_of,
    days: int,
) -> DataFrame:
    """Waits, seconds and mean wait per event and period, with shares.

    Deltas are taken per event before the time filter, so the first interval
    of the window is a real difference, not zero. Periods follow the
    snapshot's begin time; ``total`` reports one period starting at the
    window start. Shares are over the instance's whole window for ``total``
    and ``day``, and within the day for ``hour`` and ``snapshot``.
    """
    if grain not in ("total", "day", "hour", "snapshot"):
        raise ValueError("grain must be total, day, hour or snapshot")
    rows = waits.where(F.col("event_name").like(pattern)).select(
        *K, "event_name", "total_waits", "time_waited_micro"
    )
    deltas = counter_deltas(rows, keys=WAIT_SERIES, values=["total_waits", "time_waited_micro"])
    start = F.date_trunc("day", as_timestamp(as_of)) - F.make_dt_interval(days=F.lit(int(days)))
    begins = calendar(snapshots).where(F.col("begin_interval_time") >= start).select(*K, "begin_interval_time")
    joined = deltas.join(begins, K)
    if grain == "total":
        per = start
    elif grain == "snapshot":
        per = F.col("begin_interval_time")
    else:
        per = F.date_trunc(grain, "begin_interval_time")
    agg = joined.groupBy(*INSTANCE, "event_name", per.alias("period")).agg(
        F.sum("total_waits_delta").cast("long").alias("waits"),
        (F.sum("time_waited_micro_delta") / 1e6).alias("secs"),
    )
    within: list = list(INSTANCE) if grain in ("total", "day") else [*INSTANCE, F.date_trunc("day", "period")]
    return agg.select(
        *INSTANCE,
        "event_name",
        "period",
        "waits",
        "secs",
        F.when(F.col("waits") == 0, F.lit(0.0)).otherwise(1000.0 * F.col("secs") / F.col("waits")).alias("avg_ms"),
        share("waits", within).alias("waits_share"),
        share("secs", within).alias("secs_share"),
    )


def snapshot_cadence(snapshots: DataFrame, as_of, days: int = 7) -> DataFrame:
    """``MULTIPLE TIMES/HOUR`` when over ``4 x days`` hours hold several snapshots."""
    ts = as_timestamp(as_of)
    recent = calendar(snapshots).where(
        (F.col("end_interval_time") > minus_seconds(ts, days * 86400.0)) & (F.col("end_interval_time") <= ts)
    )
    hours = recent.groupBy(*INSTANCE, F.date_trunc("hour", "end_interval_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per = hours.groupBy(*INSTANCE).agg(F.count_if(F.col("n") > 1).alias("busy_hours"))
    return per.withColumn(
        "cadence",
        F.when(F.col("busy_hours") > F.lit(4 * days), F.lit("MULTIPLE TIMES/HOUR")).otherwise(F.lit("HOURLY")),
    )


def snapshot_bounds(snapshots: DataFrame, as_of, hours: float = 24, hourly: bool = False) -> DataFrame:
    """A report window per instance: the first clean snapshot that ends in the
    lookback (no restart inside it) and the newest snapshot.

    ``hourly`` gives the hourly form instead: the newest snapshot ending by
    ``as_of`` and the one before it, when that one exists.
    """
    ts = as_timestamp(as_of)
    cal = calendar(snapshots)
    if hourly:
        newest = cal.where(F.col("end_interval_time") <= ts).groupBy(*INSTANCE).agg(F.max("snap_id").alias("end_snap"))
        prev = cal.select(*INSTANCE, (F.col("snap_id") + 1).alias("end_snap"))
        return newest.join(prev, [*INSTANCE, "end_snap"], "left_semi").select(
            *INSTANCE, (F.col("end_snap") - 1).alias("begin_snap"), "end_snap"
        )
    in_lookback = (F.col("end_interval_time") > minus_seconds(ts, hours * 3600.0)) & (
        F.col("end_interval_time") <= ts
    )
    clean = F.col("startup_time") <= F.col("begin_interval_time")
    bounds = cal.groupBy(*INSTANCE).agg(
        F.min(F.when(in_lookback & clean, F.col("snap_id"))).alias("begin_snap"),
        F.max(F.when(F.col("end_interval_time") <= ts, F.col("snap_id"))).alias("end_snap"),
    )
    return bounds.where(
        F.col("begin_snap").isNotNull() & F.col("end_snap").isNotNull() & (F.col("begin_snap") < F.col("end_snap"))
    )


def parameter_changes(params: DataFrame, snapshots: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Configuration changes between consecutive snapshots.

    Values compare after ``lower(trim(...))``, so case and blank changes are
    not changes. The previous value is taken before the time filter. Changes
    to or from NULL are not reported. ``diff`` is the numeric difference
    when both values are all digits.
    """
    series = ["dbid", "instance_number", "parameter_name"]
    rows = params.select(*K, "parameter_name", F.lower(F.trim("value")).alias("norm"))
    rows = rows.dropDuplicates(rows.columns)
    w = Window.partitionBy(*series).orderBy("snap_id")
    rows = rows.withColumn("old_value", F.lag("norm").over(w))
    changes = rows.where(
        F.col("norm").isNotNull() & F.col("old_value").isNotNull() & (F.col("norm") != F.col("old_value"))
    )
    ts = as_timestamp(as_of)
    ends = calendar(snapshots).where(F.col("end_interval_time") >= minus_seconds(ts, days * 86400.0)).select(*K)
    digits = F.col("old_value").rlike("^[0-9]+$") & F.col("norm").rlike("^[0-9]+$")
    diff = F.when(digits, F.col("norm").cast("decimal(38,0)") - F.col("old_value").cast("decimal(38,0)"))
    return changes.join(ends, K, "left_semi").select(
        *K,
        "parameter_name",
        "old_value",
        F.col("norm").alias("new_value"),
        diff.cast("long").alias("diff"),
    )


GC_NAMES = ["gc blocks lost", "gc blocks corrupt", "gc cr blocks served", "gc current blocks served"]


def interconnect_health(stats: DataFrame) -> DataFrame:
    """Lost and corrupt cluster blocks per snapshot, and the loss ratio."""
    deltas = stat_deltas(stats, "sysstat", GC_NAMES)

    def pick(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("stat_name") == name, F.col("delta"))), F.lit(0.0))

    agg = deltas.groupBy(*K).agg(
        pick("gc blocks lost").alias("lost"),
        pick("gc blocks corrupt").alias("corrupt"),
        (pick("gc cr blocks served") + pick("gc current blocks served")).alias("served"),
    )
    return agg.withColumn("lost_ratio", F.when(F.col("served") != 0, F.col("lost") / F.col("served")))


def cursor_high_water(stats: DataFrame, params: DataFrame) -> DataFrame:
    """Highest ``opened cursors current`` per instance beside ``open_cursors``."""
    high = (
        stats.where((F.col("stat_source") == "sysstat") & (F.col("stat_name") == "opened cursors current"))
        .groupBy(*INSTANCE)
        .agg(F.max("value").alias("high_water"))
    )
    limits = (
        params.where((F.col("parameter_name") == "open_cursors") & F.col("value").isNotNull())
        .groupBy(*INSTANCE)
        .agg(F.max_by("value", "snap_id").alias("raw"))
        .select(*INSTANCE, as_number("raw").alias("limit_value"))
    )
    out = high.join(limits, INSTANCE, "left")
    return out.withColumn(
        "pct",
        F.when(
            F.col("limit_value").isNotNull() & (F.col("limit_value") != 0),
            F.lit(100.0) * F.col("high_water") / F.col("limit_value"),
        ),
    )


# Statistics of the wide workload row, by source: (name, kind) where kind is
# 'delta' for cumulative counters, 'later' for a gauge read at the later
# snapshot and 'earlier' for a gauge read at the earlier one.
WORKLOAD_STATS = {
    "osstat": [
        ("NUM_CPUS", "later"), ("LOAD", "later"), ("PHYSICAL_MEMORY_BYTES", "later"),
        ("BUSY_TIME", "delta"), ("USER_TIME", "delta"), ("SYS_TIME", "delta"), ("IOWAIT_TIME", "delta"),
    ],
    "sysstat": [
        ("logons current", "earlier"), ("physical read IO requests", "delta"),
        ("physical write IO requests", "delta"), ("redo writes", "delta"), ("execute count", "delta"),
        ("physical reads", "delta"), ("physical writes", "delta"), ("redo size", "delta"),
    ],
    "time_model": [
        ("DB time", "delta"), ("DB CPU", "delta"), ("background cpu time", "delta"),
        ("RMAN cpu time (backup/restore)", "delta"),
    ],
}


def workload_profile(
    snapshots: DataFrame,
    stats: DataFrame,
    params: DataFrame | None = None,
    block_size: int = 8192,
) -> DataFrame:
    """One wide row of CPU, I/O, redo and load rates per snapshot pair.

    A row carries the id and end time of the earlier snapshot of an adjacent
    pair. ``dur`` is the minutes between the two end times, rounded to two
    places before use; ``s = dur * 60`` and ``cap = s * NUM_CPUS``. Counters
    are differenced reset-aware; a statistic missing at either end gives NULL
    for the outputs that use it rather than dropping the whole pair. The
    block size comes from ``db_block_size`` in ``params`` when given.

    Built as one long-to-wide aggregate over the listed statistics and one
    join with the calendar pairs, instead of a self-join per statistic.
    """
    wanted = [(src, name, kind) for src, items in WORKLOAD_STATS.items() for name, kind in items]
    metric = F.concat_ws(":", "stat_source", "stat_name")

    def of_kind(*kinds: str) -> Column:
        return metric.isin([f"{src}:{name}" for src, name, kind in wanted if kind in kinds])

    by_source = [(F.col("stat_source") == src) & F.col("stat_name").isin([n for n, _ in items]) for src, items in WORKLOAD_STATS.items()]
    # one scan and one window serve all: gauges give their value, those taken at the start of a pair to the next snapshot
    deltas = counter_deltas(stats.where(reduce(or_, by_source)), first="null")
    long = deltas.select(
        "dbid", "instance_number", (F.col("snap_id") + F.when(of_kind("earlier"), 1).otherwise(0)).alias("snap_id"),
        metric.alias("metric"), F.when(of_kind("delta"), F.col("delta")).otherwise(F.col("value")).alias("v"),
    )
    metrics = [f"{s}:{n}" for s, n, _ in wanted]
    # One conditional aggregate per metric: combined map-side and shuffled
    # once by snapshot, where a pivot would shuffle by (snapshot, metric) first.
    wide = long.groupBy(*K).agg(
        *[F.first(F.when(F.col("metric") == m, F.col("v")), ignorenulls=True).alias(m) for m in metrics]
    )

    cal = calendar(snapshots).select(*K, "db_name", "end_interval_time")
    earlier = cal.select(
        "dbid", "instance_number", (F.col("snap_id") + 1).alias("snap_id"),
        F.col("snap_id").alias("begin_snap"), F.col("end_interval_time").alias("begin_end_time"),
    )
    pairs = cal.join(earlier, K)
    joined = wide.join(pairs, K)
    if params is not None:
        bs = parameter_values(params, "db_block_size", "block_size")
        joined = joined.join(bs, K, "left").withColumn(
            "block_size", F.coalesce(F.col("block_size"), F.lit(block_size))
        )
    else:
        joined = joined.withColumn("block_size", F.lit(block_size))

    def m(src: str, name: str) -> Column:
        return F.col(f"`{src}:{name}`")

    dur = F.round(seconds_between("begin_end_time", "end_interval_time") / 60.0, 2)
    joined = joined.withColumn("dur", dur).withColumn("s", F.col("dur") * 60.0)
    s = F.col("s")
    cap = s * m("osstat", "NUM_CPUS")
    dbt = m("time_model", "DB time") / 1e6
    dbc = m("time_model", "DB CPU") / 1e6
    bgc = m("time_model", "background cpu time") / 1e6
    rman = F.round(m("time_model", "RMAN cpu time (backup/restore)") / 1e6, 2)
    totora = F.round(dbc + bgc, 2)
    totos = m("osstat", "BUSY_TIME") / 100.0
    mb = F.lit(float(2**20))

    def per_s(col: Column) -> Column:
        return F.try_divide(col, s)

    def pct(col: Column) -> Column:
        return F.try_divide(col * 100.0, cap)

    return joined.select(
        "dbid",
        "instance_number",
        F.upper("db_name").alias("db_name"),
        F.col("begin_snap").alias("snap_id"),
        F.col("begin_end_time").alias("end_interval_time"),
        "dur",
        m("osstat", "NUM_CPUS").cast("long").alias("cpu"),
        F.round(m("osstat", "LOAD"), 2).alias("load"),
        (m("osstat", "PHYSICAL_MEMORY_BYTES") / mb).alias("mem"),
        m("sysstat", "logons current").alias("logons"),
        dbt.alias("dbt"),
        dbc.alias("dbc"),
        bgc.alias("bgc"),
        rman.alias("rman"),
        totora.alias("totora"),
        per_s(dbt).alias("aas"),
        totos.alias("totos"),
        per_s(m("sysstat", "physical read IO requests")).alias("iors"),
        per_s(m("sysstat", "physical write IO requests")).alias("iows"),
        per_s(m("sysstat", "redo writes")).alias("ioredo"),
        per_s(m("sysstat", "execute count")).alias("exs"),
        per_s(m("sysstat", "physical reads") * F.col("block_size") / mb).alias("iormbs"),
        per_s(m("sysstat", "physical writes") * F.col("block_size") / mb).alias("iowmbs"),
        per_s(m("sysstat", "redo size") / mb).alias("redosizesec"),
        pct(totora).alias("oracpupct"),
        pct(rman).alias("rmancpupct"),
        pct(totos).alias("oscpupct"),
        pct(m("osstat", "USER_TIME") / 100.0).alias("oscpuusr"),
        pct(m("osstat", "SYS_TIME") / 100.0).alias("oscpusys"),
        pct(m("osstat", "IOWAIT_TIME") / 100.0).alias("oscpuio"),
    )


# Counters behind the per-snapshot metric summary, by source.
SUMMARY_STATS = {
    "osstat": ["BUSY_TIME"],
    "time_model": ["DB time", "DB CPU"],
    "sysstat": ["execute count", "consistent gets", "db block gets", "user commits", "physical reads"],
}


def metric_summary(stats: DataFrame, snapshots: DataFrame, params: DataFrame | None = None, block_size: int = 8192) -> DataFrame:
    """Eight headline rates per snapshot, to one decimal, from the counters.

    Host CPU percent (busy time over elapsed time and CPUs), database CPU
    and wait shares of database time, response time per execution in
    milliseconds, and executions, logical reads, commits and read MB per
    second. Rates use the snapshot's own interval; a missing counter gives
    NULL for the rates that use it.
    """
    cond = None
    for src, names in SUMMARY_STATS.items():
        c = (F.col("stat_source") == src) & F.col("stat_name").isin(names)
        cond = c if cond is None else (cond | c)
    deltas = counter_deltas(stats.where(cond))

    def d(src: str, name: str) -> Column:
        return F.sum(F.when((F.col("stat_source") == src) & (F.col("stat_name") == name), F.col("delta")))

    wide = deltas.groupBy(*K).agg(
        d("osstat", "BUSY_TIME").alias("busy"),
        d("time_model", "DB time").alias("dbt"),
        d("time_model", "DB CPU").alias("dbc"),
        d("sysstat", "execute count").alias("execs"),
        (d("sysstat", "consistent gets") + d("sysstat", "db block gets")).alias("lio"),
        d("sysstat", "user commits").alias("commits"),
        d("sysstat", "physical reads").alias("reads"),
    )
    cpus = (
        stats.where((F.col("stat_source") == "osstat") & (F.col("stat_name") == "NUM_CPUS"))
        .groupBy(*K).agg(F.max("value").alias("cpus"))
    )
    cal = _elapsed(calendar(snapshots))
    out = wide.join(cal, K).join(cpus, K, "left")
    if params is not None:
        out = out.join(parameter_values(params, "db_block_size", "block_size"), K, "left")
        bs = F.coalesce(F.col("block_size"), F.lit(block_size))
    else:
        bs = F.lit(block_size)
    secs = F.col("elapsed_secs")

    def r1(c: Column) -> Column:
        return round_half_up(c, 1)

    cpu_share = F.try_divide(F.lit(100.0) * F.col("dbc"), F.col("dbt"))
    return out.select(
        *K,
        "end_interval_time",
        r1(F.try_divide(F.col("busy"), secs * F.col("cpus"))).alias("host_cpu_pct"),
        r1(cpu_share).alias("db_cpu_pct"),
        r1(F.lit(100.0) - cpu_share).alias("db_wait_pct"),
        r1(F.try_divide(F.col("dbt") / 1000.0, F.col("execs"))).alias("response_ms"),
        r1(F.try_divide(F.col("execs"), secs)).alias("execs_per_sec"),
        r1(F.try_divide(F.col("lio"), secs)).alias("logical_reads_per_sec"),
        r1(F.try_divide(F.col("commits"), secs)).alias("commits_per_sec"),
        r1(F.try_divide(F.col("reads") * bs / float(2**20), secs)).alias("read_mb_per_sec"),
    )
