"""Session-sample analytics over active session history.

Input rows are one active session per history sample (10 s apart in stored
history). Re-sent copies share ``(dbid, instance_number, sample_id,
session_id)`` and count once. Where a result groups by a column that may be
hot (one statement can hold a tenth of all samples), copies are removed on
the uniformly hashed sample key first and the skewed grouping is left to a
partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.exprs import (
    as_timestamp,
    dedupe,
    minus_seconds,
    nearest,
    round_half_up,
    seconds_between,
    top_n,
    window_since,
)

SAMPLE_KEY = ["dbid", "instance_number", "sample_id", "session_id"]
INSTANCE = ["dbid", "instance_number"]
ON_CPU = "ON CPU"
WAITING = "WAITING"


def per_sample_counts(ash: DataFrame, dedupe_copies: bool = True) -> DataFrame:
    """Sessions on CPU, waiting and active per ``(dbid, instance, sample)``.

    Copies are dropped first by an aggregate that combines map-side, then
    samples are grouped; on a clean history (``dedupe_copies=False``) only
    the grouping exchange remains.
    """
    rows = ash.select(*SAMPLE_KEY, "sample_time", "session_state")
    if dedupe_copies:
        rows = dedupe(rows, SAMPLE_KEY)
    return rows.groupBy("dbid", "instance_number", "sample_id").agg(
        F.min("sample_time").alias("sample_time"),
        F.count_if(F.col("session_state") == ON_CPU).alias("cpu"),
        F.count_if(F.col("session_state") == WAITING).alias("waiting"),
        F.count(F.lit(1)).alias("active"),
    )


def load_profile(
    ash: DataFrame,
    grain: str = "minute",
    as_of=None,
    lookback_seconds: float | None = None,
    dedupe_copies: bool = True,
) -> DataFrame:
    """Mean sessions on CPU, waiting and active per instance and minute/hour.

    Each sample goes to the nearest grain boundary (half rounds up). Samples
    with no active session are absent rather than zero, as history only
    stores active sessions. ``var_to_mean`` is the sample variance of active
    sessions over their mean (0 for a single sample). All rounded to 1 place.
    """
    if grain not in ("minute", "hour"):
        raise ValueError("grain must be 'minute' or 'hour'")
    if as_of is not None and lookback_seconds is not None:
        ash = ash.where(window_since("sample_time", as_of_col(as_of), lookback_seconds))
    samples = per_sample_counts(ash, dedupe_copies)
    out = samples.groupBy("dbid", "instance_number", nearest("sample_time", grain).alias("period")).agg(
        F.avg("cpu").alias("cpu"),
        F.avg("waiting").alias("waiting"),
        F.avg("active").alias("active"),
        F.coalesce(F.var_samp("active"), F.lit(0.0)).alias("var_active"),
    )
    return out.select(
        "dbid",
        "instance_number",
        "period",
        round_half_up("cpu", 1).alias("cpu"),
        round_half_up("waiting", 1).alias("waiting"),
        round_half_up("active", 1).alias("active"),
        round_half_up(F.col("var_active") / F.col("active"), 1).alias("var_to_mean"),
    )


def as_of_col(as_of) -> Column:
    return as_timestamp(as_of)


def sample_horizon(ash: DataFrame) -> DataFrame:
    """Earliest and latest sample time and distinct samples per instance."""
    return ash.groupBy(*INSTANCE).agg(
        F.min("sample_time").alias("first_sample"),
        F.max("sample_time").alias("last_sample"),
        F.count_distinct("sample_id").alias("samples"),
    )


def _recent(ash: DataFrame, as_of, minutes: float) -> DataFrame:
    """Rows sampled in ``(as_of - minutes, as_of]``.

    On a history table partitioned by ``day`` (as the loader writes it) the
    same bound is also put on ``day``, so only the touched day folders are
    listed and read.
    """
    ts = as_of_col(as_of)
    rows = ash.where(window_since("sample_time", ts, minutes * 60.0))
    if "day" in ash.columns:
        start = minus_seconds(ts, minutes * 60.0)
        rows = rows.where((F.col("day") >= F.to_date(start)) & (F.col("day") <= F.to_date(ts)))
    return rows


def _once(rows: DataFrame, dedupe_copies: bool) -> DataFrame:
    """Drop re-sent copies unless the input is an already clean history."""
    if not dedupe_copies:
        return rows
    return dedupe(rows, SAMPLE_KEY)


def sql_by_wait_class(
    ash: DataFrame,
    as_of,
    wait_class: str = "User I/O",
    minutes: float = 5,
    event_names: Sequence[str] | None = None,
    dedupe_copies: bool = True,
) -> DataFrame:
    """Waiting samples per statement in one wait class, most first.

    ``event_names`` optionally narrows to named events (the event-name list
    variant of the report).
    """
    rows = _recent(ash, as_of, minutes).where(
        (F.col("session_state") == WAITING)
        & (F.col("wait_class") == wait_class)
        & F.col("sql_id").isNotNull()
    )
    if event_names:
        rows = rows.where(F.col("event").isin(list(event_names)))
    rows = _once(rows.select(*SAMPLE_KEY, "sql_id"), dedupe_copies)
    return (
        rows.groupBy("dbid", "sql_id")
        .agg(F.count(F.lit(1)).alias("waits"))
        .orderBy(F.col("waits").desc(), F.col("sql_id"))
    )


def top_cpu_sql(ash: DataFrame, as_of, minutes: float = 5, n: int = 10, dedupe_copies: bool = True) -> DataFrame:
    """Top statements per database by on-CPU samples in a recent window."""
    rows = _recent(ash, as_of, minutes).where(F.col("sql_id").isNotNull())
    rows = _once(rows.select(*SAMPLE_KEY, "sql_id", "session_state"), dedupe_copies)
    agg = rows.groupBy("dbid", "instance_number", "sql_id").agg(
        F.count_if(F.col("session_state") == ON_CPU).alias("on_cpu"),
        F.count_if(F.col("session_state") == WAITING).alias("waiting"),
    )
    return top_n(
        agg, ["dbid"], [F.col("on_cpu").desc(), F.col("instance_number"), F.col("sql_id")], n
    )


def top_wait_events(ash: DataFrame, as_of, minutes: float = 5, n: int = 10, dedupe_copies: bool = True) -> DataFrame:
    """Top (statement, event) pairs per database by waiting samples.

    ``sessions`` counts distinct ``(session_id, session_serial)`` pairs,
    compared as a pair rather than as concatenated text.
    """
    rows = _recent(ash, as_of, minutes).where(F.col("sql_id").isNotNull())
    rows = _once(rows.select(*SAMPLE_KEY, "session_serial", "sql_id", "event", "session_state"), dedupe_copies)
    agg = rows.groupBy("dbid", "instance_number", "sql_id", "event").agg(
        F.count_if(F.col("session_state") == ON_CPU).alias("on_cpu"),
        F.count_if(F.col("session_state") == WAITING).alias("waiting"),
        F.count_distinct("session_id", "session_serial").alias("sessions"),
    )
    return top_n(
        agg,
        ["dbid"],
        [
            F.col("waiting").desc(),
            F.col("instance_number"),
            F.col("sql_id"),
            F.col("event").asc_nulls_first(),
        ],
        n,
    )


EXEC_KEY = ["dbid", "sql_id", "sql_child_number", "sql_exec_start", "sql_exec_id"]


def execution_spans(ash: DataFrame, texts: DataFrame, as_of, dedupe_copies: bool = True) -> DataFrame:
    """First and last sample, elapsed and idle time per statement execution.

    The text join happens after aggregation, on one row per execution.
    """
    rows = ash.where(F.col("sql_exec_id").isNotNull() & F.col("sql_exec_start").isNotNull())
    rows = rows.select(*SAMPLE_KEY, "sql_id", "sql_child_number", "sql_exec_start", "sql_exec_id", "sample_time")
    rows = _once(rows, dedupe_copies)
    spans = rows.groupBy(*EXEC_KEY).agg(
        F.min("sample_time").alias("first_sample"),
        F.max("sample_time").alias("last_sample"),
        F.count(F.lit(1)).alias("samples"),
    )
    text = texts.select("dbid", "sql_id", "sql_text").dropDuplicates(["dbid", "sql_id"])
    ts = as_of_col(as_of)
    return spans.join(text, ["dbid", "sql_id"], "left").select(
        *EXEC_KEY,
        "first_sample",
        "last_sample",
        seconds_between("sql_exec_start", "last_sample").alias("elapsed_secs"),
        seconds_between(F.col("last_sample"), ts).alias("idle_secs"),
        "samples",
        "sql_text",
    )


IO_EVENTS = ["db file sequential read", "db file scattered read"]


def top_io_sql(
    ash: DataFrame,
    snapshots: DataFrame,
    as_of,
    days: float = 7,
    n: int = 10,
    sample_secs: int = 10,
    dedupe_copies: bool = True,
) -> DataFrame:
    """Top statements per database by seconds in single- and multi-block reads.

    Each stored sample stands for ``sample_secs`` seconds. Only samples whose
    snapshot began within ``days`` of ``as_of`` count; the calendar is
    reduced to the qualifying snapshot keys before the join.
    """
    ts = as_of_col(as_of)
    snaps = (
        snapshots.where(F.col("begin_interval_time") >= minus_seconds(ts, days * 86400.0))
        .select("dbid", "instance_number", "snap_id")
        .distinct()
    )
    rows = ash.where(F.col("event").isin(IO_EVENTS) & F.col("sql_id").isNotNull())
    rows = rows.select(*SAMPLE_KEY, "snap_id", "sql_id").join(snaps, ["dbid", "instance_number", "snap_id"], "left_semi")
    rows = _once(rows, dedupe_copies)
    agg = rows.groupBy("dbid", "sql_id").agg((F.count(F.lit(1)) * F.lit(sample_secs)).cast("long").alias("io_secs"))
    return top_n(agg, ["dbid"], [F.col("io_secs").desc(), F.col("sql_id")], n)


def truncated_history(ash: DataFrame, as_of, pct: float = 90) -> DataFrame:
    """Flag statements whose first kept sample is nearly as old as the oldest.

    When a statement's history begins at about the same age as the whole
    retained history, earlier samples were likely purged.
    """
    ts = as_of_col(as_of)
    # Samples without a statement count for the oldest sample of a database.
    every = ash.groupBy("dbid", "sql_id").agg(F.min("sample_time").alias("first_sample"))
    # One row per database: joined back instead of a window over all of a
    # database's statements in one task.
    per_db = every.groupBy("dbid").agg(F.min("first_sample").alias("oldest"))
    oldest = every.where(F.col("sql_id").isNotNull()).join(per_db, "dbid")
    age = seconds_between(F.col("first_sample"), ts)
    span = seconds_between(F.col("oldest"), ts)
    age_pct = F.when((age == 0) & (span == 0), F.lit(100)).otherwise(
        round_half_up(F.lit(100.0) * F.try_divide(age, span), 0)
    ).cast("long")
    return oldest.select(
        "dbid", "sql_id", "first_sample", age_pct.alias("age_pct")
    ).withColumn("truncated", F.col("age_pct") >= F.lit(pct))


def sql_user_samples(
    ash: DataFrame, sql_id: str | None = None, users: DataFrame | None = None, dedupe_copies: bool = True
) -> DataFrame:
    """A statement's samples (all statements by default) with the user.

    ``users`` optionally maps ``(dbid, user_id)`` to ``username``; it is
    joined on the full key so ids of different databases never mix.
    """
    rows = ash.where(F.col("sql_id").isNotNull())
    if sql_id is not None:
        rows = rows.where(F.col("sql_id") == sql_id)
    rows = _once(rows.select(*SAMPLE_KEY, "sample_time", "user_id", "sql_id", "session_state"), dedupe_copies)
    if users is not None:
        rows = rows.join(users.select("dbid", "user_id", "username"), ["dbid", "user_id"], "left")
    return rows.select(
        "dbid", "instance_number", "sample_id", "session_id", "sample_time", "user_id", "sql_id", "session_state",
        *(["username"] if users is not None else []),
    )


# Wait classes sampled for latch holders' statements: contention on shared
# structures and the single-block reads that feed it.
LATCH_WAIT_CLASSES = ["Concurrency", "User I/O"]


def latch_hot_objects(ash: DataFrame, captures: DataFrame, sample_secs: int = 10) -> DataFrame:
    """Objects and blocks sampled for statements of latch waiters and holders.

    Statements are those captured sessions were running while in a latch
    wait (``latch%`` events of the Concurrency class), per database. Their
    history samples in the listed wait classes are counted per object, file
    (``p1``) and block (``p2``), most time first.
    """
    holders = (
        captures.where(F.col("event").like("latch%") & (F.col("wait_class") == "Concurrency") & F.col("sql_id").isNotNull())
        .select("dbid", "sql_id")
        .distinct()
    )
    rows = ash.where(F.col("wait_class").isin(LATCH_WAIT_CLASSES) & (F.col("session_state") == WAITING))
    rows = dedupe(rows.select(*SAMPLE_KEY, "sql_id", "current_obj", "p1", "p2", "wait_class"), SAMPLE_KEY)
    rows = rows.join(holders, ["dbid", "sql_id"], "left_semi")
    agg = rows.groupBy("dbid", "sql_id", "wait_class", "current_obj", F.col("p1").alias("file_no"), F.col("p2").alias("block_no")).agg(
        F.count(F.lit(1)).alias("samples")
    )
    return agg.withColumn("wait_secs", F.col("samples") * F.lit(sample_secs))
