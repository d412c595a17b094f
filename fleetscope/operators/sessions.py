"""Sessions and locks, from periodic captures of every instance's sessions.

A capture is keyed by ``P = (dbid, instance_number, captured_at)``; every
join and group here includes it, so captures of different instances or
times never mix. Lock lists are exploded into rows and joined on the lock
identity within the capture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.exprs import round_half_up, top_n

P = ["dbid", "instance_number", "captured_at"]
LOCK_ID = ["type", "id1", "id2"]
MB = float(2**20)


def session_locks(captures: DataFrame) -> DataFrame:
    """One row per distinct lock of each captured session.

    NULL and empty lock lists give no rows; a lock listed twice by the same
    session counts once.
    """
    rows = captures.select(*P, "sid", F.explode("locks").alias("l"))
    return rows.select(
        *P, "sid", "l.type", "l.id1", "l.id2", "l.lmode", "l.request"
    ).distinct()


def lock_blockers(captures: DataFrame) -> DataFrame:
    """Each waiting session paired with the sessions holding its lock.

    Waiters request a lock they do not hold (``request > 0, lmode = 0``);
    holders hold it without requesting (``lmode > 0, request = 0``).
    Converting locks are on neither side. One hop only, with no test of mode
    compatibility. A waiter with no holder keeps one row with NULL holder.
    """
    locks = session_locks(captures)
    waiters = locks.where((F.col("request") > 0) & (F.col("lmode") == 0)).select(
        *P, F.col("sid").alias("waiter_sid"), *LOCK_ID, F.col("request").alias("requested_mode")
    )
    holders = locks.where((F.col("lmode") > 0) & (F.col("request") == 0)).select(
        *[F.col(c).alias(f"h_{c}") for c in P + LOCK_ID],
        F.col("sid").alias("holder_sid"),
        F.col("lmode").alias("held_mode"),
    )
    cond = [F.col(c) == F.col(f"h_{c}") for c in P + LOCK_ID] + [F.col("waiter_sid") != F.col("holder_sid")]
    joined = waiters.join(holders, cond, "left")
    return joined.select(
        *P, "waiter_sid", "holder_sid", *LOCK_ID, "held_mode", "requested_mode"
    )


def blocking_report(blockers: DataFrame, captures: DataFrame) -> DataFrame:
    """Lock blockers with session details of the waiter and the holder."""
    s = captures.select(*P, "sid", "username", "program", "sql_id", "seconds_in_wait", "last_call_et", "taddr")
    w = s.select(
        *P,
        F.col("sid").alias("waiter_sid"),
        F.col("username").alias("waiter_user"),
        F.col("program").alias("waiter_program"),
        F.col("sql_id").alias("waiter_sql_id"),
        F.col("seconds_in_wait").alias("waiter_secs"),
    )
    h = s.select(
        *P,
        F.col("sid").alias("holder_sid"),
        F.col("username").alias("holder_user"),
        F.col("program").alias("holder_program"),
        F.col("sql_id").alias("holder_sql_id"),
        F.col("last_call_et").alias("holder_idle_secs"),
        F.col("taddr").alias("holder_taddr"),
    )
    out = blockers.join(w, P + ["waiter_sid"], "left").join(h, P + ["holder_sid"], "left")
    return out.select(
        *P, "waiter_sid", "holder_sid", *LOCK_ID,
        "waiter_user", "waiter_program", "waiter_sql_id", "waiter_secs",
        "holder_user", "holder_program", "holder_sql_id", "holder_idle_secs", "holder_taddr",
    )


def related_sessions(blockers: DataFrame, captures: DataFrame) -> DataFrame:
    """Other sessions of the same capture that share a holder's server process.

    A holder idling in a connection pool or a shared server often runs
    under the same process as other sessions; those are the candidates for
    the work that left the lock held.
    """
    s = captures.select(*P, "sid", "serial", "paddr", "username", "osuser", "status", "logon_time", "sql_id")
    holders = blockers.where(F.col("holder_sid").isNotNull()).select(*P, "holder_sid").distinct().join(
        s.select(*P, F.col("sid").alias("holder_sid"), "paddr"), [*P, "holder_sid"]
    )
    return holders.join(s, [*P, "paddr"]).where(F.col("sid") != F.col("holder_sid")).select(
        *P, F.col("holder_sid").alias("blocker_sid"), F.col("sid").alias("related_sid"),
        "serial", "username", "osuser", "status", "logon_time", "sql_id",
    )


def table_locks(captures: DataFrame) -> DataFrame:
    """Table-level (``TM``) locks per capture, held or requested."""
    locks = session_locks(captures).where(F.col("type") == "TM")
    state = F.when(F.col("lmode") == 0, F.lit("REQUESTED")).otherwise(F.lit("HELD"))
    return locks.select(*P, "sid", F.col("id1").alias("object_id"), state.alias("state"), "lmode", "request")


def blocking_chain_roots(blockers: DataFrame) -> DataFrame:
    """Each blocked session's root blockers, with the fewest links to each.

    A root is a session that holds a lock and waits on nobody. The first step
    finds the sessions that wait on a root directly. Each later step doubles
    the distance covered: jumps over 1, 2, 4... links lead to the sessions
    already placed, so a chain of any length takes as many steps as its
    length has binary digits. Steps are joins by capture and session, each
    checkpointed to cut the lineage. A waiter from which no root can be
    reached (a cycle) gets one row with NULL root.
    """
    from fleetscope.session import work_root

    work_root(blockers.sparkSession)
    edges = (
        blockers.where(F.col("holder_sid").isNotNull() & (F.col("holder_sid") != F.col("waiter_sid")))
        .select(*P, F.col("waiter_sid").alias("w"), F.col("holder_sid").alias("h"))
        .distinct()
        .checkpoint()
    )
    waiting = edges.select(*P, F.col("w").alias("h")).distinct()
    placed = edges.join(waiting, [*P, "h"], "left_anti").select(
        *P, F.col("w").alias("waiter_sid"), F.col("h").alias("root_sid"), F.lit(1).cast("long").alias("depth")
    )
    jumps, size = edges.join(waiting, [*P, "h"], "left_semi").select(*P, "w", "h"), 1
    while True:
        on = placed.withColumnRenamed("waiter_sid", "h")
        further = jumps.join(on, [*P, "h"]).groupBy(*P, F.col("w").alias("waiter_sid"), "root_sid").agg(
            (F.min("depth") + size).alias("depth")
        )
        new = further.join(placed, [*P, "waiter_sid", "root_sid"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        placed = placed.unionByName(new).checkpoint()
        onward = jumps.select(*P, F.col("w").alias("h"), F.col("h").alias("to"))
        jumps, size = jumps.join(onward, [*P, "h"]).select(*P, "w", F.col("to").alias("h")).distinct().checkpoint(), 2 * size
    stuck = edges.select(*P, F.col("w").alias("waiter_sid")).distinct().join(placed, [*P, "waiter_sid"], "left_anti").select(
        *P, "waiter_sid", F.lit(None).cast("long").alias("root_sid"), F.lit(None).cast("long").alias("depth")
    )
    return placed.unionByName(stuck)


# Idle events that say a session is waiting for work, not for a resource.
IDLE_EVENTS = [
    "SQL*Net message from client",
    "rdbms ipc message",
    "pmon timer",
    "smon timer",
    "jobq slave wait",
    "Streams AQ: waiting for messages",
]


def wait_summary(captures: DataFrame, idle_events: Sequence[str] = IDLE_EVENTS) -> DataFrame:
    """Sessions waiting and their mean seconds waiting, per capture and event.

    Idle waits are left out. Each capture also gets a ``TOTAL`` row, rolled
    up from the per-event sums rather than by a second pass over the input.
    """
    rows = captures.where(
        F.col("event").isNotNull()
        & ~F.coalesce(F.col("wait_class") == "Idle", F.lit(False))
        & ~F.col("event").isin(list(idle_events))
    )
    per_event = rows.groupBy(*P, "event").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("seconds_in_wait").alias("_secs")
    )
    total = per_event.groupBy(*P).agg(
        F.lit("TOTAL").alias("event"), F.sum("sessions").alias("sessions"), F.sum("_secs").alias("_secs")
    )
    both = per_event.unionByName(total)
    return both.select(*P, "event", "sessions", (F.col("_secs") / F.col("sessions")).alias("avg_secs"))


def idle_sessions(captures: DataFrame) -> DataFrame:
    """Inactive sessions per user, module and whole idle hours in each capture."""
    rows = captures.where(F.col("status") != "ACTIVE")
    return rows.groupBy(
        *P, "username", "module", F.floor(F.col("last_call_et") / 3600).cast("long").alias("idle_hours")
    ).agg(F.count(F.lit(1)).alias("sessions"))


def active_clients(captures: DataFrame, idle_secs: int = 900, exclude: Sequence[str] | None = None) -> DataFrame:
    """Client sessions per OS user and program that are active or recently so."""
    rows = captures.where(
        ((F.col("status") == "ACTIVE") | (F.col("last_call_et") < idle_secs)) & F.col("username").isNotNull()
    )
    if exclude:
        rows = rows.where(~F.upper("username").isin([u.upper() for u in exclude]))
    return rows.groupBy(*P, "osuser", "program").agg(F.count(F.lit(1)).alias("sessions"))


def _mb(col: str):
    return round_half_up(F.col(col) / MB, 0).cast("long")


def session_memory(captures: DataFrame) -> DataFrame:
    """Current, allocated, peak and freeable private memory per session, in MB."""
    return captures.select(
        *P,
        "sid",
        "serial",
        "username",
        _mb("pga_used_mem").alias("used_mb"),
        _mb("pga_alloc_mem").alias("alloc_mb"),
        _mb("pga_max_mem").alias("max_mb"),
        round_half_up((F.col("pga_alloc_mem") - F.col("pga_used_mem")) / MB, 0).cast("long").alias("freeable_mb"),
    )


def top_memory_sessions(captures: DataFrame, n: int = 10) -> DataFrame:
    """The sessions with most allocated private memory in each capture."""
    rows = captures.select(*P, "sid", "username", "program", "pga_alloc_mem")
    return top_n(rows, P, [F.col("pga_alloc_mem").desc(), F.col("sid")], n)


def latch_holder_sql(holders: DataFrame, sessions: DataFrame, texts: DataFrame) -> DataFrame:
    """The statement that each latch holder was running, to see what others wait behind.

    ``holders`` has a ``latch`` per captured ``sid``. Holders without a statement
    and statements whose text is unknown stay.
    """
    running = sessions.select(*P, "sid", "sql_id").distinct()
    known = texts.groupBy("dbid", "sql_id").agg(F.min("sql_text").alias("sql_text"))
    found = holders.select(*P, "sid", "latch").distinct().join(running, [*P, "sid"], "left")
    return found.join(known, ["dbid", "sql_id"], "left").select(*P, "sid", "latch", "sql_id", "sql_text")
