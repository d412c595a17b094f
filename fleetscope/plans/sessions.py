"""Jobs over session captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import sessions as ops
from fleetscope.plans.common import table

def lock_blockers(spark: SparkSession, root: str) -> DataFrame:
    return ops.lock_blockers(table(spark, root, "session_captures"))


def blocking_report(spark: SparkSession, root: str) -> DataFrame:
    caps = table(spark, root, "session_captures")
    return ops.blocking_report(ops.lock_blockers(caps), caps)


def blocking_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    return ops.blocking_chain_roots(ops.lock_blockers(table(spark, root, "session_captures")))


def table_locks(spark: SparkSession, root: str) -> DataFrame:
    return ops.table_locks(table(spark, root, "session_captures"))


def wait_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.wait_summary(table(spark, root, "session_captures"))


def idle_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ops.idle_sessions(table(spark, root, "session_captures"))


def active_clients(spark: SparkSession, root: str) -> DataFrame:
    return ops.active_clients(table(spark, root, "session_captures"), 900)


def session_memory(spark: SparkSession, root: str) -> DataFrame:
    return ops.session_memory(table(spark, root, "session_captures"))


def top_memory_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_memory_sessions(table(spark, root, "session_captures"))


def related_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that share the server process of a session blocking others."""
    caps = table(spark, root, "session_captures")
    return ops.related_sessions(ops.lock_blockers(caps), caps)


# Reference SQL (DuckDB) for the jobs above.
LOCKS_SQL = """
SELECT DISTINCT dbid, instance_number, captured_at, sid, l.type AS type, l.id1 AS id1, l.id2 AS id2,
       l.lmode AS lmode, l.request AS request
FROM (SELECT dbid, instance_number, captured_at, sid, unnest(locks) AS l FROM session_captures)
"""

LOCK_BLOCKERS_SQL = f"""
WITH k AS ({LOCKS_SQL}),
w AS (SELECT * FROM k WHERE request > 0 AND lmode = 0),
h AS (SELECT * FROM k WHERE lmode > 0 AND request = 0)
SELECT w.dbid, w.instance_number, w.captured_at, w.sid AS waiter_sid, h.sid AS holder_sid, w.type, w.id1, w.id2,
       h.lmode AS held_mode, w.request AS requested_mode
FROM w LEFT JOIN h ON w.dbid = h.dbid AND w.instance_number = h.instance_number AND w.captured_at = h.captured_at
  AND w.type = h.type AND w.id1 = h.id1 AND w.id2 = h.id2 AND w.sid <> h.sid
"""

BLOCKING_REPORT_SQL = f"""
WITH b AS ({LOCK_BLOCKERS_SQL})
SELECT b.dbid, b.instance_number, b.captured_at, b.waiter_sid, b.holder_sid, b.type, b.id1, b.id2,
       w.username AS waiter_user, w.program AS waiter_program, w.sql_id AS waiter_sql_id,
       w.seconds_in_wait AS waiter_secs, h.username AS holder_user, h.program AS holder_program,
       h.sql_id AS holder_sql_id, h.last_call_et AS holder_idle_secs, h.taddr AS holder_taddr
FROM b
LEFT JOIN session_captures w ON w.dbid = b.dbid AND w.instance_number = b.instance_number
  AND w.captured_at = b.captured_at AND w.sid = b.waiter_sid
LEFT JOIN session_captures h ON h.dbid = b.dbid AND h.instance_number = b.instance_number
  AND h.captured_at = b.captured_at AND h.sid = b.holder_sid
"""

TABLE_LOCKS_SQL = f"""
SELECT dbid, instance_number, captured_at, sid, id1 AS object_id,
       CASE WHEN lmode = 0 THEN 'REQUESTED' ELSE 'HELD' END AS state, lmode, request
FROM ({LOCKS_SQL}) WHERE type = 'TM'
"""

WAIT_SUMMARY_SQL = """
WITH r AS (
  SELECT * FROM session_captures
  WHERE event IS NOT NULL AND NOT coalesce(wait_class = 'Idle', false)
    AND event NOT IN ('SQL*Net message from client', 'rdbms ipc message', 'pmon timer', 'smon timer',
                      'jobq slave wait', 'Streams AQ: waiting for messages'))
SELECT dbid, instance_number, captured_at, event, count(*) AS sessions, avg(seconds_in_wait) AS avg_secs
FROM r GROUP BY 1, 2, 3, 4
UNION ALL
SELECT dbid, instance_number, captured_at, 'TOTAL', count(*), avg(seconds_in_wait) FROM r GROUP BY 1, 2, 3
"""

IDLE_SESSIONS_SQL = """
SELECT dbid, instance_number, captured_at, username, module, CAST(floor(last_call_et / 3600) AS BIGINT) AS idle_hours,
       count(*) AS sessions
FROM session_captures WHERE status <> 'ACTIVE' GROUP BY 1, 2, 3, 4, 5, 6
"""

ACTIVE_CLIENTS_SQL = """
SELECT dbid, instance_number, captured_at, osuser, program, count(*) AS sessions
FROM session_captures
WHERE (status = 'ACTIVE' OR last_call_et < 900) AND username IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

SESSION_MEMORY_SQL = """
SELECT dbid, instance_number, captured_at, sid, serial, username,
       CAST(round(pga_used_mem / 1048576.0 + 1e-9) AS BIGINT) AS used_mb,
       CAST(round(pga_alloc_mem / 1048576.0 + 1e-9) AS BIGINT) AS alloc_mb,
       CAST(round(pga_max_mem / 1048576.0 + 1e-9) AS BIGINT) AS max_mb,
       CAST(round((pga_alloc_mem - pga_used_mem) / 1048576.0 + 1e-9) AS BIGINT) AS freeable_mb
FROM session_captures
"""

TOP_MEMORY_SESSIONS_SQL = """
SELECT * FROM (
  SELECT dbid, instance_number, captured_at, sid, username, program, pga_alloc_mem,
         row_number() OVER (PARTITION BY dbid, instance_number, captured_at ORDER BY pga_alloc_mem DESC, sid) AS rank
  FROM session_captures)
WHERE rank <= 10
"""

BLOCKING_CHAIN_ROOTS_SQL = f"""
WITH RECURSIVE b AS ({LOCK_BLOCKERS_SQL}),
e AS (
  SELECT DISTINCT dbid, instance_number, captured_at, waiter_sid AS w, holder_sid AS h FROM b
  WHERE holder_sid IS NOT NULL AND holder_sid <> waiter_sid
),
walk(dbid, instance_number, captured_at, start, node, depth, path) AS (
  SELECT dbid, instance_number, captured_at, w, h, 1, [w, h] FROM e
  UNION ALL
  SELECT k.dbid, k.instance_number, k.captured_at, k.start, e.h, k.depth + 1, list_append(k.path, e.h)
  FROM walk k JOIN e ON k.dbid = e.dbid AND k.instance_number = e.instance_number AND k.captured_at = e.captured_at
    AND k.node = e.w
  WHERE NOT list_contains(k.path, e.h)
),
roots AS (
  SELECT k.dbid, k.instance_number, k.captured_at, k.start AS waiter_sid, k.node AS root_sid, min(k.depth) AS depth
  FROM walk k
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.dbid = k.dbid AND e.instance_number = k.instance_number
                      AND e.captured_at = k.captured_at AND e.w = k.node)
  GROUP BY ALL
)
SELECT dbid, instance_number, captured_at, waiter_sid, root_sid, depth FROM roots
UNION ALL
SELECT DISTINCT dbid, instance_number, captured_at, w, NULL::BIGINT, NULL::BIGINT FROM e
WHERE NOT EXISTS (SELECT 1 FROM roots r WHERE r.dbid = e.dbid AND r.instance_number = e.instance_number
                    AND r.captured_at = e.captured_at AND r.waiter_sid = e.w)
"""
