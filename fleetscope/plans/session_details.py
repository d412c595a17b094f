"""Jobs over the details of captured sessions and of their plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import plan_lines
from fleetscope.operators import session_details as ops
from fleetscope.plans.common import records, table


def session_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per captured session on CPU and in each wait event."""
    return ops.session_time_profile(
        records(spark, root, "session_details", "session_stats"), records(spark, root, "session_details", "session_waits")
    )


def full_scan_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that scanned long tables, with the blocks per scan."""
    return ops.full_scan_sessions(
        table(spark, root, "session_captures"), records(spark, root, "session_details", "session_stats")
    )


def parallel_session_waits(spark: SparkSession, root: str) -> DataFrame:
    """What the coordinator and the workers of each parallel execution waited for."""
    return ops.parallel_session_waits(
        table(spark, root, "session_captures"), records(spark, root, "session_details", "px_sessions"),
        records(spark, root, "session_details", "session_waits"),
    )


def long_operations(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished long-running operations, most time remaining first."""
    return ops.long_operations(records(spark, root, "session_details", "session_longops"))


def undo_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Undo used by each session's open transaction."""
    return ops.undo_by_session(
        table(spark, root, "session_captures"), records(spark, root, "session_details", "transactions")
    )


def undo_by_sql(spark: SparkSession, root: str) -> DataFrame:
    """Undo in use while each statement was the longest-running one."""
    return ops.undo_by_sql(records(spark, root, "instance_details", "undo_stats"), table(spark, root, "sql_texts"))


def refresh_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress of running materialized-view refreshes."""
    return ops.refresh_progress(
        records(spark, root, "session_details", "view_refreshes"), table(spark, root, "session_captures")
    )


def plan_line_profile(spark: SparkSession, root: str) -> DataFrame:
    """Samples and measured work per plan line of each cursor's latest execution."""
    return plan_lines.plan_line_profile(table(spark, root, "ash_samples"), records(spark, root, "plan_details", "plan_monitor"))


def annotate_plans(spark: SparkSession, root: str) -> DataFrame:
    """Printed plans with the samples and measured work of each line."""
    return plan_lines.annotate_plans(records(spark, root, "plan_details", "plan_texts"), plan_line_profile(spark, root))


# Reference SQL (DuckDB) for the jobs above.
SESSION_TIME_PROFILE_SQL = """
SELECT dbid, instance_number, captured_at, sid, 'CPU' AS time_source, value / 100.0 AS secs
FROM session_details WHERE record = 'session_stats' AND stat_name = 'CPU used by this session'
UNION ALL
SELECT dbid, instance_number, captured_at, sid, event, time_waited / 100.0
FROM session_details WHERE record = 'session_waits'
"""

PLAN_LINE_PROFILE_SQL = """
WITH d AS (
  SELECT DISTINCT dbid, instance_number, sample_id, session_id, sql_id, sql_child_number, sql_exec_start, sql_exec_id,
         sql_plan_line_id
  FROM ash_samples WHERE sql_id IS NOT NULL AND sql_exec_start IS NOT NULL AND sql_exec_id IS NOT NULL),
l AS (
  SELECT dbid, sql_id, sql_child_number, max(sql_exec_start) AS sql_exec_start,
         arg_max(sql_exec_id, (sql_exec_start, sql_exec_id)) AS sql_exec_id
  FROM d GROUP BY 1, 2, 3),
found AS (
  SELECT l.*, d.sql_plan_line_id AS plan_line_id, 1 AS n, NULL AS last_change_time, NULL AS output_rows,
         NULL AS physical_read_bytes, NULL AS physical_write_bytes, NULL AS workarea_mem, NULL AS workarea_tempseg
  FROM l JOIN d ON d.dbid = l.dbid AND d.sql_id = l.sql_id AND d.sql_child_number IS NOT DISTINCT FROM l.sql_child_number
    AND d.sql_exec_start = l.sql_exec_start AND d.sql_exec_id = l.sql_exec_id
  UNION ALL
  SELECT l.*, m.plan_line_id, 0, m.last_change_time, m.output_rows, m.physical_read_bytes, m.physical_write_bytes,
         m.workarea_mem, m.workarea_tempseg
  FROM l JOIN plan_details m ON m.record = 'plan_monitor' AND m.dbid = l.dbid AND m.sql_id = l.sql_id
    AND m.sql_exec_start = l.sql_exec_start AND m.sql_exec_id = l.sql_exec_id)
SELECT dbid, sql_id, sql_child_number, sql_exec_start, sql_exec_id, plan_line_id, CAST(sum(n) AS BIGINT) AS samples,
       max(last_change_time) AS last_change_time, max(output_rows) AS output_rows,
       max(physical_read_bytes) AS physical_read_bytes, max(physical_write_bytes) AS physical_write_bytes,
       max(workarea_mem) AS workarea_mem, max(workarea_tempseg) AS workarea_tempseg
FROM found GROUP BY 1, 2, 3, 4, 5, 6
"""
