"""Jobs on memory, caches and named statistics of each instance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import memory as ops
from fleetscope.plans.common import records, table


def memory_target_advice(spark: SparkSession, root: str) -> DataFrame:
    """Predicted hit percentage and over-allocations per candidate private-memory size."""
    return ops.memory_target_advice(records(spark, root, "instance_details", "memory_advice"))


def shared_memory_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Megabytes per shared-memory area with a total, per capture."""
    return ops.shared_memory_rollup(records(spark, root, "instance_details", "shared_memory"))


def workarea_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Work-area runs since startup by optimal size and kind of pass."""
    runs = F.col("optimal_executions") + F.col("onepass_executions") + F.col("multipasses_executions")
    return ops.workarea_histogram(records(spark, root, "instance_details", "workarea_buckets").withColumn("total_executions", runs))


def workarea_pass_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of work-area runs since startup that needed no, one or several passes."""
    return ops.workarea_pass_mix(records(spark, root, "instance_details", "workarea_buckets"))


def top_workareas(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest work areas of each capture."""
    return ops.top_workareas(records(spark, root, "instance_details", "workareas"))


def spilling_sql(spark: SparkSession, root: str) -> DataFrame:
    """Statements whose work areas spilled to disk."""
    return ops.spilling_sql(records(spark, root, "instance_details", "workareas"), table(spark, root, "sql_texts"))


def dictionary_hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Hit ratio of the dictionary caches since startup."""
    return ops.dictionary_hit_ratio(records(spark, root, "instance_details", "row_cache"))


def library_cache_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loads, pins and reloads per library-cache namespace since startup."""
    return ops.library_cache_summary(records(spark, root, "instance_details", "library_cache"))


def cached_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored programs that run often, and cached objects that never run."""
    return ops.cached_objects(records(spark, root, "instance_details", "object_cache"))


# Statistics shown by the named-statistics job: the session and cursor gauges.
GAUGE_NAMES = ["logons current", "opened cursors current"]


def named_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Chosen statistics as columns, one row per instance and snapshot: the
    current logons and open cursors from the system statistics."""
    stats = table(spark, root, "stat_values").where(F.col("stat_source") == "sysstat").select(
        "dbid", "instance_number", "snap_id", F.col("stat_name").alias("name"), "value"
    )
    return ops.named_statistics(stats, ["dbid", "instance_number", "snap_id"], GAUGE_NAMES)


def plan_workareas(spark: SparkSession, root: str) -> DataFrame:
    """Plan steps of each statement with the memory their work areas need."""
    return ops.plan_workareas(records(spark, root, "plan_details", "plan_texts"), records(spark, root, "instance_details", "workareas"))


def active_workareas(spark: SparkSession, root: str) -> DataFrame:
    """Sorts and hash joins of monitored executions, with their sessions and memory."""
    return ops.active_workareas(
        records(spark, root, "plan_details", "plan_monitor"), records(spark, root, "instance_details", "workareas"), table(spark, root, "ash_samples")
    )


def process_memory(spark: SparkSession, root: str) -> DataFrame:
    """Private memory of every server process that serves a captured session."""
    return ops.process_memory(table(spark, root, "session_captures"))


# Reference SQL (DuckDB) for the jobs above.
NAMED_STATISTICS_SQL = """
SELECT dbid, instance_number, snap_id,
       sum(CASE WHEN stat_name = 'logons current' THEN value END) AS "logons current",
       sum(CASE WHEN stat_name = 'opened cursors current' THEN value END) AS "opened cursors current"
FROM stat_values
WHERE stat_source = 'sysstat' AND stat_name IN ('logons current', 'opened cursors current')
GROUP BY ALL
"""

CACHED_OBJECTS_SQL = """
SELECT dbid, instance_number, captured_at, hash_value, owner, name, type,
       CASE WHEN executions < 1 THEN 'UNUSED' ELSE 'HOT' END AS finding, executions, sharable_mem
FROM instance_details
WHERE record = 'object_cache'
  AND (executions < 1 OR executions > 100 AND type IN ('PACKAGE', 'PACKAGE BODY', 'FUNCTION', 'PROCEDURE'))
"""

PLAN_WORKAREAS_SQL = r"""
WITH s AS (
  SELECT dbid, sql_id, sql_child_number, line_no, CAST(regexp_extract(text, '^\|[ *]*([0-9]+) *\|', 1) AS BIGINT) AS plan_line_id,
         nullif(trim(split_part(text, '|', 3)), '') AS operation, nullif(trim(split_part(text, '|', 4)), '') AS object_name
  FROM plan_details WHERE record = 'plan_texts' AND regexp_matches(text, '^\|[ *]*[0-9]+ *\|')),
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY dbid, sql_id, sql_child_number, plan_line_id ORDER BY line_no) = 1),
w AS (SELECT * FROM instance_details WHERE record = 'workareas'
      QUALIFY dense_rank() OVER (PARTITION BY dbid, sql_id, sql_child_number ORDER BY captured_at DESC, instance_number) = 1)
SELECT f.dbid, f.sql_id, f.sql_child_number, plan_line_id, operation, object_name,
       estimated_optimal_size // 1024 AS optimal_kb, estimated_onepass_size // 1024 AS onepass_kb,
       optimal_executions || '/' || onepass_executions || '/' || multipasses_executions AS passes
FROM f LEFT JOIN w ON f.dbid = w.dbid AND f.sql_id = w.sql_id AND f.sql_child_number = w.sql_child_number
                  AND plan_line_id = operation_id
"""

ACTIVE_WORKAREAS_SQL = """
WITH m AS (SELECT DISTINCT dbid, sql_id, sql_exec_start, sql_exec_id, plan_line_id, workarea_mem // 1024 AS used_kb,
                  workarea_tempseg // 1024 AS temp_kb
           FROM plan_details WHERE record = 'plan_monitor' AND workarea_mem IS NOT NULL),
w AS (SELECT * FROM instance_details WHERE record = 'workareas'
      QUALIFY row_number() OVER (PARTITION BY dbid, sql_id, operation_id
                                 ORDER BY captured_at DESC, instance_number, sql_child_number) = 1),
a AS (SELECT dbid, sql_id, sql_exec_start, sql_exec_id, min(session_id) AS sid FROM ash_samples
      WHERE session_id <> 65535 GROUP BY 1, 2, 3, 4)
SELECT m.dbid, m.sql_id, m.sql_exec_start, m.sql_exec_id, plan_line_id, sid, operation_type,
       estimated_optimal_size // 1024 AS expected_kb, used_kb, temp_kb
FROM m LEFT JOIN w ON m.dbid = w.dbid AND m.sql_id = w.sql_id AND plan_line_id = operation_id
       LEFT JOIN a ON m.dbid = a.dbid AND m.sql_id = a.sql_id AND m.sql_exec_start = a.sql_exec_start AND m.sql_exec_id = a.sql_exec_id
"""

PROCESS_MEMORY_SQL = """
SELECT dbid, instance_number, captured_at, paddr AS addr, arg_min(program, sid) AS program, max(pga_used_mem) AS pga_used_mem,
       max(pga_alloc_mem) AS pga_alloc_mem, max(pga_alloc_mem) - max(pga_used_mem) AS pga_freeable_mem,
       max(pga_max_mem) AS pga_max_mem, count(DISTINCT sid) AS sessions
FROM session_captures GROUP BY 1, 2, 3, 4
"""
