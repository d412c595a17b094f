"""Jobs over statement statistics and texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import statements as ops
from fleetscope.plans.common import observed_end, table


def _day_start(ts: dt.datetime) -> dt.datetime:
    return ts.replace(hour=0, minute=0, second=0, microsecond=0)


def top_statements(spark: SparkSession, root: str) -> DataFrame:
    start = _day_start(observed_end(spark, root)) - dt.timedelta(days=7)
    return ops.top_statements(
        table(spark, root, "sql_stats"), table(spark, root, "sql_texts"), table(spark, root, "db_snapshots"),
        table(spark, root, "stat_values"), start, 7,
    )


def top_statement_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_statement_totals(top_statements(spark, root))


def top_sql_by_elapsed(spark: SparkSession, root: str) -> DataFrame:
    since = observed_end(spark, root) - dt.timedelta(days=7)
    return ops.top_sql_by_elapsed(table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"), since)


def top_sql_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_sql_by_cpu(
        table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"), observed_end(spark, root), 7, 9, 17, 10
    )


def volatile_sql(spark: SparkSession, root: str) -> DataFrame:
    return ops.volatile_sql(table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"), observed_end(spark, root), 7)


def sql_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    end = observed_end(spark, root)
    return ops.sql_snapshot_history(
        table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"), end - dt.timedelta(days=2), end
    )


def sql_per_execution(spark: SparkSession, root: str) -> DataFrame:
    return ops.sql_per_execution(table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"), observed_end(spark, root))


def sql_plan_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.sql_plan_summary(table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"), observed_end(spark, root))


def multi_plan_statements(spark: SparkSession, root: str) -> DataFrame:
    return ops.multi_plan_statements(table(spark, root, "sql_stats"))


def plans_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Plans of the current top-statement list over the last two days."""
    end = observed_end(spark, root)
    top = top_statements(spark, root)
    return ops.plans_in_window(
        table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"), end - dt.timedelta(days=2), end, top
    )


def plan_review_candidates(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_review_candidates(table(spark, root, "sql_texts"), table(spark, root, "sql_stats"))


def duplicate_sql(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_sql(table(spark, root, "sql_texts"))


# Reference SQL (DuckDB) for the jobs above.
AS_OF_SQL = "(SELECT max(end_interval_time) FROM db_snapshots)"
DAY_SQL = f"(date_trunc('day', {AS_OF_SQL} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"
CAL = "(SELECT DISTINCT * FROM db_snapshots)"

TOP_STATEMENTS_SQL = f"""
WITH s AS (
  SELECT dbid, instance_number, snap_id FROM {CAL} c
  WHERE begin_interval_time >= {DAY_SQL} - INTERVAL 7 DAY AND begin_interval_time < {DAY_SQL}),
a AS (
  SELECT q.dbid, q.sql_id, q.module, sum(executions_delta) AS execs, sum(disk_reads_delta) AS reads,
         sum(buffer_gets_delta) AS gets, sum(cpu_time_delta) / 1e6 AS cpu_secs,
         sum(elapsed_time_delta) / 1e6 AS ela_secs
  FROM sql_stats q SEMI JOIN s USING (dbid, instance_number, snap_id)
  GROUP BY 1, 2, 3
  HAVING sum(buffer_gets_delta) > 0 AND sum(executions_delta) > 0
     AND (sum(disk_reads_delta) > 10000 OR sum(buffer_gets_delta) > 100000)),
d AS (
  SELECT dbid, instance_number, snap_id, stat_name,
         CASE WHEN value >= pv THEN value - pv ELSE value END AS delta
  FROM (SELECT *, lag(snap_id) OVER w AS ps, lag(value) OVER w AS pv
        FROM (SELECT DISTINCT * FROM stat_values
              WHERE stat_source = 'sysstat' AND stat_name IN ('consistent gets', 'db block gets'))
        WINDOW w AS (PARTITION BY dbid, instance_number, stat_source, stat_name ORDER BY snap_id))
  WHERE ps = snap_id - 1),
sy AS (SELECT dbid, sum(delta) AS system_gets FROM d SEMI JOIN s USING (dbid, instance_number, snap_id) GROUP BY 1),
t AS (SELECT DISTINCT dbid, sql_id, command_type FROM sql_texts),
o AS (
  SELECT a.dbid, a.sql_id, a.module, t.command_type, CAST(execs AS BIGINT) AS execs, CAST(reads AS BIGINT) AS reads,
         CAST(gets AS BIGINT) AS gets, cpu_secs, ela_secs,
         reads / execs AS reads_per_exec, gets / execs AS gets_per_exec,
         100.0 * (1.0 - reads / gets) AS hit_ratio, reads + gets / 100.0 AS factor,
         CASE WHEN system_gets <> 0 THEN 100.0 * gets / system_gets END AS read_share
  FROM a LEFT JOIN t ON a.dbid = t.dbid AND a.sql_id = t.sql_id LEFT JOIN sy ON a.dbid = sy.dbid),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY factor DESC, sql_id, module NULLS FIRST,
                                command_type NULLS FIRST) AS rank FROM o)
SELECT * FROM r WHERE rank <= 10
"""

TOP_STATEMENT_TOTALS_SQL = f"""
WITH top AS ({TOP_STATEMENTS_SQL})
SELECT dbid, CASE WHEN command_type = 47 THEN 'PLSQL' ELSE 'SQL' END AS kind, count(*) AS statements,
       CAST(sum(execs) AS BIGINT) AS execs, CAST(sum(reads) AS BIGINT) AS reads, CAST(sum(gets) AS BIGINT) AS gets,
       CASE WHEN sum(gets) <> 0 THEN 100.0 * (sum(gets) - sum(reads)) / sum(gets) END AS hit_ratio,
       sum(read_share) AS read_share
FROM top GROUP BY 1, 2
"""

TOP_SQL_BY_ELAPSED_SQL = f"""
WITH a AS (
  SELECT dbid, sql_id, sum(elapsed_time_delta) AS e, CAST(sum(executions_delta) AS BIGINT) AS execs,
         CAST(sum(buffer_gets_delta) AS BIGINT) AS gets
  FROM sql_stats q
  WHERE EXISTS (SELECT 1 FROM db_snapshots c WHERE c.dbid = q.dbid AND c.instance_number = q.instance_number
                AND c.snap_id = q.snap_id AND c.begin_interval_time >= {AS_OF_SQL} - INTERVAL 7 DAY)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY e DESC, sql_id) AS rank FROM a)
SELECT dbid, sql_id, CAST(round(e / 1e6 + 1e-9) AS BIGINT) AS ela_secs, execs, gets, rank FROM r WHERE rank <= 29
"""

TOP_SQL_BY_CPU_SQL = f"""
WITH a AS (
  SELECT dbid, sql_id, sum(cpu_time_delta) / 1e6 AS cpu_secs, CAST(sum(disk_reads_delta) AS BIGINT) AS disk_reads,
         CAST(sum(rows_processed_delta) AS BIGINT) AS rows_processed
  FROM sql_stats q
  WHERE EXISTS (SELECT 1 FROM db_snapshots c WHERE c.dbid = q.dbid AND c.instance_number = q.instance_number
                AND c.snap_id = q.snap_id AND c.end_interval_time >= {AS_OF_SQL} - INTERVAL 7 DAY
                AND hour(c.end_interval_time AT TIME ZONE 'UTC') BETWEEN 9 AND 17)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY cpu_secs DESC, sql_id) AS rank FROM a)
SELECT * FROM r WHERE rank <= 10
"""

VOLATILE_SQL_SQL = f"""
WITH a AS (
  SELECT dbid, sql_id, count(*) AS n, avg(elapsed_time_delta / 1e6) AS m,
         coalesce(var_samp(elapsed_time_delta / 1e6), 0) AS v
  FROM sql_stats q
  WHERE executions_delta > 0
    AND EXISTS (SELECT 1 FROM db_snapshots c WHERE c.dbid = q.dbid AND c.instance_number = q.instance_number
                AND c.snap_id = q.snap_id AND c.begin_interval_time >= {AS_OF_SQL} - INTERVAL 7 DAY)
  GROUP BY 1, 2)
SELECT dbid, sql_id, n, CAST(round(m + 1e-9) AS BIGINT) AS mean_secs, CAST(round(v / m + 1e-9) AS BIGINT) AS var_to_mean
FROM a WHERE m > 10 AND n > 84
"""

SQL_SNAPSHOT_HISTORY_SQL = f"""
WITH a AS (
  SELECT dbid, instance_number, snap_id, sql_id, CAST(sum(executions_delta) AS BIGINT) AS execs,
         CAST(sum(buffer_gets_delta) AS BIGINT) AS gets, CAST(sum(disk_reads_delta) AS BIGINT) AS reads,
         sum(iowait_delta) / 1e6 AS iowait_secs, sum(cpu_time_delta) / 1e6 AS cpu_secs,
         sum(elapsed_time_delta) / 1e6 AS ela_secs
  FROM sql_stats GROUP BY 1, 2, 3, 4)
SELECT a.dbid, a.instance_number, a.snap_id, a.sql_id, c.begin_interval_time, execs, gets, reads,
       iowait_secs, cpu_secs, ela_secs,
       CASE WHEN execs <> 0 THEN CAST(round(gets / execs + 1e-9) AS BIGINT) END AS gets_per_exec
FROM a JOIN {CAL} c USING (dbid, instance_number, snap_id)
WHERE c.begin_interval_time >= {AS_OF_SQL} - INTERVAL 2 DAY AND c.begin_interval_time <= {AS_OF_SQL}
"""

SQL_PER_EXECUTION_SQL = f"""
SELECT dbid, instance_number, snap_id, sql_id, plan_hash_value, executions_delta AS execs,
       buffer_gets_delta / greatest(executions_delta, 1) AS gets_pe,
       disk_reads_delta / greatest(executions_delta, 1) AS reads_pe,
       cpu_time_delta / 1e6 / greatest(executions_delta, 1) AS cpu_pe,
       elapsed_time_delta / 1e6 / greatest(executions_delta, 1) AS ela_pe
FROM sql_stats q
WHERE EXISTS (SELECT 1 FROM db_snapshots c WHERE c.dbid = q.dbid AND c.instance_number = q.instance_number
              AND c.snap_id = q.snap_id AND c.begin_interval_time >= {AS_OF_SQL} - INTERVAL 10 DAY)
"""

SQL_PLAN_SUMMARY_SQL = f"""
SELECT q.dbid, sql_id, plan_hash_value, min(begin_interval_time) AS first_seen, max(end_interval_time) AS last_seen,
       min(q.snap_id) AS first_snap, max(q.snap_id) AS last_snap,
       CAST(sum(executions_delta) AS BIGINT) AS execs, CAST(sum(rows_processed_delta) AS BIGINT) AS rows_processed,
       CAST(sum(disk_reads_delta) AS BIGINT) AS reads, CAST(sum(buffer_gets_delta) AS BIGINT) AS gets,
       sum(cpu_time_delta) / 1e6 AS cpu_secs, sum(elapsed_time_delta) / 1e6 AS ela_secs
FROM sql_stats q JOIN {CAL} c USING (dbid, instance_number, snap_id)
WHERE begin_interval_time >= {AS_OF_SQL} - INTERVAL 10 DAY
GROUP BY 1, 2, 3
"""

MULTI_PLAN_STATEMENTS_SQL = """
WITH p AS (
  SELECT dbid, sql_id, plan_hash_value, CAST(sum(executions_delta) AS BIGINT) AS execs,
         sum(elapsed_time_delta) AS e FROM sql_stats GROUP BY 1, 2, 3),
c AS (SELECT *, count(*) OVER (PARTITION BY dbid, sql_id) AS plans FROM p)
SELECT dbid, sql_id, plan_hash_value, execs, e / 1e6 / greatest(execs, 1) AS ela_per_exec, plans
FROM c WHERE plans > 1
"""

PLANS_IN_WINDOW_SQL = f"""
WITH top AS ({TOP_STATEMENTS_SQL})
SELECT q.dbid, q.sql_id, q.plan_hash_value, min(c.begin_interval_time) AS first_seen,
       max(c.begin_interval_time) AS last_seen
FROM sql_stats q JOIN {CAL} c USING (dbid, instance_number, snap_id)
WHERE (q.dbid, q.sql_id) IN (SELECT dbid, sql_id FROM top)
  AND c.begin_interval_time >= {AS_OF_SQL} - INTERVAL 2 DAY AND c.begin_interval_time <= {AS_OF_SQL}
GROUP BY 1, 2, 3
"""

PLAN_REVIEW_CANDIDATES_SQL = """
WITH h AS (SELECT dbid, sql_id, CAST(sum(executions_delta) AS BIGINT) AS execs,
                  CAST(sum(buffer_gets_delta) AS BIGINT) AS gets
           FROM sql_stats GROUP BY 1, 2 HAVING sum(executions_delta) > 10),
t AS (SELECT DISTINCT ON (dbid, sql_id) dbid, sql_id, command_type, sql_text FROM sql_texts)
SELECT t.dbid, t.sql_id, t.command_type, h.execs, h.gets, h.gets / h.execs AS gets_per_exec
FROM t JOIN h USING (dbid, sql_id)
WHERE h.gets / h.execs > 10000 AND NOT contains(lower(t.sql_text), 'opt_param') AND t.command_type <> 47
"""

DUPLICATE_SQL_SQL = """
WITH t AS (SELECT DISTINCT ON (dbid, sql_id) dbid, sql_id, trim(regexp_replace(lower(sql_text), '\\s+', ' ', 'g')) AS norm
           FROM sql_texts),
c AS (SELECT *, count(*) OVER (PARTITION BY dbid, norm) AS copies, min(sql_id) OVER (PARTITION BY dbid, norm) AS first_sql_id
      FROM t)
SELECT dbid, sql_id, copies, first_sql_id FROM c WHERE copies > 1
"""


def plan_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Plans slower than the best one their statement had before."""
    return ops.plan_regressions(table(spark, root, "sql_stats"))


PLAN_REGRESSIONS_SQL = """
WITH p AS (
  SELECT dbid, sql_id, plan_hash_value, min(snap_id) AS first_snap,
         sum(elapsed_time_delta) / 1e6 / sum(executions_delta) AS secs_per_exec
  FROM sql_stats GROUP BY 1, 2, 3 HAVING sum(executions_delta) > 0),
b AS (
  SELECT p.*, (SELECT min(e.secs_per_exec) FROM p e
               WHERE e.dbid = p.dbid AND e.sql_id = p.sql_id AND e.first_snap < p.first_snap) AS best_before
  FROM p)
SELECT *, CASE WHEN best_before > 0 THEN secs_per_exec / best_before END AS slowdown
FROM b WHERE secs_per_exec > best_before
"""


def application_usage(spark: SparkSession, root: str) -> DataFrame:
    """Executions, reads, CPU and elapsed time of each application per database and day."""
    return ops.application_usage(table(spark, root, "sql_stats"), table(spark, root, "db_snapshots"))


APPLICATION_USAGE_SQL = """
WITH c AS (SELECT dbid, instance_number, snap_id, CAST(min(begin_interval_time) AT TIME ZONE 'UTC' AS DATE) AS day
           FROM db_snapshots GROUP BY 1, 2, 3),
u AS (
  SELECT s.dbid, c.day, nullif(lower(trim(module, ' ' || chr(9) || chr(10) || chr(13))), '') AS application,
         CAST(sum(executions_delta) AS BIGINT) AS execs, CAST(sum(disk_reads_delta) AS BIGINT) AS reads,
         sum(cpu_time_delta) / 1e6 AS cpu_secs, sum(elapsed_time_delta) / 1e6 AS ela_secs
  FROM sql_stats s LEFT JOIN c USING (dbid, instance_number, snap_id) GROUP BY 1, 2, 3)
SELECT *, cpu_secs / nullif(sum(cpu_secs) OVER (PARTITION BY dbid, day), 0) AS cpu_share FROM u
"""


def slower_than_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Statements slower in one database than in the rest of the fleet."""
    return ops.slower_than_fleet(table(spark, root, "sql_stats"))


SLOWER_THAN_FLEET_SQL = """
WITH p AS (SELECT dbid, sql_id, plan_hash_value FROM sql_stats GROUP BY 1, 2, 3),
s AS (SELECT dbid, sql_id, sum(elapsed_time_delta) AS t, sum(executions_delta) AS n FROM sql_stats GROUP BY 1, 2),
r AS (
  SELECT a.dbid, a.sql_id, a.t / 1e6 / a.n AS secs_per_exec, sum(b.t) / 1e6 / sum(b.n) AS fleet_secs_per_exec
  FROM s a JOIN s b ON a.sql_id = b.sql_id AND a.dbid <> b.dbid WHERE a.n > 0 GROUP BY a.dbid, a.sql_id, a.t, a.n HAVING sum(b.n) > 0)
SELECT *, secs_per_exec / nullif(fleet_secs_per_exec, 0) AS slowdown,
       EXISTS (SELECT 1 FROM p WHERE p.dbid = r.dbid AND p.sql_id = r.sql_id AND NOT EXISTS (
                 SELECT 1 FROM p q WHERE q.sql_id = p.sql_id AND q.plan_hash_value = p.plan_hash_value AND q.dbid <> p.dbid)) AS own_plan
FROM r WHERE secs_per_exec > fleet_secs_per_exec
"""
