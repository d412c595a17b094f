"""Fleet-wide jobs combining several telemetry sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import fleet as ops
from fleetscope.operators import samples
from fleetscope.plans.common import observed_end, table
from fleetscope.plans.sessions import LOCK_BLOCKERS_SQL


def fleet_daily_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.fleet_daily_health(
        table(spark, root, "ash_samples"), table(spark, root, "stat_values"), table(spark, root, "db_snapshots"),
        table(spark, root, "param_history"), table(spark, root, "redo_logs"), table(spark, root, "datafiles"),
        table(spark, root, "backup_files"), observed_end(spark, root),
    )


def approx_sql_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_sql_sessions(table(spark, root, "ash_samples"))


def load_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_percentiles(table(spark, root, "ash_samples"))


def load_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_anomalies(
        table(spark, root, "ash_samples"), table(spark, root, "stat_values"), table(spark, root, "db_snapshots")
    )


def sample_load_generator(spark: SparkSession, root: str) -> DataFrame:
    """A day of stand-in samples for the day after the observed period."""
    end = observed_end(spark, root)
    start = end.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    return ops.sample_load_generator(table(spark, root, "ash_samples"), start, 24)


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """What happened to each instance, in time order."""
    return ops.incident_timeline(
        table(spark, root, "db_snapshots"), table(spark, root, "param_history"), table(spark, root, "session_captures")
    )


def latch_hot_objects(spark: SparkSession, root: str) -> DataFrame:
    return samples.latch_hot_objects(table(spark, root, "ash_samples"), table(spark, root, "session_captures"))


# Reference SQL (DuckDB) for the jobs above; approximate results are
# checked against exact counts with a tolerance in the tests instead.
FLEET_DAILY_HEALTH_PEAK_SQL = """
WITH d AS (SELECT DISTINCT dbid, instance_number, sample_id, session_id, sample_time FROM ash_samples),
s AS (SELECT dbid, instance_number, sample_id, min(sample_time) AS st, count(*) AS active FROM d GROUP BY 1, 2, 3),
h AS (SELECT dbid, instance_number,
             date_trunc('hour', (st AT TIME ZONE 'UTC') + INTERVAL 30 MINUTE) AS period,
             round(avg(active) + 1e-9, 1) AS active FROM s GROUP BY 1, 2, 3)
SELECT dbid, CAST(period AS DATE) AS day, max(active) AS peak_active FROM h GROUP BY 1, 2
"""

INCIDENT_TIMELINE_SQL = f"""
WITH cal AS (SELECT DISTINCT * FROM db_snapshots),
f AS (SELECT dbid, instance_number, min(begin_interval_time) AS first_begin FROM cal GROUP BY 1, 2),
n AS (SELECT DISTINCT dbid, instance_number, snap_id, parameter_name, lower(trim(value)) AS norm FROM param_history),
l AS (SELECT *, lag(norm) OVER (PARTITION BY dbid, instance_number, parameter_name ORDER BY snap_id) AS old FROM n),
b AS ({LOCK_BLOCKERS_SQL})
SELECT DISTINCT dbid, instance_number, startup_time AS happened_at, 'RESTART' AS kind, NULL AS subject, NULL AS detail
FROM cal JOIN f USING (dbid, instance_number) WHERE startup_time >= first_begin
UNION ALL
SELECT dbid, instance_number, end_interval_time, 'PARAMETER', parameter_name, old || ' -> ' || norm
FROM l JOIN (SELECT DISTINCT dbid, instance_number, snap_id, end_interval_time FROM cal) USING (dbid, instance_number, snap_id)
WHERE norm <> old
UNION ALL
SELECT dbid, instance_number, captured_at, 'BLOCKED', NULL, CAST(count(DISTINCT waiter_sid) AS VARCHAR)
FROM b WHERE holder_sid IS NOT NULL GROUP BY 1, 2, 3
"""

LATCH_HOT_OBJECTS_SQL = """
WITH h AS (SELECT DISTINCT dbid, sql_id FROM session_captures
           WHERE event LIKE 'latch%' AND wait_class = 'Concurrency' AND sql_id IS NOT NULL),
d AS (SELECT DISTINCT dbid, instance_number, sample_id, session_id, sql_id, current_obj, p1, p2, wait_class
      FROM ash_samples WHERE wait_class IN ('Concurrency', 'User I/O') AND session_state = 'WAITING')
SELECT dbid, sql_id, wait_class, current_obj, p1 AS file_no, p2 AS block_no, count(*) AS samples,
       count(*) * 10 AS wait_secs
FROM d SEMI JOIN h USING (dbid, sql_id)
GROUP BY 1, 2, 3, 4, 5, 6
"""

AS_OF_SQL = "(SELECT max(end_interval_time) FROM db_snapshots)"

def _fleet_daily_health_sql() -> str:
    from fleetscope.plans.counters import CPU_UTILIZATION_DAILY_SQL
    from fleetscope.plans.recovery import RECOVERABILITY_SQL

    return f"""
WITH days AS (SELECT DISTINCT dbid, CAST(sample_time AT TIME ZONE 'UTC' AS DATE) AS day FROM ash_samples),
peak AS ({FLEET_DAILY_HEALTH_PEAK_SQL}),
cpu AS (SELECT dbid, day, avg(pct) AS cpu_pct FROM ({CPU_UTILIZATION_DAILY_SQL}) GROUP BY 1, 2),
w AS (SELECT DISTINCT dbid, instance_number, sample_id, session_id, sample_time, event FROM ash_samples
      WHERE session_state = 'WAITING' AND event IS NOT NULL),
wc AS (SELECT dbid, CAST(sample_time AT TIME ZONE 'UTC' AS DATE) AS day, event, count(*) AS n FROM w GROUP BY 1, 2, 3),
top AS (SELECT dbid, day, event AS top_event FROM (
          SELECT *, row_number() OVER (PARTITION BY dbid, day ORDER BY n DESC, event) AS r FROM wc) WHERE r = 1),
sl AS (SELECT DISTINCT * FROM redo_logs WHERE dest <> 'LOCAL' AND completion_time IS NOT NULL),
sd AS (SELECT *, CAST((completion_time - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE) AS day FROM sl),
sa AS (SELECT dbid, dest, day, count(*) AS logs, count(*) FILTER (WHERE applied = 'YES') AS applied_logs,
              max(next_time) AS gen, max(completion_time) AS arch,
              max(completion_time) FILTER (WHERE applied = 'YES') AS appl
       FROM sd GROUP BY 1, 2, 3),
sb AS (SELECT dbid, day, bool_or(
          logs > applied_logs + 1
          OR coalesce((epoch_us(CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') - epoch_us(gen)) / 1e6 > 7200, false)
          OR coalesce((epoch_us(CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') - epoch_us(arch)) / 1e6 > 4800, false)
          OR coalesce((epoch_us(CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') - epoch_us(appl)) / 1e6 > 3600, false))
          AS standby_alert
       FROM sa GROUP BY 1, 2),
st AS ({RECOVERABILITY_SQL})
SELECT days.dbid, days.day, peak.peak_active, cpu.cpu_pct, top.top_event,
       coalesce(sb.standby_alert, false) AS standby_alert, st.status
FROM days
LEFT JOIN peak USING (dbid, day) LEFT JOIN cpu USING (dbid, day) LEFT JOIN top USING (dbid, day)
LEFT JOIN sb USING (dbid, day) LEFT JOIN st USING (dbid)
"""


FLEET_DAILY_HEALTH_SQL = _fleet_daily_health_sql()


def _load_anomalies_sql() -> str:
    from fleetscope.plans.counters import AVERAGE_ACTIVE_SESSIONS_SQL

    def loo(keys: str, p: str) -> str:
        w = f"(PARTITION BY dbid, instance_number, {keys})"
        n = f"(count(*) OVER {w} - 1)"
        mean = f"CASE WHEN {n} <> 0 THEN (sum(active) OVER {w} - active) / {n} END"
        ss = f"(sum(active * active) OVER {w} - active * active)"
        var = f"CASE WHEN {n} - 1 <> 0 THEN ({ss} - {n} * ({mean}) * ({mean})) / ({n} - 1) END"
        return f"{n} AS {p}_n, {mean} AS {p}_mean, sqrt(greatest({var}, 0.0)) AS {p}_std"

    return f"""
WITH d AS (SELECT DISTINCT dbid, instance_number, sample_id, session_id, sample_time FROM ash_samples),
s AS (SELECT dbid, instance_number, sample_id, min(sample_time) AS st, count(*) AS active FROM d GROUP BY 1, 2, 3),
h AS (SELECT dbid, instance_number, date_trunc('hour', st AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
             avg(active) AS active, count(*) AS samples FROM s GROUP BY 1, 2, 3),
f AS (SELECT *, hour(hour AT TIME ZONE 'UTC') AS hod, dayofweek(hour AT TIME ZONE 'UTC') AS dow FROM h),
b AS (SELECT *, {loo("hod", "d")}, {loo("dow, hod", "w")} FROM f),
x AS (SELECT dbid, instance_number, hour, active, samples,
             CASE WHEN w_n >= 3 THEN 'weekly' ELSE 'daily' END AS baseline,
             CASE WHEN w_n >= 3 THEN w_mean ELSE d_mean END AS baseline_mean,
             CASE WHEN w_n >= 3 THEN w_std ELSE d_std END AS baseline_std, greatest(w_n, d_n) >= 3 AS enough
      FROM b),
z AS (SELECT *, CASE WHEN baseline_std > 0 THEN (active - baseline_mean) / baseline_std END AS z FROM x),
a AS (SELECT dbid, instance_number, date_trunc('hour', end_interval_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
             avg(aas) AS db_time_aas
      FROM ({AVERAGE_ACTIVE_SESSIONS_SQL}) GROUP BY 1, 2, 3)
SELECT z.* EXCLUDE (enough), a.db_time_aas,
       coalesce(abs(z.z) > 3.0, false) OR coalesce(enough AND baseline_std = 0 AND abs(active - baseline_mean) > 1e-6, false) AS anomaly
FROM z LEFT JOIN a USING (dbid, instance_number, hour)
"""


LOAD_ANOMALIES_SQL = _load_anomalies_sql()
