"""Jobs over session samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import samples as ops
from fleetscope.plans.common import observed_end, table


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_profile(table(spark, root, "ash_samples"), grain="minute")


def load_profile_hourly(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_profile(table(spark, root, "ash_samples"), grain="hour")


def sample_horizon(spark: SparkSession, root: str) -> DataFrame:
    return ops.sample_horizon(table(spark, root, "ash_samples"))


def sql_by_wait_class(spark: SparkSession, root: str) -> DataFrame:
    return ops.sql_by_wait_class(table(spark, root, "ash_samples"), observed_end(spark, root))


def top_cpu_sql(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_cpu_sql(table(spark, root, "ash_samples"), observed_end(spark, root))


def top_wait_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_wait_events(table(spark, root, "ash_samples"), observed_end(spark, root))


def execution_spans(spark: SparkSession, root: str) -> DataFrame:
    return ops.execution_spans(
        table(spark, root, "ash_samples"), table(spark, root, "sql_texts"), observed_end(spark, root)
    )


def top_io_sql(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_io_sql(
        table(spark, root, "ash_samples"), table(spark, root, "db_snapshots"), observed_end(spark, root), days=7, n=10
    )


def truncated_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.truncated_history(table(spark, root, "ash_samples"), observed_end(spark, root))


def sql_user_samples(spark: SparkSession, root: str) -> DataFrame:
    return ops.sql_user_samples(table(spark, root, "ash_samples"))


# Reference SQL (DuckDB dialect) stating what each job returns, over the
# tables registered as views under their own names. Timestamps are bucketed
# in UTC. Re-sent copies are identical rows, so DISTINCT removes them.
AS_OF_SQL = "(SELECT max(end_interval_time) FROM db_snapshots)"

LOAD_PROFILE_SQL = """
WITH d AS (
  SELECT DISTINCT dbid, instance_number, sample_id, session_id, sample_time, session_state
  FROM ash_samples),
s AS (
  SELECT dbid, instance_number, sample_id, min(sample_time) AS st,
         count(*) FILTER (WHERE session_state = 'ON CPU') AS cpu,
         count(*) FILTER (WHERE session_state = 'WAITING') AS waiting,
         count(*) AS active
  FROM d GROUP BY dbid, instance_number, sample_id)
SELECT dbid, instance_number,
       date_trunc('minute', (st AT TIME ZONE 'UTC') + INTERVAL 30 SECOND) AT TIME ZONE 'UTC' AS period,
       round(avg(cpu) + 1e-9, 1) AS cpu,
       round(avg(waiting) + 1e-9, 1) AS waiting,
       round(avg(active) + 1e-9, 1) AS active,
       round(coalesce(var_samp(active), 0) / avg(active) + 1e-9, 1) AS var_to_mean
FROM s GROUP BY 1, 2, 3
"""

SAMPLE_HORIZON_SQL = """
SELECT dbid, instance_number, min(sample_time) AS first_sample, max(sample_time) AS last_sample,
       count(DISTINCT sample_id) AS samples
FROM ash_samples GROUP BY dbid, instance_number
"""

SQL_BY_WAIT_CLASS_SQL = f"""
WITH d AS (
  SELECT DISTINCT dbid, instance_number, sample_id, session_id, sql_id
  FROM ash_samples
  WHERE session_state = 'WAITING' AND wait_class = 'User I/O' AND sql_id IS NOT NULL
    AND sample_time > {AS_OF_SQL} - INTERVAL 5 MINUTE AND sample_time <= {AS_OF_SQL})
SELECT dbid, sql_id, count(*) AS waits FROM d GROUP BY dbid, sql_id
ORDER BY waits DESC, sql_id
"""

TOP_CPU_SQL_SQL = f"""
WITH d AS (
  SELECT DISTINCT dbid, instance_number, sample_id, session_id, sql_id, session_state
  FROM ash_samples
  WHERE sql_id IS NOT NULL
    AND sample_time > {AS_OF_SQL} - INTERVAL 5 MINUTE AND sample_time <= {AS_OF_SQL}),
a AS (
  SELECT dbid, instance_number, sql_id,
         count(*) FILTER (WHERE session_state = 'ON CPU') AS on_cpu,
         count(*) FILTER (WHERE session_state = 'WAITING') AS waiting
  FROM d GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY on_cpu DESC, instance_number, sql_id) AS rank
  FROM a)
SELECT * FROM r WHERE rank <= 10
"""

TOP_WAIT_EVENTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT dbid, instance_number, sample_id, session_id, session_serial, sql_id, event, session_state
  FROM ash_samples
  WHERE sql_id IS NOT NULL
    AND sample_time > {AS_OF_SQL} - INTERVAL 5 MINUTE AND sample_time <= {AS_OF_SQL}),
a AS (
  SELECT dbid, instance_number, sql_id, event,
         count(*) FILTER (WHERE session_state = 'ON CPU') AS on_cpu,
         count(*) FILTER (WHERE session_state = 'WAITING') AS waiting,
         count(DISTINCT (session_id, session_serial)) AS sessions
  FROM d GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dbid
         ORDER BY waiting DESC, instance_number, sql_id, event NULLS FIRST) AS rank
  FROM a)
SELECT * FROM r WHERE rank <= 10
"""

EXECUTION_SPANS_SQL = f"""
WITH d AS (
  SELECT DISTINCT dbid, instance_number, sample_id, session_id, sql_id, sql_child_number,
         sql_exec_start, sql_exec_id, sample_time
  FROM ash_samples WHERE sql_exec_id IS NOT NULL AND sql_exec_start IS NOT NULL),
a AS (
  SELECT dbid, sql_id, sql_child_number, sql_exec_start, sql_exec_id,
         min(sample_time) AS first_sample, max(sample_time) AS last_sample, count(*) AS samples
  FROM d GROUP BY ALL),
t AS (SELECT DISTINCT ON (dbid, sql_id) dbid, sql_id, sql_text FROM sql_texts)
SELECT a.dbid, a.sql_id, sql_child_number, sql_exec_start, sql_exec_id, first_sample, last_sample,
       (epoch_us(last_sample) - epoch_us(sql_exec_start)) / 1e6 AS elapsed_secs,
       (epoch_us({AS_OF_SQL}) - epoch_us(last_sample)) / 1e6 AS idle_secs,
       samples, t.sql_text
FROM a LEFT JOIN t ON a.dbid = t.dbid AND a.sql_id = t.sql_id
"""

TOP_IO_SQL_SQL = f"""
WITH s AS (
  SELECT DISTINCT dbid, instance_number, snap_id FROM db_snapshots
  WHERE begin_interval_time >= {AS_OF_SQL} - INTERVAL 7 DAY),
d AS (
  SELECT DISTINCT a.dbid, a.instance_number, a.sample_id, a.session_id, a.sql_id
  FROM ash_samples a JOIN s USING (dbid, instance_number, snap_id)
  WHERE a.event IN ('db file sequential read', 'db file scattered read') AND a.sql_id IS NOT NULL),
g AS (SELECT dbid, sql_id, 10 * count(*) AS io_secs FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY io_secs DESC, sql_id) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
"""

TRUNCATED_HISTORY_SQL = f"""
WITH f AS (
  SELECT dbid, sql_id, min(sample_time) AS first_sample FROM ash_samples
  WHERE sql_id IS NOT NULL GROUP BY ALL),
a AS (SELECT dbid, min(sample_time) AS oldest FROM ash_samples GROUP BY dbid),
o AS (SELECT f.*, a.oldest FROM f JOIN a USING (dbid)),
x AS (
  SELECT *, (epoch_us({AS_OF_SQL}) - epoch_us(first_sample)) / 1e6 AS age,
            (epoch_us({AS_OF_SQL}) - epoch_us(oldest)) / 1e6 AS span FROM o)
SELECT dbid, sql_id, first_sample,
       CAST(CASE WHEN age = 0 AND span = 0 THEN 100 ELSE round(100.0 * age / span + 1e-9, 0) END AS BIGINT) AS age_pct,
       CASE WHEN age = 0 AND span = 0 THEN 100 ELSE round(100.0 * age / span + 1e-9, 0) END >= 90 AS truncated
FROM x
"""

SQL_USER_SAMPLES_SQL = """
SELECT DISTINCT dbid, instance_number, sample_id, session_id, sample_time, user_id, sql_id, session_state
FROM ash_samples WHERE sql_id IS NOT NULL
"""

LOAD_PROFILE_HOURLY_SQL = LOAD_PROFILE_SQL.replace(
    "date_trunc('minute', (st AT TIME ZONE 'UTC') + INTERVAL 30 SECOND)",
    "date_trunc('hour', (st AT TIME ZONE 'UTC') + INTERVAL 30 MINUTE)",
)
