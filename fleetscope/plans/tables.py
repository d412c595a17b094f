"""Jobs of the general table tools and the loaders, over the telemetry tables.

Jobs that write put their output under a fresh folder of the session's work
root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetscope.operators import tables as ops
from fleetscope.operators.counters import calendar
from fleetscope.plans.common import observed_end, table
from fleetscope.session import configure, run_folder
from fleetscope.sinks import export, ingest, partitions, profiles, repository
from fleetscope.sources.schemas import KEYS, SCHEMAS
from fleetscope.sources import tables as source_tables
from fleetscope.sources.tables import database_names, table_path

ASH_KEY = KEYS["ash_samples"]
#: Buckets of a day of samples; choose so many that one fits an executor's memory.
SAMPLE_BUCKETS = 8


def run_database(spark: SparkSession, job: str) -> str:
    """A fresh catalog database stored under the work root."""
    name = f"fleetscope_{job}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_folder(spark, job)}'")
    return name


def expand_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    cal = calendar(table(spark, root, "db_snapshots"))
    out = ops.expand_date_ranges(cal, "begin_interval_time", "end_interval_time", 1)
    return out.select("dbid", "instance_number", "snap_id", "at")


def _sample_days(spark: SparkSession, root: str) -> DataFrame:
    ash = table(spark, root, "ash_samples")
    return ash.select(F.lit("ash_samples").alias("table_name"), F.to_date("sample_time").alias("day"))


def plan_partitions(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_partitions(_sample_days(spark, root), observed_end(spark, root), 7)


def expire_partitions(spark: SparkSession, root: str) -> DataFrame:
    return ops.expire_partitions(_sample_days(spark, root), observed_end(spark, root), 3)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the session samples by database, as stored."""
    out = run_folder(spark, "profile_table")
    prof = ops.profile_table(table(spark, root, "ash_samples"), ["dbid"])
    prof.write.parquet(f"{out}/ash_samples_profile")
    return spark.read.parquet(f"{out}/ash_samples_profile")


def with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return ops.with_subtotals(table(spark, root, "datafiles"), ["dbid", "tablespace_name"], ["bytes"])


def export_typed_csv(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "export_typed_csv")
    export.export_typed_csv(table(spark, root, "sql_texts"), out)
    return spark.read.text(f"{out}/data").withColumnRenamed("value", "line")


def ingest_session_samples(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "ingest_session_samples")
    ingest.ingest_session_samples(spark, table_path(root, "ash_samples"), f"{out}/ash_history", f"{out}/ash_rejects")
    cols = table(spark, root, "ash_samples").columns
    return spark.read.schema(SCHEMAS["ash_samples"]).parquet(f"{out}/ash_history").select(*cols)


def ingest_snapshot_calendar(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "ingest_snapshot_calendar")
    ingest.ingest_snapshot_calendar(spark, table_path(root, "db_snapshots"), f"{out}/calendar", f"{out}/rejects")
    cols = table(spark, root, "db_snapshots").columns
    return spark.read.schema(SCHEMAS["db_snapshots"]).parquet(f"{out}/calendar").select(*cols)


def ingest_session_captures(spark: SparkSession, root: str) -> DataFrame:
    """The history of captured sessions after a load; their locks go to a table beside it."""
    out = run_folder(spark, "ingest_session_captures")
    ingest.ingest_session_captures(spark, table_path(root, "session_captures"), f"{out}/sessions", f"{out}/locks")
    cols = [c for c in table(spark, root, "session_captures").columns if c != "locks"]
    captured = [f for f in SCHEMAS["session_captures"].fields if f.name != "locks"]
    schema = StructType([*captured, StructField("lock_count", LongType())])
    return spark.read.schema(schema).parquet(f"{out}/sessions").select(*cols, "lock_count")


def ingest_archived_logs(spark: SparkSession, root: str) -> DataFrame:
    """The history of archived logs after a load; conflicting listings go to a table beside it."""
    out = run_folder(spark, "ingest_archived_logs")
    configure(spark)
    ingest.ingest_archived_logs(spark, table_path(root, "redo_logs"), f"{out}/listings", f"{out}/logs", f"{out}/rejects")
    return ingest.log_history(spark, f"{out}/logs")


def ingest_counter_snapshots(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "ingest_counter_snapshots")
    names = ["stat_values", "wait_totals", "param_history"]
    counts = ingest.ingest_counter_snapshots(
        spark,
        {n: table_path(root, n) for n in names},
        table(spark, root, "db_snapshots"),
        {n: f"{out}/{n}" for n in names},
        {n: f"{out}/{n}_rejects" for n in names},
    )
    counts.write.parquet(f"{out}/reject_counts")
    return spark.read.parquet(f"{out}/reject_counts")


def load_workload_repository(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "load_workload_repository")
    return repository.load_workload_repository(
        table(spark, root, "db_snapshots"), table(spark, root, "stat_values"), f"{out}/workload_history"
    )


def publish_day_partition(spark: SparkSession, root: str) -> DataFrame:
    """Load the samples into a day-partitioned table, then rebuild the day
    before the end of the observed period from the source and swap it in."""
    out = run_folder(spark, "publish_day_partition")
    ingest.ingest_session_samples(spark, table_path(root, "ash_samples"), f"{out}/clean", f"{out}/rejects")
    db = run_database(spark, "publish")
    target, staging = f"{db}.ash_history", f"{db}.ash_staging"
    # ids are partition folders, whose types would be guessed otherwise
    clean = spark.read.parquet(f"{out}/clean").withColumn("dbid", F.col("dbid").cast("long"))
    cols = [c for c in table(spark, root, "ash_samples").columns]
    partitions.create_day_table(clean.select(*cols, "day"), target, ASH_KEY, SAMPLE_BUCKETS)
    day = (observed_end(spark, root) - dt.timedelta(days=1)).date()
    rebuilt = clean.where(F.col("day") == F.lit(day)).select(*cols)
    published = partitions.publish_day_partition(
        rebuilt, target, staging, day, "sample_time", ASH_KEY, profile_path=f"{out}/day_profile"
    )
    return published.select("dbid", "instance_number", "sample_id", "session_id", "sample_time")


def for_target(spark: SparkSession, root: str) -> DataFrame:
    """Samples of the databases whose name ends in "tst", from the history stored by database."""
    out = run_folder(spark, "for_target")
    ingest.ingest_session_samples(spark, table_path(root, "ash_samples"), f"{out}/samples", f"{out}/rejects")
    database_names(table(spark, root, "db_snapshots")).coalesce(1).write.parquet(f"{out}/names")
    history = spark.read.schema(SCHEMAS["ash_samples"]).parquet(f"{out}/samples")
    chosen = source_tables.for_target(history, spark.read.parquet(f"{out}/names"), "%tst")
    return chosen.select(*ASH_KEY, "sample_time", "session_state", "event", "sql_id")


def incremental_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """The column profile of the session samples, after the newest day is added to all earlier ones."""
    out = run_folder(spark, "incremental_table_profile")
    samples = table(spark, root, "ash_samples")
    newest = samples.agg(F.to_date(F.max("sample_time"))).first()[0]
    for days in () if newest is None else (F.col("sample_time") < F.lit(newest), F.col("sample_time") >= F.lit(newest)):
        profiles.add_days(samples.where(days), "sample_time", f"{out}/profiles")
    return profiles.read_profile(spark, f"{out}/profiles")


# Reference SQL (DuckDB) for the jobs above.
AS_OF_SQL = "(SELECT max(end_interval_time) FROM db_snapshots)"
AS_OF_DAY_SQL = f"CAST({AS_OF_SQL} AT TIME ZONE 'UTC' AS DATE)"

EXPAND_DATE_RANGES_SQL = """
SELECT c.dbid, c.instance_number, c.snap_id, c.begin_interval_time + k * INTERVAL 1 DAY AS at
FROM (SELECT DISTINCT * FROM db_snapshots) c,
     LATERAL generate_series(1, CAST(ceil((epoch_us(c.end_interval_time) - epoch_us(c.begin_interval_time))
                                          / 1e6 / 86400.0) AS BIGINT)) AS g(k)
"""

PLAN_PARTITIONS_SQL = f"""
WITH h AS (SELECT max(CAST(sample_time AT TIME ZONE 'UTC' AS DATE)) AS high FROM ash_samples)
SELECT 'ash_samples' AS table_name, CAST(d AS DATE) AS day, 'p' || strftime(d, '%Y%m%d') AS partition_name
FROM h, LATERAL generate_series(CAST(h.high + 1 AS TIMESTAMP), CAST({AS_OF_DAY_SQL} + 7 AS TIMESTAMP),
                                INTERVAL 1 DAY) AS g(d)
"""

EXPIRE_PARTITIONS_SQL = f"""
SELECT DISTINCT 'ash_samples' AS table_name, CAST(sample_time AT TIME ZONE 'UTC' AS DATE) AS day
FROM ash_samples
WHERE (CAST(sample_time AT TIME ZONE 'UTC' AS DATE) + 1) < ({AS_OF_SQL} AT TIME ZONE 'UTC') - INTERVAL 3 DAY
"""

WITH_SUBTOTALS_SQL = """
SELECT 'DETAIL' AS level, dbid, tablespace_name, CAST(bytes AS DOUBLE) AS sum_bytes, CAST(bytes AS DOUBLE) AS avg_bytes,
       CAST(bytes AS DOUBLE) AS max_bytes, CAST(1 AS BIGINT) AS count_rows
FROM datafiles
UNION ALL
SELECT CASE WHEN grouping(dbid, tablespace_name) = 3 THEN 'TOTAL' ELSE 'SUBTOTAL' END, dbid, tablespace_name,
       CAST(sum(bytes) AS DOUBLE), avg(bytes), CAST(max(bytes) AS DOUBLE), count(*)
FROM datafiles GROUP BY ROLLUP (dbid, tablespace_name)
"""

EXPORT_TYPED_CSV_SQL = """
SELECT concat_ws(',', coalesce(CAST(dbid AS VARCHAR), ''),
                 '"' || coalesce(replace(replace(replace(sql_id, '\\', '\\\\'), '"', '\\"'), chr(10), ''), '') || '"',
                 coalesce(CAST(command_type AS VARCHAR), ''),
                 '"' || coalesce(replace(replace(replace(sql_text, '\\', '\\\\'), '"', '\\"'), chr(10), ''), '') || '"')
       AS line
FROM sql_texts
"""

INGEST_SESSION_SAMPLES_SQL = """
SELECT DISTINCT * FROM ash_samples
WHERE dbid IS NOT NULL AND instance_number IS NOT NULL AND sample_id IS NOT NULL AND session_id IS NOT NULL
  AND session_state IN ('ON CPU', 'WAITING') AND NOT (session_state = 'ON CPU' AND event IS NOT NULL)
"""

INGEST_SNAPSHOT_CALENDAR_SQL = """
SELECT DISTINCT dbid, instance_number, snap_id, upper(db_name) AS db_name, begin_interval_time, end_interval_time,
       startup_time
FROM db_snapshots WHERE begin_interval_time <= end_interval_time
"""

INGEST_SESSION_CAPTURES_SQL = """
SELECT DISTINCT * EXCLUDE (locks), CAST(len(locks) AS BIGINT) AS lock_count FROM session_captures
"""

INGEST_ARCHIVED_LOGS_SQL = """
SELECT dbid, dbinc_key, thread, sequence, dest, any_value(first_scn) AS first_scn, any_value(next_scn) AS next_scn,
       any_value(first_time) AS first_time, any_value(next_time) AS next_time,
       CASE WHEN bool_or(archived = 'YES') THEN 'YES' WHEN bool_or(archived = 'NO') THEN 'NO' END AS archived,
       CASE WHEN bool_or(applied = 'YES') THEN 'YES' WHEN bool_or(applied = 'NO') THEN 'NO' END AS applied,
       min(completion_time) AS completion_time, any_value(blocks) AS blocks, any_value(block_size) AS block_size,
       any_value(name) AS name, max(backup_bs_key) AS backup_bs_key
FROM redo_logs GROUP BY 1, 2, 3, 4, 5
HAVING count(DISTINCT (first_scn, next_scn, first_time, next_time, blocks, block_size, name)) = 1
"""

INGEST_COUNTER_SNAPSHOTS_SQL = """
WITH cal AS (SELECT DISTINCT dbid, instance_number, snap_id FROM db_snapshots),
s AS (
  SELECT CASE WHEN c.snap_id IS NULL THEN 'orphan' WHEN t.value < 0 THEN 'negative'
              WHEN row_number() OVER (PARTITION BY t.dbid, t.instance_number, t.snap_id, t.stat_source, t.stat_name) > 1
              THEN 'repeat' END AS reason
  FROM stat_values t LEFT JOIN cal c USING (dbid, instance_number, snap_id)),
w AS (
  SELECT CASE WHEN c.snap_id IS NULL THEN 'orphan' WHEN t.total_waits < 0 OR t.time_waited_micro < 0 THEN 'negative'
              WHEN row_number() OVER (PARTITION BY t.dbid, t.instance_number, t.snap_id, t.event_name) > 1
              THEN 'repeat' END AS reason
  FROM wait_totals t LEFT JOIN cal c USING (dbid, instance_number, snap_id)),
p AS (
  SELECT CASE WHEN c.snap_id IS NULL THEN 'orphan'
              WHEN row_number() OVER (PARTITION BY t.dbid, t.instance_number, t.snap_id, t.parameter_name) > 1
              THEN 'repeat' END AS reason
  FROM param_history t LEFT JOIN cal c USING (dbid, instance_number, snap_id))
SELECT 'stat_values' AS table_name, reason, count(*) AS rows FROM s WHERE reason IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'wait_totals', reason, count(*) FROM w WHERE reason IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'param_history', reason, count(*) FROM p WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LOAD_WORKLOAD_REPOSITORY_SQL = """
WITH cal AS (SELECT DISTINCT * FROM db_snapshots),
c AS (SELECT * FROM cal c1 WHERE EXISTS (SELECT 1 FROM cal c0 WHERE c0.dbid = c1.dbid
        AND c0.instance_number = c1.instance_number AND c0.snap_id = c1.snap_id - 1)),
d AS (
  SELECT dbid, instance_number, snap_id, stat_name, CASE WHEN value >= pv THEN value - pv ELSE value END AS delta
  FROM (SELECT *, lag(snap_id) OVER w AS ps, lag(value) OVER w AS pv
        FROM (SELECT DISTINCT * FROM stat_values WHERE stat_source = 'time_model' AND stat_name IN ('DB time', 'DB CPU'))
        WINDOW w AS (PARTITION BY dbid, instance_number, stat_source, stat_name ORDER BY snap_id))
  WHERE ps = snap_id - 1),
p AS (SELECT dbid, instance_number, snap_id, max(delta) FILTER (WHERE stat_name = 'DB time') / 1e6 AS db_time_secs,
             max(delta) FILTER (WHERE stat_name = 'DB CPU') / 1e6 AS db_cpu_secs FROM d GROUP BY 1, 2, 3)
SELECT c.dbid, c.instance_number, c.snap_id, upper(c.db_name) AS db_name, c.begin_interval_time, c.end_interval_time,
       (epoch_us(c.end_interval_time) - epoch_us(c.begin_interval_time)) / 1e6 AS elapsed_secs,
       p.db_time_secs, p.db_cpu_secs,
       p.db_time_secs / nullif((epoch_us(c.end_interval_time) - epoch_us(c.begin_interval_time)) / 1e6, 0) AS aas
FROM c LEFT JOIN p USING (dbid, instance_number, snap_id)
"""

PUBLISH_DAY_PARTITION_SQL = f"""
SELECT DISTINCT dbid, instance_number, sample_id, session_id, sample_time FROM ash_samples
WHERE dbid IS NOT NULL AND instance_number IS NOT NULL AND sample_id IS NOT NULL AND session_id IS NOT NULL
  AND session_state IN ('ON CPU', 'WAITING') AND NOT (session_state = 'ON CPU' AND event IS NOT NULL)
  AND CAST(sample_time AT TIME ZONE 'UTC' AS DATE) = {AS_OF_DAY_SQL} - 1
"""

FOR_TARGET_SQL = f"""
SELECT dbid, instance_number, sample_id, session_id, sample_time, session_state, event, sql_id
FROM ({INGEST_SESSION_SAMPLES_SQL}) WHERE dbid IN (SELECT dbid FROM db_snapshots WHERE lower(db_name) LIKE '%tst')
"""
