"""Streaming jobs run to the end of the available files.

Each job reads its table as a file stream (``availableNow``),
checkpoints under a fresh work folder and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import run_folder
from fleetscope.streaming import counters, load_profile, redo
from fleetscope.streaming.common import read_changelog, read_table_stream, run_available


def stream_load_profile(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_load_profile")
    stream = read_table_stream(spark, root, "ash_samples")
    return load_profile.run_to_end(stream, f"{out}/profile", f"{out}/checkpoint")


def stream_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_counter_deltas")
    stream = read_table_stream(spark, root, "stat_values", arrival=True)
    run_available(counters.start_counter_deltas(stream, f"{out}/deltas", f"{out}/last", f"{out}/checkpoint"))
    return counters.read_deltas(spark, f"{out}/deltas")


def stream_standby_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_standby_alerts")
    stream = read_table_stream(spark, root, "redo_logs")
    run_available(redo.start_log_store(stream, f"{out}/logs", f"{out}/checkpoint"))
    return redo.standby_alerts(spark, f"{out}/logs").select("dbid", "dest", "logs", "applied_logs", "alert")


def stream_log_feed(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_log_feed")
    stream = read_table_stream(spark, root, "redo_logs", arrival=True)
    run_available(redo.start_log_feed(stream, f"{out}/feed", f"{out}/marks", f"{out}/checkpoint"))
    return read_changelog(spark, f"{out}/feed").drop("batch_id")


# Reference SQL (DuckDB) for the jobs above.
STREAM_COUNTER_DELTAS_SQL = """
SELECT dbid, instance_number, snap_id, stat_source, stat_name, value,
       CASE WHEN snap_id <= top.s THEN NULL WHEN value >= top.v THEN value - top.v WHEN value < top.v THEN value END AS delta,
       coalesce(snap_id <= top.s, false) AS late
FROM (SELECT *, max({'s': snap_id, 'n': -n, 'v': value}) OVER (
        PARTITION BY dbid, instance_number, stat_source, stat_name ORDER BY n
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
      FROM (SELECT *, row_number() OVER () AS n FROM stat_values))
"""

STREAM_STANDBY_ALERTS_SQL = """
WITH m AS (SELECT max(completion_time) AS t FROM redo_logs),
r AS (SELECT DISTINCT l.* FROM redo_logs l, m
      WHERE dest <> 'LOCAL' AND completion_time > m.t - INTERVAL 24 HOUR AND completion_time <= m.t),
a AS (
  SELECT dbid, dest, count(*) AS logs, count(*) FILTER (WHERE applied = 'YES') AS applied_logs,
         (epoch_us(any_value(m.t)) - epoch_us(max(next_time))) / 1e6 AS gen_age,
         (epoch_us(any_value(m.t)) - epoch_us(max(completion_time))) / 1e6 AS arch_age,
         (epoch_us(any_value(m.t)) - epoch_us(max(completion_time) FILTER (WHERE applied = 'YES'))) / 1e6 AS applied_age
  FROM r, m GROUP BY 1, 2)
SELECT dbid, dest, logs, applied_logs,
       logs > applied_logs + 1 OR coalesce(gen_age > 7200, false) OR coalesce(arch_age > 4800, false)
       OR coalesce(applied_age > 3600, false) AS alert
FROM a
"""

STREAM_LOG_FEED_SQL = """
SELECT DISTINCT ON (dbid, dbinc_key, thread, sequence) dbid, dbinc_key, thread, sequence, name, blocks
FROM (SELECT *, row_number() OVER () AS n FROM redo_logs) WHERE dest = 'LOCAL' AND archived = 'YES'
ORDER BY dbid, dbinc_key, thread, sequence, n
"""
