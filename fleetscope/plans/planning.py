"""Jobs for capacity planning and for finding what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import planning as ops
from fleetscope.plans.common import EPOCH, newest, observed_end, table
from fleetscope.plans.counters import AS_OF_SQL, CALENDAR_SQL, WAIT_COUNTER_DELTAS_SQL, stat_deltas_sql


def coincident_peak(spark: SparkSession, root: str) -> DataFrame:
    return ops.coincident_peak(table(spark, root, "stat_values"), table(spark, root, "db_snapshots"))


def load_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The day after the newest sample, and a test on the day up to it."""
    ash = table(spark, root, "ash_samples")
    return ops.load_forecast(ash, newest(ash, F.max("sample_time")) or EPOCH)


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The last day of the calendar against the day before."""
    return ops.period_comparison(
        table(spark, root, "sql_stats"), table(spark, root, "wait_totals"), table(spark, root, "db_snapshots"), observed_end(spark, root)
    )


# Reference SQL (DuckDB) for the jobs above; forecasts are tested by their error instead.
COINCIDENT_PEAK_SQL = f"""
WITH d AS ({stat_deltas_sql("stat_source = 'osstat' AND stat_name = 'BUSY_TIME'")}),
c AS (SELECT dbid, instance_number, snap_id, date_trunc('hour', begin_interval_time) AS hour,
             epoch(end_interval_time) - epoch(begin_interval_time) AS secs FROM {CALENDAR_SQL}),
i AS (SELECT dbid, instance_number, hour, sum(delta) / 100 / sum(secs) AS cores
      FROM d JOIN c USING (dbid, instance_number, snap_id) WHERE secs > 0 GROUP BY ALL),
b AS (SELECT dbid, hour, sum(cores) AS cores FROM i GROUP BY ALL),
p AS (SELECT hour FROM b GROUP BY hour ORDER BY sum(cores) DESC, hour LIMIT 1),
o AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY dbid ORDER BY cores DESC, hour) = 1)
SELECT o.dbid, o.hour AS own_peak_hour, o.cores AS own_peak_cores, p.hour AS fleet_peak_hour,
       coalesce(b.cores, 0) AS cores_at_fleet_peak
FROM o CROSS JOIN p LEFT JOIN b ON b.dbid = o.dbid AND b.hour = p.hour
"""

PERIOD_COMPARISON_SQL = f"""
WITH c AS (SELECT dbid, instance_number, snap_id, end_interval_time > {AS_OF_SQL} - INTERVAL 24 HOUR AS later
           FROM {CALENDAR_SQL} WHERE end_interval_time > {AS_OF_SQL} - INTERVAL 48 HOUR),
idle AS (SELECT DISTINCT event_name FROM wait_totals WHERE wait_class = 'Idle'),
r AS (SELECT dbid, instance_number, snap_id, 'SQL' AS kind, sql_id AS name, elapsed_time_delta AS micros FROM sql_stats
      UNION ALL
      SELECT dbid, instance_number, snap_id, 'EVENT', event_name, time_waited_micro_delta
      FROM ({WAIT_COUNTER_DELTAS_SQL}) ANTI JOIN idle USING (event_name)),
s AS (SELECT dbid, kind, name, coalesce(sum(micros) FILTER (WHERE NOT later), 0) / 1e6 AS before_secs,
             coalesce(sum(micros) FILTER (WHERE later), 0) / 1e6 AS after_secs
      FROM r JOIN c USING (dbid, instance_number, snap_id) GROUP BY ALL)
SELECT *, after_secs - before_secs AS change_secs FROM s WHERE before_secs > 0 OR after_secs > 0
"""
