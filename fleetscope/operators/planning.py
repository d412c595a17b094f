"""Capacity planning: coinciding peaks, load forecasts and what changed between two periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.exprs import as_timestamp, dedupe, minus_seconds, seconds_between
from fleetscope.operators.counters import INSTANCE, WAIT_SERIES, K, calendar, counter_deltas, stat_deltas
from fleetscope.operators.samples import SAMPLE_KEY

SAMPLE_SECS = 10
HOUR, DAY = 3600, 86400


def busy_cores(stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Mean busy CPU cores per database and UTC hour, over all its instances."""
    secs = seconds_between("begin_interval_time", "end_interval_time")
    cal = calendar(snapshots).select(*K, F.date_trunc("hour", "begin_interval_time").alias("hour"), secs.alias("secs"))
    busy = stat_deltas(stats, "osstat", ["BUSY_TIME"]).join(cal.where("secs > 0"), K)
    cores = busy.groupBy(*INSTANCE, "hour").agg((F.sum("delta") / 100 / F.sum("secs")).alias("cores"))
    return cores.groupBy("dbid", "hour").agg(F.sum("cores").alias("cores"))


def coincident_peak(stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each database's own peak of busy cores beside its part in the fleet's peak hour.

    Databases that peak at different hours need less shared hardware than
    their own peaks add up to. Equal peaks go to the earliest hour. A database
    without snapshots in the fleet's peak hour has 0 cores there.
    """
    cores = busy_cores(stats, snapshots)
    fleet = cores.groupBy("hour").agg(F.sum("cores").alias("cores")).orderBy(F.desc("cores"), "hour").limit(1)
    at_peak = F.when(F.col("hour") == F.col("fleet_peak_hour"), F.col("cores")).otherwise(0.0)
    own = F.max(F.struct("cores", (-F.unix_micros("hour")).alias("early"), "hour"))
    return (
        cores.withColumn("fleet_peak_hour", fleet.select("hour").scalar())
        .groupBy("dbid", "fleet_peak_hour")
        .agg(own.alias("own"), F.max(at_peak).alias("cores_at_fleet_peak"))
        .select("dbid", F.col("own.hour").alias("own_peak_hour"), F.col("own.cores").alias("own_peak_cores"), "fleet_peak_hour", "cores_at_fleet_peak")
    )


def load_forecast(ash: DataFrame, last_sample: dt.datetime, days: int = 28) -> DataFrame:
    """Forecast each instance's mean active sessions by hour, and test the forecast.

    The 24 hours after that of ``last_sample`` are forecast from all samples.
    The 24 hours up to it are forecast from earlier samples only and stand
    beside the ``actual`` load, which shows how far to trust the forecast.

    An hour's forecast is the mean of the same clock hour over up to ``days``
    earlier days, hours without samples counting as 0. Clock hours that an
    instance has not yet lived through get its mean load. In the test hours,
    instances without earlier samples have none.
    """
    hour = F.date_trunc("hour", "sample_time")
    sampled = dedupe(ash.select(*SAMPLE_KEY, "sample_time"), SAMPLE_KEY).where(F.col("sample_time").isNotNull())
    load = sampled.groupBy(*INSTANCE, hour.alias("hour")).agg((F.count("*") * SAMPLE_SECS / HOUR).alias("load"))

    end = F.date_trunc("hour", as_timestamp(last_sample)) + F.make_dt_interval(hours=F.lit(1))
    cuts = {"test": minus_seconds(end, DAY), "next": end}
    sums = [
        F.sum(F.when((F.col("hour") < cut) & (F.col("hour") >= minus_seconds(cut, days * DAY)), F.col("load"))).alias(name)
        for name, cut in cuts.items()
    ]
    actual = F.sum(F.when(F.col("hour") >= cuts["test"], F.col("load"))).alias("actual")
    clocks = load.groupBy(*INSTANCE, F.hour("hour").alias("clock")).agg(F.min("hour").alias("first"), *sums, actual)
    by_clock = F.map_from_entries(F.collect_list(F.struct("clock", F.struct("test", "next", "actual"))))  # 24 at most
    whole = clocks.groupBy(*INSTANCE).agg(
        F.min("first").alias("first"), F.sum("test").alias("all_test"), F.sum("next").alias("all_next"), by_clock.alias("clocks")
    )
    hours = F.sequence(cuts["test"], end + F.make_dt_interval(hours=F.lit(23)), F.expr("INTERVAL 1 HOUR"))
    rows = whole.select("*", F.explode(hours).alias("hour")).withColumn("same", F.col("clocks")[F.hour("hour")]).select("*", "same.*")

    tested = F.col("hour") < end
    cut = F.when(tested, cuts["test"]).otherwise(cuts["next"])
    since = F.greatest("first", minus_seconds(cut, days * DAY))
    days_known = F.floor(seconds_between(since, "hour") / DAY)
    known = F.coalesce(F.when(tested, F.col("test")).otherwise(F.col("next")), F.lit(0.0))
    mean = F.when(tested, F.col("all_test")).otherwise(F.col("all_next")) / (seconds_between(since, cut) / HOUR)
    forecast = F.when(days_known > 0, known / days_known).otherwise(mean)
    return rows.select(
        *INSTANCE,
        "hour",
        F.when(tested, F.coalesce("actual", F.lit(0.0))).alias("actual"),
        F.when(F.col("first") < cut, F.coalesce(forecast, F.lit(0.0))).alias("forecast"),
    )


def period_comparison(sqlstat: DataFrame, waits: DataFrame, snapshots: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Seconds per statement and wait event in the last ``hours`` and in as many before.

    Idle waits are left out. Increments of waits are taken over the whole
    history before it is split, so the first snapshot of a period counts in
    full. Names without time in either period are absent.
    """
    at = as_timestamp(as_of)
    ended = F.col("end_interval_time")
    later = ended > minus_seconds(at, hours * HOUR)
    recent = calendar(snapshots).where((ended > minus_seconds(at, 2 * hours * HOUR)) & (ended <= at)).select(*K, later.alias("later"))
    deltas = counter_deltas(waits.select(*K, "event_name", "wait_class", "time_waited_micro"), WAIT_SERIES, values=["time_waited_micro"])
    deltas = deltas.where(~F.col("wait_class").eqNullSafe("Idle"))

    def seconds(rows: DataFrame, kind: str, name: str, micros: str) -> DataFrame:
        part = lambda period: F.coalesce(F.sum(F.when(period, F.col(micros))) / 1e6, F.lit(0.0))
        return rows.join(recent, K).groupBy("dbid", F.lit(kind).alias("kind"), F.col(name).alias("name")).agg(
            part(~F.col("later")).alias("before_secs"), part(F.col("later")).alias("after_secs")
        )

    both = seconds(sqlstat, "SQL", "sql_id", "elapsed_time_delta").unionByName(seconds(deltas, "EVENT", "event_name", "delta"))
    return both.where("before_secs > 0 OR after_secs > 0").withColumn("change_secs", F.col("after_secs") - F.col("before_secs"))
