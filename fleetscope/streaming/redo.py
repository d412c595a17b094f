"""Streaming jobs over archived-log records: standby alerts and the log feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.recovery import standby_health
from fleetscope.sinks.storage import in_partitions_of
from fleetscope.sinks.versions import current, replace_partitions
from fleetscope.streaming.common import ARRIVAL, newest_per_key, read_changelog, write_batch_once

LOG_KEY = ["dbid", "dbinc_key", "thread", "sequence", "dest"]
FEED_KEY = ["dbid", "dbinc_key", "thread", "sequence"]
THREAD = ["dbid", "dbinc_key", "thread"]
MARK_PARTS = ["dbid", "thread"]
RANGES = "dbid long, dbinc_key long, thread long, first long, last long"


def start_log_store(log_stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Store every archived-log row as it arrives, by the day it was completed.

    A later row for the same log, for example once applied, supersedes the
    earlier one when the logs are read, so alerts are evaluated on current facts.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("day", F.to_date("completion_time")), store, batch_id, ["day"])

    writer = log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_logs(spark: SparkSession, store: str, as_of: dt.datetime | None = None, hours: float = 24) -> DataFrame | None:
    """The newest row of each stored log; with ``as_of``, only of the days that its last ``hours`` fall in."""
    logs = read_changelog(spark, store)
    if logs is not None and as_of is not None:
        first = (as_of - dt.timedelta(hours=hours)).date()
        logs = logs.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(as_of.date())))
    return None if logs is None else newest_per_key(logs, LOG_KEY)


def standby_alerts(spark: SparkSession, store: str, as_of: dt.datetime | None = None, hours: float = 24) -> DataFrame:
    """Standby health over the stored logs of the last ``hours`` before ``as_of``
    (default: the newest completion time stored)."""
    if as_of is None:
        newest_day = read_changelog(spark, store).agg(F.max("day")).first()[0]
        newest = read_changelog(spark, store).where(F.col("day") == F.lit(newest_day))
        micros = newest.agg(F.unix_micros(F.max("completion_time"))).first()[0] or 0
        as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))
    return standby_health(current_logs(spark, store, as_of, hours), as_of, hours)


def start_heartbeat(
    spark: SparkSession, store: str, alerts: str, checkpoint: str, every: str = "1 minute", now: Callable[[], dt.datetime] | None = None
):
    """Look for alerts at fixed intervals, whether or not logs arrive.

    A standby that has stopped receiving logs sends no rows, so nothing would
    trigger a batch of the log stream. This stream is driven by a timer: each beat
    checks the stored logs at the current time and adds the alerts to ``alerts``
    with that time as ``as_of``. A standby is reported for 24 hours after its last log.
    """
    clock = now or (lambda: dt.datetime.now(dt.timezone.utc))

    def beat(batch: DataFrame, batch_id: int) -> None:
        if (as_of := clock()) is not None and current_logs(batch.sparkSession, store, as_of) is not None:
            found = standby_alerts(batch.sparkSession, store, as_of).where("alert")
            write_batch_once(found.withColumn("as_of", F.lit(as_of)), alerts, batch_id)

    timer = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return timer.writeStream.option("checkpointLocation", checkpoint).foreachBatch(beat).trigger(processingTime=every).start()


def log_feed(log_stream: DataFrame) -> DataFrame:
    """Archived local logs with the columns that are shipped."""
    return log_stream.where((F.col("dest") == "LOCAL") & (F.col("archived") == "YES")).select(*FEED_KEY, "name", "blocks", *ARRIVAL)


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of sequences per thread and incarnation, with those that overlap or follow each other joined."""
    order = Window.partitionBy(*THREAD).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_begins", begins).withColumn("_range", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*THREAD, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def start_log_feed(log_stream: DataFrame, sink: str, marks: str, checkpoint: str, trigger: dict | None = None):
    """Ship new logs to ``sink`` and note at ``marks`` which were shipped.

    A log is new when no earlier batch has shipped it, however late it
    arrives. ``log_stream`` comes from ``read_stream`` with ``arrival=True``; of
    several listings of a log the first counts. Shipped sequences are kept as
    ranges, a few for each thread, and a batch reads and replaces only those of
    the threads it has logs of. A batch repeated after a failure starts from
    what was shipped before it and writes nothing twice.
    """

    def ship(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.select(*MARK_PARTS).distinct()
        shipped = in_partitions_of(current(spark, marks, RANGES, MARK_PARTS, before=batch_id + 1), touched, MARK_PARTS)
        logs = batch.groupBy(*FEED_KEY).agg(F.min(F.struct(*ARRIVAL, "name", "blocks")).alias("l")).select(*FEED_KEY, "l.name", "l.blocks")
        within = (F.col("b.sequence") >= F.col("s.first")) & (F.col("b.sequence") <= F.col("s.last"))
        same = [F.col(f"b.{c}") == F.col(f"s.{c}") for c in THREAD]
        new = logs.alias("b").join(shipped.alias("s"), [*same, within], "left_anti")
        write_batch_once(new, sink, batch_id)
        own = batch.select(*THREAD, F.col("sequence").alias("first"), F.col("sequence").alias("last")).distinct()
        replace_partitions(joined_ranges(shipped.unionByName(own)), touched, marks, MARK_PARTS, batch_id + 1)

    writer = log_feed(log_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(ship)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def shipped_marks(spark: SparkSession, marks: str) -> DataFrame:
    """Highest shipped sequence per database and thread (no rows before the
    first shipment)."""
    return current(spark, marks, RANGES, MARK_PARTS).groupBy(*MARK_PARTS).agg(F.max("last").alias("sequence"))
