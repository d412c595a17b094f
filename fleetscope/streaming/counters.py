"""Counter deltas emitted as snapshot counters arrive on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.exprs import reset_delta
from fleetscope.sinks.storage import in_partitions_of
from fleetscope.sinks.versions import current, replace_partitions
from fleetscope.streaming.common import ARRIVAL, read_changelog, write_batch_once

SERIES = ["dbid", "instance_number", "stat_source", "stat_name"]
OUTPUT = ["dbid", "instance_number", "snap_id", "stat_source", "stat_name", "value", "delta", "late"]
LAST = "dbid long, instance_number long, stat_source string, stat_name string, snap_id long, value double"


def deltas_in_order(rows: DataFrame, last: DataFrame) -> DataFrame:
    """Each row with its delta and whether it is late, taken in the order of arrival.

    ``last`` has the newest snapshot of every series before these rows; it goes
    first in each series. A row is compared with the highest snapshot before it.
    At or below that one it is late: it has no delta, and later rows pass it over.
    A fall of the counter is a restart, and the delta is the value itself.
    """
    both = rows.withColumn("_new", F.lit(True)).unionByName(last, allowMissingColumns=True)
    arrival = Window.partitionBy(*SERIES).orderBy(*(F.col(c).asc_nulls_first() for c in ARRIVAL))
    before = arrival.rowsBetween(Window.unboundedPreceding, -1)
    # of equal snapshots the first to arrive counts
    both = both.withColumn("_place", -F.row_number().over(arrival))
    both = both.withColumn("_top", F.max(F.struct("snap_id", "_place", "value")).over(before)).where("_new")
    late = F.coalesce(F.col("snap_id") <= F.col("_top.snap_id"), F.lit(False))
    known = ~late & F.col("_top.value").isNotNull()
    return both.withColumns({"delta": F.when(known, reset_delta(F.col("value"), F.col("_top.value"))), "late": late})


def newest_per_series(rows: DataFrame, last: DataFrame) -> DataFrame:
    """The highest snapshot of each series after ``rows``; of equal ones the first to arrive."""
    both = rows.select(*SERIES, "snap_id", "value", *ARRIVAL).unionByName(last, allowMissingColumns=True)
    order = Window.partitionBy(*SERIES).orderBy(F.col("snap_id").desc(), *(F.col(c).asc_nulls_first() for c in ARRIVAL))
    return both.withColumn("_n", F.row_number().over(order)).where("_n = 1").select(*SERIES, "snap_id", "value")


def start_counter_deltas(stats_stream: DataFrame, sink: str, state: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream: the rows of each micro-batch go to ``sink`` with their deltas.

    ``stats_stream`` comes from ``read_stream`` with ``arrival=True``. The newest
    snapshot of every series is kept at ``state`` by database; a batch reads and
    replaces only the databases it has rows of. A batch repeated after a failure
    starts from what was known before it, and its rows are written once.
    """

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.select("dbid").distinct()
        last = in_partitions_of(current(spark, state, LAST, ["dbid"], before=batch_id + 1), touched, ["dbid"])
        write_batch_once(deltas_in_order(batch, last).select(*OUTPUT), sink, batch_id)
        replace_partitions(newest_per_series(batch, last), touched, state, ["dbid"], batch_id + 1)

    writer = stats_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_deltas(spark: SparkSession, sink: str) -> DataFrame:
    """All rows emitted so far."""
    return read_changelog(spark, sink).select(*OUTPUT)
