"""Central workload repository: per-snapshot profiles appended to history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.exprs import seconds_between
from fleetscope.operators.counters import K, calendar, stat_deltas, with_previous_snapshot
from fleetscope.sinks.storage import gathered, read_if_exists, same_row


def snapshot_profiles(snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """One profile row for each of the given snapshots.

    ``db_time_secs`` and ``db_cpu_secs`` are the changes of the time-model
    counters from the previous snapshot (reset-aware), NULL when either end
    is missing; ``aas`` is database time over elapsed time.
    """
    deltas = stat_deltas(stats, "time_model", ["DB time", "DB CPU"])
    pivot = deltas.groupBy(*K).agg(
        (F.max(F.when(F.col("stat_name") == "DB time", F.col("delta"))) / 1e6).alias("db_time_secs"),
        (F.max(F.when(F.col("stat_name") == "DB CPU", F.col("delta"))) / 1e6).alias("db_cpu_secs"),
    )
    elapsed = seconds_between("begin_interval_time", "end_interval_time")
    return snapshots.join(pivot, K, "left").select(
        *K,
        F.upper("db_name").alias("db_name"),
        "begin_interval_time",
        "end_interval_time",
        elapsed.alias("elapsed_secs"),
        "db_time_secs",
        "db_cpu_secs",
        F.try_divide(F.col("db_time_secs"), elapsed).alias("aas"),
    )


def snapshots_to_load(snapshots: DataFrame, history: DataFrame | None) -> DataFrame:
    """Snapshots with a previous one in the calendar that have no profile in ``history`` yet."""
    pairs = with_previous_snapshot(calendar(snapshots))
    return pairs if history is None else pairs.join(history.select(*K), same_row(pairs, history, K), "left_anti")


def counters_to_read(stats: DataFrame, wanted: DataFrame) -> DataFrame | None:
    """The counters at the wanted snapshots and at the one before each; None if nothing is wanted.

    The lowest snapshot is a literal, so the filter reaches the scan and skips
    what older files and row groups hold.
    """
    lowest = wanted.agg(F.min("snap_id")).first()[0]
    if lowest is None:
        return None
    earlier = wanted.select("dbid", "instance_number", (F.col("snap_id") - 1).alias("snap_id"))
    return stats.where(F.col("snap_id") >= lowest - 1).join(wanted.select(*K).union(earlier).distinct(), K, "left_semi")


def load_workload_repository(snapshots: DataFrame, stats: DataFrame, history: str) -> DataFrame:
    """Append profiles of snapshots not yet in ``history``; return the table.

    The calendar, which is small, is compared with the history first. Of the
    counters only the new snapshots are read, and the last one before them for
    the differences, so an hourly load costs an hour's data however long the
    history is. Snapshots that arrive late are found the same way. Loading twice
    adds nothing; the table is partitioned by database.
    """
    spark = snapshots.sparkSession
    wanted = snapshots_to_load(snapshots, read_if_exists(spark, history))
    counters = counters_to_read(stats, wanted)
    profiles = snapshot_profiles(wanted, stats if counters is None else counters)
    if counters is None:
        stored = read_if_exists(spark, history, profiles.schema)
        return profiles if stored is None else stored.select(*profiles.columns)
    gathered(profiles, ["dbid"]).write.mode("append").partitionBy("dbid").parquet(history)
    return spark.read.schema(profiles.schema).parquet(history).select(*profiles.columns)
