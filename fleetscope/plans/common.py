"""Helpers shared by the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import configure
from fleetscope.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table for a job, making sure the session has the settings the
    jobs rely on (UTC session time, adaptive execution)."""
    configure(spark)
    return read_table(spark, root, name)


def records(spark: SparkSession, root: str, name: str, kind: str) -> DataFrame:
    """The rows of one kind of a table that holds several; the filter reaches the Parquet scan."""
    return table(spark, root, name).where(F.col("record") == kind)


def newest(df: DataFrame, agg: Column) -> dt.datetime | None:
    """The time that ``agg`` gives over all rows; none for an empty table."""
    micros = df.agg(F.unix_micros(agg).alias("t")).first()["t"]
    if micros is None:
        return None
    return EPOCH + dt.timedelta(microseconds=int(micros))


def observed_end(spark: SparkSession, root: str) -> dt.datetime:
    """The newest snapshot end time: the default ``as_of`` of the jobs."""
    value = newest(table(spark, root, "db_snapshots"), F.max("end_interval_time"))
    return value or dt.datetime.now(dt.timezone.utc)
