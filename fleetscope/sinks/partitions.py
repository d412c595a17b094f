"""Day-partition maintenance: stage, check and publish one day; expire old days.

Tables are catalog tables partitioned by ``day``. Publishing a day is a
static ``INSERT OVERWRITE ... PARTITION (day = ...)``, which replaces exactly
that partition (an empty staging table empties it) and leaves all other
days untouched. Checks run on the staging table before anything changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.tables import expire_partitions, profile_table
from fleetscope.sinks.storage import gathered


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _in_buckets(rows: DataFrame, key: Sequence[str], buckets: int | None, parts: Sequence[str] = ()) -> DataFrameWriter:
    """A writer that deals rows to buckets by their key, one file a bucket and partition.

    Tasks get whole buckets of a partition, so their number grows with the partitions.
    """
    if not buckets:
        return gathered(rows, parts).write.format("parquet")
    bucket = F.pmod(F.hash(*key), F.lit(buckets))  # as Spark numbers them
    return rows.repartition(*parts, bucket).write.format("parquet").bucketBy(buckets, *key).sortBy(*key)


def create_day_table(rows: DataFrame, table: str, key: Sequence[str], buckets: int | None = None) -> None:
    """A new catalog table of ``rows`` with a partition for each ``day``.

    With ``buckets``, every day is dealt to as many buckets by ``key``. Joins and
    groupings on the key then need no shuffle, also with other tables that have
    the same buckets.
    """
    _in_buckets(rows, key, buckets, ["day"]).mode("errorifexists").partitionBy("day").saveAsTable(table)


def stage_day(
    rows: DataFrame, staging: str, day: dt.date, ts_col: str, key: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Write one day's rows to a new staging table; an existing table of
    that name is an error, so no one else's data is replaced."""
    day_rows = rows.where(F.to_date(ts_col) == F.lit(day))
    _in_buckets(day_rows, key, buckets).mode("errorifexists").saveAsTable(staging)
    return rows.sparkSession.table(staging)


def bucket_count(spark: SparkSession, table: str) -> int | None:
    """How many buckets the partitions of a catalog table have, or None."""
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {_quote(table)}").collect()}
    return int(facts["Num Buckets"]) if "Num Buckets" in facts else None


def check_staging(staging: DataFrame, day: dt.date, ts_col: str, key: Sequence[str]) -> None:
    """Fail unless every staged row falls on ``day`` and keys are unique."""
    stats = staging.agg(
        F.count_if(F.to_date(ts_col) != F.lit(day)).alias("outside"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.col(k) for k in key]).alias("keys"),
        F.count_if(F.greatest(*[F.col(k).isNull() for k in key])).alias("null_keys"),
    ).first()
    if stats["outside"]:
        raise ValueError(f"staging holds {stats['outside']} rows outside {day}")
    if stats["rows"] != stats["keys"] or stats["null_keys"]:
        raise ValueError(f"staging holds repeated or null keys ({stats['rows']} rows, {stats['keys']} keys)")


def publish_day(spark: SparkSession, staging: str, target: str, day: dt.date, columns: Sequence[str]) -> None:
    """Swap the staged rows in for one day's partition of ``target``."""
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {_quote(target)} PARTITION (day = DATE'{day.isoformat()}') "
        f"SELECT {cols} FROM {_quote(staging)}"
    )


def publish_day_partition(
    rows: DataFrame,
    target: str,
    staging: str,
    day: dt.date,
    ts_col: str,
    key: Sequence[str],
    dry_run: bool = False,
    profile_path: str | None = None,
) -> DataFrame:
    """Rebuild one day of ``target`` from ``rows`` through a staging table.

    Steps: write a new staging table (its name must be unused); check day bounds and key uniqueness (a failure
    leaves the target unchanged); replace exactly the day's partition, which
    keeps the target's buckets;
    profile the new partition and refresh its statistics. A dry run writes
    nothing and returns the rows that would be published.
    """
    spark = rows.sparkSession
    if dry_run:
        return rows.where(F.to_date(ts_col) == F.lit(day))
    staged = stage_day(rows, staging, day, ts_col, key, bucket_count(spark, target))
    check_staging(staged, day, ts_col, key)
    columns = [c for c in spark.table(target).columns if c != "day"]
    publish_day(spark, staging, target, day, columns)
    spark.sql(f"ANALYZE TABLE {_quote(target)} PARTITION (day = DATE'{day.isoformat()}') COMPUTE STATISTICS")
    published = spark.table(target).where(F.col("day") == F.lit(day))
    if profile_path is not None:
        profile_table(published.drop("day")).write.mode("errorifexists").parquet(profile_path)
    return published


def existing_days(spark: SparkSession, table: str) -> DataFrame:
    """``(table_name, day)`` of a day-partitioned catalog table."""
    parts = spark.sql(f"SHOW PARTITIONS {_quote(table)}")
    day = F.to_date(F.regexp_extract("partition", r"day=([0-9-]+)", 1))
    return parts.select(F.lit(table).alias("table_name"), day.alias("day"))


def drop_expired(spark: SparkSession, table: str, as_of, days: int) -> DataFrame:
    """The expiry plan of old day partitions of a catalog table, with the
    statement that drops each one.

    Nothing is dropped here: the table's data is not the library's to
    remove, so the plan (one row per partition, with an ``ALTER TABLE ...
    DROP PARTITION`` statement) goes to whoever owns the retention policy.
    """
    plan = expire_partitions(existing_days(spark, table), as_of, days)
    stmt = F.format_string(
        "ALTER TABLE %s DROP IF EXISTS PARTITION (day = DATE'%s')", F.lit(_quote(table)), F.col("day").cast("string")
    )
    return plan.withColumn("statement", stmt)
