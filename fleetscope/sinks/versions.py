"""Tables whose partitions can be replaced without removing a file.

Some loads must change rows that are stored already. Each write gives the
partitions it touches a new version, in a folder of its own, and then lists
these partitions in a small table beside the data. That list is the commit: a
write that dies before it leaves files that nobody reads. Readers take the newest
version of each partition; the join is on partition columns, so the folders of
older versions are never opened. Old versions stay until the owner of the
storage drops them. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.sinks.storage import gathered, read_if_exists, same_row


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_exists(spark, f"{path.rstrip('/')}/commits")


def next_version(spark: SparkSession, path: str) -> int:
    """A number above all committed versions."""
    commits = _commits(spark, path)
    return 1 if commits is None else (commits.agg(F.max("version")).first()[0] or 0) + 1


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str, parts: Sequence[str], version: int) -> None:
    """Let ``rows`` stand for everything in the ``touched`` partitions; those without rows become empty.

    ``touched`` has the columns ``parts``, each partition once. Of two commits
    with one version, as when a stream repeats a batch, the first counts.
    """
    spark, path, attempt = rows.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    tags = {"version": F.lit(version).cast("long"), "attempt": F.lit(attempt)}
    folder = f"{path}/data/attempt={attempt}"
    gathered(rows, parts).write.partitionBy(*parts).parquet(folder)
    commit = touched.select(*parts).withColumns(tags | {"at": F.current_timestamp()})
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def current(spark: SparkSession, path: str, schema: StructType | str, parts: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest version of every partition, or the newest below ``before``; empty if nothing was written."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    commits = _commits(spark, path)
    if commits is not None and before is not None:
        commits = commits.where(F.col("version") < before)
    stored = None if commits is None else read_if_exists(
        spark, f"{path.rstrip('/')}/data", StructType([*schema.fields, *StructType.fromDDL("attempt string").fields])
    )
    if stored is None:
        return spark.createDataFrame([], schema)
    order = F.struct("version", -F.unix_micros("at"), "attempt")
    newest = commits.groupBy(*parts).agg(F.max(order).alias("o")).select(*parts, "o.attempt")
    return stored.join(newest, same_row(stored, newest, [*parts, "attempt"]), "left_semi").select(*schema.names)
