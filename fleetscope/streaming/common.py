"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.sinks.storage import file_system, gathered, read_if_exists
from fleetscope.sources.schemas import SCHEMAS
from fleetscope.sources.tables import table_path


#: Columns that put the rows of a file stream in order of arrival.
ARRIVAL = ["_file_time", "_file", "_row"]


def read_stream(
    spark: SparkSession, name: str, folder: str, pattern: str | None = None, max_files: int | None = None, arrival: bool = False
) -> DataFrame:
    """A file stream of a telemetry table with its fixed schema.

    ``folder`` is watched for new Parquet files; ``pattern`` (a file-name
    glob) selects the table's files when several tables share the folder.
    With ``arrival``, each row also has the time and name of its file and its
    place there, which order the rows as they arrived.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(folder)
    if not arrival:
        return rows
    place = [F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_path", "row_index")]
    return rows.select("*", *(column.alias(name) for column, name in zip(place, ARRIVAL)))


def read_table_stream(spark: SparkSession, root: str, name: str, arrival: bool = False) -> DataFrame:
    """A file stream of the table ``<root>/<name>.parquet``, be it a folder of files or a single file."""
    path = table_path(root, name)
    _, where, store = file_system(spark, path)
    if store.exists(where) and store.getFileStatus(where).isDirectory():
        return read_stream(spark, name, path, arrival=arrival)
    return read_stream(spark, name, root, f"{name}.parquet", arrival=arrival)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def committed_attempts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """``(batch_id, attempt)`` of every committed write in a changelog, read
    from the ``_SUCCESS`` markers (one listing of the batch folders)."""
    jvm, _, fs = file_system(spark, path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS"))
    out = []
    for status in found or []:
        attempt = status.getPath().getParent()
        batch = attempt.getParent()
        out.append((int(batch.getName().split("=", 1)[1]), attempt.getName().split("=", 1)[1]))
    return out


def write_batch_once(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write a micro-batch under its own ``batch_id=<n>`` folder unless a
    committed write of that batch is already there.

    ``foreachBatch`` may replay a batch after a failure; the check makes the
    replay a no-op, so each batch lands exactly once. Each write goes to a
    new ``attempt=<id>`` folder of the batch, so what an earlier failed
    write left behind (an aborted folder, or files moved in before a crash
    ahead of the commit marker) is never written into or read:
    ``read_changelog`` reads committed attempts only. Returns whether it
    wrote.
    """
    base = f"{path.rstrip('/')}/batch_id={batch_id}"
    jvm, _, fs = file_system(batch.sparkSession, base)
    if fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base}/attempt=*/_SUCCESS")):
        return False
    writer = gathered(batch, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/attempt={uuid.uuid4().hex}")
    return True


def read_changelog(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a batch-tagged changelog with their ``batch_id``: one
    committed attempt per batch (the least by id if a batch committed twice).

    Attempts are folders, so those of other writes are left out before any row
    is read, and no row is moved to compare it."""
    log = read_if_exists(spark, path)
    if log is None:
        return None
    if "dbid" in log.columns:  # as a partition folder its type is guessed
        log = log.withColumn("dbid", F.col("dbid").cast("long"))
    chosen: dict[int, str] = {}
    for batch_id, attempt in committed_attempts(spark, path):
        chosen[batch_id] = min(attempt, chosen.get(batch_id, attempt))
    return log.where(F.col("attempt").isin(list(chosen.values()))).drop("attempt")


def batch_appender(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch once, tagged with
    its id (as the ``batch_id`` folder)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, path, batch_id, partition_by)

    return write


def newest_per_key(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The newest version of each key among rows of a changelog."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")


def latest_per_key(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame | None:
    """The newest version of each key in a batch-tagged changelog."""
    log = read_changelog(spark, path)
    return None if log is None else newest_per_key(log, key)
