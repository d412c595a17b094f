"""Loading raw telemetry exports into clean, keyed history tables.

Each load validates rows against the table's rules, sends failures to a
quarantine table with a reason, drops re-sent copies, and appends only rows
whose key is not yet in the target. Appends are committed per job by
Spark's file commit protocol, so a job that dies leaves no partial rows and
its re-run appends exactly what is missing: loads are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetscope.sinks.storage import gathered, in_partitions_of, read_if_exists, same_row
from fleetscope.sinks.versions import current, next_version, replace_partitions
from fleetscope.sources.schemas import KEYS, SCHEMAS

ASH_KEY = KEYS["ash_samples"]


def append_new(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    prune_on: Sequence[str] = (),
    touching: DataFrame | None = None,
) -> int:
    """Append the rows of ``rows`` whose key is not yet at ``path``.

    Keys compare null-safely. ``prune_on`` names partition columns of the
    target: only partitions with values that occur in the batch are read.
    The values come from ``touching``, by default from ``rows``; give the raw
    rows where ``rows`` takes long to make. Returns the number of rows appended.
    """
    spark = rows.sparkSession
    existing = read_if_exists(spark, path)
    new = rows
    if existing is not None:
        on = list(dict.fromkeys([*prune_on, *key]))
        existing = in_partitions_of(existing, touching if touching is not None else rows, prune_on)
        new = rows.join(existing.select(*on), same_row(rows, existing, on), "left_anti")
    obs = Observation("append_new")
    writer = gathered(new, partition_by).observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["n"])


def quarantine(rows: DataFrame, reason_col: str, path: str) -> int:
    """Append rejected rows with their reason; a row that is already there in
    every column is not added again, so re-runs change nothing."""
    tagged = rows.withColumnRenamed(reason_col, "reason")
    return append_new(tagged, path, tagged.columns)


def ash_problem() -> Column:
    """Why a session-sample row is invalid, or NULL when it is valid."""
    key_null = None
    for c in ASH_KEY:
        cond = F.col(c).isNull()
        key_null = cond if key_null is None else (key_null | cond)
    state = F.col("session_state")
    return (
        F.when(key_null, F.lit("null key"))
        .when(state.isNull() | ~state.isin("ON CPU", "WAITING"), F.lit("bad session_state"))
        .when((state == "ON CPU") & F.col("event").isNotNull(), F.lit("event while on CPU"))
    )


def ingest_session_samples(spark: SparkSession, source: str | Sequence[str], target: str, rejects: str) -> dict:
    """Load session-sample files into a history table keyed by
    ``(dbid, instance_number, sample_id, session_id)``.

    Files are read with the fixed schema. Invalid rows go to ``rejects``.
    Copies collapse to one row, late rows are kept whatever their arrival
    order, and the table is partitioned by database and UTC day so later
    jobs prune to the days they need.
    """
    paths = [source] if isinstance(source, str) else list(source)
    raw = spark.read.schema(SCHEMAS["ash_samples"]).parquet(*paths)
    checked = raw.withColumn("_problem", ash_problem())
    bad = checked.where(F.col("_problem").isNotNull())
    good = checked.where(F.col("_problem").isNull()).drop("_problem")
    good = good.withColumn("day", F.to_date("sample_time"))
    parts = ["dbid", "day"]
    added = append_new(good.dropDuplicates(ASH_KEY), target, ASH_KEY, partition_by=parts, prune_on=parts, touching=good)
    rejected = quarantine(bad, "_problem", rejects)
    return {"appended": added, "quarantined": rejected}


def ingest_snapshot_calendar(spark: SparkSession, source: str | Sequence[str], target: str, rejects: str) -> dict:
    """Load snapshot calendars into one deduplicated table per instance.

    ``db_name`` is upper-cased so all instances of a database agree; rows
    whose interval runs backwards are quarantined. Gaps stay gaps.
    """
    paths = [source] if isinstance(source, str) else list(source)
    raw = spark.read.schema(SCHEMAS["db_snapshots"]).parquet(*paths).withColumn("db_name", F.upper("db_name"))
    backwards = F.col("begin_interval_time") > F.col("end_interval_time")
    key = KEYS["db_snapshots"]
    good = raw.where(~backwards).dropDuplicates(key)
    added = append_new(good, target, key, partition_by=["dbid"], prune_on=["dbid"])
    bad = raw.where(backwards).withColumn("_problem", F.lit("interval runs backwards"))
    rejected = quarantine(bad, "_problem", rejects)
    return {"appended": added, "quarantined": rejected}


def ingest_session_captures(spark: SparkSession, source: str | Sequence[str], target: str, locks: str) -> dict:
    """Load session captures into a history of sessions and a table of their locks.

    The history has one row per captured session, with the number of entries
    in its lock list (0 for an empty list, NULL for none) in place of the
    list. The lock table has each distinct lock of a captured session once.
    Both are partitioned by database and day.
    """
    raw = spark.read.schema(SCHEMAS["session_captures"]).parquet(*([source] if isinstance(source, str) else source))
    raw = raw.withColumn("day", F.to_date("captured_at"))
    key, parts = KEYS["session_captures"], ["dbid", "day"]
    count = F.when(F.col("locks").isNotNull(), F.size("locks")).cast("long")
    sessions = raw.withColumn("lock_count", count).drop("locks").dropDuplicates(key)
    held = raw.select(*key, "day", F.explode("locks").alias("l")).select(*key, "day", "l.*").distinct()
    return {
        "sessions": append_new(sessions, target, key, partition_by=parts, prune_on=parts),
        "locks": append_new(held, locks, held.columns, partition_by=parts, prune_on=parts),
    }


COUNTER_TABLES = {
    "stat_values": (KEYS["stat_values"], ["value"]),
    "wait_totals": (KEYS["wait_totals"], ["total_waits", "time_waited_micro"]),
    "param_history": (KEYS["param_history"], []),
}


def counter_problems(table: DataFrame, calendar: DataFrame, name: str) -> DataFrame:
    """Tag the rows of a counter export with why they are rejected, or NULL.

    ``orphan``: no calendar row for its snapshot. ``negative``: a negative
    counter. ``repeat``: a second row for the same snapshot and name (the
    first by the other columns stays). Checked in that order.

    Exact copies are counted rather than kept: each distinct row comes with
    ``copies``, the number of input rows it stands for, and the first row of
    a key splits into one clean copy and its remaining copies as repeats.
    Copies collapse in an aggregate that combines map-side and the first row
    of each key is a plain minimum, so a row re-sent a great many times
    never reaches one task as many rows.
    """
    key, values = COUNTER_TABLES[name]
    cols = table.columns
    distinct = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    others = [c for c in cols if c not in key]
    if others:
        firsts = distinct.groupBy(*key).agg(F.min(F.struct(*others)).alias("_first"))
        distinct = distinct.join(firsts, key)
        is_first = F.struct(*others) == F.col("_first")
    else:
        is_first = F.lit(True)
    snaps = calendar.select("dbid", "instance_number", "snap_id").distinct().withColumn("_known", F.lit(True))
    rows = distinct.join(snaps, ["dbid", "instance_number", "snap_id"], "left")
    negative = None
    for v in values:
        c = F.coalesce(F.col(v) < 0, F.lit(False))
        negative = c if negative is None else (negative | c)
    problem = F.when(F.col("_known").isNull(), F.lit("orphan"))
    if negative is not None:
        problem = problem.when(negative, F.lit("negative"))

    def part(reason: Column, copies: Column) -> Column:
        return F.struct(reason.cast("string").alias("reason"), copies.cast("long").alias("copies"))

    n = F.col("_n")
    parts = (
        F.when(problem.isNotNull(), F.array(part(problem, n)))
        .when(is_first, F.array(part(F.lit(None), F.lit(1)), part(F.lit("repeat"), n - 1)))
        .otherwise(F.array(part(F.lit("repeat"), n)))
    )
    out = rows.select(*cols, F.explode(parts).alias("_p")).where(F.col("_p.copies") > 0)
    return out.select(*cols, F.col("_p.reason").alias("reason"), F.col("_p.copies").alias("copies"))


def ingest_counter_snapshots(
    spark: SparkSession, sources: dict[str, str], calendar: DataFrame, targets: dict[str, str], rejects: dict[str, str]
) -> DataFrame:
    """Load counter, wait-total and parameter exports checked against the calendar.

    Clean rows are appended unchanged to each target; rejected rows go to
    the table's quarantine, each distinct row once with its ``copies``. Returns one row per table and reason with the
    number of rows rejected in this batch; they are counted while the checked rows are at hand.
    """
    counts: list[tuple] = []
    for name, path in sources.items():
        key, _ = COUNTER_TABLES[name]
        tagged = counter_problems(spark.read.schema(SCHEMAS[name]).parquet(path), calendar, name)
        tagged = tagged.cache()
        good = tagged.where(F.col("reason").isNull()).drop("reason", "copies")
        append_new(good, targets[name], key, partition_by=["dbid"], prune_on=["dbid"])
        bad = tagged.where(F.col("reason").isNotNull())
        quarantine(bad, "reason", rejects[name])
        counts += [(name, r["reason"], r["rows"]) for r in bad.groupBy("reason").agg(F.sum("copies").alias("rows")).collect()]
        tagged.unpersist()
    return spark.createDataFrame(counts, "table_name string, reason string, rows long")


LOG_KEY = ["dbid", "dbinc_key", "thread", "sequence", "dest"]
#: What all listings of a log must agree on.
LOG_FACTS = ["first_scn", "next_scn", "first_time", "next_time", "blocks", "block_size", "name"]
#: Logs of one thread that share a partition of the history.
BLOCK_OF_LOGS = 10_000
LOG_PARTS = ["dbid", "log_block"]


def merged_listings(listings: DataFrame) -> DataFrame:
    """One row per log and destination from its listings, with ``agree``: whether there was no conflict.

    A flag is 'YES' if any listing says so, else 'NO' if any says that; the
    completion time is the earliest known and the backup the newest known. A
    log whose listings disagree on its facts has a row for each version.
    """
    yes_or_no = [F.max(F.when(F.col(c).isin("YES", "NO"), F.col(c))).alias(c) for c in ("archived", "applied")]
    merged = listings.groupBy(*LOG_KEY, *LOG_FACTS).agg(
        *yes_or_no, F.min("completion_time").alias("completion_time"), F.max("backup_bs_key").alias("backup_bs_key")
    )
    return merged.withColumn("agree", F.count(F.lit(1)).over(Window.partitionBy(*LOG_KEY)) == 1)


def ingest_archived_logs(spark: SparkSession, source: str | Sequence[str], listings: str, target: str, rejects: str) -> dict:
    """Load archived-log listings into a history with one row per log and destination.

    A log is listed again whenever something about it changes, such as being
    applied at a standby, and a later listing updates the log's row. Listings
    that disagree on what can't change go to ``rejects`` as they came, all
    listings of the log together, and the log leaves the history.

    Every different listing is kept at ``listings``. History and rejects are
    made anew from there, for the partitions that the batch touches alone, so
    a load that is repeated or was stopped gives the same tables. Read both
    with :func:`log_history`.
    """
    schema, parts = SCHEMAS["redo_logs"], LOG_PARTS
    raw = spark.read.schema(schema).parquet(*([source] if isinstance(source, str) else source))
    raw = raw.withColumn("log_block", F.floor(F.col("sequence") / BLOCK_OF_LOGS))
    added = append_new(raw.distinct(), listings, raw.columns, partition_by=parts, prune_on=parts, touching=raw)

    touched = raw.select(*parts).distinct()
    stored = read_if_exists(spark, listings, raw.schema)
    known = in_partitions_of(stored, touched, parts).select(*raw.columns)
    merged = merged_listings(known).withColumn("log_block", F.floor(F.col("sequence") / BLOCK_OF_LOGS))
    history = merged.where("agree").select(*schema.names, "log_block")
    at_odds = merged.where(~F.col("agree")).select(*LOG_KEY).distinct()
    conflicts = known.join(at_odds, same_row(known, at_odds, LOG_KEY), "left_semi")
    for rows, path in ((conflicts, rejects), (history, target)):
        replace_partitions(rows, touched, path, parts, next_version(spark, path))
    return {"new_listings": added}


def log_history(spark: SparkSession, path: str) -> DataFrame:
    """The logs, or rejected listings, that ``ingest_archived_logs`` has written to ``path``."""
    schema = SCHEMAS["redo_logs"]
    return current(spark, path, StructType([*schema.fields, StructField("log_block", LongType())]), LOG_PARTS).select(
        *LOG_KEY, *(c for c in schema.names if c not in LOG_KEY)
    )


#: Captures of statement texts in pieces; ``length`` is that of the whole text.
PIECES = "dbid long, sql_id string, piece long, piece_text string, length long"


def ingest_statement_texts(spark: SparkSession, source: str | Sequence[str], target: str, rejects: str) -> dict:
    """Join statement texts that were captured in numbered pieces and load them into a history.

    Pieces come in any order, and some twice. A capture is complete when its
    numbers run from 0 without a gap, each with one text, and the joined text has
    the length that was noted. The pieces of other captures go to ``rejects``.
    """
    key = ["dbid", "sql_id"]
    pieces = spark.read.schema(PIECES).parquet(*([source] if isinstance(source, str) else source)).distinct()
    whole = pieces.groupBy(*key).agg(  # the pieces of one text
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("piece", "piece_text"))), lambda p: p["piece_text"])).alias("sql_text"),
        F.count(F.lit(1)).alias("n"), F.count_distinct("piece").alias("numbers"), F.min("piece").alias("first"), F.max("piece").alias("last"),
        F.min("length").alias("shortest"), F.max("length").alias("longest"),
    )
    run = (F.col("first") == 0) & (F.col("last") == F.col("n") - 1) & (F.col("numbers") == F.col("n"))
    length = F.length("sql_text")
    complete = whole.where(run & (F.col("shortest") == length) & (F.col("longest") == length)).select(*key, "sql_text")
    other = pieces.join(complete, same_row(pieces, complete, key), "left_anti")
    return {
        "loaded": append_new(complete, target, key, partition_by=["dbid"], prune_on=["dbid"], touching=pieces),
        "rejected_pieces": append_new(other, rejects, other.columns),
    }
