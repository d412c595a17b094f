"""Backup, recovery and replication analytics.

The catalog questions (which backups a restore would use, whether the redo
chain is unbroken, whether a point in time is reachable) are answered for a
whole fleet at once with grouped aggregates and windows keyed by database,
incarnation, file and redo thread; there is no per-database loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.exprs import as_timestamp, minus_seconds, round_half_up, seconds_between

FILE = ["dbid", "dbinc_key", "file_id"]
MB = float(2**20)


def live_files(datafiles: DataFrame) -> DataFrame:
    return datafiles.where(F.col("drop_scn").isNull()).select(*FILE, "read_only").dropDuplicates(FILE)


def available_backups(backup_files: DataFrame) -> DataFrame:
    """Backup rows of available pieces, re-sent copies removed."""
    return backup_files.where(F.col("piece_status") == "A").dropDuplicates(["dbid", "bs_key", "file_id"])


def _level(col: str = "incr_level") -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the greatest ``ckp_scn`` per key, ties to the lowest bs_key.

    A max over a struct is a plain aggregate, so it combines map-side
    instead of sorting every file's backups.
    """
    best = F.max(F.struct(F.col("ckp_scn"), (-F.col("bs_key")).alias("nbs"), F.col("bs_key"), F.col("ckp_time")))
    return rows.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col("b.bs_key").alias("bs_key"), F.col("b.ckp_scn").alias("ckp_scn"), F.col("b.ckp_time").alias("ckp_time")
    )


def restore_chain(datafiles: DataFrame, backup_files: DataFrame) -> DataFrame:
    """Per live data file: the backups a restore would use.

    The newest level-0 backup (a NULL level counts as 0), then the newest
    level-1 backup taken on top of it (``incr_scn >=`` the base checkpoint).
    A database where any live file lacks a level 0 gives no rows: it cannot
    be restored from its backups alone. Only the newest backup per level is
    chosen, so a chain of several differential backups is understated.
    """
    live = live_files(datafiles).select(*FILE)
    bk = available_backups(backup_files).join(live, FILE, "left_semi")
    base = _newest(bk.where(_level() == 0), FILE)
    incr = bk.where(_level() == 1).select(*FILE, "incr_scn", "bs_key", "ckp_scn", "ckp_time")
    on_top = incr.join(base.select(*FILE, F.col("ckp_scn").alias("base_scn")), FILE).where(
        F.col("incr_scn") >= F.col("base_scn")
    )
    level1 = _newest(on_top, FILE)
    unrestorable = live.join(base, FILE, "left_anti").select("dbid").distinct()
    chain = base.withColumn("level", F.lit(0).cast("long")).unionByName(
        level1.withColumn("level", F.lit(1).cast("long"))
    )
    return chain.join(unrestorable, "dbid", "left_anti").select(*FILE, "level", "bs_key", "ckp_scn", "ckp_time")


def restore_estimate(chain: DataFrame, backup_files: DataFrame) -> DataFrame:
    """Per backup piece in a restore chain: duration, size and rate.

    A piece's start is its earliest row and its completion its latest; a
    zero duration counts as one second for the rate.
    """
    rows = backup_files.dropDuplicates(["dbid", "bs_key", "file_id"]).select(
        "dbid", "bs_key", "file_id", "read_only", "start_time", "completion_time", "piece_bytes"
    )
    used = rows.join(chain.select("dbid", "bs_key", "file_id").distinct(), ["dbid", "bs_key", "file_id"], "left_semi")
    piece = used.groupBy("dbid", "bs_key").agg(
        F.min("start_time").alias("start_time"),
        F.max("completion_time").alias("completion_time"),
        F.max("piece_bytes").alias("piece_bytes"),
        F.count_distinct("file_id").alias("files"),
        F.max(F.col("read_only").cast("int")).cast("boolean").alias("has_read_only"),
    )
    secs = seconds_between("start_time", "completion_time")
    mb = F.col("piece_bytes") / MB
    return piece.select(
        "dbid",
        "bs_key",
        (secs / 3600.0).alias("hours"),
        mb.alias("mb"),
        (mb / F.when(secs > 0, secs).otherwise(F.lit(1.0))).alias("mb_per_sec"),
        "files",
        "has_read_only",
    )


def restore_totals(estimate: DataFrame) -> DataFrame:
    """Totals of the restore estimate per database: one row for pieces with
    read-only files, one for the others, and one for all with ``has_read_only``
    NULL. The rate is the plain mean over pieces."""
    totals = [
        F.count(F.lit(1)).alias("pieces"), F.sum("hours").alias("hours"), F.sum("mb").alias("mb"),
        F.avg("mb_per_sec").alias("avg_mb_per_sec"), F.sum("files").cast("long").alias("files"),
    ]
    apart = estimate.groupBy("dbid", "has_read_only").agg(*totals)
    return apart.unionByName(estimate.groupBy("dbid").agg(*totals).withColumn("has_read_only", F.lit(None).cast("boolean")))


def restore_logs(chain: DataFrame, backup_files: DataFrame, redo_logs: DataFrame) -> DataFrame:
    """The redo logs that a restore needs after its data-file backups.

    Recovery starts at the oldest checkpoint among the files' last backups;
    read-only files need no redo. A log without ``backup_bs_key`` was never
    backed up and must still be on disk. Listings of the same log count once.
    """
    last = chain.groupBy(*FILE).agg(F.max(F.struct("level", "bs_key", "ckp_scn")).alias("b")).select(*FILE, "b.bs_key", "b.ckp_scn")
    writable = backup_files.where(~F.col("read_only")).select("dbid", "bs_key", "file_id")
    start = last.join(writable, ["dbid", "bs_key", "file_id"], "left_semi").groupBy("dbid", "dbinc_key").agg(
        F.min("ckp_scn").alias("start_scn")
    )
    logs = redo_logs.where(F.col("dest") == "LOCAL").groupBy("dbid", "dbinc_key", "thread", "sequence", "first_scn", "next_scn").agg(
        F.max("backup_bs_key").alias("backup_bs_key"), (F.max(F.col("blocks") * F.col("block_size")) / MB).alias("mb")
    )
    return logs.join(start, ["dbid", "dbinc_key"]).where(F.col("next_scn") >= F.col("start_scn")).drop("start_scn")


def backup_baseline(datafiles: DataFrame, backup_files: DataFrame, pitr, redundancy: int = 1) -> DataFrame:
    """Per database: the oldest checkpoint among each file's chosen full backup.

    In the latest incarnation, each file live at ``pitr`` takes its
    ``redundancy``-th newest available level-0 backup with ``ckp_time <=
    pitr``. ``base_scn`` is the least chosen checkpoint, ``consistent`` says
    whether all are equal. A database with files lacking such a backup
    reports them in ``missing_files`` and has no base; ``consistent`` then compares
    the checkpoints that were found.
    """
    ts = as_timestamp(pitr)
    latest = datafiles.groupBy("dbid").agg(F.max("dbinc_key").alias("dbinc_key"))
    files = live_files(datafiles).join(latest, ["dbid", "dbinc_key"], "left_semi").select(*FILE)
    bk = (
        available_backups(backup_files)
        .where((_level() == 0) & (F.col("ckp_time") <= ts))
        .join(files, FILE, "left_semi")
    )
    w = Window.partitionBy(*FILE).orderBy(F.col("ckp_scn").desc(), F.col("bs_key"))
    chosen = bk.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == redundancy)
    per_file = files.join(chosen.select(*FILE, "ckp_scn", "ckp_time"), FILE, "left")
    agg = per_file.groupBy("dbid", "dbinc_key").agg(
        F.count_if(F.col("ckp_scn").isNull()).alias("missing_files"),
        F.min_by(F.struct("ckp_scn", "ckp_time"), "ckp_scn").alias("b"),
        (F.min("ckp_scn") == F.max("ckp_scn")).alias("_same"),
    )
    missing = F.col("missing_files") > 0
    return agg.select(
        "dbid",
        "dbinc_key",
        F.when(~missing, F.col("b.ckp_scn")).alias("base_scn"),
        F.when(~missing, F.col("b.ckp_time")).alias("base_time"),
        F.col("_same").alias("consistent"),
        F.col("missing_files").cast("long").alias("missing_files"),
    )


def local_logs(redo_logs: DataFrame) -> DataFrame:
    """Archived logs of the local destination, one row per thread sequence.

    Logs listed twice may differ in flags; a log counts as backed up when any
    listing says so.
    """
    return (
        redo_logs.where(F.col("dest") == "LOCAL")
        .groupBy("dbid", "thread", "sequence")
        .agg(
            F.min("first_scn").alias("first_scn"),
            F.max("next_scn").alias("next_scn"),
            F.min("first_time").alias("first_time"),
            F.max("next_time").alias("next_time"),
            F.max("backup_bs_key").alias("backup_bs_key"),
            F.max(F.col("blocks") * F.col("block_size")).alias("bytes"),
            F.max("dbinc_key").alias("dbinc_key"),
        )
    )


def _walk(baseline: DataFrame, redo_logs: DataFrame) -> DataFrame:
    """Local logs from each thread's start log on, with gap markers.

    The start log covers the baseline checkpoint (``first_scn <= base_scn <
    next_scn``). Walking by sequence, a gap is a log whose ``first_scn``
    differs from the previous log's ``next_scn``; a running count of gaps
    marks the reachable prefix (``gaps_before == 0``).
    """
    logs = local_logs(redo_logs)
    base = baseline.where(F.col("base_scn").isNotNull()).select("dbid", "base_scn")
    with_base = logs.join(base, "dbid")
    covers = (F.col("first_scn") <= F.col("base_scn")) & (F.col("base_scn") < F.col("next_scn"))
    starts = with_base.where(covers).groupBy("dbid", "thread").agg(F.min("sequence").alias("start_seq"))
    walked = logs.join(starts, ["dbid", "thread"]).where(F.col("sequence") >= F.col("start_seq"))
    w = Window.partitionBy("dbid", "thread").orderBy("sequence")
    walked = (
        walked.withColumn("prev_seq", F.lag("sequence").over(w))
        .withColumn("prev_next_scn", F.lag("next_scn").over(w))
        .withColumn("is_gap", F.col("prev_next_scn").isNotNull() & (F.col("first_scn") != F.col("prev_next_scn")))
    )
    running = Window.partitionBy("dbid", "thread").orderBy("sequence").rowsBetween(Window.unboundedPreceding, 0)
    return walked.withColumn("gaps_before", F.sum(F.col("is_gap").cast("int")).over(running))


def redo_chain_gaps(baseline: DataFrame, redo_logs: DataFrame) -> DataFrame:
    """Breaks in the archived redo sequence from the baseline on, per thread."""
    return _walk(baseline, redo_logs).where("is_gap").select(
        "dbid",
        "thread",
        F.col("prev_seq").alias("after_sequence"),
        F.col("prev_next_scn").alias("gap_from_scn"),
        F.col("first_scn").alias("gap_to_scn"),
    )


def recoverability(datafiles: DataFrame, backup_files: DataFrame, redo_logs: DataFrame, pitr) -> DataFrame:
    """Per database: can it be recovered to ``pitr``, and if not, why.

    The status is the first that applies: ``MISSING_BACKUP`` (a file lacks a
    full backup), ``NO_START_LOG`` (an inconsistent baseline with no log
    covering it), ``BACKUP_GAP`` (the chain breaks among backed-up logs),
    ``ARCHIVE_GAP`` (it breaks among later logs), ``PITR_UNREACHABLE`` (the
    reachable logs end before ``pitr``) or ``OK``. A consistent baseline is
    recoverable to its own time without logs. With several threads the
    earliest reach of any thread decides.
    """
    ts = as_timestamp(pitr)
    baseline = backup_baseline(datafiles, backup_files, pitr)
    walked = _walk(baseline, redo_logs)
    backed = F.col("backup_bs_key").isNotNull()
    # Logs up to the thread's last backed-up sequence are the backed-up part
    # of the chain; the rest are later logs.
    last_backed = F.max(F.when(backed, F.col("sequence"))).over(Window.partitionBy("dbid", "thread"))
    walked = walked.withColumn("_last_backed", last_backed)
    in_backed = F.col("_last_backed").isNotNull() & (F.col("sequence") <= F.col("_last_backed"))
    reach = F.col("gaps_before") == 0
    per_thread = walked.groupBy("dbid", "thread").agg(
        F.max(F.when(F.col("is_gap") & in_backed, 1)).isNotNull().alias("backup_gap"),
        F.max(F.when(F.col("is_gap") & ~in_backed, 1)).isNotNull().alias("archive_gap"),
        F.max(F.when(reach & backed, F.col("next_time"))).alias("backed_time"),
        F.max(F.when(reach & ~in_backed, F.col("first_time"))).alias("later_time"),
    )
    per_db = per_thread.groupBy("dbid").agg(
        F.max(F.col("backup_gap").cast("int")).cast("boolean").alias("backup_gap"),
        F.max(F.col("archive_gap").cast("int")).cast("boolean").alias("archive_gap"),
        F.min("backed_time").alias("last_backed_up_time"),
        F.min("later_time").alias("last_log_time"),
        F.min(F.coalesce("later_time", "backed_time")).alias("reach_time"),
        F.count(F.lit(1)).alias("threads"),
    )
    dbs = datafiles.select("dbid").distinct()
    joined = dbs.join(baseline, "dbid", "left").join(per_db, "dbid", "left")
    has_logs = F.coalesce(F.col("threads"), F.lit(0)) > 0
    consistent = F.coalesce(F.col("consistent"), F.lit(False))
    reach_time = F.when(has_logs, F.col("reach_time")).when(consistent, F.col("base_time"))
    status = (
        F.when(F.coalesce(F.col("missing_files"), F.lit(1)) > 0, F.lit("MISSING_BACKUP"))
        .when(~consistent & ~has_logs, F.lit("NO_START_LOG"))
        .when(F.coalesce(F.col("backup_gap"), F.lit(False)), F.lit("BACKUP_GAP"))
        .when(F.coalesce(F.col("archive_gap"), F.lit(False)), F.lit("ARCHIVE_GAP"))
        .when(reach_time.isNull() | (reach_time < ts), F.lit("PITR_UNREACHABLE"))
        .otherwise(F.lit("OK"))
    )
    return joined.select("dbid", status.alias("status"), "last_backed_up_time", "last_log_time")


def _arch_secs() -> Column:
    return seconds_between("next_time", "completion_time")


def _mbps() -> Column:
    secs = _arch_secs()
    bits = F.col("blocks") * F.col("block_size") * F.lit(8.0) / 1e6
    return F.when(secs == 0, F.lit(0.0)).otherwise(bits / secs)


def standby_health(redo_logs: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Shipping and apply health per standby destination over a recent window.

    Alerts when more than one log awaits apply, or when the newest generated,
    archived or applied log is older than 7200, 4800 or 3600 seconds.
    """
    ts = as_timestamp(as_of)
    rows = redo_logs.where(
        (F.col("dest") != "LOCAL")
        & (F.col("completion_time") > minus_seconds(ts, hours * 3600.0))
        & (F.col("completion_time") <= ts)
    ).distinct()
    applied = F.col("applied") == "YES"
    agg = rows.groupBy("dbid", "dest").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(applied).alias("applied_logs"),
        F.max("next_time").alias("_gen"),
        F.max("completion_time").alias("_arch"),
        F.max(F.when(applied, F.col("completion_time"))).alias("_applied"),
        F.avg(_arch_secs()).alias("avg_arch_secs"),
        F.max(_arch_secs()).alias("max_arch_secs"),
        F.avg(_mbps()).alias("avg_mbps"),
        F.max(_mbps()).alias("max_mbps"),
    )
    out = agg.select(
        "dbid",
        "dest",
        "logs",
        "applied_logs",
        seconds_between(F.col("_gen"), ts).alias("gen_age"),
        seconds_between(F.col("_arch"), ts).alias("arch_age"),
        seconds_between(F.col("_applied"), ts).alias("applied_age"),
        "avg_arch_secs",
        "max_arch_secs",
        "avg_mbps",
        "max_mbps",
    )
    alert = (
        (F.col("logs") > F.col("applied_logs") + 1)
        | F.coalesce(F.col("gen_age") > 7200, F.lit(False))
        | F.coalesce(F.col("arch_age") > 4800, F.lit(False))
        | F.coalesce(F.col("applied_age") > 3600, F.lit(False))
    )
    return out.withColumn("alert", alert)


def archive_trends(redo_logs: DataFrame, grain: str = "day") -> DataFrame:
    """Archived-log counts, archive times and volume per destination and period."""
    if grain not in ("day", "hour"):
        raise ValueError("grain must be 'day' or 'hour'")
    avg_limit, max_limit = (1800, 3600) if grain == "day" else (600, 1200)
    rows = redo_logs.where(F.col("completion_time").isNotNull())
    agg = rows.groupBy("dbid", "dest", F.date_trunc(grain, "completion_time").alias("period")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("applied") == "YES").alias("_applied"),
        F.avg(_arch_secs()).alias("avg_arch_secs"),
        F.max(_arch_secs()).alias("max_arch_secs"),
        (F.sum(F.col("blocks") * F.col("block_size")) / MB).alias("mb"),
    )
    applied = F.when(F.col("dest") != "LOCAL", F.col("_applied"))
    agg = agg.withColumn("applied_logs", applied)
    alert = (
        F.coalesce(F.col("logs") > F.col("applied_logs") + 1, F.lit(False))
        | (F.col("avg_arch_secs") > avg_limit)
        | (F.col("max_arch_secs") > max_limit)
    )
    return agg.select(
        "dbid", "dest", "period", "logs", "applied_logs", "avg_arch_secs", "max_arch_secs", "mb", alert.alias("alert")
    )


def standby_lag(redo_logs: DataFrame, tolerance: int = 2) -> DataFrame:
    """Whether each standby's highest applied sequence trails the primary's."""
    primary = (
        redo_logs.where(F.col("dest") == "LOCAL")
        .groupBy("dbid", "thread")
        .agg(F.max("sequence").alias("primary_seq"))
    )
    standby = (
        redo_logs.where(F.col("dest") != "LOCAL")
        .groupBy("dbid", "dest", "thread")
        .agg(F.max(F.when(F.col("applied") == "YES", F.col("sequence"))).alias("standby_seq"))
    )
    out = standby.join(primary, ["dbid", "thread"], "left")
    behind = F.col("standby_seq").isNull() | F.coalesce(
        F.col("standby_seq") < F.col("primary_seq") - tolerance, F.lit(False)
    )
    return out.select("dbid", "dest", "thread", "primary_seq", "standby_seq", behind.alias("behind"))


def daily_redo_volume(redo_logs: DataFrame) -> DataFrame:
    """Per database and UTC day of first change: log switches and redo MB."""
    logs = local_logs(redo_logs)
    return logs.groupBy("dbid", F.to_date("first_time").alias("day")).agg(
        F.count(F.lit(1)).alias("switches"),
        F.min("sequence").alias("min_seq"),
        F.max("sequence").alias("max_seq"),
        round_half_up(F.sum("bytes") / MB, 0).cast("long").alias("mb"),
    )


def backup_throughput(backup_files: DataFrame, as_of, days: float = 1) -> DataFrame:
    """Recent backup pieces with elapsed time and bytes per second, newest first."""
    ts = as_timestamp(as_of)
    rows = backup_files.where(F.col("start_time") >= minus_seconds(ts, days * 86400.0))
    piece = rows.groupBy("dbid", "bs_key").agg(
        F.min("piece_handle").alias("piece_handle"),
        F.min("start_time").alias("start_time"),
        F.max("completion_time").alias("completion_time"),
        F.max("piece_bytes").alias("piece_bytes"),
    )
    secs = seconds_between("start_time", "completion_time")
    return piece.select(
        "dbid",
        "bs_key",
        "piece_handle",
        "start_time",
        "completion_time",
        secs.alias("elapsed_secs"),
        "piece_bytes",
        F.when(secs != 0, F.col("piece_bytes") / secs).alias("bytes_per_sec"),
    ).orderBy(F.col("completion_time").desc(), "dbid", "bs_key")


def unshipped_logs(redo_logs: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Archived local logs of the current incarnation above the shipped mark.

    ``marks`` holds ``(dbid, thread, sequence)`` of the last shipped log; a
    thread without a mark starts from 0. ``new_mark`` is the thread's
    highest sequence, to store once the listed logs are shipped.
    """
    local = redo_logs.where((F.col("dest") == "LOCAL") & (F.col("archived") == "YES"))
    current = local.groupBy("dbid").agg(F.max("dbinc_key").alias("dbinc_key"))
    local = local.join(current, ["dbid", "dbinc_key"], "left_semi")
    logs = local.groupBy("dbid", "thread", "sequence").agg(F.min("name").alias("name"))
    if marks is not None:
        m = marks.groupBy("dbid", "thread").agg(F.max("sequence").alias("mark"))
        logs = logs.join(m, ["dbid", "thread"], "left")
    else:
        logs = logs.withColumn("mark", F.lit(None).cast("long"))
    logs = logs.where(F.col("sequence") > F.coalesce(F.col("mark"), F.lit(0)))
    new_mark = F.max("sequence").over(Window.partitionBy("dbid", "thread"))
    return logs.select("dbid", "thread", "sequence", "name", new_mark.alias("new_mark"))


# An error line of the backup tool; lines that only underline a heading have a code too.
ERROR_LINE = r"RMAN-[0-9]+: *[^= ]"


def backup_log_errors(lines: DataFrame, run: list[str]) -> DataFrame:
    """Lines, error lines and the first error of each backup run's log.

    ``lines`` has ``line_no`` and ``text``; the columns ``run`` name a run.
    ``failed`` marks runs with an error code.
    """
    error = F.col("text").rlike(ERROR_LINE)
    return lines.groupBy(*run).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(error).alias("error_lines"),
        F.min_by(F.when(error, F.col("text")), F.when(error, F.col("line_no"))).alias("first_error"),
    ).withColumn("failed", F.col("error_lines") > 0)


def deletable_logs(logs: DataFrame) -> DataFrame:
    """Which archived logs on the primaries' disks are backed up and applied at every standby.

    A standby is any other destination listed for the same incarnation of the
    database. One that never received a log hasn't applied it. Listings are reduced
    to a row per log first, so repeated ones change nothing.
    """
    incarnation, local = ["dbid", "dbinc_key"], F.col("dest") == "LOCAL"
    log = [*incarnation, "thread", "sequence"]
    standbys = logs.where(~local).groupBy(*incarnation).agg(F.count_distinct("dest").alias("standbys"))
    found = logs.groupBy(*log).agg(
        F.max(F.when(local, F.col("blocks") * F.col("block_size") / 2.0**20)).alias("mb"),
        F.coalesce(F.bool_or(F.when(local, F.col("backup_bs_key").isNotNull())), F.lit(False)).alias("backed_up"),
        F.count_distinct(F.when(~local & (F.col("applied") == "YES"), F.col("dest"))).alias("applied"),
        F.count_if(local).alias("listed"),
    )
    waiting = F.coalesce(F.col("standbys"), F.lit(0)) - F.col("applied")
    found = found.where("listed > 0").join(standbys, incarnation, "left").withColumn("waiting_standbys", waiting.cast("long"))
    return found.select(*log, "mb", "backed_up", "waiting_standbys", (F.col("backed_up") & (F.col("waiting_standbys") == 0)).alias("deletable"))
