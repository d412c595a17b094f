"""Jobs over backup catalogs and archived redo logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import recovery as ops
from fleetscope.plans.common import observed_end, table


def _pitr(spark: SparkSession, root: str) -> dt.datetime:
    """Default recovery target: an hour before the end of the observed period."""
    return observed_end(spark, root) - dt.timedelta(hours=1)


def restore_chain(spark: SparkSession, root: str) -> DataFrame:
    return ops.restore_chain(table(spark, root, "datafiles"), table(spark, root, "backup_files"))


def restore_estimate(spark: SparkSession, root: str) -> DataFrame:
    return ops.restore_estimate(restore_chain(spark, root), table(spark, root, "backup_files"))


def restore_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per database: time, size and files of the pieces that a restore reads."""
    return ops.restore_totals(restore_estimate(spark, root))


def restore_logs(spark: SparkSession, root: str) -> DataFrame:
    """The redo logs a restore needs after its data-file backups, and whether each is backed up."""
    return ops.restore_logs(restore_chain(spark, root), table(spark, root, "backup_files"), table(spark, root, "redo_logs"))


def backup_baseline(spark: SparkSession, root: str) -> DataFrame:
    return ops.backup_baseline(table(spark, root, "datafiles"), table(spark, root, "backup_files"), _pitr(spark, root))


def redo_chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.redo_chain_gaps(backup_baseline(spark, root), table(spark, root, "redo_logs"))


def recoverability(spark: SparkSession, root: str) -> DataFrame:
    return ops.recoverability(
        table(spark, root, "datafiles"), table(spark, root, "backup_files"), table(spark, root, "redo_logs"),
        _pitr(spark, root),
    )


def standby_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.standby_health(table(spark, root, "redo_logs"), observed_end(spark, root), 24)


def archive_trends(spark: SparkSession, root: str) -> DataFrame:
    return ops.archive_trends(table(spark, root, "redo_logs"), "day")


def standby_lag(spark: SparkSession, root: str) -> DataFrame:
    return ops.standby_lag(table(spark, root, "redo_logs"))


def daily_redo_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_redo_volume(table(spark, root, "redo_logs"))


def backup_throughput(spark: SparkSession, root: str) -> DataFrame:
    return ops.backup_throughput(table(spark, root, "backup_files"), observed_end(spark, root), 1)


def unshipped_logs(spark: SparkSession, root: str) -> DataFrame:
    return ops.unshipped_logs(table(spark, root, "redo_logs"))


# Reference SQL (DuckDB) for the jobs above.
AS_OF_SQL = "(SELECT max(end_interval_time) FROM db_snapshots)"
PITR_SQL = f"({AS_OF_SQL} - INTERVAL 1 HOUR)"

RESTORE_CHAIN_SQL = """
WITH live AS (SELECT DISTINCT dbid, dbinc_key, file_id FROM datafiles WHERE drop_scn IS NULL),
bk AS (SELECT DISTINCT b.* FROM backup_files b SEMI JOIN live USING (dbid, dbinc_key, file_id)
       WHERE piece_status = 'A'),
base AS (
  SELECT * FROM (
    SELECT dbid, dbinc_key, file_id, bs_key, ckp_scn, ckp_time,
           row_number() OVER (PARTITION BY dbid, dbinc_key, file_id ORDER BY ckp_scn DESC, bs_key) AS r
    FROM bk WHERE coalesce(incr_level, 0) = 0) WHERE r = 1),
l1 AS (
  SELECT * FROM (
    SELECT i.dbid, i.dbinc_key, i.file_id, i.bs_key, i.ckp_scn, i.ckp_time,
           row_number() OVER (PARTITION BY i.dbid, i.dbinc_key, i.file_id ORDER BY i.ckp_scn DESC, i.bs_key) AS r
    FROM bk i JOIN base b USING (dbid, dbinc_key, file_id)
    WHERE coalesce(i.incr_level, 0) = 1 AND i.incr_scn >= b.ckp_scn) WHERE r = 1),
bad AS (SELECT DISTINCT dbid FROM live ANTI JOIN base USING (dbid, dbinc_key, file_id)),
chain AS (
  SELECT dbid, dbinc_key, file_id, CAST(0 AS BIGINT) AS level, bs_key, ckp_scn, ckp_time FROM base
  UNION ALL
  SELECT dbid, dbinc_key, file_id, CAST(1 AS BIGINT) AS level, bs_key, ckp_scn, ckp_time FROM l1)
SELECT * FROM chain ANTI JOIN bad USING (dbid)
"""

RESTORE_ESTIMATE_SQL = f"""
WITH chain AS ({RESTORE_CHAIN_SQL}),
rows AS (SELECT DISTINCT b.dbid, b.bs_key, b.file_id, b.read_only, b.start_time, b.completion_time, b.piece_bytes
         FROM backup_files b SEMI JOIN chain c USING (dbid, bs_key, file_id)),
p AS (
  SELECT dbid, bs_key, min(start_time) AS st, max(completion_time) AS ct, max(piece_bytes) AS pb,
         count(DISTINCT file_id) AS files, bool_or(read_only) AS has_read_only
  FROM rows GROUP BY 1, 2)
SELECT dbid, bs_key, (epoch_us(ct) - epoch_us(st)) / 1e6 / 3600.0 AS hours, pb / 1048576.0 AS mb,
       pb / 1048576.0 / CASE WHEN (epoch_us(ct) - epoch_us(st)) > 0 THEN (epoch_us(ct) - epoch_us(st)) / 1e6 ELSE 1.0 END
         AS mb_per_sec,
       files, has_read_only
FROM p
"""

BACKUP_BASELINE_SQL = f"""
WITH inc AS (SELECT dbid, max(dbinc_key) AS dbinc_key FROM datafiles GROUP BY 1),
files AS (SELECT DISTINCT dbid, dbinc_key, file_id FROM datafiles SEMI JOIN inc USING (dbid, dbinc_key)
          WHERE drop_scn IS NULL),
bk AS (
  SELECT * FROM (
    SELECT b.dbid, b.dbinc_key, b.file_id, b.ckp_scn, b.ckp_time,
           row_number() OVER (PARTITION BY b.dbid, b.dbinc_key, b.file_id ORDER BY b.ckp_scn DESC, b.bs_key) AS r
    FROM (SELECT DISTINCT * FROM backup_files) b SEMI JOIN files USING (dbid, dbinc_key, file_id)
    WHERE piece_status = 'A' AND coalesce(incr_level, 0) = 0 AND ckp_time <= {PITR_SQL})
  WHERE r = 1),
pf AS (SELECT f.dbid, f.dbinc_key, f.file_id, bk.ckp_scn, bk.ckp_time FROM files f
       LEFT JOIN bk USING (dbid, dbinc_key, file_id)),
a AS (SELECT dbid, dbinc_key, count(*) FILTER (WHERE ckp_scn IS NULL) AS missing_files,
             min(ckp_scn) AS mn, arg_min(ckp_time, ckp_scn) AS mt, min(ckp_scn) = max(ckp_scn) AS same
      FROM pf GROUP BY 1, 2)
SELECT dbid, dbinc_key,
       CASE WHEN missing_files = 0 THEN mn END AS base_scn,
       CASE WHEN missing_files = 0 THEN mt END AS base_time,
       same AS consistent,
       CAST(missing_files AS BIGINT) AS missing_files
FROM a
"""

REDO_CHAIN_GAPS_SQL = f"""
WITH base AS (SELECT dbid, base_scn FROM ({BACKUP_BASELINE_SQL}) WHERE base_scn IS NOT NULL),
logs AS (SELECT dbid, thread, sequence, min(first_scn) AS first_scn, max(next_scn) AS next_scn
         FROM redo_logs WHERE dest = 'LOCAL' GROUP BY 1, 2, 3),
st AS (SELECT l.dbid, l.thread, min(l.sequence) AS start_seq FROM logs l JOIN base b USING (dbid)
       WHERE l.first_scn <= b.base_scn AND b.base_scn < l.next_scn GROUP BY 1, 2),
w AS (SELECT l.*, lag(sequence) OVER x AS prev_seq, lag(next_scn) OVER x AS prev_next
      FROM logs l JOIN st USING (dbid, thread) WHERE l.sequence >= st.start_seq
      WINDOW x AS (PARTITION BY l.dbid, l.thread ORDER BY l.sequence))
SELECT dbid, thread, prev_seq AS after_sequence, prev_next AS gap_from_scn, first_scn AS gap_to_scn
FROM w WHERE prev_next IS NOT NULL AND first_scn <> prev_next
"""

STANDBY_HEALTH_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM redo_logs
  WHERE dest <> 'LOCAL' AND completion_time > {AS_OF_SQL} - INTERVAL 24 HOUR AND completion_time <= {AS_OF_SQL}),
x AS (SELECT *, (epoch_us(completion_time) - epoch_us(next_time)) / 1e6 AS secs,
             CASE WHEN epoch_us(completion_time) = epoch_us(next_time) THEN 0.0
                  ELSE blocks * block_size * 8.0 / 1e6 / ((epoch_us(completion_time) - epoch_us(next_time)) / 1e6) END AS mbps
      FROM r),
a AS (
  SELECT dbid, dest, count(*) AS logs, count(*) FILTER (WHERE applied = 'YES') AS applied_logs,
         (epoch_us({AS_OF_SQL}) - epoch_us(max(next_time))) / 1e6 AS gen_age,
         (epoch_us({AS_OF_SQL}) - epoch_us(max(completion_time))) / 1e6 AS arch_age,
         (epoch_us({AS_OF_SQL}) - epoch_us(max(completion_time) FILTER (WHERE applied = 'YES'))) / 1e6 AS applied_age,
         avg(secs) AS avg_arch_secs, max(secs) AS max_arch_secs, avg(mbps) AS avg_mbps, max(mbps) AS max_mbps
  FROM x GROUP BY 1, 2)
SELECT *, logs > applied_logs + 1 OR coalesce(gen_age > 7200, false) OR coalesce(arch_age > 4800, false)
          OR coalesce(applied_age > 3600, false) AS alert
FROM a
"""

ARCHIVE_TRENDS_SQL = """
WITH x AS (SELECT *, (epoch_us(completion_time) - epoch_us(next_time)) / 1e6 AS secs FROM redo_logs
           WHERE completion_time IS NOT NULL),
a AS (
  SELECT dbid, dest, date_trunc('day', completion_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period,
         count(*) AS logs,
         CASE WHEN dest <> 'LOCAL' THEN count(*) FILTER (WHERE applied = 'YES') END AS applied_logs,
         avg(secs) AS avg_arch_secs, max(secs) AS max_arch_secs, sum(blocks * block_size) / 1048576.0 AS mb
  FROM x GROUP BY 1, 2, 3)
SELECT *, coalesce(logs > applied_logs + 1, false) OR avg_arch_secs > 1800 OR max_arch_secs > 3600 AS alert FROM a
"""

STANDBY_LAG_SQL = """
WITH p AS (SELECT dbid, thread, max(sequence) AS primary_seq FROM redo_logs WHERE dest = 'LOCAL' GROUP BY 1, 2),
s AS (SELECT dbid, dest, thread, max(sequence) FILTER (WHERE applied = 'YES') AS standby_seq
      FROM redo_logs WHERE dest <> 'LOCAL' GROUP BY 1, 2, 3)
SELECT s.dbid, s.dest, s.thread, p.primary_seq, s.standby_seq,
       s.standby_seq IS NULL OR coalesce(s.standby_seq < p.primary_seq - 2, false) AS behind
FROM s LEFT JOIN p USING (dbid, thread)
"""

DAILY_REDO_VOLUME_SQL = """
WITH l AS (SELECT dbid, thread, sequence, min(first_time) AS first_time, max(blocks * block_size) AS bytes
           FROM redo_logs WHERE dest = 'LOCAL' GROUP BY 1, 2, 3)
SELECT dbid, CAST(first_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS switches, min(sequence) AS min_seq,
       max(sequence) AS max_seq, CAST(round(sum(bytes) / 1048576.0 + 1e-9) AS BIGINT) AS mb
FROM l GROUP BY 1, 2
"""

BACKUP_THROUGHPUT_SQL = f"""
WITH p AS (
  SELECT dbid, bs_key, min(piece_handle) AS piece_handle, min(start_time) AS start_time,
         max(completion_time) AS completion_time, max(piece_bytes) AS piece_bytes
  FROM backup_files WHERE start_time >= {AS_OF_SQL} - INTERVAL 1 DAY GROUP BY 1, 2)
SELECT dbid, bs_key, piece_handle, start_time, completion_time,
       (epoch_us(completion_time) - epoch_us(start_time)) / 1e6 AS elapsed_secs, piece_bytes,
       CASE WHEN epoch_us(completion_time) <> epoch_us(start_time)
            THEN piece_bytes / ((epoch_us(completion_time) - epoch_us(start_time)) / 1e6) END AS bytes_per_sec
FROM p ORDER BY completion_time DESC, dbid, bs_key
"""

UNSHIPPED_LOGS_SQL = """
WITH l AS (SELECT * FROM redo_logs WHERE dest = 'LOCAL' AND archived = 'YES'),
c AS (SELECT dbid, max(dbinc_key) AS dbinc_key FROM l GROUP BY 1),
g AS (SELECT dbid, thread, sequence, min(name) AS name FROM l SEMI JOIN c USING (dbid, dbinc_key) GROUP BY 1, 2, 3)
SELECT *, max(sequence) OVER (PARTITION BY dbid, thread) AS new_mark FROM g WHERE sequence > 0
"""

RECOVERABILITY_SQL = f"""
WITH b AS ({BACKUP_BASELINE_SQL}),
logs AS (SELECT dbid, thread, sequence, min(first_scn) AS first_scn, max(next_scn) AS next_scn,
                min(first_time) AS first_time, max(next_time) AS next_time, max(backup_bs_key) AS bk
         FROM redo_logs WHERE dest = 'LOCAL' GROUP BY 1, 2, 3),
st AS (SELECT l.dbid, l.thread, min(l.sequence) AS start_seq FROM logs l JOIN b USING (dbid)
       WHERE b.base_scn IS NOT NULL AND l.first_scn <= b.base_scn AND b.base_scn < l.next_scn GROUP BY 1, 2),
w0 AS (SELECT l.*, lag(next_scn) OVER x AS prev_next,
              max(CASE WHEN bk IS NOT NULL THEN sequence END) OVER (PARTITION BY l.dbid, l.thread) AS last_backed
       FROM logs l JOIN st USING (dbid, thread) WHERE l.sequence >= st.start_seq
       WINDOW x AS (PARTITION BY l.dbid, l.thread ORDER BY l.sequence)),
w1 AS (SELECT *, prev_next IS NOT NULL AND first_scn <> prev_next AS is_gap,
              last_backed IS NOT NULL AND sequence <= last_backed AS in_backed FROM w0),
w AS (SELECT *, sum(CAST(is_gap AS INTEGER)) OVER (PARTITION BY dbid, thread ORDER BY sequence
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gaps_before
      FROM w1),
t AS (SELECT dbid, thread, bool_or(is_gap AND in_backed) AS backup_gap, bool_or(is_gap AND NOT in_backed) AS archive_gap,
             max(next_time) FILTER (WHERE gaps_before = 0 AND bk IS NOT NULL) AS backed_time,
             max(first_time) FILTER (WHERE gaps_before = 0 AND NOT in_backed) AS later_time
      FROM w GROUP BY 1, 2),
d AS (SELECT dbid, bool_or(backup_gap) AS backup_gap, bool_or(archive_gap) AS archive_gap,
             min(backed_time) AS last_backed_up_time, min(later_time) AS last_log_time,
             min(coalesce(later_time, backed_time)) AS reach, count(*) AS threads
      FROM t GROUP BY 1),
j AS (SELECT f.dbid, b.missing_files, coalesce(b.consistent, false) AS consistent, b.base_time, d.*,
             coalesce(d.threads, 0) > 0 AS has_logs
      FROM (SELECT DISTINCT dbid FROM datafiles) f LEFT JOIN b USING (dbid) LEFT JOIN d USING (dbid)),
r AS (SELECT *, CASE WHEN has_logs THEN reach WHEN consistent THEN base_time END AS reach_time FROM j)
SELECT dbid,
       CASE WHEN coalesce(missing_files, 1) > 0 THEN 'MISSING_BACKUP'
            WHEN NOT consistent AND NOT has_logs THEN 'NO_START_LOG'
            WHEN coalesce(backup_gap, false) THEN 'BACKUP_GAP'
            WHEN coalesce(archive_gap, false) THEN 'ARCHIVE_GAP'
            WHEN reach_time IS NULL OR reach_time < {PITR_SQL} THEN 'PITR_UNREACHABLE'
            ELSE 'OK' END AS status,
       last_backed_up_time, last_log_time
FROM r
"""


RESTORE_LOGS_SQL = f"""
WITH chain AS ({RESTORE_CHAIN_SQL}),
last AS (SELECT dbid, dbinc_key, file_id, arg_max(bs_key, level) AS bs_key, arg_max(ckp_scn, level) AS ckp_scn
         FROM chain GROUP BY 1, 2, 3),
start AS (
  SELECT dbid, dbinc_key, min(ckp_scn) AS start_scn FROM last
  WHERE EXISTS (SELECT 1 FROM backup_files b WHERE b.dbid = last.dbid AND b.bs_key = last.bs_key AND b.file_id = last.file_id
                  AND NOT b.read_only)
  GROUP BY 1, 2)
SELECT l.dbid, l.dbinc_key, l.thread, l.sequence, l.first_scn, l.next_scn, max(l.backup_bs_key) AS backup_bs_key,
       max(l.blocks * l.block_size) / 1048576.0 AS mb
FROM redo_logs l JOIN start s ON s.dbid = l.dbid AND s.dbinc_key = l.dbinc_key
WHERE l.dest = 'LOCAL' AND l.next_scn >= s.start_scn
GROUP BY 1, 2, 3, 4, 5, 6
"""


def deletable_logs(spark: SparkSession, root: str) -> DataFrame:
    """Archived logs on the primaries' disks, and whether each can be deleted."""
    return ops.deletable_logs(table(spark, root, "redo_logs"))


DELETABLE_LOGS_SQL = """
WITH s AS (SELECT DISTINCT dbid, dbinc_key, dest FROM redo_logs WHERE dest <> 'LOCAL'),
l AS (SELECT dbid, dbinc_key, thread, sequence, max(blocks * block_size / 1048576.0) AS mb, bool_or(backup_bs_key IS NOT NULL) AS backed_up
      FROM redo_logs WHERE dest = 'LOCAL' GROUP BY 1, 2, 3, 4),
w AS (SELECT l.*, (SELECT count(*) FROM s WHERE s.dbid = l.dbid AND s.dbinc_key = l.dbinc_key AND NOT EXISTS (
                     SELECT 1 FROM redo_logs r WHERE r.dbid = l.dbid AND r.dbinc_key = l.dbinc_key AND r.thread = l.thread
                       AND r.sequence = l.sequence AND r.dest = s.dest AND r.applied = 'YES')) AS waiting_standbys FROM l)
SELECT *, backed_up AND waiting_standbys = 0 AS deletable FROM w
"""
