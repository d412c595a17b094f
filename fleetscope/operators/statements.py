"""Statement workload: rankings and histories over per-snapshot deltas.

``sql_stats`` rows are already per-interval deltas per statement and plan,
so these operators only join the calendar (on the full snapshot key, never
the snapshot id alone) and aggregate. Aggregations on ``sql_id`` use
partial (map-side) aggregation, so a statement holding a large share of
rows is combined per task before the shuffle. Rankings keep ``n`` rows per
database with a total order for ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.exprs import as_timestamp, minus_seconds, round_half_up, share, top_n
from fleetscope.operators.counters import calendar, stat_deltas

K = ["dbid", "instance_number", "snap_id"]


def _snaps(snapshots: DataFrame, cond: Column, *cols: str) -> DataFrame:
    return calendar(snapshots).where(cond).select(*K, *cols)


def first_texts(texts: DataFrame) -> DataFrame:
    """One text row per ``(dbid, sql_id)``; repeated captures are identical."""
    return texts.dropDuplicates(["dbid", "sql_id"])


def top_statements(
    sqlstat: DataFrame,
    sqltext: DataFrame,
    snapshots: DataFrame,
    stats: DataFrame,
    start,
    days: float,
    n: int | None = 10,
    instance: int | None = None,
    min_reads: int = 10000,
    min_gets: int = 100000,
) -> DataFrame:
    """Top statements by physical and logical reads over a period.

    Per ``(dbid, sql_id, module, command_type)`` over snapshots that begin in
    ``[start, start + days)``: sums, per-execution costs, buffer hit ratio and
    share of the database's logical reads (deltas of ``consistent gets`` plus
    ``db block gets`` in the period). Rows must have gets and executions and
    pass either threshold. Ranked per database by ``reads + gets / 100``.
    """
    t0 = as_timestamp(start)
    t1 = t0 + F.make_dt_interval(secs=F.lit(float(days) * 86400.0))
    in_period = (F.col("begin_interval_time") >= t0) & (F.col("begin_interval_time") < t1)
    snaps = _snaps(snapshots, in_period)
    if instance is not None:
        snaps = snaps.where(F.col("instance_number") == instance)
    rows = sqlstat.join(snaps, K, "left_semi")
    text = first_texts(sqltext).select("dbid", "sql_id", "command_type")
    agg = (
        rows.groupBy("dbid", "sql_id", "module")
        .agg(
            F.sum("executions_delta").alias("execs"),
            F.sum("disk_reads_delta").alias("reads"),
            F.sum("buffer_gets_delta").alias("gets"),
            (F.sum("cpu_time_delta") / 1e6).alias("cpu_secs"),
            (F.sum("elapsed_time_delta") / 1e6).alias("ela_secs"),
        )
        .where(
            (F.col("gets") > 0)
            & (F.col("execs") > 0)
            & ((F.col("reads") > min_reads) | (F.col("gets") > min_gets))
        )
        .join(text, ["dbid", "sql_id"], "left")
    )
    system = stat_deltas(stats, "sysstat", ["consistent gets", "db block gets"]).join(snaps, K, "left_semi")
    sys_reads = system.groupBy("dbid").agg(F.sum("delta").alias("system_gets"))
    out = agg.join(sys_reads, "dbid", "left").select(
        "dbid",
        "sql_id",
        "module",
        "command_type",
        "execs",
        "reads",
        "gets",
        "cpu_secs",
        "ela_secs",
        (F.col("reads") / F.col("execs")).alias("reads_per_exec"),
        (F.col("gets") / F.col("execs")).alias("gets_per_exec"),
        (F.lit(100.0) * (F.lit(1.0) - F.col("reads") / F.col("gets"))).alias("hit_ratio"),
        (F.col("reads") + F.col("gets") / 100.0).alias("factor"),
        F.try_divide(F.lit(100.0) * F.col("gets"), F.col("system_gets")).alias("read_share"),
    )
    return top_n(
        out,
        ["dbid"],
        [
            F.col("factor").desc(),
            F.col("sql_id"),
            F.col("module").asc_nulls_first(),
            F.col("command_type").asc_nulls_first(),
        ],
        n,
    )


def top_statement_totals(top: DataFrame) -> DataFrame:
    """Totals of a top-statement list, procedural blocks apart from SQL."""
    kind = F.when(F.col("command_type") == 47, F.lit("PLSQL")).otherwise(F.lit("SQL"))
    agg = top.groupBy("dbid", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("execs").alias("execs"),
        F.sum("reads").alias("reads"),
        F.sum("gets").alias("gets"),
        F.sum("read_share").alias("read_share"),
    )
    return agg.select(
        "dbid",
        "kind",
        "statements",
        "execs",
        "reads",
        "gets",
        F.try_divide(F.lit(100.0) * (F.col("gets") - F.col("reads")), F.col("gets")).alias("hit_ratio"),
        "read_share",
    )


def top_sql_by_elapsed(sqlstat: DataFrame, snapshots: DataFrame, since, n: int = 29) -> DataFrame:
    """Statements per database with most elapsed time since a date."""
    snaps = _snaps(snapshots, F.col("begin_interval_time") >= as_timestamp(since))
    agg = (
        sqlstat.join(snaps, K, "left_semi")
        .groupBy("dbid", "sql_id")
        .agg(
            F.sum("elapsed_time_delta").alias("_ela"),
            F.sum("executions_delta").alias("execs"),
            F.sum("buffer_gets_delta").alias("gets"),
        )
    )
    ranked = top_n(agg, ["dbid"], [F.col("_ela").desc(), F.col("sql_id")], n)
    return ranked.select(
        "dbid", "sql_id", round_half_up(F.col("_ela") / 1e6, 0).cast("long").alias("ela_secs"), "execs", "gets", "rank"
    )


def top_sql_by_cpu(
    sqlstat: DataFrame, snapshots: DataFrame, as_of, days: float, begin_hr: int, end_hr: int, n: int = 10
) -> DataFrame:
    """Top statements by CPU within chosen hours of the day over recent days.

    The hour test is on the snapshot's UTC end hour, inclusive at both ends.
    """
    ts = as_timestamp(as_of)
    cond = (F.col("end_interval_time") >= minus_seconds(ts, days * 86400.0)) & F.hour("end_interval_time").between(
        begin_hr, end_hr
    )
    snaps = _snaps(snapshots, cond)
    agg = (
        sqlstat.join(snaps, K, "left_semi")
        .groupBy("dbid", "sql_id")
        .agg(
            (F.sum("cpu_time_delta") / 1e6).alias("cpu_secs"),
            F.sum("disk_reads_delta").alias("disk_reads"),
            F.sum("rows_processed_delta").alias("rows_processed"),
        )
    )
    return top_n(agg, ["dbid"], [F.col("cpu_secs").desc(), F.col("sql_id")], n)


def volatile_sql(sqlstat: DataFrame, snapshots: DataFrame, as_of, days: int) -> DataFrame:
    """Statements whose per-snapshot elapsed time is long and highly variable.

    Over rows with executions: mean elapsed seconds above 10 and more than
    ``12 x days`` rows; reports the rounded mean and variance-to-mean.
    """
    ts = as_timestamp(as_of)
    snaps = _snaps(snapshots, F.col("begin_interval_time") >= minus_seconds(ts, days * 86400.0))
    x = F.col("elapsed_time_delta") / 1e6
    agg = (
        sqlstat.where(F.col("executions_delta") > 0)
        .join(snaps, K, "left_semi")
        .groupBy("dbid", "sql_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(x).alias("_mean"),
            F.coalesce(F.var_samp(x), F.lit(0.0)).alias("_var"),
        )
        .where((F.col("_mean") > 10) & (F.col("n") > 12 * days))
    )
    return agg.select(
        "dbid",
        "sql_id",
        "n",
        round_half_up("_mean", 0).cast("long").alias("mean_secs"),
        round_half_up(F.col("_var") / F.col("_mean"), 0).cast("long").alias("var_to_mean"),
    )


def sql_snapshot_history(
    sqlstat: DataFrame,
    snapshots: DataFrame,
    start,
    end,
    sql_id: str | None = None,
    executed_only: bool = False,
) -> DataFrame:
    """Per-snapshot executions and costs of one statement (all by default)."""
    cond = (F.col("begin_interval_time") >= as_timestamp(start)) & (F.col("begin_interval_time") <= as_timestamp(end))
    snaps = _snaps(snapshots, cond, "begin_interval_time")
    rows = sqlstat
    if sql_id is not None:
        rows = rows.where(F.col("sql_id") == sql_id)
    if executed_only:
        rows = rows.where(F.col("executions_delta") > 0)
    agg = rows.groupBy(*K, "sql_id").agg(
        F.sum("executions_delta").alias("execs"),
        F.sum("buffer_gets_delta").alias("gets"),
        F.sum("disk_reads_delta").alias("reads"),
        (F.sum("iowait_delta") / 1e6).alias("iowait_secs"),
        (F.sum("cpu_time_delta") / 1e6).alias("cpu_secs"),
        (F.sum("elapsed_time_delta") / 1e6).alias("ela_secs"),
    )
    return agg.join(snaps, K).select(
        *K,
        "sql_id",
        "begin_interval_time",
        "execs",
        "gets",
        "reads",
        "iowait_secs",
        "cpu_secs",
        "ela_secs",
        F.when(F.col("execs") != 0, round_half_up(F.col("gets") / F.col("execs"), 0)).cast("long").alias("gets_per_exec"),
    )


def sql_per_execution(
    sqlstat: DataFrame,
    snapshots: DataFrame,
    as_of,
    days: float = 10,
    sql_id: str | None = None,
    by_plan: bool = True,
) -> DataFrame:
    """Per-execution gets, reads, CPU and elapsed per snapshot.

    Zero executions divide by 1, so work done without a completed execution
    still shows. Without ``by_plan`` the plans of a snapshot are summed
    first and ``plan_hash_value`` is NULL.
    """
    ts = as_timestamp(as_of)
    snaps = _snaps(snapshots, F.col("begin_interval_time") >= minus_seconds(ts, days * 86400.0))
    rows = sqlstat.join(snaps, K, "left_semi")
    if sql_id is not None:
        rows = rows.where(F.col("sql_id") == sql_id)
    if not by_plan:
        rows = rows.groupBy(*K, "sql_id").agg(
            F.lit(None).cast("long").alias("plan_hash_value"),
            *[F.sum(c).alias(c) for c in ("executions_delta", "buffer_gets_delta", "disk_reads_delta",
                                           "cpu_time_delta", "elapsed_time_delta")],
        )
    d = F.greatest(F.col("executions_delta"), F.lit(1))
    return rows.select(
        *K,
        "sql_id",
        "plan_hash_value",
        F.col("executions_delta").alias("execs"),
        (F.col("buffer_gets_delta") / d).alias("gets_pe"),
        (F.col("disk_reads_delta") / d).alias("reads_pe"),
        (F.col("cpu_time_delta") / 1e6 / d).alias("cpu_pe"),
        (F.col("elapsed_time_delta") / 1e6 / d).alias("ela_pe"),
    )


def sql_plan_summary(
    sqlstat: DataFrame, snapshots: DataFrame, as_of, days: float = 10, sql_id: str | None = None
) -> DataFrame:
    """Per statement and plan: first and last use and total work."""
    ts = as_timestamp(as_of)
    snaps = _snaps(
        snapshots,
        F.col("begin_interval_time") >= minus_seconds(ts, days * 86400.0),
        "begin_interval_time",
        "end_interval_time",
    )
    rows = sqlstat if sql_id is None else sqlstat.where(F.col("sql_id") == sql_id)
    return (
        rows.join(snaps, K)
        .groupBy("dbid", "sql_id", "plan_hash_value")
        .agg(
            F.min("begin_interval_time").alias("first_seen"),
            F.max("end_interval_time").alias("last_seen"),
            F.min("snap_id").alias("first_snap"),
            F.max("snap_id").alias("last_snap"),
            F.sum("executions_delta").alias("execs"),
            F.sum("rows_processed_delta").alias("rows_processed"),
            F.sum("disk_reads_delta").alias("reads"),
            F.sum("buffer_gets_delta").alias("gets"),
            (F.sum("cpu_time_delta") / 1e6).alias("cpu_secs"),
            (F.sum("elapsed_time_delta") / 1e6).alias("ela_secs"),
        )
    )


def multi_plan_statements(sqlstat: DataFrame) -> DataFrame:
    """Statements that ran with more than one plan, with each plan's cost.

    Aggregates per plan first, then counts plans per statement over those
    few rows; no self-join.
    """
    per_plan = sqlstat.groupBy("dbid", "sql_id", "plan_hash_value").agg(
        F.sum("executions_delta").alias("execs"),
        F.sum("elapsed_time_delta").alias("_ela"),
    )
    plans = F.count(F.lit(1)).over(Window.partitionBy("dbid", "sql_id"))
    return (
        per_plan.withColumn("plans", plans)
        .where(F.col("plans") > 1)
        .select(
            "dbid",
            "sql_id",
            "plan_hash_value",
            "execs",
            (F.col("_ela") / 1e6 / F.greatest(F.col("execs"), F.lit(1))).alias("ela_per_exec"),
            "plans",
        )
    )


def plans_in_window(
    sqlstat: DataFrame,
    snapshots: DataFrame,
    start,
    end,
    statements: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Distinct plans of chosen statements used in a time window.

    ``statements`` is a DataFrame of ``(dbid, sql_id)`` (for example a top
    list), a list of ids, or None for all. Per plan: first and last snapshot
    begin time within the window.
    """
    cond = (F.col("begin_interval_time") >= as_timestamp(start)) & (F.col("begin_interval_time") <= as_timestamp(end))
    snaps = _snaps(snapshots, cond, "begin_interval_time")
    rows = sqlstat.select(*K, "sql_id", "plan_hash_value")
    if isinstance(statements, DataFrame):
        rows = rows.join(statements.select("dbid", "sql_id").distinct(), ["dbid", "sql_id"], "left_semi")
    elif statements is not None:
        rows = rows.where(F.col("sql_id").isin(list(statements)))
    return (
        rows.join(snaps, K)
        .groupBy("dbid", "sql_id", "plan_hash_value")
        .agg(F.min("begin_interval_time").alias("first_seen"), F.max("begin_interval_time").alias("last_seen"))
    )


def plan_review_candidates(
    sqltext: DataFrame,
    sqlstat: DataFrame,
    min_execs: int = 10,
    min_gets_per_exec: float = 10000,
) -> DataFrame:
    """Busy, large statements without an ``opt_param`` hint, for plan review.

    Busy: more than ``min_execs`` executions in the history. Large: more
    than ``min_gets_per_exec`` buffer gets per execution. Statements whose
    text already carries an ``opt_param`` hint are left out, as their plans
    were tuned by hand. Procedural blocks (command type 47) have no plan.
    """
    hist = sqlstat.groupBy("dbid", "sql_id").agg(
        F.sum("executions_delta").alias("execs"), F.sum("buffer_gets_delta").alias("gets")
    ).where(F.col("execs") > min_execs)
    hist = hist.withColumn("gets_per_exec", F.col("gets") / F.col("execs")).where(
        F.col("gets_per_exec") > min_gets_per_exec
    )
    text = first_texts(sqltext).where(
        ~F.lower("sql_text").contains("opt_param") & (F.col("command_type") != 47)
    )
    return text.join(hist, ["dbid", "sql_id"]).select(
        "dbid", "sql_id", "command_type", "execs", "gets", "gets_per_exec"
    )


def normalized_text(col: Column) -> Column:
    """Statement text with case and runs of white space folded."""
    return F.trim(F.regexp_replace(F.lower(col), r"\s+", " "))


def duplicate_sql(sqltext: DataFrame, owner_dbid: int | None = None) -> DataFrame:
    """Statements whose normalised text also appears under another statement id.

    The same text loaded under several ids (different case or spacing) is a
    sharing problem; texts with different literals are different. Texts are
    counted in each task before they are shuffled, by a 64-bit digest and the
    text itself, so a popular one is no more work than others.
    """
    text = first_texts(sqltext).select(
        "dbid", "sql_id", normalized_text(F.col("sql_text")).alias("norm")
    ).withColumn("text_hash", F.xxhash64("norm"))
    if owner_dbid is not None:
        text = text.where(F.col("dbid") == owner_dbid)
    key = ["dbid", "text_hash", "norm"]
    shared = text.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.min("sql_id").alias("first_sql_id")).where("copies > 1")
    return text.join(shared, key).select("dbid", "sql_id", "copies", "first_sql_id")


def sql_source_objects(cursors: DataFrame, objects: DataFrame, sql_id: str | None = None) -> DataFrame:
    """The stored program and line that each statement (or one of them) comes from.

    A statement issued from several places has a row for each. Cursors are reduced
    to distinct places before the join, so busy statements cost no more than others.
    """
    rows = cursors.where(F.col("sql_id").isNotNull()) if sql_id is None else cursors.where(F.col("sql_id") == sql_id)
    places = rows.select("dbid", "sql_id", "program_id", "program_line").distinct()
    named = objects.select("dbid", F.col("object_id").alias("program_id"), "owner", "object_name", "object_type").distinct()
    return places.join(named, ["dbid", "program_id"]).select(*places.columns, "owner", "object_name", "object_type")


def assemble_sql_text(pieces: DataFrame, key: Sequence[str] = ("dbid", "sql_id")) -> DataFrame:
    """Statement text from its ordered pieces.

    Engines keep long statement text as numbered fixed-width pieces
    ``(key, piece, sql_text)``; the pieces of a statement are gathered, sorted
    by number and concatenated as they are, keeping blanks at piece edges.
    The gathering is per statement, so a group is one statement's text.
    """
    parts = F.sort_array(F.collect_list(F.struct(F.col("piece"), F.col("sql_text"))))
    return pieces.groupBy(*key).agg(
        F.array_join(F.transform(parts, lambda p: p["sql_text"]), "").alias("sql_text")
    )


def plan_regressions(sqlstat: DataFrame) -> DataFrame:
    """Plans that run slower per execution than the best plan the statement had before.

    Statistics are summed per plan first, so the window sees the few plans of a
    statement. ``slowdown`` is NULL when the best earlier plan took no time.
    """
    plans = sqlstat.groupBy("dbid", "sql_id", "plan_hash_value").agg(
        F.min("snap_id").alias("first_snap"),
        F.sum("elapsed_time_delta").alias("_us"),
        F.sum("executions_delta").alias("_n"),
    ).where(F.col("_n") > 0).withColumn("secs_per_exec", F.col("_us") / 1e6 / F.col("_n"))
    earlier = Window.partitionBy("dbid", "sql_id").orderBy("first_snap").rangeBetween(Window.unboundedPreceding, -1)
    return (
        plans.withColumn("best_before", F.min("secs_per_exec").over(earlier))
        .where(F.col("secs_per_exec") > F.col("best_before"))
        .select("dbid", "sql_id", "plan_hash_value", "first_snap", "secs_per_exec", "best_before",
                F.try_divide("secs_per_exec", "best_before").alias("slowdown"))
    )


def application_usage(sqlstats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Work of each application per database and day, and its share of the CPU time.

    An application is a module name without case and outer white space. Work at
    snapshots that the calendar lacks has no day, and stays.
    """
    application = F.nullif(F.lower(F.regexp_replace("module", r"^[ \t\r\n]+|[ \t\r\n]+$", "")), F.lit(""))
    days = snapshots.groupBy(*K).agg(F.to_date(F.min("begin_interval_time")).alias("day"))
    per_snapshot = sqlstats.groupBy(*K, application.alias("application")).agg(
        F.sum("executions_delta").alias("execs"), F.sum("disk_reads_delta").alias("reads"),
        F.sum("cpu_time_delta").alias("cpu"), F.sum("elapsed_time_delta").alias("ela"),
    )
    usage = per_snapshot.join(days, K, "left").groupBy("dbid", "day", "application").agg(
        F.sum("execs").alias("execs"), F.sum("reads").alias("reads"), (F.sum("cpu") / 1e6).alias("cpu_secs"), (F.sum("ela") / 1e6).alias("ela_secs")
    )
    return usage.withColumn("cpu_share", share("cpu_secs", ["dbid", "day"]))


def slower_than_fleet(sqlstats: DataFrame) -> DataFrame:
    """Statements that take longer per execution in one database than in all others together.

    ``own_plan`` tells whether the database has a plan for the statement that no
    other one has, which may be why.
    """
    plans = sqlstats.groupBy("dbid", "sql_id", "plan_hash_value").agg(
        F.sum("elapsed_time_delta").alias("micros"), F.sum("executions_delta").alias("execs")
    )
    holders = F.count(F.lit(1)).over(Window.partitionBy("sql_id", "plan_hash_value"))
    own = plans.withColumn("_own", holders == 1).groupBy("dbid", "sql_id").agg(
        F.sum("micros").alias("micros"), F.sum("execs").alias("execs"), F.bool_or("_own").alias("own_plan")
    )
    fleet = Window.partitionBy("sql_id")
    both = own.withColumns({"_micros": F.sum("micros").over(fleet) - F.col("micros"), "_execs": F.sum("execs").over(fleet) - F.col("execs")})
    rates = both.where("execs > 0 AND _execs > 0").select(
        "dbid", "sql_id", (F.col("micros") / 1e6 / F.col("execs")).alias("secs_per_exec"), (F.col("_micros") / 1e6 / F.col("_execs")).alias("fleet_secs_per_exec"), "own_plan"
    )
    slowdown = F.try_divide("secs_per_exec", "fleet_secs_per_exec").alias("slowdown")
    return rates.where("secs_per_exec > fleet_secs_per_exec").select("dbid", "sql_id", "secs_per_exec", "fleet_secs_per_exec", slowdown, "own_plan")
