"""Memory and cache reports over captured engine views.

The inputs are periodic captures of the corresponding engine views, each
carrying the capture key ``P = (dbid, instance_number, captured_at)``;
column names follow the views. Every report is a projection, filter or
small aggregate per capture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.exprs import round_half_up, top_n

P = ["dbid", "instance_number", "captured_at"]
CURSOR = ["dbid", "sql_id", "sql_child_number"]
MB = float(2**20)


def shared_memory_rollup(sgastat: DataFrame) -> DataFrame:
    """Rounded MB per shared-memory component, plus a ``TOTAL`` row per capture."""
    per = sgastat.groupBy(*P, "name").agg(F.sum("bytes").alias("_b"))
    total = per.groupBy(*P).agg(F.lit("TOTAL").alias("name"), F.sum("_b").alias("_b"))
    both = per.unionByName(total)
    return both.select(*P, "name", round_half_up(F.col("_b") / MB, 0).cast("long").alias("mb"))


def workarea_histogram(histogram: DataFrame, target_factor: float | None = None) -> DataFrame:
    """Non-empty work-area size buckets in KB with optimal, one-pass and
    multi-pass counts: actual counts, or the advisor's prediction at a
    target-size factor (rows with ``pga_target_factor``)."""
    if target_factor is None:
        rows = histogram.select(
            *P, "low_optimal_size", "high_optimal_size",
            F.col("optimal_executions").alias("optimal"),
            F.col("onepass_executions").alias("onepass"),
            F.col("multipasses_executions").alias("multipass"),
            F.col("total_executions").alias("total"),
        )
    else:
        rows = histogram.where(F.col("pga_target_factor") == target_factor).select(
            *P, "low_optimal_size", "high_optimal_size",
            F.col("estd_optimal_executions").alias("optimal"),
            F.col("estd_onepass_executions").alias("onepass"),
            F.col("estd_multipasses_executions").alias("multipass"),
            F.col("estd_total_executions").alias("total"),
        )
    return rows.where(F.col("total") > 0).select(
        *P,
        F.floor(F.col("low_optimal_size") / 1024).cast("long").alias("low_kb"),
        F.floor((F.col("high_optimal_size") + 1) / 1024).cast("long").alias("high_kb"),
        "optimal", "onepass", "multipass", "total",
    )


def workarea_pass_mix(histogram: DataFrame, min_kb: int = 64) -> DataFrame:
    """Share of work-area runs per pass class, over buckets of ``min_kb`` and
    up; a capture with no runs gives 0 for every share."""
    rows = histogram.where(F.col("low_optimal_size") >= min_kb * 1024)
    agg = rows.groupBy(*P).agg(
        F.sum("optimal_executions").alias("optimal"),
        F.sum("onepass_executions").alias("onepass"),
        F.sum("multipasses_executions").alias("multipass"),
    )
    total = F.col("optimal") + F.col("onepass") + F.col("multipass")

    def pct(c: str):
        return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col(c) / total)

    return agg.select(*P, pct("optimal").alias("optimal_pct"), pct("onepass").alias("onepass_pct"),
                      pct("multipass").alias("multipass_pct"))


def workarea_pass_mix_from_counters(stats: DataFrame) -> DataFrame:
    """The same shares from the ``workarea executions - *`` counters."""
    names = {"optimal": "workarea executions - optimal", "onepass": "workarea executions - onepass",
             "multipass": "workarea executions - multipass"}
    agg = stats.where(F.col("name").isin(list(names.values()))).groupBy(*P).agg(
        *[F.sum(F.when(F.col("name") == n, F.col("value"))).alias(k) for k, n in names.items()]
    )
    total = sum((F.coalesce(F.col(k), F.lit(0)) for k in names), F.lit(0))
    return agg.select(*P, *[
        F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.coalesce(F.col(k), F.lit(0)) / total).alias(f"{k}_pct")
        for k in names
    ])


def active_workareas(monitor: DataFrame, workareas: DataFrame, ash: DataFrame) -> DataFrame:
    """Work areas of monitored executions: session, expected and used memory, and temporary space, in KB.

    What was expected comes from the newest capture of the statement's plan step.
    The session is the lowest one sampled in the execution; 65535 stands for an
    unknown one. Both are reduced to a row per step or execution before the join.
    """
    kb = lambda c: F.floor(F.col(c) / 1024).cast("long")
    execution = ["dbid", "sql_id", "sql_exec_start", "sql_exec_id"]
    used = monitor.where(F.col("workarea_mem").isNotNull()).select(
        *execution, "plan_line_id", kb("workarea_mem").alias("used_kb"), kb("workarea_tempseg").alias("temp_kb")
    ).distinct()
    newest = F.max(F.struct("captured_at", -F.col("instance_number"), -F.col("sql_child_number"), "operation_type", kb("estimated_optimal_size").alias("expected_kb")))
    expected = workareas.groupBy("dbid", "sql_id", F.col("operation_id").alias("plan_line_id")).agg(newest.alias("w"))
    sids = ash.where(F.col("sql_exec_id").isNotNull() & (F.col("session_id") != 65535)).groupBy(*execution).agg(F.min("session_id").alias("sid"))
    return (
        used.join(expected, ["dbid", "sql_id", "plan_line_id"], "left")
        .join(sids, execution, "left")
        .select(*execution, "plan_line_id", "sid", "w.operation_type", "w.expected_kb", "used_kb", "temp_kb")
    )


def plan_steps(plan_texts: DataFrame) -> DataFrame:
    """The steps of printed plans: line number in the plan, operation and object.

    A step is a table row whose first cell is a number, marked with ``*`` if it
    has predicates. Where a plan prints a number twice, the first one counts.
    """
    cells = F.split("text", r"\|")
    cell = lambda i: F.nullif(F.trim(F.try_element_at(cells, F.lit(i))), F.lit(""))
    step = F.regexp_extract("text", r"^\|[ *]*([0-9]+) *\|", 1)
    rows = plan_texts.where(F.col("text").rlike(r"^\|[ *]*[0-9]+ *\|")).select(
        *CURSOR, "line_no", step.cast("long").alias("plan_line_id"), cell(3).alias("operation"), cell(4).alias("object_name")
    )
    first = F.min(F.struct("line_no", "operation", "object_name")).alias("f")
    return rows.groupBy(*CURSOR, "plan_line_id").agg(first).select(*CURSOR, "plan_line_id", "f.operation", "f.object_name")


def plan_workareas(plan_texts: DataFrame, workareas: DataFrame) -> DataFrame:
    """Plan steps with the memory their work areas need and their ``optimal/onepass/multipass`` runs.

    Work areas come from the newest capture of each cursor. Steps without one stay.
    """
    kb = lambda c: F.floor(F.col(c) / 1024).cast("long")
    runs = F.concat("optimal_executions", F.lit("/"), "onepass_executions", F.lit("/"), "multipasses_executions")
    order = F.struct(F.col("captured_at"), -F.col("instance_number"))
    newest = Window.partitionBy(*CURSOR)
    areas = workareas.withColumn("_at", order).withColumn("_newest", F.max("_at").over(newest)).where("_at = _newest")
    areas = areas.select(
        *CURSOR, F.col("operation_id").alias("plan_line_id"), kb("estimated_optimal_size").alias("optimal_kb"),
        kb("estimated_onepass_size").alias("onepass_kb"), runs.alias("passes"),
    )
    return plan_steps(plan_texts).join(areas, [*CURSOR, "plan_line_id"], "left")


def top_workareas(workareas: DataFrame, n: int = 10) -> DataFrame:
    """The largest work areas per capture by estimated optimal size."""
    area = ["sql_id", "sql_child_number", "operation_id"]
    return top_n(
        workareas.select(*P, *area, "operation_type", "estimated_optimal_size"),
        P, [F.col("estimated_optimal_size").desc(), *map(F.col, area)], n,
    )


def spilling_sql(workareas: DataFrame, texts: DataFrame) -> DataFrame:
    """Statements with one-pass or multi-pass work-area runs, and both sums."""
    runs = workareas.groupBy(*P, "sql_id").agg(
        F.sum("onepass_executions").alias("onepass"), F.sum("multipasses_executions").alias("multipass")
    ).where((F.col("onepass") > 0) | (F.col("multipass") > 0))
    return runs.join(texts.groupBy("dbid", "sql_id").agg(F.min("sql_text").alias("sql_text")), ["dbid", "sql_id"], "left")


def memory_target_advice(advice: DataFrame) -> DataFrame:
    """Predicted cache hit percentage and over-allocations per candidate size."""
    return advice.select(
        *P,
        round_half_up(F.col("target_bytes") / MB, 0).cast("long").alias("target_mb"),
        F.col("estd_hit_percentage").alias("hit_pct"),
        F.col("estd_overalloc_count").alias("overalloc_count"),
    )


# Object types whose executions make them hot stored programs.
PROGRAM_TYPES = ["PACKAGE", "PACKAGE BODY", "FUNCTION", "PROCEDURE"]


def cached_objects(object_cache: DataFrame) -> DataFrame:
    """Cached objects worth a look: ``HOT`` stored programs with over 100
    executions, which may be pinned, and ``UNUSED`` objects that never ran."""
    finding = F.when(F.col("executions") < 1, F.lit("UNUSED")).when(
        (F.col("executions") > 100) & F.col("type").isin(PROGRAM_TYPES), F.lit("HOT")
    )
    return object_cache.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        *P, "hash_value", "owner", "name", "type", "finding", "executions", "sharable_mem"
    )


def process_memory(sessions: DataFrame) -> DataFrame:
    """Private memory in bytes of each server process and capture: used, allocated, free to give back, and peak.

    ``sessions`` are captured sessions with the address and memory of the process
    that serves them. A process may serve several; its memory then counts once.
    """
    measures = ["pga_used_mem", "pga_alloc_mem", "pga_max_mem"]
    found = sessions.groupBy(*P, F.col("paddr").alias("addr")).agg(
        F.min(F.struct("sid", "program")).alias("s"), *(F.max(c).alias(c) for c in measures), F.count_distinct("sid").alias("sessions")
    )
    free = (F.col("pga_alloc_mem") - F.col("pga_used_mem")).alias("pga_freeable_mem")
    return found.select(*P, "addr", "s.program", "pga_used_mem", "pga_alloc_mem", free, "pga_max_mem", "sessions")


def dictionary_hit_ratio(rowcache: DataFrame) -> DataFrame:
    """Row-cache hit ratio per capture: ``100 x (gets - misses) / gets``,
    with 1 in place of zero gets."""
    agg = rowcache.groupBy(*P).agg(F.sum("gets").alias("gets"), F.sum("getmisses").alias("misses"))
    g = F.when(F.col("gets") == 0, F.lit(1)).otherwise(F.col("gets"))
    return agg.select(*P, "gets", "misses", (F.lit(100.0) * (F.col("gets") - F.col("misses")) / g).alias("hit_pct"))


def library_cache_summary(librarycache: DataFrame) -> DataFrame:
    """Per namespace with gets: loads (gets - gethits), pins, reloads, invalidations."""
    return librarycache.where(F.col("gets") > 0).select(
        *P, "namespace", "gets", (F.col("gets") - F.col("gethits")).alias("loads"),
        "pins", "reloads", "invalidations",
    )


# Presets of named_statistics: the statistic names each report reads.
STAT_PRESETS = {
    "redo_waits": ["redo log space requests", "redo log space wait time", "redo buffer allocation retries"],
    "process_counts": ["logons current", "logons cumulative"],
    "optimized_reads": ["optimized physical reads"],
}


def named_statistics(stats: DataFrame, keys: Sequence[str], names: Sequence[str] | str) -> DataFrame:
    """Chosen statistics as columns, one row per entity ``keys`` (an instance,
    a session or a segment). ``names`` is a list or a preset name."""
    chosen = STAT_PRESETS[names] if isinstance(names, str) else list(names)
    rows = stats.where(F.col("name").isin(chosen))
    return rows.groupBy(*keys).agg(*[F.sum(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in chosen])
