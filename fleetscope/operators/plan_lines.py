"""Plan lines of each cursor's latest execution, and plan texts annotated with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.exprs import dedupe
from fleetscope.operators.samples import SAMPLE_KEY

CURSOR = ["dbid", "sql_id", "sql_child_number"]
EXECUTION = ["sql_exec_start", "sql_exec_id"]
# What plan monitoring measures per line.
MEASURES = ["output_rows", "physical_read_bytes", "physical_write_bytes", "workarea_mem", "workarea_tempseg"]


def _same(one: str, other: str, columns: list[str]) -> list[Column]:
    return [F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in columns]


def plan_line_profile(ash: DataFrame, monitor: DataFrame) -> DataFrame:
    """Per plan line of each cursor's latest execution: samples and measured work.

    A NULL child number is a cursor of its own. Lines are those found in the
    samples or in ``monitor``; only monitored lines have 0 samples, only sampled
    ones no measures. Samples of earlier executions, usually most, are left out before
    re-sent copies are dropped and lines are counted.
    """
    rows = ash.where(
        F.col("sql_id").isNotNull() & F.col("sql_exec_start").isNotNull() & F.col("sql_exec_id").isNotNull()
    ).select(*SAMPLE_KEY, *CURSOR[1:], *EXECUTION, F.col("sql_plan_line_id").alias("plan_line_id"))
    latest = rows.groupBy(*CURSOR).agg(F.max(F.struct(*EXECUTION)).alias("x")).select(*CURSOR, "x.*")
    # A hash join holds one row a cursor and lets the samples pass; sorting them would hold all those of a busy execution.
    newest = rows.alias("r").join(latest.hint("shuffle_hash").alias("l"), _same("r", "l", CURSOR + EXECUTION), "left_semi")
    mine = dedupe(newest, SAMPLE_KEY).groupBy(*CURSOR, *EXECUTION, "plan_line_id").agg(F.count(F.lit(1)).alias("samples"))
    # A plain comparison would filter the samples once more for this join, and ``latest`` be computed twice.
    measured = monitor.where(F.col("dbid").isNotNull()).alias("m")
    monitored = latest.alias("l").join(measured, _same("m", "l", ["dbid", "sql_id", *EXECUTION])).select(
        "l.*", *[f"m.{c}" for c in ["plan_line_id", "last_change_time", *MEASURES]], F.lit(0).cast("long").alias("samples")
    )
    both = mine.unionByName(monitored, allowMissingColumns=True)
    return both.groupBy(*CURSOR, *EXECUTION, "plan_line_id").agg(
        F.sum("samples").alias("samples"), *[F.max(c).alias(c) for c in ["last_change_time", *MEASURES]]
    )


def abbreviate(col: Column, base: int = 1000) -> Column:
    """A number in at most four significant characters with a unit suffix:
    powers of 1000 use ``k``, ``m``, ``g`` (counts), powers of 1024 use
    ``K``, ``M``, ``G`` (bytes)."""
    suffixes = ["k", "m", "g"] if base == 1000 else ["K", "M", "G"]
    x = col.cast("double")
    out = F.when(F.abs(x) < base, F.format_string("%.0f", x))
    for i, s in enumerate(suffixes, start=1):
        scale = float(base**i)
        if i < len(suffixes):
            out = out.when(F.abs(x) < scale * base, F.concat(F.format_string("%.1f", x / scale), F.lit(s)))
        else:
            out = out.otherwise(F.concat(F.format_string("%.1f", x / scale), F.lit(s)))
    return out


def annotate_plans(plan_text: DataFrame, profile: DataFrame) -> DataFrame:
    """Attach the numbers of ``plan_line_profile`` to the text of each plan.

    ``plan_text`` holds the printed lines ``(dbid, sql_id, sql_child_number,
    line_no, text)``. The plan table runs from the ``Plan hash value:`` line to
    the predicate or query-block heading; a table row begins with its line id.
    Rows get their numbers appended as ``name=value``, abbreviated by 1000 or, for
    bytes, by 1024; zeros are left out. Other lines pass through unchanged.

    The section is carried down each plan with a running ``last``, so plans are
    processed in parallel, each by one ordered window over its own lines.
    """
    text = F.col("text")
    marker = (
        F.when(text.startswith("Plan hash value:"), F.lit(1))
        .when(text.startswith("Predicate Information") | text.startswith("Query Block Name"), F.lit(0))
    )
    w = Window.partitionBy(*CURSOR).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = plan_text.select(*CURSOR, "line_no", "text").withColumn("_in", F.last(marker, ignorenulls=True).over(w))
    is_row = (F.col("_in") == 1) & text.rlike(r"^\|[ *]*[0-9]+ *\|")
    line_id = F.when(is_row, F.regexp_extract(text, r"^\|[ *]*([0-9]+)", 1).cast("long"))
    joined = lines.withColumn("plan_line_id", line_id).join(
        profile.select(*CURSOR, "plan_line_id", "samples", *MEASURES), [*CURSOR, "plan_line_id"], "left"
    )
    parts = [
        F.when(F.coalesce(F.col(m), F.lit(0)) != 0, F.concat(F.lit(f"{m}="), abbreviate(F.col(m), base)))
        for m, base in [("samples", 1000), ("output_rows", 1000), *[(m, 1024) for m in MEASURES[1:]]]
    ]
    note = F.concat_ws(" ", *parts)
    return joined.select(*CURSOR, "line_no", F.when(note != "", F.concat(text, F.lit(" "), note)).otherwise(text).alias("text"))
