"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GRAIN_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def as_timestamp(value: dt.datetime | dt.date | str | Column) -> Column:
    """A literal timestamp (UTC) or a column, for time-window arguments.

    Literal bounds keep filters foldable, so they reach the Parquet scan as
    pushed filters.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc))
    return F.to_timestamp(F.lit(value))


def minus_seconds(ts: Column, seconds: float) -> Column:
    return ts - F.make_dt_interval(secs=F.lit(float(seconds)))


def window_since(ts_col: str | Column, as_of: Column, seconds: float, inclusive_start: bool = False) -> Column:
    """``ts`` in ``(as_of - seconds, as_of]`` (or ``[..]`` with inclusive_start)."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    start = minus_seconds(as_of, seconds)
    lower = ts >= start if inclusive_start else ts > start
    return lower & (ts <= as_of)


def nearest(ts: Column | str, grain: str) -> Column:
    """Round a timestamp to the nearest grain boundary; half a grain rounds up."""
    if grain not in _GRAIN_SECONDS:
        raise ValueError(f"grain must be one of {sorted(_GRAIN_SECONDS)}")
    col = F.col(ts) if isinstance(ts, str) else ts
    half = _GRAIN_SECONDS[grain] / 2.0
    return F.date_trunc(grain, col + F.make_dt_interval(secs=F.lit(half)))


def period(ts: Column | str, grain: str) -> Column:
    """Truncate a timestamp to its UTC day or hour (or other grain)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc(grain, col)


def round_half_up(col: Column | str, digits: int = 0) -> Column:
    """``round`` with a tiny bias so binary halves (1.15) round up consistently.

    Doubles such as 1.15 are stored just below the half point; engines that
    multiply before rounding round them down while decimal-based rounding
    rounds them up. The bias makes every engine agree on the half-up result.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c + F.lit(1e-9), digits)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1e6)


def share(col: Column | str, partition: Sequence[str | Column], scale: float = 1.0) -> Column:
    """``col / sum(col)`` over a partition; NULL when the sum is 0."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c).over(Window.partitionBy(*partition))
    return F.try_divide(c * F.lit(scale), total)


def reset_delta(value: Column, prev: Column) -> Column:
    """Reset-aware increment of a cumulative counter.

    A fall means the instance restarted and the counter began again from 0,
    so the whole new value is the increment.
    """
    return F.when(value >= prev, value - prev).otherwise(value)


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop re-sent copies of rows that agree on ``keys``.

    Re-sent copies are exact copies, so every selected column joins the
    grouping key: the step stays a hash aggregate with no per-row value
    buffers (a ``first`` over strings would force a sort-based aggregate).
    The aggregate combines map-side before its exchange, so even a single
    row re-sent a great many times reaches the shuffle once per task and
    cannot overload one reducer. Select only the columns a job needs before
    calling it.
    """
    missing = [c for c in keys if c not in df.columns]
    if missing:
        raise ValueError(f"dedupe keys not in the frame: {missing}")
    return df.dropDuplicates(df.columns)


def top_n(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows per partition by ``order`` (a total order).

    ``row_number`` filtered by a constant becomes a WindowGroupLimit, which
    keeps only the top rows of each group before the exchange, so a hot
    group never reaches the window in full.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    if n is None:
        return ranked
    return ranked.where(F.col(rank_col) <= int(n))


def as_number(col: Column | str) -> Column:
    """A configuration value as a whole number; NULL unless all digits.

    Surrounding blanks are ignored, so ``' 8192 '`` reads as 8192, while
    ``'AUTO'`` or a NULL value give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(r"^-?[0-9]+$"), trimmed.cast("long"))
