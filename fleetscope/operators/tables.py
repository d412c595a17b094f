"""General table jobs: date expansion, number series, partition planning,
column profiles, subtotals and typed text export lines.

These work on any DataFrame; column lists come from ``df.schema`` so one
job serves every table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fleetscope.functions.exprs import as_timestamp, seconds_between


def expand_date_ranges(df: DataFrame, begin: str, end: str, step_days: float = 1, out: str = "at") -> DataFrame:
    """One row per step from each row's ``begin``, excluding it and
    including ``end``; the last step may overshoot ``end``.

    ``k = 1 .. ceil((end - begin) / step)`` and ``at = begin + k x step``.
    A row whose end is not after its begin raises an error: the range is
    malformed, not empty.
    """
    step = float(step_days) * 86400.0
    span = seconds_between(begin, end)
    steps = F.ceil(span / F.lit(step)).cast("int")
    checked = F.when(
        F.col(end) <= F.col(begin),
        F.raise_error(F.concat(F.lit("expand_date_ranges: end must be after begin, got "),
                               F.col(begin).cast("string"), F.lit(" to "), F.col(end).cast("string"))),
    ).otherwise(F.sequence(F.lit(1), steps))
    exploded = df.withColumn("_k", F.explode(checked))
    at = F.col(begin) + F.make_dt_interval(secs=F.col("_k").cast("double") * F.lit(step))
    return exploded.withColumn(out, at).drop("_k")


def number_series(spark: SparkSession, n: int | None, rows_per_second: int = 1000) -> DataFrame:
    """The integers 1..n; an endless stream of them when ``n`` is None."""
    if n is not None:
        return spark.range(1, int(n) + 1).withColumnRenamed("id", "n")
    stream = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return stream.select((F.col("value") + 1).alias("n"))


def partition_name(day: Column) -> Column:
    return F.concat(F.lit("p"), F.date_format(day, "yyyyMMdd"))


def plan_partitions(partitions: DataFrame, as_of, days: int) -> DataFrame:
    """Daily partitions to add so each table covers the days up to a horizon.

    ``partitions`` holds ``(table_name, day)`` of existing daily partitions.
    From the day after each table's highest day through ``as_of + days``,
    one row per day, named ``pYYYYMMDD``. Already covered tables give none.
    """
    horizon = F.date_add(F.to_date(as_timestamp(as_of)), int(days))
    high = partitions.groupBy("table_name").agg(F.max("day").alias("_high"))
    start = F.date_add(F.col("_high"), 1)
    days_col = F.when(start <= horizon, F.sequence(start, horizon)).otherwise(F.array().cast("array<date>"))
    out = high.select("table_name", F.explode(days_col).alias("day"))
    return out.select("table_name", "day", partition_name(F.col("day")).alias("partition_name"))


def expire_partitions(partitions: DataFrame, as_of, days: int) -> DataFrame:
    """Daily partitions whose upper bound (day + 1) is strictly before
    ``as_of - days``: the drop plan of a retention policy."""
    limit = as_timestamp(as_of) - F.make_dt_interval(days=F.lit(int(days)))
    upper = F.to_timestamp(F.date_add(F.col("day"), 1))
    return partitions.select("table_name", "day").distinct().where(upper < limit)


_WHOLE = (ByteType, ShortType, IntegerType, LongType)


def profile_table(
    df: DataFrame,
    partition_cols: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    approx: bool = False,
    rsd: float = 0.02,
) -> DataFrame:
    """Per partition and column: rows, distinct values, NULLs and mean length.

    Plus one row per column over the whole table with ``partition`` NULL.
    Lengths are bytes of the value's text form over non-NULL values.

    Each column is read and counted per value on its own, so a task holds the
    different values of one column at a time, and a hot value costs one row per
    task. From a table stored by column this reads no column twice but those of
    the partition; store a computed frame before profiling it. A value found in
    several partitions is new in the first of them only, so the profile of the
    whole table is a sum over those of the partitions.

    With ``approx`` the distinct counts are HyperLogLog estimates (relative
    error ``rsd``) taken in one pass with no unpivot shuffle: one row of
    sketches per partition and column set, for very large tables.
    """
    parts = list(partition_cols)
    cols = list(columns or df.columns)
    if parts:
        part = F.concat_ws("/", *[F.coalesce(F.col(p).cast("string"), F.lit("NULL")) for p in parts])
    else:
        part = F.lit(None).cast("string")
    if approx:
        return _approx_profile(df, part, cols, parts, rsd)

    def counted(name: str) -> DataFrame:
        value = F.col(name)
        if not isinstance(df.select(value).schema[0].dataType, _WHOLE):  # whole numbers are smaller than their text
            value = value.cast("string")
        counts = df.groupBy(part.alias("partition"), value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return counts.select("partition", F.lit(name).alias("column_name"), F.col("value").cast("string").alias("value"), "n")

    per_value = reduce(DataFrame.unionByName, map(counted, cols))
    known = F.col("value").isNotNull()
    same_value = Window.partitionBy("column_name", "value").orderBy("partition")
    first = F.row_number().over(same_value) == 1 if parts else F.lit(True)
    by_part = per_value.withColumn("first", first).groupBy("column_name", "partition").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct"),
        F.count_if(known & F.col("first")).alias("new"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.sum(F.octet_length("value") * F.col("n")).alias("bytes"),
    )
    keys = ["column_name", "partition"]
    levels = [keys, ["column_name"]] if parts else [keys]
    return by_part.groupingSets(levels, *keys).agg(
        F.sum("rows").alias("rows"),
        F.when(F.grouping("partition") == 1, F.sum("new")).otherwise(F.sum("distinct")).alias("distinct_values"),
        F.sum("nulls").alias("nulls"),
        F.try_divide(F.sum("bytes"), F.sum("rows") - F.sum("nulls")).cast("double").alias("avg_len"),
    ).select("partition", "column_name", "rows", "distinct_values", "nulls", "avg_len")


def _approx_profile(df: DataFrame, part: Column, cols: list[str], parts: list[str], rsd: float) -> DataFrame:
    def aggs() -> list[Column]:
        out = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            text = F.col(f"`{c}`").cast("string")
            out += [
                F.approx_count_distinct(text, rsd).alias(f"_d{i}"),
                F.count_if(text.isNull()).alias(f"_n{i}"),
                F.avg(F.octet_length(text)).alias(f"_l{i}"),
            ]
        return out

    def unpivot(frame: DataFrame) -> DataFrame:
        items = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct_values"),
                     F.col(f"_n{i}").alias("nulls"), F.col(f"_l{i}").cast("double").alias("avg_len"))
            for i, c in enumerate(cols)
        ])
        return frame.select("partition", F.col("_rows").alias("rows"), F.explode(items).alias("c")).select(
            "partition", "c.column_name", "rows", "c.distinct_values", "c.nulls", "c.avg_len"
        )

    by_part = unpivot(df.groupBy(part.alias("partition")).agg(*aggs()))
    if not parts:
        return by_part
    whole = unpivot(df.agg(*aggs()).withColumn("partition", F.lit(None).cast("string")))
    return by_part.unionByName(whole)


def with_subtotals(df: DataFrame, breaks: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Detail rows plus per-group and grand totals (sum, mean, max, count).

    Group rows come from one ``rollup``; ``grouping_id`` labels each row
    ``SUBTOTAL`` (a prefix of the break columns) or ``TOTAL`` (none). Lower
    break columns are NULL in total rows.
    """
    breaks = list(breaks)
    measures = list(measures)

    def stats(m: str) -> list[Column]:
        return [
            F.sum(m).cast("double").alias(f"sum_{m}"),
            F.avg(m).cast("double").alias(f"avg_{m}"),
            F.max(m).cast("double").alias(f"max_{m}"),
        ]

    aggs = [a for m in measures for a in stats(m)] + [F.count(F.lit(1)).alias("count_rows"), F.grouping_id().alias("_g")]
    groups = df.rollup(*breaks).agg(*aggs)
    full = (1 << len(breaks)) - 1
    groups = groups.withColumn(
        "level", F.when(F.col("_g") == full, F.lit("TOTAL")).otherwise(F.lit("SUBTOTAL"))
    ).drop("_g")
    detail_cols = []
    for m in measures:
        v = F.col(m).cast("double")
        detail_cols += [v.alias(f"sum_{m}"), v.alias(f"avg_{m}"), v.alias(f"max_{m}")]
    detail = df.select(F.lit("DETAIL").alias("level"), *breaks, *detail_cols, F.lit(1).cast("long").alias("count_rows"))
    order = ["level", *breaks, *[f"{s}_{m}" for m in measures for s in ("sum", "avg", "max")], "count_rows"]
    return detail.select(*order).unionByName(groups.select(*order))


_NUMERIC = (*_WHOLE, FloatType, DoubleType, DecimalType)


def _csv_field(name: str, dtype: DataType) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        text = F.replace(col, F.lit("\\"), F.lit("\\\\"))
        text = F.replace(text, F.lit('"'), F.lit('\\"'))
        text = F.replace(text, F.lit("\n"), F.lit(""))
        return F.concat(F.lit('"'), F.coalesce(text, F.lit("")), F.lit('"'))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.concat(F.lit('"'), F.coalesce(F.date_format(col, "yyyyMMddHHmmss"), F.lit("")), F.lit('"'))
    if isinstance(dtype, _NUMERIC):
        return F.coalesce(col.cast("string"), F.lit(""))
    raise TypeError(f"export_typed_csv: column {name!r} has unsupported type {dtype.simpleString()}")


def typed_csv_header(df: DataFrame) -> str:
    """Header line: one quoted ``"NAME TYPE"`` cell per column."""
    for f in df.schema.fields:
        _csv_field(f.name, f.dataType)
    return ",".join(f'"{f.name.upper()} {f.dataType.simpleString().upper()}"' for f in df.schema.fields)


def typed_csv_lines(df: DataFrame, where: str | Column | None = None) -> DataFrame:
    """One typed CSV line per row, built column by column from the schema.

    Strings are quoted with backslash escapes and no line feeds; timestamps
    are quoted ``yyyyMMddHHmmss`` in the session time zone (UTC); numbers
    are bare; NULL is ``""`` for quoted types and empty for numbers. Any
    other type is an error, raised before any row is read.
    """
    if where is not None:
        df = df.where(where)
    fields = [_csv_field(f.name, f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("line"))
