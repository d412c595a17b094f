"""Column profiles of a growing table, kept current day by day.

Each day's part of the profile is stored with sketches of its values. Sketches of
different days can be merged, so a value that occurs on every day counts once, and a
new day is added by reading that day alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sinks.versions import current, next_version, replace_partitions

PROFILE = "column_name string, rows long, nulls long, sketch binary, day date"
#: Sketches keep 2^14 hashes: up to so many different values are counted exactly, more with a standard error below 1%.
SKETCH_SIZE = 14


def day_profiles(rows: DataFrame, time: str) -> DataFrame:
    """For each UTC day and column: rows, nulls and a sketch of the different values, in one pass."""
    columns = rows.columns
    measures = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        value = F.col(f"`{name}`").cast("string")
        measures += [F.count_if(value.isNull()).alias(f"_n{i}"), F.theta_sketch_agg(value, SKETCH_SIZE).alias(f"_s{i}")]
    parts = [
        F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"), F.col(f"_s{i}").alias("sketch"))
        for i, name in enumerate(columns)
    ]
    by_day = rows.groupBy(F.to_date(time).alias("day")).agg(*measures)
    return by_day.select("day", F.explode(F.array(*parts)).alias("p")).select("p.*", "day")


def add_days(rows: DataFrame, time: str, path: str) -> None:
    """Add the days that ``rows`` holds to the profile at ``path``.

    ``rows`` must have all rows of these days: a day that is there already is
    replaced, so repeating one changes nothing and late rows count once.
    """
    spark = rows.sparkSession
    parts = day_profiles(rows, time).persist()
    replace_partitions(parts, parts.select("day").distinct(), path, ["day"], next_version(spark, path))
    parts.unpersist()


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Rows, nulls and the estimated number of different values per column over all days."""
    return current(spark, path, PROFILE, ["day"]).groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE)).alias("distinct_values")
    )
