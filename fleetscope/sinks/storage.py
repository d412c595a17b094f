"""Small helpers for reading and writing Parquet tables by path."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The JVM gateway, ``path`` for it, and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    _, where, store = file_system(spark, path)
    if not store.exists(where):
        return None
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def in_partitions_of(stored: DataFrame, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The stored rows of the partitions that ``rows`` fall in, so that only these are read.

    ``columns`` are partition columns. Their values go to the driver, as many as
    ``rows`` touches partitions.
    """
    if not columns:
        return stored
    values = [tuple(r) for r in rows.select(*columns).distinct().collect()]
    for at, column in enumerate(columns):
        own = {v[at] for v in values}
        touched = F.col(column).isin([v for v in own if v is not None])
        stored = stored.where(touched | F.col(column).isNull() if None in own else touched)
    return stored


def gathered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with those of each partition folder brought together, to be written by ``columns``.

    Otherwise every task would write a file of its own into every folder, and the
    number of files would grow with the product of both. Spark splits what is too
    much for one task.
    """
    return rows.hint("rebalance", *(F.col(c) for c in columns)) if columns else rows


def same_row(one: DataFrame, other: DataFrame, columns: Sequence[str]):
    """A join condition on equal columns; nulls are equal to nulls."""
    return reduce(and_, [one[c].eqNullSafe(other[c]) for c in columns])


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write one small JSON document as a single-line text table."""
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])
